"""The bronze layer: raw records, stored exactly as received."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import schemas
from tillhouse.sources.files import Journal, Location
from tillhouse.sources.loads import AppendTable
from tillhouse.sources.streams import MicroBatchConfig
from tillhouse.sources.withdrawals import Withdrawal, is_withdrawn, update_withdrawals

SALES_TABLE = "raw_transactions"


class Bronze:
    """The raw layer, with each table stored under the root as a file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.location = Location(spark, root)
        self.withdrawal_log = Journal(self.location / "_withdrawn")

    def create(self) -> "Bronze":
        """Create the five raw tables as empty tables if they do not exist."""
        for name in schemas.BRONZE:
            self.table(name).create()
        return self

    def table(self, name: str) -> AppendTable:
        """Return the named table with its declared schema."""
        return AppendTable(
            self.spark, f"{self.root}/{name}.parquet", schemas.TABLES[name]
        )

    def scan(self, name: str) -> DataFrame:
        """Read all rows of a table, including superseded versions and duplicates."""
        return self.table(name).read()

    def accepted(self, name: str) -> DataFrame:
        """Read a table, excluding withdrawn rows. This is the input to the silver layer."""
        withdrawals = self.withdrawn(name)
        return (
            self.scan(name).filter(f"NOT {is_withdrawn(withdrawals)}")
            if withdrawals
            else self.scan(name)
        )

    def withdrawn(self, name: str = SALES_TABLE) -> list[Withdrawal]:
        """Return a table's active withdrawals. Only the sales table supports withdrawals."""
        latest_record = self.withdrawal_log.last() if name == SALES_TABLE else None
        return (
            [Withdrawal(*entry) for entry in latest_record["withdrawn"]]
            if latest_record
            else []
        )

    def set_withdrawn(
        self, sources: Collection[str], start: datetime, end: datetime, withdraw: bool
    ) -> None:
        """Withdraw or restore sales rows by source and load time range, including matching rows ingested later."""
        current = self.withdrawn()
        if (
            updated := update_withdrawals(current, sources, start, end, withdraw)
        ) != current:
            self.withdrawal_log.add({"withdrawn": updated})

    def stream(
        self,
        name: str,
        checkpoint_dir: str,
        batch_config: MicroBatchConfig = MicroBatchConfig(),
    ) -> DataFrame:
        """Stream a table's existing and future rows for the query checkpointed at ``checkpoint_dir``."""
        return self.table(name).stream(f"{checkpoint_dir}/loads/{name}", batch_config)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint path for a stream that writes to this layer."""
        return f"{self.root}/_checkpoints/{stream_name}"
