"""Sinks for sale events from the message bus. They accept any stream with the ``bus_messages`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from tillhouse.functions import dates
from tillhouse.functions.money import MONEY, total
from tillhouse.functions.rules import is_valid_sale
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.differences import WEIGHT
from tillhouse.plans.changes import ChangeLog
from tillhouse.session import cached
from tillhouse.sources import schemas
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.records import RECORD, parse_json
from tillhouse.sources.schemas import COUNT, INSTANT, TEXT
from tillhouse.sources.tables import TableLayout

_SALE_EVENT_SCHEMA = schemas.record(
    message_id=COUNT,
    hour_start=INSTANT,
    store_id=TEXT,
    quantity=COUNT,
    total_amount=MONEY,
)


class BronzeSink:
    """Appends well-formed messages to ``raw_transactions`` and malformed ones to ``dead_letters``.

    Redeliveries are kept because silver deduplicates them, so the stream is stateless.
    """

    def __init__(self, bronze: Bronze):
        self.sales = bronze.table("raw_transactions").create()
        self.dead_letters = bronze.table("dead_letters").create()

    def store(self, messages_df: DataFrame, batch_name: str) -> None:
        """Write a batch of messages, using ``batch_name`` as the idempotency key."""
        audit_columns = (
            col("publish_time").alias("_ingested_at"),
            col("source_system").alias("_source_system"),
        )
        parsed_df = parse_json(messages_df, "payload", schemas.SALE)
        with cached(
            parsed_df.withColumn("payload", when(isnull(RECORD), col("payload")))
        ) as cached_df:
            self.sales.append(
                cached_df.filter(isnotnull(RECORD)).select(
                    f"{RECORD}.*", *audit_columns
                ),
                batch_name,
            )
            self.dead_letters.append(
                cached_df.filter(isnull(RECORD)).drop(RECORD), batch_name
            )


class HourlySales:
    """Provisional sales totals per store and hour, deduplicated by message ID.

    A redelivery can arrive arbitrarily late, so no watermark could safely expire the IDs already seen.
    They are kept in a sorted log on disk instead of in the streaming state store.
    """

    def __init__(self, warehouse: Warehouse):
        self.log = ChangeLog(
            warehouse.spark,
            warehouse.path("counted_messages"),
            _SALE_EVENT_SCHEMA,
            ["message_id"],
            "hour_start",
        )
        self.table = warehouse.table(
            "hourly_sales",
            TableLayout(day="sale_date", cluster_by=("store_id", "hour_start")),
        )

    def merge(self, messages_df: DataFrame) -> None:
        """Add valid sales from previously unseen messages to the hourly totals."""
        sales_df = (
            parse_json(messages_df, "payload", schemas.SALE)
            .select("message_id", f"{RECORD}.*")
            .filter(is_valid_sale())
        )
        valid_df = drop_null_keys(
            sales_df, "transaction_id", "transaction_timestamp", "store_id"
        )
        self.log.record(
            valid_df.withColumn("hour_start", dates.hour_start("transaction_timestamp"))
        )

        for position, changes_df in self.log.pending(self.table):
            amounts_df = changes_df.select(
                "store_id",
                "hour_start",
                dates.utc_date("hour_start").alias("sale_date"),
                col(WEIGHT).alias("messages"),
                (col(WEIGHT) * col("quantity")).alias("units"),
                (col(WEIGHT) * col("total_amount")).alias("amount"),
            )
            partitions = self.table.partitions_of(amounts_df)
            if self.table.exists():
                amounts_df = amounts_df.unionByName(self.table.read(partitions))
            totals_df = amounts_df.groupBy("store_id", "hour_start", "sale_date").agg(
                F.sum("messages").alias("messages"),
                F.sum("units").alias("units"),
                total("amount").alias("amount"),
            )
            self.table.replace_partitions(
                totals_df.filter(col("messages") > 0), partitions, position
            )
