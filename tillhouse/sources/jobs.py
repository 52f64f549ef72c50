"""Jobs for bronze ingestion, load auditing and table maintenance."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import aware
from tillhouse.functions.measures import row_count
from tillhouse.operators.joins import join_null_safe
from tillhouse.scratch import materialize, resolve_target_dir
from tillhouse.session import create_local_dataframe, run_concurrently
from tillhouse.settings import LOAD_TS
from tillhouse.sources import compaction, landing, schemas
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.loads import MONTH
from tillhouse.sources.orders import OrderIndex
from tillhouse.sources.replays import ReplayManager

# Tables that receive a load every few minutes, mapped to their quantity columns.
GROWING_TABLES = {"raw_transactions": "quantity", "raw_inventory": "stock_on_hand"}


def load_bronze_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_ts: datetime = LOAD_TS,
) -> DataFrame:
    """Load the CSV sales files at a path or glob into bronze, quarantining malformed lines."""
    return _load_text(spark, source, landing.SALES_CSV, target, run_ts)


def load_bronze_jsonl(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_ts: datetime = LOAD_TS,
) -> DataFrame:
    """Load the JSON-lines stock files at a path or glob into bronze, quarantining malformed lines."""
    return _load_text(spark, source, landing.STOCK_JSONL, target, run_ts)


def load_bronze_parquet(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_ts: datetime = LOAD_TS,
) -> DataFrame:
    """Append Parquet files for the five raw tables to bronze and return row counts per table and source system."""
    bronze = Bronze(spark, resolve_target_dir(spark, target))
    load_table = partial(landing.load_parquet_files, bronze, run_ts=run_ts)
    run_concurrently(
        spark,
        *(
            partial(load_table, name, f"{source}/{name}.parquet")
            for name in schemas.BRONZE
        ),
    )
    audit_dfs = (
        bronze.scan(name).select(lit(name).alias("table_name"), *schemas.AUDIT.names)
        for name in schemas.BRONZE
    )
    return (
        reduce(DataFrame.union, audit_dfs)
        .groupBy("table_name", col("_source_system").alias("source_system"))
        .agg(
            row_count().alias("row_count"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )


def landing_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the loaded, skipped and rejected lines in each landing file to detect bad deliveries."""
    return landing.audit_lines(Bronze(spark, source).scan("landed_lines"))


def replay_rejected(
    spark: SparkSession, source: str, pattern: str, replacement: str
) -> DataFrame:
    """Apply a regex replacement to quarantined lines and dead letters, and load those that now parse exactly once.

    Returns cumulative rejected and recovered counts per format and source system.
    """
    replay_manager = ReplayManager(Bronze(spark, source))
    replay_manager.run(pattern, replacement)
    return replay_manager.report()


def compact_bronze(
    spark: SparkSession,
    source: str,
    target_bytes: int = compaction.TARGET_BYTES,
    tables: Sequence[str] = tuple(GROWING_TABLES),
    profile: bool = False,
) -> DataFrame:
    """Compact small bronze files to about ``target_bytes`` each and return monthly file counts before and after.

    The original files are retained for active readers and streams until ``expire_loads`` expires them.
    Setting ``profile`` adds each month's distinct row count and units, at the cost of shuffling the table.
    """

    def compact_table(name: str) -> DataFrame:
        table = Bronze(spark, source).table(name)
        before_df = materialize(
            compaction.count_files_by_month(table).select(
                MONTH, col("files").alias("files_before")
            )
        )
        compaction.compact(table, target_bytes)
        report_df = compaction.count_files_by_month(table)
        if profile:
            report_df = join_null_safe(
                report_df,
                compaction.profile_by_month(table, GROWING_TABLES.get(name)),
                [MONTH],
            )
        report_df = join_null_safe(report_df, before_df, [MONTH], "left").withColumn(
            "files_after", col("files")
        )
        return report_df.select(
            lit(name).alias("table_name"), *report_df.drop("files").columns
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(compact_table, name) for name in tables)),
    )


def expire_loads(
    spark: SparkSession,
    source: str,
    run_ts: datetime = LOAD_TS,
    retention_days: int = 7,
) -> DataFrame:
    """Expire and list bronze files superseded by compaction or the order index at least ``retention_days`` ago.

    Files written by this program are ``removed``; the rest are safe to delete and are left to the operator.
    The retention period must exceed the longest time a stream may be stopped with a backlog.
    """
    bronze = Bronze(spark, source)
    cutoff = aware(run_ts) - timedelta(retention_days)
    expired, index_table = [], OrderIndex(bronze).table
    for table in map(bronze.table, schemas.TABLES):
        if table.location.exists():
            table.republish()
            expired += table.unused(cutoff)
    if index_table.exists():
        expired += [
            index_table.location / folder for folder in index_table.superseded(cutoff)
        ]
    results = [(folder.path, folder.remove_if_own()) for folder in expired]
    return create_local_dataframe(spark, results, "folder string, removed boolean")


def index_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add new loads to the order index used by ``trace_orders``. The index is stored in bronze by default."""
    return create_local_dataframe(
        spark,
        [[OrderIndex(Bronze(spark, source), target).update()]],
        "loads_added long",
    )


def _load_text(
    spark: SparkSession,
    files: str,
    text_format: landing.TextFormat,
    target: str | None,
    run_ts: datetime,
) -> DataFrame:
    bronze = Bronze(spark, resolve_target_dir(spark, target))
    landing.load_text_files(bronze, files, text_format, run_ts)
    return bronze.scan(text_format.table)
