"""Data quality and audit jobs for the bronze layer at ``source``."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse import settings
from tillhouse.functions.dates import aware
from tillhouse.models import gold, silver
from tillhouse.models.layers import Layers, publish_view
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.versions import arrived_between
from tillhouse.plans.rebuild import get_or_build_warehouse
from tillhouse.quality import audits, checks, drift, lineage, privacy, tracing
from tillhouse.sources import landing, schemas
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.orders import OrderIndex

MONTHLY_RUNS = (
    settings.midnight(date(2025, 11, 1)),
    settings.midnight(settings.CLOSE_DATE),
    settings.RUN_TS,
)


def quality_tests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_ts: datetime = settings.RUN_TS,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the five standard checks on the gold models, read from ``warehouse`` if given, and log the results."""
    log = checks.QualityLog(Warehouse(spark, target))
    return _run_and_log_checks(
        Layers.over(spark, source, run_ts=run_ts, warehouse=warehouse), log
    )


def quality_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    runs: Sequence[datetime] = MONTHLY_RUNS,
) -> DataFrame:
    """Run the quality checks as of each run timestamp and return the failure history."""
    bronze = Bronze(spark, source)
    log = checks.QualityLog(Warehouse(spark, target))

    def read_as_of(run_ts: datetime, name: str) -> DataFrame:
        return bronze.accepted(name).filter(arrived_between(None, run_ts))

    for run_ts in sorted(set(map(aware, runs))):
        _run_and_log_checks(
            Layers(partial(read_as_of, run_ts), run_ts.date(), run_ts), log
        )
    return log.history()


def scan_pii(
    spark: SparkSession, source: str, table: str = "raw_customers"
) -> DataFrame:
    """Count emails, phone numbers and street addresses per string column to detect PII in unexpected columns."""
    return privacy.scan_pii(Bronze(spark, source).scan(table))


def mask_tagged_columns(
    spark: SparkSession, source: str, table: str = "raw_customers"
) -> DataFrame:
    """Publish a ``masked_<table>`` view that masks the columns tagged in the catalog."""
    bronze = Bronze(spark, source)
    masked = privacy.mask_tagged_columns(
        bronze.scan(table), bronze.scan("column_tags"), table
    )
    return publish_view(masked, f"masked_{table}")


def reidentification_risk(spark: SparkSession, source: str) -> DataFrame:
    """Measure how many customers are identifiable by birth year, gender and postal code, even with names masked."""
    return privacy.measure_reidentification_risk(
        Layers.over(spark, source).stg_customers()
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls and blank strings in every column of the five raw tables."""
    return _for_each_raw_table(
        Bronze(spark, source), lambda name, df: audits.null_profile(df)
    )


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate business keys in the five raw tables, and keys whose latest version is ambiguous."""
    keys = schemas.BUSINESS_KEYS
    return _for_each_raw_table(
        Bronze(spark, source), lambda name, df: audits.key_profile(df, keys[name])
    )


def check_accepted_values(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """List the unexpected regions, channels and store types in the sales fact, with the revenue affected."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    accepted_values = {
        "store_region": settings.ACCEPTED_REGIONS,
        "channel": settings.ACCEPTED_CHANNELS,
        "store_type": settings.ACCEPTED_STORE_TYPES,
    }
    return audits.unaccepted_values(
        gold.join_stores(layers.labelled_lines(), layers.dim_store()), accepted_values
    )


def check_sale_dates(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find sales dated when their store was not open or far from their timestamp, e.g. after a POS clock reset."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return audits.find_implausible_dates(layers.lines(), layers.current_stores())


def check_line_totals(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count the sale lines whose totals do not reconcile, with the amounts overcharged or undercharged."""
    return audits.count_line_total_mismatches(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )


def check_references(spark: SparkSession, source: str) -> DataFrame:
    """List the product, store and customer ids referenced by sales and inventory but missing from master data."""
    layers = Layers.over(spark, source)
    snapshots = (
        silver.drop_unidentified_stock(layers.raw("raw_inventory"))
        .select(*schemas.SNAPSHOT_KEY)
        .distinct()
    )
    master_tables = {
        "product_id": "raw_products",
        "store_id": "raw_stores",
        "customer_id": "raw_customers",
    }
    return audits.find_orphan_keys(
        {"stg_transactions": layers.lines(), "stg_inventory": snapshots},
        {column: layers.raw(table) for column, table in master_tables.items()},
    )


def reconcile_layers(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile daily sales row counts and revenue from bronze to gold to find dropped rows and duplicate stores."""
    bronze = Bronze(spark, source)
    return audits.reconcile_layers(
        bronze.scan("raw_transactions"), bronze.scan("raw_stores")
    )


def ingestion_lag(spark: SparkSession, source: str) -> DataFrame:
    """Measure the bronze ingestion lag of sales rows per source system and load date."""
    return audits.measure_ingestion_lag(Bronze(spark, source).scan("raw_transactions"))


def bus_delivery_health(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate, malformed and late messages per producer and day to find failing POS terminals and gateways."""
    return audits.summarize_bus_health(Bronze(spark, source).scan("bus_messages"))


def inventory_snapshot_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the dates with a missing inventory snapshot for each store and product."""
    return audits.find_snapshot_gaps(Bronze(spark, source).scan("raw_inventory"))


def propagate_column_tags(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Propagate catalog tags from bronze to gold using column lineage, and publish masked gold views.

    With an existing warehouse, tag changes take effect without a rebuild.
    """
    tags = Bronze(spark, source).scan("column_tags")
    return lineage.propagate_tags(
        get_or_build_warehouse(spark, source, warehouse), tags
    )


def detect_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Detect new fields, missing fields and type changes in JSON bus messages and landed inventory files."""
    bronze = Bronze(spark, source)
    stock_feed = landing.STOCK_JSONL
    deliveries = bronze.scan("bus_messages").withColumn(
        "payload", drift.skeleton(col("payload"))
    )
    messages = deliveries.distinct().select(
        lit(SALES_TABLE), "source_system", "publish_time", "payload"
    )
    files = bronze.scan("landed_lines").filter(
        col("file_name").endswith(stock_feed.suffix)
    )
    lines = files.select(
        *map(lit, (stock_feed.table, landing.SOURCE_SYSTEM, None)),
        drift.skeleton(col("line_text")),
    )
    records = messages.union(lines).toDF(
        "table_name", "source_system", "sent_at", "skeleton"
    )
    return drift.schema_drift(
        records, {SALES_TABLE: schemas.SALE, stock_feed.table: stock_feed.schema}
    )


def trace_orders(
    spark: SparkSession,
    source: str,
    orders: str | None = None,
    touched_by: str = "back_office",
    index: str | None = None,
) -> DataFrame:
    """Return every line version of the selected orders, with its changed columns and status.

    ``orders`` is the path to a Parquet table of any size with a ``transaction_id`` column. If omitted, orders
    with a row from the ``touched_by`` source system are traced. The lookup uses the index that ``index_orders``
    wrote to bronze, or the one at ``index`` (e.g. a refreshed warehouse), and scans only loads newer than the index.
    """
    bronze = Bronze(spark, source)
    selected = (
        spark.read.parquet(orders)
        if orders
        else bronze.scan(SALES_TABLE).filter(col("_source_system") == touched_by)
    )
    return tracing.get_line_versions(OrderIndex(bronze, index).versions(selected))


def _run_and_log_checks(layers: Layers, log: checks.QualityLog) -> DataFrame:
    return log.record(
        checks.run_checks(checks.gold_checks(), lambda model: getattr(layers, model)()),
        layers.run_ts,
    )


def _for_each_raw_table(
    bronze: Bronze, audit: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    results = (
        audit(name, bronze.scan(name)).select(lit(name).alias("table_name"), "*")
        for name in schemas.BRONZE
    )
    return reduce(DataFrame.union, results)
