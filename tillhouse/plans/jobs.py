"""Jobs that build or update several stored tables from the bronze layer at ``source``."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tillhouse import settings
from tillhouse.functions.dates import aware, format_iso_timestamp
from tillhouse.models import gold
from tillhouse.models.builds import ROLLED_BACK, BuildInputs
from tillhouse.models.layers import SILVER_VIEWS, Layers, publish_silver_view
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.versions import arrived_between
from tillhouse.plans import (
    causes,
    deltas,
    erasure,
    expiry,
    freshness,
    publishing,
    rebuild,
    upkeep,
    verification,
)
from tillhouse.plans.changes import merge_new_files
from tillhouse.plans.customers import CustomerHistory, CustomerReplica
from tillhouse.reports.sales import select_core_sales_columns
from tillhouse.session import create_local_dataframe, run_concurrently
from tillhouse.sources import landing, schemas
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.snapshots import Snapshot


def rebuild_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = settings.AS_OF,
    run_ts: datetime = settings.RUN_TS,
) -> DataFrame:
    """Rebuild and test the whole star schema, and report each table's row count, revenue and failed tests."""
    warehouse = Warehouse(spark, target)
    results_df = rebuild.rebuild(Bronze(spark, source), warehouse, as_of, run_ts)
    failure_counts_df = results_df.groupBy(col("model").alias("table_name")).agg(
        count_if(col("status") == "fail").alias("failed_tests")
    )
    totals_df = rebuild.gold_totals(warehouse.gold()).drop("profit")
    return totals_df.join(failure_counts_df, "table_name", "left").fillna(
        0, "failed_tests"
    )


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = settings.AS_OF,
    run_ts: datetime = settings.RUN_TS,
    follow_feed: bool = False,
) -> DataFrame:
    """Run the nightly incremental refresh of the star schema, test it, and report the changes to each table.

    The result matches a full rebuild, but only the daily fact partitions affected by new sales, stock counts,
    products or stores are rewritten. With ``follow_feed``, the customer change feed is also applied.
    """
    warehouse = Warehouse(spark, target)
    inputs = BuildInputs(
        Snapshot.of(Bronze(spark, source)), as_of, follows_feed=follow_feed
    )
    previous_tables = warehouse.gold()
    rebuild.release(warehouse, inputs, run_ts, afresh=False)
    return rebuild.diff_builds(previous_tables, warehouse.gold())


def release_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = settings.AS_OF,
    run_ts: datetime = settings.RUN_TS,
    allowed_share: float = 0.2,
    afresh: bool = True,
) -> DataFrame:
    """Build and test the star schema, and release it unless a test's row failure rate exceeds ``allowed_share``.

    If ``afresh`` is false, the live tables are refreshed incrementally instead of fully rebuilt. Returns the
    outcome and a summary of the live tables.
    """
    warehouse = Warehouse(spark, target)
    inputs = BuildInputs(Snapshot.of(Bronze(spark, source)), as_of)
    return rebuild.live_report(
        warehouse,
        rebuild.release(warehouse, inputs, run_ts, afresh, allowed_share).outcome,
    )


def roll_back_release(
    spark: SparkSession,
    target: str,
    run_ts: datetime = settings.RUN_TS,
    only_from: datetime | None = None,
) -> DataFrame:
    """Roll back all gold tables to the previous release without rebuilding.

    The rollback is refused if there is no previous release, or if ``only_from`` is set and differs from the
    live release's run timestamp. Passing ``only_from`` makes the job idempotent.
    """
    warehouse = Warehouse(spark, target)
    build_log = warehouse.builds
    build_log.republish()
    is_expected_release = only_from is None or build_log.entry(
        build_log.live().release
    ).run_ts == format_iso_timestamp(only_from)
    is_retry = (build_log.last().outcome, build_log.last().run_ts) == (
        ROLLED_BACK,
        format_iso_timestamp(run_ts),
    )
    rolled_back = build_log.roll_back(run_ts) if is_expected_release else is_retry
    return rebuild.live_report(warehouse, ROLLED_BACK if rolled_back else "refused")


def list_builds(spark: SparkSession, target: str, totals: bool = False) -> DataFrame:
    """List a warehouse's builds, changes and rollbacks with their status: current, retained or expired.

    With ``totals``, include each table's row count, revenue and profit for builds that are still readable.
    """
    return rebuild.build_history(Warehouse(spark, target), totals)


def compare_builds(
    spark: SparkSession, target: str, earlier: datetime, later: datetime | None = None
) -> DataFrame:
    """Count changed rows per table between the builds at two run timestamps; ``later`` defaults to the live build."""
    warehouse = Warehouse(spark, target)
    return rebuild.diff_builds(warehouse.gold(earlier), warehouse.gold(later))


def list_changes(
    spark: SparkSession,
    target: str,
    table: str = "fct_sales",
    since: int = 0,
    until: int | None = None,
) -> DataFrame:
    """List the rows inserted, updated or deleted in a gold table since a build, for incremental replication.

    Builds are identified by their numbers in ``list_builds``. Pass the result's ``build`` as ``since`` to resume.
    """
    return deltas.changes_since(Warehouse(spark, target).builds, table, since, until)


def explain_changes(
    spark: SparkSession,
    target: str,
    since: int | None = None,
    until: int | None = None,
    late_before: date | None = None,
) -> DataFrame:
    """Break down daily revenue and profit changes between two builds (by default the last two) by cause.

    The causes are new, late, removed, moved and corrected lines, product cost changes, and reloaded stores.
    """
    return causes.attribute_changes_since(
        Warehouse(spark, target).builds, since, until, late_before
    )


def gold_freshness(
    spark: SparkSession,
    source: str,
    target: str,
    run_ts: datetime = settings.RUN_TS,
    allowed_hours: int = 24,
) -> DataFrame:
    """Count the bronze rows pending addition to or removal from each gold table, and flag overdue tables."""
    overdue_cutoff = aware(run_ts) - timedelta(hours=allowed_hours)
    return freshness.compute_backlog(
        Bronze(spark, source), Warehouse(spark, target).gold(), overdue_cutoff
    )


def verify_warehouse(
    spark: SparkSession,
    target: str,
    tables: Sequence[str] = (),
    repair: bool = False,
    run_ts: datetime = settings.RUN_TS,
) -> DataFrame:
    """Reconcile stored gold tables (by default all) day by day against the bronze loads they were built from.

    With ``repair``, rewrite only the daily partitions with missing, unreadable or incorrect rows.
    """
    return (verification.repair if repair else verification.verify)(
        Warehouse(spark, target), tables, run_ts
    )


def publish_catalog(
    spark: SparkSession,
    source: str,
    target: str,
    names: publishing.Namespaces = publishing.Namespaces(),
    fixed_date: date | None = None,
    take_over: bool = False,
) -> DataFrame:
    """Register bronze, silver, gold and the test history in the catalog, and list each layer's tables and views.

    Silver computes ages as of the query date unless ``fixed_date`` is set.
    """
    publishing.publish(
        Bronze(spark, source),
        Warehouse(spark, target),
        names,
        fixed_date,
        take_over=take_over,
    )
    catalog_entries = (
        (layer, f"{getattr(names, layer)}.{name}")
        for layer, table_names in publishing.LAYERS.items()
        for name in table_names
    )
    return create_local_dataframe(
        spark,
        (row for row in catalog_entries if spark.catalog.tableExists(row[1])),
        "layer string, name string",
    )


def withdraw_loads(
    spark: SparkSession,
    source: str,
    target: str,
    systems: Sequence[str],
    start: datetime,
    end: datetime,
    run_ts: datetime = settings.RUN_TS,
) -> DataFrame:
    """Exclude sales from silver and gold for the given source systems and ingestion time range.

    Bronze retains the rows. Each line falls back to its latest remaining version. Returns daily gold totals.
    """
    Bronze(spark, source).set_withdrawn(systems, start, end, withdraw=True)
    return _follow_withdrawals(Bronze(spark, source), Warehouse(spark, target), run_ts)


def reinstate_loads(
    spark: SparkSession,
    source: str,
    target: str,
    systems: Sequence[str],
    start: datetime,
    end: datetime,
    run_ts: datetime = settings.RUN_TS,
) -> DataFrame:
    """Restore withdrawn sales to silver and gold by source system and ingestion time, and return daily gold totals."""
    Bronze(spark, source).set_withdrawn(systems, start, end, withdraw=False)
    return _follow_withdrawals(Bronze(spark, source), Warehouse(spark, target), run_ts)


def erase_customers(
    spark: SparkSession,
    source: str,
    target: str,
    run_ts: datetime = settings.RUN_TS,
    rejected_text: bool = False,
) -> DataFrame:
    """Erase customers deleted in the change feed from bronze and the warehouse, and anonymize their sales.

    With ``rejected_text``, also redact the text of quarantined lines and dead letters that reference them.
    Returns the replaced folders. The erasure is complete once those not marked ``removed`` have been deleted.
    """
    bronze = Bronze(spark, source)
    replaced_folders = erasure.erase(bronze, Warehouse(spark, target), run_ts)
    return expiry.delete_unused_folders(
        spark,
        replaced_folders + (erasure.erase_rejected(bronze) if rejected_text else []),
    )


def expire_builds(
    spark: SparkSession,
    target: str,
    run_ts: datetime = settings.RUN_TS,
    retention_days: int = 7,
) -> DataFrame:
    """Expire builds superseded at least ``retention_days`` ago, and clean up the folders that only they used.

    Returns the superseded, abandoned and scratch folders. Those written by this process are ``removed``;
    those from earlier processes are safe to delete and are left to the operator.
    """
    return expiry.delete_unused_folders(
        spark,
        expiry.expire(
            Warehouse(spark, target), aware(run_ts) - timedelta(retention_days)
        ),
    )


def landing_to_gold(
    spark: SparkSession,
    source: str,
    sales_files: str,
    stock_files: str,
    target: str | None = None,
    as_of: date = settings.LOAD_AS_OF,
    run_ts: datetime = settings.LOAD_TS,
) -> DataFrame:
    """Load new sales and stock files into bronze, rebuild and test gold, and count the rows of every layer."""
    bronze = Bronze(spark, source)
    warehouse = Warehouse(spark, target)
    load_files = partial(landing.load_text_files, bronze, run_ts=run_ts)
    run_concurrently(
        spark,
        partial(load_files, sales_files, landing.SALES_CSV),
        partial(load_files, stock_files, landing.STOCK_JSONL),
    )
    rebuild.rebuild(bronze, warehouse, as_of, run_ts)

    tables_by_layer = {
        "bronze": {name: bronze.scan(name) for name in schemas.BRONZE},
        "silver": {name: spark.table(name) for name in SILVER_VIEWS},
        "gold": {name: warehouse.read(name) for name in gold.GOLD_TABLES},
    }
    revenue_columns = dict.fromkeys(
        ("raw_transactions", "stg_transactions", "fct_sales"), "total_amount"
    )
    bronze_totals_df, silver_totals_df, gold_totals_df = (
        rebuild.table_totals(tables, revenue=revenue_columns).withColumn(
            "layer", lit(layer)
        )
        for layer, tables in tables_by_layer.items()
    )
    return (
        bronze_totals_df.union(silver_totals_df)
        .union(gold_totals_df)
        .select("table_name", "layer", "row_count", "revenue")
    )


def publish_silver_views(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = settings.AS_OF,
    cutoff: datetime = settings.midnight(settings.CLOSE_DATE),
) -> DataFrame:
    """Seed a new bronze layer with the rows ingested before ``cutoff``, publish silver over it, then append the rest.

    Returns each view's row count before and after the append. The views are published only once.
    """
    source_bronze = Bronze(spark, source)
    target_bronze = Bronze(spark, Warehouse(spark, target).root).create()

    def append_load(load_id: str, start: datetime | None, end: datetime | None) -> None:
        batch_dfs = {
            name: source_bronze.scan(name).filter(arrived_between(start, end))
            for name in schemas.BRONZE
        }
        run_concurrently(
            spark,
            *(
                partial(target_bronze.table(name).append, batch_dfs[name], load_id)
                for name in batch_dfs
            ),
        )

    def count_rows() -> list[int]:
        return run_concurrently(
            spark, *(spark.table(view).count for view in SILVER_VIEWS)
        )

    append_load("opening", None, cutoff)
    rebuild.publish_silver(target_bronze, as_of)
    counts_before = count_rows()
    append_load("catch_up", cutoff, None)
    counts = array(
        *(
            struct(*map(lit, row))
            for row in zip(SILVER_VIEWS, counts_before, count_rows())
        )
    )
    typed_counts = counts.cast(
        "array<struct<view_name string, rows_before long, rows_after long>>"
    )
    return spark.range(1).select(inline(typed_counts))


def reprocess_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = settings.AS_OF,
    run_ts: datetime = settings.RUN_TS,
    old_limits: settings.Thresholds = settings.THRESHOLDS,
    new_limits: settings.Thresholds = settings.REVISED_THRESHOLDS,
) -> DataFrame:
    """Rebuild the customer dimension with new segment thresholds, and list the customers whose segment changes.

    The metrics do not depend on the thresholds, so one build yields both segments.
    """
    rebuilt_df = (
        Layers.over(spark, source, as_of, run_ts, new_limits).by_order().dim_customer()
    )
    stored_df = Warehouse(spark, target).store("dim_customer", rebuilt_df)
    segments_df = gold.with_segment(
        stored_df.withColumnRenamed("customer_segment", "new_segment"), old_limits
    )
    return segments_df.filter(col("customer_segment") != col("new_segment")).select(
        "customer_id",
        col("customer_segment").alias("old_segment"),
        *(
            "new_segment",
            "lifetime_revenue",
            "lifetime_orders",
            "days_since_last_purchase",
        ),
    )


def merge_fct_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = settings.LOAD_CUTOFFS,
) -> DataFrame:
    """Merge new, late and corrected lines from new bronze files into the sales fact table, by load window."""
    bronze = Bronze(spark, source)
    warehouse = Warehouse(spark, target)
    return select_core_sales_columns(
        upkeep.merge_in_batches(
            bronze, warehouse, "fct_sales", settings.RUN_TS, cutoffs
        )
    )


def refresh_daily_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_ts: datetime = settings.RUN_TS,
    cutoffs: Sequence[datetime] = settings.LOAD_CUTOFFS,
) -> DataFrame:
    """Refresh the stored daily summary for the dates affected by each load window."""
    bronze = Bronze(spark, source)
    warehouse = Warehouse(spark, target)
    return upkeep.merge_in_batches(
        bronze, warehouse, "fct_daily_sales", run_ts, cutoffs
    ).drop("_updated_at")


def merge_fct_inventory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_ts: datetime = settings.RUN_TS,
    cutoffs: Sequence[datetime] = settings.LOAD_CUTOFFS,
) -> DataFrame:
    """Merge new snapshots, late-arriving store files and recounts into the inventory fact table."""
    inventory_df = upkeep.merge_in_batches(
        Bronze(spark, source),
        Warehouse(spark, target),
        "fct_inventory",
        run_ts,
        cutoffs,
    )
    return inventory_df.drop(
        "inventory_key", "is_below_reorder_point", "is_stockout", "_updated_at"
    )


def apply_customer_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes from the customer change feed to the latest bronze records."""
    bronze = Bronze(spark, source)
    warehouse = Warehouse(spark, target)
    replica = CustomerReplica(warehouse)
    replica.start(bronze.scan("raw_customers"))
    merge_new_files(
        bronze.table("customer_feed"),
        "committed_at",
        (),
        replica.merge,
        warehouse.progress("replica"),
    )
    return replica.customers()


def merge_customer_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = settings.FEED_CUTOFFS,
) -> DataFrame:
    """Initialize the SCD Type 2 customer history from bronze and merge the change feed into it."""
    bronze = Bronze(spark, source)
    warehouse = Warehouse(spark, target)
    history = CustomerHistory(warehouse)
    history.start(bronze.scan("raw_customers"))
    merge_new_files(
        bronze.table("customer_feed"),
        "committed_at",
        cutoffs,
        history.merge,
        warehouse.progress("feed"),
    )
    return history.table.read()


def list_expired_folders(
    spark: SparkSession,
    target: str,
    retention_days: int = 7,
    run_ts: datetime = settings.RUN_TS,
) -> DataFrame:
    """List the folders that ``expire_builds`` would expire, without changing anything (dry run)."""
    warehouse = Warehouse(spark, target)
    retention_cutoff = aware(run_ts) - timedelta(retention_days)
    retained_builds = warehouse.builds.in_use(retention_cutoff)
    unused_folders = [
        *expiry.find_unused_folders(warehouse, retained_builds, retention_cutoff),
        *expiry.find_stale_scratch(warehouse, retention_cutoff),
    ]
    return create_local_dataframe(
        spark,
        ((folder.path, kind) for folder, kind in unused_folders),
        "folder string, kind string",
    )


def _follow_withdrawals(
    bronze: Bronze, warehouse: Warehouse, run_ts: datetime
) -> DataFrame:
    publish_silver_view(bronze, "stg_transactions")
    publishing.republish_sales(bronze)
    upkeep.catch_up(bronze, warehouse, run_ts)
    return rebuild.sales_by_day(warehouse.gold())
