"""The main batch pipelines from bronze to tested gold tables: full rebuild, incremental refresh and release."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, zeroifnull

from tillhouse.functions.dates import format_iso_timestamp
from tillhouse.functions.measures import row_count
from tillhouse.functions.money import TOTAL, coalesce_zero, total
from tillhouse.models.builds import HELD, RELEASED, BuildInputs, Build, VersionedTables
from tillhouse.models.gold import GOLD_TABLES
from tillhouse.models.layers import SILVER_VIEWS, publish_silver_view
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.differences import WEIGHT, net_fingerprints, union_with_weights
from tillhouse.plans.upkeep import IncrementalRefresher, catch_up
from tillhouse.quality import checks
from tillhouse.scratch import scratch_tables
from tillhouse.session import create_local_dataframe, run_concurrently
from tillhouse.settings import RUN_TS, THRESHOLDS, Thresholds
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.tables import get_partition_value

REVENUE_COLUMNS = {
    "fct_sales": "total_amount",
    "fct_daily_sales": "gross_revenue",
    "dim_customer": "lifetime_revenue",
}
PROFIT_COLUMNS = dict.fromkeys(("fct_sales", "fct_daily_sales"), "gross_profit")

# Maps each raw table to the gold table that consumes it in full.
_RAW_TO_GOLD = {
    "raw_transactions": "fct_sales",
    "raw_customers": "dim_customer",
    "raw_products": "dim_product",
    "raw_stores": "dim_store",
    "raw_inventory": "fct_inventory",
}


def publish_silver(
    bronze: Bronze, as_of: date, limits: Thresholds = THRESHOLDS
) -> dict[str, DataFrame]:
    """Publish the five silver views, which reflect all loads present at query time."""
    return {
        view: publish_silver_view(bronze, view, as_of, limits) for view in SILVER_VIEWS
    }


def rebuild(
    bronze: Bronze,
    warehouse: Warehouse,
    as_of: date,
    run_ts: datetime,
    limits: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Publish silver, replace the seven gold tables, test them and return the logged test results.

    Bronze is listed once, so all tables see the same snapshot. Sales are deduplicated once into the fact
    table, from which the daily summary and customer metrics are derived. All tables are replaced in one
    atomic commit, so after an interruption readers see either the complete old build or the complete new one.
    """
    return log_tests(
        warehouse,
        _build(
            warehouse,
            BuildInputs(Snapshot.of(bronze), as_of, limits),
            run_ts,
            afresh=True,
        ),
    )


def get_or_build_warehouse(
    spark: SparkSession, source: str, root: str | None
) -> Warehouse:
    """Return the warehouse at ``root``, or build one from bronze for a trial run if no root is given."""
    warehouse = Warehouse(spark, root)
    if not root:
        catch_up(Bronze(spark, source), warehouse, RUN_TS, GOLD_TABLES)
    return warehouse


def release(
    warehouse: Warehouse,
    inputs: BuildInputs,
    run_ts: datetime,
    afresh: bool,
    max_failure_rate: float | None = None,
) -> Build:
    """Fully rebuild or incrementally refresh the seven gold tables, and test them before they go live.

    The build is held if a test fails for more than ``max_failure_rate`` of its model's rows. An already
    recorded run is not rebuilt: its remaining steps are completed and, if held, its quality gate is re-evaluated.
    """
    build_log = warehouse.builds
    last_build = build_log.last()
    build_log.republish()
    if last_build.tests:
        log_tests(warehouse, last_build)
    if (last_build.run_ts, last_build.basis) != (
        format_iso_timestamp(run_ts),
        build_log.tables().note(inputs),
    ):
        last_build = _build(warehouse, inputs, run_ts, afresh, max_failure_rate)
        log_tests(warehouse, last_build)
    elif last_build.outcome == HELD and _passes_quality_gate(
        build_log.tables(last_build), last_build.tests, max_failure_rate
    ):
        held_tables = VersionedTables(
            warehouse.location, last_build.tables, build_log.live().tables
        )
        last_build = build_log.record(
            held_tables, RELEASED, run_ts, inputs, last_build.tests
        )
    return last_build


def log_tests(warehouse: Warehouse, build: Build) -> DataFrame:
    """Append a build's test results to the history unless its run is already logged, and return the logged results."""
    results_df = create_local_dataframe(
        warehouse.spark,
        build.tests,
        "test_name string, model string, failing_rows long, status string",
    )
    return checks.QualityLog(warehouse).record(
        results_df, datetime.fromisoformat(build.run_ts)
    )


def table_totals(
    tables: Mapping[str, DataFrame], **measures: Mapping[str, str]
) -> DataFrame:
    """Return each table's row count and the sum of each measure, or null where the table has no column mapped to it."""

    def aggregate_table(name: str) -> DataFrame:
        sum_exprs = (
            (
                coalesce_zero(total(columns[name]))
                if name in columns
                else lit(None).cast(TOTAL)
            ).alias(measure)
            for measure, columns in measures.items()
        )
        return tables[name].agg(
            lit(name).alias("table_name"), row_count().alias("row_count"), *sum_exprs
        )

    return reduce(DataFrame.union, map(aggregate_table, tables))


def gold_totals(tables: VersionedTables) -> DataFrame:
    """Return the row count, revenue and profit of each gold table in a build."""
    gold_dfs = {
        name: tables.read(name) for name in GOLD_TABLES if name in tables.versions
    }
    if not gold_dfs:
        raise FileNotFoundError(f"no gold table has been written to {tables.root.path}")
    return table_totals(gold_dfs, revenue=REVENUE_COLUMNS, profit=PROFIT_COLUMNS)


def sales_by_day(tables: VersionedTables) -> DataFrame:
    """Return row count and revenue by ``sale_date`` for tables with revenue, dating customers by last purchase."""

    def aggregate_by_day(name: str) -> DataFrame:
        sale_date = col(
            "last_purchase_date" if name == "dim_customer" else "transaction_date"
        )
        by_day = tables.read(name).groupBy(
            lit(name).alias("table_name"), sale_date.alias("sale_date")
        )
        return by_day.agg(
            row_count().alias("row_count"),
            total(REVENUE_COLUMNS[name]).alias("revenue"),
        )

    empty_df = create_local_dataframe(
        tables.root.spark,
        [],
        "table_name string, sale_date date, row_count long, revenue decimal(38,4)",
    )
    return reduce(
        DataFrame.union,
        (aggregate_by_day(name) for name in REVENUE_COLUMNS if name in tables.versions),
        empty_df,
    )


def build_history(warehouse: Warehouse, include_totals: bool) -> DataFrame:
    """List the build log entries with their status, expanded to per-table totals if ``include_totals`` is set."""
    build_log = warehouse.builds
    entries = list(build_log.entries())
    status_by_build = dict.fromkeys(build_log.retained(), "retained") | {
        build_log.live().number: "current"
    }

    def to_history_row(entry: Build) -> tuple:
        table_names = [name for name in GOLD_TABLES if name in entry.tables]
        return (
            entry.number,
            entry.run_ts,
            entry.outcome,
            status_by_build.get(entry.number, "expired"),
            table_names,
        )

    schema = "number long, run_ts timestamp, outcome string, status string, tables array<string>"
    history_df = create_local_dataframe(
        warehouse.spark, map(to_history_row, entries), schema
    )
    readable_builds = [
        entry for entry in entries if entry.number in status_by_build and entry.tables
    ]
    if not (include_totals and readable_builds):
        return history_df
    totals_dfs = (
        gold_totals(build_log.tables(entry)).withColumn("number", lit(entry.number))
        for entry in readable_builds
    )
    table_history_df = history_df.withColumn("table_name", explode("tables")).drop(
        "tables"
    )
    return table_history_df.join(
        reduce(DataFrame.union, totals_dfs), ["number", "table_name"], "left"
    )


def live_report(warehouse: Warehouse, outcome: str) -> DataFrame:
    """Report each live table's row count and revenue, with the release's run timestamp and bronze row count."""
    build_log = warehouse.builds
    report_df = create_local_dataframe(
        warehouse.spark,
        ((name, outcome) for name in GOLD_TABLES),
        "table_name string, outcome string",
    )
    if not (live_build := build_log.live()).release:
        column_types = {
            "live_run_ts": "timestamp",
            "bronze_rows": "long",
            "row_count": "long",
            "revenue": TOTAL,
        }
        return report_df.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in column_types.items()
            }
        )
    tables = build_log.tables(live_build)
    bronze_dfs = (
        tables.basis(model).snapshot.rows(name).select()
        for name, model in _RAW_TO_GOLD.items()
    )
    return report_df.join(gold_totals(tables), "table_name").select(
        *report_df.columns,
        lit(build_log.entry(live_build.release).run_ts)
        .cast("timestamp")
        .alias("live_run_ts"),
        reduce(DataFrame.union, bronze_dfs)
        .agg(row_count())
        .scalar()
        .alias("bronze_rows"),
        "row_count",
        "revenue",
    )


def diff_builds(before: VersionedTables, after: VersionedTables) -> DataFrame:
    """Count the rows added and removed per table between two builds, ignoring ``_updated_at``.

    An updated row counts as both added and removed. Rows are compared by fingerprint, and partitions whose
    files are shared by both builds are skipped.
    """

    def count_changes(name: str) -> DataFrame:
        old_table = before.table(name)
        new_table = after.table(name)
        if old_table.exists():
            changed_partitions = {
                get_partition_value(folder)
                for folder in set(old_table.folders()) ^ set(new_table.folders())
            }
            diff_df = net_fingerprints(
                union_with_weights(
                    old_table.read(changed_partitions),
                    new_table.read(changed_partitions),
                ).drop("_updated_at")
            )
        else:
            diff_df = new_table.read().withColumn(WEIGHT, lit(1))
        added, removed = (
            zeroifnull(F.sum(greatest(sign * col(WEIGHT), lit(0)))) for sign in (1, -1)
        )
        return diff_df.agg(
            lit(name).alias("table_name"),
            added.alias("rows_added"),
            removed.alias("rows_removed"),
        )

    counts_df = reduce(
        DataFrame.union,
        (count_changes(name) for name in GOLD_TABLES if name in after.versions),
    )
    report_df = gold_totals(after).join(counts_df, "table_name")
    return report_df.select(
        "table_name", "row_count", "rows_added", "rows_removed", "revenue", "profit"
    )


def _build(
    warehouse: Warehouse,
    inputs: BuildInputs,
    run_ts: datetime,
    afresh: bool,
    max_failure_rate: float | None = None,
) -> Build:
    spark = warehouse.spark
    with warehouse.builds.draft(afresh) as draft, scratch_tables(spark) as materialize:
        refresh_gold = partial(
            IncrementalRefresher(draft, inputs, run_ts, materialize).advance,
            GOLD_TABLES,
        )
        run_concurrently(
            spark,
            refresh_gold,
            partial(
                publish_silver, inputs.snapshot.bronze, inputs.as_of, inputs.limits
            ),
        )
        test_results = [
            list(result)
            for result in checks.run_checks(checks.gold_checks(), draft.read).collect()
        ]
        outcome = (
            RELEASED
            if _passes_quality_gate(draft, test_results, max_failure_rate)
            else HELD
        )
        return warehouse.builds.record(draft, outcome, run_ts, inputs, test_results)


def _passes_quality_gate(
    tables: VersionedTables,
    test_results: Sequence[Sequence],
    max_failure_rate: float | None,
) -> bool:
    if max_failure_rate is None:
        return True
    row_counts = {
        model: tables.read(model).count()
        for model in {
            model for _, model, failing_rows, _ in test_results if failing_rows
        }
    }
    return all(
        failing_rows <= Fraction(str(max_failure_rate)) * row_counts.get(model, 0)
        for _, model, failing_rows, _ in test_results
    )
