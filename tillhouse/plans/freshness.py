"""Report the freshness of each gold table relative to bronze.

The last build time is a poor indicator, since a merge may advance one table ahead of the others and a rollback
reverts them all. Freshness is instead measured by the bronze rows missing from a table's input snapshot.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from tillhouse.functions.dates import timestamp_literal
from tillhouse.models.builds import VersionedTables
from tillhouse.models.gold import GOLD_TABLES
from tillhouse.operators.differences import WEIGHT
from tillhouse.plans.upkeep import get_source_tables
from tillhouse.session import create_local_dataframe
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.snapshots import Snapshot

CURRENT = "current"
BEHIND = "behind"
OVERDUE = "overdue"
UNKNOWN = "unknown"

_REPORT_SCHEMA = """table_name string, raw_table string, status string,
    rows_waiting long, rows_withdrawn long, waiting_since timestamp"""


def compute_backlog(
    bronze: Bronze, tables: VersionedTables, overdue_cutoff: datetime
) -> DataFrame:
    """Count the rows pending the next refresh for each stored gold table and each of its raw source tables.

    ``rows_waiting`` counts new or reinstated rows, and ``waiting_since`` is their earliest ingestion time.
    ``rows_withdrawn`` counts withdrawn rows still included in gold. A table with either is ``behind``, or
    ``overdue`` if a pending row was ingested before ``overdue_cutoff``. The status is ``unknown``, with null
    metrics, if the table has no recorded build inputs or a load it covers is missing from bronze; the next
    refresh fully rebuilds it.

    Unless withdrawals have changed, only pending loads are read, once for all tables with the same backlog.
    """
    if not tables.versions:
        raise FileNotFoundError(f"no gold table has been written to {tables.root.path}")
    current_snapshot = Snapshot.of(bronze)
    unknown_rows = []
    tables_by_coverage: dict[tuple[str, str], tuple[Snapshot, list[str]]] = {}
    for name in (name for name in GOLD_TABLES if name in tables.versions):
        inputs = tables.basis(name)
        for raw_table in get_source_tables(name, bool(inputs and inputs.follows_feed)):
            if inputs and current_snapshot.continues(inputs.snapshot, [raw_table]):
                _, names = tables_by_coverage.setdefault(
                    (raw_table, repr(inputs.snapshot.covers[raw_table])),
                    (inputs.snapshot, []),
                )
                names.append(name)
            else:
                unknown_rows.append((name, raw_table, UNKNOWN))
    backlog_dfs = (
        _measure_backlog(
            current_snapshot.changed_rows(previous, raw_table),
            raw_table,
            names,
            overdue_cutoff,
        )
        for (raw_table, _), (previous, names) in tables_by_coverage.items()
    )
    return reduce(
        DataFrame.unionByName,
        backlog_dfs,
        create_local_dataframe(bronze.spark, unknown_rows, _REPORT_SCHEMA),
    )


def _measure_backlog(
    changes_df: DataFrame,
    raw_table: str,
    table_names: list[str],
    overdue_cutoff: datetime,
) -> DataFrame:
    is_pending = col(WEIGHT) > 0
    metrics_df = changes_df.agg(
        count_if(is_pending).alias("rows_waiting"),
        count_if(~is_pending).alias("rows_withdrawn"),
        F.min(when(is_pending, col("_ingested_at"))).alias("waiting_since"),
    )
    is_behind = col("rows_waiting") + col("rows_withdrawn") > 0
    status = (
        when(col("waiting_since") < timestamp_literal(overdue_cutoff), OVERDUE)
        .when(is_behind, BEHIND)
        .otherwise(CURRENT)
    )
    label_columns = (
        explode(lit(table_names)).alias("table_name"),
        lit(raw_table).alias("raw_table"),
        status.alias("status"),
    )
    return metrics_df.select(*label_columns, *metrics_df.columns)
