"""Verification of stored gold tables against their recorded bronze loads, and repair of mismatched partitions.

Incremental refresh trusts the stored rows, so the effects of a lost file or a faulty run would persist indefinitely.
Here each table is recomputed from its build inputs alone, never from another stored table. Both sides are reduced
to a row count and a checksum per day, so the comparison itself shuffles only aggregates.
"""

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillhouse.models import gold, silver
from tillhouse.models.builds import VersionedTables
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.differences import WEIGHT, union_with_weights
from tillhouse.plans import facts
from tillhouse.plans.customers import apply_change_feed
from tillhouse.plans.upkeep import get_reusable_inputs
from tillhouse.scratch import materialize, scratch_tables
from tillhouse.session import run_concurrently
from tillhouse.sources import schemas
from tillhouse.sources.tables import NULL_PARTITION

INTACT = "intact"
DAMAGED = "damaged"
UNVERIFIABLE = "unverifiable"
REPAIRED = "repaired"

_SALES_FACTS = ("fct_sales", "fct_daily_sales")
_DATE_PARTITIONED_TABLES = (*_SALES_FACTS, "fct_inventory")


@dataclass(frozen=True)
class _ExpectedTableBuilder(Layers):
    """Recomputes stored tables directly from bronze, deduplicating sales once for all tables that use them.

    If those include a sales fact table, the product attributes are joined in the same shuffle.
    """

    store: facts.Store = field(kw_only=True)
    follows_feed: bool = field(kw_only=True)
    for_facts: bool = field(kw_only=True)

    @cached_property
    def _lines(self) -> DataFrame:
        lines_df = (
            self.lines_with_products() if self.for_facts else super().stg_transactions()
        )
        return self.store(lines_df.drop(*schemas.AUDIT.names))

    def stg_transactions(self) -> DataFrame:
        return self._lines

    def fct_sales(self) -> DataFrame:
        return gold.enrich_sales(self._lines, self.stg_stores())

    def stg_customers(self) -> DataFrame:
        if not self.follows_feed:
            return super().stg_customers()
        records_df = apply_change_feed(
            self.raw("raw_customers"), self.raw("customer_feed")
        )
        return silver.stg_customers(records_df, self.as_of, self.limits)

    def buyer_totals(self) -> DataFrame:
        return facts.buyer_totals(self._lines)

    def buyer_days(self) -> DataFrame:
        return facts.buyer_days(self._lines)


def verify(warehouse: Warehouse, names: Collection[str], run_ts: datetime) -> DataFrame:
    """Report ``stored_rows``, ``expected_rows`` and ``status``, per day for fact tables and per table otherwise.

    Each table is compared against the loads it was built from, so one that merely lags bronze is intact. It is
    unverifiable if it has no recorded build inputs or one of those loads is missing. Empty ``names`` selects all tables.
    """
    tables = warehouse.gold()
    with scratch_tables(warehouse.spark) as store:
        return _compare(tables, _compute_expected_tables(tables, names, run_ts, store))


def repair(warehouse: Warehouse, names: Collection[str], run_ts: datetime) -> DataFrame:
    """Verify tables and overwrite damaged data in one commit. Intact partitions and build inputs are unchanged."""
    with warehouse.builds.draft() as draft, scratch_tables(warehouse.spark) as store:
        expected = _compute_expected_tables(draft, names, run_ts, store)
        report_df = _compare(draft, expected)

        def repair_table(name: str, days: list[str]) -> None:
            table = draft.table(name)
            if name in _DATE_PARTITIONED_TABLES:
                table.replace_partitions(
                    expected[name].filter(table.within(days)), days, note=table.note()
                )
            else:
                table.replace(expected[name], note=table.note())

        partition_value = coalesce(col("day").cast("string"), lit(NULL_PARTITION))
        damaged_df = (
            report_df.filter(col("status") == DAMAGED)
            .groupBy("table_name")
            .agg(collect_list(partition_value))
        )
        run_concurrently(
            warehouse.spark,
            *(partial(repair_table, *row) for row in damaged_df.collect()),
        )
        warehouse.builds.amend(draft)
    return report_df.replace(DAMAGED, REPAIRED, "status")


def _compute_expected_tables(
    tables: VersionedTables,
    names: Collection[str],
    run_ts: datetime,
    store: facts.Store,
) -> dict[str, DataFrame | None]:
    """Map each table name to its expected rows, or to None if the table is unverifiable."""
    if not tables.versions or not tables.versions.keys() >= set(names):
        raise FileNotFoundError(
            f"{tables.root.path} has only the gold tables {sorted(tables.versions)}"
        )
    builders: dict[str, _ExpectedTableBuilder] = {}

    def compute_expected(name: str) -> DataFrame | None:
        if name == "dim_date":
            return gold.dim_date(tables.root.spark) if tables.basis(name) else None
        if not (
            (inputs := tables.basis(name)) and get_reusable_inputs(tables, name, inputs)
        ):
            return None
        layer_args = inputs.snapshot.rows, inputs.as_of, run_ts, inputs.limits
        builder = _ExpectedTableBuilder(
            *layer_args,
            store=store,
            follows_feed=inputs.follows_feed,
            for_facts=name in _SALES_FACTS,
        )
        return getattr(
            builders.setdefault(repr(tables.table(name).note()), builder), name
        )()

    # Tables with the same build inputs share a builder, and the first one determines how sale lines are computed.
    ordered_names = sorted(
        names or tables.versions, key=lambda name: name not in _SALES_FACTS
    )
    return {name: compute_expected(name) for name in ordered_names}


def _compare(
    tables: VersionedTables, expected: dict[str, DataFrame | None]
) -> DataFrame:
    def compare_table(name: str) -> DataFrame:
        table = tables.table(name)
        is_verifiable = expected[name] is not None
        stored_df = (
            facts.aggregate_buyer_days(table.salvage())
            if name == gold.BUYER_DAYS
            else table.salvage().drop("_updated_at")
        )
        weighted_df = union_with_weights(
            expected[name].drop("_updated_at") if is_verifiable else stored_df.limit(0),
            stored_df,
        )
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*stored_df.columns, *map(isnull, stored_df.columns)).cast(
            "decimal(20,0)"
        )
        is_equal = (F.sum(WEIGHT) == 0) & (F.sum(col(WEIGHT) * row_hash) == 0)
        day = (
            col(table.layout.day)
            if name in _DATE_PARTITIONED_TABLES
            else lit(None).cast("date")
        )
        return weighted_df.groupBy(lit(name).alias("table_name"), day.alias("day")).agg(
            count_if(col(WEIGHT) > 0).alias("stored_rows"),
            when(lit(is_verifiable), count_if(col(WEIGHT) < 0)).alias("expected_rows"),
            when(lit(not is_verifiable), UNVERIFIABLE)
            .when(is_equal, INTACT)
            .otherwise(DAMAGED)
            .alias("status"),
        )

    return materialize(reduce(DataFrame.union, map(compare_table, expected)))
