"""Incremental refresh of gold tables from the bronze snapshot they were built from to any other snapshot.

Every gold table records its build inputs (``basis``). The diff between the recorded and target inputs determines
the work, so nightly runs, merges, streams and load withdrawals can all resume from each other, from a rebuild or
from a rollback. A table without reusable inputs is fully rebuilt; a rebuild is a refresh from an empty state.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions import rules
from tillhouse.functions.dates import aware
from tillhouse.models import gold, silver
from tillhouse.models.builds import BuildInputs, ConcurrentBuildError, VersionedTables
from tillhouse.models.gold import BUYER_DAYS, BUYER_TOTALS
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.grouping import split_distinct_counts
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sieve import build_bloom_filter, split_by_bloom_filter
from tillhouse.plans import facts
from tillhouse.plans.customers import apply_change_feed
from tillhouse.scratch import scratch_tables
from tillhouse.session import run_concurrently
from tillhouse.sources import schemas
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.loads import LOAD
from tillhouse.sources.orders import OrderIndex
from tillhouse.sources.snapshots import Snapshot

# Lineage of each gold table: its bronze sources and the upstream gold tables it is aggregated from.
_SOURCE_TABLES = {
    "fct_sales": (SALES_TABLE, "raw_products", "raw_stores"),
    "fct_daily_sales": (SALES_TABLE, "raw_products", "raw_stores"),
    "fct_inventory": ("raw_inventory",),
    BUYER_DAYS: (SALES_TABLE,),
    BUYER_TOTALS: (SALES_TABLE,),
    "dim_customer": (SALES_TABLE, "raw_customers"),
    "dim_product": ("raw_products",),
    "dim_store": ("raw_stores",),
    "dim_date": (),
}
_DEPENDENCIES = {
    "fct_daily_sales": ("fct_sales",),
    BUYER_DAYS: ("fct_sales",),
    BUYER_TOTALS: ("fct_sales", BUYER_DAYS),
    "dim_customer": ("fct_sales", BUYER_DAYS, BUYER_TOTALS),
}
_DATE_DEPENDENT_TABLES = ("dim_customer", "dim_store")

_MAX_ATTEMPTS = 3

# Maximum row count at which the stores table is broadcast.
_MAX_BROADCAST_STORES = 50_000


@dataclass(frozen=True)
class SalesChanges:
    """Changed sale lines and the date partitions to rewrite. ``products`` is a Bloom filter of any changed product ids."""

    lines: facts.LineChanges
    days: set[str]
    products: DataFrame | None = None


class IncrementalRefresher:
    """Refreshes a draft's tables to the given build inputs. ``raw`` optionally overrides the snapshot's rows."""

    def __init__(
        self,
        draft: VersionedTables,
        basis: BuildInputs,
        run_ts: datetime,
        store: facts.Store,
        raw: Callable[[str], DataFrame] | None = None,
    ):
        self._draft = draft
        self._basis = basis
        self._run_ts = run_ts
        self._store = store
        self._spark = draft.root.spark
        self._note = draft.note(basis)
        self._layers = Layers(
            partial(_without_source_system, raw or basis.snapshot.rows),
            basis.as_of,
            run_ts,
            basis.limits,
        )
        self._found: list[tuple[Snapshot, SalesChanges]] = []
        self._finding = Lock()

    def advance(self, table_names: Collection[str]) -> None:
        """Refresh the given tables and their upstream dependencies, skipping those that are up to date."""
        refresh_steps = {
            "fct_sales": lambda: self._sales(self._changes_for("fct_sales")),
            "fct_daily_sales": lambda: self._daily_sales(
                self._changes_for("fct_daily_sales")
            ),
            BUYER_DAYS: lambda: self._buyer_days(self._changes_for(BUYER_DAYS)),
            BUYER_TOTALS: lambda: self._buyer_totals(self._changes_for(BUYER_TOTALS)),
            "dim_customer": self._customers,
            "fct_inventory": self._inventory,
            "dim_product": lambda: self._write(
                "dim_product", self._layers.dim_product()
            ),
            "dim_store": lambda: self._write("dim_store", self._layers.dim_store()),
            "dim_date": lambda: self._write("dim_date", gold.dim_date(self._spark)),
        }
        stale_tables = {
            name
            for name in with_dependencies(table_names)
            if not self._is_current(name)
        }

        def refresh_in_order(*names: str) -> None:
            for name in names:
                if name in stale_tables:
                    refresh_steps[name]()

        def refresh_sales_and_downstream() -> None:
            refresh_in_order("fct_sales")
            refresh_customers = partial(
                refresh_in_order, BUYER_DAYS, BUYER_TOTALS, "dim_customer"
            )
            run_concurrently(
                self._spark,
                partial(refresh_in_order, "fct_daily_sales"),
                refresh_customers,
            )

        other_tasks = (
            partial(refresh_in_order, name)
            for name in ("fct_inventory", "dim_product", "dim_store", "dim_date")
        )
        run_concurrently(self._spark, refresh_sales_and_downstream, *other_tasks)

    def apply(self, line_changes: facts.LineChanges) -> None:
        """Idempotently apply changes not captured by any snapshot to tables that are otherwise up to date."""
        if "fct_sales" in self._draft.versions:
            changes = SalesChanges(
                line_changes,
                self._draft.table("fct_sales").partitions_of(line_changes.moved),
            )
            self._sales(changes)
            if "fct_daily_sales" in self._draft.versions:
                self._daily_sales(changes)
        if "dim_customer" in self._draft.versions:
            self._buyer_days(None)
            self._buyer_totals(None)
            self._customers()

    def _is_current(self, name: str) -> bool:
        old_inputs = get_reusable_inputs(self._draft, name, self._basis)
        new_inputs = self._basis
        if (
            not old_inputs
            or name in _DATE_DEPENDENT_TABLES
            and old_inputs.as_of != new_inputs.as_of
        ):
            return False
        if (
            name == "dim_customer"
            and old_inputs.follows_feed != new_inputs.follows_feed
        ):
            return False
        sources = get_source_tables(name, new_inputs.follows_feed)
        return all(
            old_inputs.snapshot.covers.get(table)
            == new_inputs.snapshot.covers.get(table)
            for table in sources
        )

    def _changes_for(self, name: str) -> SalesChanges | None:
        """Return a table's sales changes, or None if it needs a rebuild. Cached, as most tables share their inputs."""
        if not (old_inputs := get_reusable_inputs(self._draft, name, self._basis)):
            return None
        with self._finding:
            for snapshot, changes in self._found:
                if all(
                    snapshot.covers.get(table) == old_inputs.snapshot.covers[table]
                    for table in _SOURCE_TABLES[name]
                ):
                    return changes
            line_changes = self._line_changes(old_inputs.snapshot)
            changes = SalesChanges(
                line_changes,
                self._draft.table("fct_sales").partitions_of(line_changes.moved),
            )
            if name in (BUYER_DAYS, BUYER_TOTALS):
                return changes
            changes = self._with_restated(changes, old_inputs)
            self._found.append((old_inputs.snapshot, changes))
            return changes

    def _line_changes(self, old: Snapshot) -> facts.LineChanges:
        """Look up all rows of the orders with added or removed rows, and diff their lines between the two snapshots."""
        new = self._basis.snapshot
        contents = self._basis.snapshot.contents(SALES_TABLE)
        versions_df = new.bronze.table(SALES_TABLE).read_loads(contents, [])
        if old.covers[SALES_TABLE] != new.covers[SALES_TABLE]:
            index = OrderIndex(new.bronze, self._draft.root.path)
            index.update(contents)
            versions_df = index.versions(
                new.differing_rows(old, SALES_TABLE), contents, self._store
            )
        old_df, new_df = (
            versions_df.filter(snapshot.covers[SALES_TABLE].holds(contents.loads)).drop(
                LOAD
            )
            for snapshot in (old, new)
        )
        return facts.LineChanges.between(
            old_df, new_df, self._basis.limits, self._store
        )

    def _with_restated(
        self, changes: SalesChanges, old_inputs: BuildInputs
    ) -> SalesChanges:
        """Add the partitions with sales of any product or store whose denormalized attributes have changed."""
        lookups = {
            "raw_products": (
                Layers.stg_products,
                "product_id",
                *gold.PRODUCT_ATTRIBUTES,
            ),
            "raw_stores": (Layers.stg_stores, "store_id", *gold.STORE_ATTRIBUTES),
        }
        old_layers = Layers(
            old_inputs.snapshot.rows, old_inputs.as_of, limits=old_inputs.limits
        )
        fact_table = self._draft.table("fct_sales")
        days = set(changes.days)
        bloom_filters = {}
        for table, (model, *columns) in lookups.items():
            if old_inputs.snapshot.covers[table] != self._basis.snapshot.covers[table]:
                changed_ids_df = self._store(
                    facts.changed_ids(model(old_layers), model(self._layers), *columns)
                )
                if not changed_ids_df.isEmpty():
                    bloom_filters[table] = self._store(
                        build_bloom_filter(changed_ids_df)
                    )
                    candidates_df, _ = split_by_bloom_filter(
                        fact_table.read(), bloom_filters[table], columns[:1]
                    )
                    days |= fact_table.partitions_of(
                        lookup_join(candidates_df, changed_ids_df, columns[:1], "semi")
                    )
        return SalesChanges(changes.lines, days, bloom_filters.get("raw_products"))

    def _sales(self, changes: SalesChanges | None) -> None:
        """Refresh ``fct_sales``. Existing lines keep their product attributes unless the product may have changed."""
        table = self._draft.table("fct_sales")
        if changes is None:
            self._write_sales(self._layers.lines_with_products())
            return
        existing_df = table.read(changes.days).select(
            *schemas.SALE.names, "transaction_tier", *gold.PRODUCT_ATTRIBUTES
        )
        to_enrich_df = changes.lines.arrivals()
        if changes.products is not None:
            restated_df, existing_df = split_by_bloom_filter(
                existing_df, changes.products, ["product_id"]
            )
            to_enrich_df = to_enrich_df.unionByName(
                restated_df.drop(*gold.PRODUCT_ATTRIBUTES), allowMissingColumns=True
            )
        lines_df = gold.with_products(
            to_enrich_df, self._layers.stg_products()
        ).unionByName(existing_df, allowMissingColumns=True)
        self._write_sales(
            changes.lines.settled(lines_df, table.layout), changes.days, dealt=True
        )

    def _write_sales(
        self,
        lines_df: DataFrame,
        days: Collection[str] | None = None,
        dealt: bool = False,
    ) -> None:
        """Enrich and write sale lines, repartitioning them first if the stores table is small enough to broadcast."""
        stores_df = self._layers.stg_stores()
        layout = self._draft.table("fct_sales").layout
        if stores_df.count() > _MAX_BROADCAST_STORES:
            self._write("fct_sales", gold.enrich_sales(lines_df, stores_df), days)
        else:
            if not dealt:
                lines_df = layout.deal(
                    lines_df,
                    self._layers.raw(SALES_TABLE).select(
                        layout.day, *layout.cluster_by
                    ),
                )
            tier = rules.transaction_tier(col("total_amount"), self._basis.limits)
            lines_df = lines_df.withColumn("transaction_tier", tier)
            self._write(
                "fct_sales",
                gold.enrich_sales(lines_df, stores_df.hint("broadcast")),
                days,
                dealt=True,
            )

    def _daily_sales(self, changes: SalesChanges | None) -> None:
        """Re-aggregate changed days from ``fct_sales``, since distinct counts cannot be updated incrementally."""
        days = changes and changes.days
        summary_df = gold.fct_daily_sales(
            self._draft.table("fct_sales").read(days), self._run_ts
        )
        self._write(
            "fct_daily_sales",
            split_distinct_counts(summary_df, gold.DAILY_GRAIN, gold.DAILY_COUNTS),
            days,
        )

    def _buyer_days(self, changes: SalesChanges | None) -> None:
        """Append changes as signed deltas, so the table can be updated without reading it."""
        if changes is None:
            self._write(BUYER_DAYS, facts.buyer_days(self._stored_lines()))
        else:
            self._draft.table(BUYER_DAYS).append(
                facts.buyer_days(changes.lines.moved), self._note
            )

    def _buyer_totals(self, changes: SalesChanges | None) -> None:
        if changes is None:
            totals_df = facts.buyer_totals(self._stored_lines())
        else:
            buyer_days_table = self._draft.table(BUYER_DAYS)
            totals_df = facts.update_buyer_totals(
                self._draft.read(BUYER_TOTALS),
                changes.lines,
                buyer_days_table,
                self._store,
            )
        self._write(BUYER_TOTALS, totals_df)

    def _stored_lines(self) -> DataFrame:
        return gold.deduplicate_sale_lines(
            self._draft.read("fct_sales"), self._layers.stg_stores()
        )

    def _customers(self) -> None:
        """Rebuild ``dim_customer`` in full from the buyer totals, as every customer's recency changes with the date."""
        as_of = self._basis.as_of
        limits = self._basis.limits
        records_df = self._layers.raw("raw_customers")
        ids_df = records_df.select("customer_id")
        if self._basis.follows_feed:
            feed_df = self._layers.raw("customer_feed")
            records_df = apply_change_feed(records_df, feed_df)
            ids_df = ids_df.union(feed_df.select("customer_id"))
        metrics_df = facts.lifetime_metrics(self._draft.read(BUYER_TOTALS), as_of)
        customers_df = silver.stg_customers(records_df, as_of, limits)
        segmented_df = gold.build_segmented_customers(
            customers_df, metrics_df, self._run_ts, limits
        )
        self._write(
            "dim_customer",
            self._draft.table("dim_customer").layout.deal(segmented_df, ids_df),
            dealt=True,
        )

    def _inventory(self) -> None:
        """Refresh ``fct_inventory``. The date is part of the key, so a partition depends only on that day's bronze rows."""
        table = self._draft.table("fct_inventory")
        inventory_df = self._layers.raw("raw_inventory")
        if not (
            old_inputs := get_reusable_inputs(self._draft, "fct_inventory", self._basis)
        ):
            # Files are clustered by the key, so a single shuffle covers both repartitioning and deduplication.
            repartitioned_df = table.layout.deal(
                silver.drop_unidentified_stock(inventory_df)
            )
            self._write(
                "fct_inventory",
                replace(self._layers, raw=lambda _: repartitioned_df).fct_inventory(),
                dealt=True,
            )
            return
        diff_df = self._basis.snapshot.differing_rows(
            old_inputs.snapshot, "raw_inventory"
        )
        affected_days = table.partitions_of(silver.drop_unidentified_stock(diff_df))
        new_df = self._store(
            replace(
                self._layers,
                raw=lambda _: inventory_df.filter(table.within(affected_days)),
            ).fct_inventory()
        )
        compare_columns = new_df.drop("snapshot_date", "_updated_at").columns
        changed_days = table.partitions_of(
            facts.changed_ids(
                table.read(affected_days), new_df, "snapshot_date", *compare_columns
            )
        )
        self._write(
            "fct_inventory", new_df.filter(table.within(changed_days)), changed_days
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        days: Collection[str] | None = None,
        dealt: bool = False,
    ) -> None:
        table = (
            self._draft.table(name).for_dealt_rows()
            if dealt
            else self._draft.table(name)
        )
        if days is None:
            table.replace(df, note=self._note)
        else:
            table.replace_partitions(df, days, note=self._note)


def get_source_tables(name: str, follows_feed: bool) -> tuple[str, ...]:
    """Return the bronze source tables of a gold table."""
    return _SOURCE_TABLES[name] + (
        ("customer_feed",) if follows_feed and name == "dim_customer" else ()
    )


def with_dependencies(table_names: Collection[str]) -> set[str]:
    """Return the given gold tables and their upstream dependencies."""
    return {
        required
        for name in table_names
        for required in (name, *_DEPENDENCIES.get(name, ()))
    }


def get_reusable_inputs(
    tables: VersionedTables, name: str, target: BuildInputs
) -> BuildInputs | None:
    """Return a table's recorded build inputs, or None if the rules changed or one of its bronze loads is missing."""
    recorded = tables.basis(name)
    is_reusable = (
        recorded
        and recorded.limits == target.limits
        and target.snapshot.continues(recorded.snapshot, _SOURCE_TABLES[name])
    )
    return recorded if is_reusable else None


def amend(
    warehouse: Warehouse,
    table_names: Collection[str],
    get_inputs: Callable[[VersionedTables], BuildInputs],
    run_ts: datetime,
) -> None:
    """Refresh the given live tables in one commit, to the build inputs that ``get_inputs`` derives from their state.

    If another job modifies one of them concurrently, the refresh is retried on top of that job's commit.
    """
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        with warehouse.builds.draft() as draft, scratch_tables(
            warehouse.spark
        ) as store:
            IncrementalRefresher(draft, get_inputs(draft), run_ts, store).advance(
                table_names
            )
            try:
                warehouse.builds.amend(draft)
                return
            except ConcurrentBuildError:
                if attempt == _MAX_ATTEMPTS:
                    raise


def standing_basis(bronze: Bronze, tables: VersionedTables) -> BuildInputs:
    """Return build inputs with the current bronze snapshot and the as-of date and rules of the tables' last build."""
    snapshot = Snapshot.of(bronze)
    recorded_inputs = filter(
        None, map(tables.basis, (*_DATE_DEPENDENT_TABLES, *_SOURCE_TABLES))
    )
    return replace(next(recorded_inputs, BuildInputs(snapshot)), snapshot=snapshot)


def catch_up(
    bronze: Bronze,
    warehouse: Warehouse,
    run_ts: datetime,
    table_names: Collection[str] = (),
) -> None:
    """Refresh the given gold tables (by default, all live tables) to the current bronze snapshot."""
    amend(
        warehouse,
        table_names or warehouse.builds.live().tables,
        partial(standing_basis, bronze),
        run_ts,
    )


def merge_batch(
    bronze: Bronze,
    warehouse: Warehouse,
    name: str,
    run_ts: datetime,
    loads: Collection[str] | None = None,
    before: datetime | None = None,
) -> None:
    """Merge bronze loads into a fact table, optionally only rows loaded before a cutoff. Earlier merges are retained."""

    def get_inputs(tables: VersionedTables) -> BuildInputs:
        current = standing_basis(bronze, tables)
        recorded = {
            table: get_reusable_inputs(tables, table, current)
            for table in with_dependencies([name])
            if table in tables.versions
        }
        if not all(recorded.values()):
            return current
        merged_snapshots = [inputs.snapshot for inputs in recorded.values()]
        return replace(
            current,
            snapshot=current.snapshot.partly(
                _SOURCE_TABLES[name][0], merged_snapshots, loads, before
            ),
        )

    amend(warehouse, [name], get_inputs, run_ts)


def merge_in_batches(
    bronze: Bronze,
    warehouse: Warehouse,
    name: str,
    run_ts: datetime,
    cutoffs: Sequence[datetime],
) -> DataFrame:
    """Merge all pending rows into a fact table and return it. Cutoffs only split them into separately committed batches."""
    for cutoff in (*sorted(map(aware, cutoffs)), None):
        merge_batch(bronze, warehouse, name, run_ts, before=cutoff)
    return warehouse.read(name)


def _without_source_system(raw: Callable[[str], DataFrame], name: str) -> DataFrame:
    """Read a raw table, nulling out ``_source_system`` for sales and inventory to avoid shuffling it.

    No fact table includes it, and as the last column it only breaks ties between otherwise identical versions.
    """
    df = raw(name)
    return (
        df.withColumn("_source_system", lit(None).cast("string"))
        if name in (SALES_TABLE, "raw_inventory")
        else df
    )
