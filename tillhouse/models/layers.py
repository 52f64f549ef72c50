"""Bind the models to a bronze layer or to the gold tables materialized from it."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.models import gold, history, silver
from tillhouse.models.builds import VersionedTables
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.grouping import repartition_unless_skewed, is_hot_key
from tillhouse.settings import AS_OF, RUN_TS, THRESHOLDS, Thresholds
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.withdrawals import is_withdrawn

SILVER_VIEWS = (
    "stg_transactions",
    "stg_customers",
    "stg_products",
    "stg_stores",
    "stg_inventory",
)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a non-materialized temp view and return it. Other sessions can read it from ``global_temp``."""
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.table(name)


def publish_silver_view(
    bronze: Bronze, view_name: str, as_of: date = AS_OF, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Publish a silver model as a view that picks up new bronze loads on every read."""

    def read_live_table(name: str) -> DataFrame:
        return (
            bronze.table(name)
            .live()
            .filter(f"NOT {is_withdrawn(bronze.withdrawn(name))}")
        )

    return publish_view(
        getattr(Layers(read_live_table, as_of, limits=limits), view_name)(), view_name
    )


@dataclass(frozen=True)
class Layers:
    """Expose each model as a lazy DataFrame. ``raw`` resolves a raw table name to its DataFrame."""

    raw: Callable[[str], DataFrame]
    as_of: date = AS_OF
    run_ts: datetime = RUN_TS
    limits: Thresholds = THRESHOLDS

    @staticmethod
    def over(
        spark: SparkSession,
        source: str,
        as_of: date = AS_OF,
        run_ts: datetime = RUN_TS,
        limits: Thresholds = THRESHOLDS,
        warehouse: str | None = None,
    ) -> "Layers":
        """Create the models over the current bronze data at ``source``, reading gold from ``warehouse`` if given."""
        layers = Layers(Bronze(spark, source).accepted, as_of, run_ts, limits)
        return layers.served_from(Warehouse(spark, warehouse)) if warehouse else layers

    def served_from(self, warehouse: Warehouse) -> "StoredLayers":
        """Return a copy that reads gold tables from the warehouse's current live build."""
        return StoredLayers(
            self.raw, self.as_of, self.run_ts, self.limits, stored=warehouse.gold()
        )

    def by_order(self) -> "Layers":
        """Return a copy with transactions repartitioned by order, unless the key is skewed.

        Deduplication and order-level aggregations then share a single shuffle.
        """
        sales = repartition_unless_skewed(
            self.raw("raw_transactions"), "transaction_id"
        )
        return replace(
            self,
            raw=lambda name: sales if name == "raw_transactions" else self.raw(name),
        )

    def stg_transactions(self) -> DataFrame:
        return silver.stg_transactions(self.raw("raw_transactions"), self.limits)

    def stg_customers(self) -> DataFrame:
        return silver.stg_customers(self.raw("raw_customers"), self.as_of, self.limits)

    def stg_products(self) -> DataFrame:
        return silver.stg_products(self.raw("raw_products"), self.limits)

    def stg_stores(self) -> DataFrame:
        return silver.stg_stores(self.raw("raw_stores"), self.as_of)

    def stg_inventory(self) -> DataFrame:
        return silver.stg_inventory(self.raw("raw_inventory"))

    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(
            self.stg_customers(),
            self.stg_transactions(),
            self.as_of,
            self.run_ts,
            self.limits,
        )

    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.stg_products(), self.run_ts)

    def dim_store(self) -> DataFrame:
        return gold.dim_store(self.stg_stores(), self.run_ts)

    def fct_sales(self) -> DataFrame:
        return gold.fct_sales(
            self.stg_transactions(), self.stg_products(), self.stg_stores()
        )

    def fct_daily_sales(self) -> DataFrame:
        return gold.fct_daily_sales(self.fct_sales(), self.run_ts)

    def fct_inventory(self) -> DataFrame:
        return gold.fct_inventory(self.stg_inventory(), self.run_ts, self.limits)

    def customer_history(self) -> DataFrame:
        return history.customer_history(
            history.bronze_events(self.raw("raw_customers"))
        )

    def lines(self) -> DataFrame:
        """Return the valid sale lines without label columns."""
        return silver.sale_lines(self.raw("raw_transactions"))

    def labelled_lines(self) -> DataFrame:
        """Return the valid sale lines with payment method, channel and currency."""
        return self.stg_transactions()

    def lines_with_products(self) -> DataFrame:
        """Return ``stg_transactions`` joined with product attributes.

        ``product_id`` is part of the line key, so deduplication and the join share one shuffle and sort.
        Hot product keys that would overload a task are handled separately, with a shuffle for each step.
        """
        raw_lines = self.raw("raw_transactions")
        products = self.stg_products()
        is_hot_product = is_hot_key(raw_lines, "product_id")
        skewed_lines = gold.with_products(
            silver.stg_transactions(raw_lines.filter(is_hot_product), self.limits),
            products,
        )
        by_product = raw_lines.filter(~is_hot_product).repartition("product_id")
        non_skewed_lines = silver.stg_transactions(
            by_product, self.limits, ("product_id", "transaction_id")
        )
        return skewed_lines.unionByName(
            gold.with_products(non_skewed_lines, products, gathered=True)
        )

    def sales(self) -> DataFrame:
        """Return the ``fct_sales`` rows without label columns or date parts."""
        return gold.join_stores(
            gold.join_products(self.lines(), self.stg_products()), self.stg_stores()
        )

    def current_stores(self) -> DataFrame:
        """Return the latest record for each store, for reports that must not double-count stores."""
        return silver.stg_stores(
            silver.get_latest_records(self.raw("raw_stores"), "store_id"), self.as_of
        )

    def latest_stock(self) -> DataFrame:
        """Return ``fct_inventory`` for the latest snapshot date, deduplicating only that date's rows."""
        snapshots = silver.drop_unidentified_stock(self.raw("raw_inventory"))
        latest_snapshots = snapshots.filter(
            col("snapshot_date") == self.last_stock_day().scalar()
        )
        return gold.fct_inventory(
            silver.stg_inventory(latest_snapshots), self.run_ts, self.limits
        )

    def last_stock_day(self) -> DataFrame:
        """Return a single-row DataFrame with the latest snapshot date in ``fct_inventory``."""
        return self._stock_dates().agg(F.max("snapshot_date"))

    def lines_since_stocktaking(self) -> DataFrame:
        """Return valid sale lines on or after the first ``fct_inventory`` date; earlier ones cannot match a snapshot."""
        min_snapshot_date = self._stock_dates().agg(F.min("snapshot_date"))
        return self.lines().filter(
            col("transaction_date") >= min_snapshot_date.scalar()
        )

    def _stock_dates(self) -> DataFrame:
        """Return the inventory snapshot dates, which can be read without deduplication."""
        return silver.drop_unidentified_stock(self.raw("raw_inventory")).select(
            "snapshot_date"
        )


@dataclass(frozen=True)
class StoredLayers(Layers):
    """Serve gold models from a materialized warehouse build, while silver models still read from bronze.

    Sales and inventory need no further deduplication, and date filters benefit from partition pruning.
    """

    stored: VersionedTables = field(kw_only=True)

    def by_order(self) -> "Layers":
        return self

    def dim_customer(self) -> DataFrame:
        return self.stored.read("dim_customer")

    def dim_product(self) -> DataFrame:
        return self.stored.read("dim_product")

    def dim_store(self) -> DataFrame:
        return self.stored.read("dim_store")

    def fct_sales(self) -> DataFrame:
        return self.stored.read("fct_sales")

    def fct_daily_sales(self) -> DataFrame:
        return self.stored.read("fct_daily_sales")

    def fct_inventory(self) -> DataFrame:
        return self.stored.read("fct_inventory")

    def lines(self) -> DataFrame:
        return self.labelled_lines().drop(*silver.SALE_LABEL_COLUMNS)

    def labelled_lines(self) -> DataFrame:
        return gold.deduplicate_sale_lines(self.fct_sales(), self.stg_stores())

    def sales(self) -> DataFrame:
        return self.fct_sales()

    def latest_stock(self) -> DataFrame:
        return self.fct_inventory().filter(
            col("snapshot_date") == self.last_stock_day().scalar()
        )

    def _stock_dates(self) -> DataFrame:
        return self.fct_inventory().select("snapshot_date")
