"""Streaming alerts derived from inventory snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tillhouse.functions.dates import MICROS_PER_HOUR, period_number
from tillhouse.functions.rules import ALERT_STATUSES
from tillhouse.models import gold, silver
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import LOAD_TIME
from tillhouse.plans.changes import ChangeLog, added
from tillhouse.scratch import materialize
from tillhouse.session import cached
from tillhouse.sources import schemas
from tillhouse.sources.schemas import DATE, INSTANT, TEXT
from tillhouse.sources.tables import TableLayout

STORE_PRODUCT_KEY = ["store_id", "product_id"]

_STOCK_LEVEL_COLUMNS = (
    "snapshot_date",
    "inventory_status",
    "stock_on_hand",
    "reorder_point",
)

_FLAGGED_SALE_SCHEMA = schemas.record(
    transaction_id=TEXT, product_id=TEXT, store_id=TEXT, transaction_date=DATE
)
_EVENT_SCHEMA = schemas.record(
    **{field.name: field.dataType for field in _FLAGGED_SALE_SCHEMA},
    _ingested_at=INSTANT
)
_STOCKOUT_JOIN_KEY = ["transaction_date", *STORE_PRODUCT_KEY]


class ReorderAlerts:
    """Tracks the latest snapshot per store and product, with the alert start date if low or out of stock.

    In-order snapshots update the stored state incrementally. History is reread only for keys with
    corrected or late-arriving snapshots, from a change log sorted by product and store.
    """

    def __init__(self, warehouse: Warehouse):
        sort_columns = ("product_id", "store_id", "snapshot_date")
        self.log = ChangeLog(
            warehouse.spark,
            warehouse.path("alert_changes"),
            schemas.BRONZE["raw_inventory"],
            sort_columns,
        )
        self.table = warehouse.table(
            "stock_alerts",
            TableLayout(cluster_by=("product_id", "store_id"), keyed=True),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Open, update and clear alerts for a batch of bronze inventory snapshots."""
        self.log.record(drop_null_keys(batch_df, *schemas.SNAPSHOT_KEY))
        for batch_number, changes in self.log.pending(self.table):
            stock_levels = _get_stock_levels(added(changes))
            if self.table.exists():
                stock_levels = self._continued(stock_levels)
            with cached(_get_latest_stock_levels(stock_levels)) as latest_levels:
                self.table.merge(
                    latest_levels, STORE_PRODUCT_KEY, latest_levels, batch_number
                )

    def open_alerts(self) -> DataFrame:
        """Return the store-product pairs that are currently low or out of stock."""
        return self.table.read().filter(isnotnull("alert_since"))

    def _continued(self, new_levels: DataFrame) -> DataFrame:
        """Combine new snapshots with the history needed to compute each key's alert start date."""
        first_new_dates = new_levels.groupBy(*STORE_PRODUCT_KEY).agg(
            F.min("snapshot_date").alias("first_new")
        )
        stored_state = materialize(
            self.table.read_keys(new_levels.select(*STORE_PRODUCT_KEY)).join(
                first_new_dates, STORE_PRODUCT_KEY
            )
        )
        is_in_order = col("first_new") > col("snapshot_date")
        active_alerts = stored_state.filter(
            is_in_order & isnotnull("alert_since")
        ).withColumn("snapshot_date", col("alert_since"))
        stock_levels = new_levels.union(
            active_alerts.select(*STORE_PRODUCT_KEY, *_STOCK_LEVEL_COLUMNS)
        )
        revised_keys = stored_state.filter(~is_in_order).select(*STORE_PRODUCT_KEY)
        if revised_keys.isEmpty():
            return stock_levels
        return stock_levels.join(revised_keys, STORE_PRODUCT_KEY, "anti").union(
            _get_stock_levels(self.log.newest(revised_keys))
        )


def _get_stock_levels(snapshot_versions: DataFrame) -> DataFrame:
    return gold.with_stock_status(silver.clean_stock(snapshot_versions)).select(
        *STORE_PRODUCT_KEY, *_STOCK_LEVEL_COLUMNS
    )


def _get_latest_stock_levels(stock_levels: DataFrame) -> DataFrame:
    snapshot_date = col("snapshot_date")
    last_non_alert_date = F.max(
        when(~col("inventory_status").isin(*ALERT_STATUSES), snapshot_date)
    ).over(Window.partitionBy(*STORE_PRODUCT_KEY))
    return (
        stock_levels.withColumn(
            "in_alert", coalesce(snapshot_date > last_non_alert_date, lit(True))
        )
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.max(struct(*_STOCK_LEVEL_COLUMNS)).alias("latest"),
            F.min(when(col("in_alert"), snapshot_date)).alias("alert_since"),
        )
        .select(*STORE_PRODUCT_KEY, "latest.*", "alert_since")
    )


def union_sales_and_stockouts(raw_sales: DataFrame, raw_stock: DataFrame) -> DataFrame:
    """Union sales and stockouts into one event stream.

    Stockout events have a null transaction ID and are dated the day after their snapshot.
    """
    sales = drop_null_keys(
        raw_sales.filter(col("quantity") > 0), *_EVENT_SCHEMA.names
    ).select(*_EVENT_SCHEMA.names)
    day_after = date_add("snapshot_date", 1)
    stockouts = raw_stock.filter(col("stock_on_hand") == 0).withColumn(
        "transaction_date", day_after
    )
    valid_stockouts = drop_null_keys(stockouts, *_STOCKOUT_JOIN_KEY, LOAD_TIME).select(
        *_STOCKOUT_JOIN_KEY, LOAD_TIME
    )
    return sales.unionByName(valid_stockouts, allowMissingColumns=True)


class StockoutSales:
    """Flags sales of a product on the day after its store reported it out of stock.

    Either side may arrive first and arbitrarily late, so a stream-stream join would need unbounded
    state. Both sides are stored in tables clustered by date instead. New sales are joined to the
    stored stockouts for the same dates, and new stockouts to the stored sales.
    """

    def __init__(self, warehouse: Warehouse, max_hours_apart: int = 168):
        layout = TableLayout(cluster_by=tuple(_STOCKOUT_JOIN_KEY), keyed=True)
        self.flags = warehouse.table("sales_during_stockout", layout)
        self._sales = warehouse.table("sighted_sales", layout)
        self._stockouts = warehouse.table("sighted_stockouts", layout)
        self._reach = max_hours_apart * MICROS_PER_HOUR

    def store(self, events: DataFrame) -> None:
        """Store a batch of events and append newly flagged sales. Replaying a batch adds no duplicate flags."""
        with cached(events.distinct()) as events:
            sales = events.filter(isnotnull("transaction_id"))
            stockouts = events.filter(isnull("transaction_id"))
            self._stockouts.append(stockouts)
            matched_sales = self._matches(
                sales, self._stockouts.read_keys(sales.select("transaction_date"))
            )
            if self._sales.exists():
                stored_sales = self._sales.read_keys(
                    stockouts.select(*_STOCKOUT_JOIN_KEY)
                )
                matched_sales = matched_sales.union(
                    self._matches(stored_sales, stockouts)
                )
            new_flags = materialize(matched_sales.distinct())
            if self.flags.exists():
                new_flags = new_flags.join(
                    self.flags.read_keys(new_flags), _FLAGGED_SALE_SCHEMA.names, "anti"
                )
            self.flags.append(new_flags)
            self._sales.append(sales)

    def _matches(self, sales: DataFrame, stockouts: DataFrame) -> DataFrame:
        """Return sales loaded within `max_hours_apart` hours of a matching stockout.

        Stockouts are aggregated to their min and max load time per join key and time bucket, so each
        sale is compared with at most three rows.
        """
        load_micros = unix_micros(LOAD_TIME)
        time_bucket = period_number(LOAD_TIME, self._reach)
        stockout_ranges = (
            stockouts.groupBy(*_STOCKOUT_JOIN_KEY, time_bucket.alias("period"))
            .agg(
                (F.min(load_micros) - self._reach).alias("reach_from"),
                (F.max(load_micros) + self._reach).alias("reach_to"),
            )
            .withColumn(
                "period", explode(sequence(col("period") - 1, col("period") + 1))
            )
        )
        is_in_range = load_micros.between(col("reach_from"), col("reach_to"))
        sales = sales.withColumn("period", time_bucket)
        return lookup_join(
            sales, stockout_ranges, [*_STOCKOUT_JOIN_KEY, "period"], "semi", is_in_range
        ).select(*_FLAGGED_SALE_SCHEMA.names)
