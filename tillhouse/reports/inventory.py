"""Inventory reports. ``snapshots`` holds inventory fact rows; ``latest_snapshot`` holds those for the latest date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    isnull,
    lag,
    last,
    lit,
    percentile,
    unix_date,
    when,
)

from tillhouse.functions import dates, measures, rules
from tillhouse.functions.money import (
    TOTAL,
    coalesce_zero,
    safe_divide,
    rounded_ratio,
    total,
)
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.settings import THRESHOLDS, Thresholds

STORE_PRODUCT_KEY = ("store_id", "product_id")

_SUPPLY_WINDOW_DAYS = 28
_FRESH_DAYS, _SLOW_DAYS = 30, 90


def inventory_health(latest_snapshot: DataFrame) -> DataFrame:
    """Count store-product pairs by inventory status, highest count first."""
    pair_count = col("product_store_combos")
    status_counts = latest_snapshot.groupBy("inventory_status").agg(
        measures.row_count().alias("product_store_combos")
    )
    share = rounded_ratio(
        pair_count * 100, F.sum(pair_count).over(Window.partitionBy(lit(0))), 1
    )
    return status_counts.withColumn("pct", share).orderBy(
        pair_count.desc(), "inventory_status"
    )


def reorder_alerts(latest_snapshot: DataFrame) -> DataFrame:
    """Return out-of-stock and low-stock store-product pairs, including those with stock on order."""
    return latest_snapshot.filter(
        col("inventory_status").isin(*rules.ALERT_STATUSES)
    ).select(
        *(*STORE_PRODUCT_KEY, "snapshot_date", "inventory_status"),
        *("stock_on_hand", "stock_on_order", "reorder_point", "days_since_last_sale"),
    )


def days_of_supply(
    latest_snapshot: DataFrame, lines: DataFrame, latest_date_df: DataFrame
) -> DataFrame:
    """Calculate days of supply per store and product from sales in the 28 days up to the single date in ``latest_date_df``."""
    age_days = datediff(latest_date_df.scalar(), "transaction_date")
    recent_sales = (
        lines.filter(age_days.between(0, _SUPPLY_WINDOW_DAYS - 1))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(measures.units().alias("units_28d"))
    )
    supply_days = (
        _sellable_stock().cast("double") * _SUPPLY_WINDOW_DAYS / col("units_28d")
    )
    return latest_snapshot.join(recent_sales, list(STORE_PRODUCT_KEY), "left").select(
        *STORE_PRODUCT_KEY,
        "stock_on_hand",
        coalesce("units_28d", lit(0)).alias("units_28d"),
        supply_days.alias("days_of_supply"),
    )


def stockout_spells(snapshots: DataFrame, latest_date_df: DataFrame) -> DataFrame:
    """Find runs of consecutive stockout days per store and product, flagging those ending on the latest date as ongoing."""
    row_number = F.row_number().over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("snapshot_date")
    )
    return (
        drop_null_keys(snapshots, "snapshot_date")
        .filter("is_stockout")
        .withColumn("spell", unix_date("snapshot_date") - row_number)
        .groupBy(*STORE_PRODUCT_KEY, "spell")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            measures.row_count().alias("days"),
        )
        .withColumn("is_ongoing", col("end_date") == latest_date_df.scalar())
        .drop("spell")
    )


def lost_sales(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate revenue lost to stockouts per store and product, using average revenue on in-stock days."""
    in_stock = col("stock_on_hand") > 0
    store_product_totals = (
        _with_daily_sales(snapshots, lines)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            count_if("is_stockout").alias("stockout_days"),
            count_if(in_stock).alias("in_stock_days"),
            coalesce_zero(total(when(in_stock, col("revenue")))).alias(
                "in_stock_revenue"
            ),
        )
    )
    lost_revenue = safe_divide(
        col("in_stock_revenue") * col("stockout_days"), col("in_stock_days")
    )
    return store_product_totals.filter(col("stockout_days") > 0).withColumn(
        "lost_revenue", lost_revenue
    )


def inventory_aging(latest_snapshot: DataFrame, products: DataFrame) -> DataFrame:
    """Value each store's inventory at cost, banded by days since the product last sold in that store."""
    days_since_sale = col("days_since_last_sale")
    band_conditions = {
        "unknown": days_since_sale.isNull(),
        "fresh": days_since_sale <= _FRESH_DAYS,
        "slow": days_since_sale <= _SLOW_DAYS,
    }
    age_band = rules.first_match(band_conditions, "dead")
    costs = products.select("product_id", "unit_cost")
    stock_with_costs = lookup_join(
        latest_snapshot.filter(col("stock_on_hand") > 0), costs, ["product_id"]
    )
    return stock_with_costs.groupBy("store_id", age_band.alias("age_band")).agg(
        measures.row_count().alias("products"),
        F.sum("stock_on_hand").alias("units"),
        coalesce_zero(total(col("stock_on_hand") * col("unit_cost"))).alias(
            "stock_value"
        ),
        count_if(isnull("unit_cost")).alias("uncosted_products"),
    )


def inventory_turnover(
    snapshots: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Calculate turnover per month and category as cost of goods sold divided by average inventory value."""
    costs = drop_null_keys(products, "unit_cost").select(
        "product_id", "category_l1", "unit_cost"
    )
    daily_inventory = lookup_join(
        _with_daily_sales(drop_null_keys(snapshots, "stock_on_hand"), lines),
        costs,
        ["product_id"],
        "inner",
    )
    stock_value = total(_sellable_stock() * col("unit_cost"))
    monthly_totals = daily_inventory.groupBy(
        dates.month_start("snapshot_date").alias("month_start"), "category_l1"
    ).agg(
        safe_divide(stock_value, count_distinct("snapshot_date")).alias(
            "avg_stock_value"
        ),
        coalesce_zero(total(col("units") * col("unit_cost"))).alias("cost_of_sales"),
    )
    return monthly_totals.withColumn(
        "turnover", safe_divide(col("cost_of_sales"), col("avg_stock_value"))
    )


def inventory_shrinkage(
    silver_snapshots: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Calculate stock loss not explained by sales per store and product; negative values are unexplained gains.

    A day is compared only if ``silver_snapshots`` has a stock count for both that day and the
    previous day, neither count is negative, and no delivery was received that day.
    """
    store_product_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(
        "snapshot_date"
    )
    snapshot_date = col("snapshot_date")
    stock = col("stock_on_hand")
    is_comparable = (
        date_add(lag(snapshot_date).over(store_product_window), 1) == snapshot_date
    ) & ~col("last_received_date").eqNullSafe(snapshot_date)
    stock_decreases = silver_snapshots.filter(stock >= 0).withColumn(
        "fall", when(is_comparable, lag(stock).over(store_product_window) - stock)
    )
    units_sold = coalesce("units", lit(0))
    shrinkage = (
        _with_daily_sales(drop_null_keys(stock_decreases, "fall"), lines)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            measures.row_count().alias("days_compared"),
            F.sum(units_sold).alias("units_sold"),
            F.sum(col("fall") - units_sold).alias("missing_units"),
        )
    )
    shrinkage_with_costs = lookup_join(
        shrinkage, products.select("product_id", "unit_cost"), ["product_id"]
    )
    missing_value = (col("missing_units") * col("unit_cost")).cast(TOTAL)
    return shrinkage_with_costs.select(
        *shrinkage.columns, missing_value.alias("missing_value")
    )


def supplier_lead_times(silver_snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize order-to-delivery lead times in days per supplier, inferred from ``silver_snapshots``.

    An order is treated as placed on the first snapshot with stock on order after one without. It is delivered
    when a snapshot again has no stock on order and shows a receipt since the previous snapshot.
    """
    store_product_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(
        "snapshot_date"
    )
    snapshot_date = col("snapshot_date")
    received_date = col("last_received_date")
    has_open_order = col("stock_on_order") > 0
    had_open_order = lag(has_open_order).over(store_product_window)
    order_events = drop_null_keys(silver_snapshots, "snapshot_date").withColumns(
        {
            "placed": when(has_open_order & ~had_open_order, snapshot_date),
            "arrived": when(
                had_open_order
                & ~has_open_order
                & (received_date > lag(snapshot_date).over(store_product_window))
                & (received_date <= snapshot_date),
                received_date,
            ),
        }
    )
    deliveries = order_events.select(
        "product_id",
        dates.elapsed_days(F.max("placed").over(store_product_window), "arrived").alias(
            "days"
        ),
    )
    suppliers = products.select("product_id", "supplier_id")
    return (
        lookup_join(
            drop_null_keys(deliveries, "days"), suppliers, ["product_id"], "inner"
        )
        .groupBy("supplier_id")
        .agg(
            measures.row_count().alias("deliveries"),
            avg("days").alias("mean_lead_days"),
            percentile("days", 0.9).alias("p90_lead_days"),
            F.max("days").alias("max_lead_days"),
        )
    )


def stock_transfers(
    latest_snapshot: DataFrame, stores: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Propose transfers from overstocked to understocked stores in the same region, largest quantities first.

    Running totals of surplus and shortfall are sorted together, and each interval between consecutive
    totals is one transfer. This avoids a cross join between source and destination stores.
    """
    stock = col("stock_on_hand")
    is_overstocked = col("inventory_status") == "overstock"
    quantity = when(
        is_overstocked, stock - rules.overstock_level(thresholds)
    ).otherwise(col("reorder_point") + 1 - stock)
    candidates = (
        lookup_join(
            latest_snapshot,
            stores.filter(is_non_empty("region")).select("store_id", "region"),
            ["store_id"],
            "inner",
        )
        .filter(col("inventory_status") != "healthy")
        .select(
            "product_id",
            "region",
            "store_id",
            is_overstocked.alias("is_giver"),
            quantity.alias("amount"),
        )
        .filter(col("amount") > 0)
    )
    product_region_window = Window.partitionBy("product_id", "region")
    allocation_window = Window.partitionBy("product_id", "region", "is_giver").orderBy(
        desc("amount"), "store_id"
    )
    running_totals = candidates.withColumn(
        "end", F.sum("amount").over(allocation_window)
    )

    def get_next_store_id(condition: Column) -> Column:
        return last(when(condition, col("store_id")), ignorenulls=True).over(
            product_region_window.orderBy(desc("end"))
        )

    transfers = running_totals.select(
        "product_id",
        get_next_store_id(col("is_giver")).alias("from_store_id"),
        get_next_store_id(~col("is_giver")).alias("to_store_id"),
        "region",
        (
            col("end")
            - lag("end", default=0).over(product_region_window.orderBy("end"))
        ).alias("units"),
    )
    return drop_null_keys(transfers, "from_store_id", "to_store_id").filter(
        col("units") > 0
    )


def _sellable_stock() -> Column:
    """Return stock on hand with negative values clamped to 0, preserving nulls."""
    return when(col("stock_on_hand") < 0, 0).otherwise(col("stock_on_hand"))


def _with_daily_sales(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join daily store-product units and revenue to snapshots with a non-null date; both are null without sales."""
    daily_sales = lines.groupBy(
        col("transaction_date").alias("snapshot_date"), *STORE_PRODUCT_KEY
    ).agg(measures.units().alias("units"), measures.revenue().alias("revenue"))
    return drop_null_keys(snapshots, "snapshot_date").join(
        daily_sales, ["snapshot_date", *STORE_PRODUCT_KEY], "left"
    )
