"""Jobs that each compute a single report.

By default, a job derives its inputs from the bronze layer at ``source``, so it reflects the latest data.
Given a prebuilt ``warehouse``, it reads the stored fact and dimension tables instead, which is much cheaper.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import jobs as build
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans.rebuild import get_or_build_warehouse
from tillhouse.reports import (
    baskets,
    customers,
    estimates,
    identity,
    inventory,
    metrics,
    products,
    sales,
)
from tillhouse.settings import AS_OF, CLOSE_DATE


def revenue_by_region(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return orders, revenue, profit and margin per sales region, highest revenue first."""
    return sales.revenue_by_region(
        Layers.over(spark, source, warehouse=warehouse).by_order().sales()
    )


def recent_sales(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    days: int = 30,
    store: str | None = None,
    product: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return recent sales, optionally filtered by store or product. Only partitions in the date range are read."""
    sales_table = Warehouse(spark, warehouse).table("fct_sales")
    if not warehouse:
        sales_table.replace(Layers.over(spark, source).fct_sales())
    partition_dates = {
        (as_of - timedelta(days_ago)).isoformat() for days_ago in range(days + 1)
    }
    return sales.recent_sales(
        sales_table.read(partition_dates), as_of, days, store, product
    )


def sales_trend(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return revenue, profit and units per day from the stored daily summary."""
    daily_sales = (
        Warehouse(spark, warehouse).read("fct_daily_sales")
        if warehouse
        else build.fct_daily_sales(spark, source)
    )
    return sales.sales_trend(daily_sales)


def category_margin_rollup(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up revenue, profit and margin to every level of the category hierarchy."""
    layers = Layers.over(spark, source, warehouse=warehouse).by_order()
    return sales.category_margin_rollup(layers.lines(), layers.dim_product())


def geography_rollup(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up orders, customers, revenue and profit by region, country and city."""
    return sales.geography_rollup(
        Layers.over(spark, source, warehouse=warehouse).by_order().sales()
    )


def channel_payment_cube(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate sales and discounts by channel, payment method and currency, with all subtotals."""
    return sales.channel_payment_cube(
        Layers.over(spark, source, warehouse=warehouse).by_order().labelled_lines()
    )


def store_monthly_growth(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return monthly revenue per store, with growth and year-to-date totals."""
    return sales.store_monthly_growth(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )


def store_rolling_revenue(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return a gap-filled daily revenue series per store, with trailing 7-day and 28-day totals."""
    return sales.store_rolling_revenue(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )


def sales_anomalies(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Detect daily revenue outliers relative to the baseline for each store and weekday."""
    return sales.sales_anomalies(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )


def top_products_by_store(
    spark: SparkSession, source: str, top: int = 10, warehouse: str | None = None
) -> DataFrame:
    """Return the best-selling products per store and month."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return sales.top_products_by_store(layers.lines(), layers.dim_product(), top)


def trading_hours(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate orders and revenue by weekday and hour in each store's local time zone."""
    layers = Layers.over(spark, source, warehouse=warehouse).by_order()
    return sales.trading_hours(layers.lines(), layers.current_stores())


def profit_at_historic_cost(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Calculate how much of each product's reported profit is due to cost changes after the sale."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return sales.profit_at_historic_cost(
        layers.lines(), layers.dim_product(), layers.raw("raw_products")
    )


def sales_restatement(
    spark: SparkSession, source: str, close: date = CLOSE_DATE
) -> DataFrame:
    """Return closed-period sales lines changed by late-arriving rows or corrections after the close date."""
    return sales.sales_restatement(
        Layers.over(spark, source).raw("raw_transactions"), close
    )


def voids_and_refunds(spark: SparkSession, source: str) -> DataFrame:
    """Summarize voided and refunded lines per store and month. The sales fact table excludes these lines."""
    return sales.voids_and_refunds(Layers.over(spark, source).raw("raw_transactions"))


def segment_summary(
    spark: SparkSession, source: str, as_of: date = AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Summarize the size and value of each customer segment by loyalty tier."""
    return customers.segment_summary(
        Layers.over(spark, source, as_of, warehouse=warehouse).by_order().dim_customer()
    )


def segment_migration(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    months: int = 12,
    warehouse: str | None = None,
) -> DataFrame:
    """Report customer transitions between segments in each of the last ``months`` months."""
    layers = Layers.over(spark, source, as_of, warehouse=warehouse).by_order()
    last_month_index = as_of.year * 12 + as_of.month - 1
    month_starts = [
        date(index // 12, index % 12 + 1, 1)
        for index in range(last_month_index - months, last_month_index + 1)
    ]
    return customers.segment_migration(
        layers.stg_customers(), layers.lines(), month_starts
    )


def rfm_scores(
    spark: SparkSession, source: str, as_of: date = AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(
        Layers.over(spark, source, warehouse=warehouse).by_order().lines(), as_of
    )


def cohort_retention(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Calculate monthly retention and revenue for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )


def repeat_purchase_intervals(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return each repeat customer's typical and longest interval between orders, for scheduling reminders."""
    return customers.repeat_purchase_intervals(
        Layers.over(spark, source, warehouse=warehouse).by_order().lines()
    )


def sales_by_tier_at_purchase(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate monthly sales by the customer's loyalty tier at the time of purchase."""
    layers = Layers.over(spark, source, warehouse=warehouse).by_order()
    return customers.sales_by_tier_at_purchase(
        layers.lines(), layers.customer_history()
    )


def win_back_audience(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Export lapsed VIP customers who are eligible for email, overwriting the previous export."""
    layers = Layers.over(spark, source, as_of, warehouse=warehouse)
    audience = customers.win_back_audience(
        layers.stg_customers(), layers.lines(), layers.dim_product(), as_of
    )
    return Warehouse(spark, target).export("win_back_audience", audience)


def link_duplicate_customers(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that share an email or phone number into identities."""
    return identity.link_duplicate_customers(Layers.over(spark, source).stg_customers())


def match_customers_fuzzy(spark: SparkSession, source: str) -> DataFrame:
    """Find likely duplicate accounts by exact match on birth date and country and fuzzy match on name."""
    return identity.match_customers_fuzzy(Layers.over(spark, source).stg_customers())


def inventory_health(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count store-product pairs by inventory status in the latest snapshot."""
    return inventory.inventory_health(
        Layers.over(spark, source, warehouse=warehouse).latest_stock()
    )


def reorder_alerts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return out-of-stock and low-stock store-product pairs in the latest snapshot."""
    return inventory.reorder_alerts(
        Layers.over(spark, source, warehouse=warehouse).latest_stock()
    )


def days_of_supply(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Calculate days of supply per store and product at the recent sales rate."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return inventory.days_of_supply(
        layers.latest_stock(), layers.lines(), layers.last_stock_day()
    )


def stockout_spells(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find runs of consecutive stockout days per store and product."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return inventory.stockout_spells(layers.fct_inventory(), layers.last_stock_day())


def lost_sales(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate revenue lost to stockouts per store and product."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return inventory.lost_sales(
        layers.fct_inventory(), layers.lines_since_stocktaking()
    )


def inventory_aging(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return each store's inventory value by time since last sale, to identify dead stock."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return inventory.inventory_aging(layers.latest_stock(), layers.dim_product())


def inventory_turnover(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Calculate monthly inventory turnover per category."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return inventory.inventory_turnover(
        layers.fct_inventory(), layers.lines_since_stocktaking(), layers.dim_product()
    )


def inventory_shrinkage(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Calculate stock loss not explained by sales per store and product, valued at cost."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return inventory.inventory_shrinkage(
        layers.stg_inventory(), layers.lines_since_stocktaking(), layers.dim_product()
    )


def supplier_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each supplier's lead time in days, for setting reorder points."""
    layers = Layers.over(spark, source)
    return inventory.supplier_lead_times(layers.stg_inventory(), layers.stg_products())


def stock_transfers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Propose transfers from overstocked to understocked stores in the same region."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return inventory.stock_transfers(layers.latest_stock(), layers.current_stores())


def serve_metrics(
    spark: SparkSession,
    source: str,
    requests: Sequence[str] = metrics.DASHBOARD_REQUESTS,
    warehouse: str | None = None,
) -> DataFrame:
    """Run metric requests such as ``units closing_stock by year brand`` against the stored star schema."""
    return metrics.run_metric_requests(
        get_or_build_warehouse(spark, source, warehouse).gold().read, requests
    )


def revenue_bridge(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, mix, price, and products gained or lost."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return products.revenue_bridge(layers.lines(), layers.stg_products())


def abc_products(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Classify sold products as A, B or C by cumulative revenue share."""
    return products.abc_products(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )


def supplier_scorecard(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compare suppliers on sales, profit and availability."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return products.supplier_scorecard(
        layers.dim_product(), layers.lines(), layers.fct_inventory()
    )


def price_elasticity(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate price elasticity of demand per category, using the net price paid."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    return products.price_elasticity(layers.lines(), layers.dim_product())


def product_pairs(
    spark: SparkSession, source: str, min_orders: int = 5, warehouse: str | None = None
) -> DataFrame:
    """Find product pairs bought together, with confidence and lift, for cross-selling."""
    basket_items = baskets.materialize_basket_items(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )
    return baskets.find_product_pairs(basket_items, min_orders)


def frequent_itemsets(
    spark: SparkSession,
    source: str,
    min_orders: int = 10,
    one_in: int = 1000,
    warehouse: str | None = None,
) -> DataFrame:
    """Find sets of products frequently bought in the same order, for bundling."""
    basket_items = baskets.materialize_basket_items(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )
    return baskets.find_frequent_itemsets(basket_items, min_orders, one_in)


def approx_unique_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Write a customer sketch per store and day, then use the sketches to estimate distinct customers over longer periods."""
    sketches = estimates.build_daily_customer_sketches(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )
    stored_sketches = Warehouse(spark, target).store("customer_sketches", sketches)
    return estimates.approx_unique_customers(stored_sketches)


def approx_order_percentiles(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the median and tail percentiles of order value per month and channel."""
    layers = Layers.over(spark, source, warehouse=warehouse).by_order()
    return estimates.approx_order_percentiles(layers.labelled_lines())


def approx_top_products(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate each month's most frequently sold products, with no false negatives."""
    return estimates.approx_top_products(
        Layers.over(spark, source, warehouse=warehouse).lines()
    )
