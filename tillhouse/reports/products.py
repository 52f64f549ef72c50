"""Product reports: revenue contribution, supplier performance and price elasticity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from tillhouse.functions import measures, rules
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    line_profit,
    coalesce_zero,
    safe_divide,
    rounded_ratio,
    total,
)
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.ranking import with_running_totals

# Upper bounds for classes A and B, as cumulative percentages of total revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}

# Minimum variation in log price; below this, the regression slope would be noise.
_MIN_PRICE_VARIATION = 1e-6


def abc_products(lines: DataFrame) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by the cumulative revenue share of higher-ranked products."""
    product_revenue = (
        drop_null_keys(lines, "product_id")
        .groupBy("product_id")
        .agg(measures.revenue().alias("revenue"))
    )
    running_total_inputs = {"position": lit(1), "so_far": col("revenue")}
    ranked = with_running_totals(
        product_revenue, [desc("revenue"), asc("product_id")], running_total_inputs
    )
    preceding_revenue = col("so_far") - col("revenue")
    total_revenue = col("so_far_total")
    abc_class = rules.first_match(
        {
            name: preceding_revenue * 100 < total_revenue * pct
            for name, pct in ABC_THRESHOLDS.items()
        },
        "C",
    )
    cumulative_share = safe_divide(col("so_far"), total_revenue)
    return ranked.select(
        "product_id",
        "revenue",
        "position",
        cumulative_share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def supplier_scorecard(
    products: DataFrame, lines: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return sales, profit and stockout rate per supplier. Both fact tables are aggregated by product before joining."""
    product_sales = lines.groupBy("product_id").agg(
        measures.revenue().alias("total_amount"), measures.units().alias("quantity")
    )
    stockout_counts = (
        drop_null_keys(snapshots, "snapshot_date", "stock_on_hand")
        .groupBy("product_id")
        .agg(
            measures.row_count().alias("counted"),
            count_if("is_stockout").alias("stockouts"),
        )
    )
    return (
        products.join(product_sales, "product_id", "left")
        .join(stockout_counts, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            measures.row_count().alias("products"),
            coalesce_zero(measures.revenue()).alias("revenue"),
            total(line_profit()).alias("profit"),
            coalesce(F.sum("counted"), lit(0)).alias("snapshots"),
            safe_divide(F.sum("stockouts"), F.sum("counted")).alias("stockout_rate"),
        )
    )


def price_elasticity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log quantity on log net price, with product fixed effects.

    The centred sums of squares and cross-products for each product are computed in a single pass.
    """
    net_amount = col("unit_price") * col("quantity") - col("discount_amount")
    log_price = log(safe_divide(net_amount, col("quantity")))
    log_quantity = log("quantity")
    product_stats = (
        lines.filter(net_amount > 0)
        .groupBy("product_id")
        .agg(
            measures.row_count().alias("lines"),
            regr_sxy(log_quantity, log_price).alias("sxy"),
            regr_sxx(log_quantity, log_price).alias("sxx"),
        )
    )
    price_variation = F.sum("sxx")
    return (
        product_stats.join(products, "product_id")
        .groupBy("category_l1", "category_l2")
        .agg(
            F.sum("lines").alias("line_count"),
            measures.row_count().alias("products"),
            when(
                price_variation >= _MIN_PRICE_VARIATION,
                try_divide(F.sum("sxy"), price_variation),
            ).alias("elasticity"),
        )
    )


def revenue_bridge(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into five components that sum to it exactly.

    Products sold in only one of the two months count as ``gained`` or ``lost``. For the others, the volume effect
    is the change in units at the prior month's average price, the mix effect is the additional change from
    using each product's own prior-month price, and the price effect is the remainder.
    A category that stops selling gets a row for the following month, unless that is after the last month with any sales.
    """
    month = month_start("transaction_date").alias("month_start")
    monthly_sales = drop_null_keys(lines, "transaction_date", "product_id").groupBy(
        "product_id", month
    )
    monthly_sales = monthly_sales.agg(
        measures.units().alias("units"), measures.revenue().alias("revenue")
    )
    sales_with_offsets = monthly_sales.withColumn("ahead", explode(lit([0, 1])))
    month_over_month = sales_with_offsets.groupBy(
        "product_id", add_months("month_start", "ahead").alias("month_start")
    ).agg(
        *(
            F.max(when(col("ahead") == month_offset, col(measure))).alias(
                f"{prefix}_{measure}"
            )
            for month_offset, prefix in enumerate(("new", "old"))
            for measure in ("units", "revenue")
        )
    )

    old_units, new_units, old_revenue, new_revenue = map(
        col, ("old_units", "new_units", "old_revenue", "new_revenue")
    )

    def sum_like_for_like(measure: Column) -> Column:
        return F.sum(when(old_revenue.isNotNull() & new_revenue.isNotNull(), measure))

    revenue_at_old_prices = F.sum(rounded_ratio(old_revenue * new_units, old_units, 4))
    revenue_at_old_mix = rounded_ratio(
        sum_like_for_like(old_revenue) * sum_like_for_like(new_units),
        sum_like_for_like(old_units),
        4,
    )
    aggregations = {
        "previous_revenue": F.sum(old_revenue),
        "revenue": F.sum(new_revenue),
        "volume_effect": revenue_at_old_mix - sum_like_for_like(old_revenue),
        "mix_effect": revenue_at_old_prices - revenue_at_old_mix,
        "price_effect": sum_like_for_like(new_revenue) - revenue_at_old_prices,
        "gained": F.sum(when(old_revenue.isNull(), new_revenue)),
        "lost": -F.sum(when(new_revenue.isNull(), old_revenue)),
    }
    sales_with_category = month_over_month.join(
        products.select("product_id", "category_l1"), "product_id", "left"
    )
    bridges = sales_with_category.groupBy("category_l1", "month_start").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    latest_sales_month = F.max(when(isnotnull("revenue"), col("month_start"))).over(
        Window.partitionBy(lit(0))
    )
    bridges_in_range = bridges.withColumn("latest", latest_sales_month).filter(
        "month_start <= latest"
    )
    return bridges_in_range.select(
        "category_l1",
        "month_start",
        *(coalesce_zero(name).alias(name) for name in aggregations),
    )
