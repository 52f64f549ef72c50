"""Approximate reports built on sketches, whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from tillhouse.functions import measures, rules
from tillhouse.functions.dates import month_start
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.reports.customers import dated_purchases

# 2 ** 14 registers: at most about 8 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def build_daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per store and day. Unlike distinct counts, sketches can be merged."""
    return (
        drop_null_keys(dated_purchases(lines), "store_id")
        .groupBy("store_id", "transaction_date")
        .agg(
            measures.row_count().alias("line_count"),
            hll_sketch_agg("customer_id", _HLL_BITS).alias("customers"),
        )
    )


def approx_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and overall from the daily sketches."""
    monthly_sketches = sketches.groupBy(
        "store_id", month_start("transaction_date").alias("month_start")
    ).agg(
        F.sum("line_count").alias("line_count"),
        hll_union_agg("customers").alias("customers"),
    )
    estimates = monthly_sketches.cube("store_id", "month_start").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    by_store = isnotnull("store_id")
    by_month = isnotnull("month_start")
    grain = rules.first_match(
        {"store_month": by_store & by_month, "store": by_store, "month": by_month},
        "all",
    )
    return estimates.select(grain.alias("grain"), "*")


def approx_order_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per month and channel. Each result is an actual order value."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    order_values = (
        drop_null_keys(transactions, "transaction_date")
        .groupBy(
            month_start("transaction_date").alias("month_start"),
            "channel",
            "transaction_id",
        )
        .agg(measures.revenue().alias("value"))
    )
    percentiles = percentile_approx(
        "value", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return order_values.groupBy("month_start", "channel").agg(
        measures.row_count().alias("orders"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles))
    )


def approx_top_products(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find the products on at least ``min_share`` of a month's sale lines, using a frequent-items sketch.

    Counts are off by at most ``max_error`` of the month's lines. The threshold is lowered by the same amount,
    so there are no false negatives and nothing below ``min_share - 2 * max_error`` is reported.
    """
    threshold = min_share - max_error
    top_k = int(1 / (threshold - max_error)) + 1
    max_items_tracked = int(4 / max_error)
    sketch = call_function(
        "approx_top_k", col("product_id"), lit(top_k), lit(max_items_tracked)
    )
    return (
        drop_null_keys(lines, "transaction_date", "product_id")
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(measures.row_count().alias("month_lines"), sketch.alias("top"))
        .select("month_start", "month_lines", inline("top"))
        .filter(col("count") >= col("month_lines") * threshold)
        .select(
            "month_start",
            col("item").alias("product_id"),
            "month_lines",
            col("count").alias("approx_lines"),
        )
    )
