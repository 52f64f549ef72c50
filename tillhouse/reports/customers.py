"""Customer reports: segmentation, RFM scoring, retention and purchase frequency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    first,
    inline,
    lit,
    percentile,
    posexplode,
    row_number,
    struct,
    unix_micros,
    when,
)

from tillhouse.functions import dates, measures, rules
from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.text import is_non_empty
from tillhouse.models.silver import drop_anonymous_sales
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.joins import lookup_join, as_of_join
from tillhouse.operators.ranking import values_at_ranks
from tillhouse.operators.timelines import with_previous
from tillhouse.scratch import materialize
from tillhouse.settings import THRESHOLDS, Thresholds

_SCORE_LEVELS = 5


def dated_purchases(lines: DataFrame) -> DataFrame:
    """Return the sale lines that have both a customer and a transaction date."""
    return drop_null_keys(drop_anonymous_sales(lines), "transaction_date")


def segment_summary(customers: DataFrame) -> DataFrame:
    """Aggregate customers, orders and revenue by segment and loyalty tier from the customer dimension."""
    summary = customers.groupBy("customer_segment", "loyalty_tier").agg(
        measures.row_count().alias("customers"),
        count_if(col("activity_status") == "active").alias("active_customers"),
        F.sum("lifetime_orders").alias("orders"),
        total("lifetime_revenue").alias("revenue"),
    )
    revenue = col("revenue")
    return summary.withColumns(
        {
            "revenue_per_order": safe_divide(revenue, col("orders")),
            "revenue_share": safe_divide(
                revenue, F.sum(revenue).over(Window.partitionBy(lit(0)))
            ),
        }
    )


def segment_migration(
    customers: DataFrame,
    lines: DataFrame,
    months: Sequence[date],
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Count customers for each segment transition between consecutive month starts.

    Sales are pre-aggregated by customer and month, and the segments for all dates are derived from that aggregate.
    """
    purchases = dated_purchases(lines).withColumn(
        "month", dates.month_start("transaction_date")
    )
    order_totals = purchases.groupBy("customer_id", "transaction_id", "month").agg(
        measures.revenue().alias("revenue"), F.max("transaction_date").alias("last_day")
    )
    is_first_month = (
        row_number().over(
            Window.partitionBy("customer_id", "transaction_id").orderBy("month")
        )
        == 1
    )
    monthly_totals = (
        order_totals.withColumn("opens_order", is_first_month)
        .groupBy("customer_id", "month")
        .agg(
            count_if("opens_order").alias("orders"),
            total("revenue").alias("revenue"),
            F.max("last_day").alias("last_day"),
        )
    )

    def get_rfm_as_of(as_of: date) -> Column:
        def get_prior_values(column: str) -> Column:
            return when(col("month") < as_of, col(column))

        recency_days = dates.elapsed_days(
            F.max(get_prior_values("last_day")), as_of
        ).alias("idle_days")
        return struct(
            recency_days,
            F.sum(get_prior_values("orders")).alias("orders"),
            F.sum(get_prior_values("revenue")).alias("revenue"),
        )

    def get_segment(month_index: Column) -> Column:
        rfm = col("standings")[month_index]
        return rules.customer_segment(
            rfm["idle_days"], rfm["orders"], rfm["revenue"], thresholds
        )

    transitions = (
        customers.select("customer_id")
        .join(monthly_totals, "customer_id", "left")
        .groupBy("customer_id")
        .agg(array(*map(get_rfm_as_of, months)).alias("standings"))
        .select(
            "standings", posexplode(lit(list(months[1:]))).alias("step", "month_start")
        )
        .groupBy(
            "month_start",
            get_segment(col("step")).alias("from_segment"),
            get_segment(col("step") + 1).alias("to_segment"),
        )
        .agg(measures.row_count().alias("customers"))
    )
    from_segment_size = F.sum("customers").over(
        Window.partitionBy("month_start", "from_segment")
    )
    return transitions.withColumn("share", col("customers") / from_segment_size)


def rfm_measures(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency (days since last purchase), frequency (orders) and monetary value (revenue)."""
    return (
        dated_purchases(lines)
        .groupBy("customer_id")
        .agg(
            dates.elapsed_days(F.max("transaction_date"), as_of).alias("recency_days"),
            measures.orders().alias("frequency"),
            measures.revenue().alias("monetary"),
        )
    )


def rfm_scores(lines: DataFrame, as_of: date) -> DataFrame:
    """Score each RFM measure from 1 to 5 by quintile, based on the share of buyers with a strictly worse value.

    Avoids ranking every buyer by computing only the four cutoffs per measure. Each cutoff exceeded adds one point.
    """
    rfm = materialize(rfm_measures(lines, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    quintiles = {f"step_{quintile}": quintile for quintile in range(1, _SCORE_LEVELS)}

    def get_cutoff_ranks(size: Column) -> dict[str, Column]:
        return {
            name: ceil(size * quintile / _SCORE_LEVELS)
            for name, quintile in quintiles.items()
        }

    unpivoted = rfm.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    cutoffs_df = values_at_ranks(
        unpivoted, ["score"], "merit", get_cutoff_ranks
    ).select("score", array(*quintiles))
    cutoffs = dict(cutoffs_df.collect())

    def score(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("long") for cutoff in cutoffs.get(name, ())),
            lit(1).cast("long"),
        )

    return rfm.withColumns({name: score(name) for name in metrics})


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    monthly_activity = (
        dated_purchases(lines)
        .groupBy("customer_id", dates.month_start("transaction_date").alias("month"))
        .agg(measures.revenue().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = dates.month_number("month") - dates.month_number("cohort_month")
    cohort_totals = monthly_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        measures.row_count().alias("active_customers"),
        total("revenue").alias("revenue"),
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    retention = (col("active_customers") / cohort_size).alias("retention")
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        retention,
        "revenue",
    )


def repeat_purchase_intervals(lines: DataFrame) -> DataFrame:
    """Compute the median and maximum interval between orders for each repeat customer.

    The exact median buffers one count per distinct gap. A customer's gaps sum to at most the period
    covered, so even for the busiest account their cardinality is only about the square root of that length.
    """
    order_times = (
        drop_null_keys(drop_anonymous_sales(lines), "transaction_timestamp")
        .groupBy("customer_id", "transaction_id")
        .agg(F.min("transaction_timestamp").alias("ordered_at"))
        .groupBy("customer_id", "ordered_at")
        .agg(measures.row_count().alias("orders"))
    )
    lagged = with_previous(
        order_times, ["customer_id"], "ordered_at", col("ordered_at"), "previous"
    )
    gap_micros = unix_micros("ordered_at") - unix_micros("previous")
    weighted_gaps = array(
        struct(gap_micros.alias("gap"), lit(1).alias("times")),
        struct(lit(0).alias("gap"), (col("orders") - 1).alias("times")),
    )
    return (
        lagged.select("customer_id", "ordered_at", inline(weighted_gaps))
        .filter(col("gap").isNotNull() & (col("times") > 0))
        .groupBy("customer_id")
        .agg(
            (F.sum("times") + 1).alias("orders"),
            F.max("ordered_at").alias("last_order_at"),
            (percentile("gap", 0.5, col("times")) / dates.MICROS_PER_DAY).alias(
                "median_gap_days"
            ),
            (F.max("gap") / dates.MICROS_PER_DAY).alias("max_gap_days"),
        )
    )


def sales_by_tier_at_purchase(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the customer's loyalty tier as of each purchase."""
    tiers = history.select("customer_id", "valid_from", "valid_to", "loyalty_tier")
    return (
        as_of_join(
            dated_purchases(lines), tiers, "customer_id", "transaction_timestamp"
        )
        .groupBy(
            dates.month_start("transaction_date").alias("month_start"), "loyalty_tier"
        )
        .agg(
            count_distinct("customer_id").alias("customers"),
            measures.orders().alias("orders"),
            measures.revenue().alias("revenue"),
        )
    )


def win_back_audience(
    accounts: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    as_of: date,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return at-risk VIPs who opted in to marketing email, with their top category by spend."""
    categories = products.filter(is_non_empty("category_l1")).select(
        "product_id", "category_l1"
    )
    category_spend = (
        lookup_join(drop_anonymous_sales(lines), categories, ["product_id"])
        .groupBy("customer_id", "category_l1")
        .agg(
            measures.revenue().alias("spent"),
            F.max("transaction_date").alias("last_day"),
        )
    )
    recency_days = coalesce(
        dates.elapsed_days(F.max("last_day"), as_of),
        lit(rules.NO_PURCHASE_RECENCY_DAYS),
    )
    category_sort_key = when(
        col("category_l1").isNotNull(), struct(-col("spent"), "category_l1")
    )
    buyers = category_spend.groupBy("customer_id").agg(
        total("spent").alias("lifetime_revenue"),
        recency_days.alias("days_since_last_purchase"),
        F.min(category_sort_key)["category_l1"].alias("favourite_category"),
    )
    # VIP segments do not depend on the order count, so pass a constant.
    segment = rules.customer_segment(
        col("days_since_last_purchase"), lit(1), col("lifetime_revenue"), thresholds
    )
    contactable = accounts.filter(
        col("marketing_opt_in") & col("email").contains("@")
    ).select("customer_id", "email")
    return contactable.join(buyers.filter(segment == "vip_at_risk"), "customer_id")
