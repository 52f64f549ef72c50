"""Sales reports by geography, time, category and channel."""

import re
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    dayofweek,
    desc,
    explode,
    floor,
    from_utc_timestamp,
    grouping_id,
    isnull,
    lead,
    lit,
    nullif,
    row_number,
    sequence,
    struct,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions import dates, measures, rules
from tillhouse.functions.money import (
    TOTAL,
    line_profit,
    coalesce_zero,
    safe_divide,
    rounded,
    rounded_ratio,
    total,
)
from tillhouse.models.history import cost_history
from tillhouse.models.silver import SALE_LABEL_COLUMNS, get_latest_lines, sale_lines
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.grouping import (
    first_occurrence_depth,
    rollup_distinct_count,
    rollup_depth,
)
from tillhouse.operators.joins import join_null_safe, lookup_join, as_of_join
from tillhouse.operators.versions import arrived_between
from tillhouse.scratch import materialize
from tillhouse.settings import CALENDAR_END, CALENDAR_START, midnight
from tillhouse.sources.schemas import LINE_KEY

CATEGORY_LEVELS = ("category_l1", "category_l2", "category_l3")
GEOGRAPHY_LEVELS = ("store_region", "store_country", "store_city")

# Matches Area/Location names in the IANA time zone database.
_ZONE_NAME = re.compile(
    r"(Africa|America|Antarctica|Arctic|Asia|Atlantic|Australia|Etc|Europe|Indian|Pacific)/.+"
)

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_ROBUST_Z_FACTOR = 0.6745


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Return orders, revenue, profit and margin per region, sorted by descending revenue."""
    return (
        sales.groupBy("store_region")
        .agg(
            measures.orders().alias("orders"),
            rounded(measures.revenue(), 0).alias("revenue"),
            rounded(measures.profit(), 0).alias("profit"),
            rounded_ratio(measures.profit() * 100, measures.revenue(), 1).alias(
                "margin_pct"
            ),
        )
        .orderBy(desc("revenue"), "store_region")
    )


def select_core_sales_columns(sales: DataFrame) -> DataFrame:
    """Select the keys, core measures, category and region from the sales fact table."""
    key_columns = (
        "transaction_id",
        "product_id",
        "transaction_date",
        "store_id",
        "customer_id",
    )
    return sales.select(
        *key_columns,
        "quantity",
        "total_amount",
        "gross_profit",
        "category_l1",
        "store_region",
    )


def recent_sales(
    sales: DataFrame,
    as_of: date,
    days: int = 30,
    store_id: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Return sales from ``as_of - days`` through ``as_of``, filtering on the fact's date and clustering columns."""
    recent_df = sales.filter(
        col("transaction_date").between(as_of - timedelta(days), as_of)
    )
    for column, value in (("store_id", store_id), ("product_id", product_id)):
        if value is not None:
            recent_df = recent_df.filter(col(column) == value)
    return select_core_sales_columns(recent_df)


def sales_trend(daily_summary: DataFrame) -> DataFrame:
    """Aggregate the daily summary into revenue, profit and units per day."""
    money_type = DecimalType(38, 2)
    return (
        drop_null_keys(daily_summary, "transaction_date")
        .groupBy("transaction_date")
        .agg(
            F.sum("gross_revenue").cast(money_type).alias("revenue"),
            F.sum("gross_profit").cast(money_type).alias("profit"),
            F.sum("units_sold").alias("units"),
        )
    )


def category_margin_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales and margin over the category hierarchy, with each group's share of its parent's revenue."""
    enriched_df = lookup_join(
        lines,
        products.select("product_id", *CATEGORY_LEVELS, "unit_cost"),
        ["product_id"],
    )
    sum_exprs = _sum_columns("units", "revenue", "profit")
    preagg_df = (
        enriched_df.groupBy("transaction_id", *CATEGORY_LEVELS)
        .agg(
            measures.units().alias("units"),
            measures.revenue().alias("revenue"),
            total(line_profit()).alias("profit"),
        )
        .withColumn(
            "order_depth", first_occurrence_depth("transaction_id", CATEGORY_LEVELS)
        )
        .groupBy(*CATEGORY_LEVELS, "order_depth")
        .agg(measures.row_count().alias("orders"), *sum_exprs)
    )
    rollup_df = preagg_df.rollup(*CATEGORY_LEVELS).agg(
        rollup_depth(CATEGORY_LEVELS).alias("level"),
        rollup_distinct_count("order_depth", "orders", CATEGORY_LEVELS).alias("orders"),
        *sum_exprs,
    )
    # Each line belongs to one group per level, so summing sibling groups gives the parent total.
    parent_keys = [
        when(col("level") > depth, col(level))
        for depth, level in enumerate(CATEGORY_LEVELS[:-1], 1)
    ]
    parent_revenue = F.sum("revenue").over(Window.partitionBy("level", *parent_keys))
    return rollup_df.select(
        *("level", *CATEGORY_LEVELS, "orders", "units", "revenue", "profit"),
        safe_divide(col("profit") * 100, col("revenue")).alias("margin_pct"),
        when(col("level") > 0, safe_divide(col("revenue"), parent_revenue)).alias(
            "parent_share"
        ),
    )


def geography_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by region, country and city, with exact distinct order and customer counts at each level."""
    sum_exprs = _sum_columns("revenue", "profit")
    preagg_df = (
        sales.groupBy(
            "transaction_id",
            nullif("customer_id", lit("")).alias("buyer"),
            *GEOGRAPHY_LEVELS,
        )
        .agg(measures.revenue().alias("revenue"), measures.profit().alias("profit"))
        .withColumn(
            "order_depth", first_occurrence_depth("transaction_id", GEOGRAPHY_LEVELS)
        )
        .groupBy("buyer", *GEOGRAPHY_LEVELS, "order_depth")
        .agg(measures.row_count().alias("orders"), *sum_exprs)
        .withColumn("buyer_depth", first_occurrence_depth("buyer", GEOGRAPHY_LEVELS))
        .groupBy(*GEOGRAPHY_LEVELS, "order_depth", "buyer_depth")
        .agg(
            measures.row_count().alias("customers"), *_sum_columns("orders"), *sum_exprs
        )
    )
    rollup_df = preagg_df.rollup(*GEOGRAPHY_LEVELS).agg(
        rollup_depth(GEOGRAPHY_LEVELS).alias("level"),
        rollup_distinct_count("order_depth", "orders", GEOGRAPHY_LEVELS).alias(
            "orders"
        ),
        rollup_distinct_count("buyer_depth", "customers", GEOGRAPHY_LEVELS).alias(
            "customers"
        ),
        *sum_exprs,
    )
    return rollup_df.select(
        "level", *GEOGRAPHY_LEVELS, "orders", "customers", "revenue", "profit"
    )


def channel_payment_cube(transactions: DataFrame) -> DataFrame:
    """Build a sales cube over channel, payment method and currency, including all subtotals.

    ``rolled_up`` is the grouping ID bitmask (channel = 4, payment method = 2, currency = 1). Orders whose
    lines share the same dimension values are additive; only the few mixed orders need a distinct count.
    """
    dims = ("channel", "payment_method", "currency_code")
    metrics = ("line_count", "discounted_lines", "revenue", "discounts")
    is_mixed = measures.row_count().over(Window.partitionBy("transaction_id")) > 1
    preagg_df = (
        transactions.groupBy("transaction_id", *dims)
        .agg(
            measures.row_count().alias("line_count"),
            count_if(col("discount_amount") > 0).alias("discounted_lines"),
            measures.revenue().alias("revenue"),
            measures.discounts().alias("discounts"),
        )
        .withColumn("mixed_order", when(is_mixed, col("transaction_id")))
        .groupBy(*dims, "mixed_order")
        .agg(
            count_if(isnull("mixed_order")).alias("plain_orders"),
            *_sum_columns(*metrics),
        )
    )
    orders = F.sum("plain_orders") + count_distinct("mixed_order")
    cube_df = preagg_df.cube(*dims).agg(
        grouping_id().alias("rolled_up"),
        orders.alias("orders"),
        *_sum_columns(*metrics),
    )
    return cube_df.select("rolled_up", *dims, "line_count", "orders", *metrics[1:])


def store_monthly_growth(lines: DataFrame) -> DataFrame:
    """Return monthly revenue per store with month-over-month and year-over-year growth and the YTD total."""
    monthly_df = (
        drop_null_keys(lines, "store_id", "transaction_date")
        .groupBy("store_id", dates.month_start("transaction_date").alias("month_start"))
        .agg(measures.revenue().alias("revenue"))
    )
    store_window = Window.partitionBy("store_id").orderBy(
        dates.month_number("month_start")
    )
    ytd_window = Window.partitionBy("store_id", year("month_start")).orderBy(
        "month_start"
    )

    def growth(lag_months: int) -> Column:
        prior_revenue = F.sum("revenue").over(
            store_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide((col("revenue") - prior_revenue) * 100, prior_revenue)

    return monthly_df.withColumns(
        {
            "month_growth_pct": growth(1),
            "year_growth_pct": growth(12),
            "ytd_revenue": F.sum("revenue").over(ytd_window),
        }
    )


def store_daily_revenue(lines: DataFrame) -> DataFrame:
    """Return daily revenue per store, omitting days without sales."""
    valid_df = drop_null_keys(lines, "store_id", "transaction_date")
    return valid_df.groupBy("store_id", "transaction_date").agg(
        measures.revenue().alias("revenue")
    )


def store_rolling_revenue(
    lines: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return daily and rolling revenue per store, zero-filling missing dates between its first and last sale."""
    sale_date = col("transaction_date")
    next_sale_date = lead(sale_date).over(
        Window.partitionBy("store_id").orderBy(sale_date)
    )
    filled_df = (
        store_daily_revenue(lines.filter(sale_date.between(start, end)))
        .withColumn("quiet_until", coalesce(date_sub(next_sale_date, 1), sale_date))
        .withColumn("date_day", explode(sequence(sale_date, "quiet_until")))
        .withColumn(
            "revenue", coalesce_zero(when(col("date_day") == sale_date, col("revenue")))
        )
    )
    window = Window.partitionBy("store_id").orderBy("date_day")
    rolling_sums = (
        F.sum("revenue").over(window.rowsBetween(1 - days, 0)).alias(f"revenue_{days}d")
        for days in (7, 28)
    )
    is_weekend = dates.weekend_flag("date_day").alias("is_weekend")
    return filled_df.select(
        "store_id", "date_day", is_weekend, "revenue", *rolling_sums
    )


def sales_anomalies(
    lines: DataFrame, min_days: int = 8, threshold: float = 3.5
) -> DataFrame:
    """Detect daily revenue outliers using a robust z-score against the store's median for that weekday.

    Each window partition has one row per week. Medians are doubled to keep decimal arithmetic exact.
    """
    window = Window.partitionBy("store_id", dayofweek("transaction_date"))

    def doubled_median(column: str) -> Column:
        row_num = row_number().over(window.orderBy(column))
        midpoint = (col("days") + 1) / 2
        low, high = (
            F.max(when(row_num == fn(midpoint), col(column))).over(window)
            for fn in (floor, ceil)
        )
        return low + high

    scored_df = (
        store_daily_revenue(lines)
        .withColumn("days", measures.row_count().over(window))
        .filter(col("days") >= min_days)
        .withColumn("usual_x2", doubled_median("revenue"))
        .withColumn("excess_x2", col("revenue") * 2 - col("usual_x2"))
        .withColumn("distance_x2", F.abs("excess_x2"))
        .withColumn(
            "score",
            _ROBUST_Z_FACTOR
            * safe_divide(col("excess_x2") * 2, doubled_median("distance_x2")),
        )
    )
    median = (col("usual_x2").cast("double") / 2).alias("usual_revenue")
    return scored_df.filter(F.abs("score") > threshold).select(
        "store_id", "transaction_date", "revenue", median, "score"
    )


def top_products_by_store(
    lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N products by revenue for each store and month."""
    product_sales = (
        drop_null_keys(lines, "store_id", "product_id", "transaction_date")
        .groupBy(
            "store_id",
            dates.month_start("transaction_date").alias("month_start"),
            "product_id",
        )
        .agg(measures.units().alias("units"), measures.revenue().alias("revenue"))
    )
    rank_window = Window.partitionBy("store_id", "month_start").orderBy(
        desc("revenue"), "product_id"
    )
    top_df = product_sales.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top_n)
    return lookup_join(
        top_df, products.select("product_id", "product_name"), ["product_id"]
    ).select(
        "store_id",
        "month_start",
        col("position").cast("long"),
        "product_id",
        "product_name",
        "units",
        "revenue",
    )


def trading_hours(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by store, local weekday and hour. Unknown time zones fall back to UTC."""
    zones = stores.filter(
        col("timezone").isin(_get_time_zone_names(lines.sparkSession))
    ).select("store_id", "timezone")
    enriched_df = lookup_join(
        drop_null_keys(lines, "store_id", "transaction_timestamp"), zones, ["store_id"]
    )
    local_ts = from_utc_timestamp(
        "transaction_timestamp", coalesce("timezone", lit("UTC"))
    )
    return enriched_df.groupBy(
        "store_id",
        dates.day_of_week(dates.utc_date(local_ts)).alias("day_of_week"),
        dates.hour_of_day(local_ts).alias("local_hour"),
    ).agg(measures.orders().alias("orders"), measures.revenue().alias("revenue"))


def profit_at_historic_cost(
    lines: DataFrame, products: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Compare each product's profit at its cost as of the sale with its profit at the latest cost."""
    costs = drop_null_keys(cost_history(raw_products), "unit_cost").withColumnRenamed(
        "unit_cost", "historic_cost"
    )
    totals = (
        as_of_join(lines, costs, "product_id", "transaction_timestamp", "inner")
        .groupBy("product_id")
        .agg(
            measures.row_count().alias("line_count"),
            measures.revenue().alias("total_amount"),
            measures.units().alias("quantity"),
            total(line_profit("historic_cost")).alias("historic_profit"),
        )
    )
    return totals.join(
        drop_null_keys(products, "unit_cost").select("product_id", "unit_cost"),
        "product_id",
    ).select(
        "product_id",
        "line_count",
        col("total_amount").alias("revenue"),
        "historic_profit",
        line_profit().alias("latest_profit"),
        (line_profit() - col("historic_profit")).cast(TOTAL).alias("restatement"),
    )


def sales_restatement(raw_df: DataFrame, close_date: date) -> DataFrame:
    """Return lines dated before the accounting close that late-arriving rows added, removed or changed.

    Only lines with a row loaded after the close can differ, so the rest skip deduplication. The affected
    rows are materialized because recomputing them for each side would shuffle the full history twice.
    """
    late_keys = (
        raw_df.filter(arrived_between(midnight(close_date), None))
        .select(*LINE_KEY)
        .distinct()
    )
    affected_df = materialize(
        join_null_safe(raw_df.drop(*SALE_LABEL_COLUMNS), late_keys, LINE_KEY, "semi")
    )
    tracked_fields = struct(
        "transaction_date", "store_id", "customer_id", "quantity", "total_amount"
    )

    def get_closed_period_lines(df: DataFrame, side: str) -> DataFrame:
        return (
            sale_lines(df)
            .filter(col("transaction_date") < close_date)
            .select(*LINE_KEY, tracked_fields.alias(side))
        )

    at_close_df = get_closed_period_lines(
        affected_df.filter(arrived_between(None, midnight(close_date))), "old"
    )
    combined_df = at_close_df.unionByName(
        get_closed_period_lines(affected_df, "new"), allowMissingColumns=True
    )
    old, new = col("old"), col("new")
    return (
        combined_df.groupBy(*LINE_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            *LINE_KEY,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            old["transaction_date"].alias("old_date"),
            new["transaction_date"].alias("new_date"),
            old["total_amount"].alias("old_total"),
            new["total_amount"].alias("new_total"),
            (coalesce_zero(new["total_amount"]) - coalesce_zero(old["total_amount"]))
            .cast(TOTAL)
            .alias("revenue_change"),
        )
    )


def voids_and_refunds(raw_df: DataFrame) -> DataFrame:
    """Summarize, per store and month, the lines silver drops because their latest version is not a valid sale."""
    quantity = col("quantity")
    amount = col("total_amount")
    type_rules = {
        "sale": rules.is_valid_sale(),
        "void": quantity == 0,
        "refund": (quantity < 0) | (amount < 0),
    }
    line_type = col("kind")
    monthly_df = (
        get_latest_lines(raw_df.drop(*SALE_LABEL_COLUMNS))
        .withColumn("kind", rules.first_match(type_rules, "incomplete"))
        .groupBy("store_id", dates.month_start("transaction_date").alias("month_start"))
        .agg(
            *(
                count_if(line_type == name).alias(f"{name}_lines")
                for name in (*type_rules, "incomplete")
            ),
            coalesce_zero(total(when(line_type == "sale", amount))).alias("revenue"),
            coalesce_zero(total(when(line_type == "refund", F.abs(amount)))).alias(
                "refunded"
            ),
        )
    )
    return monthly_df.withColumn(
        "refund_rate", safe_divide(col("refunded"), col("revenue"))
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _get_time_zone_names(spark: SparkSession) -> list[str]:
    """Return the Area/Location zone IDs supported by the JVM, which performs the time zone conversion."""
    zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    return sorted(filter(_ZONE_NAME.fullmatch, zone_ids.split()))
