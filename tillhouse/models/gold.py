"""Gold layer: a star schema of four dimensions and three fact tables, built from silver."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    date_add,
    isnull,
    lit,
    sort_array,
    when,
)

from tillhouse.functions import dates, measures, money, rules
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.text import category_path, is_non_empty
from tillhouse.models.silver import drop_anonymous_sales
from tillhouse.operators.cleansing import fill_defaults
from tillhouse.operators.joins import lookup_join
from tillhouse.settings import CALENDAR_END, CALENDAR_START, THRESHOLDS, Thresholds
from tillhouse.sources import schemas
from tillhouse.sources.tables import TableLayout

GOLD_TABLES = (
    "dim_customer",
    "dim_product",
    "dim_store",
    "dim_date",
    "fct_sales",
    "fct_daily_sales",
    "fct_inventory",
)

# Purchase totals per buyer. Committed with the star schema so incremental updates need not re-aggregate history.
BUYER_TOTALS = "buyer_totals"
# Sale lines per buyer and day, sorted by buyer. Used to recompute a first or last purchase when it is removed.
BUYER_DAYS = "buyer_days"

LAYOUTS = {
    BUYER_TOTALS: TableLayout(),
    BUYER_DAYS: TableLayout(cluster_by=("customer_id", "transaction_date"), keyed=True),
    "dim_customer": TableLayout(cluster_by=("customer_id", "loyalty_tier")),
    "dim_product": TableLayout(cluster_by=("category_l1", "brand", "product_id")),
    "dim_store": TableLayout(cluster_by=("region", "country_code", "store_id")),
    "dim_date": TableLayout(day="year", cluster_by=("date_day",)),
    "fct_sales": TableLayout(
        day="transaction_date", cluster_by=("store_id", "product_id", "transaction_id")
    ),
    "fct_daily_sales": TableLayout(
        day="transaction_date", cluster_by=("store_region", "store_id")
    ),
    "fct_inventory": TableLayout(
        day="snapshot_date", cluster_by=("store_id", "product_id")
    ),
}

DAILY_GRAIN = ("transaction_date", "store_id", "store_region", "channel")
DAILY_COUNTS = ("transaction_count", "unique_customers")

# Maximum number of store ids to collect to the driver for an IN filter.
_MAX_LISTED_STORES = 1000

PRODUCT_ATTRIBUTES = (
    "product_name",
    "category_l1",
    "category_l2",
    "brand",
    "unit_cost",
    "price_tier",
)
STORE_ATTRIBUTES = {
    "store_name": "store_name",
    "store_type": "store_type",
    "city": "store_city",
    "country_code": "store_country",
    "region": "store_region",
}


def stamp_updated_at(rows: DataFrame, run_ts: datetime) -> DataFrame:
    """Add the run timestamp as the ``_updated_at`` audit column."""
    return rows.withColumn("_updated_at", dates.timestamp_literal(run_ts))


def compute_lifetime_metrics(sale_lines: DataFrame, as_of: date) -> DataFrame:
    """Aggregate lifetime purchase metrics per identified customer. ``as_of`` only affects recency."""
    return (
        drop_anonymous_sales(sale_lines)
        .groupBy("customer_id")
        .agg(
            measures.orders().alias("lifetime_orders"),
            measures.revenue().alias("lifetime_revenue"),
            measures.average_line_value().alias("avg_order_value"),
            *measures.purchase_span(as_of),
            measures.online_share().alias("online_pct"),
        )
    )


def join_customer_metrics(customers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join metrics onto customers, with defaults if they have no purchases. Buyers without an account are dropped."""
    zero_defaults = dict.fromkeys(
        ("lifetime_orders", "lifetime_revenue", "avg_order_value", "online_pct"), 0
    )
    joined = customers.join(metrics, "customer_id", "left")
    return fill_defaults(
        joined,
        {**zero_defaults, "days_since_last_purchase": rules.NO_PURCHASE_RECENCY_DAYS},
    )


def with_segment(customers: DataFrame, limits: Thresholds = THRESHOLDS) -> DataFrame:
    """Add or replace ``customer_segment`` based on the lifetime metric columns."""
    metric_cols = map(
        col, ("days_since_last_purchase", "lifetime_orders", "lifetime_revenue")
    )
    return customers.withColumn(
        "customer_segment", rules.customer_segment(*metric_cols, limits)
    )


def dim_customer(
    customers: DataFrame,
    sale_lines: DataFrame,
    as_of: date,
    run_ts: datetime,
    limits: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Build the customer dimension with lifetime metrics and a segment, so all reports share one segmentation."""
    return build_segmented_customers(
        customers, compute_lifetime_metrics(sale_lines, as_of), run_ts, limits
    )


def build_segmented_customers(
    customers: DataFrame, metrics: DataFrame, run_ts: datetime, limits: Thresholds
) -> DataFrame:
    """Build the customer dimension from precomputed lifetime metrics."""
    accounts = customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        *(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "city",
            "country_code",
            "loyalty_tier",
        ),
        *("signup_date", "is_active", "activity_status", "days_since_signup"),
    )
    joined = join_customer_metrics(accounts, metrics).select(
        *accounts.columns, *metrics.columns[1:]
    )
    return stamp_updated_at(with_segment(joined, limits), run_ts)


def dim_product(products: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the product dimension, including the category hierarchy."""
    category_cols = ("category_l1", "category_l2", "category_l3")
    return products.select(
        surrogate_key("product_id").alias("product_key"),
        *("product_id", "product_name", *category_cols),
        category_path(*category_cols).alias("category_path"),
        *(
            "brand",
            "supplier_id",
            "unit_cost",
            "list_price",
            "margin_pct",
            "price_tier",
            "is_active",
            "launch_date",
        ),
    ).transform(stamp_updated_at, run_ts)


def dim_store(stores: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the store dimension, including region, country and city."""
    return stores.select(
        surrogate_key("store_id").alias("store_key"),
        *("store_id", "store_name", "store_type", "city", "country_code", "region"),
        *("square_footage", "open_date", "is_active", "years_open"),
    ).transform(stamp_updated_at, run_ts)


def date_spine(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Generate one ``date_day`` row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias("date_day"))


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension."""
    labels = dates.date_labels("date_day")
    date_parts = dates.calendar_parts("date_day")
    days = date_spine(spark, start, end).withColumns(
        labels | date_parts | {"is_weekend": dates.weekend_flag("date_day")}
    )
    return days.select(
        "date_day", "date_key", *date_parts, "month_name", "day_name", "is_weekend"
    )


def join_products(sale_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add product attributes and gross profit at the latest unit cost; both are null for unknown products."""
    return with_products(sale_lines, products).withColumn(
        "gross_profit", money.line_profit()
    )


def with_products(
    sale_lines: DataFrame, products: DataFrame, gathered: bool = False
) -> DataFrame:
    """Add product attributes. Set ``gathered`` if the lines are already partitioned by product, to avoid a reshuffle."""
    attributes = products.select("product_id", *PRODUCT_ATTRIBUTES)
    return (
        sale_lines.join(attributes, "product_id", "left")
        if gathered
        else lookup_join(sale_lines, attributes, ["product_id"])
    )


def join_stores(sale_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store attributes to each sale line. The join fans out for stores with multiple rows."""
    attributes = (
        col(column).alias(alias) for column, alias in STORE_ATTRIBUTES.items()
    )
    return lookup_join(sale_lines, stores.select("store_id", *attributes), ["store_id"])


def fct_sales(
    sale_lines: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the sales fact, denormalized with product, store, profit and date columns so dashboards need no joins."""
    return enrich_sales(with_products(sale_lines, products), stores)


def enrich_sales(sale_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the sales fact from sale lines that already have product attributes."""
    date_parts = dates.calendar_parts("transaction_date")
    return join_stores(
        sale_lines.withColumn("gross_profit", money.line_profit()), stores
    ).select(
        surrogate_key(*schemas.LINE_KEY).alias("sale_key"),
        *(*schemas.SALE.names, "transaction_tier", *PRODUCT_ATTRIBUTES, "gross_profit"),
        money.margin_pct(col("gross_profit"), col("total_amount")).alias("margin_pct"),
        *STORE_ATTRIBUTES.values(),
        date_parts["year"].alias("txn_year"),
        date_parts["month"].alias("txn_month"),
        date_parts["day_of_week"].alias("day_of_week"),
        dates.hour_of_day("transaction_timestamp").alias("hour_of_day"),
        dates.weekend_flag("transaction_date").alias("is_weekend"),
    )


def deduplicate_sale_lines(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Recover the sale lines from the sales fact, removing duplicates caused by store join fan-out.

    Only lines for duplicated stores are shuffled, and the fact's clustering lets that scan skip other stores.
    """
    sale_lines = sales.select(*schemas.SALE.names, "transaction_tier")
    dedup_keys = ["transaction_date", *schemas.LINE_KEY]
    duplicate_stores = (
        stores.groupBy("store_id")
        .count()
        .filter(col("count") > 1)
        .take(_MAX_LISTED_STORES + 1)
    )
    if len(duplicate_stores) > _MAX_LISTED_STORES:
        return sale_lines.dropDuplicates(dedup_keys)
    needs_dedup = col("store_id").isin([store.store_id for store in duplicate_stores])
    return sale_lines.filter(~needs_dedup | isnull("store_id")).union(
        sale_lines.filter(needs_dedup).dropDuplicates(dedup_keys)
    )


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day, store and channel. The distinct counts are exact and non-additive."""
    return sales.groupBy(*DAILY_GRAIN).agg(
        measures.orders().alias("transaction_count"),
        measures.units().alias("units_sold"),
        count_distinct("customer_id").alias("unique_customers"),
        money.rounded(measures.revenue(), 2).alias("gross_revenue"),
        money.rounded(measures.discounts(), 2).alias("total_discounts"),
        money.rounded(measures.profit(), 2).alias("gross_profit"),
        measures.average_line_value().alias("avg_transaction_value"),
        measures.weighted_margin().alias("margin_pct"),
    )


def fct_daily_sales(sales: DataFrame, run_ts: datetime) -> DataFrame:
    """Build the daily aggregate that trend charts query instead of the line-level fact."""
    return stamp_updated_at(aggregate_daily_sales(sales), run_ts)


def with_stock_status(
    snapshots: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Classify silver inventory snapshots as stockout, low stock, overstock or healthy."""
    return snapshots.withColumn("inventory_status", rules.inventory_status(limits))


def fct_inventory(
    snapshots: DataFrame, run_ts: datetime, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Build the inventory fact: daily stock levels and status per store and product."""
    classified = with_stock_status(snapshots, limits).drop(
        "last_received_date", "last_sold_date", *schemas.AUDIT.names
    )
    keyed = classified.select(
        surrogate_key(*schemas.SNAPSHOT_KEY).alias("inventory_key"), "*"
    )
    return stamp_updated_at(keyed, run_ts)


def order_baskets(sale_lines: DataFrame) -> DataFrame:
    """Aggregate sale lines to one row per order, with its totals and product ids.

    Corrections can leave an order's lines with conflicting values, so the minimum date, store and customer are used.
    """
    return sale_lines.groupBy("transaction_id").agg(
        F.min("transaction_date").alias("order_date"),
        F.min("store_id").alias("store_id"),
        F.min(when(is_non_empty("customer_id"), col("customer_id"))).alias(
            "customer_id"
        ),
        measures.row_count().alias("line_count"),
        measures.units().alias("units"),
        measures.revenue().alias("revenue"),
        measures.discounts().alias("discounts"),
        sort_array(collect_list("product_id")).alias("product_ids"),
    )
