"""Jobs that publish one silver view or rebuild one gold table from the bronze layer at ``source``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import gold
from tillhouse.models.builds import BuildInputs
from tillhouse.models.layers import Layers, publish_silver_view
from tillhouse.models.warehouse import Warehouse
from tillhouse.settings import AS_OF, CALENDAR_END, CALENDAR_START, RUN_TS
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.snapshots import Snapshot


def stg_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Publish the latest version of each sale line, if valid, with normalized labels and a value tier."""
    return publish_silver_view(Bronze(spark, source), "stg_transactions")


def stg_customers(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Publish the latest record for each customer, with standardized fields and an activity status."""
    return publish_silver_view(Bronze(spark, source), "stg_customers", as_of)


def stg_products(spark: SparkSession, source: str) -> DataFrame:
    """Publish the latest record for each product, with normalized categories, margin and price tier."""
    return publish_silver_view(Bronze(spark, source), "stg_products")


def stg_stores(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Publish every loaded version of each store, with normalized geography and years open."""
    return publish_silver_view(Bronze(spark, source), "stg_stores", as_of)


def stg_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Publish the latest inventory snapshot per day, store and product, with stockout and low-stock flags."""
    return publish_silver_view(Bronze(spark, source), "stg_inventory")


def dim_customer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Rebuild the customer dimension, with lifetime metrics and a marketing segment."""
    inputs, layers = _pin_bronze_snapshot(spark, source, as_of, run_ts)
    return Warehouse(spark, target).store(
        "dim_customer", layers.by_order().dim_customer(), basis=inputs
    )


def dim_product(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Rebuild the product dimension, with the category path, margin and price tier."""
    inputs, layers = _pin_bronze_snapshot(spark, source, run_ts=run_ts)
    return Warehouse(spark, target).store(
        "dim_product", layers.dim_product(), basis=inputs
    )


def dim_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Rebuild the store dimension, with the region, country and city hierarchy."""
    inputs, layers = _pin_bronze_snapshot(spark, source, as_of, run_ts)
    return Warehouse(spark, target).store("dim_store", layers.dim_store(), basis=inputs)


def dim_date(
    spark: SparkSession,
    *,
    target: str | None = None,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END
) -> DataFrame:
    """Rebuild the date dimension, which needs no source data."""
    return Warehouse(spark, target).store("dim_date", gold.dim_date(spark, start, end))


def fct_sales(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuild the sales fact, partitioned by day and clustered by store and product."""
    inputs, layers = _pin_bronze_snapshot(spark, source)
    return Warehouse(spark, target).store("fct_sales", layers.fct_sales(), basis=inputs)


def fct_daily_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Rebuild the daily summary per store and channel that dashboards read."""
    inputs, layers = _pin_bronze_snapshot(spark, source, run_ts=run_ts)
    return Warehouse(spark, target).store(
        "fct_daily_sales", layers.by_order().fct_daily_sales(), basis=inputs
    )


def fct_inventory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Rebuild the inventory fact, with each snapshot's stock status."""
    inputs, layers = _pin_bronze_snapshot(spark, source, run_ts=run_ts)
    return Warehouse(spark, target).store(
        "fct_inventory", layers.fct_inventory(), basis=inputs
    )


def order_baskets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the order-level fact, which provides true order values rather than per-line averages."""
    orders = gold.order_baskets(Layers.over(spark, source).by_order().lines())
    return Warehouse(spark, target).store("order_baskets", orders)


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history of customer tier, location and active flag from all bronze versions."""
    return Warehouse(spark, target).store(
        "customer_history", Layers.over(spark, source).customer_history()
    )


def _pin_bronze_snapshot(
    spark: SparkSession, source: str, as_of: date = AS_OF, run_ts: datetime = RUN_TS
) -> tuple[BuildInputs, Layers]:
    """Snapshot the current bronze loads and return the build inputs and models pinned to that snapshot."""
    snapshot = Snapshot.of(Bronze(spark, source))
    return BuildInputs(snapshot, as_of), Layers(snapshot.rows, as_of, run_ts)
