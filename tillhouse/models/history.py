"""Slowly changing dimension (SCD Type 2) histories of customer attributes and product costs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillhouse.models.silver import clean_customers
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.timelines import to_validity_intervals, with_previous
from tillhouse.operators.versions import LOAD_TIME, latest_per_key

TRACKED_COLUMNS = ("loyalty_tier", "city", "country_code", "is_active")


def deduplicate_versions(raw_df: DataFrame, id_column: str) -> DataFrame:
    """Keep one version per ID and load time. Rows missing either cannot be sequenced and are dropped."""
    keys = [id_column, LOAD_TIME]
    return latest_per_key(drop_null_keys(raw_df, *keys), keys)


def bronze_events(raw_customers: DataFrame) -> DataFrame:
    """Convert bronze customer versions to cleaned change events, using the load time as the event time."""
    versions = clean_customers(deduplicate_versions(raw_customers, "customer_id"))
    event_cols = (col(LOAD_TIME).alias("event_time"), lit(False).alias("is_deleted"))
    return versions.select("customer_id", *event_cols, *TRACKED_COLUMNS)


def customer_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history, with one row per interval of unchanged tracked values.

    ``events`` must be unique by customer and event time. A delete closes an interval without opening a new one.
    """
    state = when(~col("is_deleted"), struct(*TRACKED_COLUMNS))
    lagged = with_previous(events, ["customer_id"], "event_time", state, "_before")
    changes = lagged.filter(~state.eqNullSafe(col("_before"))).drop("_before")
    intervals = to_validity_intervals(changes, ["customer_id"], "event_time").filter(
        ~col("is_deleted")
    )
    return intervals.select(
        "customer_id",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        *TRACKED_COLUMNS
    )


def cost_history(raw_products: DataFrame) -> DataFrame:
    """Build the unit cost history per product, with each cost valid from its load time until the next load."""
    costs = deduplicate_versions(raw_products, "product_id").select(
        "product_id", LOAD_TIME, "unit_cost"
    )
    return to_validity_intervals(costs, ["product_id"], LOAD_TIME)
