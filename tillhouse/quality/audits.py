"""Audits that show where the data is incomplete, ambiguous, late or lost between layers."""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    isnull,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType

from tillhouse.functions import measures
from tillhouse.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    elapsed_days,
    month_start,
    utc_date,
)
from tillhouse.functions.keys import all_present
from tillhouse.functions.money import coalesce_zero, total
from tillhouse.functions.rules import is_valid_sale
from tillhouse.functions.text import is_blank
from tillhouse.models.silver import (
    SALE_LABEL_COLUMNS,
    drop_unidentified_stock,
    get_latest_lines,
)
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.joins import join_null_safe, lookup_join
from tillhouse.operators.ranking import exact_percentiles
from tillhouse.operators.versions import LOAD_TIME, version_order
from tillhouse.quality.checks import is_outside, status
from tillhouse.settings import CALENDAR_END, CALENDAR_START
from tillhouse.sources.records import RECORD, parse_json
from tillhouse.sources.schemas import SALE

# Rounding tolerance: smaller differences in a line total are not mismatches.
_CENT = Decimal("0.01")


def null_profile(df: DataFrame) -> DataFrame:
    """Count the nulls and blank strings in each column in a single pass."""

    def profile_column(name: str, is_string: bool) -> Column:
        blank_count = count_if(is_blank(name)) if is_string else lit(0).cast("long")
        return struct(
            lit(name).alias("column_name"),
            measures.row_count().alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            blank_count.alias("blank_count"),
        )

    profiles = array(
        *(
            profile_column(field.name, isinstance(field.dataType, StringType))
            for field in df.schema
        )
    )
    profile_df = df.agg(profiles.alias("profiles")).select(inline("profiles"))
    return profile_df.withColumn("status", status(col("null_count")))


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate keys and keys whose latest version is ambiguous.

    A key is tied if the maximum and minimum rows at its latest load time differ.
    """
    content = struct(*version_order(df.columns, keys)[1:]).alias("content")
    load_time_desc = bitwise_not(unix_micros(LOAD_TIME))
    max_content = F.max(struct(LOAD_TIME, content))["content"]
    min_content = F.min(struct(isnull(LOAD_TIME), load_time_desc, content))["content"]
    per_key_df = df.groupBy(*keys).agg(
        measures.row_count().alias("rows"),
        (max_content != min_content).alias("is_tied"),
    )

    has_complete_key = all_present(*keys)
    version_count = when(has_complete_key, col("rows"))
    metrics = {
        "null_key_rows": F.sum(when(~has_complete_key, col("rows"))),
        "distinct_keys": count(version_count),
        "repeated_keys": count_if(version_count > 1),
        "surplus_rows": F.sum(version_count - 1),
        "max_versions": F.max(version_count),
        "tied_keys": count_if(has_complete_key & col("is_tied")),
    }
    profile_df = per_key_df.agg(
        *(coalesce(value, lit(0)).alias(name) for name, value in metrics.items())
    )
    return profile_df.withColumn("status", status(col("repeated_keys")))


def unaccepted_values(
    sales_df: DataFrame, accepted_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Summarize the affected sales for each value that is not among its column's accepted values."""
    violations = (
        when(
            is_outside(col(column), values),
            struct(lit(column).alias("column_name"), col(column).alias("bad_value")),
        )
        for column, values in accepted_values.items()
    )
    return _summarize_violations(sales_df, violations)


def find_implausible_dates(lines_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Summarize lines with an invalid business date by store and failed check. ``stores_df`` must have one row per store.

    No time zone is more than a day from UTC, so a date any further from its timestamp is invalid.
    """
    transaction_date = col("transaction_date")
    violations = {
        "undated": transaction_date.isNull(),
        "outside_calendar": ~transaction_date.between(CALENDAR_START, CALENDAR_END),
        "before_opening": transaction_date < col("open_date"),
        "after_closing": transaction_date > col("close_date"),
        "far_from_timestamp": F.abs(
            elapsed_days(utc_date("transaction_timestamp"), transaction_date)
        )
        > 1,
    }
    joined_df = lookup_join(
        lines_df, stores_df.select("store_id", "open_date", "close_date"), ["store_id"]
    )
    return _summarize_violations(
        joined_df,
        (
            when(condition, struct("store_id", lit(name).alias("fault")))
            for name, condition in violations.items()
        ),
    )


def count_line_total_mismatches(lines_df: DataFrame) -> DataFrame:
    """Count the lines per store and month whose total differs from quantity * price - discount + tax."""
    expected_total = (
        col("quantity") * col("unit_price") - col("discount_amount") + col("tax_amount")
    )
    difference = col("total_amount") - expected_total
    return lines_df.groupBy(
        "store_id", month_start("transaction_date").alias("month_start")
    ).agg(
        measures.row_count().alias("line_count"),
        count_if(isnull("unit_price")).alias("unpriced_lines"),
        count_if(F.abs(difference) >= _CENT).alias("unbalanced_lines"),
        coalesce_zero(total(when(difference >= _CENT, difference))).alias(
            "overcharged"
        ),
        coalesce_zero(total(when(difference <= -_CENT, -difference))).alias(
            "undercharged"
        ),
    )


def find_orphan_keys(
    models: Mapping[str, DataFrame], master_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign keys in each model that are missing from their master table, with row counts.

    Keys are aggregated before the join, so frequent keys do not skew it.
    """

    def count_references(name: str, df: DataFrame) -> DataFrame:
        ids_df = df.unpivot(
            [],
            [column for column in master_tables if column in df.columns],
            "column_name",
            "missing_id",
        )
        is_anonymous = (col("column_name") == "customer_id") & (col("missing_id") == "")
        foreign_keys_df = ids_df.filter(
            col("missing_id").isNotNull() & ~is_anonymous
        ).withColumn("model", lit(name))
        return foreign_keys_df.groupBy("model", "column_name", "missing_id").agg(
            measures.row_count().alias("row_count")
        )

    references_df = reduce(
        DataFrame.union, (count_references(name, df) for name, df in models.items())
    )
    master_key_dfs = (
        df.select(lit(column), column).toDF("column_name", "missing_id")
        for column, df in master_tables.items()
    )
    orphans_df = references_df.join(
        reduce(DataFrame.union, master_key_dfs).distinct(),
        ["column_name", "missing_id"],
        "anti",
    )
    return orphans_df.select(references_df.columns)


def reconcile_layers(raw_sales_df: DataFrame, raw_stores_df: DataFrame) -> DataFrame:
    """Reconcile daily sales across layers, reporting bronze rows dropped in silver and join fan-out in gold."""
    date_column = "transaction_date"
    is_valid = is_valid_sale()
    bronze_df = raw_sales_df.groupBy(date_column).agg(
        measures.row_count().alias("bronze_rows"),
        count_if(isnull("transaction_id")).alias("without_id"),
    )
    per_store_df = (
        get_latest_lines(raw_sales_df.drop(*SALE_LABEL_COLUMNS))
        .groupBy(date_column, "store_id")
        .agg(
            measures.row_count().alias("lines"),
            count_if(is_valid).alias("valid_lines"),
            total(when(is_valid, col("total_amount"))).alias("revenue"),
        )
    )
    fan_out = coalesce("count", lit(1))
    downstream_df = (
        lookup_join(
            per_store_df, raw_stores_df.groupBy("store_id").count(), ["store_id"]
        )
        .groupBy(date_column)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("valid_lines").alias("silver_rows"),
            F.sum(col("valid_lines") * fan_out).alias("gold_rows"),
            total("revenue").alias("silver_revenue"),
            total(col("revenue") * fan_out).alias("gold_revenue"),
        )
    )
    return (
        join_null_safe(bronze_df, downstream_df, [date_column], "left")
        .fillna(0, ["lines", "silver_rows", "gold_rows"])
        .select(
            date_column,
            "bronze_rows",
            (col("without_id") + col("lines") - col("silver_rows")).alias(
                "invalid_rows"
            ),
            (col("bronze_rows") - col("without_id") - col("lines")).alias(
                "superseded_rows"
            ),
            "silver_rows",
            "gold_rows",
            coalesce_zero("silver_revenue").alias("silver_revenue"),
            coalesce_zero("gold_revenue").alias("gold_revenue"),
            (col("gold_rows") == col("silver_rows")).alias("is_balanced"),
        )
    )


def measure_ingestion_lag(raw_sales_df: DataFrame) -> DataFrame:
    """Measure the lag from sale to bronze load per source system and load date. A lag over one day counts as late."""
    group_keys = ["source_system", "load_date"]
    lags_df = drop_null_keys(raw_sales_df, "transaction_timestamp", LOAD_TIME).select(
        col("_source_system").alias("source_system"),
        utc_date(LOAD_TIME).alias("load_date"),
        (unix_micros(LOAD_TIME) - unix_micros("transaction_timestamp")).alias("lag"),
    )
    percentiles = {
        "median_lag_seconds": 0.5,
        "p95_lag_seconds": 0.95,
        "max_lag_seconds": 1.0,
    }
    late_counts_df = lags_df.groupBy(*group_keys).agg(
        count_if(col("lag") > MICROS_PER_DAY).alias("late_rows")
    )
    return join_null_safe(
        late_counts_df,
        exact_percentiles(lags_df, group_keys, "lag", percentiles),
        group_keys,
    ).select(
        *group_keys,
        "row_count",
        "late_rows",
        *((col(name) / MICROS_PER_SECOND).alias(name) for name in percentiles),
    )


def summarize_bus_health(deliveries_df: DataFrame) -> DataFrame:
    """Count total, redelivered, malformed and late (over one day) messages per source system and publish date.

    Payloads are validated before the shuffle, so only a few flags per message are shuffled.
    """
    delay = unix_micros("publish_time") - unix_micros(f"{RECORD}.transaction_timestamp")
    flagged_df = parse_json(deliveries_df, "payload", SALE).select(
        "message_id",
        "source_system",
        utc_date("publish_time").alias("publish_date"),
        isnull(RECORD).alias("is_malformed"),
        (delay > MICROS_PER_DAY).alias("is_late"),
    )
    messages_df = flagged_df.groupBy(*flagged_df.columns).count()
    return messages_df.groupBy("source_system", "publish_date").agg(
        measures.row_count().alias("messages"),
        F.sum(col("count") - 1).alias("redeliveries"),
        count_if("is_malformed").alias("malformed_messages"),
        count_if("is_late").alias("late_messages"),
    )


def find_snapshot_gaps(inventory_df: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive inventory snapshots of each store and product."""
    keys = ["store_id", "product_id"]
    dates_df = (
        drop_null_keys(drop_unidentified_stock(inventory_df), "snapshot_date")
        .select(*keys, "snapshot_date")
        .distinct()
    )
    previous_date = lag("snapshot_date").over(
        Window.partitionBy(*keys).orderBy("snapshot_date")
    )
    return dates_df.select(
        *keys,
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("snapshot_date", 1).alias("gap_end"),
        (elapsed_days(previous_date, "snapshot_date") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def _summarize_violations(
    sales_df: DataFrame, violations: Iterable[Column]
) -> DataFrame:
    """Aggregate row count, revenue and date range per violation. Each is an identifying struct, or null for a valid row."""
    exploded_df = sales_df.select(
        explode(array(*violations)).alias("_fault"), "total_amount", "transaction_date"
    )
    failing_df = exploded_df.dropna(subset="_fault").select(
        "_fault.*", "total_amount", "transaction_date"
    )
    return failing_df.groupBy(*failing_df.columns[:-2]).agg(
        measures.row_count().alias("failing_rows"),
        measures.revenue().alias("revenue"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
