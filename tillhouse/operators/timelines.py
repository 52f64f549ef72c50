"""Skew-resistant lag and lead that avoid shuffling a key's entire history into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lag, lead, when

from tillhouse.functions.dates import MICROS_PER_HOUR, period_number


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the previous row for the same key. Timestamps must be non-null and unique per key."""
    return _with_adjacent_value(df, keys, time_col, asc(time_col), value, output_col)


def with_next(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the next row for the same key. Timestamps must be non-null and unique per key."""
    return _with_adjacent_value(df, keys, time_col, desc(time_col), value, output_col)


def to_validity_intervals(
    versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Rename ``time_col`` to ``valid_from`` and add the next version's timestamp as ``valid_to``."""
    return with_next(
        versions, keys, time_col, col(time_col), "valid_to"
    ).withColumnRenamed(time_col, "valid_from")


def _with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Compute the lag within hourly buckets, then across buckets using only their first and last rows."""
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(order)
    bucketed_df = df.withColumn(
        "_hour", period_number(time_col, MICROS_PER_HOUR)
    ).withColumns(
        {
            output_col: lag(value).over(hour_window),
            "_first": lag(time_col).over(hour_window).isNull(),
            "_last": lead(time_col).over(hour_window).isNull(),
        }
    )
    interior_bucket = when(~col("_first") & ~col("_last"), col("_hour"))
    boundary_lag = lag(value).over(
        Window.partitionBy(*keys, interior_bucket).orderBy(order)
    )
    adjacent_value = when(col("_first"), boundary_lag).otherwise(col(output_col))
    return bucketed_df.withColumn(output_col, adjacent_value).drop(
        "_hour", "_first", "_last"
    )
