"""Joins that tolerate skewed join keys.

No broadcast hints are used. Spark broadcasts a side that is below the session's broadcast
threshold, and otherwise shuffles both sides and splits skewed partitions at runtime.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from tillhouse.functions.keys import all_present
from tillhouse.scratch import materialize

_SPANS_PER_SLICE = 16
_MAX_SLICES = 1_000_000


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Perform a null-safe equi-join. The join keys appear once, with the values from ``left_df``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    if extra_condition is not None:
        condition &= extra_condition
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join to a lookup table on keys that may be heavily skewed. Null keys never match.

    Spark splits a skewed partition only if both sides of the join come straight from a shuffle.
    A lookup table has usually just been grouped or deduplicated by the same key, so a plain join
    would reuse that partitioning and leave the hot key in one task. The null-safe comparison
    hashes the keys differently, which forces a separate shuffle of the lookup table.
    """
    return join_null_safe(
        df, lookup_df.filter(all_present(*keys)), keys, how, extra_condition
    )


def as_of_join(
    df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    timestamp_column: str,
    how: str = "left",
) -> DataFrame:
    """Join each row to the validity interval for its key that contains its timestamp.

    ``intervals_df`` has ``valid_from`` and an exclusive ``valid_to``, null if open-ended. A key's intervals
    must not overlap. Keys with many intervals are split into time slices that become part of the
    join key, so each row is compared with only a few nearby intervals.

    Such keys are rare. Materializing their list tells Spark it is small, so joining it does not shuffle ``df``.
    """
    intervals_df = materialize(intervals_df)
    start = unix_micros("valid_from")
    end = unix_micros("valid_to")
    num_slices = least(floor(count(lit(1)) / _SPANS_PER_SLICE), lit(_MAX_SLICES))
    slice_specs_df = materialize(
        intervals_df.groupBy(key)
        .agg(
            F.min(start).alias("_origin"),
            (F.max(start) - F.min(start)).alias("_length"),
            num_slices.alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )

    def get_slice_index(micros: Column) -> Column:
        max_index = coalesce("_slices", lit(0))
        index = floor((micros - col("_origin")) / (col("_length") + 1) * max_index)
        return least(greatest(index, lit(0)), max_index)

    def with_slice(input_df: DataFrame, slice_index: Column) -> DataFrame:
        return (
            lookup_join(input_df, slice_specs_df, [key])
            .withColumn("_slice", slice_index)
            .drop("_origin", "_length", "_slices")
        )

    last_slice = when(end.isNull(), coalesce("_slices", lit(0))).otherwise(
        get_slice_index(end)
    )
    sliced_intervals_df = with_slice(
        intervals_df, explode(sequence(get_slice_index(start), last_slice))
    )
    sliced_df = with_slice(df, get_slice_index(unix_micros(timestamp_column)))
    in_interval = (col(timestamp_column) >= col("valid_from")) & (
        end.isNull() | (col(timestamp_column) < col("valid_to"))
    )
    return lookup_join(
        sliced_df, sliced_intervals_df, [key, "_slice"], how, in_interval
    ).drop("_slice", "valid_from", "valid_to")
