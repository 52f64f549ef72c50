"""Exact ranks and running totals for data too large to sort in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from tillhouse.operators.joins import join_null_safe
from tillhouse.scratch import materialize

# Histogram bins per factor of e in the values: each bin is about 0.025% wide.
_BINS_PER_LOG = 4096


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total and a ``<name>_total`` grand total for each named amount.

    ``order_by`` must have no ties. Rows are range-partitioned and summed per partition, and
    only the partition subtotals are combined in a single task. The range bounds are sampled,
    so the partitioned rows are materialized before being read twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    global_window = Window.partitionBy(lit(0))
    offsets_df = subtotals_df.select(
        "_range",
        *(
            (F.sum(name).over(global_window.orderBy("_range")) - col(name)).alias(name)
            for name in amounts
        ),
        *(F.sum(name).over(global_window).alias(f"{name}_total") for name in amounts),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    get_ranks: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return ``row_count`` and the values at the requested 1-based ranks for each group, ignoring nulls.

    ``get_ranks`` maps the group size to named target ranks. The first pass builds a histogram
    with narrow logarithmic bins to locate each rank; the second sorts the distinct values
    in only those bins. ``df`` is read twice.
    """
    numeric_value = col(value_column).cast("double")
    bin_index = floor(
        signum(numeric_value) * log1p(F.abs(numeric_value)) * _BINS_PER_LOG
    )
    binned_df = df.filter(col(value_column).isNotNull()).select(
        *keys, value_column, bin_index.alias("_bin")
    )
    target_ranks = get_ranks(col("row_count"))

    group_window = Window.partitionBy(*keys)
    histogram_df = (
        binned_df.groupBy(*keys, "_bin")
        .count()
        .withColumns(
            {
                "_below": F.sum("count").over(group_window.orderBy("_bin"))
                - col("count"),
                "row_count": F.sum("count").over(group_window),
            }
        )
    )
    contains_rank = exists(
        array(*target_ranks.values()),
        lambda rank: (rank - col("_below")).between(1, col("count")),
    )
    target_bins_df = materialize(histogram_df.filter(contains_rank).drop("count"))

    candidates_df = (
        join_null_safe(binned_df, target_bins_df, [*keys, "_bin"])
        .groupBy(*target_bins_df.columns, value_column)
        .count()
    )
    last_rank = col("_below") + F.sum("count").over(
        Window.partitionBy(*keys, "_bin").orderBy(value_column)
    )
    return (
        candidates_df.withColumn("_last_rank", last_rank)
        .groupBy(*keys, "row_count")
        .agg(
            *(
                F.min(when(col("_last_rank") >= rank, col(value_column))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``row_count`` and percentiles for each group, interpolating linearly between adjacent values."""

    def get_fractional_rank(row_count: Column, quantile: float) -> Column:
        return (row_count - 1) * quantile + 1

    def get_bounding_ranks(row_count: Column) -> dict[str, Column]:
        return {
            f"_{name}_{bound}": round_fn(get_fractional_rank(row_count, quantile))
            for name, quantile in quantiles.items()
            for bound, round_fn in (("low", floor), ("high", ceil))
        }

    def interpolate(name: str) -> Column:
        low = col(f"_{name}_low")
        high = col(f"_{name}_high")
        return (
            low
            + (high - low)
            * (get_fractional_rank(col("row_count"), quantiles[name]) % 1)
        ).alias(name)

    return values_at_ranks(df, keys, value_column, get_bounding_ranks).select(
        *keys, "row_count", *map(interpolate, quantiles)
    )
