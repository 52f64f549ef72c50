"""Operators for efficient exact distinct counts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from tillhouse.operators.cleansing import drop_null_keys

_SAMPLE_FRACTION = 0.01

# A key with fewer rows than this is never treated as skewed.
_HOT_KEY_ROWS = 10_000

# Recently sampled key counts, cached by query plan and input files.
_SAMPLE_CACHE: dict[tuple[int, int], tuple[int, int]] = {}
_SAMPLE_CACHE_SIZE = 256


def repartition_unless_skewed(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and repartition by the key unless it is skewed.

    Downstream windows and aggregations that include the key then need no further shuffle.
    If a sample shows a value with more than half an average partition's rows, repartitioning is
    skipped and each step shuffles by its own finer-grained keys. The results are the same.
    Sampling scans the whole column, so the counts are cached until the input files change.
    """
    non_null_df = drop_null_keys(df, key)
    max_key_count, sample_size = _sampled_counts(non_null_df.select(key))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_skewed = sample_size and max_key_count > max(
        _HOT_KEY_ROWS * _SAMPLE_FRACTION, sample_size / num_partitions / 2
    )
    return non_null_df if is_skewed else non_null_df.repartition(key)


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Build a predicate matching null and key values with more than half an average partition's rows in a sample.

    There are at most two hot keys per partition. All other rows can safely be partitioned by the key.
    """
    counts_df = (
        df.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_rows"))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = greatest(
        lit(_HOT_KEY_ROWS * _SAMPLE_FRACTION),
        counts_df.agg(F.sum("_rows")).scalar() / num_partitions / 2,
    )
    hot_keys = counts_df.filter(col("_rows") > threshold).select(key).dropna().collect()
    return isnull(key) | col(key).isin([value for (value,) in hot_keys])


def split_distinct_counts(
    aggregated_df: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Compute each distinct count of an aggregation in a separate pass. Best suited to materialized input.

    A single pass shuffles every distinct value with buffers for all other aggregates. Here Spark prunes each
    pass to its selected aggregates, so distinct values are shuffled without buffers and sums once per group.
    """
    partial_dfs = aggregated_df.drop(*count_columns), *(
        aggregated_df.select(*keys, column) for column in count_columns
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_dfs
    )
    aggregates = (F.max(name).alias(name) for name in aggregated_df.drop(*keys).columns)
    return union_df.groupBy(*keys).agg(*aggregates).fillna(0, list(count_columns))


def first_occurrence_depth(key: str, levels: Sequence[str]) -> Column:
    """Return the shallowest hierarchy depth at which a row is its key's first occurrence in its group, or null.

    Depth 0 is the grand total. Each key should have few rows, e.g. after grouping by the key and the levels.
    Counting the rows marked with a given depth or less gives the distinct keys in each group at that
    depth, so a rollup can sum counts instead of duplicating every key once per level.
    """
    window = Window.partitionBy(key).orderBy(*levels)
    depth = when(lag(key).over(window).isNull(), 0)
    for level_depth, level in enumerate(levels, 1):
        depth = depth.when(~lag(level).over(window).eqNullSafe(col(level)), level_depth)
    return when(isnotnull(key), depth)


def rollup_depth(levels: Sequence[str]) -> Column:
    """Return the number of levels a rollup row is grouped by."""
    return (len(levels) - bit_count(grouping_id())).cast("long")


def rollup_distinct_count(
    depth_column: str, count_column: str, levels: Sequence[str]
) -> Column:
    """Count the distinct keys in each rollup group from the row counts at each ``first_occurrence_depth``."""
    counts = (
        F.sum(when(col(depth_column) <= depth, col(count_column)).otherwise(0))
        for depth in range(len(levels) + 1)
    )
    return array(*counts)[rollup_depth(levels)]


def _sampled_counts(keys_df: DataFrame) -> tuple[int, int]:
    """Sample a column and return the count of its most frequent value and the sample size."""
    cache_key = keys_df.semanticHash(), hash(frozenset(keys_df.inputFiles()))
    if (stats := _SAMPLE_CACHE.get(cache_key)) is None:
        counts_df = (
            keys_df.sample(_SAMPLE_FRACTION, seed=0)
            .groupBy(*keys_df.columns)
            .agg(count("*").alias("_rows"))
        )
        stats = tuple(counts_df.agg(F.max("_rows"), F.sum("_rows")).first())
        if len(_SAMPLE_CACHE) >= _SAMPLE_CACHE_SIZE:
            _SAMPLE_CACHE.clear()
        _SAMPLE_CACHE[cache_key] = stats
    return stats
