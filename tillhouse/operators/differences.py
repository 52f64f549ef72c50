"""Null-safe multiset comparison of two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    try_sum,
    xxhash64,
)

from tillhouse.operators.sieve import build_bloom_filter, split_by_bloom_filter

WEIGHT = "_weight"

_FINGERPRINT_COLUMNS = ("_first_half", "_second_half")

# Rows per hash bucket, across both tables. Larger buckets mean fewer checksums but more false positives per differing row.
_ROWS_PER_CELL = 16

# Bits dropped from each half of a fingerprint to leave headroom for summing.
_CARRY_BITS = 16


def union_with_weights(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Union both DataFrames, with weight -1 for ``before_df`` rows and 1 for ``after_df`` rows."""
    return before_df.withColumn(WEIGHT, lit(-1)).unionByName(
        after_df.withColumn(WEIGHT, lit(1))
    )


def net_difference(df: DataFrame) -> DataFrame:
    """Sum the weights of each distinct row and keep the rows with a non-zero total."""
    net_df = df.groupBy(*df.drop(WEIGHT).columns).agg(F.sum(WEIGHT).alias(WEIGHT))
    return net_df.filter(col(WEIGHT) != 0)


def net_fingerprints(df: DataFrame) -> DataFrame:
    """Compute ``net_difference`` on 128-bit row fingerprints to avoid shuffling full rows.

    Identical rows rarely share a task, so the weights are summed only after the shuffle.
    """
    return net_difference(
        df.select(*_fingerprint(df), WEIGHT).repartition(*_FINGERPRINT_COLUMNS)
    )


def find_diff_candidates(df: DataFrame) -> DataFrame:
    """Return all copies of rows with a non-zero net weight, plus a few false positives, without shuffling full rows."""
    candidates_df, _ = split_by_bloom_filter(
        df,
        build_bloom_filter(net_fingerprints(df).select(*_FINGERPRINT_COLUMNS)),
        _fingerprint(df),
    )
    return candidates_df


def find_diff_candidates_by_day(
    df: DataFrame, date_column: str, keys: Sequence[str]
) -> DataFrame:
    """Like ``find_diff_candidates`` for tables partitioned by day, with a smaller shuffle but more false positives.

    Each day's rows are hashed by key into small buckets. The task that reads a day sums the weighted
    fingerprints per bucket, and only those checksums are shuffled. An overflow counts as a difference.
    """
    (avg_rows_per_day,) = df.groupBy(date_column).count().agg(avg("count")).first()
    bucket = xxhash64(
        date_column,
        pmod(xxhash64(*keys), lit(int(avg_rows_per_day or 0) // _ROWS_PER_CELL + 1)),
    )
    first_sum, second_sum = (
        try_sum(col(WEIGHT) * shiftright(half, _CARRY_BITS))
        for half in _fingerprint(df)
    )
    buckets_df = df.groupBy(bucket.alias("_cell")).agg(
        (first_sum.eqNullSafe(0) & second_sum.eqNullSafe(0)).alias("_cancels")
    )
    candidates_df, _ = split_by_bloom_filter(
        df,
        build_bloom_filter(buckets_df.filter("NOT _cancels").select("_cell")),
        [bucket],
    )
    return candidates_df


def _fingerprint(df: DataFrame) -> list[Column]:
    """Return the two 64-bit halves of a row fingerprint. Null flags are included because the hash skips nulls."""
    columns = df.drop(WEIGHT).columns
    return [
        xxhash64(lit(name), *columns, *map(isnull, columns)).alias(name)
        for name in _FINGERPRINT_COLUMNS
    ]
