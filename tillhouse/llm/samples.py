"""Bounded sampling and top-N selection for model fitting.

A plain sort and limit makes every partition send N rows to a single task. These functions first filter by a
threshold that only about N rows pass, so the cost of that step is independent of the input size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, log2, xxhash64


def sample_by_hash(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return a deterministic sample of at most ``n`` rows, those with the smallest hashes of ``column``."""
    fraction = min(1.0, (2 * n + 20) / max(df.count(), 1))
    row_hash = xxhash64(column)
    return (
        df.filter(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(n)
    )


def top_n_by_count(df: DataFrame, count_column: str, key: str, n: int) -> DataFrame:
    """Return the top ``n`` rows, ordered by descending count and then by key."""
    bucket = floor(8 * log2(count_column))
    cumulative_rows, min_bucket = 0, 0
    for min_bucket, bucket_size in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows >= n:
            break
    return df.filter(bucket >= min_bucket).orderBy(desc(count_column), key).limit(n)
