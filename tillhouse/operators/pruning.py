"""Data skipping for batch key lookups in sorted Parquet files.

Files are pruned by their min/max key range, for any number of keys. Keys outside every file's range, such as
a day's new orders, are dropped too. The remaining keys are pushed down to Parquet, whose page index
locates one small page per key. Bytes read scale with the number of keys, not the table size.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    char,
    col,
    concat,
    desc,
    explode,
    isnull,
    least,
    left,
    lit,
    row_number,
    sequence,
    when,
)

from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import configured, run_concurrently

# Use small pages, and disable dictionary encoding so reading one page does not also require the dictionary.
PRUNING_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1_000_000,
    "parquet.page.row.count.limit": 512,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}

# For IN lists longer than this threshold, Parquet filters only on the list's min and max.
_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_VALUES_PER_LIST = 256
_MAX_LISTED_VALUES = 16_384
_MAX_RANGES = 64
_MAX_PREFIX_LENGTH = 32


def file_ranges(df: DataFrame, column: str, file_column: Column) -> DataFrame:
    """Return a column's min (``low``) and max (``high``) for each ``file``, treating null as the lowest value."""
    low = when(F.count(column) == F.count(lit(1)), F.min(column))
    return df.groupBy(file_column.alias("file")).agg(
        low.alias("low"), F.max(column).alias("high")
    )


@contextmanager
def searching(
    wanted: DataFrame, column: str, ranges: DataFrame
) -> Iterator[tuple[list[str], Column]]:
    """Yield the files whose range contains a ``wanted`` value, and a predicate to push down within the context.

    A single sweep over the sorted values and range endpoints finds both, avoiding a range join.
    """
    endpoints_df = ranges.selectExpr(
        "file", "stack(2, low, 1, high, -1) AS (value, opens)"
    )
    values_df = wanted.select(
        col(column).alias("value"), lit(0).alias("opens")
    ).distinct()
    sweep_df = with_running_totals(
        endpoints_df.unionByName(values_df, allowMissingColumns=True),
        [asc("value"), desc("opens"), asc("file")],
        {"open_files": col("opens"), "values": (col("opens") == 0).cast("int")},
    )
    file_hits_df = (
        sweep_df.dropna(subset="file")
        .groupBy("file")
        .agg((F.max("values") > F.min("values")).alias("hit"))
    )
    candidate_keys_df = sweep_df.filter("opens = 0 AND open_files > 0").select(
        col("value").alias(column)
    )

    files, predicate = run_concurrently(
        wanted.sparkSession,
        file_hits_df.filter("hit").collect,
        lambda: _membership_predicate(candidate_keys_df, column),
    )
    with configured(wanted.sparkSession, _LIST_SETTING, _VALUES_PER_LIST):
        yield [file for file, _ in files], predicate


def covering_range_predicate(
    df: DataFrame, column: str, max_prefix_length: int = _MAX_PREFIX_LENGTH
) -> Column:
    """Build a predicate matching null and at most 64 ranges that together cover every value of a column.

    Values are grouped by the longest prefix that stays within that limit. An old outlier therefore gets
    its own range, whereas a single min/max range would span the entire history.
    Prefixes are capped at ``max_prefix_length``. Groups for shorter prefixes are rolled up from that length.
    """
    value = col(column)
    # Prepend the length so that numbers with different digit counts never share a group.
    encoded = concat(
        char(least(F.length(value.cast("string")), lit(255))), value.cast("string")
    )
    prefixes_df = (
        df.select(value)
        .dropna()
        .groupBy(left(encoded, lit(max_prefix_length)).alias("_prefix"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.max(F.length(encoded)).alias("longest"),
        )
        .withColumn("_length", explode(sequence(lit(0), F.length("_prefix"))))
        .groupBy("_length", left("_prefix", col("_length")))
        .agg(
            F.min("low").cast("string").alias("low"),
            F.max("high").cast("string").alias("high"),
            F.max("longest"),
        )
    )
    ranked_df = prefixes_df.withColumn(
        "_rank", row_number().over(Window.partitionBy("_length").orderBy("low"))
    )
    prefix_groups = (
        ranked_df.filter(col("_rank") <= _MAX_RANGES + 1).drop("_rank").collect()
    )

    # Carry forward the ranges of values shorter than the current prefix length.
    ranges_by_length, completed_ranges, ranges = defaultdict(list), [], []
    for length, _, low, high, max_length in prefix_groups:
        ranges_by_length[length].append((low, high, max_length == length))
    for length in sorted(ranges_by_length):
        if len(completed_ranges) + len(ranges_by_length[length]) > _MAX_RANGES:
            break
        ranges = completed_ranges + ranges_by_length[length]
        completed_ranges = [entry for entry in ranges if entry[2]]

    data_type = df.schema[column].dataType
    range_predicates = (
        value.between(lit(low).cast(data_type), lit(high).cast(data_type))
        for low, high, _ in ranges
    )
    return _any_of([value.isNull(), *range_predicates])


def _membership_predicate(df: DataFrame, column: str) -> Column:
    """Build a predicate matching null and a column's values, falling back to covering ranges if there are too many."""
    values = [value for (value,) in df.dropna().take(_MAX_LISTED_VALUES + 1)]
    if len(values) > _MAX_LISTED_VALUES:
        return covering_range_predicate(df, column, _max_prefix_depth(values))
    chunks = (
        values[start : start + _VALUES_PER_LIST]
        for start in range(0, len(values), _VALUES_PER_LIST)
    )
    return _any_of([isnull(column), *map(col(column).isin, chunks)])


def _max_prefix_depth(sample_values: list) -> int:
    """Bound the prefix length from a sample: a length that yields too many groups here also does on the full data."""
    encoded_values = [(len(text), text) for text in map(str, sample_values)]
    group_counts = (
        len({(size, text[:length]) for size, text in encoded_values})
        for length in range(_MAX_PREFIX_LENGTH)
    )
    return next(
        (length for length, count in enumerate(group_counts) if count > _MAX_RANGES),
        _MAX_PREFIX_LENGTH,
    )


def _any_of(tests: list[Column]) -> Column:
    """Combine predicates into a balanced OR tree, since a long chain would overflow the planner's stack."""
    while len(tests) > 1:
        tests = [*tests[2:], tests[0] | tests[1]]
    return tests[0]
