"""Rank and deduplicate record versions by key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct

from tillhouse.functions.dates import timestamp_literal

LOAD_TIME = "_ingested_at"


def version_order(
    columns: Sequence[str], keys: Sequence[str], sequence_col: str = LOAD_TIME
) -> list[str]:
    """Return the version sort columns: ``sequence_col``, then the other non-key columns as tie-breakers."""
    return [
        sequence_col,
        *(
            column
            for column in columns
            if column != sequence_col and column not in keys
        ),
    ]


def version_rank(
    df: DataFrame, keys: Sequence[str], sequence_col: str = LOAD_TIME
) -> Column:
    """Rank the versions of each key, starting at 1 for the latest. Nulls sort last."""
    order = [desc(column) for column in version_order(df.columns, keys, sequence_col)]
    return row_number().over(Window.partitionBy(*keys).orderBy(*order))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str = LOAD_TIME
) -> DataFrame:
    """Return the latest row for each key, regardless of input order. Null is treated as a regular key value.

    Ties are broken by the remaining columns, left to right, descending. Dropping trailing columns
    beforehand therefore does not affect the other values, and avoids reading and shuffling them.

    Spark also applies the rank filter before the shuffle, so each task emits at most one
    row per key, regardless of the number of duplicates.
    """
    return (
        df.withColumn("_rank", version_rank(df, keys, sequence_col))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def latest_per_key_by_aggregation(
    df: DataFrame, keys: Sequence[str], sequence_col: str = LOAD_TIME
) -> DataFrame:
    """Return the same rows as ``latest_per_key``, using an aggregate that Spark prunes if only the keys are used.

    A count then reads and shuffles only the keys, whereas a window rank always needs every tie-breaker column.
    """
    version = struct(*version_order(df.columns, keys, sequence_col))
    latest_df = df.groupBy(*keys).agg(F.max(version).alias("_newest"))
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def arrived_between(
    start: datetime | None, end: datetime | None, time_col: str = LOAD_TIME
) -> Column:
    """Build a predicate for ``[start, end)``. A ``None`` bound is unbounded; null timestamps count as earliest."""
    before_end = lit(True) if end is None else col(time_col) < timestamp_literal(end)
    return (
        col(time_col).isNull() | before_end
        if start is None
        else (col(time_col) >= timestamp_literal(start)) & before_end
    )
