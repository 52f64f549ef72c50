"""Compact the small files produced by frequent loads, by load month, without changing the data."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, pmod, xxhash64, zeroifnull

from tillhouse.functions.measures import row_count
from tillhouse.operators.joins import join_null_safe
from tillhouse.scratch import materialize, scratch_tables
from tillhouse.session import configured, create_local_dataframe, use_small_splits
from tillhouse.sources.loads import FILE, MONTH, PART, AppendTable, TableManifest
from tillhouse.sources.tables import NULL_PARTITION

TARGET_BYTES = 128 * 1024**2

# A part that spans several output files is distributed in runs of this many consecutive rows to preserve locality.
_ROWS_PER_RUN = 256
# Concurrent writers avoid Spark's per-task sort by partition column. Each task here has one month, so needs one writer.
_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 8
_SPAN_SCHEMA = f"{PART} string, {MONTH} date, _start double, _width double, _last int"


class _MonthSlice(NamedTuple):
    """File count and estimated size in bytes for one load month within one table part."""

    part: str
    month: str | None
    files: int
    size: float


def compact(table: AppendTable, target_bytes: int = TARGET_BYTES) -> None:
    """Compact a table into single-month files, with at most ``1 + 2 * bytes / target_bytes`` files per month.

    Single-month parts whose files average at least half the target size are skipped, so a row is rewritten
    only until it is in a large enough file, and a run without new loads writes nothing.
    """
    if table.location.is_file():
        raise ValueError(
            f"{table.location.path} is a delivered file; load it into a bronze layer first"
        )
    table.republish()
    manifest = table.contents()
    slices = _get_month_slices(table, manifest)
    candidates = _select_compaction_candidates(slices, target_bytes)
    empty_parts = manifest.parts.keys() - {s.part for s in slices}
    if not (parts := sorted({s.part for s in candidates} | empty_parts)):
        return

    sizes = Counter()
    for month_slice in candidates:
        sizes[month_slice.month] += month_slice.size
    df, file_counts = table.read_parts(parts), {
        month: math.ceil(size / target_bytes) for month, size in sizes.items()
    }
    while True:
        with scratch_tables(table.spark) as materialize_temp, configured(
            table.spark, _WRITERS_SETTING, _OPEN_FILES
        ):
            spans = materialize_temp(
                create_local_dataframe(
                    table.spark,
                    _assign_file_spans(candidates, sizes, file_counts),
                    _SPAN_SCHEMA,
                )
            )
            staging_dir = table.stage_pack(
                _repartition_by_spans(df, spans, sum(file_counts.values()))
            )
        # Small files are mostly overhead, so a compacted month may need fewer files than planned.
        output_sizes = {
            month: (staging_dir / f"{MONTH}={month or NULL_PARTITION}").size()
            for month in file_counts
        }
        if all(
            file_counts[month] <= 1 + 2 * size / target_bytes
            for month, size in output_sizes.items()
        ):
            break
        file_counts = {
            month: min(file_counts[month], math.ceil(size / target_bytes))
            for month, size in output_sizes.items()
        }
        staging_dir.remove_if_own()
    table.swap(manifest, parts, staging_dir, df)


def count_files_by_month(table: AppendTable) -> DataFrame:
    """Return the ``row_count`` of each ``load_month`` and the number of ``files`` containing its rows."""
    df = table.read_parts(table.contents().parts)
    file_stats = df.groupBy(MONTH, col(FILE)["file_path"]).count()
    return file_stats.groupBy(MONTH).agg(
        F.sum("count").alias("row_count"), row_count().alias("files")
    )


def profile_by_month(table: AppendTable, units_column: str | None) -> DataFrame:
    """Return the distinct row count and the sum of ``units_column`` for each ``load_month``."""
    distinct_df = (
        table.read_parts(table.contents().parts)
        .groupBy(MONTH, *table.schema.names)
        .count()
    )
    units_sum = zeroifnull(
        F.sum((col(units_column) if units_column else lit(0)) * col("count"))
    )
    with use_small_splits(table.spark):
        return materialize(
            distinct_df.groupBy(MONTH).agg(
                row_count().alias("distinct_rows"), units_sum.alias("units")
            )
        )


def _get_month_slices(table: AppendTable, manifest: TableManifest) -> list[_MonthSlice]:
    """Collect file statistics per part and month, prorating file sizes by row count. Only load times are read."""
    df = table.read_parts(manifest.parts).select(
        PART, MONTH, f"{FILE}.file_path", f"{FILE}.file_size"
    )
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy("file_path"))
    file_stats = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("size", col("file_size") * row_fraction)
    )
    slice_rows = (
        file_stats.groupBy(PART, col(MONTH).cast("string"))
        .agg(row_count(), F.sum("size"))
        .collect()
    )
    return sorted(
        (_MonthSlice(*row) for row in slice_rows), key=lambda s: (s.month or "", s.part)
    )


def _select_compaction_candidates(
    slices: list[_MonthSlice], target_bytes: int
) -> list[_MonthSlice]:
    months_per_part = Counter(s.part for s in slices)
    candidates = defaultdict(list)
    for month_slice in slices:
        if (
            months_per_part[month_slice.part] > 1
            or month_slice.files > 2 * month_slice.size / target_bytes
        ):
            candidates[month_slice.month].append(month_slice)

    def is_compacted(month_slice: _MonthSlice) -> bool:
        return (
            months_per_part[month_slice.part] == 1
            and month_slice.files <= 1 + 2 * month_slice.size / target_bytes
        )

    return [
        s
        for group in candidates.values()
        if len(group) > 1 or not is_compacted(group[0])
        for s in group
    ]


def _assign_file_spans(
    slices: list[_MonthSlice], sizes: Counter, file_counts: dict[str | None, int]
) -> Iterator[tuple]:
    """Assign each slice a contiguous range of its month's output file indices, proportional to its size."""
    first_index = {}
    offsets = Counter()
    next_index = 0
    for month, count in file_counts.items():
        first_index[month], next_index = next_index, next_index + count
    for part, month, _, size in slices:
        width = file_counts[month] * size / sizes[month]
        yield part, month, first_index[month] + offsets[month], width, first_index[
            month
        ] + file_counts[month] - 1
        offsets[month] += width


def _repartition_by_spans(df: DataFrame, spans: DataFrame, num_files: int) -> DataFrame:
    """Create one partition per output file. Rows stay in runs, as sorting would buffer the whole file uncompressed."""
    run_hash = xxhash64(
        col(FILE)["file_path"], floor(col(FILE)["row_index"] / _ROWS_PER_RUN)
    )
    position = col("_start") + col("_width") * pmod(run_hash, lit(2**20)) / 2**20
    assigned_df = join_null_safe(df, spans, [PART, MONTH]).withColumn(
        "_number", least(position.cast("int"), "_last")
    )
    return assigned_df.drop(FILE, PART).repartitionById(max(num_files, 1), "_number")
