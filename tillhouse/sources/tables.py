"""Parquet tables with atomic full overwrites, partition overwrites and merges by key.

Overwriting a folder in place deletes the old rows before the new ones are durable. Instead, every write
goes to a new folder, and a small commit file then lists the folders that make up the table.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StringType, StructType

from tillhouse.operators import pruning
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ranges import range_partition
from tillhouse.operators.sieve import build_bloom_filter, split_by_bloom_filter
from tillhouse.scratch import materialize
from tillhouse.session import limit_listing_parallelism
from tillhouse.sources.files import Journal, Location

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
REPLACED = "_replaced"
EXPORT_MARK = "_exported"
WRITE = "write=w"

# Up to this many range partitions are written as is; above it, Spark coalesces small ones to keep files large.
_MAX_FIXED_RANGES = 256

# Row count that justifies its own range partition. Below it, computing rows twice is cheaper than sampling keys separately.
_MANY_ROWS = 200_000
_TIEBREAKER_COLUMN = "_tie"

# Every build and partition rewrite adds files that are retained until they expire, so use strong compression.
_COMPRESSION_OPTIONS = {"compression": "zstd"}

# In a keyed table, a row with this flag marks its write as superseding all earlier rows for its key.
_REPLACE_MARKER_COLUMN = "_replaces_key"
_WRITES_PER_COMPACTION = 4

# Keyed writes of at least this size record each file's key range for pruning. Smaller ones are scanned in full.
_SEARCHED_BYTES = 4 << 20
_FILE_RANGES = "_file_ranges"


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and clustering of a table's files.

    ``day`` is the partition column, a date or a date part. ``cluster_by`` gives each file a sorted range of
    these columns; ending it with a unique column lets a skewed partition or value span many files.
    In a ``keyed`` table these columns are the key, and a merge writes only the keys it changes.
    With ``dealt``, writes assume their input was already repartitioned by ``deal`` and skip the shuffle.
    """

    day: str | None = None
    cluster_by: tuple[str, ...] = ()
    keyed: bool = False
    dealt: bool = False

    def deal(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Repartition rows for writing in this layout.

        ``keys`` is a plain scan of the leading sort columns, from a table that contains every key in ``df``.
        Range boundaries are then sampled from it, so ``df`` is computed only once.
        """
        sort_columns = self._order()
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if keys is not None and (row_count := keys.count()) >= _MANY_ROWS:
            min_partitions = (
                _MAX_FIXED_RANGES
                if self.day
                else df.sparkSession.sparkContext.defaultParallelism
            )
            if self.keyed:
                # Salt with a hash to split hot keys. Both hashes have the same distribution despite different inputs.
                df = df.withColumn(_TIEBREAKER_COLUMN, xxhash64(*df.columns))
                keys = keys.withColumn(
                    _TIEBREAKER_COLUMN, xxhash64(monotonically_increasing_id())
                )
            df = range_partition(
                df,
                keys,
                row_count,
                min(num_partitions, max(min_partitions, row_count // _MANY_ROWS)),
            ).drop(_TIEBREAKER_COLUMN)
        elif self.day and num_partitions <= _MAX_FIXED_RANGES:
            # Coalescing so few partitions would leave one task writing hundreds of date partitions sequentially.
            df = df.repartitionByRange(num_partitions, *sort_columns)
        elif self.keyed:
            df = df.repartitionByRange(*sort_columns, xxhash64(*df.columns))
        elif sort_columns:
            df = df.repartitionByRange(*sort_columns)
        return df

    def write(self, df: DataFrame, path: str) -> None:
        """Write rows to a new folder using this layout."""
        partition_columns = [self.day] if self.day else []
        sort_columns = self._order()
        df = df if self.dealt else self.deal(df)
        writer = (
            df.sortWithinPartitions(*sort_columns) if sort_columns else df
        ).write.partitionBy(*partition_columns)
        writer.options(
            **(pruning.PRUNING_WRITE_OPTIONS if self.keyed else _COMPRESSION_OPTIONS)
        ).parquet(path)

    def _order(self) -> list[str]:
        return [*([self.day] if self.day else []), *self.cluster_by]


class VersionStore(Protocol):
    """Storage for a table's commits."""

    def last(self) -> dict | None:
        """Return the latest commit, if any."""

    def add(self, record: dict) -> None:
        """Record a commit as the current version."""


class Table:
    """A single-writer table. Superseded folders are retained for readers that are still using them.

    A write may carry a ``position``, the sequence number of the change set it applies, or a ``note`` with lineage
    metadata. The first change set overwrites the table. Commits go to a journal in the table's
    folder, unless the table is part of a multi-table commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = TableLayout(),
        versions: VersionStore | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.location = Location(spark, path)
        self._journal = Journal(self.location / "_commits")
        self._versions = versions or self._journal

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return self._versions.last() is not None

    def position(self) -> int:
        """Return the sequence number of the last merged change set, or 0 if there is none."""
        return (self._versions.last() or {}).get("position", 0)

    def note(self) -> dict | None:
        """Return the lineage metadata of the latest commit."""
        return (self._versions.last() or {}).get("note")

    def folders(self) -> list[str]:
        """Return the folders of the current version, relative to the table path."""
        return (self._versions.last() or {}).get("folders", [])

    def as_stored(self) -> "Table":
        """Return this table with the partition column or keys recorded in its latest commit."""
        commit = self._head()
        layout = TableLayout(
            commit["partition_column"],
            tuple(commit.get("keys") or ()),
            bool(commit.get("keys")),
        )
        return Table(self.spark, self.location.path, layout, self._versions)

    def for_dealt_rows(self) -> "Table":
        """Return this table configured to write rows already repartitioned by ``TableLayout.deal``."""
        return Table(
            self.spark,
            self.location.path,
            replace(self.layout, dealt=True),
            self._versions,
        )

    def superseded(self, since: datetime | None = None) -> list[str]:
        """List folders outside the current version that have been neither current nor written ``since`` the given time."""
        referenced = set()
        latest_version = self._journal.last_number()
        for version in range(latest_version, 0, -1):
            referenced.update(self._journal.read(version)["folders"])
            if since is None or self._journal.written(version) < since:
                break
        # A folder newer than the latest commit may belong to a write that is still in progress.
        cutoff = min(filter(None, (since, self._journal.written(latest_version))))
        return [
            name
            for name in self.other_folders(referenced)
            if (self.location / name).modified() <= cutoff
        ]

    def other_folders(self, referenced: Collection[str]) -> list[str]:
        """List stored folders that are not ``referenced``. A fully unreferenced write is listed as one folder."""
        referenced, active_writes = set(referenced), {
            folder.partition("/")[0] for folder in referenced
        }
        unused_writes = [
            name
            for name in self.location.names()
            if name.startswith(WRITE) and name not in active_writes
        ]
        subpaths = (
            f"{write}/{name}"
            for write in sorted(active_writes - referenced)
            for name in (self.location / write).names()
        )
        return unused_writes + [
            path for path in subpaths if path not in referenced and path.count("=") == 2
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally from only some partitions. Partition filters also prune folders."""
        commit = self._head()
        return self._current(
            commit,
            [
                f
                for f in commit["folders"]
                if partitions is None or get_partition_value(f) in partitions
            ],
        )

    def salvage(self) -> DataFrame:
        """Read the current rows, skipping missing folders and corrupt files."""
        commit = self._head()
        existing_folders = [
            folder for folder in commit["folders"] if (self.location / folder).exists()
        ]
        return self._current(
            commit,
            existing_folders,
            self._stored(commit, existing_folders, ignoreCorruptFiles=True),
        )

    def read_keys(
        self, keys_df: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows that match ``keys_df`` on its key columns, which must include the leading one.

        Large writes are pruned to the files and pages that can contain the keys. Pruning is less effective
        for many scattered keys, so a Bloom filter is applied to the scanned rows before the shuffle.
        If given, ``store`` materializes the result exactly once.
        """
        commit = self._head()
        keys_df = keys_df.distinct()
        leading_key = self.layout.cluster_by[0]
        folders = commit["folders"]
        indexed_folders = [
            folder
            for folder in folders
            if (self.location / folder / _FILE_RANGES).exists()
        ]
        if not indexed_folders:
            matched_df = join_null_safe(
                self._current(commit, folders), keys_df, keys_df.columns, "semi"
            )
            return store(matched_df) if store else matched_df
        store = store or materialize
        keys_df = store(keys_df)
        ranges_df = self.spark.read.parquet(
            *(
                f"{self.location.path}/{folder}/{_FILE_RANGES}/part-*"
                for folder in indexed_folders
            )
        )
        with pruning.searching(keys_df, leading_key, ranges_df) as (files, condition):
            unindexed_df = self._stored(
                commit, [folder for folder in folders if folder not in indexed_folders]
            )
            pruned_df = self._current(
                commit,
                folders,
                self._stored(commit, files).filter(condition).unionByName(unindexed_df),
            )
            bloom_filter = build_bloom_filter(
                keys_df.select(
                    col(leading_key)
                    .try_cast(pruned_df.schema[leading_key].dataType)
                    .alias(leading_key)
                )
            )
            candidates_df, _ = split_by_bloom_filter(
                pruned_df, bloom_filter, [leading_key]
            )
            return store(
                join_null_safe(candidates_df, keys_df, keys_df.columns, "semi")
            )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``, at most one per calendar day."""
        values = df.select(col(self.layout.day).cast("string")).distinct().collect()
        return {NULL_PARTITION if value is None else value for (value,) in values}

    def within(self, partitions: Collection[str]) -> Column:
        """Return a predicate for rows in the given date partitions."""
        partition_column = col(self.layout.day)
        matches_date = partition_column.isin(
            [lit(name).cast("date") for name in partitions if name != NULL_PARTITION]
        )
        return (
            matches_date | partition_column.isNull()
            if NULL_PARTITION in partitions
            else matches_date
        )

    def replace(
        self, df: DataFrame, position: int = 0, note: dict | None = None
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df.schema, self._write(df), position, note)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        position: int = 0,
        note: dict | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, emptying any it has no rows for. Others are unchanged."""
        retained_folders = (
            []
            if position == 1
            else [
                folder
                for folder in self.folders()
                if get_partition_value(folder) not in partitions
            ]
        )
        new_folders = self._write(df) if partitions else []
        if unexpected_partitions := {
            get_partition_value(folder) for folder in new_folders
        }.difference(partitions):
            raise ValueError(
                f"rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        self._commit(df.schema, retained_folders + new_folders, position, note)

    def merge(
        self,
        affected_df: DataFrame,
        keys: Sequence[str],
        df: DataFrame,
        position: int = 0,
    ) -> None:
        """Delete the rows whose keys are in ``affected_df`` and insert ``df``, in one commit.

        For a partitioned table, ``affected_df`` must also include each key's old and new partition values.
        """
        if position == 1 or not self.exists():
            self.replace(df, position)
        elif self.layout.keyed:
            self._add_write(df, affected_df.select(*keys), position)
        else:
            partitions = self.partitions_of(affected_df) if self.layout.day else None
            merged_df = join_null_safe(
                self.read(partitions), affected_df.select(*keys), keys, "anti"
            ).unionByName(df)
            if partitions is None:
                self.replace(merged_df, position)
            else:
                self.replace_partitions(merged_df, partitions, position)

    def append(self, df: DataFrame, note: dict | None = None) -> None:
        """Append rows to a keyed table without replacing existing ones."""
        self._add_write(
            df, df.select(*self.layout.cluster_by).limit(0), self.position(), note
        )

    def checkpoint(self) -> str:
        """Return the streaming checkpoint path, which is inside the table's folder so the two stay together."""
        return f"{self.location.path}/_checkpoint"

    def _add_write(
        self,
        df: DataFrame,
        replaced_keys: DataFrame,
        position: int,
        note: dict | None = None,
    ) -> None:
        """Commit a change as a separate write. Recent writes are compacted once their total size reaches the preceding one's.

        This keeps both the number of writes in a table and the number of rewrites per row logarithmic.
        """
        folders = self.folders() + self._write(_with_replace_markers(df, replaced_keys))
        sizes = [(self.location / folder).size() for folder in folders]
        compact_from = next(
            (i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(folders) - compact_from >= _WRITES_PER_COMPACTION:
            commit = self._head()
            compacted_df = self._current(commit, folders[compact_from:])
            if compact_from:
                markers_df = self._stored(commit, folders[compact_from:]).filter(
                    _REPLACE_MARKER_COLUMN
                )
                compacted_df = _with_replace_markers(
                    compacted_df, markers_df.select(*commit["keys"])
                )
            folders[compact_from:] = self._write(compacted_df)
        self._commit(df.schema, folders, position, note)

    def _stored(self, commit: dict, paths: list[str], **options: bool) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        if commit.get("keys"):
            schema.add(_REPLACE_MARKER_COLUMN, BooleanType()).add("write", StringType())
        reader = self.spark.read.schema(schema).options(
            basePath=self.location.path, **options
        )
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*(f"{self.location.path}/{path}" for path in paths))

    def _current(
        self, commit: dict, folders: list[str], df: DataFrame | None = None
    ) -> DataFrame:
        df = self._stored(commit, folders) if df is None else df
        if keys := commit.get("keys"):
            markers_df = df.filter(_REPLACE_MARKER_COLUMN)
            df = df.filter(isnull(_REPLACE_MARKER_COLUMN))
            if len(folders) > 1:
                write_order = array_position(
                    lit([get_partition_value(folder) for folder in folders]),
                    col("write"),
                )
                latest_markers_df = markers_df.groupBy(*keys).agg(
                    F.max(write_order).alias("_latest")
                )
                df = join_null_safe(
                    df, latest_markers_df, keys, "anti", write_order < col("_latest")
                )
        return df.select(*(field["name"] for field in commit["schema"]["fields"]))

    def _write(self, df: DataFrame) -> list[str]:
        target = self.location.fresh(WRITE)
        folder = target.path.rpartition("/")[2]
        self.layout.write(df, target.path)
        if self.layout.keyed and target.size() >= _SEARCHED_BYTES:
            file_path = concat(lit(f"{folder}/"), col("_metadata.file_name"))
            ranges_df = pruning.file_ranges(
                self.spark.read.parquet(target.path),
                self.layout.cluster_by[0],
                file_path,
            )
            ranges_df.write.parquet((target / _FILE_RANGES).path)
        return (
            [f"{folder}/{name}" for name in target.names()]
            if self.layout.day
            else [folder]
        )

    def _commit(
        self, schema: StructType, folders: list[str], position: int, note: dict | None
    ) -> None:
        commit = {
            "schema": schema.jsonValue(),
            "partition_column": self.layout.day,
            "keys": list(self.layout.cluster_by) if self.layout.keyed else None,
            "folders": folders,
            "position": position,
            "note": note,
        }
        self._versions.add(commit)

    def _head(self) -> dict:
        commit = self._versions.last()
        if commit is None:
            raise FileNotFoundError(
                f"no table has been written to {self.location.path}"
            )
        if self.layout.day not in (None, commit["partition_column"]):
            raise ValueError(
                f"{self.location.path} is partitioned by {commit['partition_column']}"
            )
        if self.layout.keyed and list(self.layout.cluster_by) != commit.get("keys"):
            raise ValueError(f"{self.location.path} is keyed by {commit.get('keys')}")
        return commit


def export(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite a plain Parquet folder with ``df``, for tools that cannot read the commit journal.

    The rows are staged and then renamed into place. The previous export moves to the root's ``_replaced``.
    """
    root_location = Location(df.sparkSession, root)
    staging = root_location.fresh("_staged-")
    target = root_location / name
    df.write.parquet(staging.path)
    (staging / EXPORT_MARK).make_folder()
    if target.exists():
        (root_location / REPLACED).make_folder()
        target.move_to(root_location / REPLACED / f"{name}-{uuid4().hex}")
    staging.move_to(target)
    return df.sparkSession.read.schema(df.schema).parquet(target.path)


def get_partition_value(folder: str) -> str:
    """Extract the partition value or write ID from a table folder's name."""
    return folder.rpartition("=")[2]


def _with_replace_markers(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.unionByName(
        keys.distinct().withColumn(_REPLACE_MARKER_COLUMN, lit(True)),
        allowMissingColumns=True,
    )
