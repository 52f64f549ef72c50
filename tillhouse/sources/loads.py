"""Plain Parquet tables with incremental loads and rewrites that preserve load lineage.

A load is a ``load_id=<name>`` folder or a file written by an external tool. Compaction and erasure
rewrite loads into a compaction directory, ``packed=<number>``, partitioned by load month. Each row
keeps its original load ID, and a metadata file lists the replaced parts. Loads and compactions are
staged in a hidden folder and committed by renaming it, so they become visible atomically.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.dates import month_start, utc_date
from tillhouse.operators.versions import LOAD_TIME
from tillhouse.session import (
    SMALL_SPLIT_BYTES,
    limit_listing_parallelism,
    run_concurrently,
)
from tillhouse.sources import catalog
from tillhouse.sources.files import Journal, Location
from tillhouse.sources.streams import MicroBatchConfig, stream_files
from tillhouse.sources.tables import NULL_PARTITION

LOAD = "_load"
PART = "_part"
FILE = "_file"
MONTH = "load_month"

_LOAD_ID = "load_id"
_PACK = "packed="
_RECORD = "_pack.json"
_STAGED = "_staged-"


class SchemaMismatchError(ValueError):
    """Raised when incoming columns or types do not match the table schema."""


class VerificationError(RuntimeError):
    """Raised when rewritten files do not contain the expected rows."""


def check_schema(actual_schema: StructType, expected_schema: StructType) -> None:
    """Raise on missing columns, extra columns or type mismatches. Column order is ignored."""
    actual, expected = (
        {f"{field.name} {field.dataType.simpleString()}" for field in s}
        for s in (actual_schema, expected_schema)
    )
    if actual != expected:
        raise SchemaMismatchError(
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )


def build_load_filter(requested: Collection[str], available: Collection[str]) -> Column:
    """Build a filter for the ``requested`` loads among those ``available``, using the shorter of IN and NOT IN."""
    included = sorted(set(available).intersection(requested))
    excluded = sorted(set(available).difference(requested))
    if not excluded:
        return lit(True)
    return (
        col(LOAD).isin(included)
        if len(included) < len(excluded)
        else ~col(LOAD).isin(excluded)
    )


@dataclass(frozen=True)
class TableManifest:
    """A point-in-time snapshot of a table. Parts and loads are identified by paths relative to its root.

    ``loads`` maps each load to a fingerprint that changes if an external tool overwrites its file. ``parts`` maps
    the active files and folders to their loads, and ``replaced`` does the same for superseded parts still on disk.
    """

    loads: dict[str, str]
    parts: dict[str, list[str]]
    replaced: dict[str, list[str]]
    replaced_by: dict[str, str]
    packs: int


class AppendTable:
    """A table that supports concurrent appends but only one compaction at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.location = Location(spark, path)
        self._packed_schema = StructType([*schema, StructField(LOAD, StringType())])

    def create(self) -> "AppendTable":
        """Create an empty table if it does not exist."""
        if not self.location.exists():
            self.location.make_folder()
        return self

    def contents(self) -> TableManifest:
        """Build the table manifest without listing the data files in load and compaction directories."""
        if self.location.is_file():
            return TableManifest(
                {"": _file_fingerprint(self.location)}, {"": [""]}, {}, {}, 0
            )
        if not self.location.exists():
            raise FileNotFoundError(f"there is no table at {self.location.path}")
        names = self.location.names()
        compaction_dirs = [name for name in names if name.startswith(_PACK)]
        loads = dict(
            load
            for name in names
            if not name.startswith(_PACK)
            for load in self._loads_at(name)
        )
        loads_by_part, replaced_by = {load: [load] for load in loads}, {}
        for compaction_dir in compaction_dirs:
            metadata = json.loads(
                (self.location / compaction_dir / _RECORD).read_text()
            )
            loads |= metadata["loads"]
            replaced_by |= dict.fromkeys(metadata["replaces"], compaction_dir)
            months = (
                metadata["months"].keys() & (self.location / compaction_dir).names()
            )
            loads_by_part |= {
                f"{compaction_dir}/{month}": metadata["months"][month]
                for month in sorted(months)
            }
        active_parts = {
            part: part_loads
            for part, part_loads in loads_by_part.items()
            if part not in replaced_by
        }
        replaced_parts = {
            part: part_loads
            for part, part_loads in loads_by_part.items()
            if part in replaced_by
        }
        return TableManifest(
            loads, active_parts, replaced_parts, replaced_by, len(compaction_dirs)
        )

    def loads(self) -> list[str]:
        """Return the sorted IDs of all committed loads."""
        prefix = f"{_LOAD_ID}="
        return sorted(
            load.removeprefix(prefix)
            for load in self.contents().loads
            if load.startswith(prefix)
        )

    def last_load(self) -> str | None:
        """Return the lexicographically greatest committed load ID, if any."""
        if self._is_packed():
            return max(self.loads(), default=None)
        name = self.location.last_name(f"{_LOAD_ID}=*")
        return name and name.removeprefix(f"{_LOAD_ID}=")

    def read(self, *load_ids: str) -> DataFrame:
        """Read the current snapshot of the table, optionally limited to the given load IDs."""
        requested = [f"{_LOAD_ID}={load_id}" for load_id in load_ids]
        if not self._is_packed():
            df = self._scan(requested or [""], self.schema)
            # Check again: a first compaction committed during the listing would duplicate the loads it replaces.
            if not self._is_packed():
                return df
        manifest = self.contents()
        return self.read_loads(manifest, requested or manifest.loads).drop(LOAD)

    def read_loads(self, manifest: TableManifest, loads: Collection[str]) -> DataFrame:
        """Read the given loads, including the ``_load`` column."""
        requested = set(loads)
        parts = [
            part
            for part, part_loads in manifest.parts.items()
            if not requested.isdisjoint(part_loads)
        ]
        available = [load for part in parts for load in manifest.parts[part]]
        return (
            self.read_parts(parts)
            .select(*self._packed_schema.names)
            .filter(build_load_filter(requested, available))
        )

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        """Read the given parts with the ``_load``, ``_part``, ``load_month`` and ``_file`` metadata columns."""
        return self._with_origin(self._scan(parts, self._packed_schema), parts)

    def stream_parts(self, batch_config: MicroBatchConfig) -> DataFrame:
        """Stream all existing and new files with the columns of ``read_parts``. Compacted rows are re-emitted."""
        return self._with_origin(
            stream_files(
                self.spark,
                self.location.path,
                "parquet",
                self._packed_schema,
                batch_config,
            )
        )

    def stream(
        self, checkpoint: str, batch_config: MicroBatchConfig = MicroBatchConfig()
    ) -> DataFrame:
        """Stream all existing and new rows exactly once, regardless of compaction.

        On each start, every new load is pinned to the oldest location that still contains it. The mapping is
        persisted alongside the checkpoint, and copies of the load in other compaction directories are skipped.
        """
        journal = Journal(Location(self.spark, checkpoint))
        manifest = self.contents()
        saved_sources = journal.last() or {}
        source_by_load = dict(saved_sources)
        for part, part_loads in sorted(
            (manifest.replaced | manifest.parts).items(),
            key=lambda item: _get_compaction_dir(item[0]),
        ):
            for load in part_loads:
                source_by_load.setdefault(load, _get_compaction_dir(part))
        if source_by_load != saved_sources:
            journal.add(source_by_load)
        compacted_loads = [
            f"{source_dir}/{load}"
            for load, source_dir in source_by_load.items()
            if source_dir
        ]
        part_root = substring_index(PART, "/", 1)
        is_uncompacted = ~part_root.startswith(_PACK)
        df = self.stream_parts(batch_config).filter(
            is_uncompacted | part_root.isin(sorted(set(source_by_load.values())))
        )
        return df.filter(
            is_uncompacted | concat_ws("/", part_root, LOAD).isin(compacted_loads)
        ).select(*self.schema.names)

    def live(self) -> DataFrame:
        """Return a DataFrame that picks up new loads on each execution. Single-file tables are read statically."""
        snapshot_df = self.read()
        if self.location.is_file():
            return snapshot_df
        name = catalog.internal_name(self.location)
        self._external().publish(name)
        return self.spark.table(name).drop(_LOAD_ID)

    def publish(self, name: str) -> None:
        """Register the table in the catalog with an added ``load_id`` column. Writers keep the entry up to date."""
        self._external().publish(name)
        catalog.bind_location(self.location, name)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append rows under ``load_id``, skipping the write if that load already exists or has been compacted."""
        check_schema(df.schema, self.schema)
        folder = f"{_LOAD_ID}={load_id}"
        if self._is_packed() and folder in self.contents().replaced_by:
            return
        if not (self.location / folder).exists():
            with _cleanup_on_failure(self.location.fresh(_STAGED)) as staged:
                df.select(*self.schema.names).write.parquet(
                    staged.path, compression="zstd"
                )
                staged.move_to(self.location / folder)
        for name in self._catalog_names():
            if self.spark.catalog.tableExists(name):
                catalog.ExternalTable(
                    self.location, self.schema, "", _LOAD_ID, {load_id: folder}
                ).add_partitions(name)
            else:
                self._external().publish(name)

    def stage_pack(self, df: DataFrame) -> Location:
        """Write rows from ``read_parts`` to a hidden staging folder, one file per task and month.

        Row groups are kept small so that several tasks can read a file in parallel.
        """
        with _cleanup_on_failure(self.location.fresh(_STAGED)) as staged:
            writer = df.select(*self._packed_schema.names, MONTH).write.partitionBy(
                MONTH
            )
            writer.option("parquet.block.size", SMALL_SPLIT_BYTES).parquet(staged.path)
        return staged

    def swap(
        self,
        manifest: TableManifest,
        parts: Collection[str],
        staged: Location,
        expected_df: DataFrame,
    ) -> None:
        """Replace ``parts`` with a staged compaction after verifying it against ``expected_df`` per load and month.

        Loads appended after ``manifest`` was built are preserved. Fails if another compaction has committed since.
        """
        loads = {
            load: manifest.loads[load]
            for part in parts
            for load in manifest.parts[part]
        }
        with _cleanup_on_failure(staged):
            metadata = {
                "replaces": sorted(parts),
                "loads": loads,
                "months": self._verified_months(staged, expected_df),
            }
            staged.publish_text(_RECORD, json.dumps(metadata))
            staged.move_to(self.location / f"{_PACK}{manifest.packs + 1:08d}")
        self.republish()

    def republish(self) -> None:
        """Sync the table's catalog entries with its active parts."""
        for name in self._catalog_names():
            self._external().publish(name)

    def unused(self, cutoff: datetime | None = None) -> list[Location]:
        """List superseded parts and staging folders left by other programs, optionally only up to ``cutoff``."""
        manifest, root = self.contents(), self.location
        mtime_sources = {
            part: root / manifest.replaced_by[part] / _RECORD
            for part in manifest.replaced
        }
        staging_dirs = (
            name for name in root.names(hidden=True) if name.startswith(_STAGED)
        )
        mtime_sources |= {
            name: root / name for name in staging_dirs if not (root / name).is_own()
        }
        return [
            root / name
            for name, source in mtime_sources.items()
            if not cutoff or source.modified() <= cutoff
        ]

    def _verified_months(
        self, staged: Location, expected_df: DataFrame
    ) -> dict[str, list[str]]:
        """Verify a staged compaction's checksums and return the loads in each month partition."""
        reader = self.spark.read.schema(self._packed_schema).option(
            "recursiveFileLookup", True
        )
        staged_df = reader.parquet(staged.path).withColumn(MONTH, self._month())
        actual, expected = run_concurrently(
            self.spark,
            *(self._checksums(df).collect for df in (staged_df, expected_df)),
        )
        if set(actual) != set(expected):
            raise VerificationError(
                f"{staged.path} differs from the rows that it was to replace"
            )
        loads_by_month = defaultdict(list)
        for load, month, *_ in actual:
            loads_by_month[f"{MONTH}={month or NULL_PARTITION}"].append(load)
        return loads_by_month

    def _is_packed(self) -> bool:
        return (self.location / f"{_PACK}{1:08d}").exists()

    def _loads_at(self, name: str) -> Iterator[tuple[str, str]]:
        entry = self.location / name
        if name.startswith(f"{_LOAD_ID}="):
            yield name, ""
        elif entry.is_file():
            yield name, _file_fingerprint(entry)
        else:
            for child in entry.names():
                yield from self._loads_at(f"{name}/{child}")

    def _scan(self, parts: Collection[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*((self.location / part).path for part in parts))

    def _with_origin(self, df: DataFrame, parts: Collection[str] = ()) -> DataFrame:
        """Add lineage columns. The file path is referenced once because Spark re-evaluates each reference per row."""
        part = _part_from_path(
            self.location.relative(col("_metadata.file_path")), parts
        )
        lineage_cols = {
            LOAD: coalesce(LOAD, part),
            PART: part,
            MONTH: self._month(),
            FILE: col("_metadata"),
        }
        return df.withColumns(lineage_cols)

    def _month(self) -> Column:
        return (
            month_start(utc_date(LOAD_TIME))
            if LOAD_TIME in self.schema.names
            else lit(None).cast("date")
        )

    def _checksums(self, df: DataFrame) -> DataFrame:
        """Compute row counts and order-independent checksums. The hash skips nulls, so null flags are included."""
        row_hash = xxhash64(*self.schema.names, *map(isnull, self.schema.names)).cast(
            "decimal(28,0)"
        )
        return df.groupBy(LOAD, col(MONTH).cast("string")).agg(
            count(lit(1)), F.sum(row_hash)
        )

    def _catalog_names(self) -> list[str]:
        internal_name = catalog.internal_name(self.location)
        binding = catalog.get_binding(self.location)
        return (
            [internal_name] if self.spark.catalog.tableExists(internal_name) else []
        ) + ([binding["name"]] if binding else [])

    def _external(self) -> catalog.ExternalTable:
        """Build the external table definition, with one partition per load, compacted month or other data folder."""
        if self.location.is_file():
            return catalog.ExternalTable(
                self.location, self.schema, _file_fingerprint(self.location)
            )

        def get_partition_dirs(parts: Collection[str]) -> set[str]:
            return {
                (
                    part
                    if part.startswith((f"{_LOAD_ID}=", _PACK))
                    else part.rpartition("/")[0]
                )
                for part in parts
            }

        def get_partition_value(folder: str) -> str:
            if folder.startswith(f"{_LOAD_ID}="):
                return folder.partition("=")[2]
            return f"{'packed' if _get_compaction_dir(folder) else 'plain'}-{sha256(folder.encode()).hexdigest()[:16]}"

        manifest = self.contents()
        active_dirs = get_partition_dirs(manifest.parts) | (
            {""} - get_partition_dirs(manifest.replaced)
        )
        schema = StructType([*self.schema, StructField(_LOAD_ID, StringType())])
        partitions = {
            get_partition_value(folder): folder for folder in sorted(active_dirs)
        }
        return catalog.ExternalTable(
            self.location, schema, str(manifest.packs), _LOAD_ID, partitions
        )


@contextmanager
def _cleanup_on_failure(staged: Location) -> Iterator[Location]:
    try:
        yield staged
    except Exception:
        staged.remove_if_own()
        raise


def _part_from_path(path: Column, parts: Collection[str]) -> Column:
    """Extract the part from a file path, avoiding a per-row regex when ``parts`` are all load folders or all files."""
    if parts and all(part.startswith(f"{_LOAD_ID}=") for part in parts):
        return substring_index(path, "/", 1)
    if parts and not any(part.startswith((f"{_LOAD_ID}=", _PACK)) for part in parts):
        return path
    return regexp_extract(path, f"(?s){_LOAD_ID}=[^/]*|{_PACK}[^/]*/?[^/]*|.*", 0)


def _file_fingerprint(file: Location) -> str:
    return f"{file.size()} bytes at {file.modified().isoformat()}"


def _get_compaction_dir(part: str) -> str:
    return part.partition("/")[0] if part.startswith(_PACK) else ""
