"""Register Parquet directories in the Spark catalog as external tables that any session can read.

A session caches the file listing of an unpartitioned table, but fetches a partitioned table's partitions from
the catalog on every read. Directories that are added or removed over time are therefore registered as partitions.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from threading import RLock

from pyspark.sql.types import StructType

from tillhouse.sources.files import Location

# Spark's check-then-create of a catalog entry is not atomic, so it must be serialized across threads.
_CATALOG_LOCK = RLock()


class NamespaceConflictError(ValueError):
    """Raised when a catalog namespace or table name is already in use by another owner."""


@dataclass(frozen=True)
class ExternalTable:
    """An external table definition. If partitioned by ``column``, ``partitions`` maps each value to its directory."""

    location: Location
    schema: StructType
    version: str
    column: str | None = None
    partitions: Mapping[str | None, str] = field(default_factory=dict)

    def publish(self, name: str) -> None:
        """Register this table as ``name``. If this version is already published, only add missing partitions.

        Otherwise, build a staging table and swap it in by renaming it. Readers may briefly find the table
        missing, but never see a partial table or a mix of two versions.
        """
        spark = self.location.spark
        root = self.location.qualified()
        version_label = _version_label(self.location, self.version)
        staging_table = f"{name}__next"
        with _CATALOG_LOCK:
            if is_published_version(name, self.location, self.version):
                self.add_partitions(name)
                return
            spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
            spark.sql(
                f"CREATE TABLE {staging_table} ({self.schema.toNullable().toDDL()}) USING parquet OPTIONS (timeZone 'UTC') "
                f"LOCATION {quote_sql_literal(root)} COMMENT {quote_sql_literal(version_label)}"
                + (f" PARTITIONED BY ({self.column})" if self.column else "")
            )
            self.add_partitions(staging_table)
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise NamespaceConflictError(f"{name} exists and is no external table")
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")

    def add_partitions(self, name: str) -> None:
        """Add any missing partitions to a published table in a single statement."""
        root = self.location.qualified()
        partition_specs = " ".join(
            f"PARTITION ({self.column} = {quote_sql_literal(value)}) LOCATION {quote_sql_literal(f'{root}/{subdir}')}"
            for value, subdir in self.partitions.items()
        )
        if partition_specs:
            with _CATALOG_LOCK:
                self.location.spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}"
                )


def is_published_version(name: str, location: Location, version: str) -> bool:
    """Return whether the table ``name`` is registered with the given location and version."""
    catalog = location.spark.catalog
    return catalog.tableExists(name) and catalog.getTable(
        name
    ).description == _version_label(location, version)


def claim_namespace(owner: Location, namespace: str, force: bool = False) -> None:
    """Create or claim a namespace for a directory. Raise if it holds another owner's tables, unless ``force`` is set."""
    if not re.fullmatch(r"\w+", namespace, re.ASCII):
        raise ValueError(
            f"a namespace is made of letters, digits and underscores, unlike {namespace!r}"
        )
    spark = owner.spark
    with _CATALOG_LOCK:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        if (
            current_owner := spark.catalog.getDatabase(namespace).description
        ) != owner.qualified():
            if (
                not force
                and spark.sql(f"SHOW TABLES IN {namespace}")
                .filter("NOT isTemporary")
                .first()
            ):
                raise NamespaceConflictError(
                    f"{namespace} is in use for {current_owner or 'other tables'}"
                )
            spark.sql(
                f"COMMENT ON NAMESPACE {namespace} IS {quote_sql_literal(owner.qualified())}"
            )


def bind_location(location: Location, name: str, **metadata: object) -> None:
    """Record a directory's published name in the catalog so that later writers keep that entry up to date."""
    spark = location.spark
    owner = spark.catalog.getDatabase(name.partition(".")[0]).description
    payload = quote_sql_literal(json.dumps({"name": name, "owner": owner, **metadata}))
    with _CATALOG_LOCK:
        spark.sql(
            f"CREATE OR REPLACE VIEW {internal_name(location)}_binding COMMENT {payload} AS SELECT {payload} AS note"
        )


def get_binding(location: Location) -> dict | None:
    """Return a directory's bound ``name`` and metadata, or None if unbound or its namespace is gone or reassigned."""
    catalog = location.spark.catalog
    view = f"{internal_name(location)}_binding"
    with _CATALOG_LOCK:
        if not catalog.tableExists(view):
            return None
        binding = json.loads(catalog.getTable(view).description)
    namespace = binding["name"].partition(".")[0]
    owner_matches = (
        catalog.databaseExists(namespace)
        and catalog.getDatabase(namespace).description == binding["owner"]
    )
    return binding if owner_matches else None


def internal_name(location: Location) -> str:
    """Return a unique internal catalog name derived from a hash of the directory path."""
    return f"default.tillhouse_{sha256(location.qualified().encode()).hexdigest()[:16]}"


def quote_sql_literal(text: str | None) -> str:
    """Escape and quote a string as a Spark SQL literal, mapping None to NULL."""
    return "NULL" if text is None else "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def _version_label(location: Location, version: str) -> str:
    return f"Version {version} of {location.qualified()}"
