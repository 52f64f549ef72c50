"""Expire old builds and garbage-collect unreferenced data.

Builds are marked as expired before searching for folders that no retained build references. An interruption
at any point therefore leaves retained builds intact, and a rerun finds the remaining folders.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.gold import LAYOUTS
from tillhouse.models.warehouse import Warehouse
from tillhouse.scratch import get_scratch_dir
from tillhouse.session import create_local_dataframe
from tillhouse.sources.files import Location
from tillhouse.sources.tables import REPLACED


class UnusedFolder(NamedTuple):
    """A folder eligible for cleanup: ``superseded``, ``abandoned`` by an interrupted job, or ``scratch``."""

    folder: Location
    kind: str


def expire(warehouse: Warehouse, cutoff: datetime) -> list[UnusedFolder]:
    """Expire the builds superseded as of ``cutoff``, and return all folders unused since then."""
    warehouse.builds.republish()
    warehouse.builds.keep_only(warehouse.builds.in_use(cutoff))
    return [
        *find_unused_folders(warehouse, warehouse.builds.retained(), cutoff),
        *find_stale_scratch(warehouse, cutoff),
    ]


def find_unused_folders(
    warehouse: Warehouse, retained: Sequence[int], cutoff: datetime | None
) -> Iterator[UnusedFolder]:
    """Yield the folders that no retained build references and no other table or export has used since ``cutoff``."""
    yield from _find_unused_gold(warehouse, retained, cutoff)
    for table in warehouse.side_tables():
        yield from (
            UnusedFolder(table.location / folder, "superseded")
            for folder in table.superseded(cutoff)
        )
    for folder in (
        warehouse.location / REPLACED / name
        for name in (warehouse.location / REPLACED).names()
    ):
        if cutoff is None or folder.modified() <= cutoff:
            yield UnusedFolder(folder, "superseded")


def find_stale_scratch(
    warehouse: Warehouse, cutoff: datetime
) -> Iterator[UnusedFolder]:
    """Yield the shared scratch tables and incomplete exports not modified after ``cutoff``."""
    if warehouse.builds.is_building():
        return
    search_dirs = {
        ("scratch-", "steps-"): get_scratch_dir(warehouse.spark),
        ("_staged-",): warehouse.location,
    }
    for prefixes, parent in search_dirs.items():
        folders = (
            parent / name
            for name in parent.names(hidden=True)
            if name.startswith(prefixes)
        )
        yield from (
            UnusedFolder(folder, "scratch")
            for folder in folders
            if folder.modified() <= cutoff
        )


def delete_unused_folders(
    spark: SparkSession, unused_folders: Iterable[UnusedFolder]
) -> DataFrame:
    """Delete only the folders written by this process, and return every folder with a ``removed`` flag."""
    results = [
        (folder.path, kind, folder.remove_if_own())
        for folder, kind in list(unused_folders)
    ]
    return create_local_dataframe(
        spark, results, "folder string, kind string, removed boolean"
    )


def _find_unused_gold(
    warehouse: Warehouse, retained: Sequence[int], cutoff: datetime | None
) -> Iterator[UnusedFolder]:
    """Yield unused gold folders, skipping uncommitted writes that may belong to a running build.

    This process knows whether it has a build in progress. A write from another process can no longer be
    committed once the table has a newer committed write.
    """
    retained = set(retained)
    live_folders = {name: set() for name in LAYOUTS}
    logged_writes = {name: set() for name in LAYOUTS}
    for build in warehouse.builds.entries():
        for name, version in build.tables.items():
            logged_writes[name].update(map(_write_id, version["folders"]))
            if build.number in retained or build.number > max(retained, default=0):
                live_folders[name].update(version["folders"])

    for name in LAYOUTS:
        table = warehouse.table(name)
        committed_mtimes = [
            (table.location / write_id).modified()
            for write_id in set(map(_write_id, table.folders()))
        ]
        for folder in table.other_folders(live_folders[name]):
            location = table.location / folder
            if _write_id(folder) in logged_writes[name]:
                yield UnusedFolder(location, "superseded")
            elif (
                cutoff is None or location.modified() <= cutoff
            ) and not warehouse.builds.is_building():
                if location.is_own() or any(
                    location.modified() < mtime for mtime in committed_mtimes
                ):
                    yield UnusedFolder(location, "abandoned")


def _write_id(folder: str) -> str:
    return folder.partition("/")[0]
