"""Commit log for star schema builds, tracking their table versions, their inputs and the live build.

A build writes its tables to new directories and then appends one journal entry listing the directories of
all tables. Readers therefore switch atomically, and earlier builds stay readable until they expire.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone
from hashlib import sha256
from itertools import pairwise
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from tillhouse.functions.dates import format_iso_timestamp
from tillhouse.models.gold import GOLD_TABLES, LAYOUTS
from tillhouse.settings import AS_OF, THRESHOLDS, Thresholds
from tillhouse.sources import catalog
from tillhouse.sources.files import Journal, Location
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.tables import NULL_PARTITION, Table, get_partition_value

RELEASED = "released"
HELD = "held"
ROLLED_BACK = "rolled_back"
AMENDED = "amended"
ERASED = "erased"

_COMMIT_LOCK = RLock()
# Number of open drafts per warehouse in this process.
_OPEN_DRAFTS: Counter[str] = Counter()


class BuildExpiredError(LookupError):
    """Raised when a build is in the log but its data is no longer retained."""


class ConcurrentBuildError(RuntimeError):
    """Raised when another job has modified a table since the draft was opened."""


@dataclass(frozen=True)
class BuildInputs:
    """The inputs that determine a gold table's contents.

    If ``follows_feed`` is set, customer records reflect the customer change feed.
    """

    snapshot: Snapshot
    as_of: date = AS_OF
    limits: Thresholds = THRESHOLDS
    follows_feed: bool = False


@dataclass(frozen=True)
class Build:
    """A journal entry recording a full build, a partial update or a rollback.

    ``live`` is the entry served to readers after this commit. ``release`` is the full build that this entry
    creates or amends, and ``previous`` is that release's rollback target; both are 0 if there is none.
    """

    number: int
    outcome: str
    run_ts: str
    live: int
    release: int = 0
    previous: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    basis: dict | None = None
    tests: Sequence[Sequence] = ()


class VersionedTables:
    """Gold tables pinned to specific versions. Writes are invisible to readers until committed."""

    def __init__(
        self,
        root: Location,
        versions: dict[str, dict],
        base_versions: dict[str, dict] | None = None,
    ):
        self.root = root
        self.versions = dict(versions)
        self.started_from = versions if base_versions is None else base_versions
        self._snapshots: dict[str, Snapshot] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.root.spark,
            (self.root / name).path,
            LAYOUTS[name],
            _VersionSlot(self.versions, name),
        )

    def read(self, name: str) -> DataFrame:
        """Read the named table at its pinned version."""
        return self.table(name).read()

    def basis(self, name: str) -> BuildInputs | None:
        """Return a table's build inputs, or None if the table or its metadata is missing."""
        if not (metadata := self.table(name).note()):
            return None
        if (key := metadata["snapshot"]) not in self._snapshots:
            self._snapshots[key] = Snapshot.from_json(
                self.root.spark, (self.root / "_snapshots" / key).read_text()
            )
        as_of = date.fromisoformat(metadata["as_of"])
        limits = Thresholds(**metadata["limits"])
        return BuildInputs(
            self._snapshots[key], as_of, limits, metadata["follows_feed"]
        )

    def note(self, basis: BuildInputs) -> dict:
        """Serialize build inputs as table metadata. The snapshot is stored once, keyed by its content hash."""
        snapshot_json = basis.snapshot.to_json()
        snapshot_dir = self.root / "_snapshots"
        key = f"{_digest(snapshot_json)}.json"
        with _COMMIT_LOCK:
            if not (snapshot_dir / key).exists():
                snapshot_dir.publish_text(key, snapshot_json)
        params = {
            "as_of": basis.as_of.isoformat(),
            "limits": asdict(basis.limits),
            "follows_feed": basis.follows_feed,
        }
        return {"snapshot": key, **params}

    def publish(self, namespace: str) -> None:
        """Register these versions of the star schema tables in a catalog namespace."""
        for name in (name for name in GOLD_TABLES if name in self.versions):
            table = self.table(name)
            full_name = f"{namespace}.{name}"
            version = _digest(json.dumps(table.folders()))
            if not catalog.is_published_version(full_name, table.location, version):
                external_table = catalog.ExternalTable(
                    table.location, table.read().schema, version, *_partitions(table)
                )
                external_table.publish(full_name)


class BuildLog:
    """The commit log of a warehouse."""

    def __init__(self, root: Location):
        self.root = root
        self._journal = Journal(root / "_commits")
        self._expiries = Journal(root / "_expiries")

    def entry(self, number: int) -> Build:
        """Return the entry with the given number. Entry 0 represents the initial, empty warehouse."""
        return Build(**self._journal.read(number)) if number else Build(0, "", "", 0)

    def entries(self, start: int = 1) -> Iterator[Build]:
        """Iterate over the entries in commit order, beginning at ``start``."""
        return map(self.entry, range(start, self._journal.last_number() + 1))

    def last(self) -> Build:
        """Return the latest entry."""
        return self.entry(self._journal.last_number())

    def live(self) -> Build:
        """Return the entry currently served to readers."""
        latest = self.last()
        return latest if latest.live == latest.number else self.entry(latest.live)

    def at(self, run_ts: datetime) -> Build:
        """Return the latest build with the given run timestamp, whether live, superseded or held."""
        newest_first = map(self.entry, range(self._journal.last_number(), 0, -1))
        for build in newest_first:
            if build.tables and build.run_ts == format_iso_timestamp(run_ts):
                return build
        raise LookupError(f"{self.root.path} has no build of {run_ts}")

    def tables(self, build: Build | None = None) -> VersionedTables:
        """Return the tables of a build (the live one by default), isolated from later commits."""
        if build and build.number not in self.retained():
            raise BuildExpiredError(
                f"the build of {build.run_ts} in {self.root.path} has expired"
            )
        return VersionedTables(self.root, (build or self.live()).tables)

    @contextmanager
    def draft(self, full_refresh: bool = False) -> Iterator[VersionedTables]:
        """Open a draft for staging changes. It starts from the live tables, or empty if ``full_refresh`` is set."""
        live_versions = self.live().tables
        root = self.root.qualified()
        with _COMMIT_LOCK:
            _OPEN_DRAFTS[root] += 1
        try:
            yield VersionedTables(
                self.root, {} if full_refresh else live_versions, live_versions
            )
        finally:
            with _COMMIT_LOCK:
                _OPEN_DRAFTS[root] -= 1

    def is_building(self) -> bool:
        """Return whether this process has an open draft on the warehouse."""
        return _OPEN_DRAFTS[self.root.qualified()] > 0

    def record(
        self,
        draft: VersionedTables,
        outcome: str,
        run_ts: datetime,
        basis: BuildInputs,
        tests: Sequence[Sequence],
    ) -> Build:
        """Commit a full build with its test results, and make it live unless the outcome is ``HELD``."""
        with _COMMIT_LOCK:
            number = self._journal.last_number() + 1
            live = self.live()
            payload = {
                "tables": draft.versions,
                "basis": draft.note(basis),
                "tests": tests,
            }
            if outcome == HELD:
                return self._add(
                    Build(
                        number,
                        HELD,
                        format_iso_timestamp(run_ts),
                        live.number,
                        **payload,
                    )
                )
            self._check_unchanged(draft, live, draft.versions)
            previous = live.number if live.release else 0
            return self._add(
                Build(
                    number,
                    outcome,
                    format_iso_timestamp(run_ts),
                    number,
                    number,
                    previous,
                    **payload,
                )
            )

    def amend(self, draft: VersionedTables, outcome: str = AMENDED) -> None:
        """Commit a draft's changed tables to the live release. Concurrent writes to other tables do not conflict."""
        changed = {
            name: version
            for name, version in draft.versions.items()
            if version != draft.started_from.get(name)
        }
        if not changed and outcome == AMENDED:
            self.republish()
            return
        with _COMMIT_LOCK:
            number = self._journal.last_number() + 1
            live = self.live()
            self._check_unchanged(draft, live, changed)
            now = format_iso_timestamp(datetime.now(timezone.utc))
            self._add(
                Build(
                    number,
                    outcome,
                    now,
                    number,
                    live.release,
                    live.previous,
                    live.tables | changed,
                )
            )

    def roll_back(self, run_ts: datetime) -> bool:
        """Restore the previous release, including its amendments. Return False if it is missing or expired."""
        with _COMMIT_LOCK:
            number = self._journal.last_number() + 1
            previous = self.live().previous
            if can_roll_back := previous in self.retained():
                self._add(
                    Build(number, ROLLED_BACK, format_iso_timestamp(run_ts), previous)
                )
            return can_roll_back

    def retained(self) -> list[int]:
        """Return the numbers of all unexpired entries."""
        expiry = self._expiries.last() or {"kept": [], "until": 0}
        return [
            *expiry["kept"],
            *range(expiry["until"] + 1, self._journal.last_number() + 1),
        ]

    def in_use(self, since: datetime) -> list[int]:
        """Return the numbers of retained entries that were live or latest at any point after ``since``."""
        retained, superseded_at = self.retained(), {}
        for build, next_build in pairwise(self.entries(min(retained, default=1))):
            superseded_at[build.number] = superseded_at[build.live] = next_build.run_ts
        latest = self.last()
        return [
            n
            for n in retained
            if n in (latest.number, latest.live)
            or superseded_at[n] > format_iso_timestamp(since)
        ]

    def keep_only(self, numbers: Sequence[int]) -> None:
        """Retain the given entries and the live one, and expire all others that precede the newest of them.

        Expired entries cannot be read or restored.
        """
        with _COMMIT_LOCK:
            to_retain = sorted({*numbers, self.last().live} - {0})
            if to_retain and to_retain != [
                number for number in self.retained() if number <= to_retain[-1]
            ]:
                self._expiries.add({"kept": to_retain, "until": to_retain[-1]})

    def republish(self) -> None:
        """Sync the catalog with the live build if the warehouse is bound to a namespace."""
        if binding := catalog.get_binding(self.root):
            self.tables().publish(binding["name"])

    def _add(self, build: Build) -> Build:
        self._journal.add(vars(build), build.number)
        self.republish()
        return build

    def _check_unchanged(
        self, draft: VersionedTables, live: Build, names: dict
    ) -> None:
        if conflicts := [
            name
            for name in names
            if live.tables.get(name) != draft.started_from.get(name)
        ]:
            raise ConcurrentBuildError(
                f"another job has changed {conflicts} in {self.root.path}; run this one again"
            )


class LiveVersion:
    """Commit log adapter for writing a single gold table. Each commit amends the live release."""

    def __init__(self, log: BuildLog, name: str):
        self._log, self._name = log, name

    def last(self) -> dict | None:
        return self._log.live().tables.get(self._name)

    def add(self, record: dict) -> None:
        with self._log.draft() as draft:
            draft.versions[self._name] = record
            self._log.amend(draft)


class _VersionSlot:
    def __init__(self, versions: dict[str, dict], name: str):
        self._versions, self._name = versions, name

    def last(self) -> dict | None:
        return self._versions.get(self._name)

    def add(self, record: dict) -> None:
        self._versions[self._name] = record


def _partitions(table: Table) -> tuple[str, dict[str | None, str]]:
    """Return the catalog partition column and a mapping of partition values to directories.

    An unpartitioned dimension's single directory is registered as an ``_updated_at`` partition,
    so that sessions do not keep reading a stale version.
    """
    if table.layout.day:
        dirs_by_day = {
            get_partition_value(directory): directory for directory in table.folders()
        }
        return table.layout.day, {
            None if day == NULL_PARTITION else day: directory
            for day, directory in dirs_by_day.items()
        }
    updated_at_rows = table.read().select(unix_micros("_updated_at")).take(1)
    timestamps = (
        datetime.fromtimestamp(micros / 1e6, timezone.utc)
        for (micros,) in updated_at_rows
    )
    return "_updated_at", {
        f"{ts:%Y-%m-%d %H:%M:%S.%f}": table.folders()[0] for ts in timestamps
    }


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:32]
