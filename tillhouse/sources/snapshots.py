"""Snapshots that record exactly which bronze rows an output was built from.

Rows are tracked by load ID, never by timestamp, so a row counts as new however old its
``_ingested_at`` is, and does not count as new again after compaction has moved it.
"""

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tillhouse.functions.dates import format_iso_timestamp
from tillhouse.operators.differences import WEIGHT
from tillhouse.operators.versions import arrived_between
from tillhouse.sources import schemas
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.loads import LOAD, TableManifest, build_load_filter
from tillhouse.sources.withdrawals import Withdrawal, is_withdrawn

# Sentinel for a fully covered load. It sorts after every ISO timestamp.
_WHOLE = "whole"


@dataclass(frozen=True)
class LoadCoverage:
    """The covered ``loads`` of a table and their stamps, excluding the ``withdrawn`` ranges.

    For a load that is being merged in batches, ``before`` holds the exclusive load time cutoff reached so far.
    """

    loads: dict[str, str]
    withdrawn: list[Withdrawal]
    before: dict[str, str] = field(default_factory=dict)

    def extent(self, load_id: str) -> str:
        """Return how much of a load is covered, as a string that sorts from no coverage to full coverage."""
        return self.before.get(load_id, _WHOLE) if load_id in self.loads else ""

    def holds(self, present_loads: Collection[str]) -> Column:
        """Return a predicate for the covered rows, assuming every row belongs to one of ``present_loads``."""
        condition = build_load_filter(self.loads, present_loads) & ~expr(
            is_withdrawn(self.withdrawn)
        )
        for cutoff in set(self.before.values()):
            partial_loads = [
                load_id
                for load_id, load_cutoff in self.before.items()
                if load_cutoff == cutoff
            ]
            condition &= ~build_load_filter(
                partial_loads, present_loads
            ) | arrived_between(None, datetime.fromisoformat(cutoff))
        return condition


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a bronze layer's tables that can be read again at any later time."""

    bronze: Bronze = field(compare=False)
    root: str
    covers: dict[str, LoadCoverage]
    _listed: dict[str, TableManifest] = field(
        default_factory=dict, compare=False, repr=False
    )

    @staticmethod
    def of(bronze: Bronze) -> "Snapshot":
        """Capture the current state of the raw tables and the customer feed."""
        tables = {
            name: bronze.table(name) for name in (*schemas.BRONZE, "customer_feed")
        }
        manifests = {
            name: table.contents()
            for name, table in tables.items()
            if table.location.exists()
        }
        coverages = {
            name: LoadCoverage(manifest.loads, bronze.withdrawn(name))
            for name, manifest in manifests.items()
        }
        return Snapshot(bronze, bronze.location.qualified(), coverages, manifests)

    @staticmethod
    def from_json(spark: SparkSession, text: str) -> "Snapshot":
        """Deserialize a snapshot produced by ``to_json``."""
        payload = json.loads(text)
        coverages = {
            name: LoadCoverage(
                coverage["loads"],
                [Withdrawal(*entry) for entry in coverage["withdrawn"]],
                coverage["before"],
            )
            for name, coverage in payload["covers"].items()
        }
        return Snapshot(Bronze(spark, payload["root"]), payload["root"], coverages)

    def to_json(self) -> str:
        """Serialize to JSON. Equal snapshots produce identical output."""
        coverages = {name: asdict(coverage) for name, coverage in self.covers.items()}
        return json.dumps({"root": self.root, "covers": coverages}, sort_keys=True)

    def contents(self, name: str) -> TableManifest:
        """Return a table's manifest, cached after the first listing."""
        if name not in self.covers:
            raise FileNotFoundError(f"{self.root} has no table {name}")
        if name not in self._listed:
            self._listed[name] = self.bronze.table(name).contents()
        return self._listed[name]

    def rows(self, name: str) -> DataFrame:
        """Read the rows of a table that this snapshot covers."""
        manifest = self.contents(name)
        coverage = self.covers[name]
        return (
            self.bronze.table(name)
            .read_loads(manifest, coverage.loads)
            .filter(coverage.holds(coverage.loads))
            .drop(LOAD)
        )

    def continues(self, previous: "Snapshot", names: Iterable[str]) -> bool:
        """Return whether the bronze root is unchanged and the named tables still contain every load in ``previous``."""
        return self.root == previous.root and all(
            name in previous.covers
            and previous.covers[name].loads.items() <= self.contents(name).loads.items()
            for name in names
        )

    def differing_rows(self, previous: "Snapshot", name: str) -> DataFrame:
        """Return the rows covered by exactly one of the two snapshots. Few loads are read unless withdrawals differ."""
        return self.changed_rows(previous, name).drop(WEIGHT)

    def changed_rows(self, previous: "Snapshot", name: str) -> DataFrame:
        """Return the differing rows, with weight 1 if this snapshot covers them and -1 if ``previous`` does."""
        manifest = self.contents(name)
        old = previous.covers[name]
        new = self.covers[name]
        table = self.bronze.table(name)
        all_loads = old.loads.keys() | new.loads.keys()
        changed_loads = {
            load_id
            for load_id in all_loads
            if old.extent(load_id) != new.extent(load_id)
        }
        df = table.read_loads(manifest, changed_loads)
        if changed_ranges := sorted(set(old.withdrawn) ^ set(new.withdrawn)):
            df = df.union(
                table.read_loads(manifest, all_loads - changed_loads).filter(
                    is_withdrawn(changed_ranges)
                )
            )
        diff_df = df.filter(old.holds(all_loads) != new.holds(all_loads))
        return diff_df.withColumn(
            WEIGHT, when(new.holds(all_loads), 1).otherwise(-1)
        ).drop(LOAD)

    def partly(
        self,
        name: str,
        processed: Sequence["Snapshot"],
        load_ids: Collection[str] | None = None,
        before: datetime | None = None,
    ) -> "Snapshot":
        """Return a copy that limits a table to the given loads or cutoff, but keeps everything already ``processed``."""
        coverage = self.covers[name]
        requested_extent = format_iso_timestamp(before) if before else _WHOLE

        def get_extent(load_id: str) -> str:
            extent = requested_extent if load_ids is None or load_id in load_ids else ""
            return max(
                [
                    extent,
                    *(snapshot.covers[name].extent(load_id) for snapshot in processed),
                ]
            )

        covered_loads = {
            load_id: stamp
            for load_id, stamp in coverage.loads.items()
            if get_extent(load_id)
        }
        cutoffs = {
            load_id: get_extent(load_id)
            for load_id in covered_loads
            if get_extent(load_id) != _WHOLE
        }
        return replace(
            self,
            covers=self.covers
            | {name: LoadCoverage(covered_loads, coverage.withdrawn, cutoffs)},
        )
