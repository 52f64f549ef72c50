"""Row-level change log and checkpointed merging of bronze loads for incrementally maintained tables."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, isnull, lit, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.functions.dates import aware
from tillhouse.operators.differences import WEIGHT, net_difference, union_with_weights
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.versions import (
    LOAD_TIME,
    arrived_between,
    latest_per_key,
    version_order,
)
from tillhouse.session import cached
from tillhouse.sources.files import Journal, Location
from tillhouse.sources.loads import LOAD, AppendTable
from tillhouse.sources.tables import TableLayout, Table


class ChangeLog:
    """A log of numbered change sets recording how each batch changed the latest version of its keys.

    A new latest version has weight 1. The version it supersedes is retracted with weight -1, which
    lets consumers locate the old row. Rows that are no newer than the logged version are ignored,
    so stale and replayed batches are no-ops. Each consuming table commits the change set number
    together with its rows, so every change set is applied exactly once.

    The first consumer is the log's own keyed table of latest versions. A batch reads only the pages
    containing its keys from that table, so its cost does not grow with history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        sequence_col: str = LOAD_TIME,
    ):
        self.keys = list(keys)
        self._newest_by = sequence_col
        self._columns = schema.names
        self._sets = AppendTable(
            spark, path, StructType([*schema, StructField(WEIGHT, IntegerType())])
        ).create()
        self._newest = Table(
            spark, f"{path}_newest", TableLayout(cluster_by=tuple(keys), keyed=True)
        )

    def record(self, batch: DataFrame) -> None:
        """Append the changes, if any, produced by a batch of versions."""
        incoming = latest_per_key(
            batch.select(*self._columns), self.keys, self._newest_by
        )
        change_set_id = self._last_number() + 1
        if change_set_id == 1:
            self._sets.append(
                incoming.withColumn(WEIGHT, lit(1)), _change_set_name(change_set_id)
            )
        else:
            with cached(incoming), cached(self._changes_made_by(incoming)) as changes:
                if not changes.isEmpty():
                    self._sets.append(
                        changes.hint("rebalance"), _change_set_name(change_set_id)
                    )
        self._update_newest()

    def restate(self, affected_keys: DataFrame, versions: DataFrame) -> None:
        """Recompute keys from all their valid ``versions``. A key may revert to an older version or be deleted."""
        affected_keys = affected_keys.select(*self.keys).distinct()
        matched_df = join_null_safe(
            versions.select(*self._columns), affected_keys, self.keys, "semi"
        )
        if not self._last_number():
            self.record(matched_df)
            return
        weighted_df = union_with_weights(
            self.newest(affected_keys),
            latest_per_key(matched_df, self.keys, self._newest_by),
        )
        with cached(
            net_difference(weighted_df).withColumn(WEIGHT, col(WEIGHT).cast("int"))
        ) as changes:
            if not changes.isEmpty():
                self._sets.append(
                    changes.hint("rebalance"), _change_set_name(self._last_number() + 1)
                )
        self._update_newest()

    def pending(self, table: Table) -> Iterator[tuple[int, DataFrame]]:
        """Yield the number and rows of each change set not yet applied to ``table``, in order."""
        for change_set_id in range(table.position() + 1, self._last_number() + 1):
            yield change_set_id, self._sets.read(_change_set_name(change_set_id))

    def newest(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest versions matching ``lookup_keys``, which may have a subset of the key columns."""
        self._update_newest()
        return self._newest.read_keys(lookup_keys)

    def _update_newest(self) -> None:
        for change_set_id, changes in self.pending(self._newest):
            self._newest.merge(changes, self.keys, added(changes), change_set_id)

    def _last_number(self) -> int:
        return int(self._sets.last_load() or 0)

    def _changes_made_by(self, incoming: DataFrame) -> DataFrame:
        version = struct(*version_order(self._columns, self.keys, self._newest_by))
        joined_df = join_null_safe(
            incoming.select(*self.keys, version.alias("new")),
            self.newest(incoming.select(*self.keys)).select(
                *self.keys, version.alias("old")
            ),
            self.keys,
            "left",
        )
        change_pair = array(
            struct(col("new").alias("version"), lit(1).alias(WEIGHT)),
            struct(col("old").alias("version"), lit(-1).alias(WEIGHT)),
        )
        upserts = joined_df.filter(isnull("old") | (col("new") > col("old")))
        weighted_df = upserts.select(*self.keys, inline(change_pair)).filter(
            isnotnull("version")
        )
        return weighted_df.select(*self.keys, "version.*", WEIGHT)


def added(changes: DataFrame) -> DataFrame:
    """Return the inserted or updated versions in a change set, excluding retractions."""
    return changes.filter(col(WEIGHT) > 0).drop(WEIGHT)


def merge_new_files(
    source: AppendTable,
    time_col: str,
    cutoffs: Sequence[datetime],
    merge_fn: Callable[[DataFrame], None],
    checkpoint_path: str,
) -> None:
    """Merge all loads not covered by a completed run, including rows with old or null timestamps.

    ``cutoffs`` only split the rows into batches by ``time_col``. Each completed batch, and finally the loads, are
    recorded in ``checkpoint_path``, so an interrupted run resumes at the next batch. ``merge_fn`` must be idempotent.
    """
    checkpoint_dir = Location(source.spark, checkpoint_path)
    contents = source.contents()
    load_journal = Journal(checkpoint_dir / "loads")
    batches_dir = checkpoint_dir / "batches"
    merged_loads = load_journal.last()
    new_loads = sorted(contents.loads.items() - (merged_loads or {}).items())
    if merged_loads is not None and not new_loads:
        return
    df = source.read_loads(contents, dict(new_loads)).drop(LOAD)
    for start, end in pairwise([None, *sorted(set(map(aware, cutoffs))), None]):
        batch_id = _digest(new_loads, start, end)
        if not (batches_dir / batch_id).exists():
            merge_fn(df.filter(arrived_between(start, end, time_col)))
            batches_dir.publish_text(batch_id, f"from {start} to {end}")
    load_journal.add(contents.loads)


def _digest(*values: object) -> str:
    return sha256(repr(values).encode()).hexdigest()[:32]


def _change_set_name(change_set_id: int) -> str:
    return f"{change_set_id:012d}"
