"""Repair and replay of quarantined lines and dead-letter messages.

A replay journals its plan, appends the repaired records to bronze, and then records the digests of the
recovered payloads. Each step is idempotent per replay number, so the next run completes an interrupted
replay and no record is loaded twice. The original rejected payloads are never modified.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
)
from pyspark.sql.types import StructType

from tillhouse.functions.measures import row_count
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize
from tillhouse.session import cached
from tillhouse.sources import landing, schemas
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.files import Journal
from tillhouse.sources.loads import LOAD, AppendTable
from tillhouse.sources.records import RECORD, parse_json
from tillhouse.sources.schemas import TEXT

_REJECT_TABLES = ("quarantine", "dead_letters")
_RECOVERED_SCHEMA = schemas.record(kind=TEXT, rejected_with=TEXT, digest=TEXT)
_MESSAGE_KIND = "message"


@dataclass(frozen=True)
class _ReplayFormat:
    """The target table, schema and parser for one format of rejected payload."""

    table: str
    schema: StructType
    parser: Callable[[DataFrame, str, StructType], DataFrame]


_REPLAY_FORMATS = {
    fmt.suffix[1:]: _ReplayFormat(fmt.table, fmt.schema, fmt.parser)
    for fmt in landing.TEXT_FORMATS
}
_REPLAY_FORMATS[_MESSAGE_KIND] = _ReplayFormat(SALES_TABLE, schemas.SALE, parse_json)


class ReplayManager:
    """Runs and tracks replays for a bronze layer. Only one replay may run at a time."""

    def __init__(self, bronze: Bronze):
        self._bronze = bronze
        replay_dir = bronze.location / "_replays"
        self._journal = Journal(replay_dir / "planned")
        self._recovered = AppendTable(
            bronze.spark, (replay_dir / "recovered").path, _RECOVERED_SCHEMA
        ).create()

    def run(self, pattern: str, replacement: str) -> None:
        """Apply a regex replacement to all unrecovered payloads and load those that now parse.

        Records keep their original ingestion time and source system, so they cannot override a later correction.
        """
        self._finish()
        plan = {"pattern": pattern, "replacement": replacement, "loads": self._loads()}
        if plan != self._journal.last():
            # Fail on a bad pattern or replacement before journaling the plan, or every later run would retry it.
            self._mended(plan).agg(F.max(length("text"))).collect()
            self._journal.add(plan)
            self._finish()

    def report(self) -> DataFrame:
        """Return the ``rejected`` and ``recovered`` counts per ``kind`` and source system."""
        grouped = self._rejected(self._loads()).groupBy(
            "kind", col("_source_system").alias("source_system")
        )
        return materialize(
            grouped.agg(
                row_count().alias("rejected"), count("is_recovered").alias("recovered")
            )
        )

    def _finish(self) -> None:
        replay_number = self._journal.last_number()
        load_id = f"replay-{replay_number:08d}"
        if not replay_number or self._recovered.last_load() == load_id:
            return
        with cached(self._mended(self._journal.read(replay_number))) as repaired_df:
            valid_by_kind = {
                kind: fmt.parser(
                    repaired_df.filter(col("kind") == kind), "text", fmt.schema
                ).filter(isnotnull(RECORD))
                for kind, fmt in _REPLAY_FORMATS.items()
            }
            for table_name in sorted({fmt.table for fmt in _REPLAY_FORMATS.values()}):
                table_dfs = (
                    df
                    for kind, df in valid_by_kind.items()
                    if _REPLAY_FORMATS[kind].table == table_name
                )
                records_df = reduce(DataFrame.union, table_dfs).select(
                    f"{RECORD}.*", *schemas.AUDIT.names
                )
                self._bronze.table(table_name).create().append(records_df, load_id)
            key_dfs = (
                df.select(*_RECOVERED_SCHEMA.names) for df in valid_by_kind.values()
            )
            self._recovered.append(reduce(DataFrame.union, key_dfs).distinct(), load_id)

    def _loads(self) -> dict[str, list[str]]:
        return {
            name: sorted(self._bronze.table(name).create().contents().loads)
            for name in _REJECT_TABLES
        }

    def _mended(self, plan: dict) -> DataFrame:
        pending_df = self._rejected(plan["loads"]).filter(
            isnull("is_recovered") & col("text").rlike(plan["pattern"])
        )
        return pending_df.withColumn(
            "text", regexp_replace("text", plan["pattern"], plan["replacement"])
        )

    def _rejected(self, loads: dict[str, list[str]]) -> DataFrame:
        """Union the rejected lines and messages from the given loads. ``is_recovered`` is true or null."""
        tables = {name: self._bronze.table(name) for name in _REJECT_TABLES}
        lines_df, messages_df = (
            table.read_loads(table.contents(), loads[name])
            for name, table in tables.items()
        )
        # The source may be a folder of part files, so use the last matching extension in the path.
        suffix_pattern = "|".join(_REPLAY_FORMATS.keys() - {_MESSAGE_KIND})
        kind = regexp_extract("file_name", rf".*\.({suffix_pattern})(?:/|\z)", 1)
        lines_df = lines_df.select(
            kind, LOAD, "line_text", "_ingested_at", lit(landing.SOURCE_SYSTEM)
        )
        messages_df = messages_df.select(
            lit(_MESSAGE_KIND), LOAD, "payload", "publish_time", "source_system"
        )
        rejected_df = lines_df.union(messages_df).toDF(
            "kind", "rejected_with", "text", *schemas.AUDIT.names
        )
        recovered_df = self._recovered.read().withColumn("is_recovered", lit(True))
        return lookup_join(
            rejected_df.withColumn("digest", sha2("text", 256)),
            recovered_df,
            _RECOVERED_SCHEMA.names,
        )
