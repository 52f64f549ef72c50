"""Withdrawals soft-delete sale rows by source system and load time range. The rows remain in bronze."""

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from tillhouse.functions.dates import format_iso_timestamp
from tillhouse.sources.catalog import quote_sql_literal


class Withdrawal(NamedTuple):
    """A source system's rows loaded from ``start`` (inclusive) to ``end`` (exclusive), both ISO timestamps."""

    source: str
    start: str
    end: str


def update_withdrawals(
    current: Iterable[Withdrawal],
    sources: Collection[str],
    start: datetime,
    end: datetime,
    withdraw: bool,
) -> list[Withdrawal]:
    """Withdraw or restore a time range for the given sources, and return all withdrawals sorted and merged."""
    start_iso = format_iso_timestamp(start)
    end_iso = format_iso_timestamp(end)
    if start_iso >= end_iso:
        raise ValueError("the range of load times must end after it starts")
    intervals = [
        Withdrawal(source, start_iso, end_iso) for source in sources if withdraw
    ]
    for existing in current:
        remainders = [
            existing._replace(end=min(existing.end, start_iso)),
            existing._replace(start=max(existing.start, end_iso)),
        ]
        intervals += remainders if existing.source in sources else [existing]

    merged: list[Withdrawal] = []
    for interval in sorted(
        {interval for interval in intervals if interval.start < interval.end}
    ):
        if merged and (merged[-1].source, merged[-1].end) == (
            interval.source,
            interval.start,
        ):
            merged[-1] = merged[-1]._replace(end=interval.end)
        else:
            merged.append(interval)
    return merged


def is_withdrawn(withdrawals: Sequence[Withdrawal]) -> str:
    """Build a never-null SQL predicate for withdrawn rows. Rows with a null source or load time do not match."""
    predicate = " OR ".join(
        f"_source_system = {quote_sql_literal(source)} "
        f"AND _ingested_at >= TIMESTAMP '{start}' AND _ingested_at < TIMESTAMP '{end}'"
        for source, start, end in withdrawals
    )
    return (
        f"(_source_system IS NOT NULL AND _ingested_at IS NOT NULL AND ({predicate}))"
        if predicate
        else "false"
    )
