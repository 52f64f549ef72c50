"""Tests for repairing and replaying rejected records. Lines and payloads are synthetic and deliberately malformed."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    SimulatedCrash,
    at,
    load,
    inject_crash_once,
    get_parquet_mtimes,
    values,
)
from tillhouse.sources import jobs
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.loads import AppendTable

DAY_FIRST = r"(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1"
MONTH_FIRST = DAY_FIRST[0], "$3-$1-$2"
LANDED = at("2026-01-05")
PUBLISHED = at("2026-01-06")


def line(file_name, text):
    return {"file_name": file_name, "line_text": text, "_ingested_at": LANDED}


def message(txn_id, txn_date):
    payload = (
        txn_id and f'{{"transaction_id":"{txn_id}","transaction_date":"{txn_date}"}}'
    )
    return {
        "message_id": 1,
        "publish_time": PUBLISHED,
        "source_system": "pos",
        "payload": payload,
    }


def test_replay_loads_records_exactly_once_across_crash_compaction_and_rule_change(
    spark, tmp_path, monkeypatch
):
    lines = [
        line("a.csv", "T1,02/01/2026" + "," * 12),
        line("b.csv/part-0.txt", "T2,02/01/2026,cut off"),
    ]
    lines += [line("c.csv/d.jsonl/part-0.txt", '{"snapshot_date":"03/01/2026"}')]
    messages = [message("T3", "04/01/2026")] * 2 + [
        message("T4", "01/25/2026"),
        message(None, None),
    ]
    bronze = Bronze(
        spark, load(spark, tmp_path, "opening", quarantine=lines, dead_letters=messages)
    )

    with pytest.raises(Py4JJavaError, match="Unclosed group"):
        jobs.replay_rejected(spark, bronze.root, "(", "")
    inject_crash_once(monkeypatch, AppendTable, "append", at_call=3)
    with pytest.raises(SimulatedCrash):
        jobs.replay_rejected(spark, bronze.root, *DAY_FIRST)
    load(spark, tmp_path, "later", dead_letters=[message("T5", "01/07/2026")])
    jobs.compact_bronze(spark, bronze.root, tables=["dead_letters"])

    expected_report = [
        ("csv", "landing", 2, 1),
        ("jsonl", "landing", 1, 1),
        ("message", "pos", 5, 4),
    ]
    assert (
        values(jobs.replay_rejected(spark, bronze.root, *MONTH_FIRST))
        == expected_report
    )
    assert values(
        bronze.scan("raw_transactions"),
        "transaction_id",
        "transaction_date",
        "_ingested_at",
    ) == [
        ("T1", date(2026, 1, 2), LANDED),
        *[("T3", date(2026, 1, 4), PUBLISHED)] * 2,
        ("T4", date(2026, 1, 25), PUBLISHED),
        ("T5", date(2026, 1, 7), PUBLISHED),
    ]
    assert values(bronze.scan("raw_inventory"), "snapshot_date", "_source_system") == [
        (date(2026, 1, 3), "landing")
    ]

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert (
        values(jobs.replay_rejected(spark, bronze.root, *MONTH_FIRST))
        == expected_report
    )
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_replay_returns_empty_report_without_rejected_records(spark, tmp_path):
    assert jobs.replay_rejected(
        spark, load(spark, tmp_path, "opening"), *DAY_FIRST
    ).isEmpty()
