"""Tests for ingesting files and messages into bronze. The malformed lines are synthetic test data."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import plain_parsers
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    data_folder,
    write_bronze_tables,
    create_df,
    records,
    sql_rows,
    inject_crash_once,
    values,
)
from tillhouse.models import jobs as models
from tillhouse.plans.rebuild import publish_silver
from tillhouse.settings import AS_OF, LOAD_TS
from tillhouse.sources import jobs, schemas
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.loads import AppendTable, SchemaMismatchError
from tillhouse.sources.tables import Table

HEADER = ",".join(schemas.SALE.names)
AUDIT_COLUMNS = {"_ingested_at": LOAD_TS, "_source_system": "landing"}


def csv_line(transaction_id, quantity="1"):
    return f"{transaction_id},2026-01-05,2026-01-05T10:00:00Z,S1,,P1,{quantity},5,0,0,5,card,online,USD"


def write_landing_file(folder, name, *lines):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def outcome(line):
    """Return the expected result for a landing file line: ``skipped``, ``rejected`` or the parsed record."""
    file_name = line["file_name"]
    text = line["line_text"]
    if file_name.endswith(".csv") and text and not text.startswith("transaction_id,"):
        return plain_parsers.from_csv(text, schemas.SALE) or "rejected"
    if file_name.endswith(".jsonl") and text:
        return plain_parsers.from_json(text, schemas.STOCK) or "rejected"
    return "skipped"


@pytest.fixture(scope="module")
def landed_lines():
    return sql_rows(
        data_folder("sf0.01"), "FROM landed_lines ORDER BY file_name, line_no"
    )


@pytest.mark.parametrize(
    "job, suffix", [(jobs.load_bronze_csv, ".csv"), (jobs.load_bronze_jsonl, ".jsonl")]
)
def test_landed_files_are_loaded_or_quarantined_line_by_line(
    spark, tmp_path, landed_lines, job, suffix
):
    for name in {line["file_name"] for line in landed_lines}:
        write_landing_file(
            tmp_path / "in",
            name,
            *(line["line_text"] for line in landed_lines if line["file_name"] == name),
        )
    loaded_df = job(spark, f"{tmp_path}/in/*/*/*{suffix}", str(tmp_path / "bronze"))

    outcomes = [
        (line, outcome(line))
        for line in landed_lines
        if line["file_name"].endswith(suffix)
    ]
    assert_same_rows(
        records(loaded_df),
        [result | AUDIT_COLUMNS for _, result in outcomes if isinstance(result, dict)],
    )
    quarantined = values(
        Bronze(spark, str(tmp_path / "bronze")).scan("quarantine"),
        "file_name",
        "line_text",
    )
    rejected = sorted(
        (line["file_name"], line["line_text"])
        for line, result in outcomes
        if result == "rejected"
    )
    assert (
        rejected
        and [(name.partition("/in/")[2], text) for name, text in quarantined]
        == rejected
    )


def test_load_audit_accounts_for_every_line(spark, tmp_path, landed_lines):
    lines = landed_lines + [
        {"file_name": "notes.txt", "line_no": 1, "line_text": csv_line("T1")}
    ]
    audit_rows = records(
        jobs.landing_load_audit(
            spark, write_bronze_tables(tmp_path, landed_lines=lines)
        )
    )
    assert len(audit_rows) == len({line["file_name"] for line in lines})
    for row in audit_rows:
        outcomes = {
            line["line_no"]: outcome(line)
            for line in lines
            if line["file_name"] == row["file_name"]
        }
        counts = Counter(
            "loaded" if isinstance(result, dict) else result
            for result in outcomes.values()
        )
        assert row["total_lines"] == len(outcomes)
        assert all(
            row[f"{status}_lines"] == counts[status]
            for status in ("loaded", "skipped", "rejected")
        )
        rejected_line_numbers = (
            line_no for line_no, result in outcomes.items() if result == "rejected"
        )
        assert row["first_rejected_line"] == min(rejected_line_numbers, default=None)


def test_lines_split_on_lf_or_crlf_but_not_bare_cr(spark, tmp_path):
    write_landing_file(
        tmp_path, "a.csv", f"{HEADER}\r", f"{csv_line('T1')}\r", "\r", csv_line("T\r2")
    )
    loaded_df = jobs.load_bronze_csv(spark, str(tmp_path / "*.csv"))
    assert values(loaded_df, "transaction_id", "currency_code") == [
        ("T\r2", "USD"),
        ("T1", "USD"),
    ]


def test_rerun_loads_only_new_files(spark, tmp_path):
    def load():
        return values(
            jobs.load_bronze_csv(spark, str(tmp_path / "in"), str(tmp_path / "bronze")),
            "transaction_id",
        )

    write_landing_file(
        tmp_path / "in", "a.csv", HEADER, csv_line("T1"), "", csv_line("T1")
    )
    assert load() == load() == [("T1",), ("T1",)]
    write_landing_file(tmp_path / "in", "late/b.csv", csv_line("T2"))
    assert load() == [("T1",), ("T1",), ("T2",)]


def test_crash_between_bronze_and_quarantine_writes_causes_no_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    job_args = (spark, str(tmp_path / "in"), str(tmp_path / "bronze"))
    write_landing_file(
        tmp_path / "in", "a.csv", csv_line("T1"), csv_line("T2", quantity="two")
    )
    inject_crash_once(monkeypatch, AppendTable, "append", at_call=2)
    with pytest.raises(StreamingQueryException):
        jobs.load_bronze_csv(*job_args)
    write_landing_file(tmp_path / "in", "b.csv", csv_line("T3"))
    assert values(jobs.load_bronze_csv(*job_args), "transaction_id") == [
        ("T1",),
        ("T3",),
    ]
    assert Bronze(spark, job_args[2]).scan("quarantine").count() == 1


def test_parquet_load_is_idempotent(spark, tmp_path, messy_bronze):
    first, second = (
        values(jobs.load_bronze_parquet(spark, messy_bronze, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second


@pytest.mark.parametrize(
    "damage",
    [
        lambda table: table.drop_columns("city"),
        lambda table: table.append_column("fax", pa.array(["none"])),
        lambda table: table.set_column(9, "square_footage", pa.array(["large"])),
    ],
)
def test_parquet_load_rejects_schema_mismatch(spark, tmp_path, damage):
    source = write_bronze_tables(
        tmp_path / "in",
        raw_stores=damage(arrow_table("raw_stores", [{"store_id": "S1"}])),
    )
    with pytest.raises(SchemaMismatchError):
        jobs.load_bronze_parquet(spark, source, str(tmp_path / "bronze"))
    assert not list((tmp_path / "bronze" / "raw_stores.parquet").rglob("*.parquet"))


def test_silver_views_reflect_new_loads_without_republishing(spark, tmp_path):
    bronze = Bronze(spark, str(tmp_path)).create()
    publish_silver(bronze, AS_OF)
    line = {"transaction_id": "T1", "total_amount": 5}
    for load_number, (quantity, expected_count) in enumerate(
        [(1, 1), (0, 0), (2, 1)], 1
    ):
        ingested_at = at(f"2025-01-0{load_number}")
        version_df = create_df(
            spark,
            "raw_transactions",
            [{**line, "quantity": quantity, "_ingested_at": ingested_at}],
        )
        Bronze(spark, str(tmp_path)).table("raw_transactions").append(
            version_df, f"load{load_number}"
        )
        assert spark.sql("SELECT * FROM stg_transactions").count() == expected_count


def test_view_over_plain_files_reflects_new_loads_and_files_across_sessions(
    spark, tmp_path
):
    source = write_bronze_tables(
        tmp_path / "bronze layer", raw_stores=[{"store_id": "S1"}]
    )
    models.stg_stores(spark, source)
    Bronze(spark, source).table("raw_stores").append(
        create_df(spark, "raw_stores", [{"store_id": "S2"}]), "second"
    )
    assert spark.table("stg_stores").count() == 2
    write_bronze_tables(Path(source), raw_stores=[{"store_id": "S3"}])
    assert (
        spark.table("stg_stores").count()
        == spark.newSession().table("global_temp.stg_stores").count()
        == 3
    )
    assert models.stg_stores(spark, source).count() == 3
