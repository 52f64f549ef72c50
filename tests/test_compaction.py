"""Tests that bronze compaction rewrites the same rows into fewer files without treating them as new data."""

from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.support import (
    SimulatedCrash,
    at,
    write_bronze_tables,
    create_df,
    load,
    inject_crash_once,
    get_parquet_mtimes,
    values,
)
from tillhouse.plans.jobs import merge_fct_sales
from tillhouse.quality.jobs import trace_orders
from tillhouse.sources import compaction, jobs
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.files import Location
from tillhouse.sources.loads import AppendTable, VerificationError


@pytest.fixture
def sales(messy_tables):
    return messy_tables[SALES_TABLE]


@pytest.fixture
def table(spark, tmp_path, sales):
    for load_index in range(3):
        load(
            spark,
            tmp_path / "in",
            f"load-{load_index}",
            raw_transactions=sales[load_index::4],
        )
    return Bronze(spark, str(tmp_path / "in")).table(SALES_TABLE)


def run_expire_loads(spark, tmp_path):
    return values(
        jobs.expire_loads(spark, str(tmp_path / "in"), datetime.now(timezone.utc), 0),
        "removed",
    )


def expected_rows_after_three_loads(spark, sales):
    return values(
        create_df(
            spark,
            SALES_TABLE,
            [row for index, row in enumerate(sales) if index % 4 < 3],
        )
    )


@pytest.mark.parametrize("target_bytes", [2000, compaction.TARGET_BYTES])
def test_compaction_writes_few_files_per_month_and_is_idempotent(
    spark, tmp_path, table, sales, target_bytes
):
    write_bronze_tables(tmp_path / "in", raw_transactions=sales[3::4])
    report_df = jobs.compact_bronze(
        spark, str(tmp_path / "in"), target_bytes, [SALES_TABLE], profile=True
    )
    assert (
        values(table.read())
        == values(table.live())
        == values(create_df(spark, SALES_TABLE, sales))
    )
    assert run_expire_loads(spark, tmp_path) == [(False,), (True,), (True,), (True,)]

    sizes_by_month = defaultdict(list)
    mtimes = get_parquet_mtimes(table.location.path)
    for file in (file for file in mtimes if "packed" in str(file)):
        (month,) = {
            timestamp and timestamp.month
            for timestamp in pq.ParquetFile(file).read()["_ingested_at"].to_pylist()
        }
        sizes_by_month[month].append(file.stat().st_size)
    assert all(
        len(sizes) <= 1 + 2 * sum(sizes) / target_bytes
        for sizes in sizes_by_month.values()
    )
    assert (len(sizes_by_month[12]) > 1) == (target_bytes == 2000)
    for _, month, *metrics in values(report_df):
        month_rows = [
            row
            for row in sales
            if (row["_ingested_at"] and row["_ingested_at"].month)
            == (month and month.month)
        ]
        units = sum(row["quantity"] or 0 for row in month_rows)
        file_count = len(sizes_by_month[month and month.month])
        assert metrics == [
            len(month_rows),
            len(set(map(str, month_rows))),
            units,
            4,
            file_count,
        ]

    compaction.compact(table, target_bytes)
    table.append(create_df(spark, SALES_TABLE, sales), "load-0")
    assert get_parquet_mtimes(table.location.path) == mtimes and table.loads() == [
        "load-0",
        "load-1",
        "load-2",
    ]
    assert values(table.read("load-1")) == values(
        create_df(spark, SALES_TABLE, sales[1::4])
    )


def test_compaction_writes_without_in_memory_sort(spark, table, sales, monkeypatch):
    original_stage_pack = AppendTable.stage_pack
    calls = []

    def stage_pack_spy(self, df):
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        calls.append(
            (
                "Sort" in df._jdf.queryExecution().optimizedPlan().toString(),
                max_writers > 1,
            )
        )
        return original_stage_pack(self, df)

    monkeypatch.setattr(AppendTable, "stage_pack", stage_pack_spy)
    compaction.compact(table)
    assert calls == [(False, True)] and values(
        table.read()
    ) == expected_rows_after_three_loads(spark, sales)


def test_concurrent_load_is_preserved_and_only_its_month_is_recompacted(
    spark, table, sales, monkeypatch
):
    original_stage_pack = AppendTable.stage_pack
    late_df = create_df(
        spark, SALES_TABLE, [{"_ingested_at": at("2025-10-31 23:59:59")}]
    )
    monkeypatch.setattr(
        AppendTable,
        "stage_pack",
        lambda *args: table.append(late_df, "late") or original_stage_pack(*args),
    )
    compaction.compact(table)
    assert "load_id=late" in table.contents().parts
    compaction.compact(table)
    recompacted_parts = [
        part
        for part in table.contents().parts
        if not part.startswith("packed=00000001")
    ]
    assert recompacted_parts == ["packed=00000002/load_month=2025-10-01"]
    assert (
        table.read().count() == len(expected_rows_after_three_loads(spark, sales)) + 1
    )


@pytest.mark.parametrize(
    "owner, method, at_call", [(Location, "move_to", 2), (AppendTable, "republish", 2)]
)
def test_readers_see_each_row_exactly_once_after_crash(
    spark, table, sales, monkeypatch, owner, method, at_call
):
    live_df = table.live()
    inject_crash_once(monkeypatch, owner, method, at_call)
    with pytest.raises(SimulatedCrash):
        compaction.compact(table)
    assert (
        values(table.read())
        == values(live_df.select("*"))
        == expected_rows_after_three_loads(spark, sales)
    )
    compaction.compact(table)
    assert (
        values(live_df.select("*")) == expected_rows_after_three_loads(spark, sales)
        and table.contents().packs == 1
    )


def test_corrupted_value_fails_verification_and_leaves_table_unchanged(
    spark, table, sales, monkeypatch
):
    original_stage_pack = AppendTable.stage_pack
    corrupted_columns = {"transaction_id": nullif(col("transaction_id"), lit("T007"))}
    monkeypatch.setattr(
        AppendTable,
        "stage_pack",
        lambda self, df: original_stage_pack(self, df.withColumns(corrupted_columns)),
    )
    with pytest.raises(VerificationError):
        compaction.compact(table)
    assert values(table.read()) == expected_rows_after_three_loads(spark, sales)
