"""Tests for erasing deleted customers from all stored files. All names and contact details are synthetic."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedCrash,
    at,
    data_folder,
    write_bronze_tables,
    load,
    inject_crash_once,
    get_parquet_mtimes,
    values,
)
from tillhouse.models import jobs as build
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import erasure, jobs
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.loads import AppendTable


def reference_erasure(tables):
    latest = {
        row["customer_id"]: row
        for row in sorted(tables["customer_feed"], key=lambda row: row["change_id"])
    }
    deleted_ids = {
        customer_id
        for customer_id, row in latest.items()
        if row["change_type"] == "delete"
    }

    def nullify_column(table_name, column):
        return [
            row | {column: None} if row["customer_id"] in deleted_ids else row
            for row in tables[table_name]
        ]

    def is_retained(change):
        return (
            change["customer_id"] not in deleted_ids
            or change["change_id"] == latest[change["customer_id"]]["change_id"]
        )

    return deleted_ids, tables | {
        "raw_customers": [
            row
            for row in tables["raw_customers"]
            if row["customer_id"] not in deleted_ids
        ],
        "raw_transactions": nullify_column("raw_transactions", "customer_id"),
        "customer_feed": list(
            filter(is_retained, nullify_column("customer_feed", "row_image"))
        ),
    }


def test_erasure_reevaluates_ties_and_reports_external_files_without_deleting_them(
    spark, tmp_path
):
    line = {"transaction_id": "T1", "transaction_date": date(2025, 1, 1), "quantity": 1}
    sales = [
        line | {"customer_id": "C2", "total_amount": 2},
        line | {"customer_id": "C1", "total_amount": 1},
    ]
    feed = [
        {
            "change_id": 1,
            "change_type": "delete",
            "committed_at": at("2026-01-01"),
            "customer_id": "C2",
        }
    ]
    source = write_bronze_tables(
        tmp_path / "in", raw_transactions=sales, customer_feed=feed
    )
    target = str(tmp_path / "out")
    assert values(
        build.fct_sales(spark, source, target), "customer_id", "total_amount"
    ) == [("C2", 2)]

    source_mtimes = get_parquet_mtimes(source)
    other_warehouse = Warehouse(spark, str(tmp_path / "second"))
    build.fct_sales(spark, source, other_warehouse.root)
    not_removed_df = jobs.erase_customers(spark, source, target).filter("NOT removed")
    assert values(not_removed_df, "folder") == [
        (f"{source}/raw_transactions.parquet/part-0000.parquet",)
    ]
    assert source_mtimes.items() <= get_parquet_mtimes(source).items()
    assert values(
        Warehouse(spark, target).read("fct_sales"), "customer_id", "total_amount"
    ) == [("C1", 1)]
    assert values(
        Bronze(spark, source).table("raw_transactions").live(), "customer_id"
    ) == [(None,), ("C1",)]

    jobs.erase_customers(spark, source, other_warehouse.root)
    assert (
        values(other_warehouse.read("fct_sales"), "customer_id") == [("C1",)]
        and len(get_parquet_mtimes(other_warehouse.root)) == 1
    )


def test_rejected_text_containing_deleted_customer_id_is_nullified_on_request(
    spark, tmp_path, monkeypatch
):
    # These lines and payloads are intentionally malformed.
    matching = [
        "T1,never,C1,2",
        'T2,"C1',
        'T3,"a,""b",x',
        '{"customer_id":"C1","quan',
        '{"id":"\\u00c91"',
        '{"id": C1}',
    ]
    non_matching = ["T4,never,C10,2", "T5,,C2,", '{"customer_id":"C', "", None]
    deletions = enumerate(["C1", 'a,"b', "É1", ""])
    source = load(
        spark,
        tmp_path / "bronze",
        "opening",
        customer_feed=[
            {"change_id": i, "change_type": "delete", "customer_id": key}
            for i, key in deletions
        ],
        quarantine=[
            {"file_name": "sales.csv", "line_text": text}
            for text in matching * 2 + non_matching
        ],
        dead_letters=[
            {"message_id": 1, "payload": text} for text in matching * 2 + non_matching
        ],
    )
    load(
        spark,
        tmp_path / "bronze",
        "later",
        quarantine=[{"line_text": "x"}],
        dead_letters=[{"payload": "x"}],
    )
    target = str(tmp_path / "gold")
    mtimes_before = get_parquet_mtimes(source)
    assert (
        jobs.erase_customers(spark, source, target).isEmpty()
        and get_parquet_mtimes(source) == mtimes_before
    )

    inject_crash_once(monkeypatch, AppendTable, "swap", at_call=2)
    with pytest.raises(SimulatedCrash):
        jobs.erase_customers(spark, source, target, rejected_text=True)
    assert values(
        jobs.erase_customers(spark, source, target, rejected_text=True), "removed"
    ) == [(True,), (True,)]
    for table_name, column in erasure.REJECTED_TEXT_COLUMNS.items():
        text_counts = Counter(
            text for (text,) in values(Bronze(spark, source).scan(table_name), column)
        )
        assert text_counts == Counter([*non_matching, "x", *[None] * 2 * len(matching)])
    mtimes_after = get_parquet_mtimes(source)
    assert {
        file.parent.name for file in mtimes_before.keys() - mtimes_after.keys()
    } == {"load_id=opening"}
    assert (
        jobs.erase_customers(spark, source, target, rejected_text=True).isEmpty()
        and get_parquet_mtimes(source) == mtimes_after
    )


def test_erasure_rejects_delivered_files(spark, tmp_path):
    with pytest.raises(ValueError, match="delivered files"):
        jobs.erase_customers(spark, data_folder("sf0.001"), str(tmp_path))
