"""Test that nightly refreshes and withdrawals match a full rebuild and rewrite only affected date partitions."""

from datetime import date
from functools import partial

import pytest

from tests.support import assert_matches_spec, at, write_bronze_tables, values
from tillhouse.models.gold import GOLD_TABLES
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import jobs, upkeep
from tillhouse.session import run_concurrently
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.tables import Table
from tillhouse.sources.withdrawals import update_withdrawals

FACTS = ("fct_sales", "fct_daily_sales", "fct_inventory")


def assert_equals_rebuild(warehouse, bronze):
    tables = warehouse.gold()
    checks = (
        partial(assert_matches_spec, tables.read(name), name, bronze)
        for name in GOLD_TABLES
    )
    run_concurrently(warehouse.spark, *checks)


def sale(txn_id, day, product="P1", store="S1", **overrides):
    line = {
        "transaction_id": txn_id,
        "transaction_date": date(2025, 12, day),
        "product_id": product,
        "store_id": store,
    }
    return (
        line
        | {"quantity": 1, "total_amount": 10, "_ingested_at": at("2025-12-20")}
        | overrides
    )


def count(day, stock, ingested_at="2025-12-20"):
    snapshot_key = {
        "snapshot_date": date(2025, 12, day),
        "store_id": "S1",
        "product_id": "P1",
    }
    return snapshot_key | {"stock_on_hand": stock, "_ingested_at": at(ingested_at)}


def test_recomputes_first_and_last_purchase_dates_reading_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    original_read = Table.read
    scans = []

    def spy_read(table, partitions=None):
        if table.location.path == warehouse.path("fct_sales"):
            scans.append(
                partitions
                if partitions is None
                else sorted(int(day[-2:]) for day in partitions)
            )
        return original_read(table, partitions)

    def run_refresh(*sales, **tables):
        scans.clear()
        source = write_bronze_tables(tmp_path / "in", raw_transactions=sales, **tables)
        upkeep.catch_up(
            Bronze(spark, source), warehouse, at("2026-01-01"), ["dim_customer"]
        )
        date_ranges = values(
            warehouse.read("dim_customer"),
            "customer_id",
            "first_purchase_date",
            "last_purchase_date",
        )
        return {
            customer: first and (first.day, last.day)
            for customer, first, last in date_ranges
        }

    def make_sale(txn_id, day, customer="C1", ingestion_day=20, **overrides):
        return sale(
            txn_id,
            day,
            customer_id=customer,
            _ingested_at=at(f"2025-12-{ingestion_day}"),
            **overrides,
        )

    monkeypatch.setattr(Table, "read", spy_read)
    initial = [
        *(make_sale(f"T{day}", day) for day in (1, 3, 5, 7)),
        make_sale("twin", 5),
        make_sale("only", 9, "C2"),
    ]
    initial.append(make_sale("undated", 1, "C2", transaction_date=None))
    dims = {
        "raw_customers": [{"customer_id": "C1"}, {"customer_id": "C2"}],
        "raw_stores": [{"store_id": "S1"}] * 2,
    }
    assert run_refresh(*initial, **dims) == {"C1": (1, 7), "C2": (9, 9)}

    voids = make_sale("T7", 7, ingestion_day=21, quantity=0), make_sale(
        "only", 9, "C2", 21, quantity=0
    )
    assert run_refresh(*voids, make_sale("T1", 4, ingestion_day=21)) == {
        "C1": (3, 5),
        "C2": None,
    } and scans == [[1, 4, 7, 9]]
    assert run_refresh(make_sale("T5", 5, "C2", 22)) == {
        "C1": (3, 5),
        "C2": (5, 5),
    } and scans == [[5]]
    assert run_refresh(make_sale("twin", 5, None, 23)) == {
        "C1": (3, 4),
        "C2": (5, 5),
    } and scans == [[5]]
    assert set(values(jobs.verify_warehouse(spark, warehouse.root), "status")) == {
        ("intact",)
    }


def test_overwritten_bronze_file_triggers_full_rebuild(spark, tmp_path):
    source = write_bronze_tables(tmp_path / "in", raw_transactions=[sale("first", 1)])
    target = str(tmp_path / "out")
    jobs.merge_fct_sales(spark, source, target, cutoffs=[])
    write_bronze_tables(tmp_path / "other", raw_transactions=[sale("second", 2)])
    file = "raw_transactions.parquet/part-0000.parquet"
    (tmp_path / "in" / file).write_bytes((tmp_path / "other" / file).read_bytes())
    assert values(jobs.merge_fct_sales(spark, source, target), "transaction_id") == [
        ("second",)
    ]


def test_withdrawal_ranges_are_merged_and_split():
    def update(current, sources, start_day, end_day, withdraw):
        return update_withdrawals(
            current,
            sources,
            at(f"2025-01-0{start_day}"),
            at(f"2025-01-0{end_day}"),
            withdraw,
        )

    merged = update(update([], ["a", "b"], 1, 4, True), ["a"], 3, 8, True)
    split = update(merged, ["a", "c"], 2, 5, False)
    assert [f"{source} {start[9]}-{end[9]}" for source, start, end in split] == [
        "a 1-2",
        "a 5-8",
        "b 1-4",
    ]
    assert (
        update(split, ["a"], 2, 5, True) == merged
        and update(merged, ["a", "b"], 1, 9, False) == []
    )
