"""Tests for incremental merges: only affected date partitions change, and replays and restarts are safe."""

from contextlib import suppress
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests.support import (
    SimulatedCrash,
    assert_matches_spec,
    at,
    write_bronze_tables,
    create_df,
    values,
)
from tillhouse.models import jobs as build
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import jobs
from tillhouse.plans.changes import merge_new_files
from tillhouse.plans.customers import CustomerHistory, CustomerReplica
from tillhouse.quality import jobs as quality
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.streams import MicroBatchConfig
from tillhouse.sources.tables import Table

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


def version(transaction_id, day, ingestion_day, quantity=1):
    line = {
        "transaction_id": transaction_id,
        "transaction_date": day,
        "quantity": quantity,
        "total_amount": 10,
    }
    return {**line, "_ingested_at": at(f"2025-03-{ingestion_day:02d}")}


def list_commits(folder):
    return sorted(folder.rglob("_commits/*.json")) + sorted(folder.rglob("load_id=*"))


def test_moving_voiding_and_restoring_line_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))

    def merge(*versions):
        source = write_bronze_tables(tmp_path / "in", raw_transactions=versions)
        daily_df = jobs.refresh_daily_sales(spark, source, warehouse.root, cutoffs=[])
        return values(daily_df, "transaction_date", "transaction_count")

    def list_partitions():
        return (
            warehouse.table("fct_daily_sales").folders()
            + warehouse.table("fct_sales").folders()
        )

    def list_third_day_partitions():
        return [folder for folder in list_partitions() if str(THIRD) in folder]

    assert merge(version("T1", FIRST, 5), version("T2", THIRD, 5)) == [
        (FIRST, 1),
        (THIRD, 1),
    ]
    unaffected_partitions = list_third_day_partitions()
    assert merge(version("T1", None, 6)) == [(None, 1), (THIRD, 1)]
    assert merge(version("T1", SECOND, 8, quantity=0)) == [(THIRD, 1)]
    partitions_before = list_partitions()
    assert merge(version("T1", FIRST, 7), version("T2", THIRD, 5)) == [(THIRD, 1)]
    assert list_partitions() == partitions_before
    assert merge(version("T1", SECOND, 9)) == [(SECOND, 1), (THIRD, 1)]
    assert list_third_day_partitions() == unaffected_partitions


def test_inventory_recount_upserts_by_store_product_and_date(spark, tmp_path):
    def merge(snapshots):
        source = write_bronze_tables(tmp_path / "in", raw_inventory=snapshots)
        return jobs.merge_fct_inventory(
            spark, source, str(tmp_path / "out"), cutoffs=[]
        )

    def make_snapshot(product_id, day, stock, ingestion_day):
        base_row = {"store_id": "S1", "product_id": product_id, "reorder_point": 5}
        return {
            **base_row,
            "snapshot_date": day,
            "stock_on_hand": stock,
            "_ingested_at": at(f"2025-03-{ingestion_day:02d}"),
        }

    snapshots = [
        make_snapshot("P1", FIRST, 9, 2),
        make_snapshot("P2", FIRST, 9, 2),
        make_snapshot("P1", None, 9, 2),
    ]
    merge(snapshots)
    recounts = [
        make_snapshot("P1", FIRST, 0, 3),
        make_snapshot("P1", None, 1, 3),
        make_snapshot("P2", FIRST, 0, 1),
    ]
    assert values(
        merge(recounts), "snapshot_date", "product_id", "inventory_status"
    ) == [
        (None, "P1", "low_stock"),
        (FIRST, "P1", "stockout"),
        (FIRST, "P2", "healthy"),
    ]


def test_incremental_merge_continues_from_full_rebuild(spark, tmp_path):
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    write_bronze_tables(
        source,
        raw_transactions=[
            version("voided", FIRST, 1),
            version("kept", THIRD, 1, quantity=2),
        ],
    )
    build.fct_sales(spark, str(source), target)
    build.fct_daily_sales(spark, str(source), target)
    write_bronze_tables(
        source, raw_transactions=[version("voided", FIRST, 2, quantity=0)]
    )
    daily_df = jobs.refresh_daily_sales(spark, str(source), target, cutoffs=[])
    assert values(daily_df, "transaction_date", "units_sold") == [(THIRD, 2)]
    assert values(Warehouse(spark, target).read("fct_sales"), "transaction_id") == [
        ("kept",)
    ]


@pytest.mark.parametrize("job", [jobs.merge_fct_sales])
def test_merge_after_rebuild_never_exposes_stale_data_and_rewrites_only_affected_partition(
    spark, tmp_path, job
):
    source = tmp_path / "in"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    batch_options = (
        {"cutoffs": [at("2025-03-02")]}
        if job is jobs.merge_fct_sales
        else {"pace": MicroBatchConfig(batch_bytes=1)}
    )
    job(
        spark,
        write_bronze_tables(source, raw_transactions=[version("T1", FIRST, 1)]),
        warehouse.root,
        **batch_options,
    )
    write_bronze_tables(source, raw_transactions=[version("T2", SECOND, 3)])
    build.fct_sales(
        spark,
        write_bronze_tables(source, raw_transactions=[version("T3", SECOND, 4)]),
        warehouse.root,
    )
    rebuild_number = warehouse.builds.last().number
    partitions_before = warehouse.table("fct_sales").folders()

    job(
        spark,
        write_bronze_tables(source, raw_transactions=[version("T4", THIRD, 5)]),
        warehouse.root,
        **batch_options,
    )
    row_counts = [
        warehouse.builds.tables(entry).read("fct_sales").count()
        for entry in warehouse.builds.entries(rebuild_number)
    ]
    assert row_counts == sorted(row_counts) and (row_counts[0], row_counts[-1]) == (
        3,
        4,
    )
    assert warehouse.table("fct_sales").folders()[:-1] == partitions_before


def test_files_are_merged_once_in_cutoff_windows_and_interrupted_run_resumes(
    spark, tmp_path
):
    def merge_days(*days, crash_at_batch=None):
        if days:
            write_bronze_tables(
                tmp_path,
                raw_stores=[{"_ingested_at": at(f"2025-01-0{day}")} for day in days],
            )
        batches = []

        def merge(batch_df):
            if len(batches) == crash_at_batch:
                raise SimulatedCrash
            batches.append(
                [ingested_at.day for (ingested_at,) in values(batch_df, "_ingested_at")]
            )

        source = Bronze(spark, str(tmp_path)).table("raw_stores")
        cutoffs = [at("2025-01-03"), at("2025-01-02")]
        with suppress(SimulatedCrash):
            merge_new_files(
                source, "_ingested_at", cutoffs, merge, str(tmp_path / "progress")
            )
        return batches

    assert merge_days(1, 2, 3, 4, crash_at_batch=1) == [[1]]
    assert merge_days() == [[2], [3, 4]]
    assert merge_days() == []
    assert merge_days(1, 5) == [[1], [], [5]]


def test_second_rebuild_supersedes_first_and_only_first_expires(
    spark, tmp_path, messy_bronze
):
    for _ in range(2):
        inventory_df = build.fct_inventory(spark, messy_bronze, str(tmp_path))
    assert values(
        Warehouse(spark.newSession(), str(tmp_path)).read("fct_inventory")
    ) == values(inventory_df)

    def list_expired(days_later):
        expired_df = jobs.list_expired_folders(
            spark, str(tmp_path), 7, datetime.now(timezone.utc) + timedelta(days_later)
        )
        return [
            Path(folder)
            for (folder,) in values(expired_df.filter("kind = 'superseded'"), "folder")
        ]

    assert list_expired(6) == []
    (expired_dir,) = list_expired(8)
    assert expired_dir.parent == tmp_path / "fct_inventory" and not any(
        expired_dir.name in file for file in inventory_df.inputFiles()
    )


def test_customer_feed_merge_is_order_independent_and_idempotent(
    spark, tmp_path, messy_tables, messy_bronze
):
    warehouse = Warehouse(spark, str(tmp_path))
    feed = messy_tables["customer_feed"]
    replica = CustomerReplica(warehouse)
    history = CustomerHistory(warehouse)
    for table in (replica, history):
        table.start(create_df(spark, "raw_customers", messy_tables["raw_customers"]))
        for batch in (feed[:30], feed[30:]):
            table.merge(create_df(spark, "customer_feed", batch))
        commits_before = list_commits(tmp_path)
        table.merge(create_df(spark, "customer_feed", feed))
        assert list_commits(tmp_path) == commits_before
    assert_matches_spec(replica.customers(), "apply_customer_feed", messy_bronze)
    assert_matches_spec(history.table.read(), "merge_customer_history", messy_bronze)
