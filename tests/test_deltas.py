"""Tests for the row-level change feed between builds."""

import re
from collections import Counter
from datetime import date

import pytest

from tests.support import at, write_bronze_tables, values
from tillhouse.models.builds import BuildExpiredError
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import jobs


def sale(transaction_id, day, loaded="2025-12-20", quantity=1):
    line = {
        "transaction_id": transaction_id,
        "transaction_date": date(2025, 12, day),
        "total_amount": 10,
    }
    return line | {
        "quantity": quantity,
        "customer_id": "C1",
        "_ingested_at": at(loaded),
    }


def test_change_feed_replicates_refresh_and_rollback_without_reading_unchanged_partitions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    replicas = {"fct_sales": Counter(), "dim_customer": Counter()}

    def sync_and_verify_replicas(since):
        for name, replica in replicas.items():
            for _, _, count_delta, _, *row in values(
                jobs.list_changes(spark, warehouse.root, name, since)
            ):
                replica[tuple(row)] += count_delta
            assert replica == Counter(values(warehouse.read(name).drop("_updated_at")))

    initial_sales = [sale("stays", 1), sale("moves", 2), sale("voided", 3)]
    source = write_bronze_tables(
        tmp_path / "in",
        raw_transactions=initial_sales,
        raw_customers=[{"customer_id": "C1"}],
    )
    jobs.refresh_warehouse(spark, source, warehouse.root, run_ts=at("2025-12-30"))
    sync_and_verify_replicas(0)
    write_bronze_tables(
        tmp_path / "in",
        raw_transactions=[
            sale("moves", 4, "2025-12-21"),
            sale("voided", 3, "2025-12-21", 0),
        ],
    )
    jobs.refresh_warehouse(spark, source, warehouse.root, run_ts=at("2025-12-31"))
    sync_and_verify_replicas(1)
    jobs.roll_back_release(spark, warehouse.root)
    sync_and_verify_replicas(2)

    changes_df = jobs.list_changes(spark, warehouse.root, since=1, until=2)
    assert values(
        changes_df, "build", "transaction_id", "change_type", "changed_columns"
    ) == [
        (2, "moves", "update_after", ["transaction_date", "day_of_week"]),
        (2, "moves", "update_before", ["transaction_date", "day_of_week"]),
        (2, "voided", "delete", []),
    ]
    assert changes_df.inputFiles() and not any(
        "=2025-12-01" in file for file in changes_df.inputFiles()
    )
    assert jobs.list_changes(spark, warehouse.root, since=1).isEmpty()

    warehouse.builds.keep_only([3])
    with pytest.raises(BuildExpiredError):
        jobs.list_changes(spark, warehouse.root, since=2)
    with pytest.raises(ValueError, match="between the builds"):
        jobs.list_changes(spark, warehouse.root, since=4)
