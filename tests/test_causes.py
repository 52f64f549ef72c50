"""Tests for change attribution between builds and for gold table freshness."""

from datetime import date

import pytest

from tests.support import at, write_bronze_tables, values
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import causes, jobs
from tillhouse.session import create_local_dataframe
from tillhouse.sources.bronze import Bronze

FACT_SCHEMA = """transaction_id string, transaction_date date, quantity long,
    total_amount decimal(18,4), unit_cost decimal(18,4), product_id string"""


def get_change_causes(spark, before, after):
    def create_fact_df(lines):
        return create_local_dataframe(
            spark,
            [
                (transaction_id, day and date(2025, 12, day), *rest)
                for transaction_id, day, *rest in lines
            ],
            FACT_SCHEMA,
        )

    return collect_by_day(
        causes.attribute_changes(
            create_fact_df(before),
            create_fact_df(after),
            late_before=date(2025, 12, 10),
        )
    )


def collect_by_day(df):
    return [(day and day.day, *rest) for day, *rest in values(df)]


def sale(transaction_id, day, product="P1"):
    line = {
        "transaction_id": transaction_id,
        "transaction_date": date(2025, 12, day),
        "product_id": product,
    }
    return line | {"quantity": 2, "total_amount": 10}


def test_multiple_changes_to_one_line_are_attributed_sequentially(spark):
    # Profit goes from two rows of 20 - 2 * 4 to three rows of 33 - 3 * 5: 24 + 18 - 6 + 18 = 54.
    assert get_change_causes(
        spark, [("T", 1, 2, 20, 4)] * 2, [("T", 2, 3, 33, 5)] * 3
    ) == [
        (1, "moved_out", 1, -2, -40, -24),
        (2, "corrected", 1, 0, 26, 18),
        (2, "cost_changed", 1, 0, 0, -6),
        (2, "moved_in", 1, 2, 40, 24),
        (2, "store_reloaded", 1, 1, 33, 18),
    ]


def test_attributes_inserts_deletes_null_dates_and_null_costs(spark):
    unchanged = ("same", None, 1, 5, None)
    before = [
        unchanged,
        ("gone", 3, 1, 7, 2),
        ("costed", 4, 2, 9, None),
        ("dated", None, 1, 6, None),
    ]
    after = [
        unchanged,
        ("costed", 4, 2, 9, 3),
        ("dated", 5, 1, 6, None),
        ("undated", None, 1, 2, 1),
    ]
    after += [("late", 9, 1, 8, 1), ("later", 9, 1, 1, None), ("on time", 10, 1, 4, 1)]
    assert get_change_causes(spark, before, after) == [
        (None, "moved_out", 1, -1, -6, 0),
        (None, "new_sale", 1, 1, 2, 1),
        (3, "removed", 1, -1, -7, -5),
        (4, "cost_changed", 1, 0, 0, 3),
        (5, "moved_in", 1, 1, 6, 0),
        (9, "late_sale", 2, 2, 9, 7),
        (10, "new_sale", 1, 1, 4, 3),
    ]
    assert (
        get_change_causes(spark, [], [])
        == get_change_causes(spark, before, before)
        == []
    )


def test_explains_refresh_and_rollback_using_only_changed_partitions(spark, tmp_path):
    target = str(tmp_path / "out")
    products = [
        {"product_id": product_id, "unit_cost": 3} for product_id in ("P1", "P2")
    ]
    source = write_bronze_tables(
        tmp_path / "in",
        raw_transactions=[sale("old", 1), sale("dear", 2, "P2")],
        raw_products=products,
    )
    jobs.refresh_warehouse(spark, source, target, date(2025, 12, 30), at("2025-12-30"))
    assert collect_by_day(jobs.explain_changes(spark, target)) == [
        (day, "new_sale", 1, 1, 10, 4) for day in (1, 2)
    ]

    cost_update = {"product_id": "P2", "unit_cost": 4, "_ingested_at": at("2025-12-30")}
    write_bronze_tables(
        tmp_path / "in",
        raw_transactions=[sale("late", 29), sale("new", 30)],
        raw_products=[cost_update],
    )
    jobs.refresh_warehouse(spark, source, target, date(2025, 12, 31), at("2025-12-31"))
    causes_df = jobs.explain_changes(spark, target)
    expected_inserts = [(29, "late_sale", 1, 1, 10, 4), (30, "new_sale", 1, 1, 10, 4)]
    assert collect_by_day(causes_df) == [
        (2, "cost_changed", 1, 0, 0, -2),
        *expected_inserts,
    ]
    assert causes_df.inputFiles() and not any(
        "=2025-12-01" in file for file in causes_df.inputFiles()
    )
    assert set(values(jobs.gold_freshness(spark, source, target), "status")) == {
        ("current",)
    }

    jobs.roll_back_release(spark, target)
    expected_reversals = [
        (2, "cost_changed", 1, 0, 0, 2),
        *((day, "removed", 1, -1, -10, -4) for day in (29, 30)),
    ]
    assert collect_by_day(jobs.explain_changes(spark, target)) == expected_reversals
    assert jobs.explain_changes(spark, target, since=1).isEmpty()
    assert values(
        jobs.gold_freshness(spark, source, target)
        .filter("table_name = 'fct_sales'")
        .drop("table_name")
    ) == [
        ("raw_products", "overdue", 1, 0, at("2025-12-30")),
        ("raw_stores", "current", 0, 0, None),
        ("raw_transactions", "behind", 2, 0, None),
    ]


def test_backlog_is_tracked_per_table(spark, tmp_path):
    def make_ingested_sale(transaction_id, ingested_at):
        return sale(transaction_id, 1) | {
            "_ingested_at": at(ingested_at),
            "_source_system": "till",
        }

    def get_backlog(**options):
        report_df = jobs.gold_freshness(
            spark, source, warehouse.root, **options
        ).filter("raw_table = 'raw_transactions'")
        return values(report_df.drop("raw_table"))

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    source = write_bronze_tables(
        tmp_path / "in", raw_transactions=[make_ingested_sale("faulty", "2025-12-01")]
    )
    with pytest.raises(FileNotFoundError):
        get_backlog()
    jobs.refresh_daily_sales(spark, source, warehouse.root, cutoffs=[])
    write_bronze_tables(
        tmp_path / "in",
        raw_transactions=[make_ingested_sale("resent", "2025-12-31")] * 2,
    )
    jobs.merge_fct_sales(spark, source, warehouse.root, cutoffs=[])
    assert get_backlog() == [
        ("fct_daily_sales", "behind", 2, 0, at("2025-12-31")),
        ("fct_sales", "current", 0, 0, None),
    ]

    Bronze(spark, source).set_withdrawn(
        ["till"], at("2025-12-01"), at("2025-12-02"), withdraw=True
    )
    overdue = ("fct_daily_sales", "overdue", 2, 1, at("2025-12-31"))
    assert get_backlog(allowed_hours=23) == [
        overdue,
        ("fct_sales", "behind", 0, 1, None),
    ]

    warehouse.store("fct_sales", warehouse.read("fct_sales"))
    assert get_backlog(allowed_hours=23) == [
        overdue,
        ("fct_sales", "unknown", None, None, None),
    ]
