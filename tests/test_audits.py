"""Tests for the audits and loss reports, with hand-calculated results. All payloads and people are fictional."""

import json
from datetime import date
from decimal import Decimal

from tests.support import at, write_bronze_tables, values
from tillhouse.quality import jobs as quality
from tillhouse.reports import jobs as reports

STORE_PRODUCT_KEY = {"store_id": "S1", "product_id": "P1"}
PRODUCT = {"product_id": "P1", "supplier_id": "V1", "unit_cost": "2.5"}


def june(day):
    return date(2025, 6, day)


def sale(transaction_id, day=1, quantity=1, total="10", **columns):
    line = {
        "transaction_id": transaction_id,
        "transaction_date": june(day),
        "quantity": quantity,
    }
    return {**STORE_PRODUCT_KEY, **line, "total_amount": total, **columns}


def count(day, on_hand=5, on_order=0, received=1):
    stock_levels = {
        "stock_on_hand": on_hand,
        "stock_on_order": on_order,
        "last_received_date": june(received),
    }
    return {**STORE_PRODUCT_KEY, "snapshot_date": june(day), **stock_levels}


def test_bus_health_counts_each_message_once(spark, tmp_path):
    def make_message(message_id, payload, source_system="pos"):
        publish_time = at("2026-01-05 23:30")
        return {
            "message_id": message_id,
            "publish_time": publish_time,
            "source_system": source_system,
            "payload": payload,
        }

    on_time, late = (
        json.dumps({"transaction_timestamp": f"2026-01-04T23:{time}Z"})
        for time in ("30:00", "29:59")
    )
    deliveries = [
        make_message(1, on_time),
        *[make_message(2, late)] * 3,
        *[make_message(3, late[:-1])] * 2,
        make_message(4, None, None),
    ]
    health_df = quality.bus_delivery_health(
        spark, write_bronze_tables(tmp_path, bus_messages=deliveries)
    )
    assert values(health_df) == [
        (None, date(2026, 1, 5), 1, 0, 1, 0),
        ("pos", date(2026, 1, 5), 3, 3, 1, 1),
    ]


def test_line_total_check_flags_differences_of_one_cent_or_more(spark, tmp_path):
    totals = {"right": "20.5", "rounded": "20.509", "over": "20.51", "under": "18"}
    pricing = {"unit_price": "10", "discount_amount": "1", "tax_amount": "1.5"}
    sales = [
        sale("unpriced"),
        *(
            sale(name, quantity=2, total=total, **pricing)
            for name, total in totals.items()
        ),
    ]
    audit_df = quality.check_line_totals(
        spark, write_bronze_tables(tmp_path, raw_transactions=sales)
    )
    assert values(audit_df) == [
        ("S1", june(1), 5, 1, 2, Decimal("0.01"), Decimal("2.5"))
    ]


def test_sales_on_store_open_and_close_dates_are_valid(spark, tmp_path):
    store = {"store_id": "S1", "open_date": june(2), "close_date": june(4)}
    sales = [
        sale(f"T{day}", day, transaction_timestamp=at("2025-06-03 23:59"))
        for day in range(1, 6)
    ]
    audit_df = quality.check_sale_dates(
        spark,
        write_bronze_tables(
            tmp_path, raw_transactions=sales, raw_stores=[store, store]
        ),
    )
    assert values(audit_df, "fault", "failing_rows", "first_date") == [
        ("after_closing", 1, june(5)),
        ("before_opening", 1, june(1)),
        ("far_from_timestamp", 2, june(1)),
    ]


def test_shrinkage_skips_deliveries_gaps_and_negative_counts(spark, tmp_path):
    snapshots = [
        count(1, 10),
        count(2, 6),
        count(3, 30, received=3),
        count(5, 20),
        count(6, -1),
        count(7, 9),
        count(8, 8),
    ]
    sales = [sale("T1", 2, quantity=3)]
    source = write_bronze_tables(
        tmp_path,
        raw_inventory=snapshots,
        raw_transactions=sales,
        raw_products=[PRODUCT],
    )
    assert values(reports.inventory_shrinkage(spark, source)) == [
        ("S1", "P1", 2, 3, 2, Decimal(5))
    ]


def test_lead_times_exclude_cancelled_and_already_open_orders(spark, tmp_path):
    already_open = [count(1, on_order=9), count(2, received=2)]
    cancelled = [count(3, on_order=9, received=2), count(4, received=2)]
    delivered = [
        count(5, on_order=9, received=2),
        count(6, on_order=9, received=2),
        count(10, received=9),
    ]
    source = write_bronze_tables(
        tmp_path,
        raw_inventory=already_open + cancelled + delivered,
        raw_products=[PRODUCT],
    )
    assert values(reports.supplier_lead_times(spark, source)) == [
        ("V1", 1, 4.0, 4.0, 4)
    ]


def test_voids_and_refunds_use_only_latest_line_version(spark, tmp_path):
    later_ingestion = {"_ingested_at": at("2025-06-02")}
    sales = [
        sale("kept", total="40"),
        sale("void"),
        sale("void", quantity=0, **later_ingestion),
        sale("back", 1, -1, "-10"),
    ]
    report_df = reports.voids_and_refunds(
        spark,
        write_bronze_tables(
            tmp_path, raw_transactions=[*sales, sale("cut", total=None)]
        ),
    )
    assert values(report_df) == [
        ("S1", june(1), 1, 1, 1, 1, Decimal(40), Decimal(10), 0.25)
    ]
