"""Edge-case tests for reports, using small datasets with hand-computed expected results."""

import itertools
import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, expr

from tests.support import at, write_bronze_tables, values
from tillhouse.models.layers import Layers
from tillhouse.quality import jobs as quality
from tillhouse.reports import baskets, identity, jobs

MONDAY = date(2025, 1, 6)
_NUMBERS = itertools.count()


def sale(total=10, day=MONDAY, **overrides):
    """Build a valid sale line with a unique transaction ID unless one is provided."""
    line = {
        "transaction_id": f"T{next(_NUMBERS)}",
        "product_id": "P1",
        "store_id": "S1",
        "quantity": 1,
    }
    return line | {"transaction_date": day, "total_amount": total} | overrides


def test_transfers_prioritize_largest_shortfall_and_skip_stores_without_one(
    spark, tmp_path
):
    stock = {
        "giver": (15, 1),
        "small giver": (6, 1),
        "A": (0, 4),
        "B": (0, -3),
        "C": (1, 7),
        "abroad": (0, 9),
    }
    snapshots = [
        {
            "snapshot_date": MONDAY,
            "store_id": store,
            "product_id": "P1",
            "stock_on_hand": qty,
            "reorder_point": point,
        }
        for store, (qty, point) in stock.items()
    ]
    stores = [
        {"store_id": store, "region": "APAC" if store == "abroad" else " emea"}
        for store in stock
    ]

    def get_transfers(folder, *excluded_stores):
        inventory = [
            snapshot
            for snapshot in snapshots
            if snapshot["store_id"] not in excluded_stores
        ]
        source = write_bronze_tables(
            tmp_path / folder, raw_inventory=inventory, raw_stores=stores
        )
        return values(
            jobs.stock_transfers(spark, source), "from_store_id", "to_store_id", "units"
        )

    assert get_transfers("few", "small giver", "C") == [("giver", "A", 5)]
    assert get_transfers("all") == [
        ("giver", "A", 3),
        ("giver", "C", 7),
        ("small giver", "A", 1),
    ]


def test_win_back_export_drops_customers_who_withdraw_consent(spark, tmp_path):
    def make_account(customer, consent, ts):
        return {
            "customer_id": customer,
            "email": "a@example",
            "marketing_opt_in": consent,
            "_ingested_at": at(ts),
        }

    accounts = [
        make_account(customer, True, "2025-01-01")
        for customer in ("stays", "withdraws")
    ]
    lines = [sale(5000, customer_id=row["customer_id"]) for row in accounts]
    source = write_bronze_tables(
        tmp_path / "in", raw_customers=accounts, raw_transactions=lines
    )
    target = str(tmp_path / "out")
    assert jobs.win_back_audience(spark, source, target).count() == 2
    write_bronze_tables(
        tmp_path / "in", raw_customers=[make_account("withdraws", None, "2025-02-01")]
    )
    jobs.win_back_audience(spark, source, target)
    assert values(spark.read.parquet(f"{target}/win_back_audience"), "customer_id") == [
        ("stays",)
    ]


def test_anomaly_detection_requires_eight_days_and_nonzero_deviation(spark, tmp_path):
    monday_totals = {
        "flagged": [10, 11, 12, 13, 14, 15, 23, 100],
        "seven days": [10, 11, 12, 13, 14, 15, 100],
        "no spread": [10] * 7 + [100],
    }
    lines = [
        sale(total, MONDAY + timedelta(weeks=week), store_id=store)
        for store, totals in monday_totals.items()
        for week, total in enumerate(totals)
    ]
    anomalies_df = jobs.sales_anomalies(
        spark, write_bronze_tables(tmp_path, raw_transactions=lines)
    )
    # The median is 13.5 and the median absolute deviation is 2, so 23 scores 3.2, below the threshold.
    assert values(anomalies_df, "store_id", "revenue", "usual_revenue", "score") == [
        ("flagged", 100, 13.5, pytest.approx(0.6745 * 86.5 / 2))
    ]


def test_first_of_month_purchase_affects_segment_from_next_month(spark, tmp_path):
    customers = [{"customer_id": name} for name in ("buyer", "idle")]
    lines = [
        sale(5000, date(2025, 11, 1), customer_id="buyer"),
        sale(5000, customer_id="unknown"),
    ]
    migration_df = jobs.segment_migration(
        spark,
        write_bronze_tables(tmp_path, raw_customers=customers, raw_transactions=lines),
        months=3,
    )
    assert values(
        migration_df, "month_start", "from_segment", "to_segment", "customers", "share"
    ) == [
        (date(2025, 11, 1), "prospect", "prospect", 2, 1.0),
        (date(2025, 12, 1), "prospect", "prospect", 1, 0.5),
        (date(2025, 12, 1), "prospect", "vip_active", 1, 0.5),
        (date(2026, 1, 1), "prospect", "prospect", 1, 1.0),
        (date(2026, 1, 1), "vip_active", "vip_at_risk", 1, 1.0),
    ]


def test_rfm_scores_ties_equally_and_ignores_anonymous_or_undated_lines(
    spark, tmp_path
):
    lines = [
        sale(10, customer_id="A"),
        sale(10, customer_id="B"),
        sale(99, customer_id=""),
    ]
    lines += [sale(99, None, customer_id="A")]
    lines += [
        sale(
            10, date(2025, 12, 31), customer_id="C", transaction_id="one", product_id=p
        )
        for p in ("P1", "P2")
    ]
    lines += [sale(1, date(2025, 1, 1), customer_id="D") for _ in range(2)]
    scores_df = jobs.rfm_scores(
        spark, write_bronze_tables(tmp_path, raw_transactions=lines)
    )
    assert values(
        scores_df,
        "customer_id",
        "recency_days",
        "frequency",
        "r_score",
        "f_score",
        "m_score",
    ) == [
        ("A", 360, 1, 2, 1, 2),
        ("B", 360, 1, 2, 1, 2),
        ("C", 1, 1, 4, 1, 4),
        ("D", 365, 2, 1, 4, 1),
    ]


def test_trading_hours_follow_daylight_saving_and_fall_back_to_utc(spark, tmp_path):
    zones = {"berlin": "Europe/Berlin", "offset": "+05:00", "misspelt": "europe/berlin"}
    stores = [{"store_id": store, "timezone": zone} for store, zone in zones.items()]
    lines = [
        sale(store_id=store, transaction_timestamp=at("2025-07-05 22:30"))
        for store in (*zones, "unknown", None)
    ]
    lines += [
        sale(store_id="berlin", transaction_timestamp=at("2025-01-04 22:30")),
        sale(store_id="berlin"),
    ]
    hours_df = jobs.trading_hours(
        spark, write_bronze_tables(tmp_path, raw_stores=stores, raw_transactions=lines)
    )
    assert values(hours_df, "store_id", "day_of_week", "local_hour") == [
        ("berlin", 1, 0),
        ("berlin", 7, 23),
        ("misspelt", 7, 22),
        ("offset", 7, 22),
        ("unknown", 7, 22),
    ]


def test_restatements_include_only_changes_to_closed_days(spark, tmp_path):
    before_close = {"_ingested_at": at("2025-11-30")}
    at_close = {"_ingested_at": at("2025-12-01")}
    updates = {
        "repriced": {"total_amount": 14},
        "voided": {"quantity": 0},
        "moved out": {"transaction_date": date(2025, 12, 1)},
        "relabelled": {"channel": "online"},
    }
    lines = [
        sale(transaction_id=name, product_id=None, **before_close) for name in updates
    ]
    lines += [line | at_close | update for line, update in zip(lines, updates.values())]
    lines += [sale(transaction_id="late", **at_close)]
    restatements_df = jobs.sales_restatement(
        spark, write_bronze_tables(tmp_path, raw_transactions=lines)
    )
    assert values(
        restatements_df, "transaction_id", "change_type", "revenue_change"
    ) == [
        ("late", "added", 10),
        ("moved out", "removed", -10),
        ("repriced", "changed", 4),
        ("voided", "removed", -10),
    ]


def test_elasticity_uses_within_product_variation_in_net_price(spark, tmp_path):
    products = [
        {"product_id": p, "category_l1": name}
        for p, name in (("P1", "a"), ("P2", "a"), ("P3", "flat"))
    ]
    sales = [
        ("P1", 4, 1, 0),
        ("P1", 1, 3, 1),
        ("P2", 40, 100, None),
        ("P2", 10, 200, 0),
        ("P2", 2, 1, 2),
    ]
    sales += [("P3", 1, 5, 0), ("P3", 2, 5, 0), ("unknown", 1, 5, 0)]
    lines = [
        sale(product_id=p, quantity=n, unit_price=price, discount_amount=disc)
        for p, n, price, disc in sales
    ]
    elasticity_df = jobs.price_elasticity(
        spark,
        write_bronze_tables(tmp_path, raw_products=products, raw_transactions=lines),
    )
    assert values(
        elasticity_df, "category_l1", "line_count", "products", "elasticity"
    ) == [
        ("a", 4, 2, pytest.approx(-math.log(4) / math.log(2))),
        ("flat", 2, 1, None),
    ]


def test_rollups_separate_null_groups_from_totals_and_count_distinct_orders(
    spark, tmp_path
):
    products = [{"product_id": "P1", "category_l1": "a", "unit_cost": 6}]
    stores = [{"store_id": "S1", "region": "EMEA"}]
    order = {"transaction_id": "one", "customer_id": "C1"}
    lines = [
        sale(30, **order),
        sale(10, product_id="unknown", store_id="unknown", **order),
        sale(0, customer_id=""),
    ]
    source = write_bronze_tables(
        tmp_path, raw_products=products, raw_stores=stores, raw_transactions=lines
    )

    category_df = jobs.category_margin_rollup(spark, source).filter("level < 2")
    assert values(
        category_df,
        "level",
        "category_l1",
        "orders",
        "revenue",
        "profit",
        "margin_pct",
        "parent_share",
    ) == [
        (0, None, 2, 40, 18, 45.0, None),
        (1, None, 1, 10, None, None, 0.25),
        (1, "a", 2, 30, 18, 60.0, 0.75),
    ]
    region_df = jobs.geography_rollup(spark, source).filter("level < 2")
    assert values(
        region_df, "level", "store_region", "orders", "customers", "revenue", "profit"
    ) == [
        (0, None, 2, 1, 40, 18),
        (1, None, 1, 1, 10, None),
        (1, "EMEA", 2, 1, 30, 18),
    ]


def test_reidentification_risk_buckets_group_sizes_at_two_five_and_ten(spark, tmp_path):
    customers = [
        {
            "customer_id": f"{size}-{n}",
            "country_code": "DE",
            "date_of_birth": date(1980, 1 + n, 1),
        }
        | {"postal_code": str(size) if size > 1 else None}
        for size in (1, 2, 4, 5, 9, 10)
        for n in range(size)
    ]
    risk_df = quality.reidentification_risk(
        spark, write_bronze_tables(tmp_path, raw_customers=customers)
    )
    assert values(risk_df, "crowd_size", "crowds", "customers") == [
        ("10_or_more", 1, 10),
        ("2_to_4", 2, 6),
        ("5_to_9", 2, 14),
        ("alone", 1, 1),
    ]


def test_fuzzy_matching_emits_each_pair_once_when_block_is_split(spark, tmp_path):
    person = {"last_name": "Lee", "date_of_birth": MONDAY, "country_code": "DE"}
    customers = [
        person | {"customer_id": f"C{n:02d}", "first_name": "Ann" if n % 5 else "Anna"}
        for n in range(60)
    ]
    customers_df = Layers.over(
        spark, write_bronze_tables(tmp_path, raw_customers=customers)
    ).stg_customers()
    assert values(identity.match_customers_fuzzy(customers_df, part_size=5)) == [
        (a["customer_id"], b["customer_id"], int(a["first_name"] != b["first_name"]))
        for a, b in itertools.combinations(customers, 2)
    ]


def test_finds_pair_exactly_at_high_min_support_in_large_baskets(spark):
    products = expr(
        "array_compact(array('A', 'B', if(id > 0, 'C', null), concat('own', id)))"
    )
    df = (
        spark.range(1200)
        .select(col("id").cast("string"), explode(products))
        .toDF(baskets.BASKET, baskets.ITEM)
    )
    pairs_df = baskets.find_product_pairs(df, min_orders=1200, block_size=1)
    assert values(pairs_df, "product_a", "product_b", "pair_orders") == [
        ("A", "B", 1200)
    ]


def test_revenue_bridge_reconciles_with_per_product_rounding(spark, tmp_path):
    january = MONDAY
    february = date(2025, 2, 28)
    april = date(2025, 4, 1)
    sales = [
        ("A", january, 3, 10),
        ("B", january, 3, 10),
        ("gone", january, 1, 7),
        ("C", january, 2, "0.0001"),
    ]
    sales += [
        ("A", february, 1, 4),
        ("B", february, 4, 12),
        ("new", february, 1, 5),
        ("C", february, 1, 0),
    ]
    sales += [("unknown", april, 1, 9), ("A", None, 1, 99), (None, february, 1, 99)]
    lines = [
        sale(total, day, product_id=product, quantity=units)
        for product, day, units, total in sales
    ]
    products = [
        {"product_id": product, "category_l1": " Home"}
        for product in ("A", "B", "C", "gone", "new")
    ]
    bridge = values(
        jobs.revenue_bridge(
            spark,
            write_bronze_tables(
                tmp_path, raw_transactions=lines, raw_products=products
            ),
        )
    )
    # At prior-month prices: 3.3333 + 13.3333 + 0.0001 = 16.6667. At the prior-month mix: 20.0001 * 6 / 8 = 15.0001.
    assert [
        (category, month.month, *map(float, amounts))
        for category, month, *amounts in bridge
    ] == [
        (None, 4, 0, 9, 0, 0, 0, 9, 0),
        ("home", 1, 0, 27.0001, 0, 0, 0, 27.0001, 0),
        ("home", 2, 27.0001, 21, -5, 1.6666, -0.6667, 5, -7),
        ("home", 3, 21, 0, 0, 0, 0, 0, -21),
    ]
    assert all(
        sum(effects) == revenue - previous
        for _, _, previous, revenue, *effects in bridge
    )


def test_revenue_by_region_rounds_half_up_and_computes_margin_from_unrounded_sums(
    spark, tmp_path
):
    stores = [
        ("S1", " emea"),
        ("S1", "EMEA"),
        ("S2", "latam"),
        ("S3", "apac"),
        ("S4", None),
    ]
    lines = [
        sale("10.25", transaction_id="one"),
        sale(30, transaction_id="one", product_id="unknown"),
    ]
    lines += [
        sale("7.5", store_id="S2"),
        sale(0, store_id="S3"),
        sale(99, store_id="S3", quantity=0),
    ]
    lines += [sale(1, store_id=store, product_id=None) for store in ("S4", "unknown")]
    source = write_bronze_tables(
        tmp_path,
        raw_transactions=lines,
        raw_stores=[{"store_id": store, "region": region} for store, region in stores],
        raw_products=[{"product_id": "P1", "unit_cost": 10}],
    )
    assert list(map(tuple, jobs.revenue_by_region(spark, source).collect())) == [
        ("EMEA", 1, 81, 1, Decimal("0.6")),
        ("LATAM", 1, 8, -3, Decimal("-33.3")),
        (None, 2, 2, None, None),
        ("APAC", 1, 0, -10, None),
    ]


def test_sales_trend_sums_rounded_daily_summary_amounts(spark, tmp_path):
    tuesday = MONDAY + timedelta(1)
    lines = [sale("1.005", channel=channel) for channel in ("online", None)] + [
        sale(5, store_id="twice", quantity=3)
    ]
    lines += [
        sale(2, tuesday, product_id="unknown"),
        sale(99, None),
        sale(99, tuesday + timedelta(1), quantity=0),
    ]
    products = [{"product_id": "P1", "unit_cost": 1}]
    stores = [{"store_id": "twice"}] * 2
    source = write_bronze_tables(
        tmp_path, raw_transactions=lines, raw_products=products, raw_stores=stores
    )
    assert values(jobs.sales_trend(spark, source)) == [
        (MONDAY, Decimal("12.02"), Decimal("4.02"), 8),
        (tuesday, 2, None, 1),
    ]


@pytest.fixture
def last_counts(tmp_path):
    def make_row(product, stock, reorder_point=10, **overrides):
        key = {"snapshot_date": MONDAY, "store_id": "S1", "product_id": product}
        return (
            key | {"stock_on_hand": stock, "reorder_point": reorder_point} | overrides
        )

    rows = [
        make_row("out", 0, None, last_sold_date=MONDAY - timedelta(3)),
        make_row("negative", -2, None),
    ]
    rows += [
        make_row("on the point", 10, stock_on_order=500),
        make_row("unknown", None),
        make_row("five times", 50),
    ]
    rows += [
        make_row("recounted", 0),
        make_row("recounted", 11, _ingested_at=at("2025-01-07")),
    ]
    rows += [
        make_row("tied", 0),
        make_row("tied", 51),
        *(make_row(f"no point {i}", 1, None) for i in range(9)),
    ]
    rows += [
        make_row("earlier", 0, snapshot_date=MONDAY - timedelta(1)),
        make_row("undated", 0, snapshot_date=None),
    ]
    return write_bronze_tables(
        tmp_path,
        raw_inventory=[*rows, make_row(None, 0, snapshot_date=MONDAY + timedelta(1))],
    )


def test_inventory_health_uses_latest_snapshot_and_rounds_half_up(spark, last_counts):
    health = [
        (status, pairs, float(pct))
        for status, pairs, pct in jobs.inventory_health(spark, last_counts).collect()
    ]
    assert health == [
        ("overstock", 10, 62.5),
        ("healthy", 3, 18.8),
        ("low_stock", 2, 12.5),
        ("stockout", 1, 6.3),
    ]


def test_reorder_alerts_exclude_null_stock_and_include_items_on_order(
    spark, last_counts
):
    assert values(jobs.reorder_alerts(spark, last_counts)) == [
        ("S1", "negative", MONDAY, "low_stock", -2, 0, 0, None),
        ("S1", "on the point", MONDAY, "low_stock", 10, 500, 10, None),
        ("S1", "out", MONDAY, "stockout", 0, 0, 0, 3),
    ]
