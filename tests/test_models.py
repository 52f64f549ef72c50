"""Edge case tests for the silver and gold models, with hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import at, create_df, records, values
from tillhouse.functions import money, rules, text
from tillhouse.models import gold, silver
from tillhouse.models.layers import Layers
from tillhouse.settings import AS_OF, Thresholds

OLD, NEW = at("2025-01-01"), at("2025-02-01")


def sale(transaction_id="T1", product_id="P1", total="10", **columns):
    line = {
        "transaction_id": transaction_id,
        "product_id": product_id,
        "quantity": 1,
        "total_amount": total,
    }
    return {"store_id": "S1", "transaction_date": date(2025, 6, 1), **line, **columns}


@pytest.fixture
def layers(spark):
    def build_layers(limits=Thresholds(), **tables):
        return Layers(
            lambda name: create_df(spark, name, tables.get(name, [])), limits=limits
        )

    return build_layers


def applied(spark, expression, schema, *inputs):
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in inputs], schema
    )
    return [row[0] for row in df.select(expression).collect()]


def test_void_removes_line_without_restoring_older_version(layers):
    versions = [sale(quantity=2, _ingested_at=OLD), sale(quantity=0, _ingested_at=NEW)]
    assert layers(raw_transactions=versions).stg_transactions().isEmpty()


def test_deduplication_treats_null_ingestion_time_as_oldest(layers):
    versions = [sale(total="99"), sale(total="1", _ingested_at=OLD)]
    assert values(
        layers(raw_transactions=versions).stg_transactions(), "total_amount"
    ) == [(1,)]


def test_tie_break_keeps_greatest_row_regardless_of_input_order_or_label_columns(
    layers,
):
    versions = [
        sale(total="5", channel="z"),
        sale(total="7", channel="a"),
        sale(total="7", channel=None),
    ]
    for rows in (versions, versions[::-1]):
        models = layers(raw_transactions=rows)
        assert values(models.stg_transactions(), "total_amount", "channel") == [
            (7, "a")
        ]
        assert values(models.lines(), "total_amount") == [(7,)]


def test_lines_require_transaction_id_and_valid_total_but_allow_null_product(layers):
    rows = [
        sale(None),
        sale("T1", None, "0"),
        sale("T2", total="-0.01"),
        sale("T3", total=None),
    ]
    assert values(
        layers(raw_transactions=rows).fct_sales(),
        "transaction_id",
        "sale_key",
        "margin_pct",
    ) == [("T1", None, None)]


def test_casts_string_and_float_measures(spark):
    loosely_typed = {"quantity": lit(2.5), "total_amount": lit("7.25")}
    raw_df = create_df(spark, "raw_transactions", [sale()]).withColumns(loosely_typed)
    assert values(silver.stg_transactions(raw_df), "quantity", "total_amount") == [
        (3, Decimal("7.25"))
    ]


def test_defaults_apply_before_trimming(layers):
    products = [
        {"product_id": f"P{n}", "brand": brand}
        for n, brand in enumerate([None, "", "  ", " ACME "])
    ]
    brands = values(layers(raw_products=products).stg_products(), "product_id", "brand")
    assert [brand for _, brand in brands] == ["unbranded", "unbranded", "", "acme"]
    sales_df = layers(
        raw_transactions=[sale("T1"), sale("T2", payment_method="")]
    ).stg_transactions()
    assert values(sales_df, "payment_method") == [("",), ("unknown",)]


def test_trim_strips_all_unicode_whitespace_and_preserves_other_characters(spark):
    spaces = [
        chr(code)
        for code in range(0x3001)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    inputs = [f"{space}a b{space}" for space in spaces] + ["​a", "~é~ ", "", None]
    expected = ["a b"] * len(spaces) + ["​a", "~é~", "", None]
    assert applied(spark, text.trimmed("t"), "t string", *inputs) == expected


def test_title_case_capitalizes_after_punctuation_except_apostrophes(spark):
    names = [" mary-jane o'NEIL ", "éLISE\xa0von_ØST", "3rd st.james", "", None]
    expected = ["Mary-Jane O'neil", "Élise\xa0Von_Øst", "3rd St.James", "", None]
    assert applied(spark, text.proper_name("t"), "t string", *names) == expected


def test_transaction_and_price_tier_boundaries(spark):
    amounts = (99.99, 100.0, 100.01, 500.0, 500.01, None)
    line_tiers = applied(spark, rules.transaction_tier(col("a")), "a double", *amounts)
    assert line_tiers == ["low", "low", "medium", "medium", "high", "low"]
    price_tiers = applied(spark, rules.price_tier(col("a")), "a double", *amounts)
    assert price_tiers == [
        "value",
        "mid_range",
        "mid_range",
        "premium",
        "premium",
        "value",
    ]


def test_activity_status_boundaries(spark):
    statuses = applied(
        spark,
        rules.activity_status(col("d")),
        "d int",
        -1,
        30,
        31,
        90,
        91,
        365,
        366,
        None,
    )
    assert statuses == [
        "active",
        "active",
        "at_risk",
        "at_risk",
        "lapsed",
        "lapsed",
        "dormant",
        "dormant",
    ]


def test_customer_segment_boundaries(spark):
    cases = {
        (30, 1, 5000): "vip_active",
        (31, 1, 5000): "vip_at_risk",
        (60, 1, 1000): "loyal",
        (61, 3, 1000): "regular",
        (90, 3, 999): "regular",
        (91, 3, 999): "occasional",
        (9999, 0, 0): "prospect",
    }
    segment = rules.customer_segment(col("r"), col("f"), col("m"))
    assert applied(spark, segment, "r int, f int, m int", *cases) == list(
        cases.values()
    )


def test_inventory_status_boundaries(layers):
    cases = {
        (-1, 10): "low_stock",
        (0, 10): "stockout",
        (10, 10): "low_stock",
        (11, 10): "healthy",
        (50, 10): "healthy",
        (51, 10): "overstock",
        (None, 10): "healthy",
        (1, None): "overstock",
        (2**63 - 1, 2**62): "healthy",
    }
    snapshots = [
        {
            "store_id": "S1",
            "product_id": f"P{n}",
            "stock_on_hand": stock,
            "reorder_point": reorder_point,
        }
        for n, (stock, reorder_point) in enumerate(cases)
    ]
    actual = values(
        layers(raw_inventory=snapshots).fct_inventory(),
        "product_id",
        "inventory_status",
        "inventory_key",
    )
    assert [(status, key) for _, status, key in actual] == [
        (status, None) for status in cases.values()
    ]


def test_thresholds_are_configurable(layers):
    models = layers(
        Thresholds(medium_line_total=5), raw_transactions=[sale(total="10")]
    )
    assert values(models.stg_transactions(), "transaction_tier") == [("medium",)]


def test_margin_is_rounded_to_nine_decimals_and_then_to_two(spark):
    cases = {
        ("12344.96", "100000"): "12.34",
        ("1234499.9950", "10000000"): "12.35",
        ("1234499.9949", "10000000"): "12.34",
        ("-1.2345", "10"): "-12.35",
        ("-99999999999999", "0.0001"): "-99999999999999000000.00",
    }
    pairs = [tuple(map(Decimal, pair)) for pair in cases]
    margins = applied(
        spark,
        money.margin_pct(col("p"), col("r")),
        "p decimal(38,4), r decimal(18,4)",
        *pairs,
    )
    assert margins == [Decimal(margin) for margin in cases.values()]


def test_ratio_is_rounded_only_once(spark):
    pairs = [
        (Decimal("2.01"), 2),
        (Decimal("4999999.9999"), 10**9),
        (Decimal("-2.01"), 2),
        (Decimal(1), 0),
    ]
    actual = applied(
        spark,
        money.rounded_ratio(col("n"), col("d"), 2),
        "n decimal(38,4), d long",
        *pairs,
    )
    assert actual == [Decimal("1.01"), 0, Decimal("-1.01"), None]


def test_lifetime_averages_are_per_line_and_non_buyers_are_prospects(layers):
    online = {"customer_id": "C1", "channel": "online"}
    lines = [
        sale("T1", "P1", "10", **online),
        sale("T1", "P2", "20", **online),
        sale("T2", "P1", "60", customer_id="C1"),
    ]
    models = layers(
        raw_transactions=lines,
        raw_customers=[{"customer_id": "C1"}, {"customer_id": "C2"}],
    )
    columns = (
        "customer_id",
        "lifetime_orders",
        "avg_order_value",
        "online_pct",
        "days_since_last_purchase",
    )
    assert values(models.dim_customer(), *columns, "customer_segment") == [
        ("C1", 2, 30, Decimal("66.7"), (AS_OF - date(2025, 6, 1)).days, "occasional"),
        ("C2", 0, 0, 0, 9999, "prospect"),
    ]


def test_duplicate_store_doubles_revenue_but_not_transaction_count(layers):
    models = layers(raw_transactions=[sale()], raw_stores=[{"store_id": "S1"}] * 2)
    assert values(models.fct_daily_sales(), "gross_revenue", "transaction_count") == [
        (20, 1)
    ]


def test_daily_sales_include_revenue_with_missing_cost_and_empty_customer_id(layers):
    lines = [
        sale("T1", "P1", "100", customer_id="C1"),
        sale("T2", "P2", "100", customer_id=""),
        sale("T3", "P2", "0"),
    ]
    models = layers(
        raw_transactions=lines, raw_products=[{"product_id": "P1", "unit_cost": "40"}]
    )
    assert values(
        models.fct_daily_sales(), "gross_profit", "margin_pct", "unique_customers"
    ) == [(60, 30, 2)]


def test_fct_sales_keeps_inactive_stores_and_uses_utc_hours(layers):
    store = {
        "store_id": "S1",
        "timezone": "Asia/Tokyo",
        "is_active": False,
        "open_date": date(2025, 12, 31),
    }
    models = layers(
        raw_transactions=[sale(transaction_timestamp=at("1969-12-31 23:30"))],
        raw_stores=[store],
    )
    assert values(models.fct_sales(), "hour_of_day", "day_of_week", "is_weekend") == [
        (23, 1, True)
    ]
    assert values(models.dim_store(), "years_open") == [(1,)]


def test_surrogate_keys_depend_only_on_business_key(layers):
    lines = [sale("ab", "c"), sale("a", "bc")]
    batch_keys = values(
        layers(raw_transactions=lines).fct_sales(), "transaction_id", "sale_key"
    )
    single_row_keys = values(
        layers(raw_transactions=[sale("a", "bc", "77")]).fct_sales(),
        "transaction_id",
        "sale_key",
    )
    assert batch_keys[0] == single_row_keys[0]
    assert batch_keys[0][1] != batch_keys[1][1]


def test_dim_date_weeks_start_on_sunday(spark):
    days = records(gold.dim_date(spark))
    assert [day["date_day"] for day in days] == [
        date(2020, 1, 1) + timedelta(n) for n in range(2922)
    ]
    assert all(
        day["week_of_year"] == int(day["date_day"].strftime("%U")) for day in days
    )
    assert sum(day["is_weekend"] for day in days) == 834
