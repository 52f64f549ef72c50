"""Hand-computed test cases for audits, PII scans, masking, lineage and tracing. All personal data is synthetic."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.types import StringType

from tests.support import (
    assert_matches_spec,
    at,
    data_folder,
    write_bronze_tables,
    create_df,
    records,
    get_parquet_mtimes,
    values,
)
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.quality import jobs
from tillhouse.quality.lineage import LINEAGE
from tillhouse.sources import schemas
from tillhouse.sources.jobs import index_orders

DAY = date(2025, 12, 20)


def make_column_tags(*entries):
    return [
        dict(zip(("table_name", "column_name", "masking_rule"), entry))
        for entry in entries
    ]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_not_null_check_counts_blanks_but_fails_only_on_nulls(spark, tmp_path):
    stores = [
        {"store_id": store_id, "square_footage": 0}
        for store_id in ("", "　\t", "​", "S1", "S1")
    ]
    results_df = jobs.check_not_null(
        spark,
        write_bronze_tables(
            tmp_path, raw_stores=[*stores, {"store_id": " S2", "city": ""}]
        ),
    )
    stats_by_column = {
        (table, column): stats for table, column, *stats in values(results_df)
    }
    assert stats_by_column["raw_stores", "store_id"] == [6, 0, 2, "pass"]
    assert stats_by_column["raw_stores", "square_footage"] == [6, 1, 0, "fail"]
    assert stats_by_column["raw_stores", "city"] == [6, 5, 1, "fail"]
    assert stats_by_column["raw_products", "_ingested_at"] == [0, 0, 0, "pass"]


def test_unique_key_check_reports_tie_only_if_latest_rows_differ(spark, tmp_path):
    old, new = at("2025-01-01"), at("2025-01-02")
    versions = [("repeat", "a", new)] * 2 + [
        ("tied", "a", new),
        ("tied", None, new),
        ("tied", "a", old),
    ]
    versions += [
        ("settled", "a", old),
        ("settled", "b", old),
        ("settled", "c", new),
        ("settled", "d", None),
    ]
    versions += [
        ("undated", "a", None),
        ("undated", "b", None),
        ("Tied", "a", new),
        (None, "a", new),
        (None, "b", new),
    ]
    products = [
        dict(zip(("product_id", "brand", "_ingested_at"), version))
        for version in versions
    ]
    source = write_bronze_tables(
        tmp_path, raw_products=products, raw_transactions=[{"transaction_id": "T1"}] * 2
    )
    stats_by_table = {
        table: stats for table, *stats in values(jobs.check_unique_keys(spark, source))
    }
    assert stats_by_table["raw_products"] == [2, 5, 4, 7, 4, 2, "fail"]
    assert stats_by_table["raw_transactions"] == [2, 0, 0, 0, 0, 0, "pass"]


def test_accepted_values_check_separates_null_from_empty_and_counts_duplicate_store_twice(
    spark, tmp_path
):
    sales = [("good", " ONLINE", DAY, 1), ("good", " ", None, 2)]
    sales += [("kiosk", None, DAY, 4), ("unknown", None, DAY + timedelta(1), 8)]
    columns = ("store_id", "channel", "transaction_date", "total_amount")
    lines = [
        dict(zip(columns, line), transaction_id=str(line), quantity=1) for line in sales
    ]
    store_types = [("good", "Outlet "), ("kiosk", "Kiosk"), ("kiosk", "kiosk")]
    stores = [
        {"store_id": store_id, "store_type": store_type, "region": "emea"}
        for store_id, store_type in store_types
    ]
    assert values(
        jobs.check_accepted_values(
            spark,
            write_bronze_tables(tmp_path, raw_transactions=lines, raw_stores=stores),
        )
    ) == [
        ("channel", None, 3, 16, DAY, DAY + timedelta(1)),
        ("channel", "", 1, 2, None, None),
        ("store_region", None, 1, 8, DAY + timedelta(1), DAY + timedelta(1)),
        ("store_type", None, 1, 8, DAY + timedelta(1), DAY + timedelta(1)),
        ("store_type", "kiosk", 2, 8, DAY, DAY),
    ]


def test_pii_scan_matches_substrings_and_counts_each_value_once(spark, tmp_path):
    matching = [
        "x" * 5000 + "A@B.EXAMPLE c@d.example",
        "(555) 010-0001, 4 Made Up ST.",
        "9 a b c way\n",
    ]
    near_misses = [
        "a@b.c",
        "@b.example",
        "555 010 000",
        "555 - 010 0001",
        "4 Elm Stone",
        "4 a b c d road",
        "4 road",
    ]
    source = write_bronze_tables(
        tmp_path,
        raw_customers=[{"city": city} for city in (*matching, *near_misses, "", None)],
    )
    scan_df = jobs.scan_pii(spark, source)
    assert values(scan_df.filter("scanned_values > 0")) == [
        ("city", "address", 11, 2),
        ("city", "email", 11, 1),
        ("city", "phone", 11, 1),
    ]
    assert scan_df.count() == 39


def test_masking_applies_strictest_rule_and_nullifies_on_type_mismatch(spark, tmp_path):
    rules = [
        ("email", "hash"),
        ("email", "year_only"),
        ("phone", "hash"),
        ("phone", "nullify"),
        ("gender", "hash"),
    ]
    rules += [
        ("date_of_birth", "year_only"),
        ("signup_date", "hash"),
        ("city", "year_only"),
        ("last_name", "hash"),
    ]
    rules += [
        ("first_name", "Hash"),
        ("first_name", None),
        ("fax", "nullify"),
        ("FIRST_NAME", "nullify"),
    ]
    tags = make_column_tags(
        *(("raw_customers", *rule) for rule in rules),
        ("raw_stores", "postal_code", "nullify"),
    )
    text_fields = {
        "email": " Zoë@example.test",
        "phone": "1",
        "gender": "",
        "city": "X",
        "first_name": "Z",
    }
    customer = text_fields | {
        "postal_code": "1",
        "date_of_birth": date(1980, 12, 31),
        "signup_date": DAY,
    }
    source = write_bronze_tables(
        tmp_path, raw_customers=[customer] * 2, column_tags=tags
    )
    masked_rows = records(jobs.mask_tagged_columns(spark, source))
    expected_text = {
        "email": digest(text_fields["email"]),
        "gender": digest(""),
        "first_name": "Z",
        "postal_code": "1",
    }
    expected = (
        dict.fromkeys(schemas.BRONZE["raw_customers"].names)
        | expected_text
        | {"date_of_birth": date(1980, 1, 1)}
    )
    assert masked_rows == [expected] * 2


def test_changing_raw_column_affects_exactly_its_downstream_gold_columns(spark):
    """Change each raw column in a separate scenario, isolated from the others by its own IDs."""
    id_columns = ("transaction_id", "customer_id", "product_id", "store_id")
    samples_by_type = {
        schemas.TEXT: ("online", "other"),
        schemas.COUNT: (3, 0),
        schemas.FLAG: (True, False),
        schemas.DATE: (DAY, date(2023, 1, 2)),
        schemas.INSTANT: (at("2025-12-20 01:00"), at("2025-12-20 02:00")),
    }
    overrides = {"total_amount": (6000, 7), "quantity": (1, 2), "weight_kg": (1.0, 2.0)}
    overrides |= {"stock_on_hand": (5, 0), "reorder_point": (3, 9)}
    columns = [
        (table, field)
        for table, schema in schemas.BRONZE.items()
        for field in schema
        if field.name not in id_columns
    ]
    scenarios = ["unchanged", *(f"{table}.{field.name}" for table, field in columns)]

    def make_row(table, scenario):
        def get_value(field):
            baseline, modified = overrides.get(field.name) or samples_by_type.get(
                field.dataType, (Decimal(600), Decimal(5))
            )
            return (
                scenario
                if field.name in id_columns
                else modified if scenario == f"{table}.{field.name}" else baseline
            )

        return {field.name: get_value(field) for field in schemas.BRONZE[table]}

    layers = Layers(
        lambda table: create_df(
            spark, table, [make_row(table, scenario) for scenario in scenarios]
        )
    )
    for table, lineage in LINEAGE.items():
        model_df = getattr(layers, table)()
        assert set(model_df.columns) == lineage.keys()
        by_scenario = {
            next(row[key] for key in id_columns if key in row): row
            for row in records(model_df)
        }
        non_key_columns = [
            name
            for name in lineage
            if name not in id_columns and not name.endswith("_key")
        ]
        for scenario in scenarios[1:]:
            changed = {
                name
                for name in non_key_columns
                if by_scenario[scenario][name] != by_scenario["unchanged"][name]
            }
            assert changed == {
                name for name in non_key_columns if scenario in lineage[name].sources
            }, (table, scenario)


def test_tags_propagate_to_copied_columns_and_nullify_derived_columns_without_rebuild(
    spark, tmp_path, messy_warehouse
):
    def propagate(*entries):
        report_df = jobs.propagate_column_tags(
            spark,
            write_bronze_tables(tmp_path, column_tags=make_column_tags(*entries)),
            messy_warehouse,
        )
        return {
            f"{table}.{column}": stats for table, column, *stats in values(report_df)
        }

    gold = Warehouse(spark, messy_warehouse)
    mtimes_before = get_parquet_mtimes(messy_warehouse)
    assert {rule for _, rule, *_ in propagate().values()} == {"none"}
    report = propagate(
        ("raw_customers", "customer_id", "hash"),
        ("raw_customers", "signup_date", "year_only"),
        ("raw_stores", "region", "hash"),
        ("raw_products", "list_price", "year_only"),
    )
    assert {name: rule for name, (_, rule, *_) in report.items() if rule != "none"} == {
        **dict.fromkeys(("dim_customer.customer_id", "dim_store.region"), "hash"),
        **dict.fromkeys(
            ("fct_sales.store_region", "fct_daily_sales.store_region"), "hash"
        ),
        **dict.fromkeys(
            ("dim_customer.signup_date", "dim_product.list_price"), "year_only"
        ),
        **dict.fromkeys(
            ("dim_customer.customer_key", "dim_customer.days_since_signup"), "nullify"
        ),
        **dict.fromkeys(
            (
                "dim_product.margin_pct",
                "dim_product.price_tier",
                "fct_sales.price_tier",
            ),
            "nullify",
        ),
    }
    hashes = [
        digest(region)
        for (region,) in values(
            gold.read("dim_store").dropna(subset="region"), "region"
        )
    ]
    assert report["dim_store.region"] == [
        ["raw_stores.region"],
        "hash",
        len(hashes),
        len(set(hashes)),
        max(hashes),
    ]
    assert report["dim_product.list_price"][2:] == [0, 0, None]

    masked_df = spark.table("masked_fct_sales")
    for field, column_values in zip(masked_df.schema, zip(*values(masked_df))):
        non_null_values = [value for value in column_values if value is not None]
        max_value = (
            max(non_null_values, default=None)
            if isinstance(field.dataType, StringType)
            else None
        )
        assert report[f"fct_sales.{field.name}"][2:] == [
            len(non_null_values),
            len(set(non_null_values)),
            max_value,
        ]
    assert masked_df.dtypes == gold.read("fct_sales").dtypes and gold.read(
        "column_lineage"
    ).count() == len(report)
    assert mtimes_before.items() <= get_parquet_mtimes(messy_warehouse).items()


def test_order_trace_lists_each_version_with_changed_columns(spark, tmp_path):
    original = {
        "transaction_id": "T1",
        "quantity": 1,
        "total_amount": 5,
        "channel": "online",
    }
    resent = original | {"_ingested_at": at("2025-01-01")}
    case_changed = original | {"_ingested_at": at("2025-01-02"), "channel": "Online"}
    voided = case_changed | {"store_id": "S1", "quantity": None}
    source = write_bronze_tables(
        tmp_path / "in",
        raw_transactions=[
            voided,
            original,
            original,
            resent,
            original | {"transaction_id": "t1"},
        ],
    )
    index_orders(spark, source)
    write_bronze_tables(
        tmp_path / "in",
        raw_transactions=[case_changed, original | {"product_id": "P1"}],
    )
    requested_orders = [
        {"transaction_id": order_id} for order_id in ("T1", "T1", "unknown", None)
    ]
    orders_path = f"{write_bronze_tables(tmp_path / 'wanted', raw_transactions=requested_orders)}/raw_transactions.parquet"
    trace_df = jobs.trace_orders(spark, source, orders_path)
    assert values(
        trace_df, "product_id", "version", "copies", "fate", "changed_columns"
    ) == [
        (None, 1, 2, "superseded", []),
        (None, 2, 1, "superseded", []),
        (None, 3, 1, "superseded", ["channel"]),
        (None, 4, 1, "dropped", ["store_id", "quantity"]),
        ("P1", 1, 1, "current", []),
    ]


def test_back_office_order_trace_matches_spec(spark):
    trace_df = jobs.trace_orders(spark, data_folder("sf0.01"))
    assert not trace_df.isEmpty()
    assert_matches_spec(trace_df, "trace_orders", data_folder("sf0.01"))
