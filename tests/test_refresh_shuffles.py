"""Tests for the data shuffled when a refresh rewrites date partitions and counts changed rows."""

from datetime import date

import pytest

from tests.support import at, write_bronze_tables, values
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators import sieve
from tillhouse.operators.differences import WEIGHT, net_fingerprints, union_with_weights
from tillhouse.plans import rebuild, upkeep
from tillhouse.session import configured, create_local_dataframe
from tillhouse.settings import RUN_TS
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.tables import Table


def get_exchange_nodes(df):
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line for line in lines if " Exchange " in line]


def sale(txn_id, store="S1", product="P1", day=1, quantity=1, loaded="2025-12-20"):
    dim_keys = {
        "transaction_date": day and date(2025, 12, day),
        "store_id": store,
        "product_id": product,
    }
    return dim_keys | {
        "transaction_id": txn_id,
        "quantity": quantity,
        "total_amount": 10,
        "_ingested_at": at(loaded),
    }


@pytest.mark.parametrize("word_width", [0, 20])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_width
):
    monkeypatch.setattr(sieve, "_WORD_WIDTH", word_width)
    df = spark.range(2000).selectExpr("CAST(nullif(id, 0) AS string) AS key")
    keys_df = df.filter("key IS NULL OR key LIKE '%7'")
    bloom_df = sieve.build_bloom_filter(keys_df)
    matched, unmatched = map(values, sieve.split_by_bloom_filter(df, bloom_df, ["key"]))
    assert (
        bloom_df.count() <= 2**word_width
        and len(matched) + len(unmatched) == len({*matched, *unmatched}) == 2000
    )
    assert set(values(keys_df)) <= set(matched) and len(matched) == (
        201 if word_width else 2000
    )


def test_fingerprints_distinguish_nulls_and_column_boundaries_and_count_duplicates(
    spark,
):
    before = create_local_dataframe(
        spark,
        [("a", None), ("ab", "c"), (None, None), ("x", "y")],
        "one string, other string",
    )
    after = create_local_dataframe(
        spark,
        [(None, "a"), ("a", "bc"), (None, None), *[("x", "y")] * 3],
        "one string, other string",
    )
    assert values(net_fingerprints(union_with_weights(before, after)), WEIGHT) == [
        (-1,),
        (-1,),
        (1,),
        (1,),
        (2,),
    ]


def test_retained_rows_are_shuffled_once_and_compared_by_fingerprint(
    spark, tmp_path, monkeypatch
):
    stores = [{"store_id": "S1"}] * 2
    products = [{"product_id": name, "unit_cost": 1} for name in ("P1", "P2")]
    initial = [
        sale("stays"),
        sale("repriced", product="P2"),
        sale("moves"),
        sale("voided", None, None, None),
    ]
    source = write_bronze_tables(
        tmp_path / "in",
        raw_transactions=initial,
        raw_stores=stores,
        raw_products=products,
    )
    bronze = Bronze(spark, source)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    upkeep.catch_up(bronze, warehouse, RUN_TS, ["fct_sales"])
    previous_build = warehouse.gold()
    original_replace = Table.replace_partitions
    write_exchanges = []

    def spy_replace_partitions(table, df, *args, **kwargs):
        write_exchanges.append(get_exchange_nodes(df))
        original_replace(table, df, *args, **kwargs)

    sale_updates = [
        sale("moves", "S2", loaded="2025-12-21"),
        sale("voided", None, None, None, 0, "2025-12-21"),
    ]
    cost_updates = [
        {"product_id": "P2", "unit_cost": 2, "_ingested_at": at("2025-12-21")}
    ]
    write_bronze_tables(
        tmp_path / "in", raw_transactions=sale_updates, raw_products=cost_updates
    )
    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        upkeep.catch_up(bronze, warehouse, RUN_TS)
    assert values(warehouse.read("fct_sales")) == values(
        Layers.over(spark, source).fct_sales()
    )
    assert [
        "rangepartitioning" in line
        for line in write_exchanges[0]
        if "transaction_id" in line
    ] == [True]

    diff_df = rebuild.diff_builds(previous_build, warehouse.gold())
    assert not [
        line for line in get_exchange_nodes(diff_df) if "transaction_id" in line
    ]
    assert values(diff_df, "rows_added", "rows_removed") == [(3, 5)]
