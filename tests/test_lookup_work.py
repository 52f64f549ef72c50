"""Tests for the per-key and per-row cost of looking up earlier order versions during a merge."""

import pytest

from tests.executed import count_shuffled_rows
from tests.support import at, write_bronze_tables, load, values
from tillhouse.operators import pruning
from tillhouse.plans.jobs import merge_fct_sales
from tillhouse.session import create_local_dataframe
from tillhouse.sources import tables
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.loads import LOAD


def test_large_key_set_is_aggregated_before_evaluating_prefixes(spark, monkeypatch):
    history_df = spark.range(200_000).selectExpr(
        "id", "concat('T', lpad(id, 9, '0')) AS key"
    )
    keys_df = history_df.filter("id IN (7, 12345) OR id >= 170000").select("key")
    ranges_df = create_local_dataframe(
        spark, [("only", "A", "Z")], "file string, low string, high string"
    )
    expected_count = history_df.filter(
        pruning.covering_range_predicate(keys_df, "key")
    ).count()
    original_collect = type(keys_df).collect
    collected_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(keys_df),
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        with pruning.searching(keys_df, "key", ranges_df) as (files, predicate):
            assert (
                files == ["only"]
                and history_df.filter(predicate).count() == expected_count == 30_002
            )
    (prefixes_df,) = (df for df in collected_dfs if "_length" in df.columns)
    assert count_shuffled_rows(prefixes_df, "_length") < 500


@pytest.mark.parametrize("orders", [["loose"], ["named"], ["loose", "named"]])
def test_load_id_is_extracted_by_regex_only_for_mixed_load_types(
    spark, tmp_path, orders
):
    write_bronze_tables(tmp_path, raw_transactions=[{"transaction_id": "loose"}])
    table = Bronze(
        spark,
        load(spark, tmp_path, "a b", raw_transactions=[{"transaction_id": "named"}]),
    ).table(SALES_TABLE)
    load_by_order = {"loose": "part-0000.parquet", "named": "load_id=a b"}
    df = table.read_loads(table.contents(), [load_by_order[order] for order in orders])
    assert values(df, "transaction_id", LOAD) == [
        (order, load_by_order[order]) for order in orders
    ]
    assert (
        "regexp_extract" in df._jdf.queryExecution().optimizedPlan().toString()
    ) == (len(orders) > 1)
