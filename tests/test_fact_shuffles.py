"""Tests for the number of shuffles in the sales fact build and the data they move."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.support import values
from tillhouse.models import gold
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.grouping import is_hot_key
from tillhouse.plans import upkeep
from tillhouse.session import configured
from tillhouse.settings import RUN_TS
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.tables import Table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_hot_product_keys_are_reshuffled_and_results_are_unchanged(
    spark, messy_bronze
):
    base_layers = Layers.over(spark, messy_bronze)
    line = (
        base_layers.raw(SALES_TABLE)
        .filter("quantity > 0 AND total_amount > 0")
        .dropna()
        .orderBy("transaction_id")
        .first()
    )
    columns = (
        lit(line[field.name]).cast(field.dataType).alias(field.name)
        for field in base_layers.raw(SALES_TABLE).schema
    )
    copies_df = spark.range(30_000, numPartitions=2).select("id", *columns)
    hot_key_df = copies_df.withColumn(
        "transaction_id", concat(lit("crowd-"), col("id") % 50)
    ).drop("id")
    skewed_df = base_layers.raw(SALES_TABLE).union(hot_key_df)
    assert set(
        values(
            skewed_df.filter(is_hot_key(skewed_df, "product_id")).dropna(), "product_id"
        )
    ) == {(line.product_id,)}

    layers = replace(
        base_layers,
        raw=lambda name: skewed_df if name == SALES_TABLE else base_layers.raw(name),
    )
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        lines_df = layers.lines_with_products()
        assert plan(lines_df).count("Exchange hashpartitioning(transaction_id") == 1
        assert (
            plan(lines_df).count("Exchange hashpartitioning(coalesce(product_id") == 1
        )
        assert values(lines_df) == values(
            gold.with_products(layers.stg_transactions(), layers.stg_products())
        )


@pytest.mark.parametrize("most_stores", [0, 1000])
def test_small_store_dimension_is_broadcast_joined_after_last_shuffle(
    spark, tmp_path, messy_bronze, monkeypatch, most_stores
):
    original_replace = Table.replace
    plans = []
    warehouse = Warehouse(spark, str(tmp_path))

    def replace_spy(self, rows, **kwargs):
        plans.append(plan(rows))
        original_replace(self, rows, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_spy)
    monkeypatch.setattr(upkeep, "_MAX_BROADCAST_STORES", most_stores)
    upkeep.catch_up(Bronze(spark, messy_bronze), warehouse, RUN_TS, ["fct_sales"])
    assert (
        "Exchange rangepartitioning" in plans[0].partition("BroadcastHashJoin")[2]
    ) == bool(most_stores)
    assert values(warehouse.read("fct_sales")) == values(
        Layers.over(spark, messy_bronze).fct_sales()
    )
