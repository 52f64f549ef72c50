"""Tests for the columns shuffled to compute the daily summary's distinct counts."""

from tests.executed import get_shuffle_stats
from tests.support import values
from tillhouse.models.gold import DAILY_GRAIN
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import upkeep
from tillhouse.settings import RUN_TS
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.tables import TableLayout


def test_distinct_count_shuffles_exclude_sum_columns(
    spark, tmp_path, messy_bronze, monkeypatch
):
    write = TableLayout.write
    written_dfs = []
    warehouse = Warehouse(spark, str(tmp_path))
    monkeypatch.setattr(
        TableLayout,
        "write",
        lambda self, df, path: written_dfs.append(df) or write(self, df, path),
    )
    upkeep.catch_up(Bronze(spark, messy_bronze), warehouse, RUN_TS, ["fct_daily_sales"])
    shuffled_cols = [
        sorted(columns.keys() - set(DAILY_GRAIN))
        for columns, _ in get_shuffle_stats(written_dfs[-1])
    ]
    id_shuffles = [
        columns
        for columns in shuffled_cols
        if {"customer_id", "transaction_id"}.intersection(columns)
    ]
    assert sorted(id_shuffles) == [["customer_id"], ["transaction_id"]]
    assert values(warehouse.read("fct_daily_sales")) == values(
        Layers.over(spark, messy_bronze).fct_daily_sales()
    )
