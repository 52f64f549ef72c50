"""Tests for column pruning before shuffles in fact table builds."""

import pytest

from tests.executed import get_shuffle_stats
from tests.support import values
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import upkeep
from tillhouse.settings import RUN_TS
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.tables import TableLayout


@pytest.mark.parametrize("name", ["fct_sales", "fct_inventory"])
def test_neither_source_system_nor_tier_is_shuffled(
    spark, tmp_path, messy_bronze, monkeypatch, name
):
    original_write = TableLayout.write
    written_dfs = []
    warehouse = Warehouse(spark, str(tmp_path))
    monkeypatch.setattr(
        TableLayout,
        "write",
        lambda self, df, path: written_dfs.append(df) or original_write(self, df, path),
    )
    upkeep.catch_up(Bronze(spark, messy_bronze), warehouse, RUN_TS, [name])
    (fact_df,) = written_dfs
    shuffled_columns = [
        str(columns)
        for columns, _ in get_shuffle_stats(fact_df)
        if "store_id" in columns
    ]
    assert shuffled_columns and not any(
        "_source_system" in columns or "transaction_tier" in columns
        for columns in shuffled_columns
    )
    assert values(warehouse.read(name)) == values(
        getattr(Layers.over(spark, messy_bronze), name)()
    )
