"""Tests for the number of shuffles in the inventory fact build."""

from tests.support import values
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import upkeep
from tillhouse.settings import RUN_TS
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.tables import TableLayout


def test_inventory_deduplication_and_file_layout_share_one_shuffle(
    spark, tmp_path, messy_bronze, monkeypatch
):
    write = TableLayout.write
    plans = []
    warehouse = Warehouse(spark, str(tmp_path))

    def spy_write(self, df, path):
        plans.append(
            (df if self.dealt else self.deal(df))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        write(self, df, path)

    monkeypatch.setattr(TableLayout, "write", spy_write)
    upkeep.catch_up(Bronze(spark, messy_bronze), warehouse, RUN_TS, ["fct_inventory"])
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert values(warehouse.read("fct_inventory")) == values(
        Layers.over(spark, messy_bronze).fct_inventory()
    )
