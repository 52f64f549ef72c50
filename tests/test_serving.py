"""Tests for reading materialized gold tables from the warehouse instead of deriving them from bronze."""

import pytest

from tests.support import assert_same_rows, records
from tillhouse.models import gold
from tillhouse.models.layers import Layers
from tillhouse.sources import schemas


@pytest.fixture
def stored(spark, bronze_without_sales, messy_warehouse):
    return Layers.over(spark, bronze_without_sales, warehouse=messy_warehouse)


@pytest.mark.parametrize("listed", [0, 1000])
def test_deduplicates_lines_fanned_out_by_duplicate_stores(
    spark, messy_bronze, stored, monkeypatch, listed
):
    monkeypatch.setattr(gold, "_MAX_LISTED_STORES", listed)
    expected = records(
        Layers.over(spark, messy_bronze).labelled_lines(), *schemas.SALE.names
    )
    assert stored.fct_sales().count() > len(expected)
    assert_same_rows(records(stored.labelled_lines(), *schemas.SALE.names), expected)


def test_latest_stock_uses_partition_pruning(stored):
    scan = (
        stored.latest_stock()._jdf.queryExecution().sparkPlan().collectLeaves().head()
    )
    assert "subquery" in scan.partitionFilters().toString().lower()
