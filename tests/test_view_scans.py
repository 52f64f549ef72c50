"""Tests for column pruning when counting rows in the catalog's silver views."""

import pytest

from tests.executed import scanned_columns
from tests.support import values
from tillhouse.models.layers import Layers
from tillhouse.models.views import silver_statements
from tillhouse.settings import AS_OF, THRESHOLDS
from tillhouse.sources import schemas
from tillhouse.sources.bronze import Bronze


@pytest.mark.parametrize("subject", ["customers", "products", "inventory"])
def test_view_count_scans_only_business_keys(spark, messy_bronze, subject):
    raw_table = f"raw_{subject}"
    view_name = f"stg_{subject}"
    Bronze(spark, messy_bronze).scan(raw_table).createOrReplaceGlobalTempView(raw_table)
    view_df = spark.sql(silver_statements("global_temp", AS_OF, THRESHOLDS)[view_name])
    spark.catalog.dropGlobalTempView(raw_table)
    assert scanned_columns(view_df.groupBy().count()) == set(
        schemas.BUSINESS_KEYS[raw_table]
    )
    assert values(view_df) == values(
        getattr(Layers.over(spark, messy_bronze), view_name)()
    )
