"""Tests for column pruning and deduplication in the silver models."""

import pytest

from tests.executed import scanned_columns
from tests.support import values
from tillhouse.models import silver
from tillhouse.models.layers import Layers
from tillhouse.operators.versions import latest_per_key
from tillhouse.session import create_local_dataframe
from tillhouse.sources import schemas


@pytest.mark.parametrize("subject", ["customers", "products", "inventory"])
def test_model_count_scans_only_business_keys(spark, messy_bronze, subject):
    model_df = getattr(Layers.over(spark, messy_bronze), f"stg_{subject}")()
    assert scanned_columns(model_df.groupBy().count()) == set(
        schemas.BUSINESS_KEYS[f"raw_{subject}"]
    )


def test_get_latest_records_matches_latest_per_key(spark):
    times = (None, "2025-12-01", "2025-12-02")
    names = (None, "", "é")
    weights = (None, -1.0, float("nan"))
    versions = [
        (name, weight, time) for time in times for name in names for weight in weights
    ]
    pairs = (
        (f"{left}{right}", *version)
        for left in versions
        for right in versions
        for version in (left, right)
    )
    raw_df = create_local_dataframe(
        spark, pairs, "id string, name string, weight double, _ingested_at timestamp"
    )
    latest_df = silver.get_latest_records(raw_df, "id")
    ranked_df = latest_per_key(raw_df, ["id"])
    assert latest_df.dtypes == ranked_df.dtypes and repr(values(latest_df)) == repr(
        values(ranked_df)
    )
