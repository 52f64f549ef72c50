"""Tests for shuffle volume when looking up sparse keys in a keyed table."""

import pytest

from tests.executed import count_shuffled_rows
from tests.support import values
from tillhouse.operators import pruning
from tillhouse.session import configured
from tillhouse.sources import tables
from tillhouse.sources.tables import TableLayout, Table


@pytest.mark.parametrize("kind", ["long", "int"])
def test_key_lookup_shuffles_only_matching_rows(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(tables, "_SEARCHED_BYTES", 1)
    monkeypatch.setattr(tables, "materialize", lambda df: df)
    monkeypatch.setattr(pruning, "_MAX_LISTED_VALUES", 3)
    table = Table(spark, str(tmp_path), TableLayout(cluster_by=("key",), keyed=True))
    table.replace(spark.range(10_000).selectExpr("nullif(id, 0) AS key", "id AS value"))
    keys_df = spark.range(0, 10_000, 20).selectExpr(
        f"CAST(nullif(id, 0) AS {kind}) AS key"
    )
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        matched_df = table.read_keys(keys_df)
        assert count_shuffled_rows(matched_df, "value") == 500
    assert values(matched_df, "value") == [(value,) for value in range(0, 10_000, 20)]
