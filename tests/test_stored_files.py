"""Tests for Parquet compression of stored tables."""

import pyarrow.parquet as pq
import pytest

from tests.support import get_parquet_mtimes, values
from tillhouse.sources.tables import TableLayout, Table


@pytest.mark.parametrize(
    "layout", [TableLayout(), TableLayout(day="day", cluster_by=("id",))]
)
def test_tables_are_stored_with_zstd(spark, tmp_path, layout):
    df = spark.range(10).selectExpr("id", "DATE'2025-12-01' AS day")
    table = Table(spark, str(tmp_path), layout)
    table.replace(df)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in get_parquet_mtimes(tmp_path)
    } == {"ZSTD"}
    assert values(table.read()) == values(df)
