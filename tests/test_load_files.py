"""Tests for the compression of bronze load files."""

import pyarrow.parquet as pq

from tests.support import load, get_parquet_mtimes, values
from tillhouse.sources.bronze import SALES_TABLE, Bronze


def test_loads_are_stored_with_zstd(spark, tmp_path):
    bronze = Bronze(
        spark,
        load(spark, tmp_path, "first", raw_transactions=[{"transaction_id": "T1"}]),
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in get_parquet_mtimes(tmp_path)
    } == {"ZSTD"}
    assert values(bronze.scan(SALES_TABLE), "transaction_id") == [("T1",)]
