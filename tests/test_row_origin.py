"""Tests for deriving a row's load from its source file path."""

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, values
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.loads import LOAD, PART


def count_url_decodes(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("UrlCodec.decode")


@pytest.mark.parametrize("folder", ["plain", "bronzé+", "my 100% bronze"])
def test_file_path_is_decoded_once_and_identifies_load(spark, tmp_path, folder):
    table = Bronze(spark, str(tmp_path / folder)).table(SALES_TABLE).create()
    names = ["a+é", "b 2", "c"]
    for name in names:
        table.append(
            create_df(spark, SALES_TABLE, [{"transaction_id": name}]).coalesce(1), name
        )
    df = table.read_parts(table.contents().parts)
    assert values(df, "transaction_id", LOAD, PART) == [
        (name, *[f"load_id={name}"] * 2) for name in names
    ]
    paths_df = table.read().select(table.location.relative(col("_metadata.file_path")))
    assert count_url_decodes(df.select(LOAD)) == count_url_decodes(paths_df) > 0
