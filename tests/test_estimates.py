"""Tests that sketch-based reports stay within their error bounds."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, sqrt, when

from tests.support import data_folder, records, sql_rows
from tillhouse import specs
from tillhouse.reports import estimates


@pytest.fixture(params=["messy", "sf0.1"])
def source(request, messy_bronze):
    return messy_bronze if request.param == "messy" else data_folder(request.param)


def get_lines_with_month(source):
    lines = sql_rows(
        source,
        specs.build_query("stg_transactions") + " WHERE transaction_date IS NOT NULL",
    )
    return [
        {**line, "month": line["transaction_date"].replace(day=1)} for line in lines
    ]


def assert_best_sellers(report_rows, exact_counts):
    monthly_totals = Counter()
    for (month, _), count in exact_counts.items():
        monthly_totals[month] += count
    rows_by_key = {(row["month_start"], row["product_id"]): row for row in report_rows}
    assert all(
        key in rows_by_key
        for key, count in exact_counts.items()
        if count >= 0.005 * monthly_totals[key[0]]
    )
    for key, row in rows_by_key.items():
        assert row["month_lines"] == monthly_totals[key[0]]
        assert exact_counts[key] >= 0.004 * row["month_lines"]
        assert (
            abs(row["approx_lines"] - exact_counts[key]) <= 0.001 * row["month_lines"]
        )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    popular_id = floor(sqrt(pmod(F.hash("id"), lit(10_000))))
    product_id = (
        when(col("id") % 2 == 0, popular_id).otherwise(col("id")).cast("string")
    )
    lines_df = spark.range(400_000).select(
        lit(date(2025, 1, 1)).alias("transaction_date"), product_id.alias("product_id")
    )
    assert_best_sellers(
        records(estimates.approx_top_products(lines_df)),
        Counter(map(tuple, lines_df.collect())),
    )
