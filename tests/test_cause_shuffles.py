"""Tests for shuffle volume when attributing changes between two builds."""

from tests.executed import count_shuffled_rows
from tests.support import values
from tillhouse.plans.causes import attribute_changes


def test_few_unchanged_lines_are_shuffled(spark):
    line_exprs = (
        "string(id) AS transaction_id",
        "string(null) AS product_id",
        "DATE'2025-12-01' AS transaction_date",
    )
    before_df = spark.range(2000).selectExpr(
        *line_exprs, "1L AS quantity", "10.0 AS total_amount", "4.0 AS unit_cost"
    )
    corrected_df = before_df.filter("transaction_id = '1'").withColumn(
        "quantity", before_df.quantity + 1
    )
    duplicate_df = before_df.filter("transaction_id = '2'")
    after_df = (
        before_df.filter("transaction_id NOT IN ('0', '1')")
        .union(corrected_df)
        .union(duplicate_df)
    )
    causes_df = attribute_changes(before_df, after_df)
    assert 0 < count_shuffled_rows(causes_df, "transaction_id") < 100
    assert values(
        causes_df, "cause", "lines", "rows_change", "revenue_change", "profit_change"
    ) == [
        ("corrected", 1, 0, 0, -4),
        ("removed", 1, -1, -10, -6),
        ("store_reloaded", 1, 1, 10, 6),
    ]
