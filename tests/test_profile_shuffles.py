"""Tests for the data shuffled when profiling masked columns."""

from tests.executed import get_shuffle_stats
from tests.support import values
from tillhouse.quality import lineage


def test_profiling_shuffles_native_types_without_column_names(spark):
    df = spark.range(100).selectExpr(
        "id",
        "nullif(id % 3, 0) AS third",
        "timestamp_micros(id % 2) AS moment",
        "id / 4.0 AS amount",
        "id > 5 AS flag",
    )
    shuffled_types = {
        dtype
        for cols, _ in get_shuffle_stats(lineage._profile_columns(df))
        for dtype in cols.values()
    }
    assert "timestamp" in shuffled_types and "string" not in shuffled_types
    assert values(
        lineage._profile_columns(
            df.selectExpr("*", "string(id) AS text", "string(null) AS hidden")
        )
    ) == [
        ("amount", 100, 100, None),
        ("flag", 100, 2, None),
        ("id", 100, 100, None),
        ("moment", 100, 2, None),
        ("text", 100, 100, "99"),
        ("third", 66, 2, None),
    ]
