"""Tests for range partitioning with boundaries sampled from the key columns only."""

from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from tests.support import values
from tillhouse.operators.ranges import range_partition
from tillhouse.sources import tables
from tillhouse.sources.tables import TableLayout


def sizes(df):
    return [
        size
        for _, size in values(
            df.select(spark_partition_id().alias("at")).groupBy("at").count()
        )
    ]


@pytest.mark.parametrize(
    "ranges, known", [(1, "true"), (7, "true"), (8, "id < 40"), (4, "false")]
)
def test_range_partitions_are_ordered_and_preserve_rows_for_any_key_sample(
    spark, ranges, known
):
    day = "date_add(date'2025-01-01', int(nullif(id % 3, 0)))"
    store = "concat('é\"', nullif(id % 500, 0))"
    df = spark.range(3000).selectExpr("id", f"{day} AS day", f"{store} AS store")
    keys_df = df.filter(known).select("day", "store")
    partitioned_df = range_partition(df, keys_df, keys_df.count(), ranges)
    assert values(partitioned_df) == values(df)
    assignments = set(
        values(partitioned_df.select("day", "store", spark_partition_id()))
    )
    sorted_by_key = sorted(
        (day or date.min, store or "", partition_id)
        for day, store, partition_id in assignments
    )
    assert all(
        low[:2] < high[:2] and low[2] <= high[2]
        for low, high in pairwise(sorted_by_key)
    )


@pytest.mark.parametrize(
    "layout",
    [
        TableLayout("day", ("store", "id")),
        TableLayout(cluster_by=("day", "store"), keyed=True),
    ],
)
def test_skewed_key_is_balanced_across_partitions(spark, layout):
    df = spark.range(400_000).selectExpr(
        "date'2025-01-01' AS day", "CAST(NULL AS string) AS store", "id"
    )
    row_counts = sizes(layout.deal(df, df.drop("id") if layout.keyed else df))
    assert (
        sum(row_counts) == 400_000
        and len(row_counts) > 1
        and max(row_counts) < 1.5 * min(row_counts)
    )


def test_partitioning_evaluates_input_rows_once(spark, monkeypatch):
    monkeypatch.setattr(tables, "_MANY_ROWS", 1)
    calls = spark.sparkContext.accumulator(0)
    keys = spark.range(100, numPartitions=1)
    spy_udf = udf(lambda key: calls.add(1) or key, "long")
    assert (
        len(
            TableLayout(cluster_by=("id",))
            .deal(keys.withColumn("costly", spy_udf("id")), keys)
            .collect()
        )
        == 100
    )
    assert calls.value == 100
