"""Tests for shuffle volume during customer erasure."""

from tests.executed import count_shuffled_rows
from tests.support import values
from tillhouse.plans import erasure
from tillhouse.session import configured, create_local_dataframe


def test_erasure_shuffles_only_sales_of_deleted_customers(spark):
    sales_df = spark.range(2000).selectExpr(
        "id AS transaction_id", "string(nullif(id % 500, 0)) AS customer_id"
    )
    feed_df = create_local_dataframe(
        spark,
        [("7", 1, "delete")],
        "customer_id string, change_id long, change_type string",
    )
    deleted_df = erasure.deleted_customers(feed_df)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        anonymized_df = erasure.erased(sales_df, deleted_df)
        matched_df = erasure.traces(sales_df, deleted_df)
        assert [
            count_shuffled_rows(df, "transaction_id")
            for df in (anonymized_df, matched_df)
        ] == [4, 4]
    assert values(anonymized_df) == [
        (i, None if i % 500 in (0, 7) else str(i % 500)) for i in range(2000)
    ]
    assert values(matched_df, "transaction_id") == [(7,), (507,), (1007,), (1507,)]
