"""Tests for the number of sales shuffles during warehouse verification."""

from tests.support import values
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import upkeep, verification
from tillhouse.session import configured
from tillhouse.settings import RUN_TS
from tillhouse.sources.bronze import Bronze


def test_product_join_is_shared_by_both_fact_tables(
    spark, tmp_path, messy_bronze, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    materialize = verification.materialize
    plans = []

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    upkeep.catch_up(
        Bronze(spark, messy_bronze),
        warehouse,
        RUN_TS,
        ["fct_daily_sales", "buyer_days"],
    )
    monkeypatch.setattr(verification, "materialize", spy_materialize)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        report_df = verification.verify(
            warehouse, ["buyer_days", "fct_daily_sales", "fct_sales"], RUN_TS
        )
    assert set(values(report_df, "status")) == {(verification.INTACT,)}
    assert "hashpartitioning(coalesce(product_id" not in plans[0]
