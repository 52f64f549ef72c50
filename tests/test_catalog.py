"""Tests for reading every layer through the catalog from a fresh Spark session."""

from datetime import datetime, timezone

import pytest

from tests.support import at, write_bronze_tables, load, records, values
from tillhouse.models import jobs as build
from tillhouse.models.gold import GOLD_TABLES
from tillhouse.plans import jobs
from tillhouse.plans.publishing import Namespaces
from tillhouse.quality import lineage
from tillhouse.settings import AS_OF
from tillhouse.sources.catalog import NamespaceConflictError, quote_sql_literal
from tillhouse.sources.jobs import compact_bronze


def test_views_reflect_current_date_and_withdrawals_and_namespace_has_one_owner(
    spark, tmp_path
):
    namespaces = Namespaces("raw", "clean", "star", "tested")
    today = datetime.now(timezone.utc).date()
    line = {"quantity": 1, "total_amount": 1, "_ingested_at": at("2025-01-01")}
    sales = [
        line | {"transaction_id": system, "_source_system": system}
        for system in ("till", "o'clock")
    ]
    customers = [{"customer_id": "C", "signup_date": today}]
    source = write_bronze_tables(
        tmp_path / "in", raw_transactions=sales, raw_customers=customers
    )
    target = str(tmp_path / "out")
    other_target = str(tmp_path / "other")
    jobs.publish_catalog(spark, source, target, namespaces)
    assert records(spark.table("clean.stg_customers"))[0]["days_since_signup"] in (0, 1)

    build.fct_sales(spark, source, target)
    jobs.withdraw_loads(
        spark, source, target, ["o'clock"], at("2025-01-01"), at("2025-01-02")
    )
    for name in ("clean.stg_transactions", "star.fct_sales"):
        assert values(spark.newSession().table(name), "transaction_id") == [("till",)]

    with pytest.raises(NamespaceConflictError):
        jobs.publish_catalog(spark, source, other_target, namespaces)
    build.fct_sales(spark, write_bronze_tables(tmp_path / "empty"), other_target)
    jobs.publish_catalog(spark, source, other_target, namespaces, take_over=True)
    build.fct_sales(spark, source, target)
    assert (
        spark.table("star.fct_sales").isEmpty()
        and spark.table("raw.raw_transactions").count() == 2
    )


def test_quote_sql_literal_round_trips_special_characters(spark):
    text = "it's \\ ${spark.app.name} 100% _ \n"
    assert spark.sql(f"SELECT {quote_sql_literal(text)}").first()[0] == text
