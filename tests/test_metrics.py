"""Tests for dashboard metric queries: fact table selection and request validation."""

from datetime import date

import pytest

from tests.support import values
from tillhouse.models import gold
from tillhouse.reports import metrics
from tillhouse.session import create_local_dataframe


@pytest.mark.parametrize(
    "measures, by, facts",
    [
        (["units"], ["year", "store_region"], {"fct_daily_sales": ["units"]}),
        (["units"], ["brand"], {"fct_sales": ["units"]}),
        (["units", "orders"], ["channel"], {"fct_sales": ["units", "orders"]}),
        (
            ["units", "closing_stock"],
            ["store_id"],
            {"fct_daily_sales": ["units"], "fct_inventory": ["closing_stock"]},
        ),
    ],
)
def test_selects_smallest_fact_table_that_gives_exact_results(measures, by, facts):
    assert metrics.select_fact_tables(measures, by) == facts


@pytest.mark.parametrize(
    "measures, by",
    [
        (["closing_stock"], ["customer_segment"]),
        (["units"], ["colour"]),
        (["likes"], []),
        ([], ["year"]),
    ],
)
def test_rejects_requests_no_fact_table_supports(measures, by):
    with pytest.raises(metrics.InvalidMetricRequestError):
        metrics.select_fact_tables(measures, by)


def test_closing_stock_uses_latest_snapshot_date_per_group(spark):
    saturday, sunday, monday = (date(2025, 1, day) for day in (4, 5, 6))
    snapshots = [
        (saturday, "A", 7),
        (sunday, "A", 100),
        (monday, "A", 5),
        (monday, "A", -8),
        (monday, "A", None),
    ]
    snapshots += [
        (sunday, "B", 9),
        (sunday, "C", 9),
        (monday, "C", None),
        (None, "A", 1),
    ]
    sales = [(monday, "B", 2), (date(2000, 1, 1), "A", 3)]
    tables = {
        "dim_date": gold.dim_date(spark),
        "fct_inventory": create_local_dataframe(
            spark, snapshots, "snapshot_date date, store_id string, stock_on_hand long"
        ),
        "fct_daily_sales": create_local_dataframe(
            spark, sales, "transaction_date date, store_id string, units_sold long"
        ),
    }
    assert values(
        metrics.query_metrics(
            tables.get, ["units", "closing_stock"], ["week_of_year", "store_id"]
        )
    ) == [
        (None, "A", 3, None),
        (0, "A", None, 7),
        (1, "A", None, -3),
        (1, "B", 2, 9),
        (1, "C", None, None),
    ]
