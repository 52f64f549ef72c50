"""Tests for detecting and repairing corrupt gold tables. Corruption is injected deliberately into test-only files."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import values
from tillhouse.plans import jobs


def sale(order_id, day):
    return {
        "transaction_id": order_id,
        "transaction_date": date(2025, 12, day),
        "quantity": 1,
        "total_amount": 10,
    }


def test_verify_warehouse_raises_when_gold_tables_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.verify_warehouse(spark, str(tmp_path))
