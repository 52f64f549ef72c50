import pytest

from tests import messy
from tests.support import write_bronze_tables
from tillhouse.plans.jobs import rebuild_warehouse
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def messy_tables():
    return messy.tables()


@pytest.fixture(scope="session")
def messy_bronze(messy_tables, tmp_path_factory):
    return write_bronze_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_bronze(tmp_path_factory):
    return write_bronze_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def bronze_without_sales(messy_tables, tmp_path_factory):
    return write_bronze_tables(
        tmp_path_factory.mktemp("no_sales"), **messy_tables | {"raw_transactions": []}
    )


@pytest.fixture(scope="session")
def messy_warehouse(spark, messy_bronze, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("gold"))
    rebuild_warehouse(spark, messy_bronze, warehouse_dir)
    return warehouse_dir
