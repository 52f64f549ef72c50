"""Helpers for building small inputs and comparing results."""

import itertools
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import specs
from tillhouse.sources import schemas
from tillhouse.sources.bronze import Bronze


def data_folder(scale: str) -> str:
    """Return the path to the shared test tables for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse an ISO string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Omitted columns are null; amounts may be strings or integers."""
    schema = to_arrow_schema(schemas.TABLES[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            k: Decimal(v) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def create_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with a raw table's schema, converting rows with ``arrow_table``."""
    return spark.createDataFrame(arrow_table(name, rows), schemas.TABLES[name])


def write_bronze_tables(folder: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Append one file to each given bronze table. Other tables are left unchanged, or created empty if missing."""
    for name in schemas.TABLES:
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = tables.get(name, [])
            table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
            pq.write_table(
                table, path / f"part-{len(list(path.iterdir())):04d}.parquet"
            )
    return str(folder)


def load(
    spark: SparkSession, folder: Path, name: str, **tables: Iterable[Mapping]
) -> str:
    """Append one load to each given bronze table, as the production loaders do."""
    bronze = Bronze(spark, str(folder)).create()
    for table, rows in tables.items():
        bronze.table(table).create().append(
            create_df(spark, table, rows).coalesce(1), name
        )
    return str(folder)


def get_parquet_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet file under a folder to its modification time."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*.parquet")
        if file.is_file()
    }


def records(rows: DataFrame, *columns: str) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return (rows.select(*columns) if columns else rows).toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in records(rows, *columns)), key=_sort_key
    )


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def inject_crash_once(monkeypatch, owner: type, method: str, at_call: int) -> None:
    """Patch a method to raise ``SimulatedCrash`` instead of running on call number ``at_call``."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == at_call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(owner, method, wrapper)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in a folder registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', hive_partitioning = false)"
            )
    return connection


def sql_table(folder: str, sql: str) -> pa.Table:
    """Query the tables in a folder with DuckDB and return an Arrow table."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def sql_rows(folder: str, sql: str) -> list[dict]:
    """Query the tables in a folder with DuckDB and return the rows as dictionaries."""
    return sql_table(folder, sql).to_pylist()


def assert_matches_spec(result: DataFrame, name: str, folder: str) -> None:
    """Assert that the result matches the named SQL spec, ignoring hashed surrogate keys."""
    expected = sql_table(folder, specs.build_query(name))
    extra_columns = set(result.columns) - set(expected.column_names)
    assert extra_columns <= {
        "customer_key",
        "product_key",
        "store_key",
        "sale_key",
        "inventory_key",
    }
    assert_same_rows(records(result, *expected.column_names), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    columns = sorted(expected[0]) if expected else []
    exact_columns = [
        name
        for name in columns
        if not any(isinstance(row[name], float) for row in expected)
    ]
    sort_columns = exact_columns + [
        name for name in columns if name not in exact_columns
    ]
    actual_sorted, expected_sorted = (
        sorted(([row[name] for name in sort_columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_sorted, expected_sorted):
        assert all(
            map(_values_equal, left, right)
        ), f"{dict(zip(sort_columns, left))} != {dict(zip(sort_columns, right))}"


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: Iterable) -> list:
    return [(value is not None, value if value is not None else 0) for value in row]
