"""Row filters and column cleansing transformations used by the silver models."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType, IntegralType

from tillhouse.functions import text
from tillhouse.functions.keys import all_present


def drop_null_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any key column."""
    return rows.filter(all_present(*keys))


def cast_measures(rows: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string or float measures to their target types. Fractional counts are rounded."""

    def cast_column(column: str, target_type: DataType) -> Column:
        if isinstance(target_type, IntegralType):
            return F.round(col(column).cast("decimal(38,9)")).cast(target_type)
        return col(column).cast(target_type)

    schema = rows.schema
    return rows.withColumns(
        {
            column: cast_column(column, target_type)
            for column, target_type in types.items()
            if schema[column].dataType != target_type
        }
    )


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with defaults, preserving each column's type."""
    schema = rows.schema
    return rows.withColumns(
        {
            column: coalesce(column, lit(value).cast(schema[column].dataType))
            for column, value in defaults.items()
        }
    )


def default_blanks(rows: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls and empty strings with defaults. Whitespace-only strings are left unchanged."""
    return rows.withColumns(
        {
            column: when(text.is_non_empty(column), col(column)).otherwise(value)
            for column, value in defaults.items()
        }
    )


def trim_text(rows: DataFrame, *columns: str) -> DataFrame:
    """Trim free-text columns, preserving case."""
    return _transform_columns(rows, columns, text.trimmed)


def lowercase_labels(rows: DataFrame, *columns: str) -> DataFrame:
    """Trim and lowercase label columns."""
    return _transform_columns(rows, columns, text.label)


def uppercase_codes(rows: DataFrame, *columns: str) -> DataFrame:
    """Trim and uppercase code columns."""
    return _transform_columns(rows, columns, text.code)


def titlecase_names(rows: DataFrame, *columns: str) -> DataFrame:
    """Trim and title-case person and place names."""
    return _transform_columns(rows, columns, text.proper_name)


def _transform_columns(
    rows: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    return rows.withColumns({column: transform(column) for column in columns})
