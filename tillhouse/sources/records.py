"""Strict parsing of CSV lines and JSON objects into a declared schema.

Spark's built-in readers repair or coerce many malformed values. Bronze must match the source
data exactly, so a single malformed field rejects the entire record. Both parsers add the
struct column ``record``, which is null for a rejected line.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tillhouse.functions.money import MONEY
from tillhouse.sources.schemas import COUNT, DATE, FLAG, INSTANT, TEXT, record

RECORD = "record"

# Required text format for each type. Invalid dates and numeric overflows are caught later by the cast.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    DATE: _DATE_PATTERN,
    INSTANT: _DATE_PATTERN + r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ",
    COUNT: r"-?\d+",
    MONEY: r"-?\d+(\.\d{0,4})?",
}

_CSV_TEXT = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
# Spark's parser accepts some non-ASCII characters as hexadecimal digits.
VALID_ESCAPES_PATTERN = r"\A(?:[^\\]++|\\u\p{XDigit}{4}|\\[^u])*+\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_csv(lines: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse comma-separated fields in schema order. Empty fields, quoted or not, become null."""
    line = col(column)
    line_pattern = ",".join(_csv_field_pattern(field.dataType) for field in schema)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_TEXT}),"))
    unquoted_fields = transform(raw_fields, _unquote)
    fields = when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))
    split_df = lines.withColumn(
        "_fields", when(line.rlike(rf"\A{line_pattern}\z"), fields)
    )
    raw_values = {
        name: nullif(col("_fields")[index], lit(""))
        for index, name in enumerate(schema.names)
    }
    return _with_record(split_df, raw_values, isnotnull("_fields"), schema).drop(
        "_fields"
    )


def parse_json(lines: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse one JSON object per row. Missing keys become null, extra keys are ignored, numbers may be quoted.

    Spark's parser treats ``12`` and ``"12"`` alike, converts decimals through a double and ignores trailing
    content. To avoid this, strings (including keys) are first tagged as ``":text"`` and numbers as
    ``"12.50:"``. The object is then wrapped in an array with a sentinel whose untagged key the input cannot forge.
    """
    tagged_json = regexp_replace(column, f"{_JSON_STRING}|{_JSON_NUMBER}", '"$2:$1"')
    document = concat(lit('{"items":['), tagged_json, lit(',{"end":true}]}'))
    item_schema = StructType(
        [
            *(StructField(f":{name}", TEXT) for name in schema.names),
            StructField("end", FLAG),
        ]
    )
    parsed_df = lines.withColumn(
        "_json",
        from_json(
            document,
            record(items=ArrayType(item_schema), corrupt=TEXT),
            _STRICT_JSON_OPTIONS,
        ),
    )

    items = col("_json.items")
    is_well_formed = (
        col("_json.corrupt").isNull() & get(items, 0).isNotNull() & get(items, 1)["end"]
    )
    is_well_formed &= ~col(column).contains("\\u") | col(column).rlike(
        VALID_ESCAPES_PATTERN
    )
    raw_values = {}
    for field in schema:
        token = get(items, 0)[f":{field.name}"]
        is_string = token.startswith(":")
        raw_values[field.name] = when(is_string, substr(token, lit(2))).otherwise(
            substring_index(token, ":", 1)
        )
        if field.dataType == TEXT:
            is_well_formed &= token.isNull() | is_string
        else:
            is_well_formed &= token.isNull() | raw_values[field.name].rlike(
                rf"\A{_TYPE_PATTERNS[field.dataType]}\z"
            )
    return _with_record(parsed_df, raw_values, is_well_formed, schema).drop("_json")


def extract_candidate_values(text: Column) -> Column:
    """Extract all possible non-empty field values from a line, even if it is truncated or not valid CSV or JSON.

    Candidates are tokens split on commas and quotes, CSV fields with quoting removed, unescaped JSON
    strings, and unquoted values that follow a colon.
    """
    csv_fields = transform(
        regexp_extract_all(concat(text, lit(",")), lit(f"({_CSV_TEXT}),")), _unquote
    )
    json_strings = transform(
        regexp_extract_all(text, lit(_JSON_STRING), 0),
        lambda token: get(
            from_json(concat(lit("["), token, lit("]")), "array<string>"), 0
        ),
    )
    unquoted_values = regexp_extract_all(text, lit(r"""["']\s*:\s*'?([^\s,"'}]+)"""))
    return array_except(
        concat(split(text, '[,"]'), csv_fields, json_strings, unquoted_values),
        array(lit(""), lit(None)),
    )


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))


def _csv_field_pattern(data_type: DataType) -> str:
    if data_type == TEXT:
        return _CSV_TEXT
    return f'(?:"(?:{_TYPE_PATTERNS[data_type]})?"|(?:{_TYPE_PATTERNS[data_type]})?)'


def _with_record(
    df: DataFrame,
    raw_values: dict[str, Column],
    is_well_formed: Column,
    schema: StructType,
) -> DataFrame:
    """Cast the raw values into a ``record`` struct, which is null if the line is malformed or any cast fails."""
    raw_struct = struct(*(value.alias(name) for name, value in raw_values.items()))
    raw_df = df.withColumn("_texts", when(is_well_formed, raw_struct))
    typed_df = raw_df.withColumn("_values", col("_texts").try_cast(schema))
    non_string_cols = (field.name for field in schema if field.dataType != TEXT)
    cast_checks = (
        col("_texts")[name].isNull() | col("_values")[name].isNotNull()
        for name in non_string_cols
    )
    # The explode acts as an optimizer barrier, so Spark does not repeat the parsing in every downstream filter.
    record_col = explode(
        array(when(reduce(and_, cast_checks, lit(True)), col("_values")))
    )
    return typed_df.withColumn(RECORD, record_col).drop("_texts", "_values")
