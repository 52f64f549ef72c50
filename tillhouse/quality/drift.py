"""Schema drift detection: compares source JSON with the declared schemas to surface changes that ingestion hides.

Records are first reduced to skeletons (keys and types without values) and counted. A feed has few distinct
skeletons regardless of its size, and only those are parsed and traversed.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from tillhouse.functions.rules import first_match
from tillhouse.scratch import materialize
from tillhouse.session import configured
from tillhouse.sources.records import VALID_ESCAPES_PATTERN

_LENIENT_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\d.eE+-])"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"

_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Maps a variant's SQL type prefix to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def schema_drift(records_df: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Report record count, first-seen time and ``status`` per table, source system, ``field_path`` and ``json_type``.

    ``records_df`` has ``table_name``, ``source_system``, ``sent_at`` and ``skeleton`` columns. Anything other than a
    single complete JSON object is ignored. Nested objects are traversed but arrays are not, and duplicate keys use
    the last value. A field is ``new`` if it is not declared, ``missing`` if it is declared but ``absent``, ``ok`` if
    it is null or of its declared type, and otherwise ``retyped``.
    """
    with configured(records_df.sparkSession, _DUPLICATE_KEYS_SETTING, True):
        return materialize(_compare_to_schema(records_df, schemas))


def skeleton(text: Column) -> Column:
    """Replace JSON string values with empty strings and numbers with zero. Malformed JSON stays malformed."""
    stripped = regexp_replace(
        text,
        rf'(?s)("){_VALID_STRING_CONTENT}(")(?!\s*:)|({_LENIENT_JSON_STRING}|".*)',
        "$1$2$3",
    )
    return regexp_replace(
        stripped,
        rf'(?s)\G(?<before>(?:{_LENIENT_JSON_STRING}|[^"\d-]++)*+){_NUMBER}',
        "${before}0",
    )


def _compare_to_schema(
    records_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    source_keys = ["table_name", "source_system"]
    skeletons_df = records_df.groupBy(*source_keys, "skeleton").agg(
        count(lit(1)).alias("records"), F.min("sent_at").alias("first_seen")
    )
    parsed_df = skeletons_df.withColumn(
        "object", explode(array(_parse_json_object(col("skeleton"))))
    ).dropna(subset="object")
    expected_types = _literal_map(
        {name: _expected_types(schema) for name, schema in schemas.items()}
    )[col("table_name")]
    flattened_df = parsed_df.withColumn(
        "fields", _fields(col("object"), regexp_count("skeleton", lit(r"\{")))
    )
    missing_paths = array_except(map_keys(expected_types), "fields.field_path")
    fields = concat(
        "fields",
        transform(missing_paths, lambda path: _field_struct(path, lit("absent"))),
    )

    exploded_df = flattened_df.select(
        *source_keys, "records", "first_seen", inline(fields)
    )
    field_counts_df = exploded_df.groupBy(*source_keys, "field_path", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen")
    )
    actual_type = col("json_type")
    expected_type = expected_types[col("field_path")]
    status_rules = {
        "new": expected_type.isNull(),
        "missing": actual_type == "absent",
        "ok": actual_type.isin("null", expected_type),
    }
    return field_counts_df.withColumn("status", first_match(status_rules, "retyped"))


def _parse_json_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON object.

    The parser ignores trailing content, so the text is wrapped in an array ending in a random sentinel to detect it.
    Unpaired surrogates have no UTF-8 encoding and become the Unicode replacement character.
    """
    unpaired_surrogate_pattern = (
        rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
    )
    sentinel = uuid4().hex
    sanitized = regexp_replace(text, unpaired_surrogate_pattern, "$1\ufffd")
    parsed_array = try_parse_json(concat(lit("["), sanitized, lit(f',"{sentinel}"]')))
    is_object = text.rlike(r"\A\s*\{")
    is_complete = try_variant_get(parsed_array, "$[1]", "string") == sentinel
    return when(
        is_object & is_complete & text.rlike(VALID_ESCAPES_PATTERN),
        try_variant_get(parsed_array, "$[0]", "variant"),
    )


def _fields(root: Column, max_depth: Column) -> Column:
    """Return an object's distinct field paths and JSON types, using a breadth-first traversal within each row."""

    def get_members(value: Column, prefix: Column) -> Column:
        def to_member_struct(entry: Column) -> Column:
            return _field_struct(
                concat(prefix, entry.key), _json_type(entry.value)
            ).withField("value", entry.value)

        return transform(
            map_entries(variant_get(value, "$", "map<string, variant>")),
            to_member_struct,
        )

    def visit_level(acc: Column, depth: Column) -> Column:
        level_fields = transform(acc.level, lambda member: member.dropFields("value"))
        objects = F.filter(acc.level, lambda member: member.json_type == "object")
        children = transform(
            objects,
            lambda member: get_members(
                member.value, concat(member.field_path, lit("."))
            ),
        )
        next_acc = struct(
            concat(acc.found, level_fields).alias("found"),
            flatten(children).alias("level"),
        )
        return when(size(acc.level) > 0, next_acc).otherwise(acc)

    field_ddl = "field_path: string, json_type: string"
    initial_acc = struct(array(), get_members(root, lit("")))
    typed_acc = initial_acc.cast(
        f"struct<found: array<struct<{field_ddl}>>, level: array<struct<{field_ddl}, value: variant>>>"
    )
    return array_distinct(
        aggregate(sequence(lit(1), max_depth), typed_acc, visit_level).found
    )


def _field_struct(path: Column, json_type: Column) -> Column:
    return struct(path.alias("field_path"), json_type.alias("json_type"))


def _json_type(value: Column) -> Column:
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(_literal_map(_JSON_TYPES)[sql_type], lit("number"))


def _expected_types(schema: StructType) -> Column:
    def to_json_type(data_type: DataType) -> str:
        return (
            "number"
            if isinstance(data_type, NumericType)
            else "boolean" if isinstance(data_type, BooleanType) else "string"
        )

    return _literal_map({field.name: to_json_type(field.dataType) for field in schema})


def _literal_map(entries: Mapping[str, object]) -> Column:
    return create_map(*(lit(part) for entry in entries.items() for part in entry))
