"""PII detection, and masking of columns tagged as sensitive in the catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    year,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillhouse.functions.measures import row_count
from tillhouse.functions.rules import first_match

# Patterns match anywhere in a value, ignoring ASCII case. Matching one character before the
# @ is enough to detect an email, and keeps the search linear on long values.
PII_PATTERNS = {
    "email": r"[a-z0-9._%+-]@[a-z0-9.-]+\.[a-z]{2,}",
    "phone": r"[0-9]([ ().-]{0,2}[0-9]){9}",
    "address": r"[0-9]( [a-z]+){1,3} (street|st|road|rd|avenue|ave|lane|way|boulevard|drive)([^a-z]|\z)",
}

# The masking rules, strictest first.
MASKING_RULES = ("nullify", "hash", "year_only")


def scan_pii(df: DataFrame, patterns: Mapping[str, str] = PII_PATTERNS) -> DataFrame:
    """Count matching values per string column and PII type. The values themselves are never returned."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    findings = (
        struct(
            lit(column).alias("column_name"),
            lit(info_type).alias("info_type"),
            count(column).alias("scanned_values"),
            count_if(col(column).rlike(f"(?i){pattern}")).alias("matching_values"),
        )
        for column in string_columns
        for info_type, pattern in patterns.items()
    )
    return df.agg(array(*findings).alias("findings")).select(inline("findings"))


def measure_reidentification_risk(customers: DataFrame) -> DataFrame:
    """Count customers per country and k-anonymity bucket, assuming names and contact details are masked.

    An equivalence class (``crowds`` in the output) shares a birth year, gender and postal code, with null
    treated as its own value. These quasi-identifiers uniquely identify a customer in the ``alone`` bucket.
    """
    equivalence_classes = customers.groupBy(
        "country_code", year("date_of_birth"), "gender", "postal_code"
    ).count()
    size = col("count")
    bucket = first_match(
        {"alone": size == 1, "2_to_4": size < 5, "5_to_9": size < 10}, "10_or_more"
    )
    bucketed = equivalence_classes.groupBy(
        "country_code", bucket.alias("crowd_size")
    ).agg(row_count().alias("crowds"), F.sum(size).alias("customers"))
    return bucketed.withColumn(
        "share",
        col("customers") / F.sum("customers").over(Window.partitionBy("country_code")),
    )


def get_masking_rules(
    tags: DataFrame, table_name: str, columns: list[str]
) -> dict[str, str]:
    """Return the strictest supported rule for each tagged column. Collects at most one row per column."""
    priority = array_position(lit(list(MASKING_RULES)), col("masking_rule"))
    table_tags = tags.filter(
        (col("table_name") == table_name)
        & col("column_name").isin(columns)
        & (priority > 0)
    )
    return dict(
        table_tags.groupBy("column_name")
        .agg(min_by("masking_rule", priority))
        .collect()
    )


def mask_tagged_columns(df: DataFrame, tags: DataFrame, table_name: str) -> DataFrame:
    """Mask each tagged column, preserving its data type and recording the rule in the column metadata."""
    rules = get_masking_rules(tags, table_name, df.columns)
    masked = df.selectExpr(*build_masking_exprs(df.schema, rules))
    tagged_columns = {
        name: col(name).alias(name, metadata={"masking_rule": rule})
        for name, rule in rules.items()
    }
    return masked.select(*(tagged_columns.get(name, name) for name in masked.columns))


def build_masking_exprs(schema: StructType, rules: Mapping[str, str]) -> list[str]:
    """Build a SQL select list that applies the masking rules. Columns whose rule does not fit their type are nullified."""

    def build_expr(field: StructField) -> str:
        name = f"`{field.name}`"
        rule = rules.get(field.name)
        if rule not in MASKING_RULES:
            return name
        if rule == "hash" and isinstance(field.dataType, StringType):
            return f"sha2({name}, 256) AS {name}"
        if rule == "year_only" and isinstance(field.dataType, DateType):
            return f"trunc({name}, 'year') AS {name}"
        return f"CAST(NULL AS {field.dataType.simpleString()}) AS {name}"

    return list(map(build_expr, schema))
