"""Column-level lineage for the gold tables, and the masking rules they inherit from source column tags.

A source is a raw column that a value is computed from. Columns used only to join, filter, group or select a
version are not sources. A copied column inherits its source's rule, even if renamed, cleaned or defaulted.
A column derived from a masked source is nullified, as it could leak the value in a form the rule does not cover.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, lit, posexplode
from pyspark.sql.types import DataType, StringType

from tillhouse.models import gold
from tillhouse.models.layers import publish_view
from tillhouse.models.warehouse import Warehouse
from tillhouse.quality import privacy
from tillhouse.session import create_local_dataframe
from tillhouse.sources import catalog, schemas


class ColumnLineage(NamedTuple):
    """The raw source columns of a gold column, each as ``table.column``."""

    sources: tuple[str, ...]
    is_copy: bool = False

    def rule(self, raw_rules: Mapping[str, str]) -> str:
        """Resolve this column's masking rule from the rules of its source columns."""
        inherited = [
            raw_rules[source] for source in self.sources if source in raw_rules
        ]
        return "none" if not inherited else inherited[0] if self.is_copy else "nullify"


def _copied_lineage(
    table: str, *names: str, **renamed: str
) -> dict[str, ColumnLineage]:
    sources = dict(zip(names, names)) | renamed
    return {
        name: ColumnLineage((f"{table}.{source}",), is_copy=True)
        for name, source in sources.items()
    }


def _derived_lineage(table: str, **sources: str) -> dict[str, ColumnLineage]:
    """Build lineage for derived columns from space-separated sources. Unqualified sources default to ``table``."""
    return {
        name: ColumnLineage(
            tuple(
                sorted(
                    source if "." in source else f"{table}.{source}"
                    for source in columns.split()
                )
            )
        )
        for name, columns in sources.items()
    }


_SALES, _CUSTOMERS, _PRODUCTS, _STORES, _STOCK = schemas.BRONZE
_PROFIT_SOURCES = f"total_amount quantity {_PRODUCTS}.unit_cost"
_UPDATED_AT_LINEAGE = {"_updated_at": ColumnLineage(())}

LINEAGE = {
    "dim_customer": _UPDATED_AT_LINEAGE
    | _copied_lineage(
        _CUSTOMERS,
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "country_code",
    )
    | _copied_lineage(_CUSTOMERS, "loyalty_tier", "signup_date", "is_active")
    | _derived_lineage(
        _CUSTOMERS, customer_key="customer_id", activity_status="last_activity_date"
    )
    | _derived_lineage(_CUSTOMERS, days_since_signup="signup_date")
    | _derived_lineage(
        _SALES,
        lifetime_orders="transaction_id",
        lifetime_revenue="total_amount",
        avg_order_value="total_amount",
        first_purchase_date="transaction_date",
        last_purchase_date="transaction_date",
        days_since_last_purchase="transaction_date",
        online_pct="channel",
        customer_segment="transaction_date transaction_id total_amount",
    ),
    "dim_product": _UPDATED_AT_LINEAGE
    | _copied_lineage(
        _PRODUCTS, *(name for name in schemas.PRODUCT.names if name != "weight_kg")
    )
    | _derived_lineage(
        _PRODUCTS,
        product_key="product_id",
        category_path="category_l1 category_l2 category_l3",
        margin_pct="list_price unit_cost",
        price_tier="list_price",
    ),
    "dim_store": _UPDATED_AT_LINEAGE
    | _copied_lineage(
        _STORES,
        "store_id",
        *gold.STORE_ATTRIBUTES,
        "square_footage",
        "open_date",
        "is_active",
    )
    | _derived_lineage(_STORES, store_key="store_id", years_open="open_date"),
    "fct_sales": _copied_lineage(_SALES, *schemas.SALE.names)
    | _copied_lineage(
        _PRODUCTS, "product_name", "category_l1", "category_l2", "brand", "unit_cost"
    )
    | _copied_lineage(
        _STORES, **{name: source for source, name in gold.STORE_ATTRIBUTES.items()}
    )
    | _derived_lineage(_PRODUCTS, price_tier="list_price")
    | _derived_lineage(
        _SALES,
        **dict.fromkeys(
            ("txn_year", "txn_month", "day_of_week", "is_weekend"), "transaction_date"
        ),
    )
    | _derived_lineage(
        _SALES,
        sale_key="transaction_id product_id",
        transaction_tier="total_amount",
        gross_profit=_PROFIT_SOURCES,
        margin_pct=_PROFIT_SOURCES,
        hour_of_day="transaction_timestamp",
    ),
    "fct_daily_sales": _UPDATED_AT_LINEAGE
    | _copied_lineage(_SALES, "transaction_date", "store_id", "channel")
    | _copied_lineage(_STORES, store_region="region")
    | _derived_lineage(
        _SALES,
        transaction_count="transaction_id",
        units_sold="quantity",
        unique_customers="customer_id",
        gross_revenue="total_amount",
        total_discounts="discount_amount",
        gross_profit=_PROFIT_SOURCES,
        avg_transaction_value="total_amount",
        margin_pct=_PROFIT_SOURCES,
    ),
    "fct_inventory": _UPDATED_AT_LINEAGE
    | _copied_lineage(
        _STOCK,
        *schemas.SNAPSHOT_KEY,
        "stock_on_hand",
        "stock_on_order",
        "reorder_point",
    )
    | _derived_lineage(
        _STOCK,
        inventory_key="snapshot_date store_id product_id",
        is_below_reorder_point="stock_on_hand reorder_point",
        is_stockout="stock_on_hand",
        days_since_last_sale="snapshot_date last_sold_date",
        inventory_status="stock_on_hand reorder_point",
    ),
}


def get_gold_masking_rules(tags: DataFrame) -> dict[str, dict[str, str]]:
    """Return the masking rule for each column of every gold table built from bronze."""
    raw_rules = {
        f"{table}.{column}": rule
        for table, schema in schemas.BRONZE.items()
        for column, rule in privacy.get_masking_rules(tags, table, schema.names).items()
    }
    return {
        table: {name: lineage.rule(raw_rules) for name, lineage in columns.items()}
        for table, columns in LINEAGE.items()
    }


def propagate_tags(warehouse: Warehouse, tags: DataFrame) -> DataFrame:
    """Write the lineage and masking rules to ``column_lineage``, and publish a ``masked_<table>`` view per table.

    If the gold tables are registered in the catalog, the views are created there too and reflect later builds.
    Returns the lineage with a profile of each column after masking.
    """
    spark = warehouse.spark
    rules = get_gold_masking_rules(tags)
    tables = warehouse.gold()
    rows = (
        (table, name, LINEAGE[table][name].sources, rule)
        for table in rules
        for name, rule in rules[table].items()
    )
    schema = "table_name string, column_name string, sources array<string>, masking_rule string"
    lineage = warehouse.store(
        "column_lineage", create_local_dataframe(spark, rows, schema)
    )
    binding = catalog.get_binding(warehouse.location)
    profiles = []
    for table in LINEAGE:
        masking_exprs = privacy.build_masking_exprs(
            tables.read(table).schema, rules[table]
        )
        view = publish_view(
            tables.read(table).selectExpr(*masking_exprs), f"masked_{table}"
        )
        profiles.append(_profile_columns(view).withColumn("table_name", lit(table)))
        if binding:
            namespace = binding["name"]
            select_list = ", ".join(masking_exprs)
            spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.masked_{table} AS SELECT {select_list} FROM {namespace}.{table}"
            )
    profiled = lineage.join(
        reduce(DataFrame.union, profiles), ["table_name", "column_name"], "left"
    )
    return profiled.fillna(0, ["non_null_values", "distinct_values"])


def _profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one pass per data type, without casting values and grouping by column position."""

    def profile_type(data_type: DataType) -> DataFrame:
        names = [field.name for field in df.schema if field.dataType == data_type]
        unpivoted = df.select(
            posexplode(array(*names)).alias("number", "value")
        ).filter(isnotnull("value"))
        max_string = (
            F.max("value")
            if isinstance(data_type, StringType)
            else lit(None).cast("string")
        )
        stats = (
            unpivoted.groupBy("number", "value")
            .count()
            .groupBy("number")
            .agg(
                F.sum("count").alias("non_null_values"),
                count("value").alias("distinct_values"),
                max_string.alias("greatest_text"),
            )
        )
        return stats.select(
            lit(names)[col("number")].alias("column_name"), *stats.columns[1:]
        )

    return reduce(
        DataFrame.union,
        map(profile_type, dict.fromkeys(field.dataType for field in df.schema)),
    )
