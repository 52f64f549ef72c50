"""Silver models: the latest version of each record, cast and standardised. These models are not materialized."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions import rules
from tillhouse.functions.dates import elapsed_days, years_open
from tillhouse.functions.money import MONEY, product_margin
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.cleansing import (
    cast_measures,
    default_blanks,
    fill_defaults,
    lowercase_labels,
    drop_null_keys,
    titlecase_names,
    trim_text,
    uppercase_codes,
)
from tillhouse.operators.versions import latest_per_key_by_aggregation, latest_per_key
from tillhouse.settings import THRESHOLDS, Thresholds
from tillhouse.sources import schemas
from tillhouse.sources.schemas import COUNT, LINE_KEY, SNAPSHOT_KEY

_AUDIT_COLUMNS = schemas.AUDIT.names

# Trailing sale columns that most reports do not need.
SALE_LABEL_COLUMNS = ("payment_method", "channel", "currency_code", "_source_system")


def stg_transactions(
    raw_df: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    key: Sequence[str] = LINE_KEY,
) -> DataFrame:
    """Return one row per valid sale line, with standardised labels and a value tier.

    Deduplication runs before validation, so a void removes its line instead of exposing an
    older version. ``key`` lists the line's key columns in sort order.
    """
    return clean_sales(get_latest_lines(raw_df, key), thresholds)


def get_latest_lines(raw_df: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return the latest raw record for each sale line, including voids and refunds."""
    return latest_per_key(drop_null_keys(raw_df, "transaction_id"), key)


def sale_lines(raw_df: DataFrame) -> DataFrame:
    """Return the ``stg_transactions`` lines without label columns, to avoid reading or shuffling them."""
    return filter_valid_sales(get_latest_lines(raw_df.drop(*SALE_LABEL_COLUMNS)))


def clean_sales(latest_df: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Apply the silver transformations to sale lines already deduplicated to their latest version."""
    tier = rules.transaction_tier(col("total_amount"), thresholds)
    return (
        filter_valid_sales(latest_df)
        .transform(fill_defaults, {"payment_method": "unknown"})
        .transform(lowercase_labels, "payment_method", "channel")
        .transform(uppercase_codes, "currency_code")
        .select(*schemas.SALE.names, tier.alias("transaction_tier"), *_AUDIT_COLUMNS)
    )


def filter_valid_sales(df: DataFrame) -> DataFrame:
    """Cast the measures and drop voids, refunds and lines without a quantity or total."""
    amount_types = dict.fromkeys(
        ("unit_price", "discount_amount", "tax_amount", "total_amount"), MONEY
    )
    typed_df = cast_measures(df, {"quantity": COUNT, **amount_types})
    return fill_defaults(
        typed_df.filter(rules.is_valid_sale()), {"discount_amount": 0, "tax_amount": 0}
    )


def drop_anonymous_sales(sales_df: DataFrame) -> DataFrame:
    """Drop sales with a null or empty customer ID."""
    return sales_df.filter(is_non_empty("customer_id"))


def stg_customers(
    raw_df: DataFrame, as_of: date, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return one row per loyalty account, with cleaned names and contact data and its activity as of a date."""
    days_inactive = elapsed_days("last_activity_date", as_of)
    return clean_customers(get_latest_records(raw_df, "customer_id")).select(
        *schemas.CUSTOMER.names,
        elapsed_days("signup_date", as_of).alias("days_since_signup"),
        days_inactive.alias("days_since_last_activity"),
        rules.activity_status(days_inactive, thresholds).alias("activity_status"),
        *_AUDIT_COLUMNS,
    )


def clean_customers(df: DataFrame) -> DataFrame:
    """Standardise customer text columns. IDs and phone numbers are left unchanged."""
    return (
        default_blanks(df, {"loyalty_tier": "none"})
        .transform(lowercase_labels, "email", "gender", "loyalty_tier")
        .transform(uppercase_codes, "state_province", "postal_code", "country_code")
        .transform(titlecase_names, "first_name", "last_name", "city")
        .transform(trim_text, "address_line1")
    )


def stg_products(raw_df: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Return one row per product, with a cleaned category hierarchy, list margin and price tier."""
    defaults = {
        "category_l2": "uncategorized",
        "category_l3": "uncategorized",
        "brand": "unbranded",
    }
    return (
        get_latest_records(raw_df, "product_id")
        .transform(cast_measures, {"unit_cost": MONEY, "list_price": MONEY})
        .transform(default_blanks, defaults)
        .transform(lowercase_labels, "category_l1", *defaults)
        .transform(trim_text, "product_name")
        .select(
            *schemas.PRODUCT.names,
            product_margin().alias("margin_pct"),
            rules.price_tier(col("list_price"), thresholds).alias("price_tier"),
            *_AUDIT_COLUMNS,
        )
    )


def stg_stores(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Return store records with cleaned geography and years open. Repeated loads are not deduplicated."""
    return (
        drop_null_keys(raw_df, "store_id")
        .transform(trim_text, "store_name", "address", "manager_name")
        .transform(lowercase_labels, "store_type")
        .transform(uppercase_codes, "state_province", "country_code", "region")
        .transform(titlecase_names, "city")
        .select(
            *schemas.STORE.names,
            years_open("open_date", as_of).alias("years_open"),
            *_AUDIT_COLUMNS,
        )
    )


def stg_inventory(raw_df: DataFrame) -> DataFrame:
    """Return the latest snapshot per day, store and product, with stockout and low-stock flags."""
    return clean_stock(
        latest_per_key_by_aggregation(drop_unidentified_stock(raw_df), SNAPSHOT_KEY)
    )


def drop_unidentified_stock(raw_df: DataFrame) -> DataFrame:
    """Drop snapshots with a null store or product ID. Rows with a null date are kept."""
    return drop_null_keys(raw_df, "store_id", "product_id")


def clean_stock(latest_df: DataFrame) -> DataFrame:
    """Apply the silver transformations to stock snapshots already deduplicated to their latest version."""
    flags = rules.stock_flags()
    return (
        cast_measures(
            latest_df,
            dict.fromkeys(("stock_on_hand", "stock_on_order", "reorder_point"), COUNT),
        )
        .transform(fill_defaults, {"stock_on_order": 0, "reorder_point": 0})
        .select(
            *schemas.STOCK.names,
            *(flag.alias(name) for name, flag in flags.items()),
            elapsed_days("last_sold_date", "snapshot_date").alias(
                "days_since_last_sale"
            ),
            *_AUDIT_COLUMNS,
        )
    )


def get_latest_records(raw_df: DataFrame, id_column: str) -> DataFrame:
    """Return the latest raw record for each non-null ID in a master table."""
    return latest_per_key_by_aggregation(drop_null_keys(raw_df, id_column), [id_column])
