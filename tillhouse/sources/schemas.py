"""Schemas for all warehouse inputs. Every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.functions.money import MONEY

TEXT = StringType()
COUNT = LongType()
FLAG = BooleanType()
DATE = DateType()
INSTANT = TimestampType()


def record(**columns: DataType) -> StructType:
    """Build a schema from column names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALE = record(
    transaction_id=TEXT,
    transaction_date=DATE,
    transaction_timestamp=INSTANT,
    store_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    quantity=COUNT,
    unit_price=MONEY,
    discount_amount=MONEY,
    tax_amount=MONEY,
    total_amount=MONEY,
    payment_method=TEXT,
    channel=TEXT,
    currency_code=TEXT,
)

CUSTOMER = record(
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    date_of_birth=DATE,
    gender=TEXT,
    address_line1=TEXT,
    city=TEXT,
    state_province=TEXT,
    postal_code=TEXT,
    country_code=TEXT,
    loyalty_tier=TEXT,
    signup_date=DATE,
    last_activity_date=DATE,
    is_active=FLAG,
    marketing_opt_in=FLAG,
)

PRODUCT = record(
    product_id=TEXT,
    product_name=TEXT,
    category_l1=TEXT,
    category_l2=TEXT,
    category_l3=TEXT,
    brand=TEXT,
    supplier_id=TEXT,
    unit_cost=MONEY,
    list_price=MONEY,
    weight_kg=DoubleType(),
    is_active=FLAG,
    launch_date=DATE,
)

STORE = record(
    store_id=TEXT,
    store_name=TEXT,
    store_type=TEXT,
    address=TEXT,
    city=TEXT,
    state_province=TEXT,
    country_code=TEXT,
    region=TEXT,
    timezone=TEXT,
    square_footage=COUNT,
    open_date=DATE,
    close_date=DATE,
    is_active=FLAG,
    manager_name=TEXT,
)

STOCK = record(
    snapshot_date=DATE,
    store_id=TEXT,
    product_id=TEXT,
    stock_on_hand=COUNT,
    stock_on_order=COUNT,
    reorder_point=COUNT,
    last_received_date=DATE,
    last_sold_date=DATE,
)

AUDIT = record(_ingested_at=INSTANT, _source_system=TEXT)

BRONZE = {
    "raw_transactions": StructType([*SALE, *AUDIT]),
    "raw_customers": StructType([*CUSTOMER, *AUDIT]),
    "raw_products": StructType([*PRODUCT, *AUDIT]),
    "raw_stores": StructType([*STORE, *AUDIT]),
    "raw_inventory": StructType([*STOCK, *AUDIT]),
}

LINE_KEY = ("transaction_id", "product_id")
SNAPSHOT_KEY = ("snapshot_date", "store_id", "product_id")

BUSINESS_KEYS = {
    "raw_transactions": LINE_KEY,
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_stores": ("store_id",),
    "raw_inventory": SNAPSHOT_KEY,
}

CUSTOMER_ATTRIBUTES = CUSTOMER[1:]

# Auxiliary inputs stored alongside bronze, plus the quarantine and dead-letter tables for rejected records.
SIDE_TABLES = {
    "landed_lines": record(file_name=TEXT, line_no=COUNT, line_text=TEXT),
    "bus_messages": record(
        message_id=COUNT, publish_time=INSTANT, source_system=TEXT, payload=TEXT
    ),
    "customer_feed": record(
        change_id=COUNT,
        change_type=TEXT,
        committed_at=INSTANT,
        customer_id=TEXT,
        row_image=CUSTOMER_ATTRIBUTES,
    ),
    "column_tags": record(
        table_name=TEXT, column_name=TEXT, data_class=TEXT, masking_rule=TEXT
    ),
    "quarantine": record(file_name=TEXT, line_text=TEXT, _ingested_at=INSTANT),
    "dead_letters": record(
        message_id=COUNT, publish_time=INSTANT, source_system=TEXT, payload=TEXT
    ),
}

TABLES = BRONZE | SIDE_TABLES
