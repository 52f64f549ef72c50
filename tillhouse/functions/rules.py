"""Business rules for classifying sale lines, products, customers and inventory.

As in CASE WHEN, the first matching condition wins. A null measure matches none and gets the default label.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_multiply, when

from tillhouse.settings import THRESHOLDS, Thresholds

# Sentinel recency for customers with no dated purchases.
NO_PURCHASE_RECENCY_DAYS = 9999

ALERT_STATUSES = ("stockout", "low_stock")


def first_match(cases: dict[str, Column], otherwise: str) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in cases.items()), lit(otherwise)
    )


def is_valid_sale() -> Column:
    """Return a predicate that is false or null for voids, refunds and lines with a null quantity or total."""
    return (col("quantity") > 0) & (col("total_amount") >= 0)


def transaction_tier(line_total: Column, thresholds: Thresholds = THRESHOLDS) -> Column:
    """Classify a sale line by value. A total equal to a threshold falls in the lower tier."""
    cases = {
        "high": line_total > thresholds.high_line_total,
        "medium": line_total > thresholds.medium_line_total,
    }
    return first_match(cases, "low")


def price_tier(list_price: Column, thresholds: Thresholds = THRESHOLDS) -> Column:
    """Classify a product by list price. A price equal to a threshold falls in the higher tier."""
    cases = {
        "premium": list_price >= thresholds.premium_price,
        "mid_range": list_price >= thresholds.mid_range_price,
    }
    return first_match(cases, "value")


def activity_status(idle_days: Column, thresholds: Thresholds = THRESHOLDS) -> Column:
    """Classify a loyalty account's engagement by the number of days since its last activity."""
    cases = {
        "active": idle_days <= thresholds.active_days,
        "at_risk": idle_days <= thresholds.at_risk_days,
        "lapsed": idle_days <= thresholds.lapsed_days,
    }
    return first_match(cases, "dormant")


def stock_flags() -> dict[str, Column]:
    """Flag stock at or below the reorder point and stock of exactly zero. Both flags are null for null stock."""
    stock = col("stock_on_hand")
    return {
        "is_below_reorder_point": stock <= col("reorder_point"),
        "is_stockout": stock == 0,
    }


def overstock_level(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Return the stock level above which a product is overstocked at a store."""
    return try_multiply(col("reorder_point"), lit(thresholds.overstock_factor))


def inventory_status(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Classify an inventory snapshot row. Requires the columns from ``stock_flags``."""
    cases = {
        "stockout": col("is_stockout"),
        "low_stock": col("is_below_reorder_point"),
        "overstock": col("stock_on_hand") > overstock_level(thresholds),
    }
    return first_match(cases, "healthy")


def customer_segment(
    idle_days: Column,
    orders: Column,
    revenue: Column,
    thresholds: Thresholds = THRESHOLDS,
) -> Column:
    """Assign a marketing segment from a customer's recency, frequency and monetary value (RFM)."""
    is_vip = revenue >= thresholds.vip_revenue
    cases = {
        "vip_active": is_vip & (idle_days <= thresholds.vip_days),
        "vip_at_risk": is_vip,
        "loyal": (revenue >= thresholds.loyal_revenue)
        & (idle_days <= thresholds.loyal_days),
        "regular": (orders >= thresholds.regular_orders)
        & (idle_days <= thresholds.regular_days),
        "occasional": orders > 0,
    }
    return first_match(cases, "prospect")
