"""Aggregate expressions over sale lines, shared by all models and reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillhouse.functions.dates import elapsed_days
from tillhouse.functions.money import margin_pct, rounded_ratio, total


def row_count() -> Column:
    """Count all rows."""
    return count(lit(1))


def orders() -> Column:
    """Return the exact count of distinct orders."""
    return count_distinct("transaction_id")


def units() -> Column:
    """Sum the units sold."""
    return F.sum("quantity")


def revenue() -> Column:
    """Sum revenue without currency conversion."""
    return total("total_amount")


def discounts() -> Column:
    """Sum the discount amounts."""
    return total("discount_amount")


def profit() -> Column:
    """Sum gross profit over lines with a known cost."""
    return total("gross_profit")


def average_line_value() -> Column:
    """Return the average amount per line (not per order), rounded to 2 decimal places."""
    return rounded_ratio(revenue(), row_count(), 2)


def online_lines() -> Column:
    """Count the lines sold online."""
    return count_if(col("channel") == "online")


def online_share() -> Column:
    """Return the percentage of lines sold online, rounded to 1 decimal place."""
    return rounded_ratio(online_lines() * 100, row_count(), 1)


def weighted_margin() -> Column:
    """Return profit as a percentage of total revenue, including revenue from lines with an unknown cost."""
    return margin_pct(profit(), revenue())


def purchase_dates() -> list[Column]:
    """Return the first and last purchase dates."""
    day = col("transaction_date")
    return [
        F.min(day).alias("first_purchase_date"),
        F.max(day).alias("last_purchase_date"),
    ]


def purchase_span(as_of: date) -> list[Column]:
    """Return the first and last purchase dates and the number of days since the last purchase."""
    return [
        *purchase_dates(),
        elapsed_days(F.max("transaction_date"), as_of).alias(
            "days_since_last_purchase"
        ),
    ]
