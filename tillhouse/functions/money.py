"""Exact decimal arithmetic for monetary amounts, using HALF_UP rounding (ties round away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, try_divide
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
TOTAL = DecimalType(38, 4)


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning null if it has no non-null values."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null amounts with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def rounded(amount: Column | str, scale: int) -> Column:
    """Round an amount to ``scale`` decimal places."""
    return F.round(amount, scale).cast(DecimalType(38, scale))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the quotient rounded once to ``scale`` decimal places, or null if the denominator is zero.

    Decimal division rounds implicitly, and double rounding can turn 0.00499999999 into 0.01.
    To avoid this, integer division first truncates the quotient to ``scale + 1`` decimal places.
    """
    digits = scale + 1
    truncated = call_function(
        "div", numerator * 10**digits, nullif(denominator, lit(0))
    )
    return rounded(truncated * lit(Decimal(1).scaleb(-digits)), scale)


def margin_pct(profit: Column, revenue: Column) -> Column:
    """Return profit as a percentage of revenue, rounding the quotient to 9 places, then the percentage to 2.

    Spark derives a quotient's scale from its operand types; these casts give a scale of exactly 9.
    """
    quotient = try_divide(profit.cast(DecimalType(29, 4)), revenue.cast(TOTAL))
    return rounded(F.round(quotient, 4) * 100, 2)


def product_margin() -> Column:
    """Return a product's margin percentage at list price."""
    return margin_pct(col("list_price") - col("unit_cost"), col("list_price"))


def line_profit(cost_col: str = "unit_cost") -> Column:
    """Return a sale line's revenue minus its cost of goods sold, or null if the cost is unknown."""
    return (col("total_amount") - col(cost_col) * col("quantity")).cast(TOTAL)
