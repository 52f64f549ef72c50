"""Attribute daily revenue and profit differences between two builds to their causes.

A refresh can restate past days for several reasons at once, and more than one may affect the same line. Changes
to each line are therefore applied sequentially: date, quantity and amount, product cost, and finally the number
of matching store rows. The effects sum exactly to each day's difference.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.measures import row_count
from tillhouse.functions.money import TOTAL, coalesce_zero, total
from tillhouse.models.builds import BuildLog
from tillhouse.operators.differences import (
    WEIGHT,
    find_diff_candidates_by_day,
    union_with_weights,
)
from tillhouse.plans.deltas import as_read_after, differing_days
from tillhouse.sources.schemas import LINE_KEY

_COMPARED_COLUMNS = ("transaction_date", "quantity", "total_amount", "unit_cost")


def attribute_changes(
    before: DataFrame, after: DataFrame, late_before: date | None = None
) -> DataFrame:
    """Return the number of affected ``lines`` and the change in fact rows, revenue and profit per day and ``cause``.

    - ``new_sale``: the line was added. Reported as ``late_sale`` if dated before ``late_before``.
    - ``removed``: the line was voided, refunded or retracted.
    - ``moved_out`` and ``moved_in``: the date changed, moving the old amounts to the new day.
    - ``corrected``: the quantity or total changed, valued at the old cost.
    - ``cost_changed``: the product cost changed. A line with a null cost contributes no profit.
    - ``store_reloaded``: the number of matching store rows changed, and with it the join fan-out.

    Null dates form their own group. Changes to descriptive attributes affect no measure and are not reported.
    """
    old, new = col("old"), col("new")
    is_new = old.copies == 0
    is_removed = new.copies == 0

    def has_changed(*fields: str) -> Column:
        old_values, new_values = (
            struct(*(state[name].alias(name) for name in fields))
            for state in (old, new)
        )
        return ~is_new & ~is_removed & (old_values != new_values)

    def line_profit(line: Column, cost_source: Column) -> Column:
        return coalesce_zero(line.total_amount - cost_source.unit_cost * line.quantity)

    old_profit = line_profit(old, old)
    interim_profit = line_profit(new, old)
    new_profit = line_profit(new, new)
    zero = lit(0)
    insert_cause = when(new.transaction_date < lit(late_before), "late_sale").otherwise(
        "new_sale"
    )
    date_changed = has_changed("transaction_date")
    copies_delta = new.copies - old.copies
    is_corrected = has_changed("quantity", "total_amount")
    revenue_delta = new.total_amount - old.total_amount
    effects = array(
        when(
            is_new,
            _cause_effect(insert_cause, new, new.copies, new.total_amount, new_profit),
        ),
        when(
            is_removed,
            _cause_effect("removed", old, -old.copies, old.total_amount, old_profit),
        ),
        when(
            date_changed,
            _cause_effect("moved_out", old, -old.copies, old.total_amount, old_profit),
        ),
        when(
            date_changed,
            _cause_effect("moved_in", new, old.copies, old.total_amount, old_profit),
        ),
        when(
            is_corrected,
            _cause_effect(
                "corrected",
                new,
                old.copies,
                revenue_delta,
                interim_profit - old_profit,
                adds_rows=False,
            ),
        ),
        when(
            has_changed("unit_cost"),
            _cause_effect(
                "cost_changed",
                new,
                old.copies,
                zero,
                new_profit - interim_profit,
                adds_rows=False,
            ),
        ),
        when(
            has_changed("copies"),
            _cause_effect(
                "store_reloaded", new, copies_delta, new.total_amount, new_profit
            ),
        ),
    )
    effects_df = (
        _old_and_new_states(before, after)
        .filter(old != new)
        .select(inline(array_compact(effects)))
    )
    return effects_df.groupBy("transaction_date", "cause").agg(
        row_count().alias("lines"),
        F.sum("rows").alias("rows_change"),
        total("revenue").alias("revenue_change"),
        total("profit").alias("profit_change"),
    )


def attribute_changes_since(
    log: BuildLog,
    from_build: int | None,
    to_build: int | None,
    late_before: date | None,
) -> DataFrame:
    """Attribute the changes between two build log entries, by default the last two.

    ``late_before`` defaults to the earlier build's reporting date. Days stored in the same files are skipped.
    """
    to_build = log.last().number if to_build is None else to_build
    from_build = to_build - 1 if from_build is None else from_build
    before, after = differing_days(log, "fct_sales", from_build, to_build)
    basis = as_read_after(log, from_build).basis("fct_sales")
    return attribute_changes(before, after, late_before or (basis and basis.as_of))


def _old_and_new_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` values of each potentially changed line. Its ``copies`` all share these values.

    Unchanged lines are filtered out by checksum and are not shuffled.
    """

    def aggregate_state(weight: int) -> Column:
        matches_weight = col(WEIGHT) == weight
        values = (
            F.max(when(matches_weight, col(name))).alias(name)
            for name in _COMPARED_COLUMNS
        )
        return struct(count_if(matches_weight).alias("copies"), *values)

    weighted_df = union_with_weights(before, after).select(
        *LINE_KEY, *_COMPARED_COLUMNS, WEIGHT
    )
    candidates = find_diff_candidates_by_day(weighted_df, "transaction_date", LINE_KEY)
    return candidates.groupBy(*LINE_KEY).agg(
        aggregate_state(-1).alias("old"), aggregate_state(1).alias("new")
    )


def _cause_effect(
    cause: Column | str,
    line: Column,
    copies: Column,
    revenue: Column,
    profit: Column,
    adds_rows: bool = True,
) -> Column:
    """Build a struct with one cause's effect on the line's date. ``revenue`` and ``profit`` are given per copy."""
    return struct(
        line.transaction_date.alias("transaction_date"),
        lit(cause).alias("cause"),
        (copies if adds_rows else lit(0).cast("long")).alias("rows"),
        (copies * revenue).cast(TOTAL).alias("revenue"),
        (copies * profit).cast(TOTAL).alias("profit"),
    )
