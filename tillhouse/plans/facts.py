"""Propagate bronze changes to stored sales: changed lines, affected days and per-buyer totals."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, row_number, when

from tillhouse.functions import measures
from tillhouse.functions.dates import elapsed_days
from tillhouse.functions.money import rounded_ratio, total
from tillhouse.models import silver
from tillhouse.operators.differences import WEIGHT, net_difference, union_with_weights
from tillhouse.settings import Thresholds
from tillhouse.sources import schemas
from tillhouse.sources.tables import TableLayout, Table

Store = Callable[[DataFrame], DataFrame]

_COUNT_COLUMNS = ("orders", "lines", "online_lines")
_PURCHASE_DATE_COLUMNS = ("first_purchase_date", "last_purchase_date")

# Merge priority: among fact rows with the same merge key, the highest value takes precedence.
_CLAIM = "_claim"
_STORED, _LEFT, _ARRIVED = range(3)


@dataclass(frozen=True)
class LineChanges:
    """Before (weight -1) and after (weight 1) images of all lines in the affected ``orders``.

    ``moved`` holds the net changes. Redelivered rows and rows older than a line's latest version produce no change.
    """

    orders: DataFrame
    moved: DataFrame

    @staticmethod
    def between(
        before: DataFrame, after: DataFrame, thresholds: Thresholds, materialize: Store
    ) -> "LineChanges":
        """Diff two sets of bronze rows for the same orders."""
        old_df, new_df = (
            silver.stg_transactions(df, thresholds).drop(*schemas.AUDIT.names)
            for df in (before, after)
        )
        orders = materialize(union_with_weights(old_df, new_df))
        return LineChanges(orders, materialize(net_difference(orders)))

    def arrivals(self) -> DataFrame:
        """Return the inserted and updated lines, tagged with their merge priority for ``settled``."""
        return (
            self.moved.filter(col(WEIGHT) > 0)
            .drop(WEIGHT)
            .withColumn(_CLAIM, lit(_ARRIVED))
        )

    def settled(self, lines: DataFrame, layout: TableLayout) -> DataFrame:
        """Deduplicate stored lines and ``arrivals`` to one current row per line, partitioned for ``layout``.

        The layout columns include the line key. Tombstones for retracted lines are partitioned along with
        the data, so the single shuffle and sort needed for the write also remove old versions and duplicates.
        """
        merge_keys = [layout.day, *layout.cluster_by]
        tombstones = self.moved.filter(col(WEIGHT) < 0).select(
            *merge_keys, lit(_LEFT).alias(_CLAIM)
        )
        candidates = layout.deal(
            lines.unionByName(tombstones, allowMissingColumns=True).fillna(
                _STORED, _CLAIM
            )
        )
        rank = row_number().over(Window.partitionBy(*merge_keys).orderBy(desc(_CLAIM)))
        deduplicated_df = candidates.withColumn("_rank", rank).filter(
            (col("_rank") == 1) & (col(_CLAIM) != _LEFT)
        )
        return deduplicated_df.drop("_rank", _CLAIM)


def changed_ids(before: DataFrame, after: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct IDs (the first of ``columns``) whose row count or values in ``columns`` changed."""
    return (
        net_difference(
            union_with_weights(before.select(*columns), after.select(*columns))
        )
        .select(columns[0])
        .distinct()
    )


def buyer_totals(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate non-anonymous sales into per-buyer totals that can be updated incrementally."""
    by_buyer = silver.drop_anonymous_sales(lines).groupBy("customer_id", *extra_keys)
    return by_buyer.agg(
        measures.orders().alias("orders"),
        measures.row_count().alias("lines"),
        measures.online_lines().alias("online_lines"),
        measures.revenue().alias("revenue"),
        *measures.purchase_dates(),
    )


def buyer_days(lines: DataFrame) -> DataFrame:
    """Count non-anonymous ``lines`` per buyer and date. For weighted input, return the signed net change."""
    dated_lines = silver.drop_anonymous_sales(lines).dropna(subset="transaction_date")
    return aggregate_buyer_days(
        dated_lines.withColumn(
            "lines", col(WEIGHT) if WEIGHT in lines.columns else lit(1)
        )
    )


def aggregate_buyer_days(entries: DataFrame) -> DataFrame:
    """Sum ledger entries by buyer and date, dropping groups that net to zero."""
    return (
        entries.groupBy("customer_id", "transaction_date")
        .agg(F.sum("lines").alias("lines"))
        .filter("lines != 0")
    )


def update_buyer_totals(
    totals: DataFrame, changes: LineChanges, ledger: Table, materialize: Store
) -> DataFrame:
    """Apply ``changes`` to the buyer totals. The buyer-day ``ledger`` must already include these changes.

    Entire orders are retracted and re-added to keep order counts exact. First and last purchase dates are not
    additive, so potentially stale ones are recomputed from the ledger without scanning the fact table.
    """
    partial_totals = totals.withColumn(WEIGHT, lit(0)).unionByName(
        buyer_totals(changes.orders, WEIGHT)
    )
    sign, (first_col, last_col) = (
        when(col(WEIGHT) < 0, -1).otherwise(1),
        _PURCHASE_DATE_COLUMNS,
    )

    def get_date(name: str, weight: int) -> Column:
        return F.max(when(col(WEIGHT) == weight, col(name)))

    earliest = least(get_date(first_col, 0), get_date(first_col, 1))
    latest = greatest(get_date(last_col, 0), get_date(last_col, 1))
    bounds = {first_col: earliest, last_col: latest}
    bound_retracted = (
        get_date(name, -1).eqNullSafe(bound) & ~get_date(name, 1).eqNullSafe(bound)
        for name, bound in bounds.items()
    )
    updated_df = materialize(
        partial_totals.groupBy("customer_id")
        .agg(
            *(F.sum(sign * col(name)).alias(name) for name in _COUNT_COLUMNS),
            total(sign * col("revenue")).alias("revenue"),
            earliest.alias(first_col),
            latest.alias(last_col),
            greatest(*bound_retracted).alias("doubtful"),
        )
        .filter("lines > 0")
    )
    valid_df = updated_df.filter("NOT doubtful")
    stale_df = updated_df.filter("doubtful").drop(*_PURCHASE_DATE_COLUMNS)
    if not stale_df.isEmpty():
        purchases = aggregate_buyer_days(
            ledger.read_keys(stale_df.select("customer_id"))
        )
        date_ranges = purchases.groupBy("customer_id").agg(*measures.purchase_dates())
        valid_df = valid_df.unionByName(
            stale_df.join(date_ranges, "customer_id", "left")
        )
    return valid_df.drop("doubtful")


def lifetime_metrics(totals: DataFrame, as_of: date) -> DataFrame:
    """Compute the same columns as ``gold.compute_lifetime_metrics`` from buyer totals instead of sales lines."""
    return totals.select(
        "customer_id",
        col("orders").alias("lifetime_orders"),
        col("revenue").alias("lifetime_revenue"),
        rounded_ratio(col("revenue"), col("lines"), 2).alias("avg_order_value"),
        *_PURCHASE_DATE_COLUMNS,
        elapsed_days("last_purchase_date", as_of).alias("days_since_last_purchase"),
        rounded_ratio(col("online_lines") * 100, col("lines"), 1).alias("online_pct"),
    )
