"""Seven-day stockout prediction for in-stock store-product pairs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lag,
    lit,
    log,
    log1p,
    unix_date,
)

from tillhouse.learning import fitting
from tillhouse.reports.inventory import STORE_PRODUCT_KEY

HORIZON_DAYS = 7
MEMORY_DAYS = 21


def train(
    snapshots: DataFrame, cutoff: date, memory_days: int = MEMORY_DAYS
) -> DataFrame:
    """Fit a logistic regression on snapshots whose seven-day outcome is known by the cutoff."""
    history = _build_snapshot_history(
        snapshots.filter(col("snapshot_date") <= cutoff), memory_days
    )
    examples = history.filter(col("snapshot_date") <= cutoff - timedelta(HORIZON_DAYS))
    return fitting.fit_logistic_regression(
        examples, [*STORE_PRODUCT_KEY, "snapshot_date"], _features(), col("ran_out")
    )


def score(
    model: DataFrame, snapshots: DataFrame, cutoff: date, memory_days: int = MEMORY_DAYS
) -> DataFrame:
    """Predict the seven-day stockout probability for each store-product pair in stock on the cutoff date."""
    probability = fitting.predicted_probability(model, _features())
    recent_snapshots = snapshots.filter(
        col("snapshot_date").between(cutoff - timedelta(memory_days), cutoff)
    )
    in_stock = _build_snapshot_history(recent_snapshots, memory_days).filter(
        col("snapshot_date") == cutoff
    )
    return in_stock.select(
        *STORE_PRODUCT_KEY, "stock_on_hand", probability.alias("stockout_probability")
    )


def _build_snapshot_history(snapshots: DataFrame, memory_days: int) -> DataFrame:
    """Return in-stock snapshots with rolling features and a stockout label based on the available later snapshots."""
    snapshot_date = col("snapshot_date")
    stock = col("stock_on_hand").cast("double")
    series_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(
        unix_date(snapshot_date)
    )
    lookback_window = series_window.rangeBetween(1 - memory_days, 0)
    horizon_window = series_window.rangeBetween(1, HORIZON_DAYS)
    stock_decrease = greatest(lag(stock).over(series_window) - stock, lit(0.0))
    return (
        snapshots.withColumn("fall", stock_decrease)
        .withColumns(
            {
                "daily_use": avg("fall").over(lookback_window),
                "largest_fall": F.max("fall").over(lookback_window),
                "share_out": avg((stock == 0).cast("double")).over(lookback_window),
                "ran_out": count_if(stock == 0).over(horizon_window) > 0,
            }
        )
        .filter(stock > 0)
    )


def _features() -> dict[str, Column]:
    stock = col("stock_on_hand").cast("double")
    return {
        "log_stock": log(stock),
        "log_daily_use": log(col("daily_use") + 0.05),
        "log_largest_fall": log1p("largest_fall"),
        "log_reorder_point": log1p(greatest("reorder_point", lit(0))),
        "share_out": col("share_out"),
        "is_low": col("is_below_reorder_point").cast("double"),
        "is_on_order": (col("stock_on_order") > 0).cast("double"),
    }
