"""Daily demand forecasting per store and category over a four-week horizon.

A single series is too sparse to estimate day-of-week and seasonal effects, so these are estimated
chain-wide. A regression on the four weeks before the cutoff then fits weights for a series' one-week,
four-week and eight-week averages.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from tillhouse.functions import measures
from tillhouse.functions.dates import elapsed_days
from tillhouse.functions.text import is_non_empty
from tillhouse.learning import fitting
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

SERIES_KEYS = ("store_id", "category_l1")
HORIZON_DAYS = 28


@dataclass(frozen=True)
class LookbackWindows:
    """Window lengths for a series' three trailing averages (levels) and the seasonal period, in days."""

    short_days: int = 7
    medium_days: int = 28
    long_days: int = 56
    season_days: int = 52 * 7

    def levels(self) -> dict[str, int]:
        """Map each level's column name to its window length in days."""
        return {
            "short_level": self.short_days,
            "medium_level": self.medium_days,
            "long_level": self.long_days,
        }


# Pseudo-count of units sold at the average rate, which shrinks seasonal factors towards 1.
_PRIOR_UNITS = 50


def daily_units(lines: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate daily units sold per series before the cutoff. Days without sales are omitted."""
    history = drop_null_keys(lines, "store_id").filter(col("transaction_date") < cutoff)
    categories = products.filter(is_non_empty("category_l1")).select(
        "product_id", "category_l1"
    )
    sales = lookup_join(history, categories, ["product_id"], "inner")
    return materialize(
        sales.groupBy(*SERIES_KEYS, "transaction_date").agg(
            measures.units().alias("units")
        )
    )


def train(
    units: DataFrame, cutoff: date, memory: LookbackWindows = LookbackWindows()
) -> DataFrame:
    """Fit weights for the trailing averages, using the four weeks before the cutoff as the target period."""
    forecast_inputs = _build_forecast_inputs(
        units, cutoff - timedelta(HORIZON_DAYS), memory
    )
    sample_weight = 1 / (1 + col("long_level"))
    return fitting.fit_linear_regression(
        forecast_inputs,
        _features(memory),
        col("actual_units"),
        sample_weight,
        "medium_level",
    )


def score(
    model: DataFrame,
    units: DataFrame,
    cutoff: date,
    memory: LookbackWindows = LookbackWindows(),
) -> DataFrame:
    """Forecast the 28 days from the cutoff, alongside a naive baseline that repeats the last week."""
    forecast = fitting.predicted_amount(model, _features(memory))
    forecast_inputs = _build_forecast_inputs(units, cutoff, memory)
    return forecast_inputs.select(
        *SERIES_KEYS, "forecast_date", "naive_units", forecast.alias("forecast_units")
    )


def _features(memory: LookbackWindows) -> dict[str, Column]:
    return {level: col(level) * col("day_factor") for level in memory.levels()}


def _build_forecast_inputs(
    units: DataFrame, origin: date, memory: LookbackWindows
) -> DataFrame:
    """Build one row per active series and forecast day, with features computed from data before ``origin``."""
    offset = elapsed_days(origin, "transaction_date")
    factors = _compute_seasonal_factors(units, origin, memory)
    levels = memory.levels()
    units_in_window = units.filter(
        offset.between(-memory.long_days, HORIZON_DAYS - 1)
    ).withColumn("offset", offset)
    offset, adjusted_units = col("offset"), col("units") / col("day_factor")
    series = (
        units_in_window.join(factors, "offset")
        .groupBy(*SERIES_KEYS)
        .agg(
            map_from_entries(collect_list(struct("offset", "units"))).alias("sold"),
            *(
                F.sum(when(offset.between(-days, -1), adjusted_units / days)).alias(
                    name
                )
                for name, days in levels.items()
            ),
        )
        .filter(isnotnull("long_level"))
        .fillna(0.0, list(levels))
    )
    forecast_days = series.withColumn(
        "offset", explode(sequence(lit(0), lit(HORIZON_DAYS - 1)).cast("array<long>"))
    )
    return forecast_days.join(factors, "offset").withColumns(
        {
            "forecast_date": date_add(lit(origin), offset.cast("int")),
            "naive_units": coalesce(try_element_at("sold", offset % 7 - 7), lit(0)),
            "actual_units": coalesce(try_element_at("sold", offset), lit(0)),
        }
    )


def _compute_seasonal_factors(
    units: DataFrame, origin: date, memory: LookbackWindows
) -> DataFrame:
    """Compute a chain-wide factor for each day around ``origin`` from its weekday and the same week last year.

    The window partitions are small: one row per day over a seasonal period plus the longest lookback.
    """
    min_offset = -memory.season_days - memory.long_days - 3
    offset = col("offset")
    units_sold = col("units")
    chain_totals = units.groupBy(
        elapsed_days(origin, "transaction_date").alias("offset")
    ).agg(F.sum("units").alias("units"))
    calendar = units.sparkSession.range(min_offset, HORIZON_DAYS, numPartitions=1).toDF(
        "offset"
    )
    daily_totals = calendar.join(chain_totals.filter(offset < 0), "offset", "left")

    global_window = Window.partitionBy(lit(0))
    weekday_window = Window.partitionBy(pmod(offset, lit(7)))
    last_year_window = global_window.orderBy(offset).rangeBetween(
        -memory.season_days - 3, -memory.season_days + 3
    )
    avg_units = avg(units_sold).over(global_window)

    def compute_factor(window: Window) -> Column:
        expected_units = count(units_sold).over(window) * avg_units
        return coalesce(
            (F.sum(units_sold).over(window) + _PRIOR_UNITS)
            / (expected_units + _PRIOR_UNITS),
            lit(1.0),
        )

    factors = daily_totals.select(
        offset,
        (compute_factor(weekday_window) * compute_factor(last_year_window)).alias(
            "day_factor"
        ),
    )
    return factors.filter(offset >= -memory.long_days)
