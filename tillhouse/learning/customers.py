"""Customer churn and revenue prediction over a 90-day horizon.

Both models train on the latest 90 days with known outcomes: features are computed as of 90 days
before the cutoff, and labels come from purchases between that date and the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from tillhouse.functions import measures
from tillhouse.functions.dates import elapsed_days
from tillhouse.functions.money import coalesce_zero, total
from tillhouse.learning import fitting
from tillhouse.reports.customers import dated_purchases
from tillhouse.scratch import materialize

HORIZON_DAYS = 90

# Default lookback window. Older purchases add little signal and would cause feature drift at later cutoffs.
LOOKBACK_DAYS = 240

# Errors are measured relative to a customer's spend plus this offset, so no single account dominates the fit.
_SMALL_SPEND = 1000.0


def aggregate_daily_revenue(lines: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate daily revenue per customer before the cutoff and materialize it for training and scoring."""
    history = dated_purchases(lines).filter(col("transaction_date") < cutoff)
    return materialize(
        history.groupBy("customer_id", "transaction_date").agg(
            measures.revenue().alias("revenue")
        )
    )


def train_churn(
    days: DataFrame, cutoff: date, memory_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Fit a logistic regression for churn, defined as no purchase in the next 90 days."""
    examples = _build_training_examples(days, cutoff, memory_days)
    return fitting.fit_logistic_regression(
        examples, ["customer_id"], _churn_features(memory_days), isnull("next_revenue")
    )


def score_churn(
    model: DataFrame, days: DataFrame, cutoff: date, memory_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days from the cutoff."""
    probability = fitting.predicted_probability(model, _churn_features(memory_days))
    profiles = _build_customer_profiles(days, cutoff, memory_days)
    return profiles.select(
        "customer_id", "recency_days", probability.alias("churn_probability")
    )


def train_value(
    days: DataFrame, cutoff: date, memory_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Fit a linear regression for a customer's revenue in the next 90 days."""
    examples = _build_training_examples(days, cutoff, memory_days)
    features = _value_features()
    sample_weight = F.pow(1 + features["usual_revenue"] / _SMALL_SPEND, -2)
    return fitting.fit_linear_regression(
        examples,
        features,
        coalesce_zero("next_revenue"),
        sample_weight,
        "usual_revenue",
    )


def score_value(
    model: DataFrame, days: DataFrame, cutoff: date, memory_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Predict each customer's revenue for the 90 days from the cutoff, alongside actuals for the prior 90 days."""
    prediction = fitting.predicted_amount(model, _value_features())
    profiles = _build_customer_profiles(days, cutoff, memory_days)
    return profiles.select(
        "customer_id", "prior_revenue", prediction.alias("predicted_revenue")
    )


def _build_training_examples(
    days: DataFrame, cutoff: date, memory_days: int
) -> DataFrame:
    return _build_customer_profiles(days, cutoff - timedelta(HORIZON_DAYS), memory_days)


def _build_customer_profiles(
    days: DataFrame, as_of: date, memory_days: int
) -> DataFrame:
    """Build point-in-time features and subsequent revenue for customers with a purchase before ``as_of``."""
    days_ago = elapsed_days("transaction_date", as_of)
    revenue = col("revenue")
    is_recent = days_ago.between(1, HORIZON_DAYS)
    in_lookback = days_ago.between(1, memory_days)
    profiles = days.groupBy("customer_id").agg(
        F.min(when(days_ago > 0, days_ago)).alias("recency_days"),
        least(F.max(days_ago), lit(memory_days)).alias("known_days"),
        count_if(is_recent).alias("recent_visits"),
        count_if(in_lookback).alias("visits"),
        coalesce_zero(total(when(is_recent, revenue))).alias("prior_revenue"),
        coalesce_zero(total(when(in_lookback, revenue))).alias("revenue"),
        total(when(days_ago <= 0, revenue)).alias("next_revenue"),
    )
    return profiles.filter(isnotnull("recency_days"))


def _churn_features(memory_days: int) -> dict[str, Column]:
    idle_days = least("recency_days", lit(memory_days))
    return {
        "idle_days": idle_days,
        "log_idle_days": log(idle_days),
        "log_known_days": log("known_days"),
        "log_visits": log1p("visits"),
        "log_recent_visits": log1p("recent_visits"),
        "log_visits_missed": log1p(idle_days * col("visits") / col("known_days")),
    }


def _value_features() -> dict[str, Column]:
    horizon_scale = HORIZON_DAYS / greatest("known_days", lit(HORIZON_DAYS))
    baseline_revenue = col("revenue").cast("double") * horizon_scale
    recency_decay = exp(-col("recency_days") / HORIZON_DAYS)
    return {
        "usual_revenue": baseline_revenue,
        "warm_revenue": baseline_revenue * recency_decay,
        "warm_visits": col("visits") * horizon_scale * recency_decay,
        "warmth": recency_decay,
    }
