"""Helpers for fitting MLlib models and applying their coefficients as plain column expressions."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, inline, lit, struct

from tillhouse.scratch import materialize
from tillhouse.session import cached

INTERCEPT = "intercept"

_EXAMPLES_PER_TASK = 20_000
_RIDGE = 1e-3


@contextmanager
def training_set(
    examples: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the examples, cached for iterative training, and their row count.

    Partitioning and sort order depend only on the data, so a seeded fit is reproducible, and
    a lost partition is recomputed identically from the materialized copy.
    """
    materialized = materialize(examples)
    count = materialized.count()
    with cached(
        materialized.repartition(
            count // _EXAMPLES_PER_TASK + 1, *keys
        ).sortWithinPartitions(*keys)
    ) as train_df:
        yield train_df, count


def fit_logistic_regression(
    examples: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
    label: Column,
) -> DataFrame:
    """Fit a logistic regression on a boolean label. Fall back to the smoothed base rate if only one class occurs."""
    prepared = examples.select(
        *keys, _as_array(features), label.cast("double").alias("label")
    )
    with training_set(prepared, keys) as (train_df, count):
        positive_count = train_df.filter(col("label") > 0).count()
        if positive_count in (0, count):
            fallback_weights = {
                INTERCEPT: math.log((positive_count + 1) / (count - positive_count + 1))
            }
            return _create_weights_df(
                examples.sparkSession, fallback_weights, fitted=False
            )
        model = LogisticRegression(regParam=_RIDGE, tol=1e-5).fit(
            _with_vectors(train_df)
        )
    weights = {INTERCEPT: model.intercept, **dict(zip(features, model.coefficients))}
    return _create_weights_df(examples.sparkSession, weights, fitted=True)


def fit_linear_regression(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    sample_weight: Column,
    fallback_feature: str,
) -> DataFrame:
    """Fit weighted least squares without an intercept. If the label is constant, predict ``fallback_feature``."""
    prepared = examples.select(
        _as_array(features),
        label.cast("double").alias("label"),
        sample_weight.alias("weight"),
    )
    train_df = materialize(prepared)
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return _create_weights_df(
            examples.sparkSession, {fallback_feature: 1.0}, fitted=False
        )
    regression = LinearRegression(
        fitIntercept=False, regParam=_RIDGE, weightCol="weight", solver="normal"
    )
    weights = dict(zip(features, regression.fit(_with_vectors(train_df)).coefficients))
    return _create_weights_df(examples.sparkSession, weights, fitted=True)


def predicted_probability(model: DataFrame, features: Mapping[str, Column]) -> Column:
    """Return the probability predicted by a model from ``fit_logistic_regression``."""
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def predicted_amount(model: DataFrame, features: Mapping[str, Column]) -> Column:
    """Return the amount predicted by a model from ``fit_linear_regression``, floored at 0."""
    return greatest(_linear_predictor(model, features), lit(0.0))


def _linear_predictor(model: DataFrame, features: Mapping[str, Column]) -> Column:
    terms = {INTERCEPT: lit(1.0), **features}
    return sum(
        (
            terms[term] * weight
            for term, weight in sorted(model.select("term", "weight").collect())
        ),
        lit(0.0),
    )


def _as_array(features: Mapping[str, Column]) -> Column:
    return array(*(feature.cast("double") for feature in features.values())).alias(
        "features"
    )


def _with_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))


def _create_weights_df(
    spark: SparkSession, weights: Mapping[str, float], fitted: bool
) -> DataFrame:
    """Build the model table. ``is_fitted`` is false when fitting was not possible and a fallback is used."""
    rows = (
        struct(lit(term).alias("term"), lit(float(weights[term])).alias("weight"))
        for term in weights
    )
    return spark.range(1, numPartitions=1).select(
        inline(array(*rows)), lit(fitted).alias("is_fitted")
    )
