"""Tests for the ML models on post-cutoff holdout data and on inputs too small for training."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from tests.support import (
    assert_same_rows,
    data_folder,
    write_bronze_tables,
    records,
    sql_table,
    values,
)
from tillhouse import settings, specs
from tillhouse.learning import jobs, recommendations
from tillhouse.models.warehouse import Warehouse
from tillhouse.sources.schemas import TABLES

MODELS = [
    jobs.predict_churn,
    jobs.predict_customer_value,
    jobs.cluster_customers,
    jobs.forecast_store_demand,
    jobs.predict_stockouts,
    jobs.fill_product_categories,
]


@pytest.fixture(scope="module")
def source():
    return data_folder("sf0.1")


@pytest.fixture(scope="module")
def purchases(source):
    lines = sql_table(source, specs.build_query("dated_purchases")).to_pandas()
    return lines.assign(amount=lines.total_amount.astype(float))


def within(df, column, start, days):
    return df[(df[column] >= start) & (df[column] < start + timedelta(days))]


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_customer_clusters_have_low_within_cluster_variance(spark, source):
    customers = jobs.cluster_customers(spark, source).toPandas()
    features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.cluster).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == customers.cluster).mean() >= 0.98
    assert (
        squared_distances[customers.index, customers.cluster].sum()
        <= 0.3 * (features.values**2).sum()
    )


def test_forecast_overwrites_only_rows_with_same_cutoff(spark, tmp_path, messy_bronze):
    cutoffs = [settings.DEMAND_CUTOFF, settings.AS_OF, settings.DEMAND_CUTOFF]
    row_counts = [
        jobs.forecast_store_demand(spark, messy_bronze, str(tmp_path), cutoff).count()
        for cutoff in cutoffs
    ]
    assert (
        Warehouse(spark, str(tmp_path)).read("demand_forecast").count()
        == row_counts[1] + row_counts[2]
    )


def test_recommends_all_unpurchased_products_in_small_catalog(spark, tmp_path):
    products_by_customer = {
        "C1": ["P1", "P2", "P3"],
        "C2": ["P1", None],
        "C3": ["P2", "P1"],
        "": ["P9"],
    }
    day = settings.CUSTOMER_CUTOFF - timedelta(1)
    lines = [
        {
            "transaction_id": f"T{customer}",
            "customer_id": customer,
            "product_id": product,
            "transaction_date": day,
        }
        | {"quantity": 1, "total_amount": 1}
        for customer, products in products_by_customer.items()
        for product in products
    ]
    recommendations_df = jobs.recommend_products(
        spark, write_bronze_tables(tmp_path, raw_transactions=lines)
    )
    assert values(recommendations_df) == [
        ("C2", 1, "P2"),
        ("C2", 2, "P3"),
        ("C3", 1, "P3"),
    ]


def test_recommender_centroid_size_is_bounded_for_large_catalog(spark, monkeypatch):
    original_fit, models = KMeans.fit, []
    monkeypatch.setattr(
        KMeans, "fit", lambda *args: models.append(original_fit(*args)) or models[-1]
    )
    purchases_df = spark.range(30_000, numPartitions=2).selectExpr(
        "string(id % 40) customer_id", "string(id) product_id"
    )
    assert values(recommendations.train(purchases_df), "bought") == [(750,)] * 40
    assert (
        sum(centroid.nbytes for centroid in models[0].clusterCenters()) <= 16 * 1024**2
    )


def test_category_prediction_meets_holdout_accuracy_threshold(spark, source):
    holdout = (
        jobs.fill_product_categories(spark, source)
        .toPandas()
        .dropna(subset="known_category")
    )
    assert holdout.product_id.str.endswith("0").all()
    assert (holdout.known_category == holdout.predicted_category).mean() > 0.85


@pytest.mark.parametrize("job", MODELS)
def test_saved_model_scores_messy_rows_without_retraining(
    spark, tmp_path, messy_bronze, job
):
    predictions = records(job(spark, messy_bronze, str(tmp_path)))
    model_commits = sorted(tmp_path.glob("models/*/_commits/*.json"))
    assert_same_rows(
        records(job(spark, messy_bronze, str(tmp_path), retrain=False)), predictions
    )
    assert (
        len(model_commits) == 1
        and sorted(tmp_path.glob("models/*/_commits/*.json")) == model_commits
    )
    for row in predictions:
        for name, value in row.items():
            if name.endswith(("_probability", "predicted_revenue", "forecast_units")):
                assert 0 <= value <= (1 if name.endswith("_probability") else 1e9)


@pytest.mark.parametrize("job", [*MODELS, jobs.recommend_products])
def test_empty_history_returns_no_rows(spark, empty_bronze, job):
    assert job(spark, empty_bronze).isEmpty()
