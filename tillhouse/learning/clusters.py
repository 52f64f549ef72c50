"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    greatest,
    inline,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.learning.fitting import training_set
from tillhouse.reports.customers import rfm_measures
from tillhouse.scratch import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")

_MODEL_SCHEMA = "array<struct<cluster long, centre array<double>, mean array<double>, scale array<double>>>"


def compute_rfm(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM measures per customer. Recency is clamped to 0 for future-dated purchases."""
    return materialize(
        rfm_measures(lines, as_of).withColumn(
            "recency_days", greatest("recency_days", lit(0))
        )
    )


def train(rfm: DataFrame, num_clusters: int = 6, seed: int = 0) -> DataFrame:
    """Fit k-means and return each cluster's centroid, with the mean and scale that standardise the log features.

    Clusters are numbered in ascending order of monetary value.
    """
    stats = rfm.agg(
        *(
            array(*(agg_fn(log1p(name)) for name in RFM_COLUMNS))
            for agg_fn in (avg, stddev_pop)
        )
    )
    means, stddevs = stats.first()
    scales = [1 / stddev if stddev and stddev > 1e-12 else 0.0 for stddev in stddevs]
    points = rfm.select(
        "customer_id", array(*_standardise_features(means, scales)).alias("point")
    )
    with training_set(points, ["customer_id"]) as (train_df, count):
        kmeans = KMeans(k=num_clusters, maxIter=100, tol=1e-2, seed=seed)
        vectors = train_df.withColumn("features", array_to_vector(col("point")))
        centroids = kmeans.fit(vectors).clusterCenters() if count else []
    sorted_centroids = sorted(
        (centroid.tolist() for centroid in centroids),
        key=lambda centroid: centroid[::-1],
    )
    model_rows = array(
        *(
            struct(*map(lit, (cluster_id, centroid, means, scales)))
            for cluster_id, centroid in enumerate(sorted_centroids)
        )
    )
    return rfm.sparkSession.range(1, numPartitions=1).select(
        inline(model_rows.cast(_MODEL_SCHEMA))
    )


def score(model: DataFrame, rfm: DataFrame) -> DataFrame:
    """Assign each customer to the cluster with the nearest centroid."""

    def squared_distance(row) -> Column:
        return sum(
            (value - coord) ** 2
            for value, coord in zip(
                _standardise_features(row.mean, row.scale), row.centre
            )
        )

    model_rows = model.collect()
    candidates = [
        struct(
            squared_distance(row).alias("distance"), lit(row.cluster).alias("cluster")
        )
        for row in model_rows
    ]
    nearest_cluster = array_min(array(*candidates))["cluster"] if candidates else lit(0)
    return rfm.withColumn("cluster", nearest_cluster.cast("long"))


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (log1p(name) - lit(mean)) * scale
        for name, mean, scale in zip(RFM_COLUMNS, means, scales)
    ]
