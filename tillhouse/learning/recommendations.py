"""Cluster-based product recommendations.

Customers are clustered by purchase history and recommended the most popular products in their cluster.
The cost is linear in the number of purchases: no customer is scored against the full catalogue, and
there are no pairwise customer or product comparisons.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from tillhouse.functions.measures import row_count
from tillhouse.learning.fitting import training_set
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.reports.customers import dated_purchases
from tillhouse.scratch import materialize

_PURCHASE_KEYS = ["customer_id", "product_id"]

NUM_CLUSTERS = 32

# Hash buckets allocated per product, to keep collisions rare.
_DIMENSIONS_PER_PRODUCT = 4

# Centroids are dense and held by the driver and every task, so their total size is capped (16 MB). Larger
# catalogues get more hash collisions, but every purchase still counts and rankings use exact product ids.
_MAX_CENTROID_VALUES = 2**21

# Sentinel cluster id for the global ranking, which sorts last and pads cluster rankings that are too short.
_ALL_CUSTOMERS = 2**31 - 1


def purchases_before(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return the distinct (customer, product) purchases before the cutoff."""
    history = drop_null_keys(dated_purchases(lines), "product_id").filter(
        col("transaction_date") < cutoff
    )
    return materialize(history.select(*_PURCHASE_KEYS).distinct())


def train(
    purchases: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Fit IDF-weighted cosine k-means and return each customer's cluster (``taste``) and product count (``bought``)."""
    num_products = purchases.select("product_id").distinct().count()
    product_hashes = sort_array(collect_list(xxhash64("product_id"))).alias("slots")
    customers = purchases.groupBy("customer_id").agg(
        row_count().alias("bought"), product_hashes
    )
    with training_set(customers, ["customer_id"]) as (train_df, count):
        k = min(num_clusters, count)
        if k < 2:
            return materialize(
                train_df.select("customer_id", "bought", lit(0).alias("taste"))
            )
        num_features = min(
            _DIMENSIONS_PER_PRODUCT * num_products, _MAX_CENTROID_VALUES // k
        )
        hashed_df = HashingTF(
            numFeatures=num_features, binary=True, inputCol="slots", outputCol="owned"
        ).transform(train_df)
        idf_weights = IDF(inputCol="owned").fit(hashed_df).idf + 0.01
        vectors = ElementwiseProduct(
            scalingVec=idf_weights, inputCol="owned", outputCol="features"
        ).transform(hashed_df)
        kmeans = KMeans(
            k=k,
            distanceMeasure="cosine",
            initMode="random",
            maxIter=15,
            seed=seed,
            predictionCol="taste",
        )
        return materialize(
            kmeans.fit(vectors)
            .transform(vectors)
            .select("customer_id", "bought", "taste")
        )


def score(
    customer_clusters: DataFrame, purchases: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, ranked by buyer count in their cluster, then overall.

    A customer who bought n products excludes at most n from a ranking, so its first n + ``top_n`` entries
    are always enough. The global ranking is added only when the cluster's ranking is shorter than that.
    """
    cluster_counts = (
        lookup_join(purchases, customer_clusters, ["customer_id"], "inner")
        .groupBy("taste", "product_id")
        .count()
    )
    buyer_counts = cluster_counts.groupingSets(
        [["taste", "product_id"], ["product_id"]], "taste", "product_id"
    ).agg(F.sum("count").alias("buyers"))
    total_buyers = F.max("buyers").over(Window.partitionBy("product_id"))
    popularity = buyer_counts.withColumn("overall", total_buyers).fillna(
        _ALL_CUSTOMERS, "taste"
    )
    sort_order = [asc("taste"), desc("buyers"), desc("overall"), asc("product_id")]
    rankings = materialize(
        with_running_totals(popularity, sort_order, {"place": lit(1)}).select(
            "taste", "product_id", "place"
        )
    )

    rank_bounds = materialize(
        rankings.groupBy("taste").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
    )
    num_candidates = col("bought") + top_n
    cluster_ranges = lookup_join(customer_clusters, rank_bounds, ["taste"], "inner")
    fallback_customers = cluster_ranges.filter(
        col("last") - col("first") + 1 < num_candidates
    ).select("customer_id", "bought")
    candidate_ranges = cluster_ranges.unionByName(
        lookup_join(
            fallback_customers.withColumn("taste", lit(_ALL_CUSTOMERS)),
            rank_bounds,
            ["taste"],
            "inner",
        )
    )
    candidate_ranks = sequence(
        "first", least(col("first") + num_candidates - 1, "last")
    )
    candidates = lookup_join(
        candidate_ranges.select("customer_id", explode(candidate_ranks).alias("place")),
        rankings,
        ["place"],
        "inner",
    )

    unpurchased = (
        candidates.select(*_PURCHASE_KEYS, "place")
        .union(purchases.withColumn("place", lit(0)))
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.min("place").alias("place"))
        .filter(col("place") > 0)
    )
    ranked = unpurchased.withColumn(
        "position",
        row_number().over(Window.partitionBy("customer_id").orderBy("place")),
    )
    return ranked.filter(col("position") <= top_n).select(
        "customer_id", col("position").cast("long"), "product_id"
    )
