"""Naive Bayes classifier that predicts a product's top-level category from its name and brand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from tillhouse.functions.measures import row_count
from tillhouse.operators.joins import lookup_join

# Fallback token added to every product, so one with no known tokens gets the most frequent category.
_ANY_PRODUCT = ""

# Pseudo-count that smooths each token's category distribution towards the prior.
_SMOOTHING = 2.0


def train(labelled_products: DataFrame) -> DataFrame:
    """Compute the log evidence and the category's log prior for each observed (token, category) pair."""
    category_counts = labelled_products.groupBy("category_l1").agg(
        row_count().alias("size")
    )
    total_count = F.sum("size").over(Window.partitionBy(lit(0)))
    priors = category_counts.select(
        "category_l1", (col("size") / total_count).alias("prior")
    )
    token_counts = (
        labelled_products.select("category_l1", explode(_tokens()).alias("token"))
        .groupBy("category_l1", "token")
        .count()
    )
    majority_category = priors.orderBy(desc("prior"), "category_l1").limit(1)
    fallback = majority_category.select("category_l1", lit(_ANY_PRODUCT), lit(0))
    return lookup_join(
        token_counts.union(fallback), priors, ["category_l1"], "inner"
    ).select(
        "token",
        "category_l1",
        log1p(col("count") / (_SMOOTHING * col("prior"))).alias("evidence"),
        log("prior").alias("log_prior"),
    )


def score(model: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``predicted_category`` for each product. It is null only if the model has no categories."""
    tokens = products.select(
        "product_id", explode(array_append(_tokens(), _ANY_PRODUCT)).alias("token")
    )
    return (
        lookup_join(tokens, model, ["token"])
        .groupBy("product_id", "category_l1")
        .agg(F.round(F.sum("evidence") + F.max("log_prior"), 9).alias("score"))
        .groupBy("product_id")
        .agg(
            F.max(struct("score", "category_l1"))["category_l1"].alias(
                "predicted_category"
            )
        )
    )


def _tokens() -> Column:
    """Tokenize the product name, remove brand words and append the brand as a single token."""

    def extract_words(column: str) -> Column:
        return regexp_extract_all(
            lower(coalesce(column, lit(""))), lit(r"([\p{L}\p{M}\p{N}]+)")
        )

    brand_token = concat_ws(":", lit("brand"), "brand")
    return array_append(
        array_except(extract_words("product_name"), extract_words("brand")), brand_token
    )
