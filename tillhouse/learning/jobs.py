"""Jobs that train a model on the bronze layer at ``source``, save it and score with it.

If ``retrain`` is false, they use the model already saved in ``target``. Data dated after ``cutoff`` is
ignored, so a past cutoff can be used for backtesting. Given a built ``warehouse``, they read its fact
tables instead of recomputing them. ``memory`` and ``memory_days`` set the feature lookback windows;
a saved model must be scored with the same values it was trained with.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillhouse import settings
from tillhouse.functions.text import is_non_empty
from tillhouse.learning import (
    categories,
    clusters,
    customers,
    demand,
    recommendations,
    stockouts,
)
from tillhouse.models.layers import Layers
from tillhouse.models.warehouse import Warehouse
from tillhouse.scratch import materialize
from tillhouse.sources.tables import TableLayout


def predict_churn(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = settings.CUSTOMER_CUTOFF,
    retrain: bool = True,
    warehouse: str | None = None,
    memory_days: int = customers.LOOKBACK_DAYS,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days from the cutoff."""
    daily_revenue = customers.aggregate_daily_revenue(
        Layers.over(spark, source, warehouse=warehouse).lines(), cutoff
    )
    train_fn = partial(customers.train_churn, daily_revenue, cutoff, memory_days)
    model = _load_or_train_model(Warehouse(spark, target), "churn", retrain, train_fn)
    return customers.score_churn(model, daily_revenue, cutoff, memory_days)


def predict_customer_value(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = settings.CUSTOMER_CUTOFF,
    retrain: bool = True,
    warehouse: str | None = None,
    memory_days: int = customers.LOOKBACK_DAYS,
) -> DataFrame:
    """Predict each customer's revenue in the 90 days from the cutoff."""
    daily_revenue = customers.aggregate_daily_revenue(
        Layers.over(spark, source, warehouse=warehouse).lines(), cutoff
    )
    train_fn = partial(customers.train_value, daily_revenue, cutoff, memory_days)
    model = _load_or_train_model(
        Warehouse(spark, target), "customer_value", retrain, train_fn
    )
    return customers.score_value(model, daily_revenue, cutoff, memory_days)


def cluster_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = settings.AS_OF,
    retrain: bool = True,
    warehouse: str | None = None,
) -> DataFrame:
    """Segment customers into six clusters using k-means on RFM measures instead of fixed thresholds."""
    rfm = clusters.compute_rfm(
        Layers.over(spark, source, warehouse=warehouse).by_order().lines(), as_of
    )
    return clusters.score(
        _load_or_train_model(
            Warehouse(spark, target), "clusters", retrain, lambda: clusters.train(rfm)
        ),
        rfm,
    )


def forecast_store_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = settings.DEMAND_CUTOFF,
    retrain: bool = True,
    warehouse: str | None = None,
    memory: demand.LookbackWindows = demand.LookbackWindows(),
) -> DataFrame:
    """Forecast four weeks of daily units per store and category, overwriting this cutoff's output partition."""
    layers = Layers.over(spark, source, warehouse=warehouse)
    target_warehouse = Warehouse(spark, target)
    units = demand.daily_units(layers.lines(), layers.dim_product(), cutoff)
    model = _load_or_train_model(
        target_warehouse,
        "demand",
        retrain,
        partial(demand.train, units, cutoff, memory),
    )
    forecast = demand.score(model, units, cutoff, memory)
    table = target_warehouse.table(
        "demand_forecast", TableLayout(day="cutoff", cluster_by=demand.SERIES_KEYS)
    )
    table.replace_partitions(
        forecast.withColumn("cutoff", lit(cutoff)), {cutoff.isoformat()}
    )
    return table.read({cutoff.isoformat()}).drop("cutoff")


def predict_stockouts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = settings.STOCK_CUTOFF,
    retrain: bool = True,
    warehouse: str | None = None,
    memory_days: int = stockouts.MEMORY_DAYS,
) -> DataFrame:
    """Predict the seven-day stockout probability for each store-product pair in stock on the cutoff date."""
    snapshots = Layers.over(spark, source, warehouse=warehouse).fct_inventory()
    train_fn = partial(stockouts.train, snapshots, cutoff, memory_days)
    model = _load_or_train_model(
        Warehouse(spark, target), "stockouts", retrain, train_fn
    )
    return stockouts.score(model, snapshots, cutoff, memory_days)


def recommend_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = settings.CUSTOMER_CUTOFF,
    warehouse: str | None = None,
    groups: int = recommendations.NUM_CLUSTERS,
) -> DataFrame:
    """Recommend ten unpurchased products per customer from similar customers' purchases, and save the result."""
    purchases = recommendations.purchases_before(
        Layers.over(spark, source, warehouse=warehouse).lines(), cutoff
    )
    recommended_products = recommendations.score(
        recommendations.train(purchases, groups), purchases
    )
    return Warehouse(spark, target).store("recommendations", recommended_products)


def fill_product_categories(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    retrain: bool = True,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict categories for unlabelled products and for a holdout set used to measure accuracy."""
    catalogue = Layers.over(spark, source, warehouse=warehouse).dim_product()
    products = materialize(
        catalogue.select("product_id", "product_name", "brand", "category_l1")
    )
    is_labelled = is_non_empty("category_l1")
    is_training_row = is_labelled & ~col("product_id").endswith("0")
    model = _load_or_train_model(
        Warehouse(spark, target),
        "categories",
        retrain,
        lambda: categories.train(products.filter(is_training_row)),
    )
    products_to_score = products.filter(~is_training_row)
    known_labels = products_to_score.select(
        "product_id", when(is_labelled, col("category_l1")).alias("known_category")
    )
    return known_labels.join(categories.score(model, products_to_score), "product_id")


def _load_or_train_model(
    warehouse: Warehouse, name: str, retrain: bool, train_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Train and save a new model if ``retrain`` is true; otherwise load the saved model."""
    return (
        warehouse.store(f"models/{name}", train_fn())
        if retrain
        else warehouse.read(f"models/{name}")
    )
