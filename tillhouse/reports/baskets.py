"""Market basket analysis: which products are bought in the same order.

Counts are exact for baskets of any size, but large baskets are never collected into one row or paired in one task.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.measures import orders, row_count
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import LINE_KEY

BASKET, ITEM = LINE_KEY

# Baskets with more products than this are treated as large and split into blocks of about this size for pairing.
BLOCK_SIZE = 256

# Maximum number of large baskets per product that skip pair generation and are counted by lookup instead.
_MAX_UNPAIRED_BASKETS = 4


def materialize_basket_items(lines: DataFrame) -> DataFrame:
    """Materialize the products of each order, since itemset mining reads them repeatedly."""
    return materialize(drop_null_keys(lines, ITEM).select(BASKET, ITEM))


def find_product_pairs(
    items: DataFrame, min_orders: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence in both directions and lift."""
    frequent = _filter_frequent_items(items, min_orders)
    pairs = _with_order_counts(
        _find_frequent_pairs(
            lookup_join(items, frequent, [ITEM], "semi"), min_orders, block_size
        ),
        frequent,
    )
    pair_orders, orders_a, orders_b = (
        col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": pair_orders / orders_a,
            "confidence_b_to_a": pair_orders / orders_b,
            "lift": pair_orders * items.agg(orders()).scalar() / (orders_a * orders_b),
        }
    )


def find_frequent_itemsets(
    items: DataFrame,
    min_orders: int = 10,
    one_in: int = 1000,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_orders`` baskets, with minimum support ``1 / one_in``.

    Itemsets grow one product at a time, as in Apriori: a frequent itemset is extended only by products
    that form a frequent pair with its last item, and only in baskets that contain the itemset. Products
    are added in ascending frequency order, so a best seller's many baskets generate few candidates.
    """
    basket_count = items.agg(orders()).first()[0]
    min_support_count = max(min_orders, -(-basket_count // one_in))
    frequent = _filter_frequent_items(items, min_support_count)
    items = materialize(lookup_join(items, frequent, [ITEM], "semi"))
    pairs = materialize(
        _with_order_counts(
            _find_frequent_pairs(items, min_support_count, block_size), frequent
        )
    )
    a = col("product_a")
    b = col("product_b")
    a_is_rarer = col("orders_a") <= col("orders_b")
    successors = pairs.select(
        when(a_is_rarer, a).otherwise(b), when(a_is_rarer, b).otherwise(a)
    ).toDF("last", ITEM)

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        candidates = itemsets.withColumn("last", element_at("product_ids", -1)).join(
            successors, "last"
        )
        matched = candidates.join(items, [BASKET, ITEM], "semi")
        return matched.select(
            BASKET, array_append("product_ids", col(ITEM)).alias("product_ids")
        )

    levels = [pairs.select(array(a, b), "pair_orders").toDF("product_ids", "orders")]
    itemsets = extend_itemsets(items.select(BASKET, array(ITEM).alias("product_ids")))
    while not levels[-1].isEmpty():
        itemsets = materialize(extend_itemsets(itemsets))
        support_counts = itemsets.groupBy("product_ids").agg(
            row_count().alias("orders")
        )
        levels.append(
            materialize(support_counts.filter(col("orders") >= min_support_count))
        )
        itemsets = itemsets.join(levels[-1], "product_ids", "semi")
    return reduce(DataFrame.union, levels).select(
        sort_array("product_ids").alias("product_ids"),
        size("product_ids").cast("long").alias("set_size"),
        "orders",
        try_divide("orders", lit(basket_count)).alias("support"),
    )


def _filter_frequent_items(items: DataFrame, min_orders: int) -> DataFrame:
    """Return products in at least ``min_orders`` baskets, since only these can be part of a frequent itemset."""
    return materialize(
        items.groupBy(ITEM)
        .agg(row_count().alias("orders"))
        .filter(col("orders") >= min_orders)
    )


def _with_order_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Add ``orders_a`` and ``orders_b``, the number of baskets containing each product of a pair."""
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
            "inner",
        )
    return pairs


def _find_frequent_pairs(
    items: DataFrame, min_orders: int, block_size: int
) -> DataFrame:
    """Return ``product_a``, ``product_b`` and the exact ``pair_orders`` count for every frequent pair."""
    basket_sizes = items.groupBy(BASKET).agg(row_count().alias("size"))
    large = materialize(basket_sizes.filter(col("size") > block_size))
    small_pairs = _generate_small_basket_pairs(
        lookup_join(items, large, [BASKET], "anti")
    )
    if large.isEmpty():
        counts = _count_pairs(small_pairs)
    else:
        counts = _add_large_basket_counts(
            small_pairs,
            lookup_join(items, large, [BASKET], "inner"),
            min_orders,
            block_size,
        )
    return counts.filter(col("pair_orders") >= min_orders)


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy(BASKET).agg(
        sort_array(collect_list(ITEM)).alias("products")
    )
    exploded = baskets.select(
        "products", posexplode("products").alias("index", "product_a")
    )
    remaining_products = F.slice("products", col("index") + 2, size("products"))
    return exploded.select("product_a", explode(remaining_products).alias("product_b"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_a", "product_b").agg(row_count().alias("pair_orders"))


def _add_large_basket_counts(
    small_pairs: DataFrame, items: DataFrame, min_orders: int, block_size: int
) -> DataFrame:
    """Count pairs across small and large baskets, skipping pair generation for each product's largest baskets.

    A frequent pair occurs in at least ``min_orders`` baskets, so it is still generated when each product's few
    largest are deferred. Deferred baskets are then looked up only for pairs that could still reach the threshold.
    """
    n_deferred = min(min_orders - 1, _MAX_UNPAIRED_BASKETS)
    size_window = Window.partitionBy(ITEM).orderBy(desc("size"), BASKET)
    deferred = materialize(
        items.withColumn("rank", row_number().over(size_window)).filter(
            col("rank") <= n_deferred
        )
    )
    to_pair = items.join(deferred, [BASKET, ITEM], "anti")

    n_blocks = ceil(col("size") / block_size)
    salted = to_pair.select(
        BASKET,
        col(ITEM).alias("product_a"),
        pmod(xxhash64(ITEM), n_blocks).alias("block"),
    )
    block_ids = explode(sequence(lit(0), n_blocks - 1)).alias("block")
    replicated = to_pair.select(BASKET, col(ITEM).alias("product_b"), block_ids)
    large_pairs = salted.join(replicated, [BASKET, "block"]).filter(
        col("product_a") < col("product_b")
    )
    counts = _count_pairs(
        small_pairs.union(large_pairs.select("product_a", "product_b"))
    )
    candidates = materialize(
        counts.filter(col("pair_orders") + n_deferred >= min_orders)
    )

    def find_deferred(deferred_column: str, other_column: str) -> DataFrame:
        baskets = lookup_join(
            candidates,
            deferred.select(BASKET, col(ITEM).alias(deferred_column)),
            [deferred_column],
            "inner",
        )
        return baskets.join(
            items.select(BASKET, col(ITEM).alias(other_column)),
            [BASKET, other_column],
            "semi",
        )

    deferred_pairs = (
        find_deferred("product_a", "product_b")
        .unionByName(find_deferred("product_b", "product_a"))
        .distinct()
    )
    return (
        candidates.union(_count_pairs(deferred_pairs))
        .groupBy("product_a", "product_b")
        .agg(F.sum("pair_orders").alias("pair_orders"))
    )
