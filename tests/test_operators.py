"""Test the generic operators against brute-force reference implementations on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, floor, lit, md5, when

from tests.support import at, values
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import repartition_unless_skewed
from tillhouse.operators.joins import lookup_join, as_of_join
from tillhouse.operators.ranking import exact_percentiles, with_running_totals
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.operators.timelines import to_validity_intervals, with_previous
from tillhouse.operators.versions import latest_per_key
from tillhouse.reports import baskets

START = at("1969-12-31")


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def small_partitions(spark):
    """Return a session with auto-broadcast disabled and 2 KB AQE partition size and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def generate_version_times(dice):
    """Return each key's version times as minute offsets from START."""
    return {
        "hot": sorted(dice.sample(range(5000), 900)),
        "few": [10, 11, 4000],
        "one": [77],
    }


def minute(offset):
    return None if offset is None else START + timedelta(minutes=offset)


def test_lookup_join_splits_skewed_key_against_deduplicated_table(small_partitions):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = small_partitions.range(30_000, numPartitions=8).select(
        key, md5(col("id").cast("string")).alias("note")
    )
    dim_df = latest_per_key(
        small_partitions.range(2000).select((col("id") % 1000).alias("key"), "id"),
        ["key"],
        "id",
    )
    assert "skew=true" not in get_executed_plan(df.join(dim_df, "key", "left"))
    assert "skew=true" in get_executed_plan(lookup_join(df, dim_df, ["key"]))


def test_lookup_join_does_not_match_null_keys(spark):
    df, dim_df = (
        spark.createDataFrame([(None, 1), ("a", 2)], f"key string, {name} int")
        for name in "xy"
    )
    assert values(lookup_join(df, dim_df, ["key"])) == [(None, 1, None), ("a", 2, 2)]


@pytest.mark.parametrize("hot_share, shuffles", [(0, 1), (3, 2)])
def test_repartitions_by_key_unless_skewed(spark, hot_share, shuffles):
    key = when(col("id") % 9 < hot_share, -1).otherwise(floor(col("id") / 3))
    df = repartition_unless_skewed(
        spark.range(90_000).select(key.alias("key"), (-col("id")).alias("line")), "key"
    )
    orders_df = df.distinct().groupBy("key").count()
    assert (
        orders_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )
    assert orders_df.agg(F.sum("count")).first()[0] == 90_000


def test_keys_are_resampled_only_when_input_files_change(spark, tmp_path):
    def count_sampling_jobs(job_group):
        df = spark.read.parquet(str(tmp_path))
        spark.sparkContext.setJobGroup(job_group, "sampling keys")
        repartition_unless_skewed(df, "id")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    spark.range(100).write.mode("append").parquet(str(tmp_path))
    assert count_sampling_jobs("first") and not count_sampling_jobs("same files")
    spark.range(100).write.mode("append").parquet(str(tmp_path))
    assert count_sampling_jobs("more files")


def test_with_previous_returns_lag_within_and_across_hours(spark, dice):
    versions = generate_version_times(dice)
    version_rows = [(key, minute(n), n) for key in versions for n in versions[key]]
    df = spark.createDataFrame(version_rows, "key string, t timestamp, n int")
    actual = values(
        with_previous(df, ["key"], "t", col("n"), "before"), "key", "n", "before"
    )
    assert actual == sorted(
        (key, n, previous)
        for key in versions
        for previous, n in pairwise([None, *versions[key]])
    )


def test_as_of_join_matches_version_valid_at_event_time(spark, dice):
    versions = generate_version_times(dice)
    version_rows = [(key, minute(n), n) for key in versions for n in versions[key]]
    history = spark.createDataFrame(version_rows, "key string, t timestamp, n int")
    events = [
        (key, n)
        for key in (*versions, "unknown", None)
        for n in (None, *range(-50, 5100, 7), 10, 11, 10**7)
    ]
    df = spark.createDataFrame(
        [(key, n, minute(n)) for key, n in events],
        "key string, asked int, moment timestamp",
    )
    actual = values(
        as_of_join(df, to_validity_intervals(history, ["key"], "t"), "key", "moment"),
        "key",
        "asked",
        "n",
    )
    expected = [
        (
            key,
            as_of,
            max(
                (n for n in versions.get(key, []) if as_of is not None and n <= as_of),
                default=None,
            ),
        )
        for key, as_of in events
    ]
    assert Counter(actual) == Counter(expected)


def test_running_totals_across_range_partitions_and_ties(small_partitions, dice):
    small_partitions.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    amounts = [
        (dice.choice([5, 5, dice.randrange(100)]), row_id) for row_id in range(2000)
    ]
    df = small_partitions.createDataFrame(amounts, "amount int, id int")
    totals_df = with_running_totals(
        df, [desc("amount"), asc("id")], {"place": lit(1), "sum": col("amount")}
    )
    sorted_rows = sorted(amounts, key=lambda row: (-row[0], row[1]))
    sums = list(accumulate(amount for amount, _ in sorted_rows))
    expected = [
        (rank, row_id, sums[rank - 1], sums[-1])
        for rank, (_, row_id) in enumerate(sorted_rows, 1)
    ]
    assert values(totals_df, "place", "id", "sum", "sum_total") == expected


def test_percentiles_are_exact(spark, dice):
    groups = {
        "narrow": [10**12 + dice.randrange(5000) for _ in range(3000)],
        "wide": [
            dice.choice([0, 0, dice.randrange(-(10**9), 10**9)]) for _ in range(501)
        ],
        None: [4],
    }
    rows_with_nulls = [(key, value) for key in groups for value in (None, *groups[key])]
    df = spark.createDataFrame(rows_with_nulls, "key string, v long")
    quantiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "most": 1.0}
    for key, count, *actual in values(exact_percentiles(df, ["key"], "v", quantiles)):
        assert count == len(groups[key])
        assert actual == pytest.approx(
            np.quantile(groups[key], list(quantiles.values())), rel=1e-14
        )


def test_connected_components_on_chain_star_and_random_graphs(spark, dice):
    chain = dice.sample(range(1000, 1300), 300)
    edges = [
        *pairwise(chain),
        *((2500, n) for n in range(2000, 2400)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    edges += [(dice.randrange(300), dice.randrange(300)) for _ in range(200)]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [1, 1000])
def test_finds_all_pairs_within_edit_distance(spark, dice, crowd):
    texts = set()
    for length in (0, 2, 5, 7, 9, 15, 40):
        original = dice.choices("abé𝄞 ", k=length)
        for _ in range(45):
            chars = list(original)
            for _ in range(dice.randrange(4)):
                pos = dice.randint(0, len(chars))
                chars[pos : pos + dice.randrange(2)] = dice.choice(["", "a", "z", "𝄞"])
            texts.add("".join(chars))
    df = spark.createDataFrame(
        [(1, text) for text in [*texts, *texts]] + [(2, "a")], "block int, name string"
    )
    pairs = combinations(sorted(texts, key=lambda text: (len(text), text)), 2)
    expected = [
        (a, b, distance)
        for a, b in pairs
        if len(b) - len(a) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]
    assert values(
        find_similar_pairs(df, ["block"], "name", crowd), "text_a", "text_b", "distance"
    ) == sorted(expected)


@pytest.fixture
def orders(dice):
    products = [f"P{i:02d}" for i in range(30)]
    sizes = [30, 28, 20, 15, 12, 9, 9, 8] + [dice.randint(1, 5) for _ in range(150)]
    return [
        set(dice.sample(products if size > 5 else products[:14], size))
        for size in sizes
    ]


def create_baskets_df(spark, orders):
    items = [(f"T{i}", product) for i, order in enumerate(orders) for product in order]
    return spark.createDataFrame(items, "transaction_id string, product_id string")


@pytest.mark.parametrize("block_size", [1, 6, 100])
def test_product_pairs_do_not_truncate_large_baskets(spark, orders, block_size):
    counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    pairs_df = baskets.find_product_pairs(
        create_baskets_df(spark, orders), 4, block_size
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 4)
    assert values(pairs_df, "product_a", "product_b", "pair_orders") == expected


def test_finds_frequent_itemsets_of_every_size(spark, orders):
    expected, level = [], [(product,) for product in set.union(*orders)]
    while level:
        candidates = (
            itemset + (item,)
            for itemset in level
            for item in set.union(*orders)
            if item > itemset[-1]
        )
        support_counts = {
            itemset: sum(order.issuperset(itemset) for order in orders)
            for itemset in candidates
        }
        level = [itemset for itemset, count in support_counts.items() if count >= 6]
        expected += [(list(itemset), support_counts[itemset]) for itemset in level]
    assert max(len(itemset) for itemset, _ in expected) > 2
    result_df = baskets.find_frequent_itemsets(
        create_baskets_df(spark, orders), min_orders=2, one_in=30, block_size=6
    )
    assert values(result_df, "product_ids", "orders") == sorted(expected)
