import math
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import lit

from tillhouse.llm import neighbours
from tillhouse.llm.kmeans_tree import fit_tree
from tillhouse.llm.neighbours import SearchSettings, nearest_neighbours


def search(spark, rows, k, **settings):
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumn("score", lit("extra"))
    matches = defaultdict(list)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k, SearchSettings(**settings)
    )
    for row in sorted(result.collect()):
        matches[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(matches[row.query_id])
    return matches


def test_recall_scores_and_ties_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0] * 2
    rows = list(enumerate(vectors.tolist()))
    matches = search(
        spark, rows, 20, sample_rows=1500, calibration_queries=60, shard_rows=100
    )
    assert sorted(matches) == list(range(0, 3000, 20))
    true_positives = 0
    for query, nearest in matches.items():
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        expected = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query
        ][:20]
        assert len(nearest) == 20 and nearest == sorted(
            nearest, key=lambda pair: (-pair[1], pair[0])
        )
        assert all(
            score == scores[vec_id] and vec_id != query for vec_id, score in nearest
        )
        true_positives += len(set(expected) & {vec_id for vec_id, _ in nearest})
    assert true_positives >= 0.9 * 20 * len(matches)


def test_best_bins_yields_each_leaf_once_and_nearest_leaves_early():
    vectors = np.random.default_rng(2).normal(size=(4000, 8))
    tree = fit_tree(vectors, branching=8, leaf_size=20)
    leaves = tree.leaves_of(vectors)
    order = list(tree.best_bins(vectors[0]))
    assert len(order) == len(set(order)) and set(leaves) <= set(order)
    assert (
        np.isin(
            leaves[np.argsort(-vectors @ vectors[0])[:20]], order[: len(order) // 5]
        ).mean()
        >= 0.9
    )


def test_subtrees_reduce_scanned_rows_within_memory_budget(spark, monkeypatch):
    rng = np.random.default_rng(3)
    search_calls = []
    original_search = neighbours._search
    vectors = rng.normal(size=(150, 16))[rng.integers(150, size=6000)] + rng.normal(
        0, 0.1, (6000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = vectors[::20] @ vectors.T
    expected = dict(
        zip(range(0, 6000, 20), np.argsort(-scores, axis=1)[:, 1:11].tolist())
    )

    def spy_search(index, indexed_vectors, queries, k, visits, *args):
        search_calls.append((index, visits))
        return original_search(index, indexed_vectors, queries, k, visits, *args)

    def measure_nodes_and_scanned_rows(subtree_bytes):
        settings = {
            "sample_rows": 800,
            "leaf_size": 100,
            "node_rows": 8,
            "subtree_bytes": subtree_bytes,
        }
        matches = search(spark, list(enumerate(vectors.tolist())), 10, **settings)
        assert (
            np.mean(
                [
                    vec_id in dict(matches[query])
                    for query in expected
                    for vec_id in expected[query]
                ]
            )
            >= 0.9
        )
        index, visits = search_calls[-1]
        assert index.sizes.sum() == 6000
        return len(index.sizes), np.mean(
            [index.sizes[index.route(q, visits, 11)[1]].sum() for q in vectors[::20]]
        )

    monkeypatch.setattr(neighbours, "_search", spy_search)
    (base_nodes, base_scanned), (nodes, scanned) = measure_nodes_and_scanned_rows(
        0
    ), measure_nodes_and_scanned_rows(200 * 16 * 8)
    assert base_nodes < nodes <= base_nodes + 200 and scanned < base_scanned / 2


def test_grafted_subtree_splits_only_its_target_leaf():
    vectors = np.random.default_rng(4).normal(size=(2000, 4))
    tree = fit_tree(vectors, branching=4, leaf_size=200)
    leaves = tree.leaves_of(vectors)
    subtree = fit_tree(
        vectors[leaves == leaves[0]], branching=3, leaf_size=2, most_nodes=9
    )
    pairs = set(zip(leaves, tree.grafted({leaves[0]: subtree}).leaves_of(vectors)))
    assert (
        len(subtree.centres) == 9
        and len({new_leaf for _, new_leaf in pairs})
        == len(pairs)
        == len(set(leaves)) + 5
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [0.5, 1.0]),
        (1, [0.5, 2.0]),
        (3, [-1.0, 0.0]),
        (3, [-2.0, 0.0]),
    ]
    rows += [
        (20, None),
        (40, [0.0, 0.0]),
        (60, [math.nan, 1.0]),
        (80, [None, 1.0]),
        (4, [math.inf, 1.0]),
    ]
    rows += [(5, []), (100, [1.0] * 5000), (None, [9.0, 9.0])]
    assert search(spark, rows, 20) == {0: [(1, 0.5), (2, 0.5), (3, -1.0)]}


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [3.0, 1.0]),
        (20, [1.0, 1.0, 1.0]),
        (21, [1.0, 2.0, 3.0]),
    ]
    assert search(spark, rows, 20) == {0: [(2, 3.0), (1, 2.0)], 20: [(21, 6.0)]}


def test_returns_no_rows_without_vectors_queries_or_candidates(spark):
    assert (
        search(spark, [], 5)
        == search(spark, [(1, [1.0])], 5)
        == search(spark, [(0, [1.0])], 5)
        == {}
    )
