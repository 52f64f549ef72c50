"""Approximate nearest neighbour search by inner product, using a sharded k-means tree.

The top of the tree is fitted on a bounded sample, and every vector is assigned to a leaf. Tasks then fit
a subtree under each oversized leaf, so tree depth scales with the data. Leaves are distributed over
equal-sized shards, so a leaf that remains oversized spans several. Queries traverse the tree best-bin-first and
are routed, in blocks of bounded size, to the shards of the leaves they probe. The probe count is calibrated by
running an exact search for a sample of queries and increasing the count until the target recall is reached.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.kmeans_tree import KMeansTree, assemble_tree, fit_tree
from tillhouse.llm.samples import sample_by_hash
from tillhouse.llm.tasks import Columns, groups, map_batches, map_groups
from tillhouse.llm.words import (
    to_list_array,
    offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from tillhouse.scratch import materialize, scratch_tables

_QUERIES_PER_BATCH = 128
_PROBE_GROWTH_FACTOR = 1.05
_MIN_SUBTREE_SIZE = 4

_PROBES_SCHEMA = "shard long, id long, vector array<double>, leaves array<int>"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


class SearchSettings(NamedTuple):
    """Index and search settings. The top tree and each subtree are fitted on up to about ``sample_rows`` vectors.

    Subtrees get one node per ``node_rows`` vectors, as long as all their centroids fit in ``subtree_bytes``. Beyond
    that, leaves get larger and are still scanned in full. Recall is calibrated on ``calibration_queries`` queries.
    """

    recall: float = 0.95
    sample_rows: int = 50_000
    calibration_queries: int = 200
    branching: int = 16
    leaf_size: int = 24
    shard_rows: int = 8192
    node_rows: int = 96
    subtree_bytes: int = 32 << 20


class _Index(NamedTuple):
    """Leaf ``n`` occupies ``sizes[n]`` positions starting at ``bounds[n]``, in a range split evenly into ``shards``."""

    tree: KMeansTree
    sizes: np.ndarray
    bounds: np.ndarray
    shards: int

    def shard_of(self, positions: np.ndarray) -> np.ndarray:
        return positions * self.shards // self.bounds[-1]

    def route(
        self, query: np.ndarray, visits: int | None, min_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards and leaves to probe: the first ``visits`` leaves, or more to cover ``min_rows`` vectors."""
        sizes = self.sizes
        bins = self.tree.best_bins(query)
        leaves = list(islice(bins, visits))
        while sizes[leaves].sum() < min_rows and (leaf := next(bins, None)) is not None:
            leaves.append(leaf)
        leaves = np.sort(leaves)
        leaves = leaves[sizes[leaves] > 0]
        first_shard = self.shard_of(self.bounds[leaves])
        last_shard = self.shard_of(self.bounds[leaves + 1] - 1)
        return concat_ranges(first_shard, last_shard - first_shard + 1), np.repeat(
            leaves, last_shard - first_shard + 1
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``, summed in double precision. Ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned.

    Rows are skipped if the id or vector is null, or if the vector is all zeros or contains a null or
    non-finite value. Vectors of different dimensions have no inner product, so each dimension, however large, is
    searched separately. For duplicate ids, the lexicographically greatest vector is used. Other columns are
    ignored. The result is empty if there are no vectors or no queries.
    """
    spark = vectors.sparkSession
    with scratch_tables(spark) as store:
        vectors, queries, dim_col = (
            store(_get_valid_vectors(vectors)),
            store(_get_valid_vectors(queries)),
            size("vector").alias("length"),
        )
        common_dims = (
            queries.select(dim_col)
            .distinct()
            .join(vectors.select(dim_col).distinct(), "length")
            .collect()
        )
        results = [
            _search_same_dimension(
                vectors.filter(dim_col == dim),
                queries.filter(dim_col == dim),
                k,
                settings,
                store,
            )
            for (dim,) in sorted(common_dims)
        ]
        return (
            materialize(reduce(DataFrame.union, results))
            if results
            else spark.createDataFrame([], _RESULT_SCHEMA)
        )


def _search_same_dimension(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
    store: Callable,
) -> DataFrame:
    sample = sample_by_hash(vectors, "id", settings.sample_rows)
    top_tree = fit_tree(
        _to_matrix(sample.toArrow()), settings.branching, settings.leaf_size
    )
    index, indexed_vectors = _file(vectors, top_tree, settings, store)

    def search(query_df: DataFrame, visits: int | None) -> DataFrame:
        return _search(
            index, indexed_vectors, query_df, k, visits, settings.shard_rows, store
        )

    sample_queries = store(sample_by_hash(queries, "id", settings.calibration_queries))
    visits = _calibrate(
        index.tree,
        sample_queries.toArrow(),
        search(sample_queries, None).toArrow(),
        settings.recall,
    )
    return search(queries, visits).select("query_id", "rank", "vec_id", "score")


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"].combine_chunks()
        if isinstance(rows, pa.Table)
        else rows["vector"]
    )
    return vectors.flatten().to_numpy().reshape(len(rows), -1 if len(rows) else 0)


def _assign_leaves(
    vectors: DataFrame, tree: KMeansTree, store: Callable
) -> tuple[DataFrame, np.ndarray]:
    """Return each vector with its leaf and a pseudorandom hash (``draw``), and the vector count per node."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {
                "id": b["id"],
                "vector": b["vector"],
                "leaf": tree.leaves_of(_to_matrix(b)),
            }
            for b in batches
        )

    assignments = store(
        map_batches(vectors, assign_batches, "id long, vector array<double>, leaf int")
    )
    leaf_counts = assignments.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.centres), np.int64)
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return assignments.withColumn("draw", xxhash64("id", "leaf")), sizes


def _fit_subtrees(
    filed: DataFrame, tree: KMeansTree, sizes: np.ndarray, settings: SearchSettings
) -> dict[int, KMeansTree]:
    """Fit a subtree for each oversized leaf that can be split, in a task, using a sample of the leaf's vectors."""
    node_budget = settings.subtree_bytes // tree.centres[0].nbytes
    max_nodes = np.minimum(
        sizes // settings.node_rows,
        (sizes / sizes.sum() * node_budget).astype(np.int64),
    )
    sample_sizes = np.minimum(
        max_nodes * settings.leaf_size // 2, settings.sample_rows
    ) * (max_nodes >= _MIN_SUBTREE_SIZE)
    if not sample_sizes.any():
        return {}

    def sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            leaf = batch["leaf"].to_numpy()
            sampled = batch.filter(
                batch["draw"].to_numpy() % sizes[leaf] < sample_sizes[leaf]
            )
            yield {name: sampled[name] for name in ("id", "vector", "leaf")}

    def fit_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for sample in groups(batch, "leaf"):
            leaf = sample["leaf"][0].as_py()
            subtree = fit_tree(
                _to_matrix(sample.sort_by("id")),
                settings.branching,
                settings.leaf_size,
                max_nodes[leaf],
            )
            if len(subtree.centres) > 1:
                yield {
                    "leaf": [leaf],
                    "centres": [subtree.centres.ravel()],
                    "children": [np.diff(subtree.first_child)],
                }

    samples = map_batches(
        filed, sample_vectors, "id long, vector array<double>, leaf int"
    )
    subtrees = map_groups(
        samples,
        "leaf",
        fit_batch,
        "leaf int, centres array<double>, children array<long>",
    ).toArrow()
    return {
        leaf.as_py(): assemble_tree(
            centres.values.to_numpy().reshape(len(child_counts), -1),
            child_counts.as_py(),
        )
        for leaf, centres, child_counts in zip(*subtrees.columns)
    }


def _file(
    vectors: DataFrame, tree: KMeansTree, settings: SearchSettings, store: Callable
) -> tuple[_Index, DataFrame]:
    """Build the index from the top tree, and return it with the vectors assigned to leaves and shards."""
    assignments, sizes = _assign_leaves(vectors, tree, store)
    if subtrees := _fit_subtrees(assignments, tree, sizes, settings):
        tree = tree.grafted(subtrees)
        assignments, sizes = _assign_leaves(vectors, tree, store)
    index = _Index(
        tree, sizes, offsets(sizes), math.ceil(sizes.sum() / settings.shard_rows)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            leaf = batch["leaf"].to_numpy()
            positions = index.bounds[leaf] + batch["draw"].to_numpy() % sizes[leaf]
            yield {name: batch[name] for name in ("id", "vector", "leaf")} | {
                "shard": index.shard_of(positions)
            }

    return index, store(
        map_batches(
            assignments,
            assign_shards,
            "shard long, id long, vector array<double>, leaf int",
        )
    )


def _calibrate(
    tree: KMeansTree,
    sample_queries: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
) -> int:
    """Increase the probe count until mean recall on the sample, minus one standard error, reaches ``target_recall``."""
    query_ids = ground_truth["query_id"].to_numpy()
    true_leaves = ground_truth["leaf"].to_numpy()
    probe_ranks = []
    for query_id, query in zip(
        sample_queries["id"].to_numpy(), _to_matrix(sample_queries)
    ):
        probe_order = list(tree.best_bins(query))
        rank_by_leaf = np.zeros(len(tree.centres), np.int64)
        rank_by_leaf[probe_order] = np.arange(len(probe_order))
        if (query_ids == query_id).any():
            probe_ranks.append(rank_by_leaf[true_leaves[query_ids == query_id]])
    visits = 1
    while probe_ranks:
        recalls = np.array([np.mean(ranks < visits) for ranks in probe_ranks])
        if recalls.mean() - recalls.std() / math.sqrt(len(recalls)) >= min(
            target_recall, 1.0
        ):
            break
        visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)
    return visits


def _search(
    index: _Index,
    filed: DataFrame,
    queries: DataFrame,
    k: int,
    visits: int | None,
    block_rows: int,
    store: Callable,
) -> DataFrame:
    """Return each query's top ``k`` vectors from the probed leaves, or from all leaves if ``visits`` is None."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                chunk = batch.slice(start, _QUERIES_PER_BATCH)
                routes = [
                    index.route(query, visits, k + 1) for query in _to_matrix(chunk)
                ]
                shard, leaf = (np.concatenate(column) for column in zip(*routes))
                query_idx = parent_indices(
                    np.array([len(shards) for shards, _ in routes])
                )
                group_starts = run_starts(query_idx, shard)
                columns = {
                    name: chunk[name].take(query_idx[group_starts])
                    for name in ("id", "vector")
                }
                yield columns | {
                    "shard": shard[group_starts],
                    "leaves": to_list_array(np.append(group_starts, len(leaf)), leaf),
                }

    def search_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for tile in groups(batch, "tile"):
            vector_batch = tile.filter(tile["leaf"].is_valid())
            query_batch = tile.filter(tile["leaf"].is_null())
            for start in range(
                0, len(query_batch) if len(vector_batch) else 0, _QUERIES_PER_BATCH
            ):
                yield _search_shard_top_k(
                    query_batch.slice(start, _QUERIES_PER_BATCH),
                    vector_batch,
                    k,
                    len(index.bounds),
                )

    # Queries are small but compute-heavy, so partitioning by file size would produce too few tasks.
    repartitioned = queries.repartition(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    probes = store(map_batches(repartitioned, route_queries, _PROBES_SCHEMA))
    block_counts = store(
        probes.groupBy("shard").agg(ceil(count("id") / block_rows).alias("blocks"))
    )
    query_blocks = probes.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("id"), col("blocks"))
    )
    vector_blocks = filed.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiles = query_blocks.unionByName(
        vector_blocks, allowMissingColumns=True
    ).withColumn("tile", xxhash64("shard", "block"))
    candidates = map_groups(
        tiles.drop("shard", "block", "blocks"), "tile", search_tiles, _CANDIDATES_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _search_shard_top_k(
    query_batch: pa.RecordBatch, vector_batch: pa.RecordBatch, k: int, num_nodes: int
) -> Columns:
    """Return each query's top ``k`` vectors within a shard, considering only the leaves it probes."""
    queries = _to_matrix(query_batch)
    query_ids = query_batch["id"].to_numpy()
    vectors = _to_matrix(vector_batch)
    ids = vector_batch["id"].to_numpy()
    leaves = vector_batch["leaf"].to_numpy()
    probe_mask = np.zeros((len(query_batch), num_nodes), bool)
    probe_mask[
        parent_indices(query_batch["leaves"].value_lengths().to_numpy()),
        query_batch["leaves"].flatten().to_numpy(),
    ] = True

    scores = np.full((len(query_batch), len(vector_batch)), -np.inf)
    order = np.argsort(leaves)
    for leaf_rows in np.split(order, run_starts(leaves[order])[1:]):
        query_rows = np.flatnonzero(probe_mask[:, leaves[leaf_rows[0]]])
        scores[query_rows[:, None], leaf_rows] = (
            queries[query_rows] @ vectors[leaf_rows].T
        )
    scores[query_ids[:, None] == ids] = -np.inf

    # A matrix product may round equal vectors differently, so rescore the top k and near ties in a fixed sum order.
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    kth_scores = np.partition(scores, -min(k, len(vector_batch)), axis=1)[
        :, -min(k, len(vector_batch))
    ]
    query_idx, vector_idx = np.nonzero(
        (scores >= (kth_scores - tolerance)[:, None]) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(query_idx))
    for query_values, vector_values in zip(queries.T, vectors.T):
        exact_scores += query_values[query_idx] * vector_values[vector_idx]
    order = np.lexsort((ids[vector_idx], -exact_scores, query_idx))
    counts = np.bincount(query_idx, minlength=len(query_batch))
    top_k = order[concat_ranges(offsets(counts)[:-1], np.minimum(counts, k))]
    query_idx = query_idx[top_k]
    vector_idx = vector_idx[top_k]
    return {
        "query_id": query_ids[query_idx],
        "vec_id": ids[vector_idx],
        "leaf": leaves[vector_idx],
        "score": exact_scores[top_k],
    }
