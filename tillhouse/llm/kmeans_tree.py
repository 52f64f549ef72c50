"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009), adapted for inner products."""

import heapq
import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tillhouse.llm.words import offsets

_LLOYD_ROUNDS = 8
_NODES_PER_PAGE = 64


class KMeansTree(NamedTuple):
    """Array-backed tree rooted at node 0. Node ``n`` has children ``range(first_child[n], first_child[n + 1])``.

    ``promise`` is a search priority bonus: the spread of a node's leaf centroids around its own, along one direction.
    """

    centres: np.ndarray
    first_child: np.ndarray
    promise: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.first_child[node : node + 2]
            if start == end:
                leaves[rows] = node
            else:
                nearest = _find_nearest_centroids(
                    vectors[rows], self.centres[start:end]
                )
                stack += [
                    (start + child, rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unexplored branches.

        Children are scored lazily, one page of adjacent parent nodes at a time, so the cost scales with the
        number of leaves consumed rather than the size of the tree.
        """
        first_child = memoryview(self.first_child)
        heap = [(0.0, 0)]
        neg_query = -query
        query_norm = np.linalg.norm(query)
        page_costs = {}
        while heap:
            _, node = heapq.heappop(heap)
            start = first_child[node]
            end = first_child[node + 1]
            if start == end:
                yield node
                continue
            page = node - node % _NODES_PER_PAGE
            offset = first_child[page]
            if (costs := page_costs.get(page)) is None:
                children = slice(
                    offset, first_child[min(page + _NODES_PER_PAGE, len(self.centres))]
                )
                costs = page_costs[page] = (
                    self.centres[children] @ neg_query
                    - query_norm * self.promise[children]
                ).tolist()
            for child in range(start, end):
                heapq.heappush(heap, (costs[child - offset], child))

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a copy with the given leaves expanded into subtrees. Each keeps its centroid, and thus its rows."""
        centroids = []
        child_counts = []
        queue = deque([(self, 0)])
        while queue:
            tree, node = queue.popleft()
            centroids.append(tree.centres[node])
            if tree is self and node in subtrees:
                tree, node = subtrees[node], 0
            children = range(*tree.first_child[node : node + 2])
            child_counts.append(len(children))
            queue += [(tree, child) for child in children]
        return assemble_tree(centroids, child_counts)


def fit_tree(
    sample: np.ndarray, branching: int, leaf_size: int, most_nodes: float = math.inf
) -> KMeansTree:
    """Split a sample breadth-first with k-means until leaves are small or uniform, or ``most_nodes`` is reached."""
    rng = np.random.default_rng(0)
    centroids = [sample.mean(axis=0)]
    child_counts = []
    queue = deque([sample])
    while queue:
        vectors, clusters = queue.popleft(), []
        if (
            k := min(
                branching, -(-len(vectors) // leaf_size), most_nodes - len(centroids)
            )
        ) > 1:
            clusters = _k_means(vectors, k, rng)
        clusters = clusters if len(clusters) > 1 else []
        child_counts.append(len(clusters))
        centroids += [cluster.mean(axis=0) for cluster in clusters]
        queue += clusters
    return assemble_tree(centroids, child_counts)


def assemble_tree(
    centroids: Sequence[np.ndarray], child_counts: Sequence[int]
) -> KMeansTree:
    """Build a tree from node centroids and child counts given in breadth-first order."""
    centroids = np.array(centroids)
    first_child = 1 + offsets(np.array(child_counts))
    variance = np.zeros(len(centroids))
    for node in reversed(np.flatnonzero(child_counts)):
        children = slice(*first_child[node : node + 2])
        variance[node] = np.mean(
            np.square(centroids[children] - centroids[node]).mean(axis=1)
            + variance[children]
        )
    # The maximum score over a few dozen leaves is about two standard deviations above their mean.
    return KMeansTree(centroids, first_child, 2 * np.sqrt(variance))


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_LLOYD_ROUNDS):
        labels = _find_nearest_centroids(vectors, centroids)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)
