"""Jaccard similarity self-join over the sets in one region, using recursive Voronoi partitioning.

Based on Jacox and Samet, "Metric Space Similarity Joins" (2008). Each set is assigned to its nearest pivot. If
two sets within ``radius`` of each other have different pivots, by the triangle inequality each is at most
``2 * radius`` further from the other's pivot, so replicating such sets across the boundary loses no matches.

Pages generated from one template are equidistant, so pivots cannot partition them. They are pruned by their
private values instead: values unique to one set count towards every union with it but no intersection.
"""

import numpy as np

from tillhouse.llm.words import mix64, offsets

_NUM_PIVOTS = 8
# Prevents floating-point error from narrowing a window. Matches themselves use exact integer arithmetic.
TOLERANCE = 1e-9


def may_link(size, n_private, other_n_private, percent: int):
    """Check whether a set could match one with ``other_n_private`` private values. Accepts scalars, arrays or columns.

    A set that fails this check against its own count is flagged in ``Region.is_aloof``. Two flagged sets can
    never match, because one of them has at least as many private values as the other.
    """
    return 100 * (size - n_private) >= percent * (size + other_n_private)


class Region:
    """Non-empty sets of distinct values, given as one flat array. Shared values are encoded as integer bitsets."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray, percent: int):
        _, codes, frequencies = np.unique(
            values, return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        bit_indices = np.where(is_shared, np.cumsum(is_shared), 0)[codes]
        n_bits = is_shared.sum() + 1
        bounds = offsets(sizes)
        self.sizes = sizes
        self.percent = percent
        self.bits = []
        self.private = np.diff(offsets(bit_indices == 0)[bounds])
        self.is_aloof = ~may_link(sizes, self.private, self.private, percent)
        for start, end in zip(bounds, bounds[1:]):
            bitmap = np.zeros(n_bits, bool)
            bitmap[bit_indices[start:end]] = True
            self.bits.append(int.from_bytes(np.packbits(bitmap[1:])))

    def compare(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distance and a match flag for each member-pivot pair."""
        pivot_bitsets = [self.bits[pivot] for pivot in pivots]
        intersection = np.array(
            [
                [(self.bits[member] & bitset).bit_count() for bitset in pivot_bitsets]
                for member in members
            ]
        )
        intersection = np.where(
            members[:, None] == pivots, self.sizes[pivots], intersection
        )
        union = self.sizes[members, None] + self.sizes[pivots] - intersection
        return 1 - intersection / union, 100 * intersection >= self.percent * union

    def pairs(self) -> np.ndarray:
        """Return all matching pairs of sets as a two-column array of indices. May contain duplicate pairs."""
        matches = [np.empty((0, 2), np.int64)]
        cells = [self._all_members()]
        while cells:
            members = self._within_reach(cells.pop())
            pivots = members[~self.is_aloof[members]][:_NUM_PIVOTS]
            if len(pivots):
                distances, is_match = self.compare(members, pivots)
                member_indices, pivot_indices = np.nonzero(
                    is_match & (members[:, None] != pivots)
                )
                matches.append(
                    np.column_stack([members[member_indices], pivots[pivot_indices]])
                )
                cells += self._divide(members, pivots, distances)
        return np.concatenate(matches)

    def components(self) -> np.ndarray:
        """Label each set with the lowest set index in its connected component.

        A match that merges components has an endpoint outside the largest component, and one not flagged ``is_aloof``.
        Half the pivots come from the smaller of these groups, so a few pivots resolve a large near-duplicate cluster.
        The rest have the fewest private values; templated pages that do not match them match nothing.
        """
        labels = np.arange(len(self.sizes))
        cells = [self._all_members()]
        while cells:
            members = self._within_reach(cells.pop())
            outside_largest = members[
                labels[members] != np.bincount(labels[members], minlength=1).argmax()
            ]
            candidates = min(outside_largest, members[~self.is_aloof[members]], key=len)
            if len(candidates):
                pivots = np.union1d(
                    candidates[: _NUM_PIVOTS // 2], members[: _NUM_PIVOTS // 2]
                )
                distances, is_match = self.compare(members, pivots)
                for mask in is_match.T:
                    matched_labels = labels[members[mask]]
                    labels[np.isin(labels, matched_labels)] = matched_labels.min()
                cells += self._divide(members, pivots, distances)
        return labels

    def _all_members(self) -> np.ndarray:
        """Return all set indices in pivot selection order: fewest private values first, with ties broken by hash."""
        return np.lexsort(
            (mix64(np.arange(len(self.sizes), dtype=np.uint64)), self.private)
        )

    def _within_reach(self, members: np.ndarray) -> np.ndarray:
        """Prune members that could not match even a set with the cell's lowest private value count."""
        return members[
            may_link(
                self.sizes[members],
                self.private[members],
                self.private[members[:1]],
                self.percent,
            )
        ]

    def _divide(
        self, members: np.ndarray, pivots: np.ndarray, distances: np.ndarray
    ) -> list[np.ndarray]:
        """Partition the non-pivot members into Voronoi cells, each with an overlap window into later cells."""
        non_pivot_mask = ~np.isin(members, pivots)
        members, distances = members[non_pivot_mask], distances[non_pivot_mask]
        in_window = (
            distances
            <= distances.min(axis=1, keepdims=True)
            + 2 * (1 - self.percent / 100)
            + TOLERANCE
        )
        in_cell = in_window & (
            np.arange(len(pivots)) <= distances.argmin(axis=1)[:, None]
        )
        cells = [members[mask] for mask in in_cell.T]
        # Pivots equidistant from all members save no comparisons, so keep the cell whole and try the next pivots.
        reduces_cost = sum(len(cell) ** 2 for cell in cells) < len(members) ** 2
        return [
            cell for cell in (cells if reduces_cost else [members]) if len(cell) > 1
        ]
