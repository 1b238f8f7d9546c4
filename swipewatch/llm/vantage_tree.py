"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

Each node splits fingerprints by their Hamming distance to a vantage point. By the triangle inequality, if two
fingerprints are within a given radius of each other, their distances to the vantage point differ by at most that
radius. A search can therefore prune subtrees outside the query's distance plus or minus the radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Vantage point selection: the number of candidates, and the sample size used to estimate their distance variance.
_CANDIDATES, _JUDGES = 16, 256
_PAIRS_PER_BLOCK = 2**16


class _Split(NamedTuple):
    """An internal node. Fingerprints within `boundary` bits of `vantage` go to `inner`. A child is a split or leaf index."""

    vantage: np.uint64
    boundary: int
    inner: "_Split | int"
    outer: "_Split | int"


class VantageTree:
    """A vantage-point tree over an array of distinct unsigned fingerprints. `leaves` holds indices into that array."""

    def __init__(self, fingerprints: np.ndarray, leaf_size: int):
        self.fingerprints = fingerprints
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(np.arange(len(fingerprints)), leaf_size)

    def _grow(self, indices: np.ndarray, leaf_size: int) -> _Split | int:
        if len(indices) <= max(leaf_size, 1):
            self.leaves.append(indices)
            return len(self.leaves) - 1
        points = self.fingerprints[indices]
        candidates, sample = (
            points[:: -(-len(points) // count)] for count in (_CANDIDATES, _JUDGES)
        )
        vantage = candidates[
            np.bitwise_count(candidates[:, None] ^ sample).var(axis=1).argmax()
        ]
        distances = np.bitwise_count(points ^ vantage)
        # The vantage point is always inner and the farthest point outer, so both subtrees are strictly smaller.
        boundary = int(
            np.abs(np.cumsum(np.bincount(distances))[:-1] - len(points) / 2).argmin()
        )
        inner = indices[distances <= boundary]
        outer = indices[distances > boundary]
        return _Split(
            vantage,
            boundary,
            self._grow(inner, leaf_size),
            self._grow(outer, leaf_size),
        )

    def within(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of (query indices, fingerprint indices) for all pairs with Hamming distance at most `radius`."""
        for leaf, query_indices in reachable_leaves(self.root, queries, radius):
            point_indices = self.leaves[leaf]
            points = self.fingerprints[point_indices]
            block_size = max(1, _PAIRS_PER_BLOCK // max(len(point_indices), 1))
            for start in range(0, len(query_indices), block_size):
                block_indices = query_indices[start : start + block_size]
                is_match = (
                    np.bitwise_count(queries[block_indices, None] ^ points) <= radius
                )
                if is_match.any():
                    rows, cols = np.nonzero(is_match)
                    yield block_indices[rows], point_indices[cols]


def reachable_leaves(
    root: _Split | int, queries: np.ndarray, radius: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each reachable leaf with the indices of the queries that may have a match in it within `radius`.

    With radius 0, every query maps to exactly one leaf, even if it was not used to build the tree.
    """
    stack = [(root, np.arange(len(queries)))]
    while stack:
        node, query_indices = stack.pop()
        if not len(query_indices):
            continue
        if isinstance(node, int):
            yield node, query_indices
        else:
            distances = np.bitwise_count(queries[query_indices] ^ node.vantage).astype(
                np.int16
            )
            stack.append(
                (node.outer, query_indices[distances + radius > node.boundary])
            )
            stack.append(
                (node.inner, query_indices[distances - radius <= node.boundary])
            )
