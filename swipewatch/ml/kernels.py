"""NumPy helpers that tasks run on one batch of rows.

This module has no imports from the package and is pickled by value with each task, so the package need not
be installed on executors. A batch has one row per feature and one column per transaction.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of pairs in one distance matrix.
PAIRS_PER_BLOCK = 2**17


class Leaf(NamedTuple):
    """A leaf node, holding the log-odds that the tree adds for rows that reach it."""

    cover: float
    value: float


class Split(NamedTuple):
    """A split node. Numeric values go left if below `threshold`; category codes go left if set in `left_codes`."""

    cover: float
    feature: int
    threshold: float
    left_codes: np.ndarray | None
    left: "Split | Leaf"
    right: "Split | Leaf"


def to_batch(vectors: pa.ListArray, n_features: int) -> np.ndarray:
    """Convert an Arrow column of arrays, each with `n_features` doubles, to a batch. Nulls become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), n_features).T)


def to_vectors(batch: np.ndarray) -> pa.ListArray:
    """Convert a batch to an Arrow list array; the inverse of `to_batch`."""
    n_features, n_rows = batch.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_features, batch.T.ravel()
    )


def _goes_left(split: Split, batch: np.ndarray) -> np.ndarray:
    values = batch[split.feature]
    return (
        values < split.threshold
        if split.left_codes is None
        else split.left_codes[values.astype(np.intp)]
    )


def tree_outputs(
    trees: Sequence[Split | Leaf], batch: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one array per tree with the leaf value for each row."""

    def find_leaf_indices(node: Split | Leaf, leaf_values: list[float]) -> np.ndarray:
        if isinstance(node, Leaf):
            leaf_values.append(node.value)
            return np.int32(len(leaf_values) - 1)
        left = find_leaf_indices(node.left, leaf_values)
        right = find_leaf_indices(node.right, leaf_values)
        return right + _goes_left(node, batch) * (left - right)

    for tree in trees:
        leaf_values: list[float] = []
        leaf_indices = np.broadcast_to(
            find_leaf_indices(tree, leaf_values), batch.shape[1]
        )
        yield np.take(leaf_values, leaf_indices)


def expected_output(node: Split | Leaf) -> float:
    """Return a tree's cover-weighted mean leaf value."""
    if isinstance(node, Leaf):
        return node.value
    return (
        sum(child.cover * expected_output(child) for child in (node.left, node.right))
        / node.cover
    )


def shapley_values(trees: Sequence[Split | Leaf], batch: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values, using cover-weighted averages for splits on absent features.

    Each leaf defines a product game with one factor per feature on its path. For a present feature, the
    factor indicates whether the row meets its split conditions; for an absent one, it is the fraction of
    cover that does. The Shapley values of a product are integrals of polynomials (Owen, "Multilinear
    Extensions of Games", 1972), which Gauss-Legendre quadrature evaluates exactly. They depend only on which
    features' conditions a row meets, so each leaf computes them once per bit pattern instead of once per row.
    """
    quad_nodes, weights = np.polynomial.legendre.leggauss(len(batch) // 2 + 1)
    inclusion_prob, weights = (quad_nodes[:, None, None] + 1) / 2, weights / 2
    result = np.zeros(batch.shape)

    def visit(
        node: Split | Leaf,
        path_masks: dict[int, np.ndarray],
        cover_fractions: dict[int, float],
    ) -> None:
        if isinstance(node, Split):
            left_mask = _goes_left(node, batch)
            feature = node.feature
            for child, mask in ((node.left, left_mask), (node.right, ~left_mask)):
                fraction = cover_fractions.get(feature, 1.0) * child.cover / node.cover
                mask = mask & path_masks[feature] if feature in path_masks else mask
                visit(
                    child,
                    path_masks | {feature: mask},
                    cover_fractions | {feature: fraction},
                )
        elif path_masks:
            patterns = sum(
                mask * np.int32(1 << bit)
                for bit, mask in enumerate(path_masks.values())
            )
            patterns = patterns.astype(np.intp)
            unique_patterns = np.flatnonzero(np.bincount(patterns))
            absent_factors = np.array(list(cover_fractions.values()))[:, None]
            effect = (
                unique_patterns >> np.arange(len(path_masks))[:, None] & 1
            ) - absent_factors
            factors = absent_factors + inclusion_prob * effect
            integrals = np.einsum(
                "q,qfp->fp", weights, factors.prod(axis=1, keepdims=True) / factors
            )
            by_pattern = np.empty((len(path_masks), unique_patterns[-1] + 1))
            by_pattern[:, unique_patterns] = node.value * effect * integrals
            for feature, values in zip(path_masks, by_pattern, strict=True):
                result[feature] += values[patterns]

    for tree in trees if batch.shape[1] else ():
        visit(tree, {}, {})
    return result


def nearest_neighbours(
    points: np.ndarray, candidates: np.ndarray, k: int, max_sq_dists: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of (point, candidate, squared distance) for each point's `k` nearest within `max_sq_dists`.

    A matrix product prunes most pairs, allowing for its rounding error. Exact distances are computed only
    for the remaining pairs, so ties are not rounding artefacts and go to the lower candidate index.
    """
    centre = np.median(candidates, axis=1, keepdims=True)
    centred_candidates = candidates - centre
    block_size = max(1, PAIRS_PER_BLOCK // candidates.shape[1])
    for start in range(0, points.shape[1], block_size):
        centred_points = points[:, start : start + block_size] - centre
        limit = max_sq_dists[start : start + block_size]
        sq_norms = np.square(centred_points).sum(axis=0)[:, None] + np.square(
            centred_candidates
        ).sum(axis=0)
        approx_sq_dist = sq_norms - (2 * centred_points.T) @ centred_candidates
        tolerance = 1e-12 * sq_norms
        if np.isinf(limit).any() and k <= candidates.shape[1]:
            limit = np.minimum(
                limit, np.partition(approx_sq_dist + tolerance, k - 1, axis=1)[:, k - 1]
            )
        point_idx, candidate_idx = np.nonzero(
            approx_sq_dist - tolerance <= limit[:, None]
        )
        point_idx += start
        sq_dist = sum(np.square(points[:, point_idx] - candidates[:, candidate_idx]))
        sort_order = np.lexsort((candidate_idx, sq_dist, point_idx))
        nearest = sort_order[
            np.arange(len(point_idx)) - np.searchsorted(point_idx, point_idx) < k
        ]
        yield point_idx[nearest], candidate_idx[nearest], sq_dist[nearest]


def z_order(batch: np.ndarray, shift: np.ndarray) -> list[bytes]:
    """Return a binary Z-order sort key for each column, on a grid offset by `shift` (0 to 1 per feature).

    The grid has 2^48 steps of 1/4096 per feature. Out-of-range values are clipped to its bounds.
    """
    quantised = np.clip(
        batch * 2**12 + (shift + 0.5) * 2**47, 0, 2**48 - 1
    ).astype(">u8", order="C")
    bits = np.unpackbits(quantised[:, :, None].view(np.uint8)[:, :, 2:], axis=2)
    return [
        key.tobytes()
        for key in np.packbits(
            bits.transpose(1, 2, 0).reshape(batch.shape[1], -1), axis=1
        )
    ]
