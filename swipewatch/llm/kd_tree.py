"""KD-trees (Friedman, Bentley and Finkel, 1977) with exact best-first top-k search."""

import heapq
from collections.abc import Callable
from math import inf
from typing import NamedTuple

import numpy as np

# Bounds are computed in doubles and widened by this fraction of their terms, so rounding never prunes a valid result.
_ROUNDING_TOLERANCE = 1e-12


class Metric(NamedTuple):
    """A similarity metric: `scores` scores points, and `best_terms` gives a box's per-dimension upper bounds."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_terms: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


METRICS = {
    "inner_product": Metric(
        lambda points, query: np.einsum("pd,d->p", points, query),
        lambda lows, highs, query: np.maximum(lows * query, highs * query),
    ),
    "euclidean": Metric(
        lambda points, query: -np.square(points - query).sum(axis=1),
        lambda lows, highs, query: -np.square(np.clip(query, lows, highs) - query),
    ),
}


class KDTree:
    """A KD-tree that splits at the median of the widest dimension and stores each node's minimum bounding box."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_size: int):
        self.children: dict[int, tuple[int, int]] = {}
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        nodes, lows, highs = [np.arange(len(points))], [], []
        for node, indices in enumerate(nodes):
            node_points = points[indices]
            lows.append(node_points.min(axis=0).astype(np.float64))
            highs.append(node_points.max(axis=0).astype(np.float64))
            if len(indices) <= leaf_size:
                self.leaves[node] = node_points, ids[indices]
            else:
                # Break ties by id so that a search can prune most copies of a heavily duplicated point.
                ordered = indices[
                    np.lexsort(
                        (
                            ids[indices],
                            node_points[:, (highs[node] - lows[node]).argmax()],
                        )
                    )
                ]
                self.children[node] = len(nodes), len(nodes) + 1
                nodes += np.array_split(ordered, 2)
        self.lows = np.array(lows)
        self.highs = np.array(highs)
        self.smallest_ids = [int(ids[indices].min()) for indices in nodes]

    def search(
        self,
        query: np.ndarray,
        k: int,
        metric: Metric,
        floor: float = -inf,
        exclude_id: int | None = None,
    ) -> list[tuple[float, int]]:
        """Return (score, id) for the top `k` points scoring at least `floor`, by descending score then ascending id.

        Nodes are visited in descending order of their upper bound, until none can improve on the current kth result.
        """
        terms = metric.best_terms(self.lows, self.highs, query.astype(np.float64))
        bounds = terms.sum(axis=1) + _ROUNDING_TOLERANCE * np.abs(terms).sum(axis=1)
        costs = (-np.floor(bounds) if query.dtype.kind == "i" else -bounds).tolist()

        # Results and nodes share the same sort key: negated score, then id.
        top_k, cutoff, frontier = (
            [],
            (-floor, inf),
            [(costs[0], self.smallest_ids[0], 0)],
        )
        while frontier and frontier[0] < cutoff:
            node = heapq.heappop(frontier)[2]
            if node in self.children:
                for child in self.children[node]:
                    heapq.heappush(
                        frontier, (costs[child], self.smallest_ids[child], child)
                    )
                continue
            points, ids = self.leaves[node]
            scores = metric.scores(points, query)
            eligible = np.flatnonzero(scores >= -cutoff[0])
            if len(eligible):
                candidates = zip(
                    (-scores[eligible]).tolist(), ids[eligible].tolist(), strict=True
                )
                top_k = sorted(
                    [
                        *top_k,
                        *(result for result in candidates if result[1] != exclude_id),
                    ]
                )[:k]
                cutoff = top_k[-1] if len(top_k) == k else cutoff
        return [(-cost, point_id) for cost, point_id in top_k]
