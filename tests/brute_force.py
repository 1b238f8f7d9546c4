"""Brute-force reference implementations used to verify the distributed ML operators."""

from itertools import combinations
from math import comb

import numpy as np

from swipewatch.ml.features import FEATURES, TEXT_FEATURES


def split_train_test(rows):
    """Split feature rows chronologically into 80% training and 20% test sets."""
    sorted_rows = sorted(
        rows, key=lambda row: (row["trans_date_trans_time"], row["transaction_id"])
    )
    return sorted_rows[: len(rows) * 4 // 5], sorted_rows[len(rows) * 4 // 5 :]


def build_feature_matrix(rows, all_rows):
    """Build the feature matrix for `rows`, ordinal-encoding text by the sorted values in `all_rows`."""

    def encode_column(name):
        if name not in TEXT_FEATURES:
            return [row[name] or 0 for row in rows]
        categories = sorted(
            {"nan" if row[name] is None else row[name] for row in all_rows}
        )
        return [
            categories.index("nan" if row[name] is None else row[name]) for row in rows
        ]

    return np.array([encode_column(name) for name in FEATURES], dtype=float).T


def find_nearest_neighbours(vectors, k):
    """Return the (index, distance) of each vector's `k` nearest neighbours, breaking ties by lowest index."""
    neighbours = []
    for i, vector in enumerate(vectors):
        squared_distances = sum(np.square(vectors - vector).T)
        nearest_indices = [
            j for j in np.argsort(squared_distances, kind="stable") if j != i
        ][:k]
        neighbours.append(
            [(int(j), float(np.sqrt(squared_distances[j]))) for j in nearest_indices]
        )
    return neighbours


class ReferenceTreeEnsemble:
    """A tree ensemble that scores one row at a time by traversing a node table."""

    def __init__(self, nodes):
        self.nodes = {node["node_id"]: node for node in nodes}
        self.roots = [node for node in nodes if node["node_depth"] == 0]

    def worth(self, node, row, known):
        """Return the expected leaf value under `node`, conditioned on the features in `known`."""
        if node["feature"] == "leaf":
            return node["leaf_value"]
        left = self.nodes[node["left_id"]]
        right = self.nodes[node["right_id"]]
        if node["feature"] not in known:
            return (
                sum(
                    child["cover"] * self.worth(child, row, known)
                    for child in (left, right)
                )
                / node["cover"]
            )
        value = row[node["feature"]]
        goes_left = (
            value in node["left_values"]
            if isinstance(value, str | None)
            else value < node["threshold"]
        )
        return self.worth(left if goes_left else right, row, known)

    def log_odds(self, row, known=FEATURES):
        """Sum the expected leaf values of all trees, conditioned on the features in `known`."""
        return sum(self.worth(root, row, known) for root in self.roots)

    def shapley(self, row):
        """Compute exact Shapley values by enumerating every subset of each tree's features."""
        shapley_values = dict.fromkeys(FEATURES, 0.0)
        for root in self.roots:
            tree_features = {
                node["feature"]
                for node in self.nodes.values()
                if node["tree_no"] == root["tree_no"]
            } - {"leaf"}
            subsets = [
                frozenset(subset)
                for size in range(len(tree_features) + 1)
                for subset in combinations(tree_features, size)
            ]
            expected_values = {
                subset: self.worth(root, row, subset) for subset in subsets
            }
            for subset in subsets:
                for feature in tree_features - subset:
                    contribution = (
                        expected_values[subset | {feature}] - expected_values[subset]
                    )
                    shapley_values[feature] += contribution / (
                        len(tree_features) * comb(len(tree_features) - 1, len(subset))
                    )
        return shapley_values
