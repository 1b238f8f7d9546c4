"""Scoring and SHAP explanations for a gradient-boosted tree model stored as a node table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.functions.literals import array_literal, index_of
from swipewatch.functions.risk import probability
from swipewatch.ml import kernels
from swipewatch.sources.tables import create_local_dataframe, write_table

LEAF = "leaf"

# Cap the model size because it is serialised to every task. 300 full trees of depth 6 have 38,100 nodes.
MAX_NODES = 500_000


class Node(NamedTuple):
    """One row of the node table.

    Numeric values below `threshold` and strings in `left_values` go left. All other values, including
    null, go right. A leaf's child IDs point to itself, and `cover` is the node's training weight.
    """

    node_id: int
    tree_no: int
    node_depth: int
    feature: str
    threshold: float
    left_values: Sequence[str]
    left_id: int
    right_id: int
    leaf_value: float
    cover: float


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds of fraud.

    Scoring maps over Arrow batches without a shuffle, so it also supports streaming DataFrames.
    """

    nodes: Sequence[Node]

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> "TreeEnsemble":
        """Build an ensemble from a node table, validating that it is small enough to send to tasks."""
        rows = nodes_df.select(*Node._fields).limit(MAX_NODES + 1).collect()
        if not 0 < len(rows) <= MAX_NODES:
            raise ValueError(f"a tree model must have from 1 to {MAX_NODES} nodes")
        return cls([Node(*row) for row in rows])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Load an ensemble written by `save`."""
        return cls.from_table(spark.read.schema(schemas.MODEL_TREES).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table to `path`."""
        write_table(
            create_local_dataframe(spark, self.nodes, schemas.MODEL_TREES), path
        )

    @property
    def roots(self) -> list[Node]:
        """The root node of each tree, in boosting order."""
        return sorted(
            (node for node in self.nodes if node.node_depth == 0),
            key=lambda node: node.tree_no,
        )

    @property
    def features(self) -> list[str]:
        """The sorted names of the features that the model splits on."""
        return sorted({node.feature for node in self.nodes} - {LEAF})

    def with_left_values(
        self, vocabularies: Mapping[str, Sequence[str]]
    ) -> "TreeEnsemble":
        """Return a copy with `left_values` populated for each split on a label-encoded feature."""
        left_values = (
            vocabularies.get(node.feature, [])[: max(0, ceil(node.threshold))]
            for node in self.nodes
        )
        return TreeEnsemble(
            [
                node._replace(left_values=list(values))
                for node, values in zip(self.nodes, left_values)
            ]
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``fraud_prob``."""
        scores = self._per_row(
            df, self.features, lambda *args: sum(kernels.tree_outputs(*args))[None, :]
        )
        return df.withColumn("log_odds", scores[0]).withColumn(
            "fraud_prob", probability(F.col("log_odds"))
        )

    def staged_log_odds(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``tree_no``, with the cumulative ``log_odds`` through that tree."""
        sums = self._per_row(
            df,
            self.features,
            lambda *args: np.cumsum([*kernels.tree_outputs(*args)], axis=0),
        )
        tree_numbers = array_literal([root.tree_no for root in self.roots], "int")
        staged = df.withColumn("_sums", sums).select(
            *df.columns, F.posexplode("_sums").alias("tree_no", "log_odds")
        )
        return staged.withColumn("tree_no", F.get(tree_numbers, F.col("tree_no")))

    def with_contributions(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the `with_probability` columns, plus ``bias`` and per-feature SHAP ``contributions`` in log-odds."""
        missing_features = sorted(set(self.features) - set(features))
        if missing_features:
            raise ValueError(f"the model also tests {', '.join(missing_features)}")

        def explain(trees: Sequence[kernels.Split], batch: np.ndarray) -> np.ndarray:
            bias = np.full(batch.shape[1], sum(map(kernels.expected_output, trees)))
            return np.vstack(
                [
                    sum(kernels.tree_outputs(trees, batch)),
                    bias,
                    kernels.shapley_values(trees, batch),
                ]
            )

        explanation = F.col("_parts")
        columns = {
            "log_odds": explanation[0],
            "fraud_prob": probability(explanation[0]),
        }
        columns |= {
            "bias": explanation[1],
            "contributions": F.slice(explanation, 3, len(features)),
        }
        return (
            df.withColumn("_parts", self._per_row(df, features, explain))
            .withColumns(columns)
            .drop("_parts")
        )

    def _per_row(
        self,
        df: DataFrame,
        features: Sequence[str],
        batch_fn: Callable[..., np.ndarray],
    ) -> Column:
        """Return `batch_fn(trees, batch)` as an array column. Strings are encoded so only numbers leave the JVM."""
        schemas.require_columns(df, features, "the model input")
        vocabularies = {
            name: sorted(
                {
                    value
                    for node in self.nodes
                    if node.feature == name
                    for value in node.left_values
                }
                - {None}
            )
            for name in features
            if df.schema[name].dataType == schemas.TEXT
        }
        inputs = [
            index_of(name, vocabularies[name]) if name in vocabularies else F.col(name)
            for name in features
        ]
        trees = self._linked(features, vocabularies)
        num_features = len(features)

        @F.arrow_udf("array<double>")
        def evaluate_trees(vectors: pa.Array) -> pa.Array:
            return kernels.to_vectors(
                batch_fn(trees, kernels.to_batch(vectors, num_features))
            )

        # Mark the UDF nondeterministic so a filter on its result cannot make Spark evaluate it twice.
        return evaluate_trees.asNondeterministic()(
            F.array(*inputs).cast("array<double>")
        )

    def _linked(
        self, features: Sequence[str], vocabularies: dict[str, list[str]]
    ) -> list[kernels.Split]:
        nodes_by_id = {(node.tree_no, node.node_id): node for node in self.nodes}

        def build_subtree(node: Node) -> kernels.Split | kernels.Leaf:
            if node.feature == LEAF:
                return kernels.Leaf(node.cover, node.leaf_value)
            left_codes = None
            if node.feature in vocabularies:
                if node.threshold and not node.left_values:
                    raise ValueError(
                        f"the model splits {node.feature} by its code, so it needs its encoders"
                    )
                # Nulls and out-of-vocabulary strings are encoded as -1, which indexes the trailing False.
                left_codes = np.array(
                    [
                        *(
                            value in node.left_values
                            for value in vocabularies[node.feature]
                        ),
                        False,
                    ]
                )
            left, right = (
                build_subtree(nodes_by_id[node.tree_no, child])
                for child in (node.left_id, node.right_id)
            )
            return kernels.Split(
                node.cover,
                features.index(node.feature),
                node.threshold,
                left_codes,
                left,
                right,
            )

        return [build_subtree(root) for root in self.roots]
