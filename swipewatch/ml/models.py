"""Trained fraud models, each pairing a classifier with the encoders used to train it.

Every classifier adds ``fraud_prob`` and ``log_odds`` to a feature matrix, and can also explain its predictions
with a ``bias`` and exact per-feature Shapley ``contributions``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from math import inf, nextafter

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.numeric import clip
from swipewatch.functions.risk import probability
from swipewatch.ml.features import FEATURES, Encoders, assemble_features
from swipewatch.ml.trees import LEAF, Node, TreeEnsemble
from swipewatch.session import run_concurrently
from swipewatch.sources import files
from swipewatch.sources.tables import read_table
from swipewatch.sources.workspace import output_dir

# A forest can predict exactly 0 or 1. Clip probabilities by this margin so that the log-odds stay finite.
_PROBABILITY_EPSILON = 1e-12


@dataclass(frozen=True)
class LogisticClassifier:
    """Logistic regression on standardised features. Scoring is a single column expression."""

    scaling: Mapping[str, Sequence[float]]
    coefficients: Mapping[str, float]
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticClassifier":
        """Load a classifier written by `save`."""
        return cls(**files.read_json(spark, f"{path}/terms.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling statistics, coefficients and intercept as JSON."""
        files.write_json(spark, f"{path}/terms.json", asdict(self))

    def with_probability(self, matrix: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``fraud_prob``."""
        scored = matrix.withColumn(
            "log_odds", sum(map(self._term, self.coefficients), F.lit(self.intercept))
        )
        return scored.withColumn("fraud_prob", probability(F.col("log_odds")))

    def with_contributions(
        self, matrix: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Add scores and log-odds contributions. Each feature's baseline is its training mean, where its term is 0."""
        explanation_cols = {
            "bias": F.lit(self.intercept),
            "contributions": F.array(*map(self._term, features)),
        }
        return self.with_probability(matrix).withColumns(explanation_cols)

    def _term(self, feature: str) -> Column:
        mean, stddev = self.scaling[feature]
        return (F.col(feature) - mean) / stddev * self.coefficients[feature]


@dataclass(frozen=True)
class ForestClassifier:
    """A Spark ML random forest."""

    forest: RandomForestClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestClassifier":
        """Load a classifier written by `save`."""
        return cls(RandomForestClassificationModel.read().session(spark).load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest in Spark ML's native format."""
        self.forest.write().session(spark).overwrite().save(path)

    def with_probability(self, matrix: DataFrame) -> DataFrame:
        """Add ``fraud_prob``, the mean fraud probability across trees, and its ``log_odds``."""
        fraud_prob = vector_to_array(F.col("probability"))[1].alias("fraud_prob")
        scored = self.forest.transform(assemble_features(matrix)).select(
            *matrix.columns, fraud_prob
        )
        clipped_prob = clip(
            F.col("fraud_prob"), _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON
        )
        return scored.withColumn("log_odds", F.log(clipped_prob / (1 - clipped_prob)))

    def with_contributions(
        self, matrix: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Add scores and contributions to ``fraud_prob``; a forest is additive in probability, not in log-odds."""
        explained = self._as_ensemble(matrix.sparkSession).with_contributions(
            matrix, features
        )
        return self.with_probability(explained.drop("log_odds", "fraud_prob"))

    def _as_ensemble(self, spark: SparkSession) -> TreeEnsemble:
        """Convert the forest to a `TreeEnsemble`.

        Python can only access the nodes through the saved model. Collecting them is bounded by the size of the
        forest already in memory.
        """
        path = output_dir(spark, None, "forest")
        n_trees = self.forest.getNumTrees
        self.save(spark, path)
        nodes_df = (
            spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .select("*", "split.*")
        )
        split_cols = ("featureIndex", F.get("leftCategoriesOrThreshold", 0))
        nodes, depths = [], {}
        # Spark numbers a parent before its children.
        for tree_id, node_id, left, right, weights, feature_idx, threshold in sorted(
            nodes_df.select(
                "treeID", "id", "leftChild", "rightChild", "impurityStats", *split_cols
            ).collect()
        ):
            depth = depths.pop((tree_id, node_id), 0)
            cover = sum(weights)
            if left < 0:
                node_fields = (
                    LEAF,
                    0.0,
                    [],
                    node_id,
                    node_id,
                    weights[1] / cover / n_trees,
                )
            else:
                # Spark ML goes left on <= threshold while `Node` uses <, so take the next larger float.
                node_fields = (
                    FEATURES[feature_idx],
                    nextafter(threshold, inf),
                    [],
                    left,
                    right,
                    0.0,
                )
                depths[tree_id, left] = depths[tree_id, right] = depth + 1
            nodes.append(Node(node_id, tree_id + 1, depth, *node_fields, cover))
        return TreeEnsemble(nodes)


_FORMATS = {
    "logistic": LogisticClassifier,
    "forest": ForestClassifier,
    "trees": TreeEnsemble,
}


@dataclass(frozen=True)
class FraudModel:
    """A persistable classifier and its encoders, for scoring transactions with engineered features."""

    name: str
    encoders: Encoders
    classifier: LogisticClassifier | ForestClassifier | TreeEnsemble

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load a model written by `save`."""
        metadata = files.read_json(spark, f"{path}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"no completely saved model in {path}")
        classifier = _FORMATS[metadata["format"]].load(
            spark, f"{path}/{metadata['format']}"
        )
        return cls(
            metadata["name"], Encoders.load(spark, f"{path}/encoders"), classifier
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier and encoders under `path`, writing the metadata file last."""
        (format_name,) = (
            name
            for name, model_class in _FORMATS.items()
            if isinstance(self.classifier, model_class)
        )
        run_concurrently(
            spark,
            lambda: self.classifier.save(spark, f"{path}/{format_name}"),
            lambda: self.encoders.save(f"{path}/encoders"),
        )
        files.write_json(
            spark,
            f"{path}/model.json",
            {"name": self.name, "format": format_name, "features": FEATURES},
        )

    def with_probability(self, transactions: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``fraud_prob`` to transactions with features, leaving input columns unchanged."""
        return self._through_matrix(transactions, self.classifier.with_probability)

    def with_contributions(
        self, transactions: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Add the `with_probability` columns, plus ``bias`` and the ``contributions`` of `features`."""
        return self._through_matrix(
            transactions,
            lambda matrix: self.classifier.with_contributions(matrix, features),
        )

    def _through_matrix(
        self, transactions: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        matrix = self.encoders.to_matrix(
            transactions.withColumn("_original", F.struct("*"))
        )
        scored = score_fn(matrix.select("_original", *FEATURES)).drop(*FEATURES)
        return scored.select("_original.*", "*").drop("_original")


def load_deployed_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> FraudModel | TreeEnsemble:
    """Load the trained model from `model_dir` if given, otherwise from the ``model_trees`` table in `data_dir`."""
    if model_dir:
        return FraudModel.load(spark, model_dir)
    return TreeEnsemble.from_table(read_table(spark, data_dir, "model_trees"))
