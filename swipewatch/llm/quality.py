"""A document quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear model.
Each partition computes partial sums of the normal equations, so training uses all labelled documents but only
collects the aggregates. Isotonic regression on cross-validated scores then calibrates scores to probabilities.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import to_arrays, to_matrix
from swipewatch.llm.text_statistics import STATISTICS, text_statistics
from swipewatch.operators.lookups import fits_broadcast
from swipewatch.rules import SEED
from swipewatch.sources.workspace import materialise_to_parquet

THRESHOLD = 0.5
# Minimum standard deviation, so a statistic that is nearly constant in training cannot dominate the distance.
_MIN_SPREAD = 0.02
# The regression targets are 0 and 1. Scores are clipped to [-1, 2] and binned in steps of 1/256.
_SCORE_STEPS = 256
_LOWEST_SCORE = -1
_HIGHEST_SCORE = 2


@dataclass(frozen=True)
class QualitySettings:
    """`bandwidth` is the kernel's width in standard deviations of the statistics; `ridge` is the L2 penalty."""

    features: int = 256
    bandwidth: float = 5.0
    ridge: float = 0.1
    folds: int = 4
    seed: int = SEED


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose inner products approximate a Gaussian kernel on the text statistics."""

    frequencies: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, settings: QualitySettings) -> "FourierFeatures":
        """Sample frequencies from the kernel's spectrum, scaling each statistic by its standard deviation."""
        normal = np.random.default_rng(settings.seed).standard_normal(
            (len(stddevs), settings.features // 2)
        )
        return cls(normal / (settings.bandwidth * stddevs[:, None]))

    @property
    def width(self) -> int:
        """The number of features, including the bias term."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Map each row to a bias term followed by one cosine and one sine feature per frequency."""
        phases = statistics @ self.frequencies
        sinusoids = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            phases.shape[1]
        )
        return np.hstack([np.ones((len(statistics), 1)), sinusoids])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic calibration curve mapping raw scores (`knots`) to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full, untruncated text is high quality. Null is scored as empty text."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features(text_statistics(texts)) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on the score.
        return quality_score.asNondeterministic()(text)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter `docs` to rows whose ``text`` scores at least `threshold`. Columns and duplicates are preserved."""
        return docs.filter(self.score(docs["text"]) >= threshold)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model on all rows of `docs` (``doc_id``, ``text``) that have a ``quality`` of 0 or 1 in `labels`.

    Null ids, other label values and extra columns are ignored. Multiple labels for a document are averaged, and
    duplicate documents count as separate examples. With only one class, every text is assigned that class; with
    no labels or documents, every text scores 0.5.
    """
    examples = materialise_to_parquet(
        _build_training_examples(docs, labels, settings.folds)
    )
    stddev_exprs = (
        F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
    )
    stddevs = np.array(
        [
            max(stddev or 0.0, _MIN_SPREAD)
            for stddev in examples.agg(*stddev_exprs).first()
        ]
    )
    features = FourierFeatures.draw(stddevs, settings)

    fold_equations = _normal_equations(examples, features, settings.folds)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [
            _solve_ridge(total_equations - fold, settings.ridge)
            for fold in fold_equations
        ]
    )
    curve = fit_isotonic_curve(
        *_score_histogram(examples, features, out_of_fold_weights)
    )
    return QualityModel(features, _solve_ridge(total_equations, settings.ridge), *curve)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, n_folds: int
) -> DataFrame:
    """Return ``statistics``, ``label`` and ``fold`` for each labelled document. Duplicate texts share a fold."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_arrays(text_statistics(texts))

    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    statistics = compute_statistics(F.col("text")).alias("statistics")
    # Avoid shuffling text: either broadcast the labels or compute the statistics before the join.
    if fits_broadcast(labels.select("doc_id", "quality")):
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(targets), "doc_id")
            .select(statistics, "label")
        )
    else:
        examples = docs.select("doc_id", statistics).join(targets, "doc_id")
    return examples.select(
        "statistics",
        "label",
        F.pmod(F.hash("statistics"), F.lit(n_folds)).alias("fold"),
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, n_folds: int
) -> np.ndarray:
    """Compute each fold's Gram matrix X^T X, augmented with X^T y as the last column."""
    shape = (n_folds, features.width, features.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            rows = np.column_stack(
                [features(to_matrix(batch["statistics"])), batch["label"].to_numpy()]
            )
            row_folds = batch["fold"].to_numpy()
            for fold in np.unique(row_folds):
                fold_rows = rows[row_folds == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        for fold, matrix in sums.items():
            yield pa.record_batch(
                {
                    "line": fold * shape[1] + np.arange(shape[1]),
                    "sums": to_arrays(matrix),
                }
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for row_index, values in zip(
                batch["line"].to_pylist(), to_matrix(batch["sums"]), strict=True
            ):
                sums[row_index] += values
        if sums:
            yield pa.record_batch(
                {"line": list(sums), "sums": to_arrays(np.array(list(sums.values())))}
            )

    schema = "line long, sums array<double>"
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.coalesce(parallelism).mapInArrow(sum_partition, schema)
    equations = np.zeros((n_folds * shape[1], shape[2]))
    for row_index, sums in (
        partial_sums.repartition("line")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    ):
        equations[row_index] = sums
    return equations.reshape(shape)


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> np.ndarray:
    """Return binned out-of-fold scores in ascending order, with each bin's example count and label sum."""

    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (
            features(to_matrix(statistics)) * out_of_fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.rint(scores.clip(_LOWEST_SCORE, _HIGHEST_SCORE) * _SCORE_STEPS)
            / _SCORE_STEPS
        )

    scored = examples.select(
        score_out_of_fold("statistics", "fold").alias("score"), "label"
    )
    return (
        np.array(
            sorted(scored.groupBy("score").agg(F.count("*"), F.sum("label")).collect())
        )
        .reshape(-1, 3)
        .T
    )


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ascending scores and return pool endpoints and positive rates."""
    pools: list[tuple[float, float, float, float]] = []
    for score, count, positive in zip(scores, counts, positives, strict=True):
        min_score = score
        while pools and pools[-1][3] * count >= positive * pools[-1][2]:
            min_score, _, pooled_count, pooled_positive = pools.pop()
            count, positive = count + pooled_count, positive + pooled_positive
        pools.append((min_score, score, count, positive))
    curve = {
        knot: positive / count for *knots, count, positive in pools for knot in knots
    } or {0.0: 0.5}
    return np.array(list(curve)), np.array(list(curve.values()))
