"""Test each step of the quality classifier against NumPy, and the full model on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swipewatch.llm.quality import (
    FourierFeatures,
    QualitySettings,
    fit_quality_model,
    fit_isotonic_curve,
)
from swipewatch.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    table,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def sample(seed):
    """Return a text and its quality label. Two in five texts are deliberately corrupted for the test."""
    text = generate_text(seed, 40 + seed % 200)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        "buy now " * (20 + seed % 50),
        text[:12],
    ]
    return (corrupted[seed % 10], 0) if seed % 10 < len(corrupted) else (text, 1)


TEXTS, QUALITY = zip(*map(sample, range(400)))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_extra_columns(
        make_documents(spark, TEXTS), "label", "statistics", "fold", "quality"
    )
    return fit_quality_model(
        docs_df,
        with_extra_columns(
            table(spark, LABELS_SCHEMA, enumerate(QUALITY[:300])), "text", "label"
        ),
    )


def scores(spark, model, texts):
    scored_df = make_documents(spark, texts).select(
        "doc_id", model.score(F.col("text"))
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def test_text_statistics_match_hand_computed_values():
    stats, *blank_stats = text_statistics(pa.array(["Go go go!\nGo go go!", None, ""]))
    expected = {
        "upper_case_share": 2 / 19,
        "exclamation_share": 2 / 19,
        "distinct_word_share": 2 / 6,
    }
    expected |= {
        "top_word_share": 4 / 6,
        "repeated_trigram_share": 1 / 6,
        "repeated_line_share": 1 / 2,
    }
    assert {name: stats[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert not np.any(blank_stats)


def test_fourier_features_approximate_the_gaussian_kernel():
    scales = np.array([1.0, 10.0])
    points = np.random.default_rng(0).normal(size=(30, 2)) * [1, 10]
    features = FourierFeatures.draw(
        scales, QualitySettings(features=20_000, bandwidth=1.5)
    )(points)[:, 1:]
    squared_distances = np.square((points[:, None] - points) / scales).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 1.5**2)), abs=0.03
    )


def test_isotonic_curve_matches_max_min_formula():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 6, 30)
    positives = rng.binomial(counts, np.linspace(0, 1, 30))
    positive_rates = [
        [
            positives[a : b + 1].sum() / max(counts[a : b + 1].sum(), 1)
            for b in range(30)
        ]
        for a in range(30)
    ]
    expected = [
        max(min(positive_rates[a][index:]) for a in range(index + 1))
        for index in range(30)
    ]
    assert np.interp(
        np.arange(30), *fit_isotonic_curve(np.arange(30), counts, positives)
    ) == pytest.approx(expected)


def test_weights_match_ridge_solution_with_broadcast_and_shuffle_joins(
    spark, model, as_if_large
):
    design = model.features(text_statistics(pa.array(TEXTS[:300])))
    ridge = QualitySettings().ridge * np.eye(design.shape[1])
    expected_weights = np.linalg.solve(
        design.T @ design + ridge, design.T @ QUALITY[:300]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    shuffle_model = fit_quality_model(
        make_documents(spark, TEXTS),
        table(spark, LABELS_SCHEMA, enumerate(QUALITY[:300])),
    )
    assert shuffle_model.weights == pytest.approx(model.weights, abs=1e-8)


def test_holdout_scores_are_accurate_and_calibrated(spark, model):
    holdout_scores = scores(spark, model, TEXTS[300:])
    assert np.mean((holdout_scores >= 0.5) == QUALITY[300:]) >= 0.98
    assert np.mean(np.square(holdout_scores - QUALITY[300:])) < 0.02


def test_edge_case_texts_are_scored_and_retained_rows_are_unchanged(spark, model):
    edge_case_scores = scores(
        spark, model, [None, "", "\n", "😀", "x" * 500_000, generate_text(1, 100_000)]
    )
    assert (
        edge_case_scores[0] == edge_case_scores[1]
        and ((0 <= edge_case_scores) & (edge_case_scores <= 1)).all()
    )
    docs_df = with_extra_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, TEXTS[5]), (1, TEXTS[5]), (None, TEXTS[5]), (2, TEXTS[0])],
        ),
        "score",
    )
    assert [row[1:] for row in model.keep_good(docs_df).collect()] == [
        (TEXTS[5], "extra")
    ] * 3
    assert model.keep_good(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, None), (1, 7), (None, 0)], 0.5),
        ([(0, 1), (1, 1)], 1),
        ([(0, 0), (0, 0), (0, 0), (0, 1)], 0.25),
    ],
)
def test_too_few_labels_yield_constant_score(spark, labels, score):
    fitted_model = fit_quality_model(
        make_documents(spark, [None, "Some text."]), table(spark, LABELS_SCHEMA, labels)
    )
    assert scores(spark, fitted_model, [None, TEXTS[5]]).tolist() == [score, score]
