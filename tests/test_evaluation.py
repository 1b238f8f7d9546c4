"""Test classifier metrics against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from swipewatch.ml import evaluation
from swipewatch.schemas import DOUBLE, INT, schema_of
from swipewatch.sources.tables import create_local_dataframe


def make_scores_df(spark, labels, scores):
    df = create_local_dataframe(
        spark, zip(labels, scores), schema_of(is_fraud=INT, score=DOUBLE)
    )
    return df.withColumn("model", F.lit("m"))


@pytest.mark.parametrize(
    ("labels", "scores", "pr_auc", "roc_auc"),
    [
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 5 / 6, 0.75),
        ([0, 1, 0, 0], [0.5, 0.5, 0.5, 0.5], 0.25, 0.5),
        ([0, 0], [0.1, 0.9], 0, None),
        ([1, 1], [0.1, 0.9], 1, None),
    ],
)
def test_ranking_metrics(spark, labels, scores, pr_auc, roc_auc):
    metrics = evaluation.compute_metrics(
        make_scores_df(spark, labels, scores), ["model"]
    ).first()
    assert (metrics.pr_auc, metrics.roc_auc) == pytest.approx((pr_auc, roc_auc))


def test_compare_models_breaks_ties_by_preference_order(spark):
    scores_df = make_scores_df(spark, [0, 1], [0.2, 0.7]).withColumn(
        "model", F.explode(F.array(*map(F.lit, "abc")))
    )
    comparison = evaluation.compare_models(
        scores_df, "model", ["absent", "c"]
    ).collect()
    assert [row.model for row in comparison if row.is_best] == ["c"]
    assert {row.gain_over_baseline for row in comparison} == {None}
