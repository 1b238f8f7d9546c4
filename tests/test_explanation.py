"""Test tree model scores and Shapley values against brute-force reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from swipewatch import schemas
from swipewatch.ml.features import FEATURES
from swipewatch.ml.trees import Node, TreeEnsemble
from swipewatch.plans import saved_model
from tests import brute_force
from tests.helpers import make_df, read_rows


def split(node_id, depth, feature, condition, left, right, cover):
    threshold, values = (
        (0.0, condition) if isinstance(condition, list) else (condition, [])
    )
    return Node(node_id, 1, depth, feature, threshold, values, left, right, 0.0, cover)


def make_leaf(node_id, depth, value, cover, tree_no=1):
    return Node(
        node_id, tree_no, depth, "leaf", 0.0, [], node_id, node_id, value, cover
    )


# The first tree splits on one feature twice on a path. The second is a single leaf with a non-consecutive tree_no.
SMALL_MODEL = [
    split(1, 0, "amount_cad", 100.0, 2, 3, 10.0),
    split(2, 1, "category", ["travel", ""], 4, 5, 7.0),
    make_leaf(3, 1, 2.0, 3.0),
    split(4, 2, "amount_cad", 10.0, 6, 7, 5.0),
    make_leaf(5, 2, -1.0, 2.0),
    make_leaf(6, 3, -3.0, 1.0),
    make_leaf(7, 3, 0.5, 4.0),
    make_leaf(8, 0, 0.25, 10.0, tree_no=4),
]
EDGE_CASE_ROWS = [
    {"amount_cad": amount, "category": category}
    for amount in (None, -5.0, 10.0, 99.99, 100.0)
    for category in (None, "", "travel", "Travel")
]


def test_small_model_matches_reference_on_edge_cases(spark):
    reference_model = brute_force.ReferenceTreeEnsemble(
        [node._asdict() for node in SMALL_MODEL]
    )
    explained_df = TreeEnsemble(SMALL_MODEL).with_contributions(
        make_df(spark, "feature_transactions", EDGE_CASE_ROWS), FEATURES
    )
    for row in explained_df.collect():
        assert row.log_odds == reference_model.log_odds(row)
        assert row.bias == pytest.approx(0.55)
        assert dict(zip(FEATURES, row.contributions)) == pytest.approx(
            reference_model.shapley(row)
        )


def test_staged_log_odds_preserve_tree_numbers(spark):
    staged_df = TreeEnsemble(SMALL_MODEL).staged_log_odds(
        make_df(spark, "feature_transactions", [{}])
    )
    assert dict(staged_df.select("tree_no", "log_odds").collect()) == {1: 2.0, 4: 2.25}


def test_model_without_splits_returns_constant_score(spark):
    scored_df = TreeEnsemble(SMALL_MODEL[-1:]).with_probability(
        make_df(spark, "feature_transactions", EDGE_CASE_ROWS)
    )
    assert [row.log_odds for row in scored_df.collect()] == [0.25] * len(EDGE_CASE_ROWS)


def test_missing_feature_raises_schema_error(spark):
    with pytest.raises(schemas.SchemaError, match="lacks required column.*category"):
        TreeEnsemble(SMALL_MODEL).with_probability(
            make_df(spark, "feature_transactions", EDGE_CASE_ROWS).drop("category")
        )


@pytest.fixture(scope="module")
def trees(awkward_dir):
    return brute_force.ReferenceTreeEnsemble(read_rows(awkward_dir, "model_trees"))


@pytest.fixture(scope="module")
def held_out(awkward_dir):
    return brute_force.split_train_test(read_rows(awkward_dir, "feature_transactions"))[
        1
    ]


@pytest.fixture(scope="module")
def contributions(spark, awkward_dir):
    by_transaction = defaultdict(dict)
    for trans_num, feature, contribution in saved_model.feature_contributions(
        spark, awkward_dir
    ).collect():
        by_transaction[trans_num][feature] = contribution
    return by_transaction


def test_contributions_sum_to_log_odds(trees, held_out, contributions):
    assert {
        trans_num: sum(by_feature.values())
        for trans_num, by_feature in contributions.items()
    } == pytest.approx(
        {row["trans_num"]: trees.log_odds(row) for row in held_out}, abs=1e-9
    )


def test_contributions_are_shapley_values(trees, held_out, contributions):
    row = next(row for row in held_out if row["amount_cad"] is None)
    expected = trees.shapley(row) | {"bias": trees.log_odds(row, known=())}
    assert contributions[row["trans_num"]] == pytest.approx(expected, abs=1e-10)


def test_importance_is_mean_absolute_contribution(
    spark, awkward_dir, out_dir, contributions
):
    means = {
        name: np.mean([abs(by_feature[name]) for by_feature in contributions.values()])
        for name in FEATURES
    }
    ranking = (
        saved_model.feature_importance(spark, awkward_dir, out_dir)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.feature for row in ranking] == sorted(
        means, key=means.get, reverse=True
    )
    assert {row.feature: row.mean_abs_contribution for row in ranking} == pytest.approx(
        means
    )
    exported = spark.read.csv(
        f"{out_dir}/feature_importance.csv", header=True
    ).collect()
    assert {
        row.feature: float(row.share) * sum(means.values()) for row in exported
    } == pytest.approx(means)


def test_contributions_by_value_aggregates_matching_rows(
    spark, awkward_dir, held_out, contributions
):
    effects = {
        row[:2]: row[2:]
        for row in saved_model.contributions_by_value(spark, awkward_dir).collect()
    }
    assert sum(effect[0] for effect in effects.values()) == len(FEATURES) * len(
        held_out
    )
    for feature, value, predicate in (
        ("category", "travel", lambda category: category == "travel"),
        ("amount_cad", None, lambda amount: amount is None),
        ("amount_cad", "64", lambda amount: 64 <= (amount or 0) < 128),
        ("amount_cad", "-4", lambda amount: -8 < (amount or 0) <= -4),
        ("amount_zscore", "0", lambda zscore: -1 < zscore < 1),
    ):
        rows = [row for row in held_out if predicate(row[feature])]
        shap = [contributions[row["trans_num"]][feature] for row in rows]
        fraud_count = sum(row["is_fraud"] for row in rows)
        assert effects[feature, value] == pytest.approx(
            (len(rows), fraud_count, np.mean(shap), min(shap), max(shap))
        )


def test_sampled_option_limits_contributions_to_sample(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    explained = (
        saved_model.feature_contributions(spark, input_dir, sampled=True)
        .filter("feature = 'bias'")
        .collect()
    )
    sample = saved_model.explanation_sample(spark, input_dir).collect()
    assert sorted(row.trans_num for row in explained) == sorted(
        row.trans_num for row in sample
    )
    assert sum(not row.is_fraud for row in sample) == 3_000


def test_explains_highest_scoring_transaction(
    spark, awkward_dir, trees, held_out, contributions
):
    top_row = max(held_out, key=trees.log_odds)
    rows = saved_model.explain_top_transaction(spark, awkward_dir).collect()
    assert {(row.trans_num, row.log_odds) for row in rows} == {
        (top_row["trans_num"], trees.log_odds(top_row))
    }
    actual = {row.feature: row.contribution for row in rows} | {"bias": rows[0].bias}
    assert actual == pytest.approx(contributions[top_row["trans_num"]])
    assert all((row.direction == "fraud") == (row.contribution > 0) for row in rows)


@pytest.mark.parametrize("wanted", [100, 3_000])
def test_sample_has_all_test_fraud_and_requested_legit_rows_in_time_order(
    spark, awkward_dir, held_out, wanted
):
    sample = sorted(
        saved_model.explanation_sample(spark, awkward_dir, wanted).collect()
    )
    sampled_ids = {row.trans_num for row in sample}
    fraud_count = sum(row["is_fraud"] for row in held_out)
    assert [row.sample_position for row in sample] == list(
        range(1, min(fraud_count + wanted, len(held_out)) + 1)
    )
    assert [row.trans_num for row in sample] == [
        row["trans_num"]
        for row in held_out
        if row["is_fraud"] or row["trans_num"] in sampled_ids
    ]
    assert sample == sorted(
        saved_model.explanation_sample(spark, awkward_dir, wanted).collect()
    )
