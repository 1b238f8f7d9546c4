"""Test reports on small inputs against hand-computed values: bin edges, ties and division by zero."""

from decimal import Decimal

import pytest

from swipewatch.plans import data_quality, model_evaluation, reporting
from tests.helpers import assert_same_rows, write_rows


@pytest.fixture
def store(tmp_path):
    """Provide a writer that takes a table, space-separated columns and row tuples, and returns the data directory."""

    def write(table, columns, rows):
        return write_rows(
            tmp_path,
            table,
            [dict(zip(columns.split(), row, strict=True)) for row in rows],
        )

    return write


def test_high_risk_customers_break_ties_by_loss_and_then_by_card(spark, store):
    store(
        "dim_customer",
        "customer_key cc_num_masked",
        [(1, "d"), (2, "c"), (3, "b"), (4, "a"), (5, "clean")],
    )
    facts = [
        (1, 1, "1", "0.01"),
        (1, 1, "2", "0.02"),
        (1, 0, "99", "90"),
        (2, 1, "9", "5"),
        (5, 0, "7", "7"),
    ]
    facts += [(3, 1, "8", "6"), (4, 1, "8", "7")]
    typed_facts = [
        (key, fraud, Decimal(amount), Decimal(score))
        for key, fraud, amount, score in facts
    ]
    input_dir = store(
        "fact_transaction", "customer_key is_fraud amount_cad fraud_score", typed_facts
    )
    actual = (
        reporting.high_risk_customers(spark, input_dir)
        .drop("age_group", "province_code")
        .collect()
    )
    assert actual == [
        ("d", 3, 2, 3, Decimal("0.02")),
        ("c", 1, 1, 9, 5),
        ("a", 1, 1, 8, 7),
        ("b", 1, 1, 8, 6),
    ]


def test_heatmap_covers_every_hour_of_week_and_excludes_dates_outside_calendar(
    spark, store
):
    mondays = [(20190107, 0, 1), (20190114, 0, 1), (20190114, 0, 0)]
    facts = [*mondays, (20200621, 23, 0), (20200622, 0, 1), (20190229, 5, 1)]
    input_dir = store("fact_transaction", "date_key transaction_hour is_fraud", facts)
    first, *empty_cells, last = reporting.day_hour_heatmap(spark, input_dir).collect()
    assert (first, last) == (
        (1, "Monday", 0, 3, 2, Decimal("66.67")),
        (7, "Sunday", 23, 1, 0, 0),
    )
    assert [row[3:] for row in empty_cells] == [(0, 0, None)] * 166


@pytest.fixture
def predicted_facts(store):
    store("dim_customer", "customer_key province_code", [(1, "ON"), (2, "QC")])
    store("dim_merchant", "merchant_key category", [(1, "travel")])
    facts = [
        ("a", 1, 20190131, 1, 10, "LOW"),
        ("b", 1, 20190201, 1, 20, "LOW"),
        ("c", 2, 20190201, 0, 40, "HIGH"),
    ]
    facts += [
        ("trained on", 1, 20190101, 1, 80, "LOW"),
        ("unscored", 1, 20190101, 1, 160, "LOW"),
    ]
    columns = (
        "trans_num customer_key date_key is_fraud amount_cad risk_tier merchant_key"
    )
    store("fact_transaction", columns, [(*fact, 1) for fact in facts])
    predictions = [
        ("a", 1, 1, "HIGH", 1),
        ("b", 1, 0, "LOW", 1),
        ("c", 0, 0, "LOW", 1),
        ("A", 1, 1, "HIGH", 1),
    ]
    predictions += [("trained on", 1, 1, "HIGH", 0)]
    columns = "trans_num is_fraud ml_fraud_flag ml_risk_tier is_test_set model_version"
    return store(
        "ml_predictions",
        columns,
        [(*prediction, "boosted_v1") for prediction in predictions],
    )


def test_tier_crosstab_uses_only_matched_test_rows(spark, predicted_facts):
    crosstab = reporting.rule_versus_model_tiers(spark, predicted_facts).collect()
    assert sorted(crosstab) == [
        ("HIGH", "LOW", 1, 0, 0),
        ("LOW", "HIGH", 1, 1, 10),
        ("LOW", "LOW", 1, 1, 20),
    ]


def test_each_prediction_is_counted_once_per_segment_type(spark, predicted_facts):
    assert sorted(
        reporting.model_results_by_segment(spark, predicted_facts)
        .drop("model_version")
        .collect()
    ) == [
        ("category", "travel", 1, 0, 1, 1, 1, 0.5, 20),
        ("month", "201901", 1, 0, 0, 0, 1, 1, 0),
        ("month", "201902", 0, 0, 1, 1, 0, 0, 20),
        ("province", "ON", 1, 0, 1, 0, 1, 0.5, 20),
        ("province", "QC", 0, 0, 0, 1, 0, 0, 0),
    ]


@pytest.fixture
def featured(store):
    columns = "transaction_id is_fraud is_amount_outlier age_group risk_tier fraud_type category"
    rows = [
        (5, 1, 1, "65+", "HIGH", "atm_skimming", "misc_pos"),
        (6, 1, 0, "65+", "UNKNOWN", "atm_skimming", "misc_pos"),
        (7, 1, 0, "nan", "HIGH", "atm_skimming", None),
        (8, 1, 0, None, "high", "none", "travel"),
        (9, 0, 0, "65+", "HIGH", "None", "travel"),
        (-1, 0, 0, "18-25", "UNKNOWN", "other_fraud", "travel"),
        (3, 0, 0, "18-25", "LOW", "none", "travel"),
        (4, 0, 0, "18-25", "LOW", "none", "travel"),
    ]
    return store("feature_transactions", columns, rows)


def test_crosstabs_exclude_nulls_and_keep_nonstandard_labels(spark, featured):
    assert_same_rows(
        data_quality.label_crosstabs(spark, featured).collect(),
        [
            ("is_amount_outlier", "0", 4, 3, 7, 300 / 7),
            ("is_amount_outlier", "1", 0, 1, 1, 100.0),
            ("age_group", "18-25", 3, 0, 3, 0.0),
            ("age_group", "65+", 1, 2, 3, 200 / 3),
            ("age_group", "nan", 0, 1, 1, 100.0),
            ("risk_tier", "HIGH", 1, 2, 3, 200 / 3),
            ("risk_tier", "LOW", 2, 0, 2, 0.0),
            ("risk_tier", "UNKNOWN", 1, 1, 2, 50.0),
            ("risk_tier", "high", 0, 1, 1, 100.0),
        ],
    )


def test_fraud_tiers_exclude_age_groups_without_fraud(spark, featured):
    tiers = data_quality.fraud_tiers_by_age_group(spark, featured).collect()
    assert sorted(tiers) == [("65+", 0, 0, 1, 1), ("nan", 0, 0, 1, 0)]


def test_fraud_type_share_includes_rows_with_null_category(spark, featured):
    actual = data_quality.fraud_type_by_category(spark, featured).collect()
    assert actual == [("atm_skimming", "misc_pos", 2, 75), ("none", "travel", 1, 25)]


def test_single_row_can_violate_both_label_rules(spark, featured):
    audit = data_quality.label_consistency_audit(spark, featured).collect()
    assert sorted(audit) == [("legit_with_fraud_type", 2, -1), ("unknown_tier", 2, -1)]


def test_tier_capture_divides_by_total_rows_and_handles_empty_tiers(spark, featured):
    assert_same_rows(
        data_quality.tier_capture(spark, featured).collect(),
        [
            ("LOW", 2, 0, 25.0, 0.0, 0.0, None),
            ("MEDIUM", 0, 0, 0.0, 0.0, 0.0, None),
            ("HIGH", 3, 2, 37.5, 50.0, 200 / 3, 1),
        ],
    )


def test_category_coverage_matches_exactly_and_reports_first_merchant(spark, store):
    rows = [
        (9, "travel", 1, "Later"),
        (-4, "travel", 0, "First"),
        (1, "Travel", 1, "Other"),
        (0, None, 1, "None"),
    ]
    input_dir = store(
        "localised_transactions", "transaction_id category is_fraud merchant_ca", rows
    )
    coverage = data_quality.category_coverage(spark, input_dir).collect()
    assert sorted(coverage) == [
        ("Travel", 0, 1, 1, "Other"),
        ("travel", 1, 2, 1, "First"),
    ]


def test_class_separation_with_even_counts_and_an_empty_class(spark, store):
    rows = [(0, -2.0, 5.0), (0, 0.0, 8.0), (1, 0.0, None), (1, 2.0, None)]
    input_dir = store(
        "feature_transactions", "is_fraud amount_zscore fraud_score", rows
    )
    assert_same_rows(
        data_quality.class_separation(spark, input_dir).collect(),
        [
            ("amount_zscore", -1.0, 1.0, -1.0, 1.0, 2.0, 0.5**0.5, 1),
            ("fraud_score", 6.5, None, 6.5, None, None, None, 0),
        ],
    )


def test_zscore_bins_are_right_inclusive(spark, store):
    scores = (-3.02, -3.01, -1.0, -0.9999, 0.0, 0.0, 2.0, 2.0001, 3.01, 3.02)
    input_dir = store("feature_transactions", "amount_zscore", zip(scores))
    assert {
        name: counts
        for name, *counts in data_quality.zscore_histogram(spark, input_dir).collect()
    } == {
        "< -1": [2, 20],
        "-1 to 0": [3, 30],
        "0 to 1": [0, 0],
        "1 to 2": [1, 10],
        "2 to 3": [2, 20],
    }


def test_score_bins_are_right_inclusive_and_first_bin_includes_zero(spark, store):
    rows = [
        (None, 1),
        (-0.01, 1),
        (0.0, 0),
        (10.0, 1),
        (10.01, 0),
        (100.0, 1),
        (100.0, 1),
        (100.01, 1),
    ]
    bins = data_quality.score_histogram(
        spark, store("feature_transactions", "fraud_score is_fraud", rows)
    ).collect()
    non_empty_bins = sorted(row for row in bins if any(row[1:]))
    assert non_empty_bins == [
        ("0-10", 2, 25, 1),
        ("10-20", 1, 12.5, 0),
        ("90-100", 2, 25, 2),
    ]
    assert len(bins) == 10


@pytest.fixture
def scored(store):
    """Write predictions: at threshold 0.5, ``m`` has 1 TP, 1 FP, 1 FN and 2 TN test rows; ``quiet`` has no fraud."""
    rows = [
        ("m", 1, "0.5", 1),
        ("m", 0, "0.5", 1),
        ("m", 1, "0.499999", 1),
        ("m", 0, "0.2", 1),
        ("m", 0, "0.205", 1),
    ]
    rows += [("m", 1, "0.9", 0), ("quiet", 0, "0.1", 1)]
    store(
        "fact_transaction",
        "trans_num amount_cad",
        [(str(i), 100 * (i + 1)) for i in range(len(rows))],
    )
    return store(
        "ml_predictions",
        "trans_num model_version is_fraud ml_fraud_prob is_test_set ml_fraud_flag ml_risk_tier",
        [
            (
                str(i),
                version,
                fraud,
                Decimal(prob),
                is_test,
                int(prob >= "0.5"),
                "MEDIUM" if prob > "0.3" else "LOW",
            )
            for i, (version, fraud, prob, is_test) in enumerate(rows)
        ],
    )


def test_classification_report_returns_zero_for_missing_class(spark, scored):
    assert_same_rows(
        model_evaluation.classification_report(spark, scored).collect(),
        [
            ("m", "legitimate", 2 / 3, 2 / 3, 2 / 3, 3, 0.6),
            ("m", "fraud", 0.5, 0.5, 0.5, 2, 0.6),
            ("m", "macro", 7 / 12, 7 / 12, 7 / 12, 5, 0.6),
            ("m", "weighted", 0.6, 0.6, 0.6, 5, 0.6),
            ("quiet", "legitimate", 1.0, 1.0, 1.0, 1, 1.0),
            ("quiet", "fraud", 0.0, 0.0, 0.0, 0, 1.0),
            ("quiet", "macro", 0.5, 0.5, 0.5, 1, 1.0),
            ("quiet", "weighted", 1.0, 1.0, 1.0, 1, 1.0),
        ],
    )


def test_precision_recall_curve_groups_tied_scores(spark, scored):
    assert_same_rows(
        model_evaluation.precision_recall_curve(spark, scored).collect(),
        [
            ("m", Decimal("0.500000"), 2, 0.5, 0.5, 0.4),
            ("m", Decimal("0.499999"), 3, 2 / 3, 1.0, 0.4),
            ("m", Decimal("0.205000"), 4, 0.5, 1.0, 0.4),
            ("m", Decimal("0.200000"), 5, 0.4, 1.0, 0.4),
            ("quiet", Decimal("0.100000"), 1, 0.0, 0.0, 0.0),
        ],
    )


def test_selects_lowest_threshold_with_max_net_benefit(spark, scored):
    net_benefit = model_evaluation.net_benefit_curve(spark, scored).filter(
        "model_version = 'm'"
    )
    curve = {str(row.threshold): row[2:] for row in net_benefit.collect()}
    assert curve["0.200"] == (5, 75, 400, 325, 0)
    assert curve["0.205"] == (4, 50, 400, 350, 0)
    assert curve["0.210"] == (3, 25, 400, 375, 1)
    assert curve["0.495"] == (3, 25, 400, 375, 0)
    assert curve["0.500"] == (2, 225, 200, -25, 0)
    assert curve["0.505"] == (0, 400, 0, -400, 0)


def test_scoring_summary_includes_training_rows_and_empty_tiers(spark, scored):
    assert_same_rows(
        model_evaluation.scoring_summary(spark, scored)
        .filter("model_version = 'm'")
        .collect(),
        [
            ("m", "LOW", 2, 0, 0, 100 / 3, 0.0, 0.0),
            ("m", "MEDIUM", 4, 3, 3, 200 / 3, 75.0, 75.0),
            ("m", "HIGH", 0, 0, 0, 0.0, 0.0, 0.0),
            ("m", "ALL", 6, 3, 3, 100.0, 50.0, 50.0),
        ],
    )


def test_probability_bins_are_exact_and_single_value_is_in_middle_bin(spark, scored):
    assert_same_rows(
        model_evaluation.probability_histogram(spark, scored)
        .filter("is_fraud = 0 and row_count > 0")
        .collect(),
        [
            ("m", 0, 0, 0.2, 1, 200 / 3),
            ("m", 0, 1, 0.205, 1, 200 / 3),
            ("m", 0, 59, 0.495, 1, 200 / 3),
            ("quiet", 0, 30, 0.1, 1, 60.0),
        ],
    )
