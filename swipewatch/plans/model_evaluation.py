"""Jobs that evaluate published model versions using their stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch import rules
from swipewatch.ml import evaluation, thresholds
from swipewatch.operators.model_reports import held_out
from swipewatch.sources.reports import export_report
from swipewatch.sources.tables import read_table
from swipewatch.sources.warehouse import FACT, PREDICTIONS
from swipewatch.sources.workspace import output_dir

VERSION_COLUMN = "model_version"


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTIONS).withColumnRenamed(
        "ml_fraud_prob", "score"
    )


def _read_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out(_read_scores(spark, data_dir))


def _read_test_scores_with_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    amounts = read_table(spark, data_dir, FACT).select("trans_num", "amount_cad")
    return _read_test_scores(spark, data_dir).join(amounts, "trans_num")


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = rules.DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model version's confusion matrix on the test set."""
    return evaluation.confusion_matrix(
        _read_test_scores(spark, data_dir), [VERSION_COLUMN], threshold
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = rules.DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model version's per-class precision, recall and F1 on the test set."""
    return evaluation.classification_report(
        _read_test_scores(spark, data_dir), [VERSION_COLUMN], threshold
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's precision-recall curve, using every predicted probability as a threshold."""
    return evaluation.precision_recall_curve(
        _read_test_scores(spark, data_dir), [VERSION_COLUMN]
    )


def model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank model versions by average precision, which suits imbalanced classes, and write the result as CSV."""
    comparison = evaluation.compare_models(
        _read_test_scores(spark, data_dir), VERSION_COLUMN, rules.MODEL_VERSIONS
    )
    return export_report(
        comparison, f"{output_dir(spark, out_dir, 'comparison')}/model_comparison.csv"
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each model version across the threshold grid and write the curves as CSV."""
    sweep = thresholds.threshold_sweep(
        _read_test_scores(spark, data_dir), [VERSION_COLUMN]
    ).select(VERSION_COLUMN, *thresholds.CURVE)
    path = f"{output_dir(spark, out_dir, 'sweep')}/threshold_curve.csv"
    return export_report(sweep.sortWithinPartitions(VERSION_COLUMN, "threshold"), path)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's metrics at its F2-optimal threshold and at the default threshold."""
    sweep = thresholds.threshold_sweep(
        _read_test_scores(spark, data_dir), [VERSION_COLUMN]
    )
    return thresholds.choose_thresholds(sweep, [VERSION_COLUMN]).select(
        VERSION_COLUMN, "choice", *thresholds.CURVE
    )


def business_cost(
    spark: SparkSession,
    data_dir: str,
    false_alert_cost: float = rules.FALSE_ALERT_COST_CAD,
) -> DataFrame:
    """Compare each model version's business cost at the default and tuned thresholds."""
    return thresholds.business_cost(
        _read_test_scores_with_amounts(spark, data_dir),
        [VERSION_COLUMN],
        false_alert_cost,
    )


def net_benefit_curve(
    spark: SparkSession,
    data_dir: str,
    false_alert_cost: float = rules.FALSE_ALERT_COST_CAD,
) -> DataFrame:
    """Compute each model version's net benefit across the threshold grid and flag the best threshold."""
    return thresholds.net_benefit_curve(
        _read_test_scores_with_amounts(spark, data_dir),
        [VERSION_COLUMN],
        false_alert_cost,
    )


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, flagged and fraudulent transactions by model version and risk tier."""
    return evaluation.tier_summary(_read_scores(spark, data_dir), [VERSION_COLUMN])


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of predicted probabilities by model version and fraud label."""
    return evaluation.score_density(
        _read_scores(spark, data_dir), [VERSION_COLUMN, "is_fraud"]
    )
