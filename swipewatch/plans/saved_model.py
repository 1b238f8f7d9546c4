"""Scoring, early-stopping analysis and explanation jobs for a saved model.

The model is loaded from a training job's output in ``model_dir`` if given, otherwise from the ``model_trees`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions.risk import model_decision
from swipewatch.ml import early_stopping, explanation
from swipewatch.ml.features import FEATURES
from swipewatch.ml.models import FraudModel, load_deployed_model
from swipewatch.ml.split import TIME_ORDER, TimeSplit
from swipewatch.ml.trees import TreeEnsemble
from swipewatch.operators.partitioning import repartition_evenly
from swipewatch.session import run_concurrently
from swipewatch.sources.reports import export_report
from swipewatch.sources.tables import read_table, table_path, write_table
from swipewatch.sources.workspace import output_dir


def _load_split(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, int]:
    """Return the keys, label and features of a chronological split, along with its row count."""
    transactions = read_table(spark, data_dir, "feature_transactions")
    split = TimeSplit.of(transactions)
    split_df = split.rows(transactions, name).select(
        "trans_num", *TIME_ORDER, "is_fraud", *FEATURES
    )
    return split_df, split.sizes[name]


def _load_model_and_split(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    name: str,
    sampled: bool = False,
) -> tuple[FraudModel | TreeEnsemble, DataFrame]:
    """Load the model and a split (or its `explanation_sample` if `sampled`), repartitioned evenly for scoring."""
    model, (split_df, row_count) = run_concurrently(
        spark,
        lambda: load_deployed_model(spark, data_dir, model_dir),
        lambda: _load_split(spark, data_dir, name),
    )
    return model, repartition_evenly(
        explanation.sample_to_explain(split_df) if sampled else split_df,
        row_count,
        "transaction_id",
    )


def _compute_test_contributions(
    spark: SparkSession, data_dir: str, model_dir: str | None, sampled: bool
) -> DataFrame:
    model, test_df = _load_model_and_split(spark, data_dir, model_dir, "test", sampled)
    return model.with_contributions(test_df, FEATURES)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = rules.DECISION_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every transaction with the saved model and write its probability, flag and tier."""
    model = load_deployed_model(spark, data_dir, model_dir)
    scored = model.with_probability(read_table(spark, data_dir, "feature_transactions"))
    prediction_columns = {
        "ml_fraud_prob": F.col("fraud_prob"),
        **model_decision(F.col("fraud_prob"), threshold),
    }
    predictions = scored.withColumns(prediction_columns).select(
        "trans_num", "is_fraud", "log_odds", *prediction_columns
    )
    return write_table(
        predictions, table_path(output_dir(spark, out_dir, "score"), "predictions")
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    patience: int = early_stopping.PATIENCE,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate each boosting round on the validation set to find the best number of trees."""
    model, validation_df = _load_model_and_split(
        spark, data_dir, model_dir, "validation"
    )
    if isinstance(model, FraudModel):
        model, validation_df = model.classifier, model.encoders.to_matrix(validation_df)
    if not isinstance(model, TreeEnsemble):
        raise ValueError(
            f"the model in {model_dir} was not boosted, so it has no rounds to replay"
        )
    return early_stopping.replay(model, validation_df, patience)


def explanation_sample(
    spark: SparkSession,
    data_dir: str,
    legit_rows: int = explanation.SAMPLED_LEGIT_ROWS,
    seed: int = rules.SEED,
) -> DataFrame:
    """Select test transactions to explain: all fraud rows, since they are rare, and a sample of legitimate rows."""
    test_df, _ = _load_split(spark, data_dir, "test")
    sample = explanation.sample_to_explain(test_df.drop(*FEATURES), legit_rows, seed)
    return sample.select(
        "sample_position", "trans_num", "trans_date_trans_time", "is_fraud"
    )


def feature_contributions(
    spark: SparkSession,
    data_dir: str,
    sampled: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose each test transaction's score into a bias term and per-feature contributions."""
    return explanation.contributions_by_feature(
        _compute_test_contributions(spark, data_dir, model_dir, sampled)
    )


def contributions_by_value(
    spark: SparkSession,
    data_dir: str,
    sampled: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Summarise which feature values increase or decrease fraud scores on the test set."""
    return explanation.effect_of_values(
        _compute_test_contributions(spark, data_dir, model_dir, sampled)
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampled: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank features by contribution magnitude on the test set and write the ranking as CSV."""
    ranking = explanation.importance(
        _compute_test_contributions(spark, data_dir, model_dir, sampled)
    )
    return export_report(
        ranking, f"{output_dir(spark, out_dir, 'importance')}/feature_importance.csv"
    )


def explain_top_transaction(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Explain the prediction for the highest-scoring test transaction."""
    model, test_df = _load_model_and_split(spark, data_dir, model_dir, "test")
    return explanation.explain_riskiest(test_df, model)
