"""Incremental scoring: ingest new CSV records, compute features, then store and score them in one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import rules, schemas
from swipewatch.functions.risk import model_decision
from swipewatch.ml.features import FEATURES
from swipewatch.ml.models import load_deployed_model
from swipewatch.operators import localisation
from swipewatch.operators.lookups import select_matching_keys
from swipewatch.operators.reconciliation import reconcile
from swipewatch.operators.risk_features import with_risk_features
from swipewatch.schemas import DOUBLE, INT, LONG, TEXT
from swipewatch.session import run_concurrently
from swipewatch.sources import feed
from swipewatch.sources.card_secret import read_card_secret
from swipewatch.sources.loads import LoadedTable
from swipewatch.sources.merchant_pool import read_merchant_pool
from swipewatch.sources.reports import write_figures
from swipewatch.sources.tables import read_table
from swipewatch.sources.workspace import output_dir, materialise_to_parquet

# Tie-breakers are needed: src_row can repeat across files, and files read directly have no line numbers.
DELIVERY_ORDER = ("src_row", "file_name", "line_no", "trans_num")

_SCORES = {
    "log_odds": DOUBLE,
    "ml_fraud_prob": DOUBLE,
    "ml_fraud_flag": INT,
    "ml_risk_tier": TEXT,
}
_PREDICTIONS = schemas.schema_of(transaction_id=LONG, trans_num=TEXT, **_SCORES)


def score_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_dir: str | None = None,
    model_dir: str | None = None,
    csv_files: str | None = None,
    rate: float = rules.USD_TO_CAD,
    card_secret_file: str | None = None,
) -> DataFrame:
    """Compute features for the transactions delivered in `data_dir`, append them to the history and score them.

    Quartiles, card baselines and the distance cap use both historical and new rows; existing rows are never updated.
    `history_dir` (default: `data_dir`) contains the history, the merchant pool and, unless `model_dir` points to a
    trained model, ``model_trees``. The append-only feature and prediction tables are stored in ``<out_dir>/scored``.

    Returns the delivered transactions not in the initial history. Redelivered ones return their stored values.
    """
    out_dir, history_dir = (
        output_dir(spark, out_dir, "deliveries"),
        history_dir or data_dir,
    )
    scored_dir = f"{out_dir}/scored"
    feature_table = LoadedTable(
        spark,
        scored_dir,
        "feature_transactions",
        schemas.FEATURE_TRANSACTIONS,
        "transaction_id",
    )
    prediction_table = LoadedTable(
        spark, scored_dir, "predictions", _PREDICTIONS, "transaction_id"
    )
    intake_path, model, _ = run_concurrently(
        spark,
        lambda: feed.write_delivery(
            feed.read_lines(spark, data_dir, csv_files), f"{out_dir}/deliveries"
        ),
        lambda: load_deployed_model(spark, history_dir, model_dir),
        lambda: feature_table.loads()
        or feature_table.append(read_table(spark, history_dir, "feature_transactions")),
    )
    accepted = feed.read_accepted(spark, intake_path, "file_name", "line_no")
    delivered = localisation.deduplicate_and_mask(
        accepted, DELIVERY_ORDER, rate, read_card_secret(spark, card_secret_file)
    )
    known_count = _append_new_transactions(
        feature_table, delivered, read_merchant_pool(spark, history_dir)
    )

    # IDs increase monotonically, so this also picks up rows that an interrupted run stored but did not score.
    last_scored_id = prediction_table.totals()["highest_key"]
    appended = feature_table.read(skip=1)
    unscored = (
        appended
        if last_scored_id is None
        else appended.filter(F.col("transaction_id") > last_scored_id)
    )
    prediction_columns = {
        "ml_fraud_prob": F.col("fraud_prob"),
        **model_decision(F.col("fraud_prob")),
    }
    prediction_table.append(
        model.with_probability(unscored).withColumns(prediction_columns)
    )

    scores = prediction_table.read().drop("transaction_id")
    scored = appended.join(delivered, "trans_num", "left_semi").join(
        scores, "trans_num"
    )
    quarantined_count, accepted_count, distinct_count, scored_count = run_concurrently(
        spark,
        feed.read_quarantined(spark, intake_path).count,
        accepted.count,
        delivered.count,
        scored.count,
    )
    reconcile(
        "known and scored transactions", distinct_count, known_count + scored_count
    )
    metrics = {
        "quarantined": quarantined_count,
        "repeated": accepted_count - distinct_count,
        "known": known_count,
        "scored": scored_count,
    }
    write_figures(
        spark,
        out_dir,
        "score_new_deliveries",
        {"delivered": quarantined_count + accepted_count, **metrics},
    )
    return scored.select(
        *(
            "trans_num",
            "transaction_id",
            "trans_date_trans_time",
            "cc_num_masked",
            "is_fraud",
        ),
        *(*FEATURES, "fraud_score", "risk_tier", *_SCORES),
    )


def _append_new_transactions(
    feature_table: LoadedTable, delivered: DataFrame, merchant_pool: DataFrame
) -> int:
    """Append `delivered` transactions missing from the table, and return how many were already in its initial load."""
    history = feature_table.read()
    max_id = feature_table.totals()["highest_key"]
    existing_keys = materialise_to_parquet(
        select_matching_keys(history, delivered, "trans_num")
    )
    new_rows = materialise_to_parquet(
        delivered.join(existing_keys, "trans_num", "left_anti")
    )
    known_count = existing_keys.subtract(
        select_matching_keys(feature_table.read(skip=1), delivered, "trans_num")
    ).count()

    first_id = 0 if max_id is None else max_id + 1
    localised = localisation.build_localised_stage(
        new_rows, DELIVERY_ORDER, merchant_pool, history=history, first_id=first_id
    )
    feature_table.append(
        with_risk_features(materialise_to_parquet(localised), history=history)
    )
    return known_count
