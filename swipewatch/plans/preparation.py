"""Training data preparation jobs: encoding, chronological splitting, scaling and oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.ml import oversampling
from swipewatch.ml.approximate_neighbours import CurveSearch
from swipewatch.ml.features import FEATURES, Encoders, fit_scaling, standardised
from swipewatch.ml.split import TimeSplit, with_time_position
from swipewatch.ml.training import TrainingData
from swipewatch.sources.reports import write_figures
from swipewatch.sources.tables import read_table
from swipewatch.sources.workspace import output_dir


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_transactions")


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.of(_read_features(spark, data_dir), "split", "encoders")


def encode_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the model features, encode the categorical ones and save the encoders for scoring."""
    transactions = _read_features(spark, data_dir)
    encoders = Encoders.fit(transactions)
    encoders.save(f"{output_dir(spark, out_dir, 'encode')}/encoders")
    return encoders.encode(transactions.select("trans_num", *FEATURES, "is_fraud"))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction a chronological position and a split: fit, validation or test."""
    indexed = with_time_position(_read_features(spark, data_dir))
    return indexed.select(
        "trans_num", "trans_date_trans_time", "time_position", "split", "is_fraud"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each split's date range, size, class balance and class weights."""
    transactions = _read_features(spark, data_dir)
    return TimeSplit.of(transactions).summary(transactions)


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of all rows using statistics from the training set only."""
    training_data = _load_training_data(spark, data_dir)
    scaled = standardised(
        training_data.matrix(), fit_scaling(training_data.matrix("train"))
    )
    split = F.when(training_data.split.conditions["train"], "train").otherwise("test")
    return scaled.select("trans_num", split.alias("split"), *FEATURES)


def oversample_fraud(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ratio: float = oversampling.FRAUD_RATIO,
) -> DataFrame:
    """Generate synthetic fraud samples to raise the training set's fraud-to-legitimate ratio to `ratio`."""
    training_data = _load_training_data(spark, data_dir)
    fraud_points = oversampling.FraudPoints.of(training_data.matrix("train"))
    legit_count = training_data.split.sizes["train"] - fraud_points.size
    fraud_count = fraud_points.size
    synthetic_count = oversampling.synthetic_count(legit_count, fraud_count, ratio)
    counts = {
        "before": {"legit": legit_count, "fraud": fraud_count},
        "after": {"legit": legit_count, "fraud": fraud_count + synthetic_count},
    }
    write_figures(
        spark, output_dir(spark, out_dir, "oversample"), "oversample_fraud", counts
    )
    return fraud_points.synthesise(synthetic_count)


def approx_fraud_neighbours(
    spark: SparkSession, data_dir: str, search: CurveSearch = CurveSearch()
) -> DataFrame:
    """Find five approximate nearest fraud neighbours for each training fraud sample, at constant cost per sample."""
    fraud_points = oversampling.FraudPoints.of(
        _load_training_data(spark, data_dir).matrix("train")
    )
    pairs = fraud_points.neighbour_pairs(search=search)
    return pairs.select(
        "trans_num", "neighbour_rank", "neighbour_trans_num", "distance"
    )
