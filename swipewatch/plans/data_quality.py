"""Data profiling and feature validation jobs for the transaction tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions.measures import is_fraud
from swipewatch.functions.risk import to_cad
from swipewatch.operators import (
    feature_checks,
    localisation,
    profiling,
    quantiles,
    risk_features,
)
from swipewatch.operators.cleaning import first_per_key
from swipewatch.session import run_concurrently
from swipewatch.sources.feed import read_raw_transactions
from swipewatch.sources.reports import export_report
from swipewatch.sources.tables import read_table
from swipewatch.sources.workspace import output_dir, materialise_to_parquet

# Bin edges and labels for the z-score and rule score histograms.
ZSCORE_BINS = rules.Bins(
    (-3.01, -1, 0, 1, 2, 3.01), ("< -1", "-1 to 0", "0 to 1", "1 to 2", "2 to 3"), True
)
SCORE_BINS = rules.Bins(
    tuple(range(0, 101, 10)),
    tuple(f"{low}-{low + 10}" for low in range(0, 100, 10)),
    True,
)


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_transactions")


def _read_localised(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "localised_transactions")


def explore_raw_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the raw transactions: size, null counts, date range and class balance.

    Also writes a preview, per-column null counts, category counts and amount statistics as CSV files in `out_dir`.
    """
    out_dir = output_dir(spark, out_dir, "explore")
    raw = read_raw_transactions(spark, data_dir)
    report_builders = {
        "columns": lambda: profiling.null_counts(raw),
        "preview": lambda: profiling.first_rows(raw, "src_row", 5),
        "categories": lambda: profiling.value_counts(raw, ["category"]),
        "amounts": lambda: quantiles.describe(raw, [], "amt"),
    }

    def export(name: str) -> DataFrame:
        return export_report(
            report_builders[name](), f"{out_dir}/exploration/{name}.csv"
        )

    null_counts, *_ = run_concurrently(
        spark, *(partial(export, name) for name in report_builders)
    )
    return profiling.overview(raw, null_counts)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct card, merchant and transaction counts in the feed, per month and overall."""
    columns_by_alias = {
        "cards": "cc_num",
        "merchants": "merchant",
        "transactions": "trans_num",
    }
    return profiling.monthly_distinct_estimates(
        read_raw_transactions(spark, data_dir), columns_by_alias
    )


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three quantiles used by the outlier flag and the rule score in a single pass."""
    cutoffs = {
        "amount_q1": ("amount_cad", 0.25),
        "amount_q3": ("amount_cad", 0.75),
        "distance_p99": ("dist_km", rules.DISTANCE_QUANTILE),
    }
    return quantiles.estimate_quantiles(_read_localised(spark, data_dir), cutoffs)


def amount_outlier_summary(
    spark: SparkSession, data_dir: str, rate: float = rules.USD_TO_CAD
) -> DataFrame:
    """Compute the outlier bounds for amounts and summarise the fraud outside them."""
    raw = read_raw_transactions(spark, data_dir)
    amounts = raw.select(
        "trans_num", "src_row", "is_fraud", to_cad(raw.amt, rate).alias("amount_cad")
    )
    deduplicated = first_per_key(amounts, "trans_num", "src_row").select(
        "is_fraud", "amount_cad"
    )
    return localisation.outlier_summary(materialise_to_parquet(deduplicated))


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature table's columns with their type, null count and first value."""
    return profiling.column_audit(_read_features(spark, data_dir), "transaction_id")


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for the label and the main categorical columns."""
    columns = "is_fraud category province_code city_tier amount_bin age_group fraud_type risk_tier".split()
    return profiling.value_counts(_read_features(spark, data_dir), columns)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for source amounts, converted amounts and distances."""
    raw = read_raw_transactions(spark, data_dir)
    features = _read_features(spark, data_dir)
    return quantiles.describe_columns(
        (raw, ["amt"]), (features, ["amount_cad", "dist_km"])
    )


def describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the z-score by label and the rule score by label, tier and fraud type."""
    breakdowns = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(group_column).alias("group_column"),
            F.col(group_column).cast("string").alias("group_value"),
            F.col(measure).alias("value"),
        )
        for measure, group_column in (
            ("amount_zscore", "is_fraud"),
            ("fraud_score", "is_fraud"),
            ("fraud_score", "risk_tier"),
            ("fraud_score", "fraud_type"),
        )
    ]
    unpivoted = _read_features(spark, data_dir).select(
        "is_fraud", F.inline(F.array(*breakdowns))
    )
    unpivoted = unpivoted.filter(is_fraud() | (F.col("group_column") != "fraud_type"))
    return quantiles.describe(
        unpivoted, ["measure", "group_column", "group_value"], "value"
    )


def label_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by amount outlier flag, by age group and by rule tier."""
    return feature_checks.label_crosstabs(
        _read_features(spark, data_dir), ["is_amount_outlier", "age_group", "risk_tier"]
    )


def fraud_tiers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule tier distribution of fraudulent transactions across age groups."""
    return feature_checks.fraud_tiers_by(_read_features(spark, data_dir), "age_group")


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify categories not covered by a fraud-type rule, with an example merchant for each category."""
    return feature_checks.category_coverage(_read_localised(spark, data_dir))


def age_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count birth dates that cannot be parsed or yield an implausible age."""
    return feature_checks.age_audit(_read_localised(spark, data_dir))


def fraud_type_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each fraud type by category."""
    return feature_checks.fraud_type_by_category(_read_features(spark, data_dir))


def label_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legitimate rows that have a fraud type, and rows whose score does not map to a tier."""
    return feature_checks.label_consistency(_read_features(spark, data_dir))


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that fraudulent transactions have higher z-scores and rule scores than legitimate ones."""
    return feature_checks.class_separation(
        _read_features(spark, data_dir), ["amount_zscore", "fraud_score"]
    )


def zscore_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions in each bin of the per-card amount z-score."""
    return feature_checks.histogram(
        _read_features(spark, data_dir), "amount_zscore", ZSCORE_BINS
    ).drop("fraud_count")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fraudulent transactions in each 10-point rule score bin."""
    return feature_checks.histogram(
        _read_features(spark, data_dir), "fraud_score", SCORE_BINS
    )


def score_component_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each component's contribution to the rule score."""
    return risk_features.summarize_score_components(_read_features(spark, data_dir))


def tier_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud captured by each rule tier with its review workload."""
    return feature_checks.tier_capture(_read_features(spark, data_dir))
