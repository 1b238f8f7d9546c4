"""Validation checks for the features and the rule score. Each returns a small summary DataFrame."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions.dates import age
from swipewatch.functions.literals import explode_labelled_rows
from swipewatch.functions.measures import is_fraud
from swipewatch.functions.numeric import bin_label, flag, percent, integer_divide
from swipewatch.functions.risk import is_mapped_category
from swipewatch.operators.profiling import unpivot_as_text
from swipewatch.operators.quantiles import describe


def label_crosstabs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute legitimate and fraud counts and the fraud rate for each non-null value of `columns`."""
    fraud_count = F.count_if(is_fraud())
    return (
        unpivot_as_text(df, columns, "is_fraud")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~is_fraud()).alias("legit_count"),
            fraud_count.alias("fraud_count"),
            F.count("*").alias("total"),
            percent(fraud_count, F.count("*")).alias("fraud_rate_pct"),
        )
    )


def fraud_tiers_by(features: DataFrame, column: str) -> DataFrame:
    """Count fraud rows per rule-based risk tier for each non-null value of `column`."""
    tier_counts = {
        tier: F.count_if(F.col("risk_tier") == tier) for tier in rules.RISK_TIERS
    }
    tier_counts[rules.UNKNOWN_TIER] = F.count("*") - reduce(add, tier_counts.values())
    fraud_df = features.filter(is_fraud() & F.col(column).isNotNull())
    return fraud_df.groupBy(column).agg(
        *(count.alias(f"{tier.lower()}_count") for tier, count in tier_counts.items())
    )


def category_coverage(transactions: DataFrame) -> DataFrame:
    """Return each category's row count, fraud count, first merchant and whether it maps to a fraud type."""
    # Pre-aggregate by merchant: numeric aggregates use hash aggregation, while min_by on a string sorts every row.
    merchant_stats = (
        transactions.filter(F.col("category").isNotNull())
        .groupBy("category", "merchant_ca")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            F.min("transaction_id").alias("first_id"),
        )
    )
    return merchant_stats.groupBy("category").agg(
        flag(is_mapped_category(F.col("category"))).alias("is_mapped"),
        F.sum("row_count").alias("row_count"),
        F.sum("fraud_count").alias("fraud_count"),
        F.min_by("merchant_ca", "first_id").alias("first_merchant"),
    )


def age_audit(transactions: DataFrame, as_of: date = rules.AGE_AS_OF) -> DataFrame:
    """Return one row with the min, max and mean age, and counts of implausible and unparseable ages."""
    age_years = F.col("age")
    return transactions.select(age(F.col("dob"), as_of).alias("age")).agg(
        F.count("*").alias("row_count"),
        F.min(age_years).alias("min_age"),
        F.max(age_years).alias("max_age"),
        F.avg(age_years).alias("mean_age"),
        F.count_if(age_years < rules.MIN_PLAUSIBLE_AGE).alias("under_18"),
        F.count_if(age_years > rules.MAX_PLAUSIBLE_AGE).alias("over_100"),
        F.count_if(age_years.isNull()).alias("unreadable"),
    )


def fraud_type_by_category(features: DataFrame) -> DataFrame:
    """Count fraud rows by stored fraud type and category, highest first, with each type's share of all fraud."""
    fraud_df = features.filter(is_fraud())
    counts = fraud_df.groupBy("fraud_type", "category").agg(
        F.count("*").alias("fraud_count")
    )
    type_total = F.sum("fraud_count").over(Window.partitionBy("fraud_type"))
    return (
        counts.withColumn(
            "type_pct_of_fraud",
            percent(type_total, counts.agg(F.sum("fraud_count")).scalar()),
        )
        .filter(F.col("category").isNotNull())
        .orderBy(F.desc("fraud_count"), "fraud_type", "category")
    )


def label_consistency(features: DataFrame) -> DataFrame:
    """Return the violation count and first violating transaction ID for each column consistency rule."""
    violations = {
        "legit_with_fraud_type": ~is_fraud()
        & ~F.col("fraud_type").eqNullSafe(rules.NO_FRAUD),
        "unknown_tier": F.col("risk_tier") == rules.UNKNOWN_TIER,
    }
    rule_stats = {
        rule: {
            "violations": F.count_if(is_violated),
            "first_transaction_id": F.min(F.when(is_violated, F.col("transaction_id"))),
        }
        for rule, is_violated in violations.items()
    }
    return features.select(explode_labelled_rows("rule", rule_stats))


def class_separation(features: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compare each measure between fraud and legitimate rows: class means, medians and label correlation.

    The label is binary, so Pearson's (point-biserial) correlation can be derived from per-class statistics.
    """
    values = {name: {"value": F.col(name).cast("double")} for name in measures}
    class_stats = describe(
        features.select("is_fraud", explode_labelled_rows("measure", values)),
        ["measure", "is_fraud"],
        "value",
    )

    def compute_separation(measure: str) -> dict[str, Column]:
        def get_stat(label: int, statistic: Column | str) -> Column:
            is_match = (F.col("measure") == measure) & (F.col("is_fraud") == label)
            return F.max(F.when(is_match, F.col(statistic)))

        legit_count, fraud_count = (
            get_stat(label, "value_count").cast("double") for label in (0, 1)
        )
        mean_diff = get_stat(1, "mean") - get_stat(0, "mean")
        scaled_diff = mean_diff * F.sqrt(
            F.try_divide(legit_count * fraud_count, legit_count + fraud_count)
        )
        corr = F.try_divide(
            scaled_diff,
            F.sqrt(scaled_diff**2 + get_stat(0, "squares") + get_stat(1, "squares")),
        )
        return {
            "legit_mean": get_stat(0, "mean"),
            "fraud_mean": get_stat(1, "mean"),
            "legit_median": get_stat(0, "median"),
            "fraud_median": get_stat(1, "median"),
            "mean_difference": mean_diff,
            "correlation": corr,
            "is_correlated": flag(corr > rules.MIN_SCORE_CORRELATION),
        }

    class_stats = class_stats.withColumn(
        "squares", F.zeroifnull(F.col("std") ** 2 * (F.col("value_count") - 1))
    )
    return class_stats.select(
        explode_labelled_rows(
            "measure", {name: compute_separation(name) for name in measures}
        )
    )


def histogram(features: DataFrame, column: str, bins: rules.Bins) -> DataFrame:
    """Return the row count, percentage of rows and fraud count for each bin of `column`, including empty bins."""
    binned = features.select("is_fraud", bin_label(F.col(column), bins).alias("label"))
    bin_stats = {}
    for label in bins.labels:
        in_bin = F.col("label") == label
        bin_stats[label] = {
            "row_count": F.count_if(in_bin),
            "pct_of_rows": percent(F.count_if(in_bin), F.count("*")),
            "fraud_count": F.count_if(in_bin & is_fraud()),
        }
    return binned.select(explode_labelled_rows("bin", bin_stats))


def tier_capture(features: DataFrame) -> DataFrame:
    """Compute fraud capture and the review ratio (rows reviewed per fraud found) for each rule-based risk tier."""
    tier_stats = {}
    for tier in rules.RISK_TIERS:
        in_tier = F.col("risk_tier") == tier
        row_count = F.count_if(in_tier)
        fraud_count = F.count_if(in_tier & is_fraud())
        tier_stats[tier] = {
            "row_count": row_count,
            "fraud_count": fraud_count,
            "pct_of_rows": percent(row_count, F.count("*"), 0),
            "pct_of_all_fraud": percent(fraud_count, F.count_if(is_fraud()), 0),
            "fraud_rate_pct": percent(fraud_count, row_count, 0),
            "review_ratio": integer_divide(row_count, fraud_count),
        }
    return features.select(explode_labelled_rows("risk_tier", tier_stats))
