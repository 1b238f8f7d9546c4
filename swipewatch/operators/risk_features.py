"""Behavioural features and the rule-based risk score."""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch import rules, schemas
from swipewatch.functions import risk
from swipewatch.functions.dates import age
from swipewatch.functions.literals import explode_labelled_rows
from swipewatch.functions.numeric import bin_label
from swipewatch.operators.card_baselines import with_card_zscore, with_prior_zscore
from swipewatch.operators.quantiles import exact_quantiles
from swipewatch.session import run_concurrently


def compute_distance_cap(transactions: DataFrame) -> float | None:
    """Return the distance that scores maximum points, using a high percentile so one outlier cannot skew the scale."""
    return exact_quantiles(transactions, "dist_km", [rules.DISTANCE_QUANTILE])[0]


def with_risk_features(
    localised_df: DataFrame,
    age_as_of: date = rules.AGE_AS_OF,
    point_in_time: bool = False,
    history: DataFrame | None = None,
) -> DataFrame:
    """Build the 30-column feature stage, adding age group, amount z-score, fraud type, rule score and risk tier.

    By default, the z-score compares an amount with all of the card's transactions, including later ones. With
    `point_in_time` it uses only earlier transactions, as in live scoring. Transactions in
    `history` contribute to the baselines and the distance cap, but are not returned.
    """
    schemas.require_columns(
        localised_df, schemas.LOCALISED_TRANSACTIONS.names, "localised transactions"
    )
    if point_in_time and history is not None:
        raise ValueError(
            "point-in-time z-scores need the history among the transactions themselves"
        )
    baseline_columns = ("cc_num_masked", "amount_cad", "dist_km")
    baseline_df = (
        localised_df
        if history is None
        else localised_df.select(*baseline_columns).union(
            history.select(*baseline_columns)
        )
    )
    scored_df, distance_cap = run_concurrently(
        localised_df.sparkSession,
        lambda: (
            with_prior_zscore(localised_df)
            if point_in_time
            else with_card_zscore(localised_df, baseline_df)
        ),
        lambda: compute_distance_cap(baseline_df),
    )
    features = scored_df.withColumn("age", age(F.col("dob"), age_as_of)).withColumns(
        {
            "age_group": bin_label(F.col("age"), rules.AGE_BINS, rules.MISSING_TEXT),
            "fraud_type": risk.fraud_type(F.col("is_fraud"), F.col("category")),
            "fraud_score": risk.fraud_score(distance_cap),
        }
    )
    features = features.withColumn("risk_tier", risk.rule_tier(F.col("fraud_score")))
    return features.select(*schemas.FEATURE_TRANSACTIONS.names)


def summarize_score_components(features: DataFrame) -> DataFrame:
    """Return the min, max and mean points of each rule score component and of their total."""
    distance_cap = compute_distance_cap(features)
    components = risk.score_components(distance_cap)
    points = features.select(*(value.alias(name) for name, value in components.items()))
    points = points.withColumn("total", reduce(add, map(F.col, components)))
    aggregates = {
        name: {
            "min_points": F.min(name),
            "max_points": F.max(name),
            "mean_points": F.avg(name),
        }
        for name in points.columns
    }
    return points.select(explode_labelled_rows("component", aggregates)).withColumn(
        "distance_p99", F.lit(distance_cap).cast("double")
    )
