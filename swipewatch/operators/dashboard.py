"""Dashboard tables, with each visual precomputed for every slicer combination.

Transactions are pre-aggregated at three fine grains, and test predictions by score. All visuals and slicer
combinations are rolled up from those aggregates, so individual warehouse rows are never exploded.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions.literals import map_to_group, explode_labelled_rows
from swipewatch.functions.measures import (
    ADDITIVE_TYPES,
    additive_measures,
    derived_measures,
    is_fraud,
    summed_measures,
)
from swipewatch.ml.evaluation import class_totals, compute_metrics
from swipewatch.ml.thresholds import threshold_sweep, with_costs
from swipewatch.operators.model_reports import held_out
from swipewatch.sources.workspace import checkpoint_dataframe

SLICERS = ("year", "province_code", "category")
# Special slicer values: ALL applies no filter, and BLANK selects rows where the column is null.
ALL = "All"
BLANK = "(Blank)"

PAGES = {
    "home": ("key_figures",),
    "executive_overview": ("monthly_trend", "fraud_by_type", "rate_by_age_group"),
    "fraud_trends": (
        "day_hour_heatmap",
        "daily_trend",
        "rolling_30_days",
        "peak_hours",
        "category_breakdown",
    ),
    "geo_analysis": ("province_summary", "top_cities"),
    "drill_through": ("rule_tiers",),
    "model_performance": ("model_results", "model_tiers", "feature_importance"),
}
TOP_CITIES = 10
ROLLING_DAYS = 30


def _visual_axes() -> dict[tuple[str, ...], dict[str, Column]]:
    """Map each aggregation grain to its visuals' axis expressions. A null value excludes the row from that visual."""
    hour = F.lpad(F.col("transaction_hour").cast("string"), 2, "0")
    day = F.col("full_date").cast("string")
    return {
        ("full_date", "day_name", "transaction_hour"): {
            "monthly_trend": F.substring(day, 1, 7),
            "day_hour_heatmap": F.concat_ws(" ", "day_name", hour),
            "daily_trend": day,
            "peak_hours": hour,
        },
        ("fraud_label", "age_group", "category", "risk_tier"): {
            "key_figures": F.lit(ALL),
            "fraud_by_type": F.col("fraud_label"),
            "rate_by_age_group": F.col("age_group"),
            "category_breakdown": F.col("category"),
            "rule_tiers": F.col("risk_tier"),
        },
        ("province_code", "city_ca"): {
            "province_summary": F.col("province_code"),
            "top_cities": F.concat_ws(" / ", "province_code", "city_ca"),
        },
    }


def _expand_slicer_combinations(df: DataFrame, slicers: Sequence[str]) -> DataFrame:
    """Explode each row into all matching slicer combinations, with each slicer set to the row's value or `ALL`."""
    values = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(BLANK)) for name in slicers
    }
    slicer_options = (
        (value.alias(name), F.lit(ALL).alias(name)) for name, value in values.items()
    )
    combinations = F.array(
        *(F.struct(*combination) for combination in product(*slicer_options))
    )
    return df.select(
        *(name for name in df.columns if name not in slicers), F.inline(combinations)
    )


def _roll_up(totals: DataFrame, slicers: Sequence[str]) -> DataFrame:
    grain = ("visual", "item", *slicers)
    return (
        _expand_slicer_combinations(totals, slicers)
        .groupBy(*grain)
        .agg(*summed_measures())
        .withColumns(derived_measures())
    )


def _rolling_totals(
    totals: DataFrame, slicers: Sequence[str], calendar: rules.Calendar
) -> DataFrame:
    """Compute trailing totals from the daily aggregates. Each window is assigned to the year of its end date."""
    day = F.col("item").cast("date")
    end_dates = F.sequence(
        day, F.least(F.date_add(day, ROLLING_DAYS - 1), F.lit(calendar.end))
    )
    windows = totals.filter(F.col("visual") == "daily_trend").withColumn(
        "end", F.explode(end_dates)
    )
    labels = {
        "visual": F.lit("rolling_30_days"),
        "item": F.col("end").cast("string"),
        "year": F.year("end"),
    }
    return (
        windows.withColumns(labels)
        .groupBy("visual", "item", *slicers)
        .agg(*summed_measures())
    )


def fraud_measures(
    detail: DataFrame,
    slicers: Sequence[str] = SLICERS,
    calendar: rules.Calendar = rules.CALENDAR,
) -> DataFrame:
    """Compute the shared fraud measures per item for all visuals that do not depend on predictions."""
    facts = detail.withColumn("fraud_label", F.when(is_fraud(), F.col("fraud_label")))
    grain_dfs = []
    for grain, visuals in _visual_axes().items():
        items = explode_labelled_rows(
            "visual", {visual: {"item": item} for visual, item in visuals.items()}
        )
        pre_aggregated = facts.groupBy(*dict.fromkeys([*grain, *slicers])).agg(
            *additive_measures()
        )
        grain_dfs.append(
            pre_aggregated.select(*slicers, *ADDITIVE_TYPES, items).filter(
                "item is not null"
            )
        )
    totals = checkpoint_dataframe(
        reduce(DataFrame.union, grain_dfs)
        .groupBy("visual", "item", *slicers)
        .agg(*summed_measures())
    )
    is_city = F.col("visual") == "top_cities"
    charts = _roll_up(
        totals.filter(~is_city).unionByName(_rolling_totals(totals, slicers, calendar)),
        slicers,
    )
    rank_window = Window.partitionBy(*slicers).orderBy(
        F.desc("fraud_count"), F.desc("fraud_loss_cad"), "item"
    )
    cities = _roll_up(totals.filter(is_city), slicers).filter(F.col("fraud_count") > 0)
    cities = cities.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= TOP_CITIES
    )
    return charts.unionByName(cities.drop("rank"))


def join_scores_to_slicers(
    detail: DataFrame, predictions: DataFrame, slicers: Sequence[str] = SLICERS
) -> DataFrame:
    """Join each prediction to its transaction's slicer values, amount and rule score."""
    facts = detail.select("trans_num", *slicers, "amount_cad", "fraud_score")
    scores = predictions.select(
        "trans_num",
        "model_version",
        "ml_risk_tier",
        "is_test_set",
        "is_fraud",
        F.col("ml_fraud_prob").alias("score"),
    )
    return scores.join(facts, "trans_num").drop("trans_num")


def _test_scores(scores: DataFrame, slicers: Sequence[str]) -> DataFrame:
    counts = (
        held_out(scores)
        .groupBy("model_version", "score", *slicers)
        .agg(*class_totals(scores))
    )
    return _expand_slicer_combinations(counts, slicers)


def threshold_curves(scores: DataFrame, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Compute test-set confusion counts, metrics and net benefit per model version and threshold."""
    return with_costs(
        threshold_sweep(_test_scores(scores, slicers), ["model_version", *slicers])
    )


def model_measures(
    scores: DataFrame, curves: DataFrame, slicers: Sequence[str] = SLICERS
) -> DataFrame:
    """Compute each model version's test metrics and net benefit, and the shared fraud measures per risk tier."""
    tier_label = F.concat_ws(" / ", "model_version", "ml_risk_tier").alias("item")
    tier_totals = scores.groupBy(
        F.lit("model_tiers").alias("visual"), tier_label, *slicers
    ).agg(*additive_measures())
    model_keys = ["model_version", *slicers]
    benefits = curves.filter(F.col("threshold") == rules.DECISION_THRESHOLD).select(
        *model_keys, "net_benefit"
    )
    results = compute_metrics(_test_scores(scores, slicers), model_keys).join(
        benefits, model_keys, "left"
    )
    results = results.withColumnRenamed("model_version", "item").withColumn(
        "visual", F.lit("model_results")
    )
    return _roll_up(tier_totals, slicers).unionByName(results, allowMissingColumns=True)


def importance_measures(
    importance: DataFrame, slicers: Sequence[str] = SLICERS
) -> DataFrame:
    """Return each feature's relative importance. Slicers do not affect it, so it is stored under `ALL` only."""
    return importance.select(
        F.lit("feature_importance").alias("visual"),
        *(F.lit(ALL).alias(name) for name in slicers),
        F.col("feature").alias("item"),
        F.col("share").alias("importance_share"),
    )


def with_page(measures: DataFrame, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Add each visual's dashboard page and move the key columns to the front."""
    key_cols = ("visual", *slicers, "item")
    value_cols = [
        *ADDITIVE_TYPES,
        *(
            name
            for name in measures.columns
            if name not in (*key_cols, *ADDITIVE_TYPES)
        ),
    ]
    return measures.select(
        map_to_group(F.col("visual"), PAGES).alias("page"), *key_cols, *value_cols
    )
