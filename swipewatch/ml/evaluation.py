"""Evaluate any number of classifiers at once from a table of labels and scores.

Each operator takes rows with ``is_fraud`` and ``score``, plus the grouping columns `by` that identify a model.
Rows are first aggregated per score or per bin, which avoids sorting individual rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions.literals import explode_labelled_rows, map_values
from swipewatch.functions.measures import (
    alert_metrics,
    is_fraud,
    confusion_counts,
    sum_or_zero,
)
from swipewatch.functions.numeric import flag, percent, ratio
from swipewatch.operators.ordering import running_totals

METRICS = ("pr_auc", "roc_auc", "f2", "precision", "recall")


def confusion_matrix(
    scores: DataFrame, by: Sequence[str], threshold: float = rules.DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, treating scores at or above `threshold` as positive."""
    counts = scores.groupBy(*by).agg(*confusion_counts(F.col("score") >= threshold))
    return counts.select(*by, "tn", "fp", "fn", "tp")


def classification_report(
    scores: DataFrame, by: Sequence[str], threshold: float = rules.DECISION_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, their macro and weighted averages, and accuracy."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision": ratio(true_pos, true_pos + false_pos, 0),
            "recall": ratio(true_pos, true_pos + false_neg, 0),
            "f1": ratio(2 * true_pos, 2 * true_pos + false_pos + false_neg, 0),
        }

    legit = compute_class_metrics(tn, fn, fp)
    fraud = compute_class_metrics(tp, fp, fn)
    macro = {name: (legit[name] + fraud[name]) / 2 for name in legit}
    weighted = {
        name: ratio(legit[name] * (tn + fp) + fraud[name] * (tp + fn), total, 0)
        for name in legit
    }
    rows = {
        "legitimate": {**legit, "support": tn + fp},
        "fraud": {**fraud, "support": tp + fn},
        "macro": {**macro, "support": total},
        "weighted": {**weighted, "support": total},
    }
    accuracy = ratio(tn + tp, total, 0).alias("accuracy")
    return confusion_matrix(scores, by, threshold).select(
        *by, explode_labelled_rows("class_name", rows), accuracy
    )


def class_totals(scores: DataFrame) -> list[Column]:
    """Build ``fraud`` and ``legit`` count aggregates, plus the ``priced`` fraud count and ``amount`` if available.

    Input that is already aggregated per score is summed instead. The curves and metrics also accept such input.
    """
    if "fraud" in scores.columns:
        return [
            F.sum(name).alias(name)
            for name in ("fraud", "legit", "priced", "amount")
            if name in scores.columns
        ]
    aggregates = [
        F.count_if(is_fraud()).alias("fraud"),
        F.count_if(~is_fraud()).alias("legit"),
    ]
    if "amount_cad" in scores.columns:
        fraud_amount = F.when(is_fraud(), F.col("amount_cad"))
        aggregates += [
            F.count(fraud_amount).alias("priced"),
            F.sum(fraud_amount).alias("amount"),
        ]
    return aggregates


def _ranked_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``fraud`` and ``legit`` rows per distinct score, with running totals in descending score order."""
    counts = (
        scores.groupBy(*by, "score").agg(*class_totals(scores)).drop("priced", "amount")
    )
    return running_totals(
        counts.withColumn("descending", -F.col("score")),
        by,
        "descending",
        ["fraud", "legit"],
    )


def precision_recall_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute alert count, precision and recall at each distinct score threshold, plus the no-skill baseline."""
    tp = F.col("running_fraud")
    alerts = F.col("running_fraud") + F.col("running_legit")
    return _ranked_scores(scores, by).select(
        *by,
        F.col("score").alias("threshold"),
        alerts.alias("alerts"),
        ratio(tp, alerts).alias("precision"),
        ratio(tp, F.col("total_fraud"), 0).alias("recall"),
        ratio(F.col("total_fraud"), F.col("total_fraud") + F.col("total_legit")).alias(
            "no_skill"
        ),
    )


def compute_metrics(
    scores: DataFrame, by: Sequence[str], threshold: float = rules.DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix at `threshold` and the unrounded `METRICS`.

    ``pr_auc`` is average precision. Spark's ``areaUnderPR`` is not used, because it interpolates
    between points and by default bins the scores. ``roc_auc`` is null if a class is missing.
    """
    fraud = F.col("fraud")
    legit = F.col("legit")
    tp = F.col("running_fraud")
    flagged = F.col("score") >= threshold
    outcomes = {
        "tp": (flagged, fraud),
        "fp": (flagged, legit),
        "fn": (~flagged, fraud),
        "tn": (~flagged, legit),
    }
    return (
        _ranked_scores(scores, by)
        .groupBy(*by)
        .agg(
            *(
                sum_or_zero(F.when(*outcome), "bigint").alias(name)
                for name, outcome in outcomes.items()
            ),
            ratio(
                F.sum(fraud * ratio(tp, tp + F.col("running_legit"))), F.sum(fraud), 0
            ).alias("pr_auc"),
            ratio(
                F.sum(legit * (tp - fraud / 2)),
                F.sum(fraud).cast("double") * F.sum(legit),
            ).alias("roc_auc"),
        )
        .withColumns(alert_metrics())
    )


def compare_models(
    scores: DataFrame, model_col: str, model_order: Sequence[str]
) -> DataFrame:
    """Report each model's `METRICS` to 4 decimals and its gain over the baseline, and flag the best by ``pr_auc``.

    `model_order` lists the baseline first. Ties are broken by position in that list, then by name.
    """
    rounded = {name: F.bround(name, 4).cast("decimal(5,4)") for name in METRICS}
    priority = map_values(
        F.col(model_col),
        {name: index for index, name in enumerate(model_order)},
        len(model_order),
    )
    rank_window = Window.orderBy(F.desc("pr_auc"), priority, model_col)
    baseline = F.max(F.when(F.col(model_col) == model_order[0], F.col("pr_auc"))).over(
        Window.partitionBy()
    )
    return (
        compute_metrics(scores, [model_col])
        .withColumns(rounded)
        .select(
            model_col,
            *METRICS,
            flag(F.row_number().over(rank_window) == 1).alias("is_best"),
            (F.col("pr_auc") - baseline)
            .cast("decimal(5,4)")
            .alias("gain_over_baseline"),
        )
    )


def fill_missing_indices(
    counts: DataFrame, by: Sequence[str], index_col: str, max_index: int
) -> DataFrame:
    """Add a zero-filled row for each `index_col` value from 0 to `max_index` that is missing from a group."""
    value_cols = [name for name in counts.columns if name not in (*by, index_col)]
    cells = F.map_from_entries(
        F.collect_list(F.struct(index_col, F.struct(*value_cols)))
    ).alias("cells")
    grid = (
        counts.groupBy(*by)
        .agg(cells)
        .withColumn(index_col, F.explode(F.sequence(F.lit(0), F.lit(max_index))))
    )
    cell = F.try_element_at("cells", index_col)
    return grid.select(
        *by, index_col, *(F.zeroifnull(cell[name]).alias(name) for name in value_cols)
    )


def tier_summary(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise row, flagged and actual fraud counts per stored risk tier, with totals under tier ``ALL``."""
    tier_filters = {
        tier: F.col("ml_risk_tier") == tier for tier in rules.RISK_TIERS
    } | {"ALL": F.lit(True)}
    rows = {}
    for tier, in_tier in tier_filters.items():
        row_count = F.count_if(in_tier)
        flagged = F.count_if(in_tier & (F.col("ml_fraud_flag") == 1))
        fraud = F.count_if(in_tier & is_fraud())
        rows[tier] = {
            "row_count": row_count,
            "flagged": flagged,
            "fraud_count": fraud,
            "pct_of_rows": percent(row_count, F.count("*"), 0),
            "flagged_pct": percent(flagged, row_count, 0),
            "fraud_pct": percent(fraud, row_count, 0),
        }
    return predictions.groupBy(*by).agg(explode_labelled_rows("ml_risk_tier", rows))


def score_density(scores: DataFrame, by: Sequence[str], bins: int = 60) -> DataFrame:
    """Compute a density histogram of six-decimal probabilities over each group's range, including empty bins.

    Scaling scores to integer millionths makes the bin edges exact and limits each group to 1,000,001 rows.
    """
    scale, window = 1_000_000, Window.partitionBy(*by)
    counts = scores.groupBy(
        *by, F.round(F.col("score") * scale).cast("long").alias("units")
    ).count()
    low = F.min("units").over(window)
    high = F.max("units").over(window)
    padding = F.when(low == high, scale // 2).otherwise(0)
    with_range = counts.withColumns(
        {"low": low - padding, "span": high - low + 2 * padding}
    )
    bin_index = (
        F.least(F.expr(f"{bins} * (units - low) div span"), F.lit(bins - 1))
        .cast("int")
        .alias("bin")
    )
    binned = with_range.groupBy(*by, "low", "span", bin_index).agg(
        F.sum("count").alias("row_count")
    )
    bin_width = F.col("span") / (bins * scale)
    return fill_missing_indices(binned, [*by, "low", "span"], "bin", bins - 1).select(
        *by,
        "bin",
        ((F.col("low") * bins + F.col("bin") * F.col("span")) / (bins * scale)).alias(
            "bin_start"
        ),
        "row_count",
        (F.col("row_count") / (F.sum("row_count").over(window) * bin_width)).alias(
            "density"
        ),
    )
