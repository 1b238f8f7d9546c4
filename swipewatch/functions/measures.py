"""Measures shared by the fraud reports.

Reports first aggregate facts to `additive_measures`, which can be re-aggregated after any join, and
derive rates and means only at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType

from swipewatch.functions.numeric import decimal_percent, decimal_ratio, ratio

MONEY = DecimalType(20, 2)
ADDITIVE_TYPES = {
    "total_transactions": LongType(),
    "fraud_count": LongType(),
    "fraud_loss_cad": MONEY,
    "total_amount_cad": MONEY,
    "fraud_score_sum": MONEY,
}


def is_fraud() -> Column:
    """Return whether the row is labelled as fraud."""
    return F.col("is_fraud") == 1


def sum_or_zero(value: Column | str, data_type: DataType | str) -> Column:
    """Sum `value` and cast to `data_type`, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(data_type)


def additive_measures() -> list[Column]:
    """Return the additive aggregates over fact rows. Spark prunes those that a report does not use."""
    return [
        F.count("*").alias("total_transactions"),
        F.count_if(is_fraud()).alias("fraud_count"),
        sum_or_zero(F.when(is_fraud(), F.col("amount_cad")), MONEY).alias(
            "fraud_loss_cad"
        ),
        sum_or_zero("amount_cad", MONEY).alias("total_amount_cad"),
        sum_or_zero(F.when(is_fraud(), F.col("fraud_score")), MONEY).alias(
            "fraud_score_sum"
        ),
    ]


def summed_measures() -> list[Column]:
    """Return aggregates that roll up `additive_measures` to a coarser grain."""
    return [
        sum_or_zero(name, data_type).alias(name)
        for name, data_type in ADDITIVE_TYPES.items()
    ]


def derived_measures() -> dict[str, Column]:
    """Derive the fraud rate and the mean rule score of fraudulent transactions from the additive measures."""
    return {
        "fraud_rate_pct": decimal_percent(
            F.col("fraud_count"), F.col("total_transactions")
        ),
        "avg_fraud_score": decimal_ratio(
            F.col("fraud_score_sum"), F.col("fraud_count")
        ),
    }


def confusion_counts(flagged: Column) -> list[Column]:
    """Return the confusion matrix aggregates (tp, fp, fn, tn), with fraud as the positive class."""
    return [
        F.count_if(flagged & is_fraud()).alias("tp"),
        F.count_if(flagged & ~is_fraud()).alias("fp"),
        F.count_if(~flagged & is_fraud()).alias("fn"),
        F.count_if(~flagged & ~is_fraud()).alias("tn"),
    ]


def alert_metrics() -> dict[str, Column]:
    """Compute precision, recall and F2 from `confusion_counts`. Each is 0 if its denominator is zero."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": ratio(tp, tp + fp, 0),
        "recall": ratio(tp, tp + fn, 0),
        "f2": ratio(5 * tp, 5 * tp + 4 * fn + fp, 0),
    }
