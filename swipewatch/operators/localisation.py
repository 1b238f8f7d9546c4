"""Transform raw US card transactions into pseudonymised Canadian ones with time and amount features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch import rules, schemas
from swipewatch.functions import dates
from swipewatch.functions.measures import is_fraud
from swipewatch.functions.numeric import bin_label, flag, percent
from swipewatch.functions.risk import to_cad
from swipewatch.functions.substitutes import card_hash
from swipewatch.operators import masking
from swipewatch.operators.cleaning import first_per_key, normalise
from swipewatch.operators.ordering import RowOrder
from swipewatch.operators.quantiles import exact_quantiles
from swipewatch.session import run_concurrently
from swipewatch.sources.workspace import materialise_to_parquet


class OutlierBounds(NamedTuple):
    """Quartiles and IQR outlier bounds of ``amount_cad``; all None if there are no amounts."""

    q1: float | None
    q3: float | None
    lower_bound: float | None
    upper_bound: float | None

    @classmethod
    def of(cls, transactions: DataFrame) -> "OutlierBounds":
        """Compute exact bounds. The lower bound is clamped at 0, so refunds are always outliers."""
        q1, q3 = exact_quantiles(transactions, "amount_cad", [0.25, 0.75])
        if q1 is None:
            return cls(None, None, None, None)
        margin = rules.OUTLIER_IQR_FACTOR * (q3 - q1)
        return cls(q1, q3, max(0.0, q1 - margin), q3 + margin)

    def exceeded(self) -> Column:
        """Return a predicate that is true when the amount is strictly outside the bounds."""
        return (F.col("amount_cad") < self.lower_bound) | (
            F.col("amount_cad") > self.upper_bound
        )


def outlier_summary(transactions: DataFrame) -> DataFrame:
    """Return one row with the bounds, outlier counts and percentage of fraud cases that are outliers."""
    bounds = OutlierBounds.of(transactions)
    summary = transactions.agg(
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in bounds._asdict().items()
        ),
        F.count_if(bounds.exceeded()).alias("outliers"),
        F.count_if(bounds.exceeded() & is_fraud()).alias("fraud_outliers"),
        F.count_if(is_fraud()).alias("fraud_count"),
    )
    return summary.withColumn(
        "pct_of_fraud", percent(F.col("fraud_outliers"), F.col("fraud_count"), 0)
    )


def with_time_features(transactions: DataFrame) -> DataFrame:
    """Add the hour, weekday, month, weekend flag and time of day of each transaction."""
    timestamp = F.col("trans_date_trans_time")
    return transactions.withColumns(
        {
            "transaction_hour": F.hour(timestamp),
            "transaction_day": dates.day_name(dates.day_of_week(timestamp)),
            "transaction_month": dates.month_name(F.month(timestamp)),
            "is_weekend": dates.is_weekend(timestamp),
            "time_of_day": dates.time_of_day(F.hour(timestamp)),
        }
    )


def with_amount_features(transactions: DataFrame, bounds: OutlierBounds) -> DataFrame:
    """Add the outlier flag and the amount bin."""
    return transactions.withColumns(
        {
            "is_amount_outlier": flag(bounds.exceeded()),
            "amount_bin": bin_label(
                F.col("amount_cad"), rules.AMOUNT_BINS, rules.MISSING_TEXT
            ),
        }
    )


def localise(
    raw_df: DataFrame,
    merchant_pool: DataFrame,
    exchange_rate: float = rules.USD_TO_CAD,
    seed: int = rules.SEED,
    card_secret: Column | None = None,
) -> DataFrame:
    """Build the 26-column localised stage, with one numbered, pseudonymised row per transaction.

    Rows are shuffled twice, for deduplication and row numbering, before the derived columns are added.
    """
    raw_df = schemas.conform_to_schema(
        raw_df, schemas.RAW_TRANSACTIONS, "raw transactions"
    )
    order_by = ["src_row"]
    return build_localised_stage(
        deduplicate_and_mask(raw_df, order_by, exchange_rate, card_secret),
        order_by,
        merchant_pool,
        seed,
    )


def deduplicate_and_mask(
    raw_df: DataFrame,
    order_by: Sequence[str],
    exchange_rate: float,
    card_secret: Column | None,
) -> DataFrame:
    """Materialise the first record of each transaction by `order_by`, with only the columns needed downstream.

    Identifying columns are dropped before anything is written, even to the working directory.
    """
    columns = (
        "trans_num",
        *order_by,
        "trans_date_trans_time",
        "cc_num",
        "category",
        "gender",
        "dob",
        "is_fraud",
    )
    amount = to_cad(F.col("amt"), exchange_rate).alias("amount_cad")
    projected_df = normalise(raw_df).select(
        *dict.fromkeys(columns), "province_code", "city_tier", amount
    )
    deduped_df = first_per_key(projected_df, "trans_num", F.struct(*order_by))
    return materialise_to_parquet(
        deduped_df.withColumn(
            "cc_num_masked", card_hash(deduped_df.cc_num, card_secret)
        ).drop("cc_num")
    )


def build_localised_stage(
    deduped_df: DataFrame,
    order_by: Sequence[str],
    merchant_pool: DataFrame,
    seed: int = rules.SEED,
    history: DataFrame | None = None,
    first_id: int = 0,
) -> DataFrame:
    """Build the localised stage from `deduplicate_and_mask` output, numbered by `order_by` from `first_id`.

    Synthetic values are keyed on the last column of `order_by`, which must be unique. If `history` is given,
    its amounts are included when computing the outlier bounds.
    """
    amounts = (
        deduped_df
        if history is None
        else deduped_df.select("amount_cad").union(history.select("amount_cad"))
    )
    row_order, bounds = run_concurrently(
        deduped_df.sparkSession,
        lambda: RowOrder.of(deduped_df, order_by),
        lambda: OutlierBounds.of(amounts),
    )
    return (
        row_order.number(deduped_df, "transaction_id", first_id)
        .transform(masking.with_substitute_merchant, merchant_pool, order_by[-1], seed)
        .transform(masking.with_substitute_address, order_by[-1], seed)
        .transform(masking.with_substitute_coordinates, order_by[-1], seed)
        .transform(masking.with_distance)
        .transform(with_time_features)
        .transform(with_amount_features, bounds)
        .select(*schemas.LOCALISED_TRANSACTIONS.names)
    )
