"""Split transactions chronologically, so a model is always tested on rows later than its training data."""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from swipewatch.functions.literals import first_match, explode_labelled_rows
from swipewatch.functions.measures import is_fraud
from swipewatch.functions.numeric import percent, ratio, integer_divide
from swipewatch.operators.ordering import RowOrder

TIME_ORDER = ("trans_date_trans_time", "transaction_id")
TRAIN_SHARE = 0.8
FIT_SHARE = 0.8


def share_of(count: int, share: float) -> int:
    """Return ``floor(share * count)``, treating `share` as an exact decimal to avoid floating-point error."""
    return int(Fraction(str(share)) * count)


def with_time_position(
    transactions: DataFrame,
    train_share: float = TRAIN_SHARE,
    fit_share: float = FIT_SHARE,
) -> DataFrame:
    """Add each row's 0-based ``time_position`` and its ``split``: fit, validation or test."""
    order = RowOrder.of(transactions, TIME_ORDER)
    n_train = share_of(order.rows, train_share)
    position = F.col("time_position")
    split_cases = [
        (position < share_of(n_train, fit_share), "fit"),
        (position < n_train, "validation"),
    ]
    return order.number(transactions, "time_position").withColumn(
        "split", first_match(split_cases, "test")
    )


@dataclass(frozen=True)
class TimeSplit:
    """Filter conditions for the train, fit, validation and test splits. Fit and validation make up train.

    Only the two cutoff rows are looked up. Selecting a split then needs no sort, and its filter
    is pushed down to the scan.
    """

    conditions: Mapping[str, Column]
    sizes: Mapping[str, int]

    @classmethod
    def of(
        cls,
        transactions: DataFrame,
        train_share: float = TRAIN_SHARE,
        fit_share: float = FIT_SHARE,
    ) -> "TimeSplit":
        """Assign the earliest `train_share` of the rows to train, and the earliest `fit_share` of those to fit."""
        if not (0 < train_share < 1 and 0 < fit_share <= 1):
            raise ValueError("train_share must be in (0, 1) and fit_share in (0, 1]")
        order = RowOrder.of(transactions, TIME_ORDER)
        n_train = share_of(order.rows, train_share)
        n_fit = share_of(n_train, fit_share)
        cutoffs = order.keys_at(transactions, [n_fit, n_train])
        in_fit = _is_before_cutoff(cutoffs.get(n_fit))
        in_train = _is_before_cutoff(cutoffs.get(n_train))
        return cls(
            {
                "train": in_train,
                "fit": in_fit,
                "validation": in_train & ~in_fit,
                "test": ~in_train,
            },
            {
                "train": n_train,
                "fit": n_fit,
                "validation": n_train - n_fit,
                "test": order.rows - n_train,
            },
        )

    def rows(self, df: DataFrame, split_name: str) -> DataFrame:
        """Filter `df` to the rows in the given split."""
        return df.filter(self.conditions[split_name])

    def summary(self, transactions: DataFrame) -> DataFrame:
        """Summarise each split's date range, size, class distribution and balanced class weights."""
        day, rows = F.to_date(TIME_ORDER[0]), {}
        for split_name in self.conditions:
            in_split = F.col(split_name)
            row_count = F.count_if(in_split)
            fraud_count = F.count_if(in_split & is_fraud())
            rows[split_name] = {
                "first_date": F.min(F.when(in_split, day)),
                "last_date": F.max(F.when(in_split, day)),
                "row_count": row_count,
                "fraud_count": fraud_count,
                "legit_count": row_count - fraud_count,
                "fraud_pct": percent(fraud_count, row_count),
                "fraud_weight": ratio(row_count, 2 * fraud_count),
                "legit_weight": ratio(row_count, 2 * (row_count - fraud_count)),
                "imbalance_ratio": integer_divide(row_count - fraud_count, fraud_count),
            }
        return transactions.withColumns(dict(self.conditions)).select(
            explode_labelled_rows("split", rows)
        )


def _is_before_cutoff(cutoff: Row | None) -> Column:
    if cutoff is None:
        return F.lit(True)
    event_time, tiebreaker = map(F.col, TIME_ORDER)
    # Cast from a string, because a datetime literal would be interpreted in the session time zone.
    cutoff_time = F.lit(cutoff[0].isoformat()).cast("timestamp_ntz")
    return (event_time < cutoff_time) | (
        (event_time == cutoff_time) & (tiebreaker < cutoff[1])
    )
