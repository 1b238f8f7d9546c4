"""Per-card spending baselines and transaction amount z-scores.

Transactions are never windowed by card alone, as that would sort a high-volume card's history in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.numeric import flag
from swipewatch.functions.risk import amount_zscore
from swipewatch.operators.lookups import NUM_SALTS, lookup_join
from swipewatch.operators.ordering import SLICE, Slices
from swipewatch.sources.workspace import checkpoint_dataframe

CARD = "cc_num_masked"
TIME = "trans_date_trans_time"
AMOUNT = "amount_cad"


def _sample_stddev() -> Column:
    """Return a sample stddev aggregate: null for fewer than two amounts, exactly 0 (no rounding error) if constant."""
    is_constant = (F.count(AMOUNT) > 1) & (F.min(AMOUNT) == F.max(AMOUNT))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(AMOUNT))


def with_card_zscore(
    transactions: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add the count, mean and standard deviation of each card's amounts, and the row's ``amount_zscore``.

    Baselines are computed from `history`, which defaults to `transactions`.
    """
    baselines = (
        (transactions if history is None else history)
        .groupBy(CARD)
        .agg(
            F.count(AMOUNT).alias("card_amounts"),
            F.avg(AMOUNT).alias("card_mean"),
            _sample_stddev().alias("card_std"),
        )
    )
    joined = lookup_join(
        transactions, checkpoint_dataframe(baselines), CARD, row_id="transaction_id"
    )
    return joined.withColumn(
        "amount_zscore", amount_zscore(*map(F.col, (AMOUNT, "card_mean", "card_std")))
    )


def card_profiles(transactions: DataFrame) -> DataFrame:
    """Return each card's baseline and the z-score of its latest transaction. Supports streaming DataFrames."""
    profiles = transactions.groupBy(CARD).agg(
        F.count("*").alias("transactions"),
        F.avg(AMOUNT).alias("mean_amount"),
        _sample_stddev().alias("std_amount"),
        F.max(F.struct(TIME, "transaction_id", "trans_num", AMOUNT)).alias("latest"),
    )
    latest = F.col("latest")
    return profiles.withColumns(
        {
            "last_trans_num": latest["trans_num"],
            "last_time": latest[TIME],
            "last_zscore": amount_zscore(
                latest[AMOUNT], F.col("mean_amount"), F.col("std_amount")
            ),
        }
    ).drop("latest")


def with_prior_zscore(transactions: DataFrame) -> DataFrame:
    """Add a baseline and z-score like `with_card_zscore`, using only the card's strictly earlier amounts.

    Rows are range-partitioned into slices by (card, time). Each baseline merges a window aggregate over
    earlier rows in the same slice with a summary of the card's earlier slices. Rows are shuffled once.
    """
    slices = Slices.of(transactions, [CARD, TIME], transactions.count())
    # Rows on a boundary get their own odd-numbered slice. They share a timestamp, so none is in another's
    # history and the slice can be salted safely, however large it is.
    sliced = slices.assign(transactions).withColumn(
        SLICE, 2 * F.col(SLICE) - flag(slices.is_bound())
    )
    salt = F.when(
        F.col(SLICE) % 2 == 1, F.pmod(F.hash("transaction_id"), F.lit(NUM_SALTS))
    )
    prior_window_sql = (
        f"over (partition by {CARD}, {SLICE}, _salt order by {TIME}"
        " range between unbounded preceding and interval 1 microsecond preceding)"
    )
    history = (
        sliced.withColumn("_salt", salt)
        .withColumn("_near", _moments(prior_window_sql))
        .join(F.broadcast(_prior_slice_moments(sliced, slices)), [CARD, SLICE], "left")
    )
    count, mean, stddev = _merge_moments(F.col("_near"), F.col("_far"))
    history = history.withColumns(
        {"prior_amounts": count, "prior_mean": mean, "prior_std": stddev}
    )
    zscore = amount_zscore(F.col(AMOUNT), F.col("prior_mean"), F.col("prior_std"))
    return history.withColumn("amount_zscore", zscore).drop(
        SLICE, "_salt", "_near", "_far"
    )


def _moments(window_sql: str = "") -> Column:
    """Return a struct of mergeable amount statistics, aggregated over a group or the `window_sql` clause."""
    aggregates = {
        "count": "count",
        "mean": "avg",
        "variance": "var_pop",
        "low": "min",
        "high": "max",
    }
    return F.struct(
        *(
            F.expr(f"{agg_fn}({AMOUNT}) {window_sql}").alias(name)
            for name, agg_fn in aggregates.items()
        )
    )


def _prior_slice_moments(sliced: DataFrame, slices: Slices) -> DataFrame:
    """Compute ``_far`` per card and slice: the moments of the card's amounts in all earlier slices.

    Only cards on a slice boundary can span slices, so the result has at most three rows per boundary.
    """
    bounds = sliced.sparkSession.range(1, numPartitions=1).select(
        F.inline(slices.literal(slices.bounds))
    )
    slice_stats = sliced.join(
        F.broadcast(bounds.select(CARD)), CARD, "left_semi"
    ).groupBy(CARD, SLICE)
    slice_stats = slice_stats.agg(_moments().alias("moments")).select(
        CARD, SLICE, "moments.*"
    )
    card_window = Window.partitionBy(CARD).orderBy(SLICE)
    # Centre on the card's first slice mean to avoid catastrophic cancellation in the sums of squares.
    slice_stats = slice_stats.withColumn(
        "origin", F.first("mean", ignorenulls=True).over(card_window)
    )
    prior_window = card_window.rowsBetween(Window.unboundedPreceding, -1)
    count = F.sum("count").over(prior_window)
    offset = F.col("mean") - F.col("origin")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(F.col("count") * value).over(prior_window), count)

    mean_offset = weighted_mean(offset)
    prior_moments = F.struct(
        count.alias("count"),
        (F.col("origin") + mean_offset).alias("mean"),
        (
            weighted_mean(F.col("variance") + offset * offset)
            - mean_offset * mean_offset
        ).alias("variance"),
        F.min("low").over(prior_window).alias("low"),
        F.max("high").over(prior_window).alias("high"),
    )
    return slice_stats.select(CARD, SLICE, prior_moments.alias("_far"))


def _merge_moments(left: Column, right: Column) -> tuple[Column, Column, Column]:
    """Return the combined count, mean and sample standard deviation of two possibly empty sets of amounts."""
    n1 = F.zeroifnull(left["count"])
    n2 = F.zeroifnull(right["count"])
    count = n1 + n2
    delta = F.zeroifnull(right["mean"] - left["mean"])
    mean = F.coalesce(left["mean"], right["mean"]) + F.try_divide(delta * n2, count)
    within_sum_squares = F.zeroifnull(left["variance"] * n1) + F.zeroifnull(
        right["variance"] * n2
    )
    total_sum_squares = F.greatest(
        within_sum_squares + F.try_divide(delta * delta * n1 * n2, count), F.lit(0.0)
    )
    is_constant = F.least(left["low"], right["low"]) == F.greatest(
        left["high"], right["high"]
    )
    variance = F.when(is_constant, 0.0).otherwise(
        F.try_divide(total_sum_squares, count - 1)
    )
    return count, mean, F.when(count > 1, F.sqrt(variance))
