"""Exact and approximate quantiles.

Spark's exact ``percentile`` gathers all distinct values of a group in one task. Here values are
counted first and the counts are ranked across the cluster, so no task holds a whole group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.literals import explode_labelled_rows
from swipewatch.operators.ordering import running_totals
from swipewatch.schemas import DOUBLE, TEXT, schema_of
from swipewatch.sources.tables import create_local_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def describe(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of `column` per group.

    Nulls are ignored, but an all-null group still produces a row.
    """
    value = F.col("value")
    count = F.col("total_copies")
    mean = F.try_divide("total_weighted", count)
    sum_of_squares = F.sum(F.col("copies") * (value - mean) * (value - mean))
    is_constant = F.min(value) == F.max(value)
    variance = F.try_divide(
        F.when(is_constant, 0.0).otherwise(sum_of_squares), F.max(count) - 1
    )
    return (
        _ranked_values(df, group_by, column)
        .groupBy(*group_by)
        .agg(
            F.coalesce(F.max(count), F.lit(0)).alias("value_count"),
            F.when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean"),
            F.sqrt(variance).alias("std"),
            F.min(value).alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def describe_columns(*selections: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Run `describe` on the listed columns of each table, returning one row per ``column_name`` even for empty tables."""
    placeholder_rows = [(name, None) for _, columns in selections for name in columns]
    values = create_local_dataframe(
        selections[0][0].sparkSession,
        placeholder_rows,
        schema_of(column_name=TEXT, value=DOUBLE),
    )
    for table, columns in selections:
        values = values.union(table.unpivot([], list(columns), "column_name", "value"))
    return describe(values, ["column_name"], "value")


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return linearly interpolated quantiles of a column's non-null values; each is None if there are no values."""
    return list(
        _ranked_values(df, [], column).agg(*map(_quantile, probabilities)).first()
    )


def bin_edges(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Return the lower edge of every bin except the first, for each of `columns`, which must not contain nulls.

    A column with at most `max_bins` distinct values gets one bin per value; others get up to `max_bins` roughly
    equal-frequency bins. The edges are exact, so they do not depend on how the rows are partitioned.
    """
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    ranked_df = running_totals(
        counts.withColumn("values", F.lit(1)),
        ["column_name"],
        "value",
        ["count", "values"],
    )
    running_count = F.col("running_count")
    preceding_count = F.col("running_count") - F.col("count")
    previous_bin, current_bin = (
        F.floor((count - 1) * max_bins / F.col("total_count"))
        for count in (preceding_count, running_count)
    )
    edges_df = ranked_df.filter(
        (preceding_count > 0)
        & ((F.col("total_values") <= max_bins) | (current_bin > previous_bin))
    )
    edges = dict(
        edges_df.groupBy("column_name")
        .agg(F.sort_array(F.collect_list("value")))
        .collect()
    )
    return {name: edges.get(name, []) for name in columns}


def estimate_quantiles(
    df: DataFrame, cutoffs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Return the count and approximate quantile for each named (column, probability), in one pass with bounded memory."""
    aggregates = {
        name: {
            "value_count": F.count(column),
            "estimate": F.percentile_approx(column, probability, SKETCH_ACCURACY),
        }
        for name, (column, probability) in cutoffs.items()
    }
    return df.select(explode_labelled_rows("cutoff", aggregates))


def _ranked_values(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    values = df.select(*group_by, F.col(column).cast("double").alias("value"))
    counts = values.groupBy(*group_by, "value").agg(F.count("value").alias("copies"))
    counts = counts.withColumn("weighted", F.col("value") * F.col("copies"))
    return running_totals(counts, group_by, "value", ["copies", "weighted"])


def _quantile(share: float) -> Column:
    position = (F.col("total_copies") - 1) * share
    lower = F.min(F.when(F.col("running_copies") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("running_copies") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
