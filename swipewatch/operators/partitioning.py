"""Partitioning for compute-bound workloads, where processing a row costs far more than reading it."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

MIN_TASK_ROWS = 4_000
# A 200-tree forest caches nearly 2 kB per row, and a cached partition must fit in memory.
MAX_TASK_ROWS = 250_000
NOMINAL_CORES = 8


def choose_partition_count(
    spark: SparkSession, row_count: int, cores: int | None = None
) -> int:
    """Return a partition count that uses `cores` (all by default), subject to the per-task row limits."""
    cores = cores or spark.sparkContext.defaultParallelism
    return max(
        1, min(cores, ceil(row_count / MIN_TASK_ROWS)), ceil(row_count / MAX_TASK_ROWS)
    )


def repartition_evenly(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition `df` evenly by `keys`, choosing the partition count from `row_count`.

    The transactions for a period span only a few files, which would otherwise leave most of the cluster idle.
    """
    return df.repartition(choose_partition_count(df.sparkSession, row_count), *keys)


def repartition_deterministically(
    df: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Like `repartition_evenly`, with the same partitions and row order on any cluster, for models that sample by position."""
    return df.repartition(
        choose_partition_count(df.sparkSession, row_count, NOMINAL_CORES), *keys
    ).sortWithinPartitions(*keys)
