"""Global row numbers and running totals, without shuffling a table into a single partition.

Rows are range-partitioned into slices of similar size, using bounds taken from a sample. Each slice
is sorted independently and gets its offset from a table with one row per slice. The sample only
affects load balancing: results are exact for any bounds. The bounds are literals in the query plan,
so they are consistent across scans and task retries.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipewatch.functions.literals import array_literal
from swipewatch.operators.lookups import lookup_join
from swipewatch.rules import SEED
from swipewatch.sources.workspace import checkpoint_dataframe

SLICE = "_slice"
_TASK = "_task"

# A smaller slice takes longer to schedule than to sort.
MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 8
# Together these limit the size of the collected sample and of the literals in the query plan.
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Slices:
    """JSON-encoded bounds that split an ascending sort key into ranges of similar size."""

    key: StructType
    bounds: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[str], rows: int) -> "Slices":
        """Compute range bounds from a few sampled keys per slice. `rows` is the row count of `df`."""
        keys_df = df.select(*order)
        target_slices = min(
            ceil(rows / MIN_SLICE_ROWS),
            SLICES_PER_PARTITION * _shuffle_partitions(df),
            MAX_SLICES,
        )
        if target_slices <= 1:
            return cls(keys_df.schema, [])
        sample_df = keys_df.sample(
            min(1.0, target_slices * SAMPLES_PER_SLICE / rows), SEED
        )
        sampled_keys = [
            key
            for (key,) in sample_df.repartition(1)
            .sortWithinPartitions(*order)
            .select(_as_json(order))
            .collect()
        ]
        step = max(1, ceil(len(sampled_keys) / target_slices))
        return cls(keys_df.schema, list(dict.fromkeys(sampled_keys[step::step])))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` ID: the number of bounds less than or equal to the row's sort key."""
        sort_key = F.struct(*self.key.names)
        slice_id = F.lit(0)
        # Binary search with one projection per step, so Spark can compile it for any number of bounds.
        for power in reversed(range(len(self.bounds).bit_length())):
            step = 2**power
            bound = F.get(
                self.literal(self.bounds[step - 1 :: 2 * step]),
                F.shiftright(slice_id, power + 1),
            )
            df = df.withColumn(
                SLICE, slice_id + F.when(bound <= sort_key, step).otherwise(0)
            )
            slice_id = F.col(SLICE)
        # The generator blocks predicate pushdown, which would inline every step into a filter on the slice ID.
        return df.withColumn(SLICE, F.explode_outer(F.array(slice_id)))

    def is_bound(self) -> Column:
        """Check if the row's key is its slice's lower bound. A key with more rows than a slice almost always is."""
        return F.get(self.literal(self.bounds), F.col(SLICE) - 1).eqNullSafe(
            F.struct(*self.key.names)
        )

    def deal(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition contiguous slices evenly across tasks; hash partitioning would cause significant skew."""
        num_slices = len(self.bounds) + 1
        num_tasks = min(num_slices, _shuffle_partitions(sliced_df))
        assigned_df = sliced_df.withColumn(
            _TASK, (F.col(SLICE) * (num_tasks / num_slices)).cast("int")
        )
        return (
            assigned_df.repartitionById(num_tasks, _TASK)
            if self.bounds
            else assigned_df
        )

    def literal(self, bounds: Sequence[str]) -> Column:
        """Return the given bounds as a literal array of key structs."""
        return F.from_json(
            F.lit(f"[{','.join(bounds)}]"), f"array<{self.key.simpleString()}>"
        )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_json(columns: Sequence[str]) -> Column:
    return F.to_json(
        F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )


@dataclass(frozen=True)
class RowOrder:
    """The starting row offset of each slice of a table. The sort columns must uniquely identify a row."""

    slices: Slices
    starts: Sequence[int]
    rows: int

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[str]) -> "RowOrder":
        """Compute slice offsets. This scans the sort columns up to three times, so pass a materialized `df`."""
        row_count = df.count()
        slices = Slices.of(df, order, row_count)
        slice_sizes = (
            dict(slices.assign(df).groupBy(SLICE).count().collect())
            if slices.bounds
            else {}
        )
        offsets = accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(len(slices.bounds))),
            initial=0,
        )
        return cls(slices, list(offsets), row_count)

    def number(self, df: DataFrame, name: str, first: int = 0) -> DataFrame:
        """Add consecutive row numbers from `first`. `df` must have the rows passed to `of`; non-key columns may vary."""
        return self._number_sliced(self.slices.assign(df), name, first)

    def keys_at(self, df: DataFrame, positions: Sequence[int]) -> dict[int, Row]:
        """Return the sort keys at a few zero-based positions, sorting only the slices that contain them."""
        slice_ids = [bisect_right(self.starts, position) - 1 for position in positions]
        candidates_df = self.slices.assign(df.select(*self.slices.key.names)).filter(
            F.col(SLICE).isin(slice_ids)
        )
        matched_df = self._number_sliced(candidates_df, "position", 0).filter(
            F.col("position").isin(*positions)
        )
        return dict(
            matched_df.select("position", F.struct(*self.slices.key.names)).collect()
        )

    def _number_sliced(self, sliced_df: DataFrame, name: str, first: int) -> DataFrame:
        row_in_slice = F.row_number().over(
            Window.partitionBy(_TASK, SLICE).orderBy(*self.slices.key.names)
        )
        offset = F.get(array_literal(self.starts, "bigint"), F.col(SLICE))
        return (
            self.slices.deal(sliced_df)
            .withColumn(name, offset + row_in_slice + (first - 1))
            .drop(_TASK, SLICE)
        )


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, first: int = 0
) -> DataFrame:
    """Add column `name` to a materialized table, with consecutive row numbers from `first`, ordered by `order`."""
    return RowOrder.of(df, order).number(df, name, first)


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive cumulative sum, ``running_<column>``, and its total, ``total_<column>``.

    `df` must have one row per group and value of `order`, as an aggregate does. If any group is
    larger than a slice, the groups are range-partitioned across slices.
    """
    checkpointed_df = checkpoint_dataframe(df)
    row_count, max_group_size = (
        checkpointed_df.groupBy(*group_cols)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    slices = Slices.of(
        checkpointed_df,
        [*group_cols, order],
        row_count if (max_group_size or 0) > MIN_SLICE_ROWS else 0,
    )
    sliced_df = slices.assign(checkpointed_df)
    slice_window = Window.partitionBy(SLICE, *group_cols)
    running_window = slice_window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_df = sliced_df.withColumns(
        {f"running_{name}": F.sum(name).over(running_window) for name in columns}
    )
    if not slices.bounds:
        return running_df.withColumns(
            {f"total_{name}": F.sum(name).over(slice_window) for name in columns}
        ).drop(SLICE)

    # A struct join key still matches when a grouping column is null.
    join_key = F.struct(SLICE, *group_cols)
    offsets_df = (
        _slice_offsets(sliced_df, group_cols, columns)
        .withColumn("_cell", join_key)
        .drop(SLICE, *group_cols)
    )
    joined_df = lookup_join(
        running_df.withColumn("_cell", join_key),
        checkpoint_dataframe(offsets_df),
        "_cell",
        order,
    )
    return joined_df.select(
        *checkpointed_df.columns,
        *(
            (F.col(f"running_{name}") + F.col(f"before_{name}")).alias(
                f"running_{name}"
            )
            for name in columns
        ),
        *(f"total_{name}" for name in columns),
    )


def _slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each slice of each group, sum `columns` over the group's preceding slices and over the whole group."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_sums_df = sliced_df.groupBy(SLICE, *group_cols).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    return slice_sums_df.select(
        SLICE,
        *group_cols,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"before_{name}")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in columns),
    )
