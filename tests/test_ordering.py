"""Test row numbers, running totals and quantiles against plain Python, using many small range partitions."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from swipewatch.operators.ordering import (
    SLICE,
    RowOrder,
    Slices,
    number_rows,
    running_totals,
)
from swipewatch.operators.quantiles import bin_edges, describe, exact_quantiles
from swipewatch.schemas import DOUBLE, LONG, TEXT, schema_of
from swipewatch.sources.tables import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

PAIR_SCHEMA = schema_of(name=TEXT, id=LONG)
names = st.sampled_from(
    [None, "", "a", "B", 'quote"\\', "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
)
longs = st.integers(-(2**63), 2**63 - 1)


def sort_nulls_first(pairs):
    return sorted(pairs, key=lambda pair: (pair[0] is not None, pair[0] or "", pair[1]))


@few_examples
@given(st.lists(st.tuples(names, longs), min_size=20, max_size=120, unique=True))
def test_row_numbers_are_consecutive_in_sort_order(spark, pairs):
    numbered_df = number_rows(
        create_local_dataframe(spark, pairs, PAIR_SCHEMA).repartition(3),
        ["name", "id"],
        "position",
        first=5,
    )
    assert {(row.name, row.id): row.position for row in numbered_df.collect()} == {
        pair: position for position, pair in enumerate(sort_nulls_first(pairs), 5)
    }


def test_keys_at_returns_sort_key_for_every_position(spark):
    pairs = [
        ("tied" if number % 3 else f"n{number}", number * 7 % 101)
        for number in range(101)
    ]
    df = create_local_dataframe(spark, pairs, PAIR_SCHEMA)
    keys_by_position = RowOrder.of(df, ["name", "id"]).keys_at(df, range(102))
    assert {position: tuple(key) for position, key in keys_by_position.items()} == dict(
        enumerate(sorted(pairs))
    )


def test_skewed_leading_sort_key_is_split_across_range_partitions(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 7, id) as first", "id")
    partitioned_df = Slices.of(df, ["first", "id"], rows=60_000).assign(df)
    partition_sizes = Counter(row[SLICE] for row in partitioned_df.collect())
    assert max(partition_sizes.values()) < 60_000 / 20


def test_running_totals_accumulate_across_range_partitions_per_group(spark):
    rng = random.Random(1)
    groups = {
        group: [rng.randrange(9) for _ in range(size)]
        for group, size in ((None, 40), ("a", 1), ("b", 300))
    }
    rows = [
        (group, position, value)
        for group, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = create_local_dataframe(
        spark, rows, schema_of(group=TEXT, place=LONG, value=LONG)
    )
    totals = running_totals(df, ["group"], "place", ["value"]).collect()
    assert {
        (row.group, row.place): (row.running_value, row.total_value) for row in totals
    } == {
        (group, position): (running_total, sum(values))
        for group, values in groups.items()
        for position, running_total in enumerate(accumulate(values))
    }


@few_examples
@given(
    st.lists(
        st.one_of(st.sampled_from([0.0, -0.0, 2.5]), st.floats(-1e9, 1e9)),
        min_size=1,
        max_size=80,
    )
)
def test_quantiles_match_numpy(spark, values):
    df = create_local_dataframe(
        spark, [(value,) for value in [*values, None]], schema_of(value=DOUBLE)
    )
    probs = [0, 0.25, 0.5, 0.99, 1]
    assert exact_quantiles(df, "value", probs) == pytest.approx(
        np.quantile(values, probs), rel=1e-12, abs=1e-6
    )


def test_bins_are_equal_frequency_except_for_low_cardinality_columns(spark):
    df = spark.range(100).selectExpr(
        "double(id) as even", "double(least(id, 2)) as few", "double(7) as constant"
    )
    assert bin_edges(df, df.columns, 4) == {
        "even": [25, 50, 75],
        "few": [1, 2],
        "constant": [],
    }


def test_describe_handles_all_null_single_value_and_constant_groups(spark):
    rows = [("blank", None), ("single", 4.0), *[("steady", 0.1)] * 3]
    stats_df = describe(
        create_local_dataframe(spark, rows, schema_of(group=TEXT, amount=DOUBLE)),
        ["group"],
        "amount",
    )
    assert {
        row.group: (row.value_count, row.mean, row.std, row.median)
        for row in stats_df.collect()
    } == {
        "blank": (0, None, None, None),
        "single": (1, 4.0, None, 4.0),
        "steady": (3, 0.1, 0.0, 0.1),
    }
