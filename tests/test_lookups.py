"""Test that broadcast and salted lookups behave like a regular join and handle skewed keys."""

import pytest
from pyspark.sql import functions as F

from swipewatch.operators import lookups
from swipewatch.operators.lookups import lookup_join
from swipewatch.sources.workspace import materialise_to_parquet
from tests.helpers import (
    assert_same_rows,
    jobs_started,
    get_physical_plan,
    session_settings,
)


@pytest.fixture
def rows(spark):
    return spark.range(6_000).selectExpr(
        "id", "case when id % 3 = 0 then 1 when id % 3 = 1 then id % 500 end as key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(400).selectExpr("id as key", "id * 2 as value")


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_regular_join(as_if_large, rows, lookup, how):
    assert_same_rows(
        lookup_join(rows, lookup, "key", "id", how).collect(),
        rows.join(lookup, "key", how).collect(),
    )


def test_small_lookup_avoids_shuffle(rows, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(rows, lookup, "key", "id")
    )


def test_hot_and_null_keys_do_not_skew_partitions(spark, as_if_large, rows, lookup):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        partition_sizes = (
            lookup_join(rows, lookup, "key", "id")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert len(partition_sizes) == 8
    assert max(size for _, size in partition_sizes) < 6_000 / 5


def test_fits_broadcast_runs_job_only_when_file_size_is_inconclusive(
    spark, monkeypatch
):
    parquet_df = materialise_to_parquet(
        spark.range(1_000, numPartitions=1).selectExpr("id", "repeat('x', 100) as text")
    )
    cases = [
        (2**20, True, False),
        (200_000, True, True),
        (100_000, False, True),
        (99, False, False),
    ]
    for threshold_bytes, should_fit, should_run_job in cases:
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", threshold_bytes)
        with jobs_started(spark) as jobs:
            assert lookups.fits_broadcast(parquet_df) == should_fit
        assert bool(jobs) == should_run_job


@pytest.mark.parametrize(
    ("words", "passing"),
    [(2**21, range(400, 403)), (64, range(700, 1_200)), (1, [6_000])],
)
def test_bloom_prefilter_has_no_false_negatives_at_any_saturation(
    spark, lookup, monkeypatch, words, passing
):
    monkeypatch.setattr(lookups, "FILTER_WORDS", words)
    candidate_keys = {
        key
        for (key,) in lookups.bloom_prefilter(
            spark.range(6_000).toDF("key"), lookup, "key"
        ).collect()
    }
    assert candidate_keys >= set(range(400)) and len(candidate_keys) in passing
