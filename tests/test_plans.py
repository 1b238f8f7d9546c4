"""Test query plan scalability: column pruning, predicate pushdown, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from swipewatch.plans import (
    data_quality,
    intake,
    preparation,
    reporting,
    saved_model,
    stages,
)
from tests.helpers import get_physical_plan, session_settings

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_scanned_columns(df):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"\nReadSchema: (.*)", get_physical_plan(df))
    ]


def test_reports_prune_unused_columns(spark, tiny_dir):
    assert get_scanned_columns(reporting.fraud_by_province(spark, tiny_dir)) == [
        {"customer_key", "amount_cad", "is_fraud"},
        {"customer_key", "province_code"},
    ]
    assert get_scanned_columns(data_quality.tier_capture(spark, tiny_dir)) == [
        {"is_fraud", "risk_tier"}
    ]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (reporting.province_summary_between, "GreaterThanOrEqual(date_key,20191115)"),
        (reporting.fact_with_predictions, "EqualTo(model_version,boosted_v1)"),
        (
            saved_model.feature_contributions,
            "GreaterThanOrEqual(trans_date_trans_time,",
        ),
    ],
)
def test_filters_are_pushed_down(spark, tiny_dir, job, pushed):
    assert pushed in get_physical_plan(job(spark, tiny_dir))


@pytest.mark.parametrize(
    "job",
    [
        intake.mask_coordinates,
        intake.customer_merchant_distance,
        preparation.encode_features,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, tiny_dir, job):
    assert not re.search("Exchange|EvalPython", get_physical_plan(job(spark, tiny_dir)))


@pytest.mark.parametrize(
    "job",
    [
        intake.clean_transactions,
        stages.card_amount_zscore,
        stages.card_zscore_point_in_time,
        preparation.chronological_split,
        reporting.transaction_drill_through,
    ],
)
def test_hot_key_does_not_skew_partitions(spark, awkward_dir, as_if_large, job):
    with session_settings(
        spark, NO_BROADCAST_OR_AQE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        result_pdf = (
            job(spark, awkward_dir)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert result_pdf.task.value_counts(normalize=True).max() < 0.15
