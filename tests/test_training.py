"""Test model training inputs: chronological splits, feature encoding and saved encoders."""

import json
import pickle
from dataclasses import replace
from datetime import datetime
from functools import partialmethod
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD

from swipewatch.ml import features
from swipewatch.ml.features import Encoders
from swipewatch.ml.split import TimeSplit
from swipewatch.plans import preparation
from swipewatch.sources.tables import read_table
from swipewatch.streaming.jobs import stream_model_alerts
from tests.helpers import assert_matches_sql, make_df, read_rows


@pytest.fixture(scope="module")
def rows(data_dir):
    return read_rows(data_dir, "feature_transactions")


def get_labels(rows):
    return np.array([row["is_fraud"] for row in rows])


def make_same_timestamp_rows(count, fraud_ids=()):
    timestamp = datetime(2020, 1, 1)
    return [
        {
            "transaction_id": n,
            "trans_num": f"t{n}",
            "trans_date_trans_time": timestamp,
            "is_fraud": int(n in fraud_ids),
        }
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("count", "sizes"), [(11, [8, 6, 2, 3]), (2, [1, 0, 1, 1]), (1, [0, 0, 0, 1])]
)
def test_time_split_breaks_timestamp_ties(spark, count, sizes):
    df = make_df(spark, "feature_transactions", make_same_timestamp_rows(count))
    split = TimeSplit.of(df)
    assert (
        list(split.sizes.values())
        == [row.row_count for row in split.summary(df).collect()]
        == sizes
    )


def test_high_cardinality_features_are_encoded_by_join(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(features, "MAX_INLINE_VALUES", 14)
    assert_matches_sql(
        preparation.encode_features(spark, awkward_dir), "encode_features", awkward_dir
    )


def test_saved_encoders_preserve_codes_and_flag_unseen_values(spark, out_dir):
    Encoders.fit(
        make_df(
            spark,
            "feature_transactions",
            [{"gender": value} for value in ("M", "F", None)],
        )
    ).save(out_dir)
    inference_df = make_df(
        spark,
        "feature_transactions",
        [{"gender": value} for value in ("M", "nan", None, "A")],
    )
    assert [
        row.gender
        for row in Encoders.load(spark, out_dir).encode(inference_df).collect()
    ] == [1, 2, 2, -1]


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the pickled size in bytes of each RDD.collect() result."""
    sizes, original_collect = [], RDD.collect

    def collect_spy(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes


@pytest.fixture
def fetched_rows(spark, monkeypatch):
    """Record the row count each time a DataFrame is collected to the driver."""
    row_counts = []
    dataframe_cls = type(spark.range(0))

    def fetch_spy(df, original_fetch):
        result = original_fetch(df)
        row_counts.append(len(result))
        return result

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            dataframe_cls, name, partialmethod(fetch_spy, getattr(dataframe_cls, name))
        )
    return row_counts
