"""Test nearest-neighbour search and SMOTE fraud oversampling against brute-force reference implementations."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.types import ArrayType
from swipewatch.ml.features import CONTINUOUS_FEATURES, FEATURES
from swipewatch.plans import preparation
from swipewatch.schemas import DOUBLE, LONG, schema_of
from swipewatch.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import read_rows, read_job_metrics, write_rows

RNG = np.random.default_rng(3)
VECTOR_DATASETS = {
    "stretched": RNG.normal(size=(900, 4)) * [100, 30, 1, 1],
    "tied on a lattice": RNG.integers(0, 4, size=(400, 4)).astype(float),
    "a third identical, with outliers": np.vstack(
        [RNG.standard_cauchy((200, 4)), np.ones((100, 4))]
    )[::-1],
    "fewer than six": RNG.normal(size=(3, 4)),
    "alone": np.zeros((1, 4)),
}


def make_points_df(spark, vectors):
    return create_local_dataframe(
        spark, enumerate(vectors.tolist()), schema_of(id=LONG, vector=ArrayType(DOUBLE))
    )


def brute_force_neighbour_pairs(vectors):
    indexed_neighbours = enumerate(brute_force.find_nearest_neighbours(vectors, 5))
    return [
        (idx, rank, *neighbour)
        for idx, nearest in indexed_neighbours
        for rank, neighbour in enumerate(nearest, 1)
    ]


def make_fraud_like_vectors(size, continuous):
    """Generate fraud-like feature vectors: category codes and hours, plus a varying or constant amount and distance."""
    rng = np.random.default_rng(size)
    codes = rng.integers(0, [14, 2, 8, 4, 24, 7, 12, 2, 4, 2, 7, 6], (size, 12))
    return np.column_stack(
        [
            codes,
            rng.normal(size=size),
            continuous * rng.lognormal([5, 5], [1, 0.5], (size, 2)),
        ]
    )


def load_training_frauds(data_dir):
    rows = read_rows(data_dir, "feature_transactions")
    train, _ = brute_force.split_train_test(rows)
    frauds = sorted(
        (row for row in train if row["is_fraud"]), key=lambda row: row["transaction_id"]
    )
    return (
        [row["trans_num"] for row in frauds],
        brute_force.build_feature_matrix(frauds, rows),
        len(train) - len(frauds),
    )


def test_synthetic_frauds_interpolate_between_exact_neighbours(
    spark, awkward_dir, out_dir
):
    trans_nums, vectors, legit_count = load_training_frauds(awkward_dir)
    neighbours = [
        [idx for idx, _ in nearest]
        for nearest in brute_force.find_nearest_neighbours(vectors, 5)
    ]
    synthetic = sorted(
        preparation.oversample_fraud(spark, awkward_dir, out_dir).collect()
    )
    assert [row.synthetic_id for row in synthetic] == list(
        range(1, legit_count * 3 // 10 - len(trans_nums) + 1)
    )
    assert read_job_metrics(out_dir, "oversample_fraud")["after"] == {
        "legit": legit_count,
        "fraud": legit_count * 3 // 10,
    }

    rank_counts = Counter()
    for row in synthetic:
        base_idx = trans_nums.index(row.base_trans_num)
        neighbour_idx = trans_nums.index(row.neighbour_trans_num)
        rank_counts[neighbours[base_idx].index(neighbour_idx)] += 1
        interpolated = vectors[base_idx] + row.gap * (
            vectors[neighbour_idx] - vectors[base_idx]
        )
        assert 0 <= row.gap < 1
        assert row.features == list(
            np.where(
                np.isin(FEATURES, CONTINUOUS_FEATURES),
                interpolated,
                np.trunc(interpolated),
            )
        )
    assert rank_counts == pytest.approx(
        dict.fromkeys(range(5), len(synthetic) / 5), rel=0.25
    )
    assert synthetic == sorted(
        preparation.oversample_fraud(spark, awkward_dir).collect()
    )


def test_approximate_fraud_neighbours_have_high_recall(spark, data_root):
    trans_nums, vectors, _ = load_training_frauds(data_root / "sf0.1")
    kth_distances = [
        nearest[-1][1] for nearest in brute_force.find_nearest_neighbours(vectors, 5)
    ]
    neighbour_pairs = preparation.approx_fraud_neighbours(
        spark, str(data_root / "sf0.1")
    ).collect()
    assert Counter(row.trans_num for row in neighbour_pairs) == dict.fromkeys(
        trans_nums, 5
    )
    hits = []
    for row in neighbour_pairs:
        base_idx = trans_nums.index(row.trans_num)
        neighbour_idx = trans_nums.index(row.neighbour_trans_num)
        assert base_idx != neighbour_idx and row.distance == pytest.approx(
            np.linalg.norm(vectors[base_idx] - vectors[neighbour_idx])
        )
        hits.append(row.distance <= kth_distances[base_idx] * (1 + 1e-9))
    assert np.mean(hits) > 0.95


@pytest.mark.parametrize(("frauds", "added"), [(0, 0), (1, 0), (2, 9)])
def test_oversampling_handles_few_fraud_rows(spark, tmp_path, frauds, added):
    rows = [
        {
            "transaction_id": i,
            "trans_num": f"t{i}",
            "trans_date_trans_time": datetime(2020, 1, 1),
        }
        | {"is_fraud": int(i < frauds), "amount_cad": float(i)}
        for i in range(50)
    ]
    assert (
        preparation.oversample_fraud(
            spark, write_rows(tmp_path, "feature_transactions", rows)
        ).count()
        == added
    )
    assert preparation.approx_fraud_neighbours(
        spark, str(tmp_path)
    ).count() == frauds * (frauds - 1)
