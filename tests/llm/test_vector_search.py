"""Test exact top-k vector search against brute-force scoring."""

from math import inf, nan

import numpy as np
import pytest

from swipewatch.llm import vector_search
from swipewatch.llm.kd_tree import METRICS, KDTree
from swipewatch.llm.vector_search import top_k
from tests.helpers import assert_same_rows
from tests.llm.samples import table, with_extra_columns

RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "doubles": RNG.normal(size=(500, 6)),
    "tied, a third identical": np.vstack(
        [RNG.integers(-2, 3, (300, 3)), np.full((150, 3), 2)]
    ),
    "beyond the precision of doubles": 2**28 + RNG.integers(0, 9, (200, 3)),
}


def make_vectors_df(spark, rows, element_type="double"):
    return table(spark, f"vec_id long, embedding array<{element_type}>", rows)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("cloud", VECTOR_DATASETS)
def test_top_k_matches_brute_force_across_shards_and_blocks(
    spark, monkeypatch, cloud, metric
):
    for name, size in (
        ("SHARD_VECTORS", 90),
        ("BLOCK_QUERIES", 20),
        ("LEAF_VECTORS", 4),
    ):
        monkeypatch.setattr(vector_search, name, size)
    points = VECTOR_DATASETS[cloud]
    vectors_df = make_vectors_df(
        spark,
        enumerate(points.tolist()),
        "double" if points.dtype.kind == "f" else "long",
    )
    vectors_df = with_extra_columns(
        vectors_df, "shard", "block", "score", "rank", "floor"
    )

    expected = []
    for query_id in range(0, len(points), 7):
        scores = (
            points @ points[query_id]
            if metric == "inner_product"
            else -np.square(points - points[query_id]).sum(axis=1)
        )
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_same_rows(
        top_k(
            vectors_df, vectors_df.filter("vec_id % 7 = 0"), 5, metric, skip_own_id=True
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("metric", METRICS)
def test_kd_tree_prunes_most_leaves_by_bounding_box_tie_break_and_score_floor(metric):
    points = np.vstack(
        [RNG.integers(-999, 999, (20_000, 3)), np.full((10_000, 3), 2_000)]
    )
    leaf_visits = []
    spy_metric = METRICS[metric]._replace(
        scores=lambda *args: leaf_visits.append(1) or METRICS[metric].scores(*args)
    )
    tree = KDTree(points, np.arange(len(points)), 32)
    assert [vec_id for _, vec_id in tree.search(points[-1], 3, spy_metric)] == [
        20_000,
        20_001,
        20_002,
    ]
    best_score = tree.search(-points[-1], 3, spy_metric)[0][0]
    assert len(leaf_visits) < len(tree.leaves) / 20
    assert tree.search(-points[-1], 3, spy_metric, floor=best_score + 1) == []


def test_top_k_handles_invalid_and_edge_case_inputs(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [nan]),
        (4, [-inf]),
        (5, [1e200]),
        (None, [9.0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *invalid_rows,
            (6, [1.0, 2.0]),
            (6, [1.0, 2.0]),
            (7, [3.0]),
            (7, [8.0]),
            (8, []),
        ],
    )
    neighbors_df = top_k(vectors_df, vectors_df.filter("vec_id <= 6"), 5)
    assert sorted(neighbors_df.collect()) == [
        (6, 1, 6, 5.0),
        (6, 2, 7, 3.0),
        (6, 3, 8, 0.0),
    ]
    assert (
        top_k(vectors_df, make_vectors_df(spark, []), 5).isEmpty()
        and top_k(make_vectors_df(spark, []), vectors_df, 5).isEmpty()
    )
    with pytest.raises(ValueError, match="k must be positive"):
        top_k(vectors_df, vectors_df, 0)
