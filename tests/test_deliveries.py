"""Test that new deliveries get features computed from historical data, are scored, and are stored exactly once."""

import hashlib
from datetime import datetime

import numpy as np
import pytest

from swipewatch import schemas
from swipewatch.plans import deliveries, intake, saved_model
from swipewatch.sources.tables import read_table
from tests.helpers import assert_same_rows, read_rows, read_job_metrics, write_rows

# The card number and the records are synthetic test data.
CARD = "000000000000042"


def make_csv_record(src_row, trans_num, amount):
    fields = {
        "src_row": src_row,
        "trans_date_trans_time": "2020-01-04 03:00:00",
        "cc_num": CARD,
        "amt": amount,
    }
    fields |= {
        "trans_num": trans_num,
        "is_fraud": 0,
        "dob": "1990-01-01",
        "category": " Travel",
    }
    return ",".join(
        str(fields.get(name, "")) for name in schemas.RAW_TRANSACTIONS.names
    )


def write_feed_lines(data_dir, **records_by_file):
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, records in records_by_file.items()
        for line_no, text in enumerate(["header", *records], 1)
    ]
    return write_rows(data_dir, "feed_lines", reversed(lines))


@pytest.fixture
def history(tiny_dir, tmp_path):
    write_rows(tmp_path, "model_trees", read_rows(tiny_dir, "model_trees"))
    common = {
        "cc_num_masked": hashlib.sha256(CARD.encode()).hexdigest(),
        "trans_date_trans_time": datetime(2019, 1, 1),
    }
    rows = [
        common
        | {"transaction_id": 7 * n, "trans_num": f"old{n}", "amount_cad": 10.0 * n}
        for n in (1, 2, 3)
    ]
    return write_rows(
        tmp_path, "feature_transactions", [row | {"dist_km": 5_000.0} for row in rows]
    )


def test_scored_delivery_matches_hand_computed_values(spark, history, out_dir):
    write_feed_lines(
        history,
        b=[make_csv_record(1, "x", 99), make_csv_record(1, "y", 150)],
        a=[make_csv_record(5, "old1", 1), "bad", make_csv_record(1, "x", 40)],
    )
    first, second = (
        deliveries.score_new_deliveries(spark, history, out_dir, rate=1.0)
        .orderBy("trans_num")
        .collect()
    )
    # The amounts are 10, 20, 30, 40 and 150: mean 50, variance 3,250, upper IQR fence 70.
    assert (first.amount_cad, second.amount_cad) == (40, 150)
    assert (first.transaction_id, first.amount_zscore, first.is_amount_outlier) == (
        22,
        -0.1754,
        0,
    )
    assert (second.transaction_id, second.amount_zscore, second.is_amount_outlier) == (
        23,
        1.7541,
        1,
    )
    assert first.fraud_score == pytest.approx(
        25 + first.dist_km / 5_000 * 20 + 2 + 10, abs=0.0051
    )
    assert (first.category, first.age_group) == (
        "travel",
        "26-35",
    ) and first.dist_km != second.dist_km
    expected_metrics = {
        "delivered": 5,
        "quarantined": 1,
        "repeated": 1,
        "known": 1,
        "scored": 2,
    }
    assert read_job_metrics(out_dir, "score_new_deliveries") == expected_metrics

    write_feed_lines(
        history, c=[make_csv_record(0, "z", 20), make_csv_record(1, "y", 1)]
    )
    redelivered, third = (
        deliveries.score_new_deliveries(spark, history, out_dir, rate=1.0)
        .orderBy("trans_num")
        .collect()
    )
    assert redelivered == second and third.transaction_id == 24
    assert read_table(spark, f"{out_dir}/scored", "feature_transactions").count() == 6


def test_transaction_ids_start_at_zero_without_history(spark, history):
    write_rows(history, "feature_transactions", [])
    assert deliveries.score_new_deliveries(spark, write_feed_lines(history)).isEmpty()
    assert (
        deliveries.score_new_deliveries(
            spark, write_feed_lines(history, a=[make_csv_record(9, "x", 1)])
        )
        .first()
        .transaction_id
        == 0
    )


def test_rerun_recovers_from_failure_without_duplicates(
    spark, tiny_dir, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deliveries, "model_decision", lambda _: 1 / 0)
        deliveries.score_new_deliveries(spark, tiny_dir, out_dir)
    scored = deliveries.score_new_deliveries(spark, tiny_dir, out_dir).collect()
    assert_same_rows(
        deliveries.score_new_deliveries(spark, tiny_dir, out_dir).collect(), scored
    )

    history_rows = read_rows(tiny_dir, "feature_transactions")
    accepted = {
        row.trans_num
        for row in intake.ingest_transaction_files(spark, tiny_dir).collect()
    }
    assert sorted(row.trans_num for row in scored) == sorted(
        accepted - {row["trans_num"] for row in history_rows}
    )
    stored_rows = (
        read_table(spark, f"{out_dir}/scored", "feature_transactions")
        .orderBy("transaction_id")
        .collect()
    )
    assert [row.asDict() for row in stored_rows[: -len(scored)]] == sorted(
        history_rows, key=lambda row: row["transaction_id"]
    )
    assert set(
        np.diff([row.transaction_id for row in stored_rows[len(history_rows) - 1 :]])
    ) == {1}

    write_rows(f"{out_dir}/scored", "model_trees", read_rows(tiny_dir, "model_trees"))
    expected = {
        row[0]: row[2:]
        for row in saved_model.score_with_saved_model(
            spark, f"{out_dir}/scored"
        ).collect()
    }
    assert all(row[-4:] == expected[row.trans_num] for row in scored)
