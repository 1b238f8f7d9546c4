"""Tests for warehouse loads, merges and publishing: constraint validation and idempotency."""

import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from swipewatch.operators import constraints
from swipewatch.plans import reporting, stages, warehousing
from swipewatch.sources import files
from swipewatch.sources.csv_files import read_csv
from swipewatch.sources.jdbc import append_to_database
from swipewatch.sources.warehouse import FACT, STAR_TABLES, Warehouse
from swipewatch.streaming import jobs as streams
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_rows,
    read_job_metrics,
    write_rows,
)

CUSTOMER = {"customer_key": 7, "cc_num_masked": "known", "province_code": "ON"}
MERCHANT = {"merchant_key": 3, "merchant_ca": "Ada Air"}
KEYS = {"customer_key": 7, "merchant_key": 3, "date_key": 20190101}


def make_staging_row(key, **overrides):
    row = {
        "transaction_key": key,
        "trans_num": f"t{key}",
        **KEYS,
        "amount_cad": 1.005,
        "is_fraud": "True",
    }
    row |= {
        "fraud_score": 5.0,
        "transaction_type": "atm",
        "transaction_hour": 3,
        "is_weekend": "0",
    }
    return row | {"amount_zscore": 0.0, "risk_tier": "LOW"} | overrides


def make_feature_row(row_id, **overrides):
    row = {
        "transaction_id": row_id,
        "trans_num": f"f{row_id}",
        "trans_date_trans_time": datetime(2019, 5, 1),
    }
    row |= {
        "cc_num_masked": "known",
        "merchant_ca": "Ada Air",
        "amount_cad": 2.675,
        "fraud_score": 1.0,
    }
    row |= {
        "transaction_hour": 0,
        "is_weekend": 0,
        "amount_zscore": 0.0,
        "risk_tier": "LOW",
    }
    return (
        row
        | {"is_fraud": 1, "fraud_type": "atm_skimming", "category": "misc_pos"}
        | overrides
    )


@pytest.fixture
def small_star(tmp_path):
    write_rows(tmp_path, "dim_customer", [CUSTOMER])
    write_rows(tmp_path, "dim_merchant", [MERCHANT])
    return write_rows(
        tmp_path, FACT, [{"transaction_key": 100, "trans_num": "old", **KEYS}]
    )


def test_rejected_rows_are_quarantined_with_reason(spark, small_star, out_dir):
    rejected = [
        (make_staging_row(2, amount_cad=None), "not_null:amount_cad"),
        (make_staging_row(3, fraud_score=999.995), "range:fraud_score"),
        (make_staging_row(4, is_weekend="yes"), "flag:is_weekend"),
        (make_staging_row(5, trans_num="x" * 51), "length:trans_num"),
        (make_staging_row(6, customer_key=8), "foreign_key:customer_key"),
        (make_staging_row(7, date_key=20190229), "foreign_key:date_key"),
        (make_staging_row(8, alert_key=1.5), "foreign_key:alert_key"),
        (make_staging_row(9, trans_num="twice"), "unique:trans_num"),
        (make_staging_row(10, trans_num="twice"), "unique:trans_num"),
        (make_staging_row(11, trans_num="old"), "already_loaded:trans_num"),
        (make_staging_row(100), "already_loaded:transaction_key"),
        (
            make_staging_row(12, trans_num="t1", transaction_hour=256),
            "range:transaction_hour",
        ),
    ]
    write_rows(
        small_star,
        "fact_staging",
        [make_staging_row(1), make_staging_row(1), *(row for row, _ in rejected)],
    )
    fact = warehousing.load_warehouse(spark, small_star, out_dir).select(
        "trans_num", "amount_cad", "is_fraud"
    )
    assert_same_rows(fact.collect(), [("old", None, None), ("t1", Decimal("1.01"), 1)])
    quarantined = spark.read.parquet(f"{out_dir}/quarantine/fact_staging").select(
        "transaction_key", "reason"
    )
    assert dict(quarantined.collect()) == {
        row["transaction_key"]: reason for row, reason in rejected
    }
    assert read_job_metrics(out_dir, "load_warehouse") == {
        "staged": 14,
        "repeated": 1,
        "refused": 12,
        "appended": 1,
    }
    assert (
        Warehouse(spark, f"{out_dir}/warehouse")
        .read(FACT)
        .filter("trans_num = 't1'")
        .first()
        .created_at
    )


def test_load_star_schema_enforces_constraints(spark, small_star, tmp_path, out_dir):
    rejected = [
        (make_staging_row(2), "unique:transaction_key"),
        (make_staging_row(2, trans_num="other"), "unique:transaction_key"),
        (make_staging_row(3, customer_key=99), "foreign_key:customer_key"),
        (make_staging_row(4, customer_key=8), "foreign_key:customer_key"),
        (make_staging_row(5, merchant_key=None), "not_null:merchant_key"),
        (make_staging_row(6, trans_num="x" * 60), "length:trans_num"),
        (make_staging_row(7, alert_key=9), "foreign_key:alert_key"),
        (make_staging_row(8, amount_zscore=1e5), "range:amount_zscore"),
    ]
    write_rows(
        tmp_path / "export",
        "fact_staging",
        [make_staging_row(1), make_staging_row(1), *(row for row, _ in rejected)],
    )
    (tmp_path / f"{FACT}.parquet").write_bytes(
        (tmp_path / "export" / "fact_staging.parquet").read_bytes()
    )
    conflicting_rows = [{"customer_key": 8, "cc_num_masked": card} for card in "ab"]
    write_rows(
        small_star,
        "dim_customer",
        [CUSTOMER, CUSTOMER, *conflicting_rows, {"cc_num_masked": "keyless"}],
    )
    for _ in range(2):
        assert [
            row.trans_num
            for row in stages.load_star_schema(spark, small_star, out_dir).collect()
        ] == ["t1"]
    quarantined = spark.read.parquet(f"{out_dir}/quarantine/{FACT}").select(
        "trans_num", "reason"
    )
    assert dict(quarantined.collect()) == {
        row["trans_num"]: reason for row, reason in rejected
    }
    reasons = sorted(
        row.reason
        for row in spark.read.parquet(f"{out_dir}/quarantine/dim_customer").collect()
    )
    assert reasons == [
        "not_null:customer_key",
        "unique:customer_key",
        "unique:customer_key",
    ]


def test_stream_clips_out_of_range_zscore_and_skips_empty_loads(
    spark, small_star, out_dir
):
    batch = [
        make_feature_row(1, amount_zscore=-1e5),
        make_feature_row(2, amount_zscore=4.0, trans_num="x" * 51),
    ]
    for part in (0, 1):
        streams.stream_star_load(
            spark, write_rows(small_star, "feature_transactions", batch, part), out_dir
        )
    appended = (
        Warehouse(spark, f"{out_dir}/warehouse")
        .read(FACT)
        .filter("transaction_key > 100")
    )
    assert dict(appended.select("transaction_key", "amount_zscore").collect()) == {
        101: -3,
        102: 4,
    }
    assert read_job_metrics(out_dir, "stream_star_load/batch=0") == {
        "appended": 2,
        "refused": 0,
        "zscores_clipped": 1,
    }
    incremental_loads = Path(out_dir, "warehouse").glob("*/load=[1-9]")
    assert [path.parts[-2:] for path in incremental_loads] == [
        (f"{FACT}.parquet", "load=1")
    ]


def test_merge_extends_dimensions_from_all_rows_and_deduplicates_facts(
    spark, small_star, out_dir
):
    batch = [
        make_feature_row(1, trans_num="old", cc_num_masked="resent"),
        make_feature_row(2, amount_cad=None, merchant_ca="Bo Boats"),
        make_feature_row(3, trans_date_trans_time=datetime(2020, 6, 22)),
        make_feature_row(9),
        make_feature_row(4, cc_num_masked="new"),
        make_feature_row(5, trans_num="f4"),
        make_feature_row(6, amount_zscore=1e5),
        make_feature_row(7, risk_tier=None),
        make_feature_row(8, trans_num="x" * 51),
    ]
    write_rows(small_star, "feature_transactions", batch)
    merged = warehousing.merge_new_transactions(spark, small_star, out_dir).filter(
        "is_new = 1"
    )
    assert_same_rows(
        merged.select(
            "transaction_key", "customer_key", "trans_num", "amount_cad"
        ).collect(),
        [(101, 9, "f4", Decimal("2.68")), (102, 7, "f9", Decimal("2.68"))],
    )
    warehouse = Warehouse(spark, f"{out_dir}/warehouse")
    assert warehouse.read("dim_merchant").count() == 2
    assert (
        warehouse.read(FACT)
        .filter("alert_key = 2 and transaction_type = 'atm'")
        .count()
        == 2
    )
    quarantined = spark.read.parquet(
        f"{out_dir}/quarantine/feature_transactions"
    ).select("trans_num", "reason")
    assert dict(quarantined.collect()) == {
        "f2": "not_null:amount_cad",
        "f3": "foreign_key:date_key",
        "f6": "range:amount_zscore",
        "f7": "not_null:risk_tier",
        "x" * 51: "length:trans_num",
    }
    assert read_job_metrics(out_dir, "merge_new_transactions")["warnings"] == []


@pytest.mark.parametrize(
    "job",
    [
        warehousing.load_warehouse,
        warehousing.merge_customer_dimension,
        warehousing.merge_new_transactions,
        warehousing.publish_predictions,
        warehousing.export_star_and_reconcile,
    ],
)
def test_job_is_idempotent(spark, tiny_dir, out_dir, job):
    job(spark, tiny_dir, out_dir)
    assert_matches_sql(job(spark, tiny_dir, out_dir), job.__name__, tiny_dir)


def test_uncommitted_load_is_ignored_and_replaced_on_rerun(spark, tiny_dir, out_dir):
    warehousing.merge_new_transactions(spark, tiny_dir, out_dir)
    Path(out_dir, "warehouse", f"{FACT}.parquet", "load=1", "_SUCCESS").unlink()
    reported_count = (
        reporting.executive_kpis(spark, f"{out_dir}/warehouse")
        .first()
        .total_transactions
    )
    assert reported_count == len(read_rows(tiny_dir, FACT))
    assert_matches_sql(
        warehousing.merge_new_transactions(spark, tiny_dir, out_dir),
        "merge_new_transactions",
        tiny_dir,
    )


def test_publish_assigns_unique_ids_and_quarantines_invalid_rows(
    spark, data_dir, out_dir
):
    warehousing.publish_predictions(spark, data_dir, out_dir)
    predictions = Warehouse(spark, f"{out_dir}/warehouse").predictions().collect()
    assert len({row.prediction_id for row in predictions if row.scored_at}) == len(
        predictions
    )
    published_count = sum(
        read_job_metrics(out_dir, "publish_predictions")["rows_per_version"].values()
    )
    rejected_count = spark.read.parquet(f"{out_dir}/quarantine/score_batch").count()
    assert rejected_count > 0
    assert published_count + rejected_count == len(
        {tuple(row.values()) for row in read_rows(data_dir, "score_batch")}
    )


def test_republish_preserves_other_versions_and_quarantined_rows(
    spark, small_star, out_dir
):
    for version, fraud_prob in (("v1", 0.1), ("v2", 0.2), ("v1", 0.9)):
        score = {"trans_num": "old", "model_version": version, "fraud_prob": fraud_prob}
        write_rows(small_star, "score_batch", [score, score | {"trans_num": "unknown"}])
        published = warehousing.publish_predictions(spark, small_star, out_dir)
    assert sorted(published.select("model_version", "ml_risk_tier").collect()) == [
        ("v1", "HIGH"),
        ("v2", "LOW"),
    ]
    assert spark.read.parquet(f"{out_dir}/quarantine/score_batch").count() == 3


def test_external_csv_export_is_cast_to_warehouse_types(spark, tmp_path):
    row = make_staging_row(1, alert_key="2.0", is_weekend="False")
    schema = constraints.export_schema(FACT)
    (tmp_path / "fact.csv").write_text(
        ",".join(schema.names) + "\n" + ",".join(str(row[n]) for n in schema.names)
    )
    typed = (
        read_csv(spark, str(tmp_path / "fact.csv"), schema)
        .withColumns(constraints.typed_columns(FACT))
        .first()
    )
    assert (typed.alert_key, typed.is_fraud, typed.is_weekend, typed.amount_cad) == (
        2,
        1,
        0,
        Decimal("1.01"),
    )


def test_dimension_audit_detects_constraint_violations(spark, tiny_dir, tmp_path):
    customers = read_rows(tiny_dir, "dim_customer")
    merchants = read_rows(tiny_dir, "dim_merchant")
    write_rows(
        tmp_path,
        "dim_customer",
        [*customers, customers[0] | {"customer_key": -1, "gender": "XX"}],
    )
    write_rows(
        tmp_path,
        "dim_merchant",
        [merchants[0] | {"category": None, "is_high_risk_category": 2}],
    )
    assert_same_rows(
        warehousing.dimension_constraint_audit(spark, str(tmp_path))
        .filter("violations > 0")
        .collect(),
        [
            ("dim_customer", "unique", "cc_num_masked", 1),
            ("dim_customer", "length", "gender", 1),
            ("dim_merchant", "not_null", "category", 1),
            ("dim_merchant", "flag", "is_high_risk_category", 1),
        ],
    )


def test_alert_dimension_counts_only_fraud_of_a_known_type(spark, tmp_path):
    rows = [
        make_feature_row(1),
        make_feature_row(2),
        make_feature_row(3, is_fraud=0),
        make_feature_row(4, fraud_type="none"),
    ]
    alerts = warehousing.build_alert_dimension(
        spark, write_rows(tmp_path, "feature_transactions", rows)
    )
    assert dict(alerts.select("alert_key", "transactions").collect()) == {
        1: 0,
        2: 2,
        3: 0,
        4: 0,
        5: 0,
    }


def test_jdbc_append_writes_dimensions_before_fact_table(spark):
    tables = {table: make_df(spark, table, []) for table in reversed(STAR_TABLES)}
    # The JDBC URL is a placeholder; no connection is opened.
    with mock.patch.object(DataFrameWriter, "jdbc") as jdbc:
        append_to_database(tables, "jdbc:example://nowhere")
    assert [call.args[1] for call in jdbc.call_args_list] == list(STAR_TABLES)
    assert jdbc.call_args.kwargs == {
        "mode": "append",
        "properties": {"batchsize": "1000", "numPartitions": "16"},
    }
