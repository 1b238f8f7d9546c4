"""Test pipeline stage outputs, job metrics and recovery of interrupted runs."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swipewatch import rules, schemas
from swipewatch.operators import card_baselines, star
from swipewatch.operators.constraints import ForeignKeyError
from swipewatch.operators.localisation import OutlierBounds, with_amount_features
from swipewatch.plans import intake, stages
from swipewatch.sources.reports import write_figures
from swipewatch.sources.warehouse import STAR_TABLES, Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_rows,
    read_job_metrics,
    write_rows,
)

RANDOMISED_COLUMNS = (
    "city_ca",
    "postal_code",
    "lat",
    "long",
    "merch_lat",
    "merch_long",
    "dist_km",
    "merchant_ca",
)


def test_localised_stage_matches_sql_on_edge_cases(spark, awkward_dir, as_if_large):
    stage_df = stages.localise_transactions(spark, awkward_dir)
    assert_matches_sql(
        stage_df.drop(*RANDOMISED_COLUMNS), "localised_without_substitutes", awkward_dir
    )


def test_localised_stage_writes_masked_data_and_metrics(spark, data_dir, out_dir):
    stage_df = stages.localise_transactions(spark, data_dir, out_dir)
    assert stage_df.schema == schemas.LOCALISED_TRANSACTIONS
    assert_matches_sql(
        stage_df.drop(*RANDOMISED_COLUMNS), "localised_without_substitutes", data_dir
    )
    masked_df = intake.mask_names_and_addresses(spark, data_dir).join(
        intake.mask_coordinates(spark, data_dir), "src_row"
    )
    assert (
        stage_df.select("trans_num", *RANDOMISED_COLUMNS)
        .subtract(masked_df.select("trans_num", *RANDOMISED_COLUMNS))
        .isEmpty()
    )

    raw = read_rows(data_dir, "raw_transactions")
    metrics = read_job_metrics(out_dir, "localise_transactions")
    assert (
        metrics["duplicates_removed"]
        == len(raw) - len({row["trans_num"] for row in raw})
        > 0
    )
    assert metrics["source_nulls"] == sum(
        value is None for row in raw for value in row.values()
    )


@pytest.mark.parametrize(("highest", "outliers"), [(70.0, 0), (70.01, 1)])
def test_flags_outliers_only_strictly_outside_bounds(spark, highest, outliers):
    df = make_df(
        spark,
        "localised_transactions",
        [{"amount_cad": a} for a in (10, 20, 30, 40, highest, None)],
    )
    bounds = OutlierBounds.of(df)
    assert bounds == (20, 40, 0, 70)
    assert (
        sum(row.is_amount_outlier for row in with_amount_features(df, bounds).collect())
        == outliers
    )


def make_purchases_df(spark, purchases):
    rows = [
        {"transaction_id": i, "cc_num_masked": card, "amount_cad": amount}
        | {
            "trans_date_trans_time": datetime(2020, 1, 1)
            + timedelta(seconds=offset_seconds)
        }
        for i, (card, offset_seconds, amount) in enumerate(purchases)
    ]
    return make_df(spark, "localised_transactions", rows)


def test_zscore_is_clipped_and_zero_without_variance(spark):
    by_card = {
        "a": [10, 20, 30, None],
        "b": [5],
        "c": [0.1] * 3,
        "d": [10] * 15 + [170],
    }
    df = make_purchases_df(
        spark,
        [(card, 0, amount) for card, amounts in by_card.items() for amount in amounts],
    )
    scores = [
        row.amount_zscore
        for row in card_baselines.with_card_zscore(df)
        .orderBy("transaction_id")
        .collect()
    ]
    assert scores == [-1, 0, 1, 0, 0, 0, 0, 0, *[-0.25] * 15, 3]


def test_prior_zscore_uses_only_strictly_earlier_amounts(spark):
    df = make_purchases_df(
        spark,
        [
            ("a", 9, 40),
            ("a", 1, 10),
            ("a", 1, 20),
            ("a", 2, None),
            ("a", 3, 30),
            ("b", 5, 1),
        ],
    )
    scored = card_baselines.with_prior_zscore(df).orderBy("transaction_id").collect()
    assert [
        (row.prior_amounts, row.prior_mean, row.amount_zscore) for row in scored
    ] == [
        *[(3, 20, 2), (0, None, 0), (0, None, 0)],
        *[(2, 15, 0), (2, 15, 2.1213), (0, None, 0)],
    ]


def test_prior_std_is_numerically_stable_across_range_partitions(spark, as_if_large):
    df = make_purchases_df(
        spark, [("a", second, 1e9 + second % 2) for second in range(201)]
    )
    last_row = (
        card_baselines.with_prior_zscore(df).filter("transaction_id = 200").first()
    )
    assert last_row.prior_std == pytest.approx((200 / 4 / 199) ** 0.5, rel=1e-6)


def test_feature_stage_reports_data_quality_warnings(spark, tmp_path, out_dir, caplog):
    cases = [
        ("2010-01-01", "toys", None),
        ("1900-01-01", "travel", 5.0),
        ("1980-01-01", "travel", 7.0),
    ]
    rows = [
        {
            "transaction_id": i,
            "cc_num_masked": "a",
            "is_fraud": 0,
            "dob": dob,
            "category": category,
            "dist_km": km,
        }
        for i, (dob, category, km) in enumerate(cases)
    ]
    stages.engineer_risk_features(
        spark, write_rows(tmp_path, "localised_transactions", rows), out_dir
    )
    warnings = read_job_metrics(out_dir, "engineer_risk_features")["warnings"]
    for warning, keyword in zip(
        warnings,
        ["under 18", "over 100", "category", "UNKNOWN", "correlate"],
        strict=True,
    ):
        assert keyword in warning and warning in caplog.text


def test_feature_stage_can_use_point_in_time_zscores(spark, tiny_dir):
    columns = ("transaction_id", "amount_zscore")
    assert_same_rows(
        stages.engineer_risk_features(spark, tiny_dir, point_in_time=True)
        .select(*columns)
        .collect(),
        stages.card_zscore_point_in_time(spark, tiny_dir).select(*columns).collect(),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stages.engineer_risk_features, "localised_transactions"),
        (stages.build_star_schema, "feature_transactions"),
    ],
)
def test_missing_column_raises_schema_error(spark, tiny_dir, tmp_path, job, table):
    pq.write_table(
        pq.read_table(f"{tiny_dir}/{table}.parquet").drop(["amount_cad"]),
        tmp_path / f"{table}.parquet",
    )
    with pytest.raises(
        schemas.SchemaError, match=f"{table} lacks required column.*amount_cad"
    ):
        job(spark, str(tmp_path))


def test_star_build_writes_all_rows_and_reports_orphans(spark, data_dir, out_dir):
    stages.build_star_schema(spark, data_dir, out_dir)
    features = read_rows(data_dir, "feature_transactions")
    dimension_sizes = [
        len({row[column] for row in features})
        for column in ("cc_num_masked", "merchant_ca")
    ]
    assert [len(read_rows(out_dir, table)) for table in STAR_TABLES] == [
        *dimension_sizes,
        538,
        5,
        len(features),
    ]
    days = [row["trans_date_trans_time"].date() for row in features]
    orphan_count = sum(
        not rules.CALENDAR.start <= day <= rules.CALENDAR.end for day in days
    )
    assert read_job_metrics(out_dir, "build_star_schema")["warnings"] == [
        f"date_key has 0 null and {orphan_count} orphan rows"
    ]


def test_strict_star_build_from_csv_stage_raises_on_orphans(spark, tiny_dir, out_dir):
    stages.stage_file_roundtrip(spark, tiny_dir, out_dir)
    with pytest.raises(ForeignKeyError, match="date_key has 0 null"):
        stages.build_star_schema(spark, out_dir, out_dir, strict=True)


def test_alert_types_must_be_unique(spark):
    with pytest.raises(ValueError, match="same fraud_type"):
        star.build_alert_type_dimension(
            spark, (*rules.ALERT_TYPES, rules.ALERT_TYPES[0]._replace(alert_key=6))
        )


def test_csv_roundtrip_is_lossless_except_for_empty_strings(spark, tmp_path, out_dir):
    texts = [
        "a,b",
        '"',
        "a\nb",
        "a\r\nb",
        "\r",
        " outer ",
        "\t",
        "é",
        "nan",
        "NULL",
        "007",
        "\\",
        "#",
        None,
        "",
    ]
    amounts = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, 2e23, None]
    rows = [
        {
            "transaction_id": 2**62 + i,
            "category": text,
            "risk_tier": text,
            "amount_cad": amounts[i % 5],
        }
        | {"trans_date_trans_time": datetime(2020, 3, 8, 2, 30, i)}
        for i, text in enumerate(texts)
    ]
    input_dir = write_rows(tmp_path, "feature_transactions", rows)
    stages.stage_file_roundtrip(spark, input_dir, out_dir)
    actual = (
        stages.stage_file_roundtrip(spark, input_dir, out_dir)
        .orderBy("transaction_id")
        .collect()
    )
    assert [row.asDict() for row in actual] == [
        {name: None if value == "" else value for name, value in row.items()}
        for row in read_rows(input_dir, "feature_transactions")
    ]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a run."""


def list_part_files(out_dir, table):
    return sorted(Path(out_dir, f"{table}.parquet").rglob("part-*"))


def test_resumed_run_skips_completed_stages_and_reruns_incomplete_ones(
    spark, tiny_dir, out_dir, monkeypatch
):
    def run_with_crash_at(failing_stage):
        def write_metrics_or_crash(spark, folder, stage, metrics):
            if stage == failing_stage:
                raise SimulatedCrash
            write_figures(spark, folder, stage, metrics)

        monkeypatch.setattr(stages, "write_figures", write_metrics_or_crash)
        return stages.raw_to_report_run(spark, tiny_dir, out_dir)

    with pytest.raises(SimulatedCrash):
        run_with_crash_at("build_star_schema")
    completed_files = list_part_files(out_dir, "feature_transactions")
    incomplete_files = list_part_files(out_dir, "dim_customer")
    with pytest.raises(SimulatedCrash):
        run_with_crash_at("load_star_schema")
    assert_matches_sql(run_with_crash_at(None), "raw_to_report_run", tiny_dir)
    assert list_part_files(out_dir, "feature_transactions") == completed_files
    assert list_part_files(out_dir, "dim_customer") != incomplete_files

    loaded_count = (
        Warehouse(spark, f"{out_dir}/warehouse").read("fact_transaction").count()
    )
    rejected_count = (
        spark.read.parquet(f"{out_dir}/quarantine/fact_transaction")
        .filter("reason is not null")
        .count()
    )
    assert rejected_count > 0 and loaded_count + rejected_count == len(
        read_rows(out_dir, "feature_transactions")
    )


def test_resume_rejects_changed_input_or_options(
    spark, tiny_dir, data_dir, tmp_path, out_dir
):
    # These are dummy secrets for the test.
    for name in ("pepper", "paprika"):
        (tmp_path / name).write_text(f"ground-{name}")
    run_kwargs = {
        "data_dir": tiny_dir,
        "out_dir": out_dir,
        "card_secret_file": str(tmp_path / "pepper"),
    }
    stages.raw_to_report_run(spark, **run_kwargs)
    for changed_setting, overrides in (
        ("input", {"data_dir": data_dir}),
        ("rate", {"rate": 2.0}),
        ("calendar", {"calendar": rules.Calendar(end=rules.CALENDAR.start)}),
        ("card_secret", {"card_secret_file": str(tmp_path / "paprika")}),
        ("card_secret", {"card_secret_file": None}),
    ):
        with pytest.raises(ValueError, match=f"differs in {changed_setting};"):
            stages.raw_to_report_run(spark, **run_kwargs | overrides)
    assert_matches_sql(
        stages.raw_to_report_run(spark, **run_kwargs), "raw_to_report_run", tiny_dir
    )
    assert not any(
        b"ground-" in path.read_bytes()
        for path in Path(out_dir).rglob("*")
        if path.is_file()
    )
