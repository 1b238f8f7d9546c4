"""Test CSV record validation and quarantine. All records here, valid and malformed, are synthetic."""

import csv
import io
from datetime import datetime

import pytest

from swipewatch.plans import intake
from swipewatch.sources import feed
from swipewatch.streaming.jobs import stream_feed_ingest
from tests.helpers import assert_same_rows, make_df, write_rows

VALID_RECORD = dict.fromkeys(feed.RECORD_SCHEMA.names, "") | {
    "src_row": "1",
    "trans_date_trans_time": "2020-03-08 02:30:00",
    "cc_num": "000123",
    "trans_num": "t1",
    "is_fraud": "0",
}
HEADER = "," + ",".join(feed.RECORD_SCHEMA.names[1:])


def make_csv_record(**overrides):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow((VALID_RECORD | overrides).values())
    return buffer.getvalue()


def make_feed_lines(lines, file_name="a.csv"):
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate([HEADER, *lines], 1)
    ]


def parse_records(spark, lines):
    return (
        feed.parse_lines(make_df(spark, "feed_lines", make_feed_lines(lines)[1:]))
        .orderBy("line_no")
        .collect()
    )


def test_assigns_first_matching_rejection_reason(spark):
    cases = {
        make_csv_record(): None,
        make_csv_record(amt="-3.50", city_pop="NA", lat="NaN"): None,
        make_csv_record(merchant="," * 30_000): None,
        make_csv_record() + ",": "wrong_width",
        make_csv_record()[2:]: "wrong_width",
        " ": "wrong_width",
        "," * 30_000: "wrong_width",
        make_csv_record(merchant="x").replace("x", '"never closed'): "wrong_width",
        make_csv_record(trans_num="NULL", amt="bad"): "missing_required",
        make_csv_record(is_fraud=""): "missing_required",
        make_csv_record(is_fraud="2"): "bad_value",
        make_csv_record(amt="1e3"): "bad_value",
        make_csv_record(city_pop="10.5"): "bad_value",
        make_csv_record(src_row="9" * 25): "bad_value",
        make_csv_record(trans_date_trans_time="2019-02-30 10:00:00"): "bad_value",
    }
    assert [row.reason for row in parse_records(spark, cases)] == list(cases.values())


def test_preserves_string_fields_verbatim(spark):
    values = [
        " padded\t",
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        '"',
        "nan",
        "null",
        " NA",
        "#1",
        "é" * 50_000,
    ]
    rows = parse_records(spark, [make_csv_record(merchant=value) for value in values])
    assert [row.merchant for row in rows] == values
    assert {(row.cc_num, row.trans_date_trans_time, row.reason) for row in rows} == {
        ("000123", datetime(2020, 3, 8, 2, 30), None)
    }


def test_ingestion_is_idempotent(spark, tmp_path, out_dir):
    data_dir = write_rows(
        tmp_path,
        "feed_lines",
        make_feed_lines(
            [
                make_csv_record(),
                make_csv_record(),
                "",
                "short",
                make_csv_record(amt="x"),
            ]
        ),
    )
    intake.ingest_transaction_files(spark, data_dir, out_dir)
    assert intake.ingest_transaction_files(spark, data_dir, out_dir).count() == 2
    assert_same_rows(
        feed.read_quarantined(spark, f"{out_dir}/intake").collect(),
        [
            ("a.csv", 5, "short", "wrong_width"),
            ("a.csv", 6, make_csv_record(amt="x"), "bad_value"),
        ],
    )


def test_audit_includes_files_without_records(spark, tmp_path):
    data_dir = write_rows(
        tmp_path,
        "feed_lines",
        make_feed_lines([make_csv_record(), "short"])
        + make_feed_lines([""], "empty.csv"),
    )
    audit = intake.feed_file_audit(spark, data_dir).collect()
    assert_same_rows(audit, [("a.csv", 2, 1, 0, 0, 1), ("empty.csv", 0, 0, 0, 0, 0)])


@pytest.fixture
def delivery(tmp_path):
    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        "\n".join([HEADER, make_csv_record(), "short", ""]), encoding="utf-8"
    )
    (landing_dir / "b.csv").write_text(
        "\r\n".join(["row" + HEADER, make_csv_record(is_fraud="1"), ""]),
        encoding="utf-8-sig",
    )
    (landing_dir / "notes.txt").write_text("not part of the feed")
    return str(landing_dir)


def test_batch_ingestion_reads_csv_files_directly(spark, delivery):
    assert (
        intake.ingest_transaction_files(spark, delivery, csv_files="*.csv").count() == 2
    )
    audit = intake.feed_file_audit(spark, delivery, csv_files="*.csv").collect()
    assert_same_rows(audit, [("a.csv", 2, 1, 0, 0, 1), ("b.csv", 1, 0, 0, 0, 1)])


def test_by_header_handles_reordered_columns_and_multiline_fields(spark, tmp_path):
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8") as file:
        rows = [
            HEADER.split(","),
            (VALID_RECORD | {"street": ' 1 "A" St\nUnit 2', "amt": "3.5"}).values(),
            ["short"],
        ]
        csv.writer(file).writerows(reversed(row) for row in rows)
    (row,) = intake.ingest_transaction_files(
        spark, str(tmp_path), csv_files="*.csv", by_header=True
    ).collect()
    assert (row.src_row, row.cc_num, row.street, row.amt) == (
        1,
        "000123",
        ' 1 "A" St\nUnit 2',
        3.5,
    )
    assert intake.feed_file_audit(
        spark, str(tmp_path), "*.csv", by_header=True
    ).collect() == [("a.csv", 2, 1, 0, 0, 1)]


def test_streaming_ingestion_reads_csv_files_directly(spark, delivery):
    (daily_totals,) = stream_feed_ingest(spark, delivery, csv_files="*.csv").collect()
    assert (daily_totals.records, daily_totals.fraud_count) == (2, 1)
