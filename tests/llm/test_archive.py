"""Byte-exact round-trip tests for WARC files and the content archive. All pages are synthetic."""

import gzip
import hashlib
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from swipewatch.llm import archive, warc
from swipewatch.llm.archive import ContentArchive
from tests.helpers import force_large_table_code_paths
from tests.llm.samples import table, with_extra_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
EDGE_CASE_HTML = "é" * 30 + "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\0<p>"
ROWS = [
    (7, "http://a.test/", EDGE_CASE_HTML),
    (-3, None, EDGE_CASE_HTML),
    (-3, None, EDGE_CASE_HTML),
    (None, "http://b.test/", EDGE_CASE_HTML),
]
ROWS += [(1, "http://c.test/\r\nWARC-Refers-To: <urn:page:9>", None), (2, "", "")]
ROWS += [(4, "u", "x" * 99), (5, "u", "x" * 99)]
ROWS += [
    (6, "http://long.test/", "<p>long</p>" * 200_000),
    *((n, "u", "hot " * 25) for n in range(100, 160)),
]


def count_record_contents(records_df):
    return Counter(records_df.select("header", "payload", "revisit").collect())


def make_external_warc_record(record_type, content_type, block):
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nX-Note: é\r\n"
    header += f"content-type: {content_type}\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block


@pytest.fixture
def records(spark):
    return warc.build_page_records(
        with_extra_columns(
            table(spark, PAGES_SCHEMA, ROWS), "digest", "payload", "first_id"
        ),
        NOON,
    )


def test_serialised_record_conforms_to_warc_spec(spark):
    records_df = warc.build_page_records(
        table(spark, PAGES_SCHEMA, [(1, "http://a.test/", "é")]), NOON
    )
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\né"
    assert records_df.select(warc.record_bytes(records_df)).first()[0].decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n"
        f"WARC-Target-URI: http://a.test/\r\nWARC-Payload-Digest: sha256:{hashlib.sha256('é'.encode()).hexdigest()}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block.encode())}\r\n\r\n{block}"
    )


def test_only_large_duplicate_payloads_become_revisits(records):
    id_columns = (
        warc.extract_page_id(warc.warc_field(F.col("header"), name))
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    refers_to = {
        page_id: original_id
        for page_id, original_id in records.select(*id_columns).collect()
        if original_id is not None
    }
    assert len(EDGE_CASE_HTML.encode()) == 100
    assert refers_to == {7: -3} | dict.fromkeys(range(101, 160), 100)


@pytest.mark.parametrize("large", [False, True])
def test_archive_deduplicates_payloads_and_restores_all_records(
    records, out_dir, monkeypatch, large
):
    if large:
        force_large_table_code_paths(monkeypatch)
    content_archive = ContentArchive.create(
        with_extra_columns(records, "digest", "_salt"), out_dir
    )
    payloads = {(html or "").encode() for _, _, html in ROWS}
    assert sorted(content_archive.payloads().collect()) == sorted(
        (hashlib.sha256(html).digest(), html) for html in payloads
    )
    assert count_record_contents(content_archive.records()) == count_record_contents(
        records
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archive_resolves_revisit_payloads_from_warc_files(
    spark, records, tmp_path, out_dir, compression
):
    warc.write_warc(records, str(tmp_path / "files"), 20, compression)
    parsed_df = warc.read_warc(spark, str(tmp_path / "files"))
    assert parsed_df.filter("payload is null").count() == 60
    assert count_record_contents(
        ContentArchive.create(parsed_df, out_dir).records()
    ) == count_record_contents(records)


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path, out_dir):
    originals = [
        make_external_warc_record(
            "warcinfo", "application/warc-fields", b"software: test\r\n\r\nmore"
        ),
        make_external_warc_record(
            "response",
            "application/http",
            b"HTTP/1.0 200 OK\r\n\r\n" + bytes(range(256)),
        ),
        make_external_warc_record("request", "application/http", b"GET / HTTP/1.0"),
        make_external_warc_record("revisit", "application/http", b""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in originals)
    )
    restored_df = ContentArchive.create(
        warc.read_warc(spark, str(tmp_path / "crawl.warc.gz")), out_dir
    ).records()
    warc.write_warc(
        restored_df.orderBy("header").coalesce(1),
        str(tmp_path / "again"),
        compression="none",
    )
    (output_file,) = Path(tmp_path, "again").glob("part-*")
    assert output_file.read_bytes() == b"".join(
        record + b"\r\n\r\n" for record in sorted(originals)
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_warc_record("resource", "text/plain", b"some text")[:-2]
    )
    with pytest.raises(PySparkException, match="cut short"):
        warc.read_warc(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(1), lambda df: df.withColumn("payload", F.lit(b"x"))]
)
def test_missing_or_corrupt_payload_raises(spark, records, tmp_path, out_dir, damage):
    valid_archive = ContentArchive.create(records, out_dir)
    valid_archive.headers().write.parquet(str(tmp_path / "damaged" / "headers"))
    damage(valid_archive.payloads()).write.parquet(
        str(tmp_path / "damaged" / "payloads")
    )
    with pytest.raises(PySparkException, match="missing or damaged"):
        ContentArchive(spark, str(tmp_path / "damaged")).records().collect()


def test_digest_collision_raises(records, out_dir, monkeypatch):
    monkeypatch.setattr(archive, "_digest", lambda payload: F.substring(payload, 1, 0))
    with pytest.raises(ValueError, match="share a digest"):
        ContentArchive.create(records, out_dir)


def test_archive_handles_empty_input_and_null_fields(spark, tmp_path):
    assert (
        ContentArchive.create(
            warc.build_page_records(table(spark, PAGES_SCHEMA, [])), str(tmp_path / "a")
        )
        .records()
        .isEmpty()
    )
    null_record_df = table(
        spark, "header binary, payload binary, revisit boolean", [(None, None, None)]
    )
    assert count_record_contents(
        ContentArchive.create(null_record_df, str(tmp_path / "b")).records()
    ) == {(b"", b"", False): 1}
