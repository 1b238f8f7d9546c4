"""Build, read and write WARC 1.1 records (ISO 28500).

Each record is a row with binary ``header`` and ``payload`` columns and a ``revisit`` flag. The header holds the
exact bytes that precede the payload: the WARC fields and, for an HTTP record, the HTTP headers. A revisit record
references another record's payload instead of storing it.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.operators.lookups import lookup_join
from swipewatch.sources.workspace import materialise_to_parquet

# Smaller payloads take less space than the header fields needed to reference them.
MIN_REVISIT_BYTES = 100

_LINE_END, _RECORD_END = "\r\n", "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HOLDS_HTTP = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BATCH_RECORDS = 256


def build_page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC record per row of `pages` (``page_id``, ``url``, ``html``), dated `captured_at` or now.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes the
    response record and the others become revisit records. Null HTML and null URLs are treated as empty, and line
    breaks in URLs are percent-encoded. Pages with a null id and duplicates of a response row are always responses.
    Other columns are ignored, payloads are never truncated, and empty input produces no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    eligible = captures.filter(F.length("payload") >= min_revisit_bytes)
    id_ranges = eligible.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    duplicate_digests = materialise_to_parquet(
        id_ranges.filter(F.col("first_id") < F.col("last_id")).drop("last_id")
    )

    is_revisit = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    url = F.replace(
        F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.coalesce(
            _page_urn("page_id"), F.format_string("<urn:sha256:%s>", "digest")
        ),
        "WARC-Date": f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, _page_urn("first_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.length("payload")),
    }
    header = F.concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    joined = lookup_join(captures, duplicate_digests, "digest", "page_id")
    return joined.select(header.alias("header"), "payload", is_revisit.alias("revisit"))


def _page_urn(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id created by `build_page_records`; return null for any other id."""
    return F.regexp_extract(record_id, r"\A<urn:page:(-?\d+)>\z", 1).try_cast("long")


def _format_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Format a header as `first_line`, one line per non-null field, and a closing blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def warc_field(header: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing. HTTP headers are not searched."""
    fields = F.substring_index(header.cast("string"), _RECORD_END, 1)
    return F.get(
        F.regexp_extract_all(
            fields, F.lit(rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)"), 1
        ),
        0,
    )


def record_bytes(records: DataFrame) -> Column:
    """Serialise each record to WARC bytes, excluding the two trailing CRLFs."""
    return F.when(records["revisit"], records["header"]).otherwise(
        F.concat(records["header"], records["payload"])
    )


def write_warc(
    records: DataFrame,
    path: str,
    records_per_file: int = 10_000,
    compression: str = "gzip",
) -> None:
    """Write WARC files to a new directory. Spark's writer commits them, so task retries leave no duplicates."""
    # Casting to string preserves bytes that are not valid UTF-8.
    writer = records.select(record_bytes(records).cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression=compression, lineSep=_RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Each task holds one file's raw bytes in memory at a time.

    Revisit records have a null payload, which `ContentArchive` resolves. A corrupt file raises an error.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                records = _parse_records(
                    gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
                )
                while chunk := list(islice(records, _BATCH_RECORDS)):
                    yield pa.record_batch(list(zip(*chunk)), ["header", "payload"])

    contents = spark.read.format("binaryFile").load(path).select("content")
    parsed = contents.mapInArrow(parse_batches, "header binary, payload binary")
    is_revisit = warc_field(F.col("header"), "WARC-Type").eqNullSafe("revisit") & (
        F.length("payload") == 0
    )
    return parsed.select(
        "header",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        is_revisit.alias("revisit"),
    )


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    record_end = _RECORD_END.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {header[:40]!r}")
        while not header.endswith(record_end) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(record_end)) != record_end:
            raise ValueError(
                f"a WARC record is cut short or has a wrong length: {header[:200]!r}"
            )
        http_header, sep, payload = (
            block.partition(record_end)
            if _HOLDS_HTTP.search(header)
            else (b"", b"", block)
        )
        yield header + http_header + sep, payload
