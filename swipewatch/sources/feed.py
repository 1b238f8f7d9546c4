"""Transaction feed ingestion: parse one CSV record per line, then accept or quarantine each record."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.functions.literals import first_match
from swipewatch.functions.text import parse_strictly
from swipewatch.sources import files
from swipewatch.sources.csv_files import CSV_OPTIONS
from swipewatch.sources.tables import has_table, read_table

RECORD_SCHEMA = schemas.RAW_TRANSACTIONS
REQUIRED_COLUMNS = (
    "src_row",
    "trans_date_trans_time",
    "cc_num",
    "trans_num",
    "is_fraud",
)

# Values treated as null, in addition to empty fields.
NULL_MARKERS = ("NA", "N/A", "NULL", "NaN")

# Rejection reasons in priority order. Only the first match is recorded.
REJECTION_REASONS = ("wrong_width", "missing_required", "bad_value")

_INTAKE_SCHEMA = schemas.schema_of(
    **{field.name: field.dataType for field in (*schemas.FEED_LINES, *RECORD_SCHEMA)},
    reason=schemas.TEXT,
    outcome=schemas.TEXT,
)

# Spark's CSV reader fails the whole task on a line with more than 20,480 fields.
_LONG_LINE_THRESHOLD = 20_000
_TOO_MANY_FIELDS_PATTERN = (
    rf'\A(?:(?:"(?:[^"]++|"")*+")?+[^,]*+,){{{len(RECORD_SCHEMA)}}}'
)


def to_feed_lines(text_df: DataFrame) -> DataFrame:
    """Convert the output of ``spark.read.text`` or ``spark.readStream.text`` to feed lines.

    Large files are split across tasks, so records have no line number. A header is detected by
    its column names, ignoring the first, and is assigned line number 1.
    """
    header_pattern = r'\A[^,]*,"?' + '"?,"?'.join(RECORD_SCHEMA.names[1:]) + r'"?\z'
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.when(F.col("value").rlike(header_pattern), 1).cast("long").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def read_lines_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read feed lines from files that share a header, with columns in any order. Values may contain line breaks.

    Multiline CSV files are not splittable, so prefer `to_feed_lines` for the standard layout.
    """
    reader = spark.read.options(
        multiLine=True, escape='"', columnNameOfCorruptRecord="_misshapen"
    )
    header = [name or "src_row" for name in reader.csv(path).first()]
    records = reader.schema(_build_string_schema(header)).csv(path)
    schemas.require_columns(records, RECORD_SCHEMA.names, path)
    normalised_line = F.to_csv(
        F.struct(*RECORD_SCHEMA.names),
        {name: str(value) for name, value in CSV_OPTIONS.items()},
    )
    return records.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.when(F.col("is_fraud") == "is_fraud", 1).cast("long").alias("line_no"),
        F.coalesce("_misshapen", normalised_line).alias("line_text"),
    )


def read_lines(
    spark: SparkSession,
    data_dir: str,
    csv_files: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Read lines from the files in `data_dir` matching the glob `csv_files`, or from ``feed_lines`` by default."""
    if not csv_files:
        return read_table(spark, data_dir, "feed_lines")
    path = f"{data_dir}/{csv_files}"
    return (
        read_lines_by_header(spark, path)
        if by_header
        else to_feed_lines(spark.read.text(path))
    )


def _build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in (*columns, "_misshapen"))


def _is_record() -> Column:
    return ~F.col("line_no").eqNullSafe(1) & (F.col("line_text") != "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into 23 typed fields and add a rejection ``reason``, which is null for valid records."""
    non_string_fields = [
        field for field in RECORD_SCHEMA if field.dataType != schemas.TEXT
    ]
    typed = _with_string_fields(lines).withColumns(
        {
            "_required": _non_null_count(REQUIRED_COLUMNS),
            "_given": _non_null_count(field.name for field in non_string_fields),
            **{
                field.name: parse_strictly(F.col(field.name), field.dataType)
                for field in non_string_fields
            },
        }
    )
    rejection_conditions = (
        F.col("_misshapen").isNotNull(),
        F.col("_required") < len(REQUIRED_COLUMNS),
        (_non_null_count(field.name for field in non_string_fields) < F.col("_given"))
        | ~F.col("is_fraud").isin(0, 1),
    )
    reason = first_match(
        list(zip(rejection_conditions, REJECTION_REASONS, strict=True))
    )
    return typed.select(
        *schemas.FEED_LINES.names, *RECORD_SCHEMA.names, reason.alias("reason")
    )


def _with_string_fields(lines: DataFrame) -> DataFrame:
    """Add the 23 fields as nullable strings, and ``_misshapen``, which is null unless the field count is wrong."""
    line = F.col("line_text")
    safe_line = F.when(
        (F.octet_length(line) > _LONG_LINE_THRESHOLD)
        & line.rlike(_TOO_MANY_FIELDS_PATTERN),
        ",",
    ).otherwise(line)
    fields = F.from_csv(
        safe_line,
        _build_string_schema(RECORD_SCHEMA.names),
        {"escape": '"', "columnNameOfCorruptRecord": "_misshapen"},
    )
    # Wrap from_csv in a generator so each line is parsed once, rather than once per filter on its fields.
    parsed = lines.select(*schemas.FEED_LINES.names, F.inline_outer(F.array(fields)))
    null_markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return parsed.withColumns(
        {
            name: F.expr(f"if(`{name}` in ({null_markers_sql}), null, `{name}`)")
            for name in RECORD_SCHEMA.names
        }
    )


def _non_null_count(columns: Iterable[str]) -> Column:
    return F.expr(" + ".join(f"int(`{name}` is not null)" for name in columns))


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's total records, accepted records and rejections by reason."""
    reason = F.col("reason")
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count_if(_is_record()).alias("records"),
            *(
                F.count_if(_is_record() & (reason == name)).alias(name)
                for name in REJECTION_REASONS
            ),
            F.count_if(_is_record() & reason.isNull()).alias("accepted"),
        )
    )


def write_intake(lines: DataFrame, path: str) -> None:
    """Write valid records to the ``outcome=accepted`` partition and the rest to ``outcome=quarantined``.

    A single write covers both, so the feed is parsed once and the partitions are committed together.
    """
    is_rejected = F.col("reason").isNotNull()
    records = parse_lines(lines.filter(_is_record())).withColumns(
        {
            "line_text": F.when(is_rejected, F.col("line_text")),
            "outcome": F.when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    files.overwrite_output(records, path, partitionBy="outcome")


def write_delivery(lines: DataFrame, base_dir: str) -> str:
    """Write `lines` to the next ``delivery`` partition of `base_dir` with `write_intake`, and return its path."""
    path = files.next_partition_path(lines.sparkSession, base_dir, "delivery")
    write_intake(lines, path)
    return path


def read_accepted(spark: SparkSession, path: str, *lineage_columns: str) -> DataFrame:
    """Read the raw transactions that `write_intake` accepted under `path`, plus any `lineage_columns`."""
    return _read_outcome(spark, path, "accepted").select(
        *RECORD_SCHEMA.names, *lineage_columns
    )


def intake_path(base_dir: str) -> str:
    """Return the path of the ingested records within an output directory."""
    return f"{base_dir}/intake"


def read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``raw_transactions`` table, falling back to the records ingested into `data_dir`."""
    if not has_table(spark, data_dir, "raw_transactions") and files.is_write_complete(
        spark, intake_path(data_dir)
    ):
        return read_accepted(spark, intake_path(data_dir))
    return read_table(spark, data_dir, "raw_transactions")


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines that `write_intake` quarantined, with their source, raw text and rejection reason."""
    return _read_outcome(spark, path, "quarantined").select(
        *schemas.FEED_LINES.names, "reason"
    )


def _read_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    return (
        spark.read.schema(_INTAKE_SCHEMA)
        .parquet(path)
        .filter(F.col("outcome") == outcome)
    )
