"""Content-addressed web archive. Payloads are deduplicated, keyed by SHA-256 and stored separately from headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.warc import warc_field
from swipewatch.operators.lookups import fits_broadcast, salted_join
from swipewatch.sources.workspace import materialise_to_parquet

_TABLE_SCHEMAS = {
    "headers": "header binary, digest binary, revisit boolean",
    "payloads": "digest binary, payload binary",
}
_DECLARED_DIGEST = r"\Asha256:(\p{XDigit}{64})\z"


class ContentArchive:
    """Header and payload Parquet tables in one directory, joined to reconstruct the original records byte for byte."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def create(cls, records: DataFrame, root: str) -> "ContentArchive":
        """Create an archive in a new directory from records produced by `warc`.

        Every row's header is stored, including duplicates, and extra columns are ignored. A null header or payload is
        treated as empty, except that a revisit with a null payload references the SHA-256 hex digest in its header.
        Payloads that share a digest are compared byte by byte, and `ValueError` is raised on a hash collision.
        """
        archive = cls(records.sparkSession, root)
        is_revisit = F.col("revisit").eqNullSafe(True)
        payload = F.coalesce("payload", F.when(~is_revisit, F.lit(b"")))
        declared_digest = F.regexp_extract(
            warc_field(F.col("header"), "WARC-Payload-Digest"), _DECLARED_DIGEST, 1
        )
        hashed_df = records.select(
            F.coalesce("header", F.lit(b"")).alias("header"),
            F.coalesce(_digest(payload), F.unhex(declared_digest)).alias("digest"),
            is_revisit.alias("revisit"),
            payload.alias("payload"),
        )
        archive._write("headers", hashed_df.drop("payload"))
        archive._write(
            "payloads",
            archive._distinct(
                hashed_df.select("digest", "payload").dropna(subset="payload")
            ),
        )
        if not _find_duplicate_digests(archive.payloads()).isEmpty():
            raise ValueError(f"different payloads share a digest in {root}")
        return archive

    def headers(self) -> DataFrame:
        """Return ``header``, ``digest`` and ``revisit`` for every record, without reading payloads."""
        return self._read("headers")

    def payloads(self) -> DataFrame:
        """Return the deduplicated ``digest`` and ``payload`` pairs."""
        return self._read("payloads")

    def records(self) -> DataFrame:
        """Return all records, including revisits, with their full ``payload`` and hex ``payload_digest``.

        Each payload is verified against its digest on read, and a missing or corrupt one raises an error. The
        payload is null only for a revisit whose original was never archived.
        """
        joined = salted_join(self.headers(), self.payloads(), "digest", "header")
        hex_digest = F.lower(F.hex("digest"))
        is_valid = F.coalesce(
            _digest(F.col("payload")) == F.col("digest"), F.col("revisit")
        )
        integrity_error = F.raise_error(
            F.format_string("the payload %s is missing or damaged", hex_digest)
        )
        payload = F.when(is_valid, F.col("payload")).otherwise(integrity_error)
        return joined.select(
            "header",
            payload.alias("payload"),
            "revisit",
            hex_digest.alias("payload_digest"),
        )

    def _distinct(self, payloads: DataFrame) -> DataFrame:
        """Deduplicate payloads. Most are unique and skip the shuffle if the duplicate digests can be broadcast."""
        dup_digests = materialise_to_parquet(_find_duplicate_digests(self.headers()))
        if not fits_broadcast(dup_digests):
            return payloads.distinct()
        unique, duplicates = (
            payloads.join(F.broadcast(dup_digests), "digest", how)
            for how in ("left_anti", "left_semi")
        )
        return unique.unionAll(duplicates.distinct())

    def _write(self, table: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.root}/{table}", compression="zstd")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            f"{self.root}/{table}"
        )


def _digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _find_duplicate_digests(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
