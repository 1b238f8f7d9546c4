"""Jobs that ingest, clean and mask raw transaction data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions.substitutes import card_hash
from swipewatch.operators import cleaning, masking
from swipewatch.sources import feed
from swipewatch.sources.card_secret import read_card_secret
from swipewatch.sources.merchant_pool import read_merchant_pool
from swipewatch.sources.workspace import output_dir


def ingest_transaction_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_files: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Parse incoming CSV records into typed raw transactions and quarantine invalid records.

    Reads from the ``feed_lines`` table, or from the files in `data_dir` that match the `csv_files`
    pattern. Set `by_header` for files with a different column order. Reruns overwrite the stored
    records, so the job is idempotent.
    """
    path = feed.intake_path(output_dir(spark, out_dir, "ingest"))
    feed.write_intake(feed.read_lines(spark, data_dir, csv_files, by_header), path)
    return feed.read_accepted(spark, path)


def feed_file_audit(
    spark: SparkSession,
    data_dir: str,
    csv_files: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Count each input file's valid records, and its rejected records by reason."""
    return feed.audit_files(feed.read_lines(spark, data_dir, csv_files, by_header))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions (keeping the first), normalise text and replace each address with a province."""
    return cleaning.clean(feed.read_raw_transactions(spark, data_dir))


def mask_names_and_addresses(
    spark: SparkSession,
    data_dir: str,
    seed: int = rules.SEED,
    card_secret_file: str | None = None,
) -> DataFrame:
    """Mask records for sharing by hashing the card number and substituting the merchant, city and postal code."""
    raw = feed.read_raw_transactions(spark, data_dir)
    merchant_pool = read_merchant_pool(spark, data_dir)
    return (
        cleaning.normalise(raw)
        .transform(masking.with_substitute_merchant, merchant_pool, seed=seed)
        .transform(masking.with_substitute_address, seed=seed)
        .withColumn(
            "cc_num_masked",
            card_hash(F.col("cc_num"), read_card_secret(spark, card_secret_file)),
        )
        .select(
            "src_row",
            "trans_num",
            "cc_num_masked",
            "category",
            "merchant_ca",
            "city_ca",
            "postal_code",
        )
    )


def mask_coordinates(
    spark: SparkSession, data_dir: str, seed: int = rules.SEED
) -> DataFrame:
    """Replace customer and merchant coordinates with random points in the cardholder's substitute province."""
    return (
        cleaning.normalise(feed.read_raw_transactions(spark, data_dir))
        .transform(masking.with_substitute_coordinates, seed=seed)
        .transform(masking.with_distance)
        .select(
            "src_row",
            "province_code",
            "lat",
            "long",
            "merch_lat",
            "merch_long",
            "dist_km",
        )
    )


def customer_merchant_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the cardholder's home and the merchant, using unmasked coordinates."""
    raw = feed.read_raw_transactions(spark, data_dir)
    return masking.with_distance(raw).select(
        "src_row", "trans_num", "is_fraud", "dist_km"
    )
