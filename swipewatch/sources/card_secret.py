"""The secret used to salt card hashes. It is read from a file, so only the file name appears in query plans and logs."""

from hashlib import pbkdf2_hmac

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.text import strip

_KDF_ITERATIONS = 200_000


def read_card_secret(spark: SparkSession, path: str | None) -> Column | None:
    """Return the trimmed contents of the secret file as a scalar subquery, or None if no path is given."""
    if not path:
        return None
    secret_df = _read_secret_file(spark, path)
    if secret_df.filter(F.col("secret") != "").count() != 1:
        raise ValueError(f"{path} must be one file that holds a secret")
    return secret_df.agg(F.max("secret")).scalar()


def compute_secret_fingerprint(
    spark: SparkSession, path: str | None, salt: str
) -> str | None:
    """Return a PBKDF2 hash of the secret that is safe to store and compare across runs."""
    if not path:
        return None
    secret = "".join(text for (text,) in _read_secret_file(spark, path).head(1))
    return pbkdf2_hmac("sha256", secret.encode(), salt.encode(), _KDF_ITERATIONS).hex()


def _read_secret_file(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).select(
        strip(F.col("value")).alias("secret")
    )
