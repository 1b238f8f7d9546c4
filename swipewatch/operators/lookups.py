"""Many-to-one lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DatetimeType, NumericType

from swipewatch.rules import SEED
from swipewatch.sources.workspace import checkpoint_dataframe

BROADCAST_BYTES = 64 * 2**20
# Upper bound on a lookup's ratio of in-memory to on-disk size, since Parquet's compression of distinct keys is limited.
MAX_COMPRESSION = 64
FIELD_BYTES = 16
FILTER_WORDS = 2**21

HOT_KEY_SAMPLE = 0.01
# Hot keys are salted until no bucket holds more than 1 / KEY_SHARES of the rows.
KEY_SHARES = 4_096
NUM_SALTS = 512


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast.

    File size alone decides for very small or very large stored tables. Otherwise, `df` is scanned to estimate its size.
    """
    stored_bytes = _stored_bytes(df)
    if stored_bytes is not None and stored_bytes * MAX_COMPRESSION <= BROADCAST_BYTES:
        return True
    if stored_bytes is not None and stored_bytes > BROADCAST_BYTES:
        return False
    (estimated_bytes,) = df.agg(
        F.sum(sum(_field_bytes(df[field.name], field.dataType) for field in df.schema))
    ).first()
    return (estimated_bytes or 0) <= BROADCAST_BYTES


def _stored_bytes(df: DataFrame) -> int | None:
    """Return the source table's size in bytes, or None if `df` does more than project, filter or repartition it."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Repartition"):
        plan = plan.child()
    return (
        int(plan.stats().sizeInBytes())
        if plan.nodeName() in ("LogicalRelation", "LocalRelation")
        else None
    )


def _field_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, NumericType | BooleanType | DatetimeType):
        return F.lit(FIELD_BYTES)
    return F.zeroifnull(F.octet_length(value.cast("string"))).cast("long") + FIELD_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it is within the broadcast threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `rows` to the keys in `keys_df` without shuffling them. Follow with an exact join to drop false positives.

    The Bloom filter has at most `FILTER_WORDS` words, so it can be broadcast regardless of the number of keys.
    Ten million keys give a false positive rate of about 1 in 14. `key` must have the same type on both sides.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(FILTER_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom),
        (word_index == bloom["_word"]) & (bit_mask.bitwiseAND(bloom["_bits"]) != 0),
        "left_semi",
    )


def select_matching_keys(
    large_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join the `key` column of `large_df` to `keys_df`, prefiltering so that few unmatched rows are shuffled."""
    return bloom_prefilter(large_df.select(key), keys_df, key).join(
        keys_df, key, "left_semi"
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Join `rows` to a materialised `lookup` that has one row, or at most a few, per `key`.

    A small lookup is broadcast to avoid shuffling `rows`. A larger one falls back to `salted_join`.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, row_id, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Join `rows` to a large `lookup`, salting hot keys to avoid a skewed shuffle.

    Rows with hot keys are salted by a hash of `row_id`, and only the lookup rows for those keys
    are replicated for every salt. Each key's salt count is proportional to its frequency.
    """
    sample_counts = rows.select(key).sample(HOT_KEY_SAMPLE, SEED).groupBy(key).count()
    fraction = F.col("count") / sample_counts.agg(F.sum("count")).scalar()
    salts_per_key = sample_counts.select(
        key, F.least(F.ceil(fraction * KEY_SHARES), "count").cast("int").alias("_salts")
    )
    # Checkpoint so that both sides salt exactly the same keys. There are fewer than `KEY_SHARES` hot keys.
    hot_keys = F.broadcast(
        checkpoint_dataframe(salts_per_key.filter(F.col("_salts") > 1).repartition(1))
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so they can be salted without replicating any lookup rows.
    row_salt_count = F.when(F.col(key).isNull(), NUM_SALTS).otherwise(salt_count)
    salted_df = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.hash(row_id), row_salt_count)
    )
    replicated_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
