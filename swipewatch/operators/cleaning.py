"""Deduplication and normalisation of raw transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.geography import city_tier, state_to_province
from swipewatch.functions.text import strip


def first_per_key(
    df: DataFrame, key: str, order_by: Column | str, copies: str | None = None
) -> DataFrame:
    """Keep the row with the lowest `order_by` per `key`. `copies` optionally names a per-key row count column.

    Uses an aggregate instead of a window, so skewed keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name != key]
    count_exprs = [F.count("*").alias(copies)] if copies else []
    deduplicated = df.groupBy(key).agg(
        F.min_by(F.struct(*value_columns), order_by).alias("_first"), *count_exprs
    )
    return deduplicated.select(key, "_first.*", *([copies] if copies else []))


def normalise(raw: DataFrame) -> DataFrame:
    """Normalise merchant, category and gender, and add the cardholder's province code and city tier."""
    return raw.withColumns(
        {
            "merchant": strip(F.col("merchant")),
            "category": F.lower(strip(F.col("category"))),
            "gender": F.upper(strip(F.col("gender"))),
            "province_code": state_to_province(F.col("state")),
            "city_tier": city_tier(F.col("city_pop")),
        }
    )


def clean(raw: DataFrame) -> DataFrame:
    """Normalise and deduplicate transactions, keeping the first occurrence. Drop names, jobs and source locations."""
    normalised = normalise(raw).select(
        *(
            "trans_num",
            "src_row",
            "trans_date_trans_time",
            "cc_num",
            "merchant",
            "category",
            "gender",
        ),
        *("amt", "dob", "is_fraud", "province_code", "city_tier"),
    )
    deduplicated = first_per_key(
        normalised, "trans_num", "src_row", copies="duplicates_removed"
    )
    return deduplicated.withColumn(
        "duplicates_removed", F.col("duplicates_removed") - 1
    )
