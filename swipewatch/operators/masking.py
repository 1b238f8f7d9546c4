"""Mask names, addresses and coordinates with deterministic synthetic values.

Each operator generates one value per distinct `key`. By default, every record gets its own values; pass
the card column instead to give each customer a consistent address.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions import draws, substitutes
from swipewatch.functions.geography import distance_km, province_centre
from swipewatch.operators.lookups import lookup_join


def with_substitute_address(
    df: DataFrame, key: str = "src_row", seed: int = rules.SEED
) -> DataFrame:
    """Add a synthetic ``city_ca`` and ``postal_code``."""
    return df.withColumns(
        {
            "city_ca": substitutes.synthetic_city(F.col(key), seed),
            "postal_code": substitutes.postal_code(F.col(key), seed),
        }
    )


def with_substitute_merchant(
    df: DataFrame, pool: DataFrame, key: str = "src_row", seed: int = rules.SEED
) -> DataFrame:
    """Add ``merchant_ca``, sampled from the names in the fixed `pool` for the row's category."""
    names_by_category = pool.groupBy("category").agg(
        F.sort_array(F.collect_set("merchant_ca")).alias("_names")
    )
    sampled_name = draws.choice(F.col("_names"), "merchant_ca", F.col(key), seed)
    return (
        lookup_join(df, names_by_category, "category", row_id=key)
        .withColumn(
            "merchant_ca", F.coalesce(sampled_name, F.lit(rules.GENERIC_MERCHANT))
        )
        .drop("_names")
    )


def with_substitute_coordinates(
    df: DataFrame, key: str = "src_row", seed: int = rules.SEED
) -> DataFrame:
    """Add customer and merchant coordinates jittered around the centre of ``province_code``."""
    lat, long = province_centre(F.col("province_code"))
    jitter_specs = {
        "lat": (lat, rules.CUSTOMER_SPREAD_DEGREES),
        "long": (long, rules.CUSTOMER_SPREAD_DEGREES),
        "merch_lat": (lat, rules.MERCHANT_SPREAD_DEGREES),
        "merch_long": (long, rules.MERCHANT_SPREAD_DEGREES),
    }
    return df.withColumns(
        {
            name: substitutes.jitter_coordinate(centre, spread, name, F.col(key), seed)
            for name, (centre, spread) in jitter_specs.items()
        }
    )


def with_distance(df: DataFrame) -> DataFrame:
    """Add ``dist_km``, the distance between the customer and merchant coordinates."""
    return df.withColumn(
        "dist_km", distance_km(*map(F.col, ("lat", "long", "merch_lat", "merch_long")))
    )
