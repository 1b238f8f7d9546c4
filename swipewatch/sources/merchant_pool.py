"""The pool of substitute merchant names for each category."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch import rules, schemas
from swipewatch.sources.tables import has_table, read_table, create_local_dataframe

# If no pool is provided, each known category gets one synthetic merchant per brand.
BRANDS = ("Bluegale", "Foxmoor", "Ironquay", "Larkspire", "Wintermere")


def read_merchant_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``merchant_pool`` table, falling back to a pool of synthetic names."""
    if has_table(spark, data_dir, "merchant_pool"):
        return read_table(spark, data_dir, "merchant_pool")
    rows = [
        (category, f"{brand} {category.replace('_', ' ').title()}")
        for categories in rules.CATEGORIES_BY_FRAUD_TYPE.values()
        for category in categories
        for brand in BRANDS
    ]
    return create_local_dataframe(spark, rows, schemas.MERCHANT_POOL)
