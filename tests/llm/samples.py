"""Sample data builders for the corpus tests. All text is synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipewatch.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"


def table(spark, schema, rows):
    """Create a three-partition DataFrame from rows and a DDL schema."""
    return create_local_dataframe(
        spark, list(rows), StructType.fromDDL(schema)
    ).repartition(3)


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_extra_columns(df, *column_names):
    """Add dummy columns to test for name collisions with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("extra")))


def generate_text(seed, num_words, alphabet=ascii_lowercase):
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
