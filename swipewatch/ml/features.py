"""Model feature definitions, categorical encoding and scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipewatch import rules, schemas
from swipewatch.functions.literals import index_of
from swipewatch.operators.lookups import lookup_join
from swipewatch.operators.ordering import number_rows
from swipewatch.sources.tables import create_local_dataframe, write_table
from swipewatch.sources.workspace import checkpoint_dataframe

# Excludes identifiers, exact locations and anything derived from the label or the rule score.
FEATURES = (
    "category",
    "gender",
    "province_code",
    "city_tier",
    "dist_km",
    "amount_cad",
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "is_weekend",
    "time_of_day",
    "is_amount_outlier",
    "amount_bin",
    "age_group",
    "amount_zscore",
)
_TYPES = {name: schemas.FEATURE_TRANSACTIONS[name].dataType for name in FEATURES}
TEXT_FEATURES = tuple(name for name in FEATURES if _TYPES[name] == schemas.TEXT)
CONTINUOUS_FEATURES = tuple(name for name in FEATURES if _TYPES[name] == schemas.DOUBLE)

CODES_SCHEMA = schemas.schema_of(
    feature=schemas.TEXT, value=schemas.TEXT, code=schemas.INT
)

# Features above this cardinality are encoded with a join instead of a literal in the query plan.
MAX_INLINE_VALUES = 64

# Upper bound, relative to the mean, on the standard deviation that rounding error gives a constant feature.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Encoders:
    """Ordinal encoders for the text features. Each value maps to its 0-based rank in code-point order."""

    codes: DataFrame
    inline: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, transactions: DataFrame) -> "Encoders":
        """Fit the encoders on all `transactions`. Nulls get the same code as the string ``nan``."""
        schemas.require_columns(transactions, FEATURES, "the model input")
        text_df = transactions.select(*TEXT_FEATURES).fillna(rules.MISSING_TEXT)
        inline = _collect_small_vocabularies(
            text_df.unpivot([], None, "feature", "value").distinct()
        )
        inline_rows = [
            (name, value, code)
            for name, values in inline.items()
            for code, value in enumerate(values)
        ]
        codes = create_local_dataframe(
            transactions.sparkSession, inline_rows, CODES_SCHEMA
        )
        for name in TEXT_FEATURES:
            if name not in inline:
                values = checkpoint_dataframe(
                    text_df.select(F.col(name).alias("value")).distinct()
                )
                ranked = number_rows(values, ["value"], "code").withColumn(
                    "feature", F.lit(name)
                )
                codes = codes.union(checkpoint_dataframe(ranked.to(CODES_SCHEMA)))
        return cls(codes, inline)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoders":
        """Load encoders written by `save`."""
        codes = spark.read.schema(CODES_SCHEMA).parquet(path)
        return cls(codes, _collect_small_vocabularies(codes))

    def save(self, path: str) -> None:
        """Save the codes so that scoring uses the same encoding as training."""
        write_table(self.codes, path)

    def encode(self, transactions: DataFrame) -> DataFrame:
        """Replace each text feature with its code. Unseen values are encoded as -1."""
        schemas.require_columns(transactions, FEATURES, "the model input")
        inline_codes = {
            name: index_of(name, values) for name, values in self.inline.items()
        }
        encoded = transactions.fillna(rules.MISSING_TEXT, TEXT_FEATURES).withColumns(
            inline_codes
        )
        for name in TEXT_FEATURES:
            if name not in self.inline:
                codes = self.codes.filter(F.col("feature") == name).select(
                    F.col("value").alias(name), "code"
                )
                joined = lookup_join(encoded, codes, name, "trans_num")
                encoded = joined.withColumn(name, F.coalesce("code", F.lit(-1))).select(
                    *transactions.columns
                )
        return encoded

    def to_matrix(self, transactions: DataFrame) -> DataFrame:
        """Apply `encode`, then fill nulls with 0 and cast every feature to double, as the estimators require."""
        numeric_cols = {
            name: F.expr(f"double(coalesce({name}, 0))") for name in FEATURES
        }
        return self.encode(transactions).withColumns(numeric_cols)


def _collect_small_vocabularies(feature_values: DataFrame) -> dict[str, list[str]]:
    """Collect the sorted vocabulary of each feature with at most `MAX_INLINE_VALUES` values."""
    rank = F.row_number().over(Window.partitionBy("feature").orderBy("value"))
    truncated = feature_values.withColumn("rank", rank).filter(
        F.col("rank") <= MAX_INLINE_VALUES + 1
    )
    values_by_feature = dict(
        truncated.groupBy("feature")
        .agg(F.sort_array(F.collect_list("value")))
        .collect()
    )
    vocabularies = {name: values_by_feature.get(name, []) for name in TEXT_FEATURES}
    return {
        name: values
        for name, values in vocabularies.items()
        if len(values) <= MAX_INLINE_VALUES
    }


def fit_scaling(training_matrix: DataFrame) -> dict[str, list[float]]:
    """Compute each feature's mean and population stddev. Constant features get stddev 1, so they are only centred."""
    statistics = training_matrix.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    scaling = {}
    for name, (mean, stddev) in zip(FEATURES, statistics, strict=True):
        has_variance = mean is not None and stddev > _ROUNDING_TOLERANCE * abs(mean)
        scaling[name] = [mean or 0.0, stddev if has_variance else 1.0]
    return scaling


def standardised(
    matrix: DataFrame, scaling: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Centre and scale every feature using the statistics from `fit_scaling`."""
    return matrix.withColumns(
        {
            name: (F.col(name) - mean) / stddev
            for name, (mean, stddev) in scaling.items()
        }
    )


def assemble_features(matrix: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that Spark ML expects."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        matrix
    )
