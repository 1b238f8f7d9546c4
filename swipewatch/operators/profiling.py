"""Column profiling. Each profile returns a few rows regardless of the input size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.literals import explode_labelled_rows, index_of
from swipewatch.functions.measures import is_fraud, sum_or_zero
from swipewatch.functions.numeric import percent, integer_divide
from swipewatch.operators.lookups import NUM_SALTS
from swipewatch.sources.workspace import checkpoint_dataframe

# A sketch retains 2**14 hashes: it is exact up to that many distinct values, with about 0.8% error beyond that.
SKETCH_SIZE_LOG2 = 14


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's name, data type and null count."""
    struct_exprs = (
        f"struct('{name}' as column_name, '{dtype}' as data_type, count(*) - count(`{name}`) as null_count)"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def total_null_count(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that counts nulls across all `columns`."""
    return F.expr(" + ".join(f"count_if(`{name}` is null)" for name in columns))


def first_rows(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return the first `limit` rows, sorted by `order_by` ascending.

    The cutoff is computed from the sort column alone, so the scan can skip the other columns in most files.
    """
    cutoff = (
        df.select(order_by).orderBy(order_by).limit(limit).agg(F.max(order_by)).scalar()
    )
    return df.filter(F.col(order_by) <= cutoff).orderBy(order_by).limit(limit)


def overview(raw_df: DataFrame, null_counts_df: DataFrame) -> DataFrame:
    """Summarise raw records in one row: size, nulls, class balance, time range and distinct cards and merchants.

    `null_counts_df` is the result of `null_counts(raw_df)`, passed in because it requires scanning every column.
    """
    # Use subqueries so that each distinct count shuffles only its own column.
    distinct_transactions = raw_df.agg(F.count_distinct("trans_num")).scalar()
    distinct_merchants = raw_df.agg(F.count_distinct("merchant")).scalar()
    card_stats = raw_df.groupBy("cc_num").agg(
        F.count("*").alias("rows"),
        F.count_if(is_fraud()).alias("fraud"),
        F.count_if(F.col("is_fraud") == 0).alias("legit"),
        F.min("trans_date_trans_time").alias("first_time"),
        F.max("trans_date_trans_time").alias("last_time"),
    )
    row_count, fraud_count, legit_count = (
        sum_or_zero(name, "bigint") for name in ("rows", "fraud", "legit")
    )
    return card_stats.agg(
        row_count.alias("row_count"),
        F.lit(len(raw_df.columns)).alias("column_count"),
        (row_count - distinct_transactions).alias("duplicate_rows"),
        null_counts_df.agg(F.sum("null_count")).scalar().alias("null_cells"),
        fraud_count.alias("fraud_count"),
        legit_count.alias("legit_count"),
        percent(fraud_count, row_count).alias("fraud_rate_pct"),
        integer_divide(legit_count, fraud_count).alias("imbalance_ratio"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count("cc_num").alias("distinct_cards"),
        distinct_merchants.alias("distinct_merchants"),
    )


def monthly_distinct_estimates(
    transactions: DataFrame, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return row counts and approximate distinct counts of the given columns, per month and overall (period ``all``).

    The monthly sketches are merged for ``all``, so rows are read once and never shuffled. A theta
    sketch depends only on the set of values, not on their order or repetition.
    """

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would ignore empty strings.
        return F.theta_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_SIZE_LOG2
        )

    month = F.trunc(F.to_date("trans_date_trans_time"), "month").alias("month")
    # Every input partition yields a sketch. Salting avoids merging all of a month's sketches in one task.
    salted_groups = transactions.withColumn(
        "salt", F.spark_partition_id() % NUM_SALTS
    ).groupBy(month, "salt")
    sketches = salted_groups.agg(
        F.count("*").alias("row_count"),
        *(
            build_sketch(columns_by_alias[name]).alias(name)
            for name in columns_by_alias
        ),
    )
    merge_exprs = (
        sum_or_zero("row_count", "bigint").alias("row_count"),
        *(
            F.theta_union_agg(name, SKETCH_SIZE_LOG2).alias(name)
            for name in columns_by_alias
        ),
    )
    monthly_df = checkpoint_dataframe(sketches.groupBy("month").agg(*merge_exprs))
    overall_df = monthly_df.agg(*merge_exprs)
    return monthly_df.unionByName(overall_df, allowMissingColumns=True).select(
        F.coalesce(
            F.substring(F.col("month").cast("string"), 1, 7), F.lit("all")
        ).alias("period"),
        "row_count",
        *(F.theta_sketch_estimate(name).alias(name) for name in columns_by_alias),
    )


def column_audit(df: DataFrame, order_by: str) -> DataFrame:
    """Return each column's data type, null count and value, as a string, in the first row by `order_by`."""
    string_values = F.expr(
        f"array({', '.join(f'string(`{name}`)' for name in df.columns)})"
    )
    first_row = first_rows(df, order_by, 1).select(string_values).scalar()
    value = F.get(first_row, index_of("column_name", df.columns))
    return null_counts(df).withColumn("first_value", value)


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot `columns` into ``column_name`` and a string ``value``, keeping `id_columns`."""
    values = {name: {"value": F.col(name).cast("string")} for name in columns}
    return df.select(*id_columns, explode_labelled_rows("column_name", values))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, percentage of all rows and frequency rank of each non-null value in categorical `columns`."""
    counts = (
        unpivot_as_text(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    column_window = Window.partitionBy("column_name")
    return (
        counts.withColumn(
            "pct_of_rows",
            percent(F.col("row_count"), F.sum("row_count").over(column_window)),
        )
        .filter(F.col("value").isNotNull())
        .withColumn(
            "value_rank",
            F.row_number().over(column_window.orderBy(F.desc("row_count"), "value")),
        )
    )
