"""Table I/O. Each table is a file or directory named ``<name>.parquet``, with ``<name>.csv`` as a fallback."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from swipewatch import schemas
from swipewatch.session import run_concurrently
from swipewatch.sources import csv_files, files

MONTH_COLUMN = "month"


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{data_dir}/{name}.{file_format}"


def read_table(
    spark: SparkSession, data_dir: str, name: str, with_month: bool = False
) -> DataFrame:
    """Read the table `name`, enforcing its declared schema. Incomplete warehouse loads are skipped.

    `with_month` keeps `MONTH_COLUMN` if the table is partitioned by it. Filtering on it enables partition pruning.
    """
    path = table_path(data_dir, name)
    csv_path = table_path(data_dir, name, "csv")
    schema = schemas.TABLES[name]
    if not files.exists(spark, path) and files.exists(spark, csv_path):
        return csv_files.read_csv(spark, csv_path, schema)
    if not files.list_partitions(spark, path, "load"):
        return schemas.conform_to_schema(spark.read.parquet(path), schema, name)
    df = read_loads(
        spark, path, schema, files.list_completed_partitions(spark, path, "load")
    )
    return df if with_month else df.drop(MONTH_COLUMN)


def read_loads(
    spark: SparkSession, path: str, schema: StructType, load_ids: Sequence[int]
) -> DataFrame:
    """Read the given ``load`` partitions under `path`. Other partition columns follow the declared columns."""
    if not load_ids:
        return create_local_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/load={load_id}" for load_id in load_ids)).drop(
        "load"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables concurrently with `read_table`."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table `name` exists in `data_dir`."""
    return any(
        files.exists(spark, table_path(data_dir, name, file_format))
        for file_format in ("parquet", "csv")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting any existing table, and read it back."""
    files.overwrite_output(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from in-memory rows. Data is transferred via Arrow, so no Python worker is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
