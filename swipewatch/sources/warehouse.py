"""The warehouse: five star schema tables and the predictions table, stored as Parquet under one directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.functions.dates import load_time, month_key
from swipewatch.session import run_concurrently
from swipewatch.sources import files
from swipewatch.sources.loads import LoadedTable
from swipewatch.sources.tables import MONTH_COLUMN, create_local_dataframe, table_path

DIMENSIONS = ("dim_customer", "dim_merchant", "dim_date", "dim_alert_type")
FACT = "fact_transaction"
STAR_TABLES = (*DIMENSIONS, FACT)
PREDICTIONS = "ml_predictions"

_DIMENSION_FLAGS = ("is_high_risk_category", "is_weekend", "is_holiday_ca")


class Warehouse:
    """A set of tables with declared schemas. Supports only one writer at a time.

    Each star schema table is a `LoadedTable`, and fact loads are partitioned by month. The root is a valid
    data directory, so every report and stream can read from it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def has(self, *tables: str) -> bool:
        """Return whether all the given star schema tables exist."""
        return all(self._table(table).loads() for table in tables)

    def create(self, initial_tables: Mapping[str, DataFrame]) -> None:
        """Create any of `initial_tables` that are missing, dimensions first. Existing tables are unchanged."""
        missing_tables = [table for table in initial_tables if not self.has(table)]
        run_concurrently(
            self.spark,
            *(
                partial(self.append, table, initial_tables[table])
                for table in missing_tables
                if table != FACT
            )
        )
        if FACT in missing_tables:
            self.append(FACT, initial_tables[FACT])

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of a star schema table; later loads do not change the result."""
        return self._table(table).read()

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the four dimension tables, keyed by name."""
        return {table: self.read(table) for table in DIMENSIONS}

    def next_key(self, table: str) -> int:
        """Return the table's next surrogate key, or 1 if it is empty, without scanning any rows."""
        return (self._table(table).totals()["highest_key"] or 0) + 1

    def append(self, table: str, df: DataFrame) -> int:
        """Atomically append typed rows to a star schema table and return the number appended.

        Missing columns get defaults: the current time for ``created_at``, and 0 for dimension flags.
        """
        defaults = (
            {"created_at": load_time()}
            if table == FACT
            else dict.fromkeys(_DIMENSION_FLAGS, F.lit(0))
        )
        missing_columns = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        return self._table(table).append(df.withColumns(missing_columns))

    def create_predictions(self, initial_df: DataFrame | None = None) -> None:
        """Create the predictions table if it does not exist, seeded with `initial_df` if given."""
        if not files.is_write_complete(self.spark, self._predictions_path):
            df = (
                create_local_dataframe(self.spark, [], schemas.ML_PREDICTIONS)
                if initial_df is None
                else initial_df
            )
            files.overwrite_output(
                df, self._predictions_path, partitionBy="model_version"
            )

    def predictions(self) -> DataFrame:
        """Return the published predictions. Filtering on ``model_version`` enables partition pruning."""
        df = self.spark.read.schema(schemas.ML_PREDICTIONS).parquet(
            self._predictions_path
        )
        # Spark reads an empty partition value back as null. Versions are never null, so restore the empty string.
        return df.fillna({"model_version": ""}).select(*schemas.ML_PREDICTIONS.names)

    def replace_versions(self, df: DataFrame) -> None:
        """Overwrite only the ``model_version`` partitions present in `df`."""
        df = schemas.conform_to_schema(df, schemas.ML_PREDICTIONS, PREDICTIONS)
        path = self._predictions_path
        files.overwrite_output(
            df, path, partitionBy="model_version", partitionOverwriteMode="dynamic"
        )

    def register_views(self) -> None:
        """Register a snapshot of each table as a temporary view of the same name, for use in ``spark.sql``."""
        for table in STAR_TABLES:
            self.read(table).createOrReplaceTempView(table)
        if files.exists(self.spark, self._predictions_path):
            self.predictions().createOrReplaceTempView(PREDICTIONS)

    @property
    def _predictions_path(self) -> str:
        return table_path(self.root, PREDICTIONS)

    def _table(self, table: str) -> LoadedTable:
        schema = schemas.TABLES[table]
        partition_columns = (
            {MONTH_COLUMN: month_key(F.col("date_key"))} if table == FACT else {}
        )
        return LoadedTable(
            self.spark, self.root, table, schema, schema.names[0], partition_columns
        )
