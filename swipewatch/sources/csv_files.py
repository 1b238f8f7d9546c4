"""CSV reader and writer. Round trips are lossless, except that empty strings are read back as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipewatch.sources.files import overwrite_output

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Values may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to the directory `path`, overwriting any existing output."""
    overwrite_output(
        df, path, "csv", **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or a malformed record."""
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
