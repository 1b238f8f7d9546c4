"""Helpers for building test inputs and comparing results."""

import io
import json
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from importlib import resources
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from swipewatch import schemas
from swipewatch.operators import lookups, ordering


def read_rows(data_dir, table):
    """Read a table from `data_dir` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_rows(data_dir, table, rows, part=None):
    """Write dictionaries as a Parquet table, or as one part file if `part` is set. Missing keys become null."""
    path = Path(data_dir) / f"{table}.parquet"
    if part is not None:
        path = path / f"part-{part:04}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table])), path
    )
    return str(data_dir)


def make_df(spark, table, rows):
    """Create a DataFrame from dictionaries using the schema of `table`. Missing keys become null."""
    schema = schemas.TABLES[table]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def read_job_metrics(out_dir, job_name):
    """Read the run metrics from a job's JSON report."""
    return json.loads(Path(out_dir, "reports", f"{job_name}.json").read_text())


def get_physical_plan(df):
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def jobs_started(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def force_large_table_code_paths(monkeypatch):
    """Force large-table code paths on small inputs: many slices, and salted joins instead of broadcast joins."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 5)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr(lookups, "KEY_SHARES", 256)


def load_sql_statements():
    """Load the library's SQL statements, keyed by name."""
    sql_dirs = (
        resources.files(f"swipewatch.{package}") / "sql"
        for package in ("plans", "streaming")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text()
        for sql_dir in sql_dirs
        for path in sql_dir.iterdir()
    }


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected, in_order=False):
    """Assert that both inputs contain the same rows, comparing floats with a tolerance of 1e-9."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    assert len(actual) == len(expected)
    if not in_order:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatches = [
        (got, want)
        for got, want in zip(actual, expected)
        if not all(map(_values_equal, got, want))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first as {mismatches[0]}"


def assert_matches_sql(result_df, statement_name, data_dir):
    """Assert that a job's result matches its reference SQL, including row order if the SQL has an ORDER BY."""
    statement = load_sql_statements()[statement_name]
    columns, expected = run_sql(statement, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected, in_order="\nORDER BY" in statement)


def average_precision(labels, scores):
    """Compute average precision, using each fraud row's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
