"""Helpers for output directories and small files on any Hadoop-compatible file system."""

import json
from collections.abc import Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def overwrite_output(
    df: DataFrame, path: str, file_format: str = "parquet", **options: Any
) -> None:
    """Overwrite `path` with `df` and write a ``_SUCCESS`` marker, regardless of cluster defaults."""
    require_replaceable(df.sparkSession, path)
    defaults = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.save(path, file_format, "overwrite", **defaults | options)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` unless `path` is unused or contains the output of a Spark write."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path) or is_write_complete(spark, path):
        return
    for entry in fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if not (
            name.startswith(("part-", "_temporary", ".spark-staging"))
            or (entry.isDirectory() and "=" in name)
        ):
            raise FileExistsError(
                f"{path} holds {name}, which no job wrote, so it is not replaced"
            )


def list_completed_partitions(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the sorted values of the ``name=<number>`` partitions that have a ``_SUCCESS`` marker."""
    fs, pattern = _locate(spark, f"{folder}/{name}=*/{SUCCESS_MARKER}")
    dir_names = (
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    )
    return sorted(int(dir_name.removeprefix(f"{name}=")) for dir_name in dir_names)


def list_partitions(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the sorted values of all ``name=<number>`` partitions, including incomplete ones."""
    fs, pattern = _locate(spark, f"{folder}/{name}=*")
    return sorted(
        int(entry.getPath().getName().removeprefix(f"{name}="))
        for entry in fs.globStatus(pattern) or ()
    )


def next_partition_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the next ``name=<number>`` partition in `folder`."""
    return (
        f"{folder}/{name}={max(list_partitions(spark, folder, name), default=-1) + 1}"
    )


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the completed directory `draft` to `path`, which must not exist. Atomic if the file system supports it."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(_locate(spark, draft)[1], hadoop_path):
        raise FileExistsError(f"{draft} could not be published as {path}")


def delete_temp_dir(spark: SparkSession, draft: str) -> None:
    """Recursively delete a randomly named temporary directory that the caller has just written."""
    fs, hadoop_path = _locate(spark, draft)
    fs.delete(hadoop_path, True)


def fingerprint(df: DataFrame) -> int | None:
    """Return a hash that changes when an input file of `df` is added, removed or rewritten. Reads only metadata."""
    paths = [unquote(path) for path in df.inputFiles()]
    if not paths:
        return None
    listing = df.sparkSession.read.format("binaryFile").load(paths)
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def write_json(spark: SparkSession, path: str, content: Mapping[str, Any]) -> None:
    """Write a JSON object to `path`, overwriting any existing file."""
    text = json.dumps(content, indent=2, ensure_ascii=False, default=str) + "\n"
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read an object written by `write_json`, or return None if the file is missing or truncated."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
