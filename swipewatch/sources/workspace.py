"""The shared folder for intermediate results, named by ``spark.checkpoint.dir``.

Nothing is kept only on executors, so losing one costs a retried task and never the job.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from swipewatch.sources import files
from swipewatch.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_shared_dir_lock = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (current_dir or "").startswith(
                files.qualify_path(spark, configured_dir) + "/"
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir("file://" + tempfile.mkdtemp(prefix="swipewatch-"))
        return sc.getCheckpointDir()


def output_dir(spark: SparkSession, out_dir: str | None, prefix: str) -> str:
    """Return `out_dir` if given, otherwise a unique path in the shared directory named with `prefix`."""
    return out_dir or f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to truncate its lineage, preserving partitioning and row order."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet. Use this for input-sized results that are later read selectively."""
    return write_table(df, output_dir(df.sparkSession, None, "scratch"))
