"""Helpers for reading tables as file streams and running checkpointed streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from swipewatch import schemas
from swipewatch.sources import files
from swipewatch.sources.tables import table_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Without an `interval`, the query processes the available files and stops, which suits scheduled runs.
    With one, such as ``"1 minute"``, it polls for new files at that interval until it is stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """The Parquet files of the table `name`, with its declared schema, as they arrive.

    A load that is unfinished will never be finished, so its files are left out.
    """
    # The file source requires a plain path to be a directory, but a glob can also match a single file.
    pattern = table_path(data_dir, f"[{table_name[0]}]{table_name[1:]}")
    reader = spark.readStream.schema(schemas.TABLES[table_name]).option(
        "recursiveFileLookup", True
    )
    stream_df = reader.option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    ).parquet(pattern)
    path = table_path(data_dir, table_name)
    for load_id in set(files.list_partitions(spark, path, "load")) - set(
        files.list_completed_partitions(spark, path, "load")
    ):
        stream_df = stream_df.filter(
            ~F.col("_metadata.file_path").contains(
                f"/{table_name}.parquet/load={load_id}/"
            )
        )
    return stream_df


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_config: TriggerConfig
) -> None:
    """Run a streaming query until it terminates, resuming from `checkpoint_dir`.

    On restart, Spark replays the in-flight batch with the same ID and rows, so every sink in this
    package is idempotent.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
