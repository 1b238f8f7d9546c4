"""A merge-on-read Parquet table that supports streaming upserts without a full rewrite per batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipewatch.sources import files
from swipewatch.sources.tables import create_local_dataframe

COMPACTION_INTERVAL = 8


@dataclass(frozen=True)
class MergedTable:
    """A keyed table. `combine` reduces rows to one per key and must be associative and commutative.

    Each batch overwrites a partition named after its batch ID, so replaying a batch is idempotent.
    Every 8th batch compacts the previous 7 into its partition, every 64th the previous 63, and so on.
    This keeps both write and read amplification logarithmic in the number of batches.
    """

    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one batch. Pass this to ``foreachBatch``."""
        batches_to_compact = _find_covering_batches(
            batch_id - _count_covered_batches(batch_id) + 1, batch_id - 1
        )
        df = df.select(*self.schema.names)
        if batches_to_compact:
            df = df.union(self._read_batches(df.sparkSession, batches_to_compact))
        files.overwrite_output(self.combine(df), f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the latest completed batch."""
        latest_batch_id = max(
            files.list_completed_partitions(spark, self.path, "batch"), default=-1
        )
        batch_ids = _find_covering_batches(0, latest_batch_id)
        df = (
            self._read_batches(spark, batch_ids)
            if batch_ids
            else create_local_dataframe(spark, [], self.schema)
        )
        return self.combine(df).select(*self.schema.names) if len(batch_ids) > 1 else df

    def _read_batches(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        )


def _count_covered_batches(batch_id: int) -> int:
    batch_count = 1
    while (batch_id + 1) % (batch_count * COMPACTION_INTERVAL) == 0:
        batch_count *= COMPACTION_INTERVAL
    return batch_count


def _find_covering_batches(first_batch_id: int, last_batch_id: int) -> list[int]:
    """Return the IDs of the batches whose partitions cover the inclusive range without overlap."""
    batch_ids = []
    while last_batch_id >= first_batch_id:
        batch_ids.append(last_batch_id)
        last_batch_id -= _count_covered_batches(last_batch_id)
    return batch_ids
