"""Shared streaming pattern: append incoming rows to a journal, then apply them to stored tables.

An order can be corrected, and a serial number can be returned again, years later. No watermark covers that, and a
state store would have to hold the full history. Instead, Structured Streaming appends incoming rows to a Parquet
journal exactly once, and a batch step applies each new micro-batch. Earlier micro-batches are never reread: per-key
state lives in a `KeyedTable`, and each micro-batch reads only the buckets that it affects.

The journal is partitioned by micro-batch ID (the `delivery` column), and that ID is committed with the micro-batch's
final write. After a failure, the next run appends to the same micro-batch and reapplies it in full, so no rows are
lost or duplicated.
"""

import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.sources.filesystem import HadoopPath
from ordermill.sources.folders import InputFolder
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.versions import VersionedFolder

# A streaming DataFrame, or a directory that is polled for each micro-batch.
StreamSource = DataFrame | InputFolder


def append_available(
    stream: DataFrame, path: str, checkpoint: str, *partition_by: str
) -> DataFrame:
    """Append all rows available since the last `checkpoint` to a Parquet table and return the full table."""
    spark = stream.sparkSession
    HadoopPath(spark, path).make_folder()
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    writer.start(path, partitionBy=list(partition_by)).awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)


@dataclass(frozen=True)
class MicroBatch:
    """The `rows` received since the last committed micro-batch."""

    number: int
    rows: DataFrame


class JournalledStream(ABC):
    """Base class for streams that keep a journal and checkpoint under `root` and make the last commit to `versions`."""

    def __init__(self, spark: SparkSession, root: str, versions: VersionedFolder):
        self.spark = spark
        self.root = str(root)
        self.versions = versions

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform incoming rows before they are written to the journal."""

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Write the micro-batch's updates, recording its ID under the 'delivery' metadata key in the final commit.

        All writes before the final commit must be idempotent.
        """

    def catch_up(self, source: StreamSource) -> bool:
        """Process all data received since the last call. Return False if there was none."""
        batch_id = self.versions.notes().get("delivery", 0) + 1
        with scratch_scope(self.spark):
            stream = (
                source.poll(f"{self.root}/listing")
                if isinstance(source, InputFolder)
                else source
            )
            prepared = self.prepare(stream).withColumn("delivery", lit(batch_id))
            journal = append_available(
                prepared, f"{self.root}/journal", f"{self.root}/progress", "delivery"
            )
            batch_df = journal.filter(col("delivery") == batch_id).drop("delivery")
            if batch_df.isEmpty():
                return False
            self.apply(MicroBatch(batch_id, batch_df))
        return True

    def follow(
        self,
        source: StreamSource,
        stop_event: threading.Event,
        idle_seconds: float = 60,
    ) -> None:
        """Poll for and process new data until `stop_event` is set."""
        while not stop_event.is_set():
            if not self.catch_up(source):
                stop_event.wait(idle_seconds)
