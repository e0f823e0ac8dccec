"""Base class for streaming jobs, providing a root directory, a checkpoint and versioned micro-batches."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketrail.functions.times import BATCH_SECONDS
from ticketrail.storage.files import FileSystem
from ticketrail.storage.tables import Table
from ticketrail.storage.workspace import resolve_output_dir

TRIGGER_INTERVAL = f"{BATCH_SECONDS} seconds"


class StreamJob(ABC):
    """A job that incrementally updates tables under ``root`` from a stream.

    Micro-batch *n* writes version *n + 1* of each table, based on the earlier versions. Version 0 is reserved
    for an initial load. After a failure Spark replays the same batch: tables that already have that version
    skip the write, and the others catch up. Every batch therefore takes effect exactly once.

    State is stored in those tables instead of Spark's state store. Messages may arrive days late and may
    retract earlier counts, so no watermark could safely evict any state.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_dir(spark, root)
        self.checkpoint = f"{self.root}/checkpoint"

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Write ``version`` of the job's tables from a non-empty batch."""

    def start(
        self, stream: DataFrame, interval: str | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval``, or with ``availableNow`` if it is None."""
        self._require_checkpoint()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.on_batch).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).start()

    def run_to_end(self, stream: DataFrame) -> Self:
        """Process all currently available input, then return."""
        self.start(stream, interval=None).awaitTermination()
        return self

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, skipping it if it is empty."""
        if not batch.isEmpty():
            self.process(batch, batch_id + 1)

    def _require_checkpoint(self) -> None:
        fs = FileSystem(self.spark, self.root)
        if fs.glob(self.checkpoint, "offsets"):
            return
        paths = fs.glob(self.root, "*") + fs.glob(self.root, "*/*")
        if any(Table(self.spark, path).version() for path in paths):
            raise RuntimeError(
                f"{self.root} has tables but no checkpoint. Batches would be numbered from the start again "
                "and be mistaken for ones already written; restore the checkpoint or use a new folder."
            )
