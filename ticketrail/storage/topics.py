"""File-backed topics for passing captured messages to streaming jobs without a message broker."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.times import instant
from ticketrail.schemas import LONG, MESSAGE_SCHEMA, TEXT, record
from ticketrail.storage.tables import AppendTable

PARTITIONS_PER_TOPIC = 3


class TopicFolder(AppendTable):
    """Broker-style messages partitioned by topic, directly readable by a Parquet streaming source."""

    def __init__(
        self, spark: SparkSession, path: str, num_partitions: int = PARTITIONS_PER_TOPIC
    ):
        # Partition columns are not stored in the data files, so partition by a copy of the topic column.
        super().__init__(
            spark,
            path,
            record(*MESSAGE_SCHEMA, row_id=LONG, for_topic=TEXT),
            partition_by=["for_topic"],
        )
        self.partitions = num_partitions

    def send(self, messages: DataFrame, version: int | None = None) -> DataFrame:
        """Append encoded ``messages``, unless ``version`` is already committed, and return them as stored.

        A key always maps to the same partition. Offsets have gaps, but they exceed all earlier offsets and preserve
        the order of consecutive rows, such as a delete and its tombstone.
        """
        version = self.next_version() if version is None else version
        broker_cols = {
            "msg_value": F.col("msg_value").cast("binary"),
            "msg_partition": F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)),
            "msg_offset": F.monotonically_increasing_id() + self._next_offset(version),
            "received_at": instant(datetime.now(UTC)),
            "for_topic": F.col("topic"),
        }
        return self.append(messages.withColumns(broker_cols), version)

    def _next_offset(self, version: int) -> int:
        max_offsets = (
            self._scan([segment]).agg(F.max("msg_offset")).first()[0]
            for segment in self._newest_first(version)
        )
        return next((offset + 1 for offset in max_offsets if offset is not None), 0)
