"""Streaming sources. All message sources return the columns of :data:`ticketrail.schemas.MESSAGE_SCHEMA`."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.functions.times import from_micros
from ticketrail.operators.envelope import topic_name
from ticketrail.schemas import MESSAGE_SCHEMA
from ticketrail.sources.tables import TABLE_SCHEMAS, FolderSource
from ticketrail.storage.files import FileSystem
from ticketrail.storage.tables import SnapshotTable

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 2**30
MAX_BATCH_MESSAGES = 1_000_000_000


def kafka_options(servers: str, topics: Sequence[str]) -> dict[str, str]:
    """Return Kafka source options that start from the earliest retained offset and tolerate data loss."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
        # Split a hot topic partition across multiple tasks.
        "maxRecordsPerPartition": "500000",
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        from_micros(F.unix_micros("timestamp")).alias("received_at"),
    )


def read_kafka_stream(
    spark: SparkSession, servers: str, topics: Sequence[str]
) -> DataFrame:
    """Stream messages from Kafka topics. Requires the ``spark-sql-kafka`` package on the classpath."""
    records = (
        spark.readStream.format("kafka")
        .options(**kafka_options(servers, topics))
        .load()
    )
    return from_kafka_records(records)


def read_json_lines_stream(
    spark: SparkSession, folder: str, topic: str = topic_name("orders")
) -> DataFrame:
    """Stream messages for ``topic`` from text files with one value per line. An empty line is a tombstone.

    Messages are ordered by file modification time and then by line, regardless of micro-batch boundaries.
    A large file is split across tasks. Offsets increase with each line, but have gaps at split boundaries.
    """
    text = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES).text(
        folder, lineSep="\n"
    )
    lines = text.select(
        F.unix_micros("_metadata.file_modification_time").alias("written"),
        F.crc32("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace(F.make_valid_utf8("value"), r"\r\z", "").alias("value"),
    ).mapInArrow(
        _add_line_numbers,
        "written long, file long, split long, value string, line long",
    )
    message_cols = {
        "msg_value": F.nullif(F.col("value"), F.lit("")),
        "topic": F.lit(topic),
        "msg_partition": F.col("written"),
        "msg_offset": F.shiftleft("file", 31) + F.col("line"),
        "received_at": from_micros(F.col("written")),
    }
    return lines.select(
        *(
            message_cols.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name)
            for c in MESSAGE_SCHEMA
        )
    )


def _add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``line``: the first byte offset at which a line can start in the split, plus the line's index in it.

    Every line takes at least one byte, so the numbers in one split stay below those in the next.
    """
    lines_per_split = Counter()
    for batch in batches:
        line_numbers = []
        for file_hash, split_start in zip(
            batch["file"].to_pylist(), batch["split"].to_pylist()
        ):
            # A line that starts exactly on a boundary belongs to the previous split.
            line_numbers.append(
                split_start
                + (split_start > 0)
                + lines_per_split[file_hash, split_start]
            )
            lines_per_split[file_hash, split_start] += 1
        yield batch.append_column("line", pa.array(line_numbers, pa.int64()))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = MESSAGE_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a directory, recursively."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so wrap the file name in a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a stored table from the beginning."""
    return read_parquet_stream(
        spark, FolderSource(spark, str(folder)).path(name), TABLE_SCHEMAS[name]
    )


def stream_in_batches(
    tables: FolderSource, scratch_dir: str, batches: int
) -> DataFrame:
    """Stream the order topic in about ``batches`` micro-batches, first partitioning a single file into ``scratch_dir``."""
    path = tables.path("order_messages")
    messages = tables.read("order_messages")
    if FileSystem(tables.spark, path).is_file(path):
        replay_table = SnapshotTable(
            tables.spark, f"{scratch_dir}/replay", partition_by=["share"]
        )
        partitioned = messages.withColumn(
            "share", F.pmod("msg_offset", F.lit(batches))
        ).hint("rebalance", "share")
        messages = replay_table.overwrite(partitioned, 0)
        path = replay_table.location()
    num_files = max(len(messages.inputFiles()), 1)
    return read_parquet_stream(
        tables.spark, path, files_per_batch=math.ceil(num_files / batches)
    )
