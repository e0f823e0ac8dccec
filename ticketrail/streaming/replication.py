"""Replicate all source database tables from their CDC topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.capture import diff_snapshots, encode_messages
from ticketrail.operators.changes import get_latest_changes, filter_valid_changes
from ticketrail.operators.enrich import with_order_time
from ticketrail.operators.envelope import (
    TOPIC_PREFIX,
    flatten_change,
    parse_envelope,
    require_topic,
    topic_name,
)
from ticketrail.operators.joins import union_all
from ticketrail.parallel import run_concurrently, repartition_if_needed
from ticketrail.plans.capture import snapshot_messages
from ticketrail.schemas import (
    LONG,
    ORDER_FIELDS,
    SOURCE_TABLES,
    TEXT,
    minimal_event_schema,
    record,
)
from ticketrail.sources.streams import read_parquet_stream
from ticketrail.sources.tables import LAKE_NAMES, ORDERS, open_source
from ticketrail.storage.files import escape_glob
from ticketrail.storage.keyed import ReplicaTable
from ticketrail.storage.topics import PARTITIONS_PER_TOPIC, TopicFolder
from ticketrail.storage.workspace import resolve_output_dir
from ticketrail.streaming.job import StreamJob


class SourceReplicationJob(StreamJob):
    """Maintains typed replicas of the four source tables, with the ``op`` and ``lsn`` of each row's latest change."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        prefix: str = TOPIC_PREFIX,
    ):
        super().__init__(spark, root)
        self.topics = {topic_name(name, prefix): name for name in SOURCE_TABLES}
        self.copies = {
            name: ReplicaTable(
                spark, f"{self.root}/{name}", record(*schema, op=TEXT, lsn=LONG), ["id"]
            )
            for name, schema in SOURCE_TABLES.items()
        }

    def process(self, batch: DataFrame, version: int) -> None:
        def replicate_topic(topic: str) -> None:
            name = self.topics[topic]
            schema = SOURCE_TABLES[name]
            parsed = parse_envelope(
                repartition_if_needed(batch.filter(F.col("topic") == topic)),
                minimal_event_schema(schema),
            )
            changes = filter_valid_changes(flatten_change(parsed, schema), "id")
            latest = get_latest_changes(changes, ["id"], *schema.names[1:], "op", "lsn")
            self.copies[name].apply(
                with_order_time(latest) if name == "orders" else latest,
                version,
                recall=(),
            )

        batch_topics = (
            require_topic(batch)
            .select("topic")
            .filter(F.col("topic").isin(*self.topics))
            .distinct()
            .collect()
        )
        run_concurrently(
            self.spark, *(partial(replicate_topic, topic) for (topic,) in batch_topics)
        )


def capture_to_replica(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    partitions: int = PARTITIONS_PER_TOPIC,
) -> DataFrame:
    """Publish a source snapshot and subsequent changes to CDC topics, and stream them into replica tables.

    The initial snapshot contains the dimension tables and the prior orders; the changes are the diff between the
    prior and current orders. The stream resumes from its checkpoint between the two phases, and reruns publish no
    duplicates. Returns the union of all four replicas.
    """
    tables = open_source(spark, source)
    out = resolve_output_dir(spark, out)
    topics = TopicFolder(spark, f"{out}/topics", partitions)
    job = SourceReplicationJob(spark, f"{out}/replica")
    snapshot = snapshot_messages(
        tables, LAKE_NAMES | {"orders": "food_orders_prior"}, lsn=1
    )
    # Omit the before image from updates, or consumers would use it to backfill fields that were set to null.
    events = diff_snapshots(tables.read("food_orders_prior"), tables.read(ORDERS))
    changes = encode_messages(
        events.withColumn("before", F.when(F.isnull("after"), F.col("before"))),
        "orders",
        lsn=2,
    )
    for version, messages in enumerate([snapshot, changes]):
        topics.send(messages, version)
        job.run_to_end(read_parquet_stream(spark, escape_glob(topics.path)))
    combined = union_all(
        replica.read().withColumn("source_table", F.lit(name))
        for name, replica in job.copies.items()
    )
    return combined.select(
        "source_table",
        "id",
        "op",
        "lsn",
        "name",
        "email",
        "category",
        "price",
        *ORDER_FIELDS,
    )
