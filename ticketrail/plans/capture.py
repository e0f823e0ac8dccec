"""Snapshot-based change data capture (CDC) for sources without a log-based connector."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.errors import SettingError
from ticketrail.operators.capture import diff_snapshots, encode_messages, rows_to_events
from ticketrail.operators.envelope import TOPIC_PREFIX
from ticketrail.operators.joins import union_all
from ticketrail.schemas import ORDER_FIELDS, SOURCE_TABLES
from ticketrail.sources.tables import LAKE_NAMES, ORDERS, TableSource, open_source
from ticketrail.storage.topics import TopicFolder
from ticketrail.storage.workspace import resolve_output_dir, materialize


def initial_snapshot_publish(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    include: Sequence[str] = tuple(SOURCE_TABLES),
    lsn: int = 1,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Publish each row of the tables in ``include`` as a snapshot message, with one directory per topic.

    This bootstraps new consumers with rows that existed before capture began. Each message decodes to exactly
    its source row. ``lsn`` should be the log position at which the snapshot was taken. Any streaming job can
    read the output directly.
    """
    if not include or not set(include) <= SOURCE_TABLES.keys():
        raise SettingError(
            f"include must name some of {', '.join(SOURCE_TABLES)}; got {include!r}"
        )
    messages = snapshot_messages(
        open_source(spark, source),
        {name: LAKE_NAMES[name] for name in include},
        lsn,
        prefix,
    )
    published = TopicFolder(
        spark, f"{resolve_output_dir(spark, out)}/snapshot_messages"
    ).send(messages)
    return published.select(
        "topic", "row_id", "msg_key", F.col("msg_value").cast("string")
    )


def snapshot_messages(
    tables: TableSource,
    snapshots: Mapping[str, str],
    lsn: int,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Build one snapshot message per row. ``snapshots`` maps source table names to their names in ``tables``."""
    return union_all(
        encode_messages(rows_to_events(tables.read(snapshot), "r"), name, lsn, prefix)
        for name, snapshot in snapshots.items()
    )


def snapshot_diff_capture(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    lsn: int = 2,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Publish the net changes between two orders snapshots and return them with before and after images.

    Applying the changes to the older snapshot produces the newer one. Changes reverted between snapshots are
    not captured. Messages are assigned ``lsn``, and each delete is followed by a tombstone.
    """
    tables = open_source(spark, source)
    events = materialize(
        diff_snapshots(tables.read("food_orders_prior"), tables.read(ORDERS))
    )
    topics = TopicFolder(spark, f"{resolve_output_dir(spark, out)}/captured_messages")
    topics.send(encode_messages(events, "orders", lsn, prefix))
    images = [
        F.col(image)[name].alias(f"{image}_{name}")
        for image in ("before", "after")
        for name in ORDER_FIELDS
    ]
    return events.select(
        F.coalesce("after.id", "before.id").alias("order_id"), "op", *images
    )
