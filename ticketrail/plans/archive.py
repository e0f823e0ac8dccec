"""Maintenance jobs for retained messages: partitioning, log compaction and personal data erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ticketrail.functions.times import instant
from ticketrail.inputs import (
    read_dimension_changes,
    read_order_changes,
    read_order_messages,
)
from ticketrail.operators.changes import (
    to_change_log,
    deletes,
    get_latest_changes,
    order_changes,
)
from ticketrail.operators.envelope import decode_message_value
from ticketrail.operators.joins import broadcast_if_small, join_aggregate
from ticketrail.parallel import run_concurrently
from ticketrail.schemas import MESSAGE_SCHEMA, record
from ticketrail.sources.tables import read_all_messages, open_source
from ticketrail.storage.files import escape_glob
from ticketrail.storage.tables import PartitionedTable, publish
from ticketrail.storage.workspace import resolve_output_dir, materialize


def message_archive(spark: SparkSession, out: str) -> PartitionedTable:
    """Return the archive table that :func:`message_archive_by_day` writes under ``out``."""
    schema = record(*MESSAGE_SCHEMA, day=DateType())
    return PartitionedTable(
        spark, f"{out}/message_archive", schema, partition_by=["topic", "day"]
    )


def message_archive_by_day(
    spark: SparkSession, source: str, out: str | None = None, *, day: str | None = None
) -> DataFrame:
    """Archive all messages, partitioned by topic and day, and return the archive's manifest.

    If ``day`` is given, only that day's partitions are overwritten.
    """
    messages = read_all_messages(open_source(spark, source)).withColumn(
        "day", F.col("received_at").cast("date")
    )
    if day is not None:
        messages = messages.filter(F.col("day") == instant(day).cast("date"))
    archive = message_archive(spark, resolve_output_dir(spark, out))
    archive.overwrite_partitions(messages)
    # Empty partition values are read back as null. Topics are never null, so restore the empty string.
    archived = archive.read().fillna({"topic": ""})
    return archived.groupBy("topic", "day").agg(
        F.count("*").alias("messages"),
        F.count_if(F.isnull("msg_value")).alias("tombstones"),
        F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).alias("value_bytes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def compact_messages(messages: DataFrame, cutoff: str) -> DataFrame:
    """Retain each order's latest change before ``cutoff`` and all messages received at or after it."""
    is_expired = F.col("received_at") < instant(cutoff)
    latest_changes = get_latest_changes(
        order_changes(messages.filter(is_expired), fields=()),
        ["order_id"],
        *MESSAGE_SCHEMA.names,
    )
    return latest_changes.select(*MESSAGE_SCHEMA.names).unionByName(
        messages.filter(~is_expired)
    )


def message_archive_compaction(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    cutoff: str = "2025-03-17",
) -> DataFrame:
    """Compact order messages older than ``cutoff`` without changing the state produced by a replay.

    Among older messages, only the latest change per order is retained. This includes deletes, since a late
    update could otherwise restore a deleted order. The archive preserves the input schema. Returns the retained
    messages with their values decoded as text.
    """
    compacted = compact_messages(read_order_messages(spark, source), cutoff)
    published = publish(
        compacted, f"{resolve_output_dir(spark, out)}/compacted_order_messages"
    )
    return decode_message_value(published).select(
        "msg_partition", "msg_offset", "received_at", "msg_key", "json"
    )


def customer_erasure(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Redact the customer id and description in all changes of any order ever linked to a deleted customer.

    Writes the ``cleaned_order_changes`` table, verifies every version of it on disk, and returns an audit record
    per erased customer. The job deletes nothing: if a version from an earlier run still references an erased
    customer, it fails and lists the directories to delete. Raw messages are not modified.
    """
    customer_changes = read_dimension_changes(
        spark, source, fields=(), tables=["customers"]
    )
    customer_deletes = deletes(
        get_latest_changes(customer_changes, ["id"], "committed_at")
    )
    erased_customers, changes = run_concurrently(
        spark,
        lambda: materialize(
            customer_deletes.selectExpr(
                "id AS customer_id", "committed_at AS erased_at"
            )
        ),
        lambda: materialize(to_change_log(read_order_changes(spark, source))),
    )
    # Aggregate before joining to avoid skew from orders with many changes.
    count_exprs = [
        F.count("*").alias("changes"),
        F.count("description").alias("descriptions"),
    ]
    change_counts = materialize(
        changes.groupBy("order_id", "customer_id").agg(*count_exprs)
    )
    erased_ids = broadcast_if_small(erased_customers.select("customer_id"))
    customer_orders = materialize(
        change_counts.join(erased_ids, "customer_id", "left_semi").select(
            "order_id", "customer_id"
        )
    )
    affected_orders = broadcast_if_small(
        materialize(customer_orders.selectExpr("order_id", "true AS erase").distinct())
    )

    flagged_changes = changes.join(affected_orders, "order_id", "left")
    redacted_cols = {
        name: F.when(F.isnull("erase"), F.col(name))
        for name in ("customer_id", "description")
    }
    path = f"{resolve_output_dir(spark, out)}/cleaned_order_changes"
    publish(flagged_changes.withColumns(redacted_cols).drop("erase"), path)
    _verify_erasure(path, erased_ids)

    per_order = change_counts.groupBy("order_id").agg(
        *(F.sum(name).alias(name) for name in ("changes", "descriptions"))
    )
    erasure_counts = (
        join_aggregate(
            customer_orders,
            per_order.join(affected_orders, "order_id", "left_semi"),
            "order_id",
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("changes").alias("changes_blanked"),
            F.sum("descriptions").alias("descriptions_blanked"),
        )
    )
    return erased_customers.join(erasure_counts, "customer_id", "left").fillna(
        0, erasure_counts.columns[1:]
    )


def _verify_erasure(path: str, erased_ids: DataFrame) -> None:
    """Raise if any Parquet file under ``path``, in any table version, contains one of ``erased_ids``."""
    reader = erased_ids.sparkSession.read.schema(erased_ids.schema).option(
        "recursiveFileLookup", True
    )
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    violations = (
        reader.parquet(escape_glob(path))
        .select("customer_id", folder)
        .join(erased_ids, "customer_id", "left_semi")
    )
    # Safe to collect: there is only one folder per run.
    if folders := sorted(
        row.folder for row in violations.select("folder").distinct().collect()
    ):
        raise FileExistsError(
            f"Erased customers are still named in {', '.join(folders)}. Delete that and run again"
        )
