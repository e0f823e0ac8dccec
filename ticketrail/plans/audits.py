"""Change log audits: source reconciliation and event ordering checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.times import BATCH_SECONDS, batch_start, instant, to_micros
from ticketrail.inputs import read_order_changes
from ticketrail.operators.capture import diff_snapshots, encode_messages
from ticketrail.operators.changes import (
    get_current_rows,
    deduplicate_changes,
    get_latest_changes,
    filter_upserts,
)
from ticketrail.operators.facets import unpivot_columns
from ticketrail.operators.joins import join_aggregate
from ticketrail.operators.ordered import preceding_max, previous, with_window_measures
from ticketrail.schemas import ARRIVAL_ORDER, ORDER_FIELDS
from ticketrail.sources.tables import ORDERS, read_table
from ticketrail.storage.topics import TopicFolder
from ticketrail.storage.workspace import resolve_output_dir, materialize

_MIN_LSN = -(2**63)


def source_reconciliation(
    spark: SparkSession, source: str, *, copied_at: str = "2025-03-24"
) -> DataFrame:
    """Return orders that differ between a source snapshot and the change log replayed up to ``copied_at``.

    Lost offsets and unreadable messages cause drift. ``problem`` is ``missing`` for an order found only in
    the snapshot, ``extra`` for one found only in the log, and otherwise ``different``, with the mismatches
    listed in ``fields``. Changes without a commit time cannot be compared to ``copied_at`` and are ignored.
    """
    mismatches = [
        F.when(~F.col("before")[name].eqNullSafe(F.col("after")[name]), name)
        for name in ORDER_FIELDS
    ]
    op = F.col("op")
    return _compute_drift_events(
        _get_latest_changes_before(spark, source, copied_at),
        read_table(spark, source, ORDERS),
    ).select(
        F.coalesce("after.id", "before.id").alias("order_id"),
        F.when(op == "c", "missing")
        .when(op == "d", "extra")
        .otherwise("different")
        .alias("problem"),
        F.when(op == "u", F.concat_ws(",", *mismatches)).alias("fields"),
    )


def reconciliation_repair(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    copied_at: str = "2025-03-24",
) -> DataFrame:
    """Write repair messages that, once sent to the topic, reconcile the change log with a source snapshot.

    Each repair is sequenced directly after its order's latest pre-snapshot change and supersedes it. If it would
    also supersede a post-snapshot change, such as one without an ``lsn``, it is flagged as ``withheld`` and is
    reported but not written. Returns each repair's ``op`` and ``lsn``.
    """
    changes = read_order_changes(spark, source).withColumn(
        "is_later", F.col("committed_at") >= instant(copied_at)
    )
    latest = materialize(
        get_latest_changes(
            changes.filter("is_later IS NOT NULL"),
            ["order_id", "is_later"],
            *ORDER_FIELDS,
        )
    )
    pre_snapshot = latest.filter("NOT is_later")
    post_snapshot = latest.filter("is_later").selectExpr(
        "order_id", "position AS later"
    )
    # A repair has no event timestamp, so on an LSN tie it ranks below any change that has one.
    is_superseded = F.expr(
        "later.lsn > lsn OR (later.lsn = lsn AND later.event_ts_ms IS NOT NULL)"
    )
    next_lsn = F.coalesce(
        F.try_add("position.lsn", F.lit(1)), "position.lsn", F.lit(_MIN_LSN)
    )
    repairs = materialize(
        _compute_drift_events(pre_snapshot, read_table(spark, source, ORDERS))
        .withColumn("order_id", F.coalesce("after.id", "before.id"))
        .join(pre_snapshot.select("order_id", "position"), "order_id", "left")
        .join(post_snapshot, "order_id", "left")
        # Omit the before image from updates, or consumers would use it to restore fields set to null.
        .withColumns(
            {"before": F.when(F.isnull("after"), F.col("before")), "lsn": next_lsn}
        )
        .withColumn(
            "withheld", F.col("later").isNotNull() & ~is_superseded.eqNullSafe(True)
        )
    )
    repair_commit_time = instant(copied_at) - F.expr("INTERVAL 1 MILLISECOND")
    messages = encode_messages(
        repairs.filter("NOT withheld"),
        "orders",
        F.col("lsn"),
        committed_at=repair_commit_time,
    )
    TopicFolder(spark, f"{resolve_output_dir(spark, out)}/repair_messages").send(
        messages
    )
    return repairs.select("order_id", "op", "lsn", "withheld")


def late_and_repeated_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate order changes and those that arrived after a newer change to the same order.

    These messages would corrupt a store that applied them in arrival order. ``kind`` is ``repeated``
    or ``late``, and ``newest_lsn`` is the highest LSN previously seen for the order.
    """
    changes = read_order_changes(spark, source, fields=())
    arrivals = materialize(
        changes.select("order_id", "lsn", F.struct(*ARRIVAL_ORDER).alias("arrival"))
    )
    # Wrap the LSN in a struct so that null compares as the lowest value.
    with_max_lsn = with_window_measures(
        arrivals, ["order_id"], ["arrival"], newest=preceding_max(F.struct("lsn"))
    )
    change_key = F.struct("order_id", "lsn").alias("change")
    stale_changes = with_max_lsn.filter("struct(lsn) <= newest").select("*", change_key)
    delivery_counts = arrivals.groupBy(change_key).agg(
        F.min("arrival").alias("first"), F.count("*").alias("copies")
    )
    return join_aggregate(
        stale_changes, delivery_counts.filter("copies > 1"), "change", "left"
    ).selectExpr(
        "arrival.msg_partition",
        "arrival.msg_offset",
        "order_id",
        "lsn",
        "if(arrival > first, 'repeated', 'late') AS kind",
        "newest.lsn AS newest_lsn",
    )


def change_sequence_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Find invalid state transitions that indicate lost messages, such as an update before a create.

    Changes are deduplicated and evaluated in log order, so redeliveries and late arrivals are not flagged.
    Snapshot reads and creates that follow a delete are always valid.
    """
    changes = read_order_changes(spark, source, fields=())
    transitions = deduplicate_changes(changes, ["order_id"], "op").drop("position")
    transitions = with_window_measures(
        transitions,
        ["order_id"],
        ["lsn"],
        before=previous(F.struct("lsn", "is_deleted")),
    )
    op = F.col("op")
    order_exists = F.col("before.is_deleted").eqNullSafe(False)
    anomaly = (
        F.when(order_exists & (op == "c"), "create_on_live")
        .when(~order_exists & (op == "u"), "update_on_absent")
        .when(~order_exists & (op == "d"), "delete_on_absent")
    )
    flagged = transitions.select(
        "order_id",
        "lsn",
        anomaly.alias("anomaly"),
        F.col("before.lsn").alias("previous_lsn"),
    )
    return flagged.filter("anomaly IS NOT NULL")


def cleared_field_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find fields of current orders that were set to null in the source but still show a stale value.

    Coalescing the after image with the before image reverts any update that sets a field to null.
    The reported values would be dropped if after images were read without that fallback.
    """
    changes = read_order_changes(spark, source)
    stale_values = [
        F.when(F.isnull(f"event.after.{name}"), F.col(name).cast("string")).alias(name)
        for name in ORDER_FIELDS
    ]
    changes = changes.withColumn(
        "revived", F.when(F.isnotnull("event.after"), F.struct(*stale_values))
    )
    fields = unpivot_columns(
        {name: F.col("revived")[name] for name in ORDER_FIELDS}, "field", "shown_value"
    )
    current_orders = get_current_rows(changes, ["order_id"], "lsn", "revived")
    return current_orders.select("order_id", "lsn", fields).filter(
        "shown_value IS NOT NULL"
    )


def source_transaction_summary(
    spark: SparkSession, source: str, *, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Summarize order changes by source transaction. If ``batches`` exceeds 1, readers saw a partial transaction.

    Each row counts a transaction's distinct changes by operation, which helps identify bulk operations.
    Changes without a transaction id are excluded.
    """
    changes = read_order_changes(spark, source, fields=())
    deduplicated = deduplicate_changes(
        changes, ["order_id"], "op", "tx_id", "committed_at", "received_at"
    )
    op_codes = {"reads": "r", "creates": "c", "updates": "u", "deletes": "d"}
    return (
        deduplicated.filter("tx_id IS NOT NULL")
        .groupBy("tx_id")
        .agg(
            *(
                F.count_if(F.col("op") == op).alias(name)
                for name, op in op_codes.items()
            ),
            F.count_distinct("order_id").alias("total_orders"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            F.max("committed_at").alias("committed_at"),
            F.count_distinct(batch_start(F.col("received_at"), seconds)).alias(
                "batches"
            ),
        )
    )


def _get_latest_changes_before(
    spark: SparkSession, source: str, cutoff: str
) -> DataFrame:
    changes = read_order_changes(spark, source).filter(
        F.col("committed_at") < instant(cutoff)
    )
    return get_latest_changes(changes, ["order_id"], *ORDER_FIELDS)


def _compute_drift_events(latest_changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the change events that transform the state in ``latest_changes`` into the ``orders`` snapshot."""
    replayed = filter_upserts(latest_changes).select(
        F.col("order_id").alias("id"), *ORDER_FIELDS
    )
    return diff_snapshots(
        replayed, orders.withColumn("created_at", to_micros(F.col("created_at")))
    )
