"""Event-time views of new orders: sliding-window volumes, customer sessions and quick cancellations.

All three are built on the deduplicated change table. It reports exactly which changes a batch adds and
which earlier duplicates it supersedes, so nothing is double-counted and no late data is dropped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions.times import (
    MICROS_PER_MILLI,
    MICROS_PER_MINUTE,
    floor_div,
    from_micros,
    to_micros,
)
from ticketrail.operators.enrich import RESTAURANTS, enrich_batch
from ticketrail.schemas import LONG, TEXT, TIME, record, select_fields
from ticketrail.sources.streams import read_table_stream
from ticketrail.sources.tables import TableSource, open_source
from ticketrail.storage.keyed import CounterTable, KeyedTable
from ticketrail.storage.workspace import materialize
from ticketrail.streaming.replicas import ChangeDeduplicator


class OrderVolumeJob(ChangeDeduplicator):
    """Counts new orders per category in sliding windows of commit time.

    Each change is stored with the category it was counted under, so a retraction decrements the same count
    even if the restaurant's category has changed since.
    """

    fields = ("restaurant_id", "quantity")
    labels = record(category=TEXT)

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        tables: TableSource,
        *,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, root)
        self.tables = tables
        self.length = length
        self.slide = slide
        schema = record(
            window_start=TIME, category=TEXT, new_orders=LONG, total_quantity=LONG
        )
        self.windows = CounterTable(
            spark, f"{self.root}/order_volume", schema, ["window_start", "category"]
        )

    def label(self, changes: DataFrame) -> DataFrame:
        return enrich_batch(changes, self.tables, [RESTAURANTS])

    def process(self, batch: DataFrame, version: int) -> None:
        deltas = (
            _get_create_deltas(self.record(batch, version))
            .withColumn("window", F.window("committed_at", self.length, self.slide))
            .selectExpr(
                "window.start AS window_start",
                "category",
                "total_orders AS new_orders",
                "total_quantity",
            )
        )
        self.windows.add(deltas, version)


class CustomerSessionsJob(ChangeDeduplicator):
    """Groups each customer's new orders into sessions, split by inactivity longer than ``gap_minutes``.

    Each batch recomputes sessions only for the customers it contains, starting from the earliest session it
    can affect. A late order may merge two sessions, and a retraction may split them again.
    """

    fields = ("customer_id", "quantity")

    def __init__(
        self, spark: SparkSession, root: str | None = None, *, gap_minutes: int = 30
    ):
        super().__init__(spark, root)
        self.gap = gap_minutes * MICROS_PER_MINUTE
        totals_schema = record(total_orders=LONG, total_quantity=LONG)
        key_schema = record(customer_id=LONG, committed_at=TIME)
        self.moments = CounterTable(
            spark,
            f"{self.root}/order_moments",
            record(*key_schema, *totals_schema),
            key_schema.names,
        )
        session_schema = record(
            *record(customer_id=LONG, session_start=TIME, session_end=TIME),
            *totals_schema,
        )
        self.sessions = KeyedTable(
            spark,
            f"{self.root}/customer_sessions",
            session_schema,
            ["customer_id", "session_start"],
        )

    def process(self, batch: DataFrame, version: int) -> None:
        updated_counts = self.moments.add(
            _get_create_deltas(self.record(batch, version)).filter(
                "customer_id IS NOT NULL"
            ),
            version,
        )
        if not self.sessions.segments(version):
            self.sessions.put(sessionize(updated_counts, self.gap), version)
            return
        lookback_start = from_micros(to_micros(F.min("committed_at")) - self.gap).alias(
            "reach"
        )
        affected_customers = materialize(
            updated_counts.groupBy("customer_id").agg(lookback_start)
        )
        customer_ids = affected_customers.select("customer_id")
        stale_sessions = materialize(
            self.sessions.lookup(customer_ids, version)
            .join(affected_customers, "customer_id")
            .filter("session_end >= reach")
        )
        candidate_starts = affected_customers.union(
            stale_sessions.select("customer_id", "session_start")
        )
        recompute_from = materialize(
            candidate_starts.groupBy("customer_id").agg(F.min("reach").alias("since"))
        )
        order_counts = materialize(
            self.moments.lookup(recompute_from, where=F.expr("committed_at >= since"))
        )
        self.sessions.replace(
            stale_sessions, sessionize(order_counts, self.gap), version
        )


class CancellationAlertJob(ChangeDeduplicator):
    """Maintains an alert for each create followed by a delete of the same order within ``limit_minutes``.

    Creates and deletes are joined on commit-time buckets as wide as the limit, which avoids comparing every
    create with every delete of a frequently reused id. They are stored in a separate table, so an order's
    updates are never re-read.
    """

    fields = ("customer_id", "restaurant_id")

    def __init__(
        self, spark: SparkSession, root: str | None = None, *, limit_minutes: int = 10
    ):
        super().__init__(spark, root)
        self.limit = limit_minutes * MICROS_PER_MINUTE
        key_columns = ["order_id", "create_lsn", "delete_lsn"]
        alert_schema = record(
            **dict.fromkeys([*key_columns, *self.fields, "lifetime_ms"], LONG)
        )
        self.alerts = KeyedTable(
            spark, f"{self.root}/quick_cancellations", alert_schema, key_columns
        )
        change_schema = select_fields(self.changes.schema, self.changes.columns)
        self.milestones = KeyedTable(
            spark, f"{self.root}/creates_and_deletes", change_schema, self.changes.key
        )

    def process(self, batch: DataFrame, version: int) -> None:
        is_create_or_delete = (
            "op IN ('c', 'd') AND lsn IS NOT NULL AND committed_at IS NOT NULL"
        )
        signed_changes = self.record(batch, version).filter(is_create_or_delete)
        self.milestones.replace(
            signed_changes.filter("sign < 0"),
            signed_changes.filter("sign > 0"),
            version,
        )
        if not self.alerts.segments(version):
            self.alerts.put(self._pair(signed_changes), version)
            return
        order_ids = materialize(signed_changes.select("order_id").distinct())
        history = materialize(self.milestones.lookup(order_ids))
        self.alerts.replace(
            self.alerts.lookup(order_ids, version), self._pair(history), version
        )

    def _pair(self, changes: DataFrame) -> DataFrame:
        commit_micros = to_micros(F.col("committed_at"))
        bucket = floor_div(commit_micros, self.limit)
        creates = changes.filter("op = 'c'").select(
            "order_id",
            bucket.alias("slot"),
            F.col("lsn").alias("create_lsn"),
            commit_micros.alias("created"),
            *self.fields,
        )
        candidate_buckets = F.explode(F.array(bucket - 1, bucket))
        deletes = changes.filter("op = 'd'").select(
            "order_id",
            candidate_buckets.alias("slot"),
            F.col("lsn").alias("delete_lsn"),
            commit_micros.alias("deleted"),
        )
        lifetime = F.col("deleted") - F.col("created")
        return (
            creates.join(deletes, ["order_id", "slot"])
            .filter(F.expr("delete_lsn > create_lsn") & lifetime.between(0, self.limit))
            .withColumn("lifetime_ms", floor_div(lifetime, MICROS_PER_MILLI))
        )


def sessionize(order_counts: DataFrame, gap_micros: int) -> DataFrame:
    """Build sessions from order counts per customer and commit time, with inactivity gap ``gap_micros``.

    Orders in a time bucket as wide as the gap always share a session. They are therefore pre-aggregated into
    such buckets, so the window processes one row per bucket regardless of how many orders a customer has.
    """
    commit_micros = to_micros(F.col("committed_at"))
    totals = [F.sum(name).alias(name) for name in ("total_orders", "total_quantity")]
    customer_window = Window.partitionBy("customer_id").orderBy("first")
    return (
        order_counts.groupBy("customer_id", floor_div(commit_micros, gap_micros))
        .agg(
            F.min(commit_micros).alias("first"),
            F.max(commit_micros).alias("last"),
            *totals,
        )
        .withColumn(
            "after_pause",
            F.col("first") - F.lag("last").over(customer_window) > gap_micros,
        )
        .withColumn("session", F.count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            from_micros(F.min("first")).alias("session_start"),
            from_micros(F.max("last")).alias("session_end"),
            *totals,
        )
        .drop("session")
    )


def order_volume_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream new orders into per-category counts over one-hour windows that slide every 15 minutes.

    Each create counts once in each of the four windows containing its commit time, even if late or redelivered.
    """
    job = OrderVolumeJob(spark, out, open_source(spark, source))
    return job.run_to_end(
        read_table_stream(spark, source, "order_messages")
    ).windows.read()


def customer_sessions_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream new orders into per-customer sessions.

    A session ends after more than 30 minutes of commit time without a new order. Later updates and deletes
    do not affect it.
    """
    return (
        CustomerSessionsJob(spark, out)
        .run_to_end(read_table_stream(spark, source, "order_messages"))
        .sessions.read()
    )


def quick_cancellations_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream the order topic into alerts for orders deleted within ten minutes of their creation.

    Each pair of a create and a later delete is reported once, regardless of arrival order.
    """
    return (
        CancellationAlertJob(spark, out)
        .run_to_end(read_table_stream(spark, source, "order_messages"))
        .alerts.read()
    )


def _get_create_deltas(signed_changes: DataFrame) -> DataFrame:
    """Return the creates that have a commit time, with signed deltas for the order and quantity totals."""
    deltas = {
        "total_orders": F.col("sign"),
        "total_quantity": F.expr("sign * coalesce(quantity, 0L)"),
    }
    return signed_changes.filter("op = 'c' AND committed_at IS NOT NULL").withColumns(
        deltas
    )
