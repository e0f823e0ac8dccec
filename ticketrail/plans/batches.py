"""Jobs that reproduce the streaming job's per-batch results for all retained messages in one pass.

A *batch* is the messages received in one epoch-aligned tumbling window of ``seconds``.
Grouping by window avoids running hundreds of thousands of micro-batches sequentially.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.times import BATCH_SECONDS, batch_start
from ticketrail.inputs import read_order_messages
from ticketrail.operators.changes import (
    DELETE_OP,
    is_valid_change,
    get_latest_changes,
    log_position,
    order_changes,
    filter_upserts,
)
from ticketrail.operators.enrich import RESTAURANTS, enrich, with_order_time
from ticketrail.operators.envelope import parse_order_events
from ticketrail.operators.facets import FACETS, unpivot_columns
from ticketrail.operators.ordered import (
    preceding_max,
    running_sum,
    with_window_measures,
)
from ticketrail.schemas import ORDER_FIELDS, SILVER_SCHEMA, TIME, record
from ticketrail.sources.tables import open_source
from ticketrail.storage.tables import AppendTable
from ticketrail.storage.workspace import resolve_output_dir

_BATCH_ORDER_KEY = ["batch_start", "order_id"]


def silver_history_backfill(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Backfill the silver history with one enriched version per batch and upserted order.

    Existing versions are left unchanged, so the job is idempotent.
    """
    tables = open_source(spark, source)
    schema = record(*record(batch_start=TIME), *SILVER_SCHEMA)
    silver = AppendTable(
        spark, f"{resolve_output_dir(spark, out)}/silver_history", schema
    )
    upserts = filter_upserts(
        order_changes(_read_batched_messages(spark, source, seconds))
    )
    versions = get_latest_changes(
        upserts, _BATCH_ORDER_KEY, "event_ts_ms", *ORDER_FIELDS
    )
    new_versions = versions.join(silver.read(), _BATCH_ORDER_KEY, "left_anti")
    silver.append(enrich(with_order_time(new_versions), tables))
    return silver.read()


def gold_counts_per_batch(
    spark: SparkSession, source: str, *, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count each batch's upserted orders by restaurant name and by category.

    An order is counted once per batch using its latest upsert; deletes and other batches are ignored. Unknown
    restaurants and missing categories are grouped under a null ``name``.
    """
    tables = open_source(spark, source)
    upserts = filter_upserts(
        order_changes(_read_batched_messages(spark, source, seconds), ["restaurant_id"])
    )
    orders = RESTAURANTS.attach(
        get_latest_changes(upserts, _BATCH_ORDER_KEY, "restaurant_id"), tables
    )
    labels = orders.select(
        "batch_start",
        unpivot_columns({facet: F.col(facet) for facet in FACETS}, "dimension", "name"),
    )
    return labels.groupBy(*labels.columns).agg(F.count("*").alias("total_orders"))


def batch_progress_metrics(
    spark: SparkSession, source: str, *, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute input counts, write counts and the resulting serving table size for each batch.

    ``valid_events`` counts events with an order id. Upserted and deleted orders are distinct counts, and an
    order can appear in both. ``serving_size`` follows log order, so out-of-order changes do not affect it.
    """
    events = parse_order_events(
        _read_batched_messages(spark, source, seconds), fields=()
    )
    upsert_flag = F.when(
        is_valid_change("order_id"), (F.col("op") != DELETE_OP).cast("int")
    )
    order_state = F.when(
        upsert_flag.isNotNull(),
        F.struct(log_position().alias("position"), upsert_flag.alias("live")),
    )
    per_order = events.groupBy(*_BATCH_ORDER_KEY).agg(
        F.count("*").alias("messages"),
        F.count("order_id").alias("valid_events"),
        F.bool_or(upsert_flag == 1).alias("upserted"),
        F.bool_or(upsert_flag == 0).alias("deleted"),
        F.max(order_state).alias("outcome"),
    )
    # The row count changes only when an order's latest state switches between present and absent.
    transitions = with_window_measures(
        per_order, ["order_id"], ["batch_start"], before=preceding_max(F.col("outcome"))
    )
    size_delta = F.expr(
        "coalesce(greatest(before, outcome).live, 0) - coalesce(before.live, 0)"
    )
    per_batch = transitions.groupBy("batch_start").agg(
        F.sum("messages").alias("messages"),
        F.sum("valid_events").alias("valid_events"),
        F.count_if("upserted").alias("upserted_orders"),
        F.count_if("deleted").alias("deleted_orders"),
        F.sum(size_delta).alias("growth"),
    )
    return with_window_measures(
        per_batch, (), ["batch_start"], serving_size=running_sum(F.col("growth"))
    ).drop("growth")


def serving_state_by_arrival(
    spark: SparkSession, source: str, *, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute the serving state from applying batches in arrival order, deletes first, and flag incorrect rows.

    ``verdict`` is ``revived`` if the order is deleted in the log, ``outdated`` if the log has a newer
    version, and otherwise ``current``.
    """
    changes = order_changes(_read_batched_messages(spark, source, seconds))
    # Precedence: latest batch, then upserts over deletes, then highest log position.
    apply_order = F.struct(
        "batch_start", (~F.col("is_deleted")).alias("live"), "position", *ORDER_FIELDS
    )
    orders = changes.groupBy("order_id").agg(
        F.max(apply_order).alias("stored"),
        F.max(F.struct("position", "is_deleted")).alias("logged"),
    )
    status = (
        F.when(F.col("logged.is_deleted"), "revived")
        .when(F.expr("logged.position.lsn <=> stored.position.lsn"), "current")
        .otherwise("outdated")
    )
    fields = [
        f"stored.{name}" for name in ("batch_start", "position.lsn", *ORDER_FIELDS)
    ]
    return with_order_time(
        orders.filter("stored.live").select(
            "order_id", *fields, status.alias("verdict")
        )
    )


def _read_batched_messages(spark: SparkSession, source: str, seconds: int) -> DataFrame:
    return read_order_messages(spark, source).withColumn(
        "batch_start", batch_start(F.col("received_at"), seconds)
    )
