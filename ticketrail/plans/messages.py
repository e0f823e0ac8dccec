"""CDC topic diagnostics: message contents, rejected messages, schema drift, offset gaps and replication lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ticketrail import schemas
from ticketrail.functions.json_values import json_type
from ticketrail.functions.times import to_millis
from ticketrail.inputs import read_order_messages
from ticketrail.operators.changes import (
    DELETE_OP,
    to_change_log,
    is_valid_change,
    filter_valid_changes,
    rejection_reason,
)
from ticketrail.operators.envelope import (
    decode_message_value,
    flatten_change,
    parse_order_events,
    parse_envelope,
)
from ticketrail.operators.facets import top_k_per_group
from ticketrail.operators.ordered import previous, with_window_measures
from ticketrail.parallel import run_concurrently, repartition_if_needed
from ticketrail.sources.tables import read_all_messages, open_source, read_table
from ticketrail.storage.tables import publish
from ticketrail.storage.workspace import resolve_output_dir, materialize

_OFFSET_BLOCK_BITS = 12


def change_event_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse each order message into a flat, typed event; unparseable values become null instead of raising.

    Handles both wrapped and unwrapped events, and a type mismatch nulls only the affected field. Row fields come
    from the after image, falling back to the before image when null. Nothing is filtered or converted.
    """
    parsed = parse_envelope(
        read_order_messages(spark, source),
        schemas.full_event_schema(schemas.ORDER_SCHEMA),
    )
    return flatten_change(parsed, schemas.ORDER_SCHEMA).select(
        "msg_partition",
        "msg_offset",
        "op",
        F.col("id").alias("order_id"),
        *schemas.ORDER_FIELDS,
        "event_ts_ms",
        "lsn",
        "tx_id",
        F.col("event.source.table").alias("source_table"),
        "event.source.snapshot",
    )


def operation_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count order messages per operation code before filtering; unparseable messages are grouped under null.

    Codes are not normalized, so a producer that starts sending ``C`` or ``delete`` shows up as a separate
    row. ``with_id`` counts the messages that also have an order id.
    """
    events = parse_order_events(read_order_messages(spark, source), fields=())
    return events.groupBy("op").agg(
        F.count("*").alias("count"), F.count("order_id").alias("with_id")
    )


def message_preview(
    spark: SparkSession, source: str, *, raw: int = 20, parsed: int = 50
) -> DataFrame:
    """Return the first messages received, as raw text and as parsed events, for manual inspection."""
    messages = read_table(spark, source, "order_messages")
    earliest = decode_message_value(
        parse_order_events(
            top_k_per_group(messages, (), schemas.ARRIVAL_ORDER, max(raw, parsed)),
            fields=(),
        )
    )
    is_raw = F.col("stage") == "raw"
    preview = earliest.withColumn("stage", F.explode(F.lit(["raw", "parsed"])))
    return preview.filter(
        F.col("place") <= F.when(is_raw, raw).otherwise(parsed)
    ).select(
        "stage",
        "place",
        "msg_partition",
        "msg_offset",
        F.when(is_raw, F.col("json")).alias("json"),
        *(F.when(~is_raw, F.col(name)).alias(name) for name in ("op", "order_id")),
    )


def rejected_message_quarantine(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Split the order topic into a table of valid changes and a quarantine partitioned by rejection reason.

    The reasons are ``tombstone``, ``malformed``, ``no_id`` and ``unknown_op``. Returns the quarantine, which
    retains each message's raw payload, partition and offset for replay.
    """
    out = resolve_output_dir(spark, out)
    events = decode_message_value(
        parse_order_events(read_order_messages(spark, source))
    )
    # Parse once for both tables. Raw payloads are large, so keep them only for rejected messages.
    classified = materialize(
        events.withColumn("reason", rejection_reason("order_id"))
        .withColumn("json", F.when(F.col("reason").isNotNull(), F.col("json")))
        .drop("msg_key", "msg_value", "topic", "event")
    )
    rejected = classified.filter("reason IS NOT NULL")
    rejected = rejected.select(
        "msg_partition", "msg_offset", "received_at", "reason", "json"
    )
    quarantined, _ = run_concurrently(
        spark,
        lambda: publish(rejected, f"{out}/rejected_messages", partition_by=["reason"]),
        lambda: publish(
            to_change_log(filter_valid_changes(classified, "order_id")),
            f"{out}/order_changes",
        ),
    )
    return quarantined


def quarantine_replay_impact(spark: SparkSession, source: str) -> DataFrame:
    """Find the orders whose current state would change if messages with a misspelt operation code were replayed.

    Codes such as ``C``, ``u `` and ``delete`` can be normalized unambiguously, but most of these messages have
    been superseded by a later change. Only the remaining ones are listed, as only they need resending.
    ``effect`` indicates whether the order would be ``added``, ``replaced`` or ``removed``.
    """
    events = parse_order_events(read_order_messages(spark, source), fields=())
    normalized_op = F.regexp_replace(F.lower(F.trim("op")), r"\Adelete\z", DELETE_OP)
    normalized = events.withColumns(
        {
            "op": normalized_op,
            "misspelt": F.when(~is_valid_change("order_id"), F.col("op")),
        }
    )
    change = F.struct("position", "is_deleted", "misspelt")
    orders = (
        filter_valid_changes(normalized, "order_id")
        .groupBy("order_id")
        .agg(
            F.max(change).alias("replayed"),
            F.max(F.when(F.isnull("misspelt"), change)).alias("now"),
        )
    )
    is_live = F.col("now.is_deleted").eqNullSafe(False)
    would_be_live = ~F.col("replayed.is_deleted")
    effect = (
        F.when(is_live & would_be_live, "replaced")
        .when(is_live, "removed")
        .otherwise("added")
    )
    return orders.filter(
        F.isnotnull("replayed.misspelt") & (is_live | would_be_live)
    ).select(
        "order_id",
        "replayed.position.msg_partition",
        "replayed.position.msg_offset",
        F.col("replayed.misspelt").alias("op"),
        effect.alias("effect"),
    )


def schema_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the fields and JSON types observed in order after images, including undeclared fields.

    The parser silently drops undeclared fields and nulls mistyped ones. This report shows how often each
    occurs and when it was first seen.
    """
    untyped_schema = schemas.record(after=MapType(schemas.TEXT, schemas.ANY_JSON))
    parsed = parse_envelope(read_order_messages(spark, source), untyped_schema)
    row_schema = F.expr(
        "transform(map_entries(event.after), e -> struct(e.key, schema_of_variant(e.value) AS kind))"
    )
    # Nearly all row images share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        parsed.withColumn("shape", row_schema)
        .groupBy("shape")
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    fields = F.transform(
        "shape",
        lambda e: F.struct(
            e["key"].alias("field"), json_type(e["kind"]).alias("json_type")
        ),
    )
    return (
        schema_counts.select(
            F.inline(F.array_distinct(fields)), "messages", "first", "last"
        )
        .groupBy(
            "field",
            "json_type",
            F.col("field").isin(schemas.ORDER_SCHEMA.names).alias("declared"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def offset_gap_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition, which a running stream skips silently.

    A gap lies between two existing offsets, and its bounds are inclusive. Every message counts as
    present, even if it cannot be parsed.
    """
    partition_cols = ["topic", "msg_partition"]
    # Bucket offsets into blocks of at most 4,096, then collapse each block into contiguous ranges.
    blocks = (
        read_all_messages(open_source(spark, source))
        .groupBy(*partition_cols, F.shiftright("msg_offset", _OFFSET_BLOCK_BITS))
        .agg(F.sort_array(F.collect_set("msg_offset")).alias("held"))
    )
    starts = F.expr("filter(held, (o, i) -> NOT (get(held, i - 1) + 1) <=> o)").alias(
        "first"
    )
    ends = F.expr("filter(held, (o, i) -> NOT (get(held, i + 1) - 1) <=> o)").alias(
        "last"
    )
    ranges = blocks.select(*partition_cols, starts, ends).select(
        *partition_cols, F.inline(F.arrays_zip("first", "last"))
    )
    with_previous_end = with_window_measures(
        ranges, partition_cols, ["first"], before=previous(F.col("last"))
    )
    return with_previous_end.selectExpr(
        *partition_cols,
        "before + 1 AS first_missing",
        "first - 1 AS last_missing",
        "first - before - 1 AS missing",
    ).filter("missing > 0")


def approx_replication_lag(
    spark: SparkSession, source: str, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate daily percentiles of commit-to-arrival lag, with a relative rank error of at most 1 / ``accuracy``.

    Returns one row per topic and arrival date, covering every message with a commit time. The count and maximum
    are exact. Negative lags caused by clock skew are included.
    """
    commit_time_schema = schemas.record(
        source=schemas.select_fields(schemas.EVENT_SOURCE_SCHEMA, ["ts_ms"])
    )
    lag_ms = F.try_subtract(
        to_millis(F.col("received_at")), F.col("event.source.ts_ms")
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    daily_stats = (
        parse_envelope(
            repartition_if_needed(read_all_messages(open_source(spark, source))),
            commit_time_schema,
        )
        .select(
            "topic", F.col("received_at").cast("date").alias("day"), lag_ms.alias("lag")
        )
        .filter("lag IS NOT NULL")
        .groupBy("topic", "day")
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx("lag", list(quantiles.values()), accuracy).alias(
                "found"
            ),
            F.max("lag").alias("max_ms"),
        )
    )
    estimates = [F.col("found")[i].alias(name) for i, name in enumerate(quantiles)]
    return daily_stats.select("topic", "day", "messages", *estimates, "max_ms")
