"""Extract row changes from CDC events and derive table state from them.

A *change* is an event that has a key and a known operation. It has a single-letter ``op``, an
``is_deleted`` flag, and a ``position`` that defines *log order*. Creates, snapshot reads and
updates are *upserts*. Delivery is at-least-once, so deduplication keeps only the latest record
for each key and log sequence number (``lsn``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail import schemas
from ticketrail.operators.enrich import with_order_time
from ticketrail.operators.envelope import (
    TOPIC_PREFIX,
    ImageRule,
    parse_dimension_events,
    parse_order_events,
)
from ticketrail.operators.merge import max_row_per_key

# Operation codes that modify a row. They are case-sensitive, and "delete" is not a valid code.
UPSERT_OPS = ("c", "u", "r", "create", "update", "read")
DELETE_OP = "d"


def rejection_reason(key_col: str) -> Column:
    """Return the reason an event is rejected, or null if it is a valid change."""
    return (
        F.when(F.isnull("msg_value"), "tombstone")
        .when(F.isnull("event"), "malformed")
        .when(F.isnull(key_col), "no_id")
        .when(F.isnull("op") | ~is_valid_change(key_col), "unknown_op")
    )


def is_valid_change(key_col: str) -> Column:
    """Return a predicate for events with a non-null key and a known operation."""
    return F.expr(f"{key_col} IS NOT NULL AND op IN {(*UPSERT_OPS, DELETE_OP)}")


def log_position() -> Column:
    """Return a struct that sorts events in log order."""
    return F.expr(f"struct({', '.join(schemas.LOG_POSITION_SCHEMA.names)})")


def filter_valid_changes(events: DataFrame, key_col: str) -> DataFrame:
    """Convert events to changes. Invalid events are dropped first so they cannot supersede a valid change."""
    return events.filter(is_valid_change(key_col)).withColumns(
        {
            "op": F.expr("left(op, 1)"),
            "is_deleted": F.expr(f"op = '{DELETE_OP}'"),
            "position": log_position(),
        }
    )


def order_changes(
    messages: DataFrame,
    fields: Sequence[str] = schemas.ORDER_FIELDS,
    image: ImageRule = "field",
) -> DataFrame:
    """Parse order messages into changes keyed by ``order_id``, including redeliveries."""
    return filter_valid_changes(parse_order_events(messages, fields, image), "order_id")


def parse_dimension_changes(
    messages: DataFrame,
    fields: Sequence[str] = schemas.DIMENSION_FIELDS,
    tables: Sequence[str] = tuple(schemas.DIMENSION_TABLES),
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Parse dimension messages into changes keyed by ``source_table`` and ``id``."""
    return filter_valid_changes(
        parse_dimension_events(messages, fields, tables, prefix), "id"
    )


def filter_upserts(changes: DataFrame) -> DataFrame:
    """Return the changes that insert or update a row."""
    return changes.filter(~F.col("is_deleted"))


def deletes(changes: DataFrame) -> DataFrame:
    """Return the changes that delete a row."""
    return changes.filter("is_deleted")


def get_latest_changes(
    changes: DataFrame, key_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Return the latest change per key in log order, with its ``position``, ``is_deleted`` and ``columns``."""
    return max_row_per_key(
        changes.selectExpr(*key_cols, "position", "is_deleted", *columns),
        key_cols,
        "position",
    )


def deduplicate_changes(
    changes: DataFrame, key_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Deduplicate changes by key and ``lsn``, keeping the latest delivery."""
    return get_latest_changes(changes, [*key_cols, "lsn"], *columns)


def get_current_rows(
    changes: DataFrame, key_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Return the rows that exist after applying all ``changes``."""
    return filter_upserts(get_latest_changes(changes, key_cols, *columns)).select(
        *key_cols, *columns
    )


def order_state(changes: DataFrame) -> DataFrame:
    """Return the latest state of each order. Deleted orders remain as delete markers with null fields."""
    latest_df = with_order_time(
        get_latest_changes(changes, ["order_id"], *schemas.ORDER_FIELDS)
    )
    return latest_df.withColumns(
        {name: F.expr(f"if(is_deleted, NULL, {name})") for name in schemas.ORDER_FIELDS}
    )


def compute_net_changes(
    changes: DataFrame, key_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Return each key's latest upsert (``upsert_position`` and ``columns``) and latest ``delete_position``.

    The upsert or delete columns are null if the key has no change of that type.
    """
    upsert_fields = ", ".join(["position AS upsert_position", *columns])
    net_changes = changes.groupBy(*key_cols).agg(
        F.expr(f"max(struct({upsert_fields})) FILTER (WHERE NOT is_deleted) AS upsert"),
        F.expr("max(position) FILTER (WHERE is_deleted) AS delete_position"),
    )
    return net_changes.select(*key_cols, "upsert.*", "delete_position")


def upserted_orders(net_changes: DataFrame) -> DataFrame:
    """Return the rows from :func:`compute_net_changes` that have an upsert, even if a delete followed it."""
    return net_changes.filter("upsert_position IS NOT NULL")


def to_change_log(changes: DataFrame) -> DataFrame:
    """Project order changes to the stored change log schema."""
    metadata_cols = (
        "msg_partition",
        "msg_offset",
        "received_at",
        "lsn",
        "tx_id",
        "event_ts_ms",
        "committed_at",
    )
    return changes.select("order_id", "op", *schemas.ORDER_FIELDS, *metadata_cols)
