"""Replay of an order change log that contains truncate events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.inputs import read_order_messages
from ticketrail.operators.changes import (
    DELETE_OP,
    is_valid_change,
    get_latest_changes,
    log_position,
)
from ticketrail.operators.enrich import with_order_time
from ticketrail.operators.envelope import parse_order_events
from ticketrail.operators.joins import union_all
from ticketrail.operators.ordered import preceding_min, with_window_measures
from ticketrail.schemas import (
    BOOLEAN,
    DOCUMENT_SCHEMA,
    ORDER_FIELDS,
    LOG_POSITION_SCHEMA,
    record,
    select_fields,
)
from ticketrail.storage.tables import SnapshotTable
from ticketrail.storage.workspace import resolve_output_dir

TRUNCATE_OP = "t"
# The state holds each order's latest change, plus truncate positions as rows with a null order id.
_STATE_SCHEMA = record(
    *select_fields(DOCUMENT_SCHEMA, ["order_id", *ORDER_FIELDS]),
    position=LOG_POSITION_SCHEMA,
    is_deleted=BOOLEAN,
)


def truncate_event_replay(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Replay changes and truncates in log order, and classify each order as live, deleted or truncated.

    A truncate removes every order that is live at its log position; ``truncate_lsn`` is the LSN of the first
    truncate after an order's latest change. Truncate positions are persisted in the state under ``out``, which
    later runs resume from, so a late-arriving change that predates a truncate cannot restore an order.
    """
    out = resolve_output_dir(spark, out)
    state = SnapshotTable(
        spark,
        f"{out}/truncated_order_state",
        record(*_STATE_SCHEMA, truncate=LOG_POSITION_SCHEMA),
    )
    is_truncate = F.col("op") == TRUNCATE_OP
    events = with_order_time(parse_order_events(read_order_messages(spark, source)))
    changes = events.filter(is_valid_change("order_id") | is_truncate).withColumns(
        {
            "order_id": F.when(~is_truncate, F.col("order_id")),
            "position": log_position(),
            "is_deleted": F.col("op") == DELETE_OP,
        }
    )
    all_changes = union_all(
        [
            changes.select(*_STATE_SCHEMA.names),
            state.read().select(*_STATE_SCHEMA.names),
        ]
    )
    with_truncate_markers = all_changes.withColumn(
        "mark", F.when(F.isnull("order_id"), F.col("position"))
    )
    latest = get_latest_changes(
        with_truncate_markers, ["order_id", "mark"], *ORDER_FIELDS
    )
    # In descending log order, the running minimum truncate position is the next truncate after each row.
    with_next_truncate = with_window_measures(
        latest, (), [F.desc("position")], truncate=preceding_min(F.col("mark"))
    )
    status = (
        F.when(F.col("is_deleted"), "deleted")
        .when(F.col("truncate").isNotNull(), "truncated")
        .otherwise("live")
    )

    def null_unless_live(col_name: str) -> Column:
        return F.when(
            (status == "live") & F.col("order_id").isNotNull(), F.col(col_name)
        )

    new_state = state.overwrite(
        with_next_truncate.withColumns(
            {name: null_unless_live(name) for name in ORDER_FIELDS}
        )
    )
    truncate_lsn = F.when(~F.col("is_deleted"), F.col("truncate.lsn")).alias(
        "truncate_lsn"
    )
    orders = new_state.dropna(subset="order_id")
    return orders.select(
        "order_id", status.alias("status"), "position.lsn", truncate_lsn, *ORDER_FIELDS
    )
