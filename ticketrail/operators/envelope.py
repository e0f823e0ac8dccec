"""Parse raw topic messages into flat, typed events. Each message produces exactly one row."""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ticketrail import schemas
from ticketrail.functions.json_values import json_string
from ticketrail.functions.prices import decode_price
from ticketrail.functions.times import from_millis, instant
from ticketrail.operators.parsing import with_json_object

# Topics are named ``<prefix>.<database schema>.<table>``.
TOPIC_PREFIX = "dining"
DATABASE_SCHEMA = "public"

ImageRule = Literal["field", "whole"]


def topic_name(table: str, prefix: str = TOPIC_PREFIX) -> str:
    """Return the CDC topic name for ``table``."""
    return f"{prefix}.{DATABASE_SCHEMA}.{table}"


def require_topic(messages: DataFrame) -> DataFrame:
    """Fail the query if a message has a null topic; routing would otherwise drop it silently."""
    return messages.withColumn(
        "topic", F.coalesce("topic", F.raise_error("A message has no topic"))
    )


def decode_message_value(messages: DataFrame) -> DataFrame:
    """Add ``json``, the message value cast to a string; null for a tombstone."""
    return messages.withColumn("json", F.col("msg_value").cast("string"))


def with_ingest_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``processed_at``, a single UTC timestamp shared by all rows and stable across task retries."""
    return df.withColumn("processed_at", instant(now or datetime.now(UTC)))


def parse_envelope(messages: DataFrame, event_schema: StructType) -> DataFrame:
    """Add ``event``: the envelope's payload, or the message value itself if it has none; null if malformed."""
    parsed_df = with_json_object(
        messages, "event", "msg_value", schemas.envelope_schema(event_schema)
    )
    return parsed_df.withColumn(
        "event",
        F.coalesce("event.payload", F.col("event").dropFields("schema", "payload")),
    )


def flatten_change(
    parsed_df: DataFrame, table_schema: StructType, image: ImageRule = "field"
) -> DataFrame:
    """Extract the event's operation, log metadata and ``table_schema`` fields into top-level columns.

    With ``image="field"`` each column comes from the after image, falling back to the before image
    when null. With ``"whole"`` all columns come from one image, so an update can set a column to null.
    """

    def extract_field(field: StructField) -> Column:
        after, before = f"event.after.{field.name}", f"event.before.{field.name}"
        if image == "whole":
            before = f"if(event.after IS NULL, {before}, NULL)"
        if field.dataType == schemas.MONEY:
            return F.coalesce(
                *(
                    decode_price(json_string(F.expr(field_expr)))
                    for field_expr in (after, before)
                )
            )
        return F.expr(f"coalesce({after}, {before})")

    metadata_exprs = [
        "event.op",
        "event.ts_ms AS event_ts_ms",
        "event.source.lsn",
        "event.source.txId AS tx_id",
    ]
    committed_at = from_millis(F.expr("event.source.ts_ms"))
    fields = {field.name: extract_field(field) for field in table_schema}
    return parsed_df.selectExpr("*", *metadata_exprs).withColumns(
        {"committed_at": committed_at, **fields}
    )


def parse_order_events(
    messages: DataFrame,
    fields: Sequence[str] = schemas.ORDER_FIELDS,
    image: ImageRule = "field",
) -> DataFrame:
    """Parse order messages into events with ``order_id`` and only the requested order ``fields``."""
    table_schema = schemas.select_fields(schemas.ORDER_SCHEMA, ["id", *fields])
    events = flatten_change(
        parse_envelope(messages, schemas.minimal_event_schema(table_schema)),
        table_schema,
        image,
    )
    return events.withColumnRenamed("id", "order_id")


def parse_dimension_events(
    messages: DataFrame,
    fields: Sequence[str] = schemas.DIMENSION_FIELDS,
    tables: Sequence[str] = tuple(schemas.DIMENSION_TABLES),
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Parse messages from the topics of the dimension ``tables`` into events tagged with ``source_table``.

    Fields that are not in the source table's schema are null, even if the message contains them.
    """
    topics = [topic_name(name, prefix) for name in tables]
    routed_df = messages.filter(F.col("topic").isin(topics))
    routed_df = routed_df.withColumn(
        "source_table", F.substring_index("topic", ".", -1)
    )
    table_schema = schemas.select_fields(
        schemas.COMBINED_DIMENSION_SCHEMA, ["id", *fields]
    )
    events = flatten_change(
        parse_envelope(routed_df, schemas.minimal_event_schema(table_schema)),
        table_schema,
    )

    def null_if_not_in_schema(field: str) -> Column:
        tables_with_field = [
            name for name in tables if field in schemas.DIMENSION_TABLES[name].names
        ]
        return F.when(F.col("source_table").isin(tables_with_field), F.col(field))

    return events.withColumns({field: null_if_not_in_schema(field) for field in fields})
