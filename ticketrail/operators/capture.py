"""Generate CDC messages from table rows: the inverse of :mod:`ticketrail.operators.envelope`.

Row events have the columns ``op``, ``before`` and ``after``; the two images are structs of a table's
columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.functions.prices import encode_price
from ticketrail.functions.times import to_micros, to_millis
from ticketrail.operators.envelope import DATABASE_SCHEMA, TOPIC_PREFIX, topic_name
from ticketrail.schemas import MONEY, TIME

_ENCODERS = {TIME: to_micros, MONEY: encode_price}


def rows_to_events(df: DataFrame, op: str) -> DataFrame:
    """Convert each row to an event with a null before image. ``op`` is ``r`` for snapshots, ``c`` for inserts."""
    before = F.lit(None).cast(df.schema).alias("before")
    return df.select(
        F.lit(op).alias("op"), before, F.struct(*df.columns).alias("after")
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the create, update and delete events between two snapshots of a table."""
    before_df = old_df.select("id", F.struct(*old_df.columns).alias("before"))
    after_df = new_df.select("id", F.struct(*old_df.columns).alias("after"))
    op = F.when(F.isnull("before"), "c").when(F.isnull("after"), "d").otherwise("u")
    changed_df = before_df.join(after_df, "id", "full").filter("NOT before <=> after")
    return changed_df.select(op.alias("op"), "before", "after")


def encode_messages(
    events: DataFrame,
    table: str,
    lsn: int | Column,
    prefix: str = TOPIC_PREFIX,
    committed_at: Column | None = None,
) -> DataFrame:
    """Serialize events as keyed JSON messages for the topic of ``table``, with ``lsn`` and an optional commit time.

    A delete emits two messages: the event, then a tombstone so that log compaction can remove the key.
    """
    row_schema = events.schema["after"].dataType
    null_string = F.lit(None).cast("string")
    source = F.struct(
        F.lit(prefix).alias("name"),
        (F.col("op") == "r").cast("string").alias("snapshot"),
        F.lit(DATABASE_SCHEMA).alias("schema"),
        F.lit(table).alias("table"),
        F.lit(lsn).alias("lsn"),
    )
    if committed_at is not None:
        source = source.withField("ts_ms", to_millis(committed_at))
    payload = F.struct(
        _encode_image("before", row_schema),
        _encode_image("after", row_schema),
        source.alias("source"),
        "op",
    )
    value = F.to_json(
        F.struct(null_string.alias("schema"), payload.alias("payload")),
        {"ignoreNullFields": "false"},
    )
    values = F.when(F.col("op") == "d", F.array(value, null_string)).otherwise(
        F.array(value)
    )
    row_id = F.coalesce("after.id", "before.id")
    return events.select(
        F.lit(topic_name(table, prefix)).alias("topic"),
        row_id.alias("row_id"),
        F.concat(F.lit('{"id":'), row_id.cast("string"), F.lit("}")).alias("msg_key"),
        F.explode(values).alias("msg_value"),
    )


def _encode_image(image_col: str, row_schema: StructType) -> Column:
    encoded = F.col(image_col)
    for field in row_schema:
        if encoder := _ENCODERS.get(field.dataType):
            encoded = encoded.withField(
                field.name, encoder(F.col(f"{image_col}.{field.name}"))
            )
    return encoded.alias(image_col)
