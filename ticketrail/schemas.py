"""Schema definitions. Each source table is declared once, and its CDC envelope schema is derived from it."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
ANY_JSON = VariantType()


def record(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct from ``base_fields``, followed by one nullable field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return the named fields of ``schema``, in the given order."""
    return StructType([schema[name] for name in names])


CUSTOMER_SCHEMA = record(id=LONG, name=TEXT, email=TEXT)
RESTAURANT_SCHEMA = record(id=LONG, name=TEXT, category=TEXT)
MENU_ITEM_SCHEMA = record(id=LONG, restaurant_id=LONG, name=TEXT, price=MONEY)
ORDER_SCHEMA = record(
    id=LONG,
    customer_id=LONG,
    restaurant_id=LONG,
    menu_item_id=LONG,
    quantity=INT,
    description=TEXT,
    created_at=TIME,
)

DIMENSION_TABLES = {
    "customers": CUSTOMER_SCHEMA,
    "restaurants": RESTAURANT_SCHEMA,
    "menu_items": MENU_ITEM_SCHEMA,
}
SOURCE_TABLES = {"orders": ORDER_SCHEMA, **DIMENSION_TABLES}

# The union of all three dimensions' columns, for reading their topics in one pass.
COMBINED_DIMENSION_SCHEMA = record(
    id=LONG, name=TEXT, email=TEXT, category=TEXT, restaurant_id=LONG, price=MONEY
)

ORDER_FIELDS = tuple(ORDER_SCHEMA.names[1:])
DIMENSION_FIELDS = tuple(COMBINED_DIMENSION_SCHEMA.names[1:])
POSTED_FIELDS = (
    "customer_id",
    "restaurant_id",
    "menu_item_id",
    "quantity",
    "description",
)

MESSAGE_SCHEMA = record(
    msg_key=TEXT,
    msg_value=BinaryType(),
    topic=TEXT,
    msg_partition=LONG,
    msg_offset=LONG,
    received_at=TIME,
)
ORDER_REQUEST_SCHEMA = record(request_id=LONG, received_at=TIME, body=TEXT)
STAGED_ROW_SCHEMA = record(
    row_id=LONG, target_table=TEXT, staged_at=TIME, row_json=TEXT
)
SEARCH_REQUEST_SCHEMA = record(search_id=LONG, q=TEXT)

# A change's position in the source log. Structs compare field by field, with nulls first.
LOG_POSITION_SCHEMA = record(
    lsn=LONG, event_ts_ms=LONG, msg_partition=LONG, msg_offset=LONG
)
ARRIVAL_ORDER = ("received_at", "msg_partition", "msg_offset")

DOCUMENT_SCHEMA = record(
    order_id=LONG,
    customer_id=LONG,
    customer=TEXT,
    restaurant_id=LONG,
    restaurant=TEXT,
    category=TEXT,
    menu_item_id=LONG,
    menu_item=TEXT,
    quantity=INT,
    description=TEXT,
    created_at=TIME,
)

# Bronze also retains each message's topic, partition and offset, so that everything else can be rebuilt from it.
BRONZE_SCHEMA = record(
    *record(json=TEXT, processed_at=TIME),
    *(field for field in MESSAGE_SCHEMA if field.name != "msg_value")
)
# A document plus the time at which its source event was emitted.
SILVER_SCHEMA = record(*DOCUMENT_SCHEMA[:-1], event_ts_ms=LONG, created_at=TIME)
PROGRESS_SCHEMA = record(version=LONG, rows_upserted=LONG, serving_size=LONG)

# One search index posting: ``tf`` is the term frequency in an order's field, ``dl`` that field's length in terms.
POSTING_SCHEMA = record(field=TEXT, term=TEXT, order_id=LONG, tf=INT, dl=INT)
FIELD_STATISTICS_SCHEMA = record(
    field=TEXT, documents=LONG, terms=LONG, mean_length=DoubleType()
)

# The fields of a change event's ``source`` block, as emitted by the CDC connector.
EVENT_SOURCE_SCHEMA = record(
    version=TEXT,
    connector=TEXT,
    name=TEXT,
    ts_ms=LONG,
    snapshot=TEXT,
    db=TEXT,
    sequence=TEXT,
    ts_us=LONG,
    ts_ns=LONG,
    schema=TEXT,
    table=TEXT,
    txId=LONG,
    lsn=LONG,
    xmin=LONG,
)


def row_image_schema(table_schema: StructType) -> StructType:
    """Return a row's wire-format schema: timestamps are epoch microseconds and prices are still encoded."""
    wire_types = {TIME: LONG, MONEY: ANY_JSON}
    return record(
        **{
            field.name: wire_types.get(field.dataType, field.dataType)
            for field in table_schema
        }
    )


def full_event_schema(table_schema: StructType) -> StructType:
    """Return the complete change event schema for a table."""
    row_image = row_image_schema(table_schema)
    return record(
        before=row_image,
        after=row_image,
        source=EVENT_SOURCE_SCHEMA,
        transaction=TEXT,
        op=TEXT,
        ts_ms=LONG,
        ts_us=LONG,
        ts_ns=LONG,
    )


def minimal_event_schema(table_schema: StructType) -> StructType:
    """Return only the event fields needed for replay. The JSON parser skips the rest without copying it."""
    row_image = row_image_schema(table_schema)
    source = select_fields(EVENT_SOURCE_SCHEMA, ["ts_ms", "txId", "lsn"])
    return record(before=row_image, after=row_image, source=source, op=TEXT, ts_ms=LONG)


def envelope_schema(event_schema: StructType) -> StructType:
    """Return the schema of a message value: either an event wrapped in ``payload`` or a bare event.

    The ``schema`` block next to the payload can be much larger than the event. Declaring it as an empty
    struct makes the parser skip it.
    """
    return record(*event_schema, schema=record(), payload=event_schema)
