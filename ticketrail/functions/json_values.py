"""Strict casts for untyped JSON values stored as variants. Invalid values become null.

Spark's casts are too lenient for validation: they accept ``1.5`` as the integer 1, ``" 7 "`` as 7
and ``"2025"`` as a timestamp. These helpers validate the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ticketrail.schemas import INT, LONG, MONEY, TEXT, TIME

# Each target type maps to two regexes: the accepted variant types and the required string format.
_INTEGER_FORMAT = ("BIGINT|STRING", r"-?[0-9]+")
_JSON_FORMATS = {
    INT: _INTEGER_FORMAT,
    LONG: _INTEGER_FORMAT,
    MONEY: ("BIGINT|DECIMAL|STRING", r"-?[0-9]+(\.[0-9]+)?"),
    TIME: (
        "STRING",
        r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    ),
}


def json_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type: null, boolean, number, string, array or object."""
    return (
        F.when(variant_schema == "VOID", "null")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.isNotNull(), "number")
    )


def is_missing(value: Column) -> Column:
    """Return whether the field is absent or an explicit JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast(TEXT))


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast the value to ``data_type``. Numbers may be quoted, and any JSON value can be cast to a string."""
    text = value.cast(TEXT)
    if data_type == TEXT:
        return text
    type_pattern, value_pattern = _JSON_FORMATS[data_type]
    is_valid = F.schema_of_variant(value).rlike(rf"\A({type_pattern})") & text.rlike(
        rf"\A{value_pattern}\z"
    )
    return F.when(is_valid, text.try_cast(data_type))
