"""Parsing of untrusted JSON strings."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ticketrail.schemas import BOOLEAN, TEXT, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# The field name is random so that input cannot spoof the JSON wrapper.
_SENTINEL = f"_{secrets.token_hex(6)}"


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: StructType
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null if it is not a single well-formed JSON object.

    A field with a type mismatch becomes null without affecting the other fields.

    ``from_json`` alone ignores trailing content and does not distinguish type mismatches from syntax errors.
    The input is therefore wrapped in an array whose second element must be a sentinel, and the few rows
    flagged as corrupt are parsed again to check only their syntax.
    """
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"{_SENTINEL}":true}}],"ended":true}}'
    wrapped_json = F.expr(f"concat('{prefix}', string({json_col}), '{suffix}')")
    wrapper_schema = record(
        **{_SENTINEL: ArrayType(record(*schema, **{_SENTINEL: BOOLEAN}))}, damaged=TEXT
    )
    array_col = f"_frame.{_SENTINEL}"
    parsed_value = F.expr(
        f"if(get({array_col}, 1).{_SENTINEL}, array({array_col}[0]), NULL)"
    )
    is_valid_json = F.from_json(
        "_frame.damaged", record(ended=BOOLEAN), _STRICT_JSON_OPTIONS
    )["ended"]
    return (
        df.withColumn(
            "_frame", F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            output_col, F.when(F.isnull("_frame.damaged") | is_valid_json, parsed_value)
        )
        # The generator blocks predicate pushdown, which would duplicate the parsing in each filter.
        .withColumn(output_col, F.explode_outer(output_col))
        .withColumn(output_col, F.col(output_col).dropFields(_SENTINEL))
        .drop("_frame")
    )
