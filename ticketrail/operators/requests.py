"""Validation of order requests against the API rules and the stricter order form rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.json_values import is_missing, json_string, cast_json_value
from ticketrail.functions.text import trim_input
from ticketrail.operators.constraints import MALFORMED, with_raw_fields
from ticketrail.operators.enrich import DIMENSIONS
from ticketrail.operators.joins import union_all
from ticketrail.operators.ordered import with_row_number
from ticketrail.schemas import ORDER_SCHEMA, POSTED_FIELDS
from ticketrail.sources.tables import TableSource
from ticketrail.storage.workspace import materialize

ACCEPTED = "accepted"

_NUMERIC_FIELDS = tuple(name for name in POSTED_FIELDS if name != "description")


def _with_posted_fields(requests: DataFrame) -> DataFrame:
    """Add the posted fields as raw values in ``written`` and as typed columns, null on a type mismatch."""
    fields = {
        name: cast_json_value(F.col(f"written.{name}"), ORDER_SCHEMA[name].dataType)
        for name in _NUMERIC_FIELDS
    }
    fields["description"] = json_string(F.col("written.description"))
    return with_raw_fields(requests, "body", POSTED_FIELDS).withColumns(fields)


def _deduplicate_requests(validated: DataFrame) -> DataFrame:
    """Return one row per ``request_id``. Rows with the same id are identical, so ``distinct`` is sufficient."""
    return validated.drop("written").distinct()


def validate_requests(requests: DataFrame, tables: TableSource) -> DataFrame:
    """Deduplicate requests and add the ``status`` that the API and database would return.

    A valid request has four integers and a string, and its three foreign keys must exist. A zero or negative
    quantity, a blank description and an item from another restaurant are all accepted.
    """
    has_null_field = F.expr(" OR ".join(f"{name} IS NULL" for name in POSTED_FIELDS))
    rejection_reason = F.when(F.isnull("written"), MALFORMED).when(
        has_null_field, "invalid_field"
    )
    validated = _deduplicate_requests(
        _with_posted_fields(requests).withColumn("status", rejection_reason)
    )
    for dimension in DIMENSIONS:
        dimension_ids = tables.read(dimension.table).select(
            F.col("id").alias("known_id")
        )
        foreign_key_error = F.when(F.isnull("known_id"), f"unknown_{dimension.name}")
        validated = (
            validated.join(
                dimension_ids, F.col(dimension.key) == F.col("known_id"), "left"
            )
            .withColumn("status", F.coalesce("status", foreign_key_error))
            .drop("known_id")
        )
    return validated.withColumn("status", F.coalesce("status", F.lit(ACCEPTED)))


def assign_ids(validated: DataFrame, last_id: int) -> DataFrame:
    """Convert accepted requests to orders with consecutive ids after ``last_id``, in arrival order.

    Rejected requests have null order fields and are the only rows that retain ``body``.
    """
    requests = materialize(validated)
    is_accepted = F.col("status") == ACCEPTED
    numbered = with_row_number(
        requests.filter(is_accepted).drop("body"), ["received_at", "request_id"]
    )
    orders = numbered.withColumns(
        {"created_at": F.col("received_at"), "order_id": F.col("place") + last_id}
    )
    return union_all(
        [orders.drop("place"), requests.filter(~is_accepted).drop(*POSTED_FIELDS)]
    )


def validate_order_form(requests: DataFrame) -> DataFrame:
    """Add the form's per-field validation errors as ``problems``, and trim the description."""

    def build_error(field: str, reason: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), reason.alias("problem"))

    def check_required(field: str) -> Column:
        return F.when(is_missing(F.col(f"written.{field}")), "missing")

    trimmed = trim_input(F.col("description"))
    reasons = {
        name: check_required(name)
        .when(F.isnull(name), "not_integer")
        .when(F.col(name) == 0, "zero")
        for name in _NUMERIC_FIELDS
    }
    reasons["description"] = (
        check_required("description")
        .when(F.isnull("description"), "not_text")
        .when(trimmed.isNull(), "blank")
    )
    field_errors = F.filter(
        F.array(*map(build_error, reasons, reasons.values())),
        lambda e: e["problem"].isNotNull(),
    )
    errors = F.when(
        F.isnull("written"), F.array(build_error("body", F.lit(MALFORMED)))
    ).otherwise(field_errors)
    return _deduplicate_requests(
        _with_posted_fields(requests).withColumns(
            {"problems": errors, "description": trimmed}
        )
    )
