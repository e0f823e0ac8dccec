"""Bulk validation of the source database's constraints: column rules, primary keys and foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.functions.json_values import is_missing, cast_json_value
from ticketrail.operators.joins import join_aggregate
from ticketrail.operators.parsing import with_json_object
from ticketrail.schemas import ANY_JSON, record
from ticketrail.storage.workspace import materialize

OK = "ok"
MALFORMED = "malformed"
LOADED = "loaded"


@dataclass(frozen=True)
class ColumnRule:
    """A column's constraints beyond its data type, and the ``status`` assigned to rows that violate them."""

    column: str
    status: str
    required: bool = False
    max_length: int | None = None


_ID_RULE = ColumnRule("id", "bad_id", required=True)

# NOT NULL and length constraints of the source tables, in validation order.
TABLE_RULES = {
    "customers": (
        _ID_RULE,
        ColumnRule("name", "bad_name", required=True, max_length=100),
        ColumnRule("email", "bad_email", max_length=150),
    ),
    "restaurants": (
        _ID_RULE,
        ColumnRule("name", "bad_name", required=True, max_length=150),
        ColumnRule("category", "bad_category", max_length=100),
    ),
    "menu_items": (
        _ID_RULE,
        ColumnRule("name", "bad_name", required=True, max_length=150),
        ColumnRule("restaurant_id", "bad_restaurant_id"),
        ColumnRule("price", "bad_price", required=True),
    ),
    "orders": (
        _ID_RULE,
        ColumnRule("customer_id", "bad_reference"),
        ColumnRule("restaurant_id", "bad_reference"),
        ColumnRule("menu_item_id", "bad_reference"),
        ColumnRule("quantity", "bad_quantity", required=True),
        ColumnRule("created_at", "bad_created_at"),
    ),
}

# (child table, foreign key column, parent table whose id it references)
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("orders", "restaurant_id", "restaurants"),
    ("orders", "menu_item_id", "menu_items"),
    ("menu_items", "restaurant_id", "restaurants"),
)


def with_raw_fields(
    df: DataFrame, json_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse ``field_names`` from the JSON object in ``json_col`` into a ``written`` struct of untyped values."""
    return with_json_object(
        df, "written", json_col, record(**dict.fromkeys(field_names, ANY_JSON))
    )


def validate_columns(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    rules: Sequence[ColumnRule],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse JSON rows into the columns of ``schema`` and set ``status`` from the first violated rule.

    Defaults apply only to omitted fields, not to explicit nulls. All ``schema`` columns are null in
    rows whose status is not ``ok``.
    """
    raw_values = {field.name: F.col(f"written.{field.name}") for field in schema}
    typed_values = {
        field.name: cast_json_value(raw_values[field.name], field.dataType)
        for field in schema
    }
    for name, default in (defaults or {}).items():
        typed_values[name] = F.when(raw_values[name].isNull(), default).otherwise(
            typed_values[name]
        )

    status = F.when(F.isnull("written"), MALFORMED)
    for rule in rules:
        is_violated = F.isnull(rule.column)
        if not rule.required:
            is_violated &= ~is_missing(raw_values[rule.column])
        if rule.max_length is not None:
            is_violated |= F.length(rule.column) > rule.max_length
        status = status.when(is_violated, rule.status)

    return (
        with_raw_fields(df, json_col, schema.names)
        .withColumns(typed_values)
        .withColumn("status", status.otherwise(OK))
        .withColumns(
            {name: F.when(F.col("status") == OK, F.col(name)) for name in schema.names}
        )
        .drop("written")
    )


def find_key_conflicts(staged_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the staged ids that are null, already in ``existing_df``, or duplicated.

    Both DataFrames have ``target_table`` and ``id``; staged rows also have a unique ``row_id``.
    """
    key_cols = ["target_table", "id"]
    key_counts = staged_df.groupBy(*key_cols).agg(
        F.count("*").alias("staged"), F.min("row_id").alias("first_row_id")
    )
    reason = (
        F.when(F.isnull("id"), "null_key")
        .when(F.col("taken"), "taken")
        .when(F.col("staged") > 1, "repeated")
    )
    return (
        key_counts.join(existing_df.withColumn("taken", F.lit(True)), key_cols, "left")
        .select(*key_cols, reason.alias("problem"), "staged", "first_row_id")
        .filter("problem IS NOT NULL")
    )


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the child rows whose non-null ``foreign_key`` has no matching parent."""
    parent_ids = parent_df.select(F.col("id").alias(foreign_key))
    return child_df.filter(F.col(foreign_key).isNotNull()).join(
        parent_ids, foreign_key, "left_anti"
    )


def assign_load_status(
    df: DataFrame, existing_df: DataFrame, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Set ``status`` on rows from :func:`validate_columns` to the outcome of inserting them in ``row_id`` order.

    ``existing_df`` is the target table, and ``parent_tables`` maps each foreign key column to the table it references.
    """
    is_orphan = F.lit(False)
    for fk_col, parent_df in parent_tables.items():
        df = df.join(
            parent_df.selectExpr(f"id AS {fk_col}", f"true AS has_{fk_col}"),
            fk_col,
            "left",
        )
        is_orphan |= F.col(fk_col).isNotNull() & F.isnull(f"has_{fk_col}")
    df = materialize(df.withColumn("orphaned", is_orphan))
    first_rows = (
        df.filter(f"status = '{OK}' AND NOT orphaned")
        .groupBy("id")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    status = (
        F.when(F.col("status") != OK, "invalid")
        .when(F.expr("taken OR first_row_id < row_id"), "duplicate_key")
        .when(F.col("orphaned"), "missing_parent")
        .otherwise(LOADED)
    )
    existing_ids = existing_df.selectExpr("id", "true AS taken")
    return (
        join_aggregate(df, first_rows, "id", "left")
        .join(existing_ids, "id", "left")
        .withColumn("status", status)
    )
