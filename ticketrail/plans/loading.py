"""Bulk loads and batch checks of the integrity constraints that the source database enforces per row."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.json_values import cast_json_value
from ticketrail.operators.constraints import (
    FOREIGN_KEYS,
    LOADED,
    OK,
    TABLE_RULES,
    assign_load_status,
    validate_columns,
    find_key_conflicts,
    find_orphans,
    with_raw_fields,
)
from ticketrail.operators.joins import union_all
from ticketrail.parallel import run_concurrently
from ticketrail.schemas import (
    DIMENSION_TABLES,
    LONG,
    ORDER_FIELDS,
    SOURCE_TABLES,
    STAGED_ROW_SCHEMA,
    TEXT,
    record,
)
from ticketrail.sources.tables import LAKE_NAMES, ORDERS, TableSource, open_source
from ticketrail.storage.tables import AppendTable, publish_all
from ticketrail.storage.workspace import resolve_output_dir, materialize

DEFAULT_QUANTITY = 1
_LOAD_ORDER = (("customers", "restaurants"), ("menu_items",), ("orders",))


def staged_dimension_load(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Load valid staged customers, restaurants and menu items, and quarantine invalid rows.

    ``status`` is ``ok``, ``malformed`` or names the first column that is missing, too long or of the wrong
    type. Prices are rounded to cents. Keys are checked separately by the primary and foreign key violation jobs.
    """
    tables = open_source(spark, source)
    out = resolve_output_dir(spark, out)
    validated = materialize(
        union_all(
            _validate_staged_rows(_read_staged_rows(tables, name), name)
            for name in DIMENSION_TABLES
        )
    )
    loaded_tables = {
        f"loaded_{name}": _select_valid_rows(validated, name)
        for name in DIMENSION_TABLES
    }
    publish_all(
        out, **loaded_tables, rejected_dimension_rows=_select_invalid_rows(validated)
    )
    return validated.select("row_id", "target_table", "status", "id", "name", "price")


def staged_order_load(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Load valid staged orders, applying column defaults to omitted fields, and quarantine invalid rows.

    ``quantity`` defaults to 1 and ``created_at`` to the staging time, but an explicit null stays null, as in
    the database. ``status`` is ``ok``, ``malformed`` or the first rule that the row violates.
    """
    out = resolve_output_dir(spark, out)
    validated = materialize(
        _validate_staged_rows(
            _read_staged_rows(open_source(spark, source), "orders"), "orders"
        )
    )
    publish_all(
        out,
        loaded_orders=_select_valid_rows(validated, "orders"),
        rejected_order_rows=_select_invalid_rows(validated),
    )
    return validated.select(
        "row_id", "status", F.col("id").alias("order_id"), *ORDER_FIELDS
    )


def staged_database_load(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Load staged rows into copies of all four tables in dependency order, enforcing every schema constraint.

    ``status`` is the first match among ``invalid``, ``duplicate_key`` (the id exists already or is loaded from a
    lower ``row_id``), ``missing_parent`` and ``loaded``. Rejected rows neither satisfy a foreign key nor reserve an
    id, and are quarantined with their JSON. Each row is processed once, so reruns load only newly staged rows.
    """
    tables, out = open_source(spark, source), resolve_output_dir(spark, out)
    targets = {
        name: AppendTable(spark, f"{out}/{name}", schema)
        for name, schema in SOURCE_TABLES.items()
    }

    def load_table(name: str) -> DataFrame:
        target = targets[name]
        quarantine_schema = record(*STAGED_ROW_SCHEMA, status=TEXT)
        ledger = AppendTable(
            spark, f"{out}/{name}_decisions", record(*quarantine_schema, *target.schema)
        )
        quarantine = AppendTable(spark, f"{out}/{name}_quarantine", quarantine_schema)

        def apply_decisions(version: int) -> None:
            target.append(
                ledger.read_version(version).filter(F.col("status") == LOADED), version
            )
            quarantine.append(
                ledger.read_version(version).filter(F.col("status") != LOADED), version
            )

        target.append(tables.read(LAKE_NAMES[name]), 0)
        # The ledger is a write-ahead log: replay its last version in case a run failed before applying it.
        if last_version := ledger.version() or 0:
            apply_decisions(last_version)
        pending = _read_staged_rows(tables, name).join(
            ledger.read(), "row_id", "left_anti"
        )
        parents = {
            column: targets[parent].read()
            for child, column, parent in FOREIGN_KEYS
            if child == name
        }
        ledger.append(
            assign_load_status(
                _validate_staged_rows(pending, name), target.read(), parents
            ),
            last_version + 1,
        )
        apply_decisions(last_version + 1)
        return ledger.read().select("row_id", "target_table", "status", "id")

    reports_by_level = [
        run_concurrently(spark, *(partial(load_table, name) for name in level))
        for level in _LOAD_ORDER
    ]
    return union_all(report for reports in reports_by_level for report in reports)


def primary_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find staged primary keys that are missing, already in the target table, or duplicated in staging.

    Returns one row per target table and id, with the ``staged`` row count and the first staged row. Rows
    that are not JSON objects are left to the load jobs.
    """
    tables = open_source(spark, source)
    parsed = with_raw_fields(
        _read_staged_rows(tables, *SOURCE_TABLES), "row_json", ["id"]
    ).filter("written IS NOT NULL")
    existing = [
        tables.read(LAKE_NAMES[name]).select(F.lit(name).alias("target_table"), "id")
        for name in SOURCE_TABLES
    ]
    return find_key_conflicts(
        parsed.withColumn("id", cast_json_value(F.col("written.id"), LONG)),
        union_all(existing),
    )


def foreign_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned rows, reporting each once per violated foreign key.

    The tables are snapshotted at different times, so the database's referential integrity is not guaranteed.
    A null foreign key is not a violation.
    """
    tables = open_source(spark, source)
    violations = [
        find_orphans(
            tables.read(LAKE_NAMES[child]), column, tables.read(parent)
        ).select(
            F.lit(LAKE_NAMES[child]).alias("child_table"),
            F.col("id").alias("child_id"),
            F.lit(column).alias("fk_column"),
            F.col(column).alias("missing_id"),
        )
        for child, column, parent in FOREIGN_KEYS
    ]
    return union_all(violations)


def wrong_menu_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find orders whose menu item belongs to a different restaurant, which no constraint prevents.

    Restaurants are compared by id, so branches of the same chain are distinct. An order is excluded if either
    restaurant id is null or the item is unknown.
    """
    tables = open_source(spark, source)
    item_owners = tables.read("menu_items").selectExpr(
        "id AS menu_item_id", "restaurant_id AS owner_id"
    )
    restaurant_names = tables.read("restaurants").select("id", "name")
    return (
        tables.read(ORDERS)
        .join(item_owners, "menu_item_id")
        .filter("restaurant_id != owner_id")
        .join(
            restaurant_names.toDF("restaurant_id", "restaurant"),
            "restaurant_id",
            "left",
        )
        .join(restaurant_names.toDF("owner_id", "owner"), "owner_id", "left")
        .selectExpr(
            "id AS order_id",
            "menu_item_id",
            "restaurant_id",
            "restaurant",
            "owner_id",
            "owner",
        )
    )


def _read_staged_rows(tables: TableSource, *targets: str) -> DataFrame:
    """Read and deduplicate the rows staged for ``targets``."""
    return (
        tables.read("staged_rows")
        .filter(F.col("target_table").isin(*targets))
        .distinct()
    )


def _validate_staged_rows(staged: DataFrame, target: str) -> DataFrame:
    """Parse ``staged`` rows into the ``target`` schema, apply its defaults, and add a validation ``status``."""
    defaults = (
        {"quantity": F.lit(DEFAULT_QUANTITY), "created_at": F.col("staged_at")}
        if target == "orders"
        else {}
    )
    return validate_columns(
        staged, "row_json", SOURCE_TABLES[target], TABLE_RULES[target], defaults
    )


def _select_valid_rows(validated: DataFrame, target: str) -> DataFrame:
    """Return the valid rows for table ``target``, projected to its schema."""
    is_valid_for_target = (F.col("target_table") == target) & (F.col("status") == OK)
    return validated.filter(is_valid_for_target).select(*SOURCE_TABLES[target].names)


def _select_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original staging columns and ``status``."""
    return validated.filter(F.col("status") != OK).select(
        *STAGED_ROW_SCHEMA.names, "status"
    )
