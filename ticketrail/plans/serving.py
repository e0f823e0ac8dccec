"""Batch jobs that build, repair and export the keyed table of current orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.times import instant
from ticketrail.inputs import read_dimension_changes, read_order_changes
from ticketrail.operators.changes import get_latest_changes, order_state
from ticketrail.operators.enrich import (
    DIMENSIONS,
    LABEL_KEYS,
    Dimension,
    to_serving_format,
    document_json,
    order_documents,
)
from ticketrail.operators.joins import broadcast_if_small, union_all
from ticketrail.parallel import run_concurrently
from ticketrail.schemas import DOCUMENT_SCHEMA, ORDER_FIELDS, select_fields
from ticketrail.sources.tables import open_source
from ticketrail.storage.keyed import KeyedTable, ReplicaTable
from ticketrail.storage.tables import export, publish
from ticketrail.storage.workspace import resolve_output_dir, materialize

ORDER_STATE_SCHEMA = select_fields(DOCUMENT_SCHEMA, ["order_id", *ORDER_FIELDS])


def current_orders_rebuild(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Rebuild the keyed order state from all messages and publish it as a new table version.

    Log positions and delete markers are retained so that a stream can resume from the result.
    """
    state = order_state(read_order_changes(spark, source))
    published = publish(state, f"{resolve_output_dir(spark, out)}/order_state")
    return published.select(
        "order_id", "position.lsn", "position.event_ts_ms", "is_deleted", *ORDER_FIELDS
    )


def deleted_order_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return every order that was ever deleted and whether it is live again, for purging downstream stores.

    Only operation ``d`` counts as a delete; a tombstone does not. ``delete_messages`` includes redeliveries.
    """
    changes = read_order_changes(spark, source, fields=())
    orders = changes.groupBy("order_id").agg(
        F.count_if("is_deleted").alias("delete_messages"),
        F.max(F.when(F.col("is_deleted"), F.col("lsn"))).alias("last_delete_lsn"),
        (~F.max_by("is_deleted", "position")).alias("is_live"),
    )
    return orders.filter("delete_messages > 0")


def serving_merge(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    since: str = "2025-03-03",
) -> DataFrame:
    """Merge the changes committed at or after ``since`` into an orders snapshot taken at that time.

    ``action`` reports what this run did to each row: ``inserted``, ``replaced`` or ``kept``.
    """
    tables = open_source(spark, source)
    orders = ReplicaTable(
        spark,
        f"{resolve_output_dir(spark, out)}/merged_orders",
        ORDER_STATE_SCHEMA,
        ["order_id"],
    )
    orders.create_if_missing(to_serving_format(tables.read("food_orders_prior")))
    new_changes = read_order_changes(spark, source).filter(
        F.col("committed_at") >= instant(since)
    )
    applied = orders.apply(order_state(new_changes))
    actions = applied.select(
        "order_id",
        F.when(F.isnull("replaced"), "inserted").otherwise("replaced").alias("action"),
    )
    return orders.read().join(actions, "order_id", "left").fillna({"action": "kept"})


def serving_document_export(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Export every order as one flat JSON document per line, for loading into a search store.

    Nulls are written explicitly, except that a null ``created_at`` is omitted. Timestamps are ISO strings with
    second precision. The export overwrites any previous one, even for readers that access its directory
    directly. The result is read back from the exported files.
    """
    json_lines = order_documents(open_source(spark, source)).select(
        document_json().alias("document")
    )
    exported = export(
        json_lines,
        f"{resolve_output_dir(spark, out)}/order_documents",
        file_format="text",
    )
    parsed_fields = F.from_json("document", "order_id bigint, created_at string")
    return exported.select(
        F.inline(F.array(parsed_fields)),
        F.array_size(F.json_object_keys("document")).alias("field_count"),
        "document",
    )


def dimension_extract(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Extract the three dimensions from a database or directory into the lookup tables used for enrichment.

    A lookup holds only the id, the name and a restaurant's category, so no email address reaches the lake. A
    rerun overwrites the lookups.
    """
    tables, out = open_source(spark, source), resolve_output_dir(spark, out)

    def export_lookup(dimension: Dimension) -> DataFrame:
        lookup = export(dimension.lookup(tables), f"{out}/{dimension.name}_lookup")
        renamed = lookup.withColumnsRenamed({dimension.key: "id", **dimension.labels})
        return renamed.select(F.lit(dimension.name).alias("dimension"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(export_lookup, dimension) for dimension in DIMENSIONS)
        )
    )


def refresh_names(serving_table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Upsert the documents whose names are stale after dimension ``changes``, and return the field-level diff."""
    latest_changes = materialize(
        get_latest_changes(changes, ["source_table", "id"], "name", "category")
    )
    change_count = latest_changes.count()
    joined = serving_table.read()
    fresh_exprs = {}
    for dimension in DIMENSIONS:
        labels = [
            F.when(~F.col("is_deleted"), F.col(source_col)).alias(name)
            for name, source_col in dimension.labels.items()
        ]
        update_col = f"{dimension.name}_news"
        updates = latest_changes.filter(F.col("source_table") == dimension.table)
        updates = updates.select(
            F.col("id").alias(dimension.key), F.struct(*labels).alias(update_col)
        )
        joined = joined.join(
            broadcast_if_small(updates, change_count), dimension.key, "left"
        )
        fresh_exprs |= {
            name: F.nvl2(F.col(update_col), F.col(update_col)[name], F.col(name))
            for name in dimension.labels
        }

    stored_names = F.struct(*LABEL_KEYS)
    fresh_names = F.struct(*(fresh_exprs[name].alias(name) for name in LABEL_KEYS))
    stale = materialize(
        joined.select(*DOCUMENT_SCHEMA.names, fresh_names.alias("fresh")).filter(
            F.col("fresh") != stored_names
        )
    )
    if not stale.isEmpty():
        serving_table.put(stale.drop(*LABEL_KEYS).select("*", "fresh.*"))

    stack_args = ", ".join(f"'{name}', {name}, fresh.{name}" for name in LABEL_KEYS)
    unpivot_expr = (
        f"stack({len(LABEL_KEYS)}, {stack_args}) AS (field, stored_value, fresh_value)"
    )
    return stale.selectExpr("order_id", unpivot_expr).filter(
        "NOT stored_value <=> fresh_value"
    )


def stale_name_refresh(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    since: str = "2025-03-21",
) -> DataFrame:
    """Refresh the stored documents whose customer, restaurant or menu item changed at or after ``since``.

    Names are denormalized into a document at write time. This rewrites only the stale documents, and returns
    each changed field's stored and fresh value. Names from a deleted dimension row become null.
    """
    tables = open_source(spark, source)
    serving_table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, out)}/refreshed_orders",
        DOCUMENT_SCHEMA,
        ["order_id"],
    )
    serving_table.create_if_missing(order_documents(tables))
    changes = read_dimension_changes(spark, source, ["name", "category"])
    return refresh_names(
        serving_table, changes.filter(F.col("committed_at") >= instant(since))
    )
