"""Version histories, point-in-time snapshots and change audits derived from the CDC log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.functions.times import instant
from ticketrail.inputs import read_dimension_changes, read_order_changes
from ticketrail.operators.changes import (
    get_current_rows,
    deletes,
    deduplicate_changes,
    get_latest_changes,
    filter_upserts,
)
from ticketrail.operators.enrich import RESTAURANTS, with_order_time
from ticketrail.operators.graphs import resolve_chains
from ticketrail.operators.joins import join_aggregate, union_all
from ticketrail.operators.ordered import (
    join_as_of,
    preceding_max,
    lead,
    with_row_number,
    previous,
    running_sum,
    with_window_measures,
)
from ticketrail.parallel import run_concurrently
from ticketrail.schemas import (
    DIMENSION_FIELDS,
    DIMENSION_TABLES,
    ORDER_FIELDS,
    POSTED_FIELDS,
)
from ticketrail.sources.tables import ORDERS, open_source
from ticketrail.storage.tables import export
from ticketrail.storage.workspace import resolve_output_dir, materialize


def order_version_history(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Return one row per order version, with its validity interval and the type of change that closed it.

    Every distinct upsert creates a version, including no-op updates, and numbering continues after a delete.
    Open versions are the current orders. Overwrites the ``order_history`` table.
    """
    changes = read_order_changes(spark, source, POSTED_FIELDS)
    versioned_changes = with_window_measures(
        deduplicate_changes(changes, ["order_id"], "committed_at", *POSTED_FIELDS).drop(
            "position"
        ),
        ["order_id"],
        ["lsn"],
        version=running_sum((~F.col("is_deleted")).cast("int")),
        next=lead(F.struct("committed_at", "is_deleted")),
    )
    versions = filter_upserts(versioned_changes).select(
        "order_id",
        "version",
        "lsn",
        *POSTED_FIELDS,
        F.col("committed_at").alias("valid_from"),
        F.col("next.committed_at").alias("valid_to"),
        F.when(F.col("next.is_deleted"), "delete")
        .when(~F.col("next.is_deleted"), "upsert")
        .alias("ended_by"),
    )
    return export(versions, f"{resolve_output_dir(spark, out)}/order_history")


def dimension_version_history(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Build SCD Type 2 histories for customers, restaurants and menu items, ignoring no-op updates.

    A version is valid from its commit time until the next version or delete is committed. Writes one history
    table per dimension, each with its own schema, and returns their union.
    """
    key = ["source_table", "id"]
    changes = read_dimension_changes(spark, source)
    changes = changes.withColumn(
        "row", F.when(~F.col("is_deleted"), F.struct(*DIMENSION_FIELDS))
    )
    deduped = deduplicate_changes(changes, key, "committed_at", "row").drop("position")
    changed = with_window_measures(
        deduped, key, ["lsn"], before=previous(F.col("row"))
    ).filter("NOT row <=> before")
    versioned_changes = with_window_measures(
        changed.drop("before"),
        key,
        ["lsn"],
        version=running_sum((~F.col("is_deleted")).cast("int")),
        next=lead(F.struct("committed_at")),
    )
    validity = {
        "valid_from": F.col("committed_at"),
        "valid_to": F.col("next.committed_at"),
        "is_current": F.isnull("next"),
    }
    versions = materialize(
        filter_upserts(versioned_changes)
        .withColumns(validity)
        .select(*key, "version", "row.*", *validity)
    )
    out = resolve_output_dir(spark, out)

    def write_history(name: str) -> DataFrame:
        columns = ["id", "version", *DIMENSION_TABLES[name].names[1:], *validity]
        table_versions = versions.filter(F.col("source_table") == name).select(*columns)
        return export(table_versions, f"{out}/{name}_history").withColumn(
            "source_table", F.lit(name)
        )

    histories = run_concurrently(
        spark, *(partial(write_history, name) for name in DIMENSION_TABLES)
    )
    return union_all(histories).select(*versions.columns)


def order_change_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return a field-level audit log of order changes, with old and new values.

    Each version is compared with the previous one, because many messages have no before image.
    """
    changes = read_order_changes(spark, source)
    changes = changes.withColumn(
        "new", F.when(~F.col("is_deleted"), F.struct(*ORDER_FIELDS))
    )
    deduped = deduplicate_changes(changes, ["order_id"], "committed_at", "new").drop(
        "position", "is_deleted"
    )
    updates = with_window_measures(
        deduped, ["order_id"], ["lsn"], old=previous(F.col("new"))
    ).filter("old != new")
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            *(
                F.col(side)[name].cast("string").alias(f"{side}_value")
                for side in ("old", "new")
            ),
        )
        for name in ORDER_FIELDS
    ]
    compared = updates.select(
        "order_id",
        "lsn",
        F.inline(F.array(*fields)),
        F.col("committed_at").alias("changed_at"),
    )
    return compared.filter("NOT old_value <=> new_value")


def orders_as_of(
    spark: SparkSession,
    source: str,
    *,
    instants: Sequence[str] = ("2025-02-03", "2025-02-17", "2025-03-10"),
) -> DataFrame:
    """Return a snapshot of the orders table just before each of the ``instants``, in one pass over the log.

    Snapshots are based on commit time, so late-arriving messages are included. Changes without a commit
    time are ignored.
    """
    changes = (
        read_order_changes(spark, source)
        .withColumn("as_of", F.explode(F.array(*map(instant, instants))))
        .filter("committed_at < as_of")
    )
    return with_order_time(
        get_current_rows(changes, ["as_of", "order_id"], "lsn", *ORDER_FIELDS)
    )


def orders_priced_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each order with its menu item's name and price as of the order time.

    The menu table only holds current prices, so this uses an as-of join on its change log. Name, price and
    ``amount`` are null if the order has no timestamp, predates the log, or references a deleted item.
    """
    tables = open_source(spark, source)
    menu_changes = read_dimension_changes(
        spark, source, ["name", "price"], ["menu_items"]
    )
    item_attributes = F.when(~F.col("is_deleted"), F.struct("name", "price")).alias(
        "offer"
    )
    item_versions = menu_changes.select(
        F.col("id").alias("menu_item_id"),
        F.col("committed_at").alias("created_at"),
        F.struct("position", item_attributes).alias("item"),
    )
    orders = tables.read(ORDERS).selectExpr(
        "id AS order_id", "menu_item_id", "quantity", "created_at"
    )
    return join_as_of(
        orders, item_versions, ["menu_item_id"], "created_at", "item"
    ).selectExpr(
        "order_id",
        "menu_item_id",
        "quantity",
        "item.offer.name AS menu_item",
        "item.offer.price AS unit_price",
        "quantity * item.offer.price AS amount",
    )


def live_orders_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Return end-of-day snapshots of the gold category counts for each day with at least one commit.

    Counts are running sums of deltas: +1 when an order enters a category and -1 when it leaves, so the cost
    does not depend on how long it stays. Every window partition has at most one row per calendar day.
    """
    tables = open_source(spark, source)
    changes = read_order_changes(spark, source, ["restaurant_id"])
    dated_changes = changes.withColumn(
        "day", F.col("committed_at").cast("date")
    ).filter("day IS NOT NULL")
    daily_changes = RESTAURANTS.attach(
        get_latest_changes(dated_changes, ["order_id", "day"], "restaurant_id"), tables
    )

    state = F.struct(
        "position", (~F.col("is_deleted")).cast("int").alias("live"), "category"
    )
    prior_days_window = (
        Window.partitionBy("order_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = materialize(
        daily_changes.withColumn("before", F.max(state).over(prior_days_window))
        .withColumn("after", F.greatest("before", state))
        .selectExpr(
            "day",
            "stack(2, after.category, after.live, before.category, -before.live) AS (category, step)",
        )
        .groupBy("day", "category")
        .agg(F.sum("step").alias("step"))
    )

    days = with_row_number(deltas.select("day").distinct(), ["day"], "day_number")
    category_window = Window.partitionBy("category").orderBy("day_number")
    next_change_day = F.lead("day_number", default=days.count() + 1).over(
        category_window
    )
    intervals = deltas.join(days, "day").select(
        "category",
        F.sum("step").over(category_window).alias("live_orders"),
        F.sequence("day_number", next_change_day - 1).alias("day_numbers"),
    )
    daily_counts = intervals.filter("live_orders > 0").withColumn(
        "day_number", F.explode("day_numbers")
    )
    return daily_counts.join(days, "day_number").select(
        "day", "category", "live_orders"
    )


def rekeyed_order_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each rekeyed order id to the order's final id.

    A primary key update appears in the log as a delete and a create with the same LSN.
    """
    changes = read_order_changes(spark, source, fields=())
    deduped = materialize(deduplicate_changes(changes, ["order_id"], "op"))
    created_ids = (
        deduped.filter("op = 'c'")
        .groupBy("lsn")
        .agg(F.max("order_id").alias("next_id"))
    )
    key_changes = join_aggregate(deletes(deduped), created_ids, "lsn")

    # Split each key change into an exit from the old id and an entry to the new id. In descending LSN order,
    # an entry's successor is the preceding exit with the lowest LSN; bitwise NOT turns that min into a max.
    key_events = key_changes.selectExpr(
        "order_id", "lsn", "stack(2, order_id, true, next_id, false) AS (id, is_exit)"
    )
    exit_lsn = preceding_max(F.when(F.col("is_exit"), F.bitwise_not("lsn")))
    entries = with_window_measures(
        key_events, ["id"], [F.desc("lsn"), "order_id"], exit_lsn=exit_lsn
    ).filter("NOT is_exit")
    successor = F.struct(
        F.col("id").alias("order_id"), F.bitwise_not("exit_lsn").alias("lsn")
    )
    links = entries.select(
        F.struct("order_id", "lsn").alias("node"),
        F.when(F.col("exit_lsn").isNotNull(), successor).alias("successor"),
        F.col("id").alias("value"),
    )
    live_ids = get_current_rows(deduped, ["order_id"]).selectExpr(
        "order_id AS last_value", "true AS is_live"
    )
    return join_aggregate(
        resolve_chains(links), live_ids, "last_value", "left"
    ).selectExpr(
        "node.*",
        "value AS next_id",
        "last_value AS final_id",
        "hops",
        "coalesce(is_live, false) AS is_live",
    )
