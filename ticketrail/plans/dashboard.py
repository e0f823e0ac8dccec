"""Dashboard listings and metrics computed from the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.enrich import RESTAURANTS, enrich
from ticketrail.operators.facets import (
    FACET_SIZE,
    compute_headline_metrics,
    summarize_facets,
    to_summary_document,
)
from ticketrail.operators.ordered import with_row_number
from ticketrail.sources.tables import ORDERS, TableSource, open_source, read_table
from ticketrail.storage.tables import export
from ticketrail.storage.workspace import resolve_output_dir, materialize


def order_listing(spark: SparkSession, source: str) -> DataFrame:
    """List orders inner-joined to customer, restaurant and item names, with null timestamps first, then newest.

    ``place`` is a consecutive global row number with ties broken by id, so pagination is a simple filter.
    """
    tables = open_source(spark, source)
    enriched = enrich(tables.read(ORDERS), tables, "inner")
    listing = enriched.select(
        "id",
        "customer",
        "restaurant",
        "menu_item",
        "quantity",
        "description",
        "created_at",
    )
    return with_row_number(listing, [F.desc_nulls_first("created_at"), "id"])


def restaurant_listing(
    spark: SparkSession, source: str, *, collation: str = "UTF8_BINARY"
) -> DataFrame:
    """List all restaurants sorted by name, in code point order or using a ``collation`` such as ``UNICODE``.

    Restaurants with the same name remain separate rows, ordered by id. ``place`` is the 1-based row number.
    """
    return with_row_number(
        read_table(spark, source, "restaurants"), [F.collate("name", collation), "id"]
    )


def analytics_summary(
    spark: SparkSession, source: str, out: str | None = None, *, size: int = FACET_SIZE
) -> DataFrame:
    """Return the total order count and the top restaurants and categories, and export them as one JSON document.

    Counts orders rather than quantities, and groups branches with the same name together. Orders with an unknown
    restaurant or category count toward the total but not that facet. ``pct`` is the bar width relative to the
    longest bar in its section.
    """
    summary = materialize(
        summarize_facets(_count_orders_by_restaurant(open_source(spark, source)), size)
    )
    export(
        to_summary_document(summary),
        f"{resolve_output_dir(spark, out)}/analytics_summary",
        file_format="json",
    )
    return summary


def dashboard_cards(
    spark: SparkSession, source: str, *, size: int = FACET_SIZE
) -> DataFrame:
    """Return the headline order, restaurant and category counts, both uncapped and as displayed.

    Only restaurant names and categories with at least one order are counted. The dashboard derives those two
    cards from the displayed bars, so their values are capped at ``size``.
    """
    return compute_headline_metrics(
        _count_orders_by_restaurant(open_source(spark, source)), size
    )


def order_sample(
    spark: SparkSession, source: str, *, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample orders uniformly for spot checks. Hashing the ids makes the sample independent of partitioning."""
    orders = read_table(spark, source, ORDERS).selectExpr(
        "id AS order_id", "restaurant_id", "quantity", "description"
    )
    return orders.orderBy(F.xxhash64("order_id", F.lit(seed)), "order_id").limit(size)


def _count_orders_by_restaurant(tables: TableSource) -> DataFrame:
    """Count orders per restaurant and join the restaurant attributes. Aggregating first avoids join skew."""
    return RESTAURANTS.attach(
        tables.read(ORDERS).groupBy("restaurant_id").count(), tables
    )
