"""Enrich orders with dimension labels to build denormalized documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.times import iso_timestamp, micros_to_timestamp, to_micros
from ticketrail.operators.joins import (
    broadcast_if_small,
    is_auto_broadcastable,
    build_key_range_filter,
)
from ticketrail.parallel import repartition_if_needed
from ticketrail.schemas import DOCUMENT_SCHEMA
from ticketrail.sources.tables import ORDERS, TableSource
from ticketrail.storage.workspace import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension table that orders reference by ``key``. ``labels`` maps document columns to source columns."""

    name: str
    table: str
    key: str
    labels: Mapping[str, str]

    def project(self, df: DataFrame) -> DataFrame:
        """Select the join key and labels from dimension rows, aliased to their document column names."""
        label_cols = [
            F.col(source_col).alias(label) for label, source_col in self.labels.items()
        ]
        return df.select(F.col("id").alias(self.key), *label_cols)

    def lookup(self, tables: TableSource) -> DataFrame:
        """Read the current dimension table and project it to its join key and labels."""
        return self.project(tables.read(self.table))

    def attach(
        self, df: DataFrame, tables: TableSource, how: str = "left"
    ) -> DataFrame:
        """Join this dimension's labels to ``df``. In a left join, a null or unmatched key gives null labels.

        Dimensions grow over time, so there is no broadcast hint. Spark broadcasts a lookup whose files are
        small; otherwise it shuffles, and splits partitions skewed by a high-volume restaurant or customer.
        """
        return df.join(self.lookup(tables), self.key, how)


CUSTOMERS = Dimension("customer", "customers", "customer_id", {"customer": "name"})
RESTAURANTS = Dimension(
    "restaurant",
    "restaurants",
    "restaurant_id",
    {"restaurant": "name", "category": "category"},
)
MENU_ITEMS = Dimension("menu_item", "menu_items", "menu_item_id", {"menu_item": "name"})
DIMENSIONS = (CUSTOMERS, RESTAURANTS, MENU_ITEMS)

# Maps each document column that comes from a dimension to its join key.
LABEL_KEYS = {
    label: dimension.key for dimension in DIMENSIONS for label in dimension.labels
}


def enrich(orders: DataFrame, tables: TableSource, how: str = "left") -> DataFrame:
    """Join each dimension's labels on its own key. Menu items match regardless of which restaurant owns them."""
    for dimension in DIMENSIONS:
        orders = dimension.attach(orders, tables, how)
    return orders


def enrich_batch(
    orders: DataFrame, tables: TableSource, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Enrich a micro-batch like :func:`enrich`, prefiltering large dimensions so only referenced rows are shuffled."""
    lookups = {dimension.key: dimension.lookup(tables) for dimension in dimensions}
    if large_lookup_keys := [
        key for key, lookup in lookups.items() if not is_auto_broadcastable(lookup)
    ]:
        orders = materialize(orders)
        batch_size = orders.count()
        for key in large_lookup_keys:
            batch_keys = broadcast_if_small(orders.select(key), batch_size)
            lookups[key] = (
                lookups[key]
                .filter(build_key_range_filter(orders, key))
                .join(batch_keys, key, "left_semi")
            )
    for key, lookup in lookups.items():
        orders = orders.join(lookup, key, "left")
    return orders


def with_order_time(changes: DataFrame) -> DataFrame:
    """Convert ``created_at`` from epoch microseconds to a timestamp with second precision."""
    return changes.withColumn("created_at", micros_to_timestamp(F.col("created_at")))


def to_serving_format(orders: DataFrame) -> DataFrame:
    """Convert orders table rows to match the streaming output: ``order_id`` and second-precision ``created_at``."""
    micros_df = orders.withColumn("created_at", to_micros(F.col("created_at")))
    return with_order_time(micros_df).withColumnRenamed("id", "order_id")


def order_documents(tables: TableSource) -> DataFrame:
    """Build one enriched document per row of the orders table."""
    return enrich(
        to_serving_format(repartition_if_needed(tables.read(ORDERS))), tables
    ).select(*DOCUMENT_SCHEMA.names)


def document_json() -> Column:
    """Serialize a document as single-line JSON. Null fields are included, except for a null ``created_at``."""
    fields = [name for name in DOCUMENT_SCHEMA.names if name != "created_at"]
    created_at = iso_timestamp(F.col("created_at")).alias("created_at")
    json_options = {"ignoreNullFields": "false"}
    json_without_timestamp = F.to_json(F.struct(*fields), json_options)
    json_with_timestamp = F.to_json(F.struct(*fields, created_at), json_options)
    return F.when(F.isnull("created_at"), json_without_timestamp).otherwise(
        json_with_timestamp
    )
