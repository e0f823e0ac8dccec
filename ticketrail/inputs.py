"""Shared job inputs: readers for stored topics and for orders to be tokenized."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketrail.operators.changes import parse_dimension_changes, order_changes
from ticketrail.parallel import repartition_if_needed
from ticketrail.schemas import DIMENSION_FIELDS, DIMENSION_TABLES, ORDER_FIELDS
from ticketrail.sources.tables import ORDERS, read_table


def read_order_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read the stored order topic, repartitioning if needed so parsing uses all cores."""
    return repartition_if_needed(read_table(spark, source, "order_messages"))


def read_dimension_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read the stored dimension topics, repartitioning if needed so parsing uses all cores."""
    return repartition_if_needed(read_table(spark, source, "dimension_messages"))


def read_order_changes(
    spark: SparkSession, source: str, fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Read change events from the stored order topic, parsing only the given ``fields``."""
    return order_changes(read_order_messages(spark, source), fields)


def read_dimension_changes(
    spark: SparkSession,
    source: str,
    fields: Sequence[str] = DIMENSION_FIELDS,
    tables: Sequence[str] = tuple(DIMENSION_TABLES),
) -> DataFrame:
    """Read change events from the stored topics of the dimension ``tables``, parsing only the given ``fields``."""
    return parse_dimension_changes(
        read_dimension_messages(spark, source), fields, tables
    )


def read_order_texts(spark: SparkSession, source: str) -> DataFrame:
    """Read orders keyed by ``order_id``, repartitioning if needed so tokenizing descriptions uses all cores."""
    return repartition_if_needed(read_table(spark, source, ORDERS)).withColumnRenamed(
        "id", "order_id"
    )
