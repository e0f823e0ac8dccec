"""Table definitions for the order data lake, shared by the streaming writer and all readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.facets import FACETS, rank_counts
from ticketrail.schemas import (
    BRONZE_SCHEMA,
    DOCUMENT_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    PROGRESS_SCHEMA,
    SILVER_SCHEMA,
    record,
)
from ticketrail.storage.keyed import ReplicaTable
from ticketrail.storage.search_index import SearchIndex
from ticketrail.storage.tables import AppendTable, SnapshotTable


class GoldTable(SnapshotTable):
    """``total_orders`` grouped by ``label``. Nulls form their own group, and entities with the same name share one."""

    def __init__(self, spark: SparkSession, root: str, label: str):
        super().__init__(
            spark,
            f"{root}/gold/orders_by_{label}",
            record(DOCUMENT_SCHEMA[label], total_orders=LONG),
        )
        self.label = label

    def recount(self, partial_counts: DataFrame, version: int) -> None:
        """Overwrite the table with the sum of ``total_orders`` per label in ``partial_counts``."""
        counts = partial_counts.groupBy(self.label).agg(
            F.sum("total_orders").alias("total_orders")
        )
        self.overwrite(counts.filter("total_orders > 0"), version)

    def adjust(self, deltas: DataFrame, version: int) -> None:
        """Overwrite the table with its previous counts plus ``deltas``, which may be negative."""
        self.recount(
            self.read(version).unionByName(deltas.select(*self.schema.names)), version
        )

    def ranked(self) -> DataFrame:
        """Return the counts ranked in descending order, with the rank in ``place``."""
        return rank_counts(self.read(), self.label)


class Lake:
    """The data lake layers under ``root``. Each is created on first write and reads as empty until then.

    * ``bronze``: all raw messages, including malformed ones.
    * ``silver``: one enriched record for each order written by each batch.
    * ``serving``: the current document for each order, with names as of write time.
    * ``gold``: document counts by ``restaurant`` and by ``category``.
    * ``progress``: the upserted row count and serving table size for each batch.
    * ``index``: the optional search index over the serving table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.bronze = AppendTable(spark, f"{root}/bronze/orders", BRONZE_SCHEMA)
        self.silver = AppendTable(spark, f"{root}/silver/orders", SILVER_SCHEMA)
        self.serving = ReplicaTable(
            spark, f"{root}/serving/orders", DOCUMENT_SCHEMA, ["order_id"]
        )
        self.gold = {label: GoldTable(spark, root, label) for label in FACETS}
        self.progress = AppendTable(spark, f"{root}/progress", PROGRESS_SCHEMA)
        self.index = SearchIndex(spark, root)


def bronze_to_messages(bronze_df: DataFrame) -> DataFrame:
    """Convert bronze rows back to the original message schema."""
    return bronze_df.withColumn("msg_value", F.col("json").cast("binary")).select(
        *MESSAGE_SCHEMA.names
    )
