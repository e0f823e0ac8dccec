"""Replication streams: a deduplicated change log, dimension replicas, and up-to-date order documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.changes import (
    parse_dimension_changes,
    deduplicate_changes,
    get_latest_changes,
    order_changes,
    order_state,
)
from ticketrail.operators.enrich import DIMENSIONS, Dimension, enrich
from ticketrail.operators.envelope import TOPIC_PREFIX, require_topic
from ticketrail.operators.joins import join_aggregate, union_all
from ticketrail.parallel import run_concurrently, repartition_if_needed
from ticketrail.schemas import (
    DIMENSION_FIELDS,
    DIMENSION_TABLES,
    DOCUMENT_SCHEMA,
    LONG,
    ORDER_SCHEMA,
    ORDER_FIELDS,
    POSTED_FIELDS,
    TEXT,
    TIME,
    record,
    select_fields,
)
from ticketrail.sources.streams import read_table_stream
from ticketrail.storage.keyed import KeyedTable, ReplicaTable
from ticketrail.storage.lake import Lake
from ticketrail.storage.workspace import materialize
from ticketrail.streaming.job import StreamJob


class ChangeDeduplicator(StreamJob):
    """Maintains a deduplicated table of order changes, regardless of how far apart duplicates arrive."""

    # Columns stored per change: order fields from the message, plus any columns that label() adds.
    fields: tuple[str, ...] = POSTED_FIELDS
    labels = record()

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        base_schema = record(order_id=LONG, lsn=LONG, op=TEXT, committed_at=TIME)
        schema = record(
            *base_schema, *select_fields(ORDER_SCHEMA, self.fields), *self.labels
        )
        self.changes = ReplicaTable(
            spark, f"{self.root}/order_changes", schema, ["order_id", "lsn"]
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.record(batch, version)

    def record(self, batch: DataFrame, version: int) -> DataFrame:
        """Upsert the batch's changes and return the added rows (``sign`` 1) and superseded duplicates (-1)."""
        parsed_changes = order_changes(repartition_if_needed(batch), self.fields)
        changes = deduplicate_changes(
            parsed_changes, ["order_id"], "op", "committed_at", *self.fields
        )
        # This table stores delete events as regular rows, not as delete markers.
        rows = self.label(changes).withColumn("is_deleted", F.lit(False))
        return self.changes.signed(self.changes.apply(rows, version))

    def label(self, changes: DataFrame) -> DataFrame:
        """Add the columns named in ``labels``."""
        return changes


class DimensionMirror(StreamJob):
    """Replicates customers, restaurants and menu items from their topics into one typed table each."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        prefix: str = TOPIC_PREFIX,
    ):
        super().__init__(spark, root)
        self.prefix = prefix
        self.dimensions = {
            name: ReplicaTable(
                spark, f"{self.root}/{name}", record(*schema, lsn=LONG), ["id"]
            )
            for name, schema in DIMENSION_TABLES.items()
        }

    def process(self, batch: DataFrame, version: int) -> None:
        self.mirror(batch, version)

    def mirror(self, messages: DataFrame, version: int) -> dict[str, DataFrame]:
        """Apply the messages to the replicas and return the applied changes for each affected table."""
        changes = parse_dimension_changes(
            require_topic(repartition_if_needed(messages)), prefix=self.prefix
        )
        latest_changes = materialize(
            get_latest_changes(
                changes, ["source_table", "id"], "lsn", *DIMENSION_FIELDS
            )
        )

        def apply_table_changes(name: str) -> tuple[str, DataFrame]:
            table_changes = latest_changes.filter(F.col("source_table") == name)
            return name, self.dimensions[name].apply(
                table_changes, version, pinned=True
            )

        changed_tables = (
            latest_changes.select("source_table").distinct().take(len(self.dimensions))
        )
        return dict(
            run_concurrently(
                self.spark,
                *(partial(apply_table_changes, name) for (name,) in changed_tables),
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read the current state of a dimension. This lets other jobs use this job as a table source for enrichment."""
        return self.dimensions[name].read()


class FreshNamesServing(DimensionMirror):
    """Maintains order documents from the order and dimension topics, keeping names in sync with the dimensions.

    Each batch rewrites only the orders it changes and the orders that reference a renamed dimension row.
    The latter are found through one reverse index per dimension, which maps each id to all orders that
    have ever referenced it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        prefix: str = TOPIC_PREFIX,
    ):
        super().__init__(spark, root, prefix=prefix)
        self.serving = Lake(spark, self.root).serving
        self.referrers = {}
        for dimension in DIMENSIONS:
            index_schema = select_fields(DOCUMENT_SCHEMA, [dimension.key, "order_id"])
            self.referrers[dimension.key] = KeyedTable(
                spark,
                f"{self.root}/{dimension.name}_orders",
                index_schema,
                index_schema.names,
            )

    @staticmethod
    def combine(orders: DataFrame, dimensions: DataFrame) -> DataFrame:
        """Union both streams into this job's input, so they share micro-batches and a checkpoint."""
        return orders.withColumn("is_order", F.lit(True)).unionByName(
            dimensions.withColumn("is_order", F.lit(False))
        )

    def process(self, batch: DataFrame, version: int) -> None:
        dimension_changes, orders = run_concurrently(
            self.spark,
            lambda: self.mirror(batch.filter("NOT is_order"), version),
            lambda: materialize(
                order_state(
                    order_changes(repartition_if_needed(batch.filter("is_order")))
                )
            ),
        )
        index_updates = [
            partial(table.put, orders.dropna(subset=key), version)
            for key, table in self.referrers.items()
        ]
        run_concurrently(self.spark, *index_updates)
        if not self.serving.segments(version):
            self.serving.put(enrich(orders, self), version)
            return
        orders = self._with_renamed_orders(orders, dimension_changes, version)
        documents = orders
        for dimension in DIMENSIONS:
            lookup_keys = orders.select(F.col(dimension.key).alias("id")).distinct()
            labels = dimension.project(
                self.dimensions[dimension.table].lookup(lookup_keys)
            )
            documents = join_aggregate(documents, labels, dimension.key, "left")
        self.serving.put(documents, version)

    def _with_renamed_orders(
        self, orders: DataFrame, dimension_changes: dict[str, DataFrame], version: int
    ) -> DataFrame:
        """Return the latest state of the batch's ``orders`` and of all orders affected by ``dimension_changes``."""
        affected_ids = orders.select("order_id")
        for dimension in DIMENSIONS:
            if dimension.table in dimension_changes:
                relabelled_keys = _get_relabelled_keys(
                    dimension, dimension_changes[dimension.table]
                )
                affected_ids = affected_ids.union(
                    self.referrers[dimension.key]
                    .lookup(relabelled_keys, version)
                    .select("order_id")
                )
        stored_orders = self.serving.stored(
            materialize(affected_ids.distinct()), version
        ).select(*orders.columns)
        return materialize(
            get_latest_changes(
                orders.unionByName(stored_orders), ["order_id"], *ORDER_FIELDS
            )
        )


def change_dedup_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream the at-least-once order topic into a table that has each source change exactly once.

    Duplicates share an order id and ``lsn`` but may have different payloads. The last one in log order is kept.
    """
    return (
        ChangeDeduplicator(spark, out)
        .run_to_end(read_table_stream(spark, source, "order_messages"))
        .changes.read()
    )


def dimension_tables_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream the dimension topics into replicas of the three tables and return their union.

    Messages are routed to tables by topic, and other topics are ignored. Prices are decoded, and an older
    change that arrives late never restores a deleted row.
    """
    job = DimensionMirror(spark, out).run_to_end(
        read_table_stream(spark, source, "dimension_messages")
    )
    replicas = [
        job.read(name).withColumn("source_table", F.lit(name))
        for name in DIMENSION_TABLES
    ]
    all_dimensions = union_all(replicas)
    return all_dimensions.select("source_table", "id", "lsn", *DIMENSION_FIELDS)


def fresh_names_serving_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream orders and dimensions together into documents whose names stay up to date.

    Renames and late-arriving dimension rows propagate to every document that references them, regardless
    of how the two streams interleave.
    """
    streams = [
        read_table_stream(spark, source, name)
        for name in ("order_messages", "dimension_messages")
    ]
    job = FreshNamesServing(spark, out).run_to_end(FreshNamesServing.combine(*streams))
    return job.serving.read().drop("description", "created_at")


def _get_relabelled_keys(dimension: Dimension, applied_changes: DataFrame) -> DataFrame:
    """Return the keys whose labels changed in ``applied_changes``, ignoring other columns such as price or email."""
    labels_unchanged = " AND ".join(
        f"{column} <=> replaced.{column}" for column in dimension.labels.values()
    )
    return applied_changes.filter(f"NOT ({labels_unchanged})").select(
        F.col("id").alias(dimension.key)
    )
