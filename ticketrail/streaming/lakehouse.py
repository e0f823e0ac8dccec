"""The main streaming job: raw order messages to bronze, silver, a serving table and gold."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.changes import (
    compute_net_changes,
    order_changes,
    upserted_orders,
    filter_upserts,
)
from ticketrail.operators.enrich import enrich, enrich_batch, with_order_time
from ticketrail.operators.envelope import (
    ImageRule,
    decode_message_value,
    with_ingest_time,
)
from ticketrail.operators.facets import FACETS
from ticketrail.operators.joins import union_all
from ticketrail.parallel import run_concurrently, repartition_if_needed
from ticketrail.schemas import ORDER_FIELDS
from ticketrail.sources.streams import read_table_stream
from ticketrail.sources.tables import TableSource, open_source
from ticketrail.storage.lake import GoldTable, Lake, bronze_to_messages
from ticketrail.storage.workspace import materialize
from ticketrail.streaming.job import StreamJob

log = logging.getLogger(__name__)


class BronzeIngest(StreamJob):
    """Ingests every message into bronze before parsing, including malformed ones."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.lake = Lake(spark, self.root)

    def process(self, batch: DataFrame, version: int) -> None:
        self.land(batch, version)

    def land(self, batch: DataFrame, version: int) -> DataFrame:
        """Append the batch to bronze and return the persisted copy, so the broker is read only once."""
        return bronze_to_messages(
            self.lake.bronze.append(
                with_ingest_time(decode_message_value(batch)), version
            )
        )


class OrderLakehouse(BronzeIngest):
    """Updates all layers of the :class:`~ticketrail.storage.lake.Lake` from the order topic.

    Names are looked up in ``tables``, which are re-read for each batch. ``image`` controls whether an
    update can set a field to null; see :func:`~ticketrail.operators.envelope.flatten_change`.

    By default the result is independent of batch boundaries and arrival order. Two flags enable the
    simpler behaviour of a store without log positions: ``by_arrival`` applies batches in arrival
    order, deletes before upserts, and ``gold_per_batch`` counts only the orders in the latest
    batch. These flags must not change once a lake has been started.

    With ``indexed``, each batch also updates the lake's search index. This can be enabled at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        tables: TableSource,
        *,
        image: ImageRule = "field",
        by_arrival: bool = False,
        gold_per_batch: bool = False,
        indexed: bool = False,
    ):
        super().__init__(spark, root)
        self.tables = tables
        self.image = image
        self.by_arrival = by_arrival
        self.gold_per_batch = gold_per_batch
        self.indexed = indexed

    def bootstrap(self, state: DataFrame) -> None:
        """Initialise serving and gold from a rebuilt order state, including log positions and delete markers."""
        if self.lake.bronze.exists():
            raise RuntimeError(f"The stream under {self.root} has already started")
        applied_changes = self.lake.serving.apply(enrich(state, self.tables), 0)
        self.write_gold(filter_upserts(applied_changes), applied_changes, 0)

    def process(self, batch: DataFrame, version: int) -> None:
        changes = order_changes(
            repartition_if_needed(self.land(batch, version)), image=self.image
        )
        # Reduce to one row per order before joining, so a frequently updated order is joined only once.
        net_changes = compute_net_changes(
            changes, ["order_id"], "event_ts_ms", *ORDER_FIELDS
        )
        orders = materialize(enrich_batch(with_order_time(net_changes), self.tables))
        if orders.isEmpty():
            return
        final_changes = self._final_changes(orders)
        silver_rows, applied_changes = run_concurrently(
            self.spark,
            lambda: self.lake.silver.append(upserted_orders(orders), version),
            lambda: self.lake.serving.apply(
                final_changes,
                version,
                by_arrival=self.by_arrival,
                pinned=True,
                recall=FACETS,
            ),
        )
        self.write_gold(silver_rows, applied_changes, version)
        if self.indexed:
            self.lake.index.follow(self.lake.serving)

    def write_gold(
        self, silver_rows: DataFrame, applied_changes: DataFrame, version: int
    ) -> None:
        """Update gold and progress from the batch's ``silver_rows`` and the serving table's ``applied_changes``.

        The serving table itself is not read, so the cost is independent of its size.
        """
        deltas = self.lake.serving.signed(applied_changes)
        if self.gold_per_batch:
            update_fn, counts = GoldTable.recount, silver_rows.withColumn(
                "total_orders", F.lit(1)
            )
        else:
            update_fn, counts = GoldTable.adjust, deltas.withColumnRenamed(
                "sign", "total_orders"
            )
        updates = [
            partial(update_fn, gold, counts, version)
            for gold in self.lake.gold.values()
        ]
        run_concurrently(
            self.spark, *updates, partial(self._report, silver_rows, deltas, version)
        )

    def _final_changes(self, orders: DataFrame) -> DataFrame:
        """Resolve each order's last upsert and last delete in the batch into a single change."""
        upsert_position = F.col("upsert_position")
        delete_position = F.col("delete_position")
        position = (
            F.coalesce(upsert_position, delete_position)
            if self.by_arrival
            else F.greatest(upsert_position, delete_position)
        )
        return orders.withColumns(
            {"position": position, "is_deleted": ~position.eqNullSafe(upsert_position)}
        )

    def _report(self, silver_rows: DataFrame, deltas: DataFrame, version: int) -> None:
        metric_inputs = [
            self.lake.progress.read_last_append(version).select("serving_size"),
            deltas.selectExpr("sign AS serving_size"),
            silver_rows.selectExpr("1 AS upserted"),
        ]
        totals = union_all(metric_inputs).selectExpr(
            f"{version} AS version",
            "count(upserted) AS rows_upserted",
            "coalesce(sum(serving_size), 0) AS serving_size",
        )
        progress = self.lake.progress.append(totals, version)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Version %d: %d orders upserted, %d being served", *progress.first()
            )


def sync_lake(spark: SparkSession, source: str, root: str | None) -> Lake:
    """Ingest all order messages available in ``source`` into the lake under ``root`` and return the lake."""
    job = OrderLakehouse(spark, root, open_source(spark, source))
    return job.run_to_end(read_table_stream(spark, source, "order_messages")).lake


def bronze_ingest_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream every order message into the append-only bronze table, with its processing time.

    Nothing is parsed or dropped, so tombstones, malformed values and redeliveries are all retained. A restart
    does not introduce duplicates.
    """
    job = BronzeIngest(spark, out).run_to_end(
        read_table_stream(spark, source, "order_messages")
    )
    return job.lake.bronze.read().select("json", "processed_at")


def order_lakehouse_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream the order topic through bronze, silver, serving and gold, and return the serving table.

    The table holds one enriched document for each order whose last change in log order is an upsert. Rerunning
    with the same ``out`` processes only new messages. See :class:`OrderLakehouse`.
    """
    return sync_lake(spark, source, out).serving.read()
