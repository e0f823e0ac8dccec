"""Streaming ingestion of order requests, and the end-to-end pipeline from request to dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.capture import encode_messages, rows_to_events
from ticketrail.operators.joins import join_null_safe, union_all
from ticketrail.parallel import run_concurrently, repartition_if_needed
from ticketrail.plans.intake import OrderRequestProcessor
from ticketrail.schemas import ORDER_SCHEMA, ORDER_FIELDS
from ticketrail.sources.streams import read_parquet_stream, read_table_stream
from ticketrail.sources.tables import ORDERS, TableSource, open_source
from ticketrail.storage.files import escape_glob
from ticketrail.storage.topics import TopicFolder
from ticketrail.storage.workspace import resolve_output_dir, materialize
from ticketrail.streaming.job import StreamJob
from ticketrail.streaming.lakehouse import OrderLakehouse


class OrderIntakeJob(StreamJob):
    """Converts a stream of requests into orders, with ids that stay unique across batches and restarts."""

    def __init__(self, spark: SparkSession, root: str | None, tables: TableSource):
        super().__init__(spark, root)
        self.desk = OrderRequestProcessor(spark, self.root, tables)

    def process(self, batch: DataFrame, version: int) -> None:
        self.desk.take(repartition_if_needed(batch), version)


def order_intake_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream order requests into the orders table, quarantine rejected ones, and return the inserted orders.

    Applies the same rules as the bulk intake. Requests are deduplicated across batches, and each batch's
    ids are greater than all earlier ones.
    """
    job = OrderIntakeJob(spark, out, open_source(spark, source))
    orders = job.run_to_end(
        read_table_stream(spark, source, "order_requests")
    ).desk.orders.read()
    return orders.select("request_id", F.col("id").alias("order_id"), *ORDER_FIELDS)


def request_to_dashboard(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Run order requests through insertion, CDC and the streaming job, and return gold counts before and after.

    Existing orders are ingested as snapshot messages, followed by the accepted requests as creates. Both
    counts are read from the persisted gold tables.
    """
    tables, out = open_source(spark, source), resolve_output_dir(spark, out)
    topic = TopicFolder(spark, f"{out}/topic")
    if topic.exists():
        raise FileExistsError(
            f"{out} holds an earlier run, whose counts are no longer those of before"
        )
    job = OrderLakehouse(spark, f"{out}/lake", tables)

    def ingest_and_read_gold(orders: DataFrame, op: str, lsn: int) -> DataFrame:
        topic.send(
            encode_messages(
                rows_to_events(orders.select(*ORDER_SCHEMA.names), op), "orders", lsn
            )
        )
        job.run_to_end(read_parquet_stream(spark, escape_glob(topic.path)))
        counts = [
            gold.read().select(
                F.lit(label).alias("dimension"),
                F.col(label).alias("name"),
                "total_orders",
            )
            for label, gold in job.lake.gold.items()
        ]
        return union_all(counts)

    existing_orders = repartition_if_needed(tables.read(ORDERS))
    counts_before, inserted_orders = run_concurrently(
        spark,
        lambda: materialize(
            ingest_and_read_gold(existing_orders, "r", lsn=1).withColumnRenamed(
                "total_orders", "orders_before"
            )
        ),
        lambda: OrderRequestProcessor(spark, f"{out}/intake", tables).take(
            repartition_if_needed(tables.read("order_requests")), 1
        ),
    )
    joined_counts = join_null_safe(
        ingest_and_read_gold(inserted_orders, "c", lsn=2),
        counts_before,
        ["dimension", "name"],
        "left",
    )
    return joined_counts.fillna({"orders_before": 0}).selectExpr(
        "dimension",
        "name",
        "orders_before",
        "total_orders - orders_before AS new_orders",
        "total_orders",
    )
