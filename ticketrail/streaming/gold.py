"""Gold tables: current order counts per restaurant name and per category."""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.operators.changes import get_latest_changes, order_changes
from ticketrail.operators.enrich import RESTAURANTS
from ticketrail.parallel import repartition_if_needed
from ticketrail.schemas import DOCUMENT_SCHEMA, LONG, record, select_fields
from ticketrail.sources.streams import read_table_stream
from ticketrail.sources.tables import TableSource, open_source
from ticketrail.storage.keyed import CounterTable, ReplicaTable
from ticketrail.storage.lake import GoldTable
from ticketrail.streaming.job import StreamJob


class GoldCountsJob(StreamJob):
    """Maintains a standalone gold table, storing only the restaurant id as state for each order.

    Counts are keyed by restaurant id and joined to the dimension in every batch, so they reflect renames.
    """

    def __init__(
        self, spark: SparkSession, root: str | None, tables: TableSource, label: str
    ):
        super().__init__(spark, root)
        self.tables = tables
        state_schema = select_fields(DOCUMENT_SCHEMA, ["order_id", "restaurant_id"])
        self.orders = ReplicaTable(
            spark, f"{self.root}/order_restaurants", state_schema, ["order_id"]
        )
        count_schema = record(restaurant_id=LONG, total_orders=LONG)
        self.tallies = CounterTable(
            spark, f"{self.root}/restaurant_tallies", count_schema, ["restaurant_id"]
        )
        self.gold = GoldTable(spark, self.root, label)

    def process(self, batch: DataFrame, version: int) -> None:
        changes = get_latest_changes(
            order_changes(repartition_if_needed(batch), ["restaurant_id"]),
            ["order_id"],
            "restaurant_id",
        )
        deltas = self.orders.signed(self.orders.apply(changes, version))
        self.tallies.add(deltas.withColumnRenamed("sign", "total_orders"), version)
        self.gold.recount(RESTAURANTS.attach(self.tallies.read(), self.tables), version)


def gold_orders_by_restaurant(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream the order topic into the gold table of current orders per restaurant name.

    Orders count only toward their current restaurant, and deleted orders are excluded. Restaurants with the same
    name are grouped together, and unknown restaurants are grouped under null. Rows are ranked, without a limit.
    """
    return _stream_counts(spark, source, out, "restaurant")


def gold_orders_by_category(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream the order topic into the gold table of current orders per restaurant category.

    Orders without a known category are grouped under null, so the totals sum to the number of current orders.
    Rows are ranked, without a limit.
    """
    return _stream_counts(spark, source, out, "category")


def _stream_counts(
    spark: SparkSession, source: str, out: str | None, label: str
) -> DataFrame:
    job = GoldCountsJob(spark, out, open_source(spark, source), label)
    return job.run_to_end(
        read_table_stream(spark, source, "order_messages")
    ).gold.ranked()
