"""Dashboard queries over the serving table, which holds the order state built from the change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.facets import (
    FACETS,
    compute_headline_metrics,
    summarize_facets,
)
from ticketrail.operators.search import search_documents
from ticketrail.operators.words import get_top_words, word_counts
from ticketrail.sources.tables import read_table
from ticketrail.storage.lake import Lake
from ticketrail.storage.search_index import SearchIndex
from ticketrail.streaming.lakehouse import sync_lake, order_lakehouse_stream


class Dashboard:
    """Queries a single snapshot of the order ``documents``, so all metrics are consistent."""

    def __init__(self, documents: DataFrame, index: SearchIndex | None = None):
        self.documents = documents
        self.index = index

    @classmethod
    def of_lake(cls, spark: SparkSession, root: str) -> "Dashboard":
        """Load the latest published version of the lake under ``root``. Safe while its stream is running.

        Searches use the lake's index if it is at most one batch behind, and otherwise scan all documents.
        """
        lake = Lake(spark, root)
        if not (segments := lake.serving.segments()):
            raise FileNotFoundError(f"No serving table under {root}")
        is_index_fresh = lake.index.version() in [
            segment.last for segment in segments[-2:]
        ]
        return cls(lake.serving.read(), lake.index if is_index_fresh else None)

    def summary(self) -> DataFrame:
        """Return the total order count and the counts for the top restaurants and categories."""
        return summarize_facets(self.documents.groupBy(*FACETS).count())

    def cards(self) -> DataFrame:
        """Return the headline counts of orders, restaurants and categories."""
        return compute_headline_metrics(self.documents.groupBy(*FACETS).count())

    def word_cloud(self) -> DataFrame:
        """Return the most frequent words in the descriptions, with their weights."""
        return get_top_words(word_counts(self.documents))

    def search(self, requests: DataFrame | str) -> DataFrame:
        """Return the full top-matching documents for a query string or a DataFrame of ``search_id`` and ``q``."""
        if isinstance(requests, str):
            single_row = self.documents.sparkSession.range(1, numPartitions=1)
            requests = single_row.select(
                F.col("id").alias("search_id"), F.lit(requests).alias("q")
            )
        return (
            self.index.search(requests)
            if self.index
            else search_documents(self.documents, requests)
        )


def live_analytics_summary(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Sync the lake with the order topic, then summarise the orders in the serving table."""
    return Dashboard(order_lakehouse_stream(spark, source, out)).summary()


def live_word_cloud(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Sync the lake with the order topic, then build the word cloud from the serving table."""
    return Dashboard(order_lakehouse_stream(spark, source, out)).word_cloud()


def live_order_search(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Sync the lake and its search index with the order topic, then return full documents for each search request."""
    lake = sync_lake(spark, source, out)
    lake.index.follow(lake.serving)
    return lake.index.search(read_table(spark, source, "search_requests"))
