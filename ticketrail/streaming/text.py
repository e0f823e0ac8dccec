"""Streaming jobs that incrementally maintain word counts and search indexes for current orders."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.text import cloud_words, search_terms
from ticketrail.operators.changes import get_latest_changes, order_changes, order_state
from ticketrail.operators.enrich import enrich_batch
from ticketrail.operators.joins import union_all
from ticketrail.operators.search import HITS_PER_SEARCH
from ticketrail.operators.words import has_many_terms, term_frequencies
from ticketrail.parallel import repartition_if_needed
from ticketrail.schemas import (
    DOCUMENT_SCHEMA,
    LONG,
    POSTING_SCHEMA,
    TEXT,
    record,
    select_fields,
)
from ticketrail.sources.streams import stream_in_batches, read_table_stream
from ticketrail.sources.tables import FolderSource, TableSource
from ticketrail.storage.keyed import CounterTable, KeyedTable, ReplicaTable
from ticketrail.storage.search_index import SearchIndex
from ticketrail.streaming.job import StreamJob


class DescriptionTrackingJob(StreamJob):
    """Stores each order's current description, since CDC messages may omit the previous value."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        schema = select_fields(DOCUMENT_SCHEMA, ["order_id", "description"])
        self.descriptions = ReplicaTable(
            spark, f"{self.root}/order_descriptions", schema, ["order_id"]
        )

    @abstractmethod
    def follow(self, edits: DataFrame, version: int) -> None:
        """Process description changes: ``order_id`` with differing ``old`` and ``new`` text. Either may be null."""

    def process(self, batch: DataFrame, version: int) -> None:
        changes = get_latest_changes(
            order_changes(repartition_if_needed(batch), ["description"]),
            ["order_id"],
            "description",
        )
        applied = self.descriptions.apply(changes, version)
        edits = applied.selectExpr(
            "order_id", "replaced.description AS old", "description AS new"
        )
        self.follow(edits.filter("NOT old <=> new"), version)


class WordCountJob(DescriptionTrackingJob):
    """Maintains word cloud counts, incrementing for words in the new text and decrementing for those in the old."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.counts = CounterTable(
            spark, f"{self.root}/word_counts", record(word=TEXT, count=LONG), ["word"]
        )

    def follow(self, edits: DataFrame, version: int) -> None:
        deltas = edits.selectExpr("stack(2, new, 1, old, -1) AS (text, count)")
        self.counts.add(
            deltas.select(F.explode(cloud_words(F.col("text"))).alias("word"), "count"),
            version,
        )


class DescriptionIndexJob(DescriptionTrackingJob):
    """Maintains an inverted index of descriptions, upserting a changed order's postings and deleting stale ones."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        schema = select_fields(POSTING_SCHEMA, ["term", "order_id", "tf", "dl"])
        self.postings = KeyedTable(
            spark, f"{self.root}/description_postings", schema, ["term", "order_id"]
        )

    def follow(self, edits: DataFrame, version: int) -> None:
        old_terms = search_terms(F.col("old"))
        new_terms = search_terms(F.coalesce("new", F.lit("")))
        upserts = term_frequencies(edits, new_terms, ["order_id"]).withColumn(
            "is_deleted", F.lit(False)
        )
        deletes = edits.select(
            "order_id", F.explode(F.array_except(old_terms, new_terms)).alias("term")
        )
        entries = union_all([upserts, deletes.withColumn("is_deleted", F.lit(True))])
        self.postings.put(entries, version, bulk=has_many_terms(edits, "old", "new"))


class OrderSearchJob(StreamJob):
    """Maintains a standalone index of full order documents, enriched with names from ``tables`` as of each batch."""

    def __init__(self, spark: SparkSession, root: str | None, tables: TableSource):
        super().__init__(spark, root)
        self.tables = tables
        self.index = SearchIndex(spark, self.root)

    def process(self, batch: DataFrame, version: int) -> None:
        self.index.update(
            enrich_batch(
                order_state(order_changes(repartition_if_needed(batch))), self.tables
            ),
            version,
        )


def stream_to_search(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    batches: int = 3,
    size: int = HITS_PER_SEARCH,
) -> DataFrame:
    """Stream the order topic into a search index, then return full documents matching each search request.

    Stored messages are split into approximately ``batches`` micro-batches, and the index is searchable after each.
    Superseded and deleted order versions are excluded from hits and index statistics.
    """
    tables = FolderSource(spark, str(source))
    job = OrderSearchJob(spark, out, tables)
    job.run_to_end(stream_in_batches(tables, job.root, batches))
    return job.index.search(tables.read("search_requests"), size)


def word_counts_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream the order topic and return word counts across all current descriptions."""
    return (
        WordCountJob(spark, out)
        .run_to_end(read_table_stream(spark, source, "order_messages"))
        .counts.read()
    )


def search_index_stream(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Stream the order topic and return the inverted index of all current descriptions."""
    return (
        DescriptionIndexJob(spark, out)
        .run_to_end(read_table_stream(spark, source, "order_messages"))
        .postings.read()
    )
