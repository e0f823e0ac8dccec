"""A persistent inverted index, updated incrementally from changed orders and queried by term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators import search
from ticketrail.operators.joins import union_all
from ticketrail.operators.words import has_many_terms
from ticketrail.parallel import repartition_if_needed
from ticketrail.schemas import (
    DOCUMENT_SCHEMA,
    FIELD_STATISTICS_SCHEMA,
    LOG_POSITION_SCHEMA,
    POSTING_SCHEMA,
)
from ticketrail.storage.keyed import KeyedTable, ReplicaTable
from ticketrail.storage.tables import SnapshotTable
from ticketrail.storage.workspace import materialize

INDEXED_FIELDS = (*search.SEARCHED_FIELDS, "category")


class PostingsTable(KeyedTable):
    """Index postings keyed by term. Blocks are small because most terms are rare and each query term reads a whole block."""

    min_bytes_to_prune = 0
    block_bytes = 2**18
    max_blocks = 2**16

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, POSTING_SCHEMA, ["term", "field", "order_id"])


class SearchIndex:
    """Documents, postings and per-field statistics, stored under ``root``.

    The three tables share version numbers. The statistics table is written last and readers use its
    version, so a search always sees a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.documents = ReplicaTable(
            spark, f"{root}/search_documents", DOCUMENT_SCHEMA, ["order_id"]
        )
        self.postings = PostingsTable(spark, f"{root}/search_postings")
        self.statistics = SnapshotTable(
            spark, f"{root}/search_statistics", FIELD_STATISTICS_SCHEMA
        )

    def version(self) -> int | None:
        """Return the latest searchable version, or None if there is none."""
        return self.statistics.version()

    def update(self, changes: DataFrame, version: int) -> None:
        """Publish ``changes`` as ``version``. Expects at most one document per order, with ``position`` and ``is_deleted``."""
        self._index(self.documents.apply(changes, version), version)

    def follow(self, serving_table: KeyedTable) -> None:
        """Sync the index with ``serving_table``, reading only changes since the last indexed version."""
        self._finish_interrupted_update()
        if (latest_version := serving_table.version()) != (
            indexed_version := self.version()
        ):
            self.update(
                _with_placeholder_position(
                    serving_table.changes_after(indexed_version)
                ),
                latest_version,
            )

    def match(self, documents: DataFrame) -> None:
        """Sync the index to contain exactly ``documents``. Only changed documents are tokenized."""
        self._finish_interrupted_update()
        changes = documents.withColumn("is_deleted", F.lit(False))
        if self.documents.exists():
            value_struct = F.struct(*DOCUMENT_SCHEMA.names[1:])
            joined_df = documents.select("order_id", value_struct.alias("new")).join(
                self.documents.read().select("order_id", value_struct.alias("old")),
                "order_id",
                "full",
            )
            changes = materialize(
                joined_df.filter("NOT new <=> old").selectExpr(
                    "order_id", "new.*", "new IS NULL AS is_deleted"
                )
            )
            if changes.isEmpty():
                return
        self.update(_with_placeholder_position(changes), self.statistics.next_version())

    def entries(self) -> DataFrame:
        """Return all postings in the latest searchable version."""
        return self.postings.read(self.statistics.next_version())

    def search(
        self, requests: DataFrame, limit: int = search.HITS_PER_SEARCH
    ) -> DataFrame:
        """Return the top-scoring documents for each search request, reading only the blocks for the query terms."""
        before = self.statistics.next_version()
        query_terms = search.extract_query_terms(search.clean_searches(requests))
        postings = materialize(
            self.postings.lookup(
                materialize(query_terms.select("term", "field").distinct()), before
            )
        )
        text_postings = postings.selectExpr("*", "order_id AS text_id", "1L AS holders")
        top_orders = search.get_top_orders(
            search.score_texts(
                text_postings, self.statistics.read(before), query_terms
            ),
            limit,
        )
        documents = self.documents.lookup(top_orders.select("order_id"), before)
        return search.to_document_results(top_orders.join(documents, "order_id"))

    def _finish_interrupted_update(self) -> None:
        if (documents_version := self.documents.version()) != self.version():
            self._index(self.documents.written(documents_version), documents_version)

    def _index(self, changes: DataFrame, version: int) -> None:
        """Update the postings and statistics from the ``changes`` already applied to the documents table.

        Each change row contains both the old and the new text, so removed terms are found without a join.
        """
        field_changes = _get_field_changes(repartition_if_needed(changes))
        texts = field_changes.selectExpr(
            "order_id", "field", "stack(2, new, 1L, old, -1L) AS (text, holders)"
        )
        texts = texts.filter("text IS NOT NULL")
        upserts = search.postings(texts.filter("holders > 0"), ["order_id"]).withColumn(
            "is_deleted", F.lit(False)
        )
        deletes = search.find_removed_terms(field_changes, ["order_id"]).withColumn(
            "is_deleted", F.lit(True)
        )
        self.postings.put(
            union_all([upserts, deletes]),
            version,
            bulk=has_many_terms(_get_field_changes(changes), "old", "new"),
        )
        partial_totals = [
            self.statistics.read(version),
            search.compute_field_totals(texts),
        ]
        self.statistics.overwrite(
            search.compute_field_statistics(union_all(partial_totals)), version
        )


def _with_placeholder_position(changes: DataFrame) -> DataFrame:
    """Add a null log ``position`` to ``changes`` that are known to be the latest and so need no ordering."""
    return changes.withColumn("position", F.lit(None).cast(LOG_POSITION_SCHEMA))


def _get_field_changes(changes: DataFrame) -> DataFrame:
    """Unpivot applied ``changes`` into one row per changed ``field``, with nullable ``old`` and ``new`` text."""
    stack_args = ", ".join(
        f"'{field}', replaced.{field}, {field}" for field in INDEXED_FIELDS
    )
    unpivoted_df = changes.selectExpr(
        "order_id", f"stack({len(INDEXED_FIELDS)}, {stack_args}) AS (field, old, new)"
    )
    return unpivoted_df.filter("NOT old <=> new")
