"""Order search by customer, restaurant, menu item and description.

Each name is matched once, in its dimension table. Only the matches are joined to the orders by id,
which avoids shuffling descriptions just to look up a name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.inputs import read_order_texts
from ticketrail.operators import search
from ticketrail.operators.enrich import (
    DIMENSIONS,
    LABEL_KEYS,
    RESTAURANTS,
    enrich,
    order_documents,
)
from ticketrail.operators.facets import FACET_SIZE, get_top_facets
from ticketrail.operators.joins import join_small_lookup, union_all
from ticketrail.sources.tables import ORDERS, TableSource, open_source, read_table
from ticketrail.storage.search_index import SearchIndex
from ticketrail.storage.workspace import resolve_output_dir

_LABEL_FIELDS = tuple(LABEL_KEYS)
_SEARCHED_LABEL_FIELDS = tuple(
    field for field in search.SEARCHED_FIELDS if field in LABEL_KEYS
)
_TEXT_KEY = ["field", "text_id"]


def order_search(
    spark: SparkSession, source: str, *, size: int = search.HITS_PER_SEARCH
) -> DataFrame:
    """Return the top orders for each search query, ranked by BM25.

    Any query term may match the customer, menu item or description; the restaurant requires an exact
    match on its full name. Ties are broken by lowest order id, and a blank query returns no hits.
    """
    tables = open_source(spark, source)
    orders = _orders(tables)
    label_refs = _get_text_references(orders, _SEARCHED_LABEL_FIELDS)
    ref_counts = label_refs.groupBy(*_TEXT_KEY).agg(
        F.min("order_id").alias("order_id"), F.count("*").alias("holders")
    )
    descriptions = search.extract_document_texts(
        read_order_texts(spark, source), ["description"]
    )
    texts = descriptions.unionByName(
        _get_dimension_texts(tables, _SEARCHED_LABEL_FIELDS).join(ref_counts, _TEXT_KEY)
    )

    query_terms = search.extract_query_terms(
        search.clean_searches(tables.read("search_requests"))
    )
    postings, statistics = search.build_postings_and_statistics(texts, query_terms)
    top_texts = search.top_k_per_field(
        search.score_texts(postings, statistics, query_terms), size
    )
    # A top-ranked name's score applies to every order that references it; a description's only to its own order.
    all_refs = label_refs.unionByName(
        orders.selectExpr("order_id", "'description' AS field", "order_id AS text_id")
    )
    scores = join_small_lookup(all_refs, top_texts.drop("order_id"), _TEXT_KEY)
    return search.to_search_results(
        enrich(search.get_top_hits(scores, orders, size), tables)
    )


def search_index_build(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Build the inverted index over all orders, so that later searches need not scan their text.

    An existing index under ``out`` is updated incrementally, by indexing only the changed orders.
    Returns one row per field, term and order, with the term frequency ``tf`` and the field length ``dl``.
    """
    return _refresh_index(spark, source, out).entries()


def indexed_order_search(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    size: int = search.HITS_PER_SEARCH,
) -> DataFrame:
    """Build or refresh the index under ``out``, then run every search against it."""
    requests = read_table(spark, source, "search_requests")
    return search.to_search_results(
        _refresh_index(spark, source, out).search(requests, size)
    )


def keyword_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return all orders whose restaurant, category, customer or menu item exactly matches a trimmed query.

    Matching is case- and accent-sensitive, with no wildcards and no result limit. Returns one row per search,
    matching field and order.
    """
    tables = open_source(spark, source)
    searches = search.clean_searches(tables.read("search_requests")).withColumnRenamed(
        "q", "text"
    )
    matches = _get_dimension_texts(tables, _LABEL_FIELDS).join(searches, "text")
    hits = join_small_lookup(
        _get_text_references(_orders(tables), _LABEL_FIELDS), matches, _TEXT_KEY
    )
    return hits.select("search_id", "field", "order_id")


def search_facets(
    spark: SparkSession, source: str, *, size: int = FACET_SIZE
) -> DataFrame:
    """Return the total hit count and the top restaurant and category facets for each search.

    A hit is any order that :func:`order_search` would score, counted once. A search without hits still gets
    a ``total`` row; a blank query gets no rows.
    """
    tables = open_source(spark, source)
    orders = read_order_texts(spark, source)
    id_cols = ["order_id", "restaurant_id"]
    searches = search.clean_searches(tables.read("search_requests"))
    query_terms = search.extract_query_terms(searches)

    names = search.find_matching_texts(
        _get_dimension_texts(tables, _SEARCHED_LABEL_FIELDS), query_terms
    ).distinct()
    name_hits = join_small_lookup(
        _get_text_references(orders, _SEARCHED_LABEL_FIELDS, id_cols), names, _TEXT_KEY
    )
    description_hits = search.find_matching_texts(
        search.unpivot_text_fields(orders, ["description"], id_cols), query_terms
    )
    hits = (
        union_all([name_hits, description_hits])
        .select("search_id", *id_cols)
        .distinct()
    )
    hit_counts = RESTAURANTS.attach(
        hits.groupBy("search_id", "restaurant_id").count(), tables
    )
    return get_top_facets(hit_counts, searches.select("search_id"), size)


def _refresh_index(spark: SparkSession, source: str, out: str | None) -> SearchIndex:
    index = SearchIndex(spark, resolve_output_dir(spark, out))
    index.match(order_documents(open_source(spark, source)))
    return index


def _orders(tables: TableSource) -> DataFrame:
    return tables.read(ORDERS).withColumnRenamed("id", "order_id")


def _get_dimension_texts(tables: TableSource, fields: Sequence[str]) -> DataFrame:
    """Unpivot the dimension columns in ``fields`` into text rows; ``text_id`` is the id of the dimension row."""
    return union_all(
        search.unpivot_text_fields(
            dimension.lookup(tables),
            [label for label in dimension.labels if label in fields],
            [f"{dimension.key} AS text_id"],
        )
        for dimension in DIMENSIONS
    )


def _get_text_references(
    orders: DataFrame, fields: Sequence[str], id_cols: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Return one row per order and field in ``fields``, with that field's foreign key as ``text_id``."""
    stack_args = ", ".join(f"'{field}', {LABEL_KEYS[field]}" for field in fields)
    return orders.selectExpr(
        *id_cols, f"stack({len(fields)}, {stack_args}) AS (field, text_id)"
    )
