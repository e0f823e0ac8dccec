"""Full-text search implemented with joins and aggregations.

The input is *texts*: rows of ``field`` and ``text``. A name shared by many orders is tokenized and scored
once. ``holders``, the number of those orders, is its weight in the statistics, and ``order_id``, the first
of those orders, is the tiebreaker. A description always has ``holders`` equal to 1.

Scores use BM25 (Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond",
2009) and are summed per field. An order's score is its highest field score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.functions.text import search_terms, trim_input
from ticketrail.operators.facets import top_k_per_group
from ticketrail.operators.joins import broadcast_if_small, build_key_range_filter
from ticketrail.operators.words import term_frequencies
from ticketrail.parallel import repartition_for_aggregation
from ticketrail.schemas import DOCUMENT_SCHEMA
from ticketrail.storage.workspace import materialize

# BM25 parameters for term frequency saturation and length normalization.
BM25_K1 = 1.2
B = 0.75
HITS_PER_SEARCH = 10
# Scores are ranked at this precision so that floating-point summation order cannot change a rank.
SCORE_DECIMALS = 6

SEARCHED_FIELDS = ("customer", "restaurant", "menu_item", "description")
# Keyword fields use the whole value as a single case-sensitive term. Other fields are tokenized.
KEYWORD_FIELDS = ("restaurant", "category")

_TERM_KEY = ["field", "term"]


def unpivot_text_fields(
    rows: DataFrame, fields: Sequence[str], keep_exprs: Sequence[str]
) -> DataFrame:
    """Unpivot ``fields`` into ``field`` and ``text`` rows alongside ``keep_exprs``, dropping null texts."""
    stack_args = ", ".join(f"'{field}', {field}" for field in fields)
    return rows.selectExpr(
        *keep_exprs, f"stack({len(fields)}, {stack_args}) AS (field, text)"
    ).filter("text IS NOT NULL")


def extract_document_texts(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot each document's ``fields`` into per-document texts with a weight of 1."""
    return unpivot_text_fields(
        documents, fields, ["order_id AS text_id", "order_id", "1L AS holders"]
    )


def clean_searches(requests: DataFrame) -> DataFrame:
    """Return ``search_id`` and the trimmed query ``q``, dropping blank queries."""
    return requests.select("search_id", trim_input(F.col("q")).alias("q")).filter(
        "q IS NOT NULL"
    )


def extract_query_terms(searches: DataFrame) -> DataFrame:
    """Return one row per ``search_id``, ``field`` and ``term``, with its query term frequency as ``repeats``.

    A small result is broadcast to avoid shuffling the texts it is joined to.
    """
    texts = searches.select(
        "search_id", F.explode(F.lit(list(SEARCHED_FIELDS))).alias("field"), "q"
    )
    terms = texts.withColumn("term", F.explode(_terms("q")))
    return broadcast_if_small(
        materialize(
            terms.groupBy("search_id", *_TERM_KEY).agg(F.count("*").alias("repeats"))
        )
    )


def postings(texts: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per text and distinct ``term``, with term frequency ``tf`` and document length ``dl``."""
    is_keyword = F.col("field").isin(*KEYWORD_FIELDS)
    keywords = texts.filter(is_keyword).selectExpr(
        *keep_cols, "field", "text AS term", "1 AS tf", "1 AS dl"
    )
    return term_frequencies(
        texts.filter(~is_keyword), search_terms(F.col("text")), [*keep_cols, "field"]
    ).union(keywords)


def find_removed_terms(edits: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per ``term`` in a field's ``old`` text but not in its ``new`` text, which may be null."""
    new_terms = F.when(F.isnotnull("new"), _terms("new")).otherwise(F.array())
    removed_term = F.explode(F.array_except(_terms("old"), new_terms))
    return edits.filter("old IS NOT NULL").select(
        *keep_cols, "field", removed_term.alias("term")
    )


def compute_field_totals(texts: DataFrame) -> DataFrame:
    """Count ``documents`` with at least one term and total ``terms`` per field, weighted by ``holders``."""
    text_lengths = texts.select(
        "field", "holders", F.array_size(_terms("text")).alias("dl")
    )
    return text_lengths.groupBy("field").agg(
        F.expr("sum(holders * least(dl, 1)) AS documents"),
        F.expr("sum(holders * dl) AS terms"),
    )


def compute_field_statistics(totals: DataFrame) -> DataFrame:
    """Sum ``documents`` and ``terms`` per field and add ``mean_length``, dropping fields with no documents."""
    sums = totals.groupBy("field").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")
    )
    return sums.filter("documents > 0").withColumn(
        "mean_length", F.expr("terms / documents")
    )


def find_matching_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join ``texts`` to the query terms in ``wanted``, returning one row per text, search and matching term."""
    terms = texts.withColumn("term", F.explode(F.array_distinct(_terms("text")))).drop(
        "text"
    )
    return terms.join(wanted, _TERM_KEY).drop("term", "repeats")


def build_postings_and_statistics(
    texts: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build postings for the query terms in ``wanted`` and statistics for all fields in one pass over ``texts``.

    Terms not in any query have their grouping keys set to null before the aggregation, so each task
    shuffles only one row per field for all of them.
    """
    metadata_cols = ["text_id", "order_id", "holders"]
    flagged_terms = (
        texts.withColumn("terms", _terms("text"))
        .withColumn("dl", F.array_size("terms"))
        .selectExpr(
            "field", *metadata_cols, "dl", "posexplode_outer(terms) AS (at, term)"
        )
        .filter("at IS NOT NULL")
        .join(
            wanted.selectExpr(*_TERM_KEY, "true AS is_wanted").distinct(),
            _TERM_KEY,
            "left",
        )
    )
    posting_cols = [
        F.expr(f"if(is_wanted, {name}, NULL) AS {name}")
        for name in ("term", *metadata_cols, "dl")
    ]
    term_counts = materialize(
        flagged_terms.groupBy("field", *posting_cols).agg(
            F.count("*").alias("tf"),
            F.sum("holders").alias("terms"),
            F.expr("sum(holders) FILTER (WHERE at = 0) AS documents"),
        )
    )
    return term_counts.filter("term IS NOT NULL").drop(
        "terms", "documents"
    ), compute_field_statistics(term_counts)


def score_texts(
    matched_postings: DataFrame, statistics: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Compute the BM25 ``score`` of each search and text that have a term in common.

    ``matched_postings`` must contain all postings for the query terms in ``wanted``, and is read twice.
    Common terms skew the postings, so term scores are repartitioned by search and text before being summed.
    """
    term_weights = materialize(
        matched_postings.groupBy(*_TERM_KEY)
        .agg(F.sum("holders").alias("having"), F.count("*").alias("postings"))
        .join(wanted, _TERM_KEY)
        .join(statistics, "field")
        .withColumn(
            "rarity",
            F.log(
                1
                + (F.col("documents") - F.col("having") + 0.5) / (F.col("having") + 0.5)
            ),
        )
    )
    tf = F.col("tf")
    saturation = (
        tf
        * (BM25_K1 + 1)
        / (tf + BM25_K1 * (1 - B + B * F.col("dl") / F.col("mean_length")))
    )
    num_terms, num_matches = term_weights.selectExpr(
        "count(*)", "coalesce(sum(postings), 0)"
    ).first()
    hit_key = ["search_id", "field", "text_id", "order_id"]
    term_scores = matched_postings.join(
        broadcast_if_small(term_weights, num_terms), _TERM_KEY
    ).select(*hit_key, (F.col("repeats") * F.col("rarity") * saturation).alias("share"))
    return (
        repartition_for_aggregation(term_scores, num_matches, "search_id", "text_id")
        .groupBy(*hit_key)
        .agg(F.sum("share").alias("score"))
    )


def top_k_per_field(scores: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` rows per search and field.

    This never prunes an overall top hit: any order that outranks it in its best field also outranks it overall.
    """
    return top_k_per_group(
        scores, ["search_id", "field"], _relevance_order(), size
    ).drop("place")


def get_top_orders(scores: DataFrame, size: int = HITS_PER_SEARCH) -> DataFrame:
    """Materialize each search's top orders by highest field score, with ``place`` and ``score``."""
    order_scores = (
        top_k_per_field(scores, size)
        .groupBy("search_id", "order_id")
        .agg(F.max("score").alias("score"))
    )
    return materialize(
        top_k_per_group(order_scores, ["search_id"], _relevance_order(), size)
    )


def get_top_hits(
    scores: DataFrame, documents: DataFrame, size: int = HITS_PER_SEARCH
) -> DataFrame:
    """Join the result of :func:`get_top_orders` to ``documents``, pushing an order id filter down to the scan."""
    top_orders = get_top_orders(scores, size)
    return documents.filter(build_key_range_filter(top_orders, "order_id")).join(
        broadcast_if_small(top_orders), "order_id"
    )


def to_search_results(hits: DataFrame) -> DataFrame:
    """Select the search result columns."""
    return hits.select("search_id", "place", "order_id", "score", *SEARCHED_FIELDS)


def to_document_results(hits: DataFrame) -> DataFrame:
    """Select the search result columns, including all document fields."""
    return hits.select(
        "search_id", "place", "order_id", "score", *DOCUMENT_SCHEMA.names[1:]
    )


def search_documents(
    documents: DataFrame, requests: DataFrame, size: int = HITS_PER_SEARCH
) -> DataFrame:
    """Run all search ``requests`` in one batch against denormalized documents, without an index."""
    query_terms = extract_query_terms(clean_searches(requests))
    matched_postings, statistics = build_postings_and_statistics(
        extract_document_texts(documents, SEARCHED_FIELDS), query_terms
    )
    return to_document_results(
        get_top_hits(
            score_texts(matched_postings, statistics, query_terms), documents, size
        )
    )


def _terms(text: str) -> Column:
    return F.when(F.col("field").isin(*KEYWORD_FIELDS), F.array(text)).otherwise(
        search_terms(F.col(text))
    )


def _relevance_order() -> list[Column]:
    return [F.round("score", SCORE_DECIMALS).desc(), F.col("order_id")]
