"""Word frequency jobs over the full text of all order descriptions."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.functions.text import cloud_words
from ticketrail.inputs import read_order_texts
from ticketrail.operators.words import (
    CLOUD_SIZE,
    term_frequencies,
    get_top_words,
    word_counts,
)

# The error of a frequent-items sketch with n counters is at most this factor times total occurrences / n.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 256


def word_cloud(
    spark: SparkSession, source: str, *, size: int = CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent words in order descriptions, with their display weights.

    Every occurrence in every order counts. Words are case-insensitive runs of ``a`` to ``z``, excluding stop
    words; ties are broken alphabetically.
    """
    return get_top_words(word_counts(read_order_texts(spark, source)), size=size)


def word_cloud_by_restaurant(
    spark: SparkSession, source: str, *, size: int = CLOUD_SIZE
) -> DataFrame:
    """Build a word cloud for each restaurant from its order descriptions.

    Weights are relative to the restaurant's most frequent word. Orders with a null restaurant id are excluded.
    """
    orders = read_order_texts(spark, source).filter("restaurant_id IS NOT NULL")
    return get_top_words(
        word_counts(orders, ["restaurant_id"]), ["restaurant_id"], size
    )


def word_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Count the occurrences, orders and distinct restaurants for every word in the vocabulary."""
    term_counts = term_frequencies(
        read_order_texts(spark, source),
        cloud_words(F.col("description")),
        ["restaurant_id"],
    )
    return term_counts.groupBy(F.col("term").alias("word")).agg(
        F.sum("tf").alias("count"),
        F.count("*").alias("total_orders"),
        F.count_distinct("restaurant_id").alias("restaurants"),
    )


def approx_frequent_words(
    spark: SparkSession, source: str, *, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the words with a relative frequency of at least ``share``, in one pass and with bounded memory.

    There are no false negatives, no word below ``share - tolerance`` is reported, and each estimate's error is
    less than ``tolerance`` times the total word count. Only sketches are shuffled, never the vocabulary.
    """
    num_counters = math.ceil(2 * _SKETCH_ERROR_FACTOR / tolerance)
    threshold = share - tolerance / 2
    words = read_order_texts(spark, source).select(
        (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
        F.explode(cloud_words(F.col("description"))).alias("word"),
    )
    # Aggregate in two stages so that no single task has to merge the sketches of all partitions.
    partial_sketches = words.groupBy("merger").agg(
        F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
        F.count("*").alias("words"),
    )
    # Grouping by a constant yields no row, instead of an error, if there is no sketch to merge.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    top_words = F.expr(
        f"approx_top_k_estimate(sketch, {math.ceil(1 / (share - tolerance))})"
    )
    estimates = merged_sketch.select(
        F.inline(top_words).alias("word", "estimate"), "total_words"
    )
    return estimates.filter(F.col("estimate") >= threshold * F.col("total_words"))
