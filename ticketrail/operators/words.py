"""Word counts and term frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail import parallel
from ticketrail.functions.text import cloud_words
from ticketrail.operators.facets import ratio_to_max, top_k_per_group

# Number of words in a word cloud, and their font size range (14 to 14 + 30).
CLOUD_SIZE = 20
BASE_WEIGHT = 14
WEIGHT_RANGE = 30


def term_frequencies(
    df: DataFrame, terms: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and distinct ``term``, with term frequency ``tf`` and document length ``dl``.

    Terms are counted within each row to avoid a shuffle: they are sorted and concatenated, then a regex
    splits the result into runs of the same term. Terms must not contain spaces.
    """
    runs_expr = r"regexp_extract_all(array_join(sort_array(_terms), ' ') || ' ', r'([^ ]++ )\1*+', 0)"
    return (
        df.select(*keep_cols, terms.alias("_terms"))
        .withColumn("dl", F.array_size("_terms"))
        .selectExpr(*keep_cols, f"explode({runs_expr}) AS run", "dl")
        .selectExpr(
            *keep_cols,
            "substring_index(run, ' ', 1) AS term",
            "int(length(run) div instr(run, ' ')) AS tf",
            "dl",
        )
    )


def has_many_terms(df: DataFrame, *text_cols: str) -> bool:
    """Estimate from byte length whether ``text_cols`` may contain more terms than one task should sort."""
    total_bytes = df.select(
        F.sum(F.octet_length(F.concat_ws(" ", *text_cols)) + 1)
    ).first()[0]
    return (total_bytes or 0) // 2 > parallel.SORTED_ROWS_PER_TASK


def word_counts(orders: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count all occurrences of each word in the order descriptions, per group."""
    words = orders.select(
        *group_cols, F.explode(cloud_words(F.col("description"))).alias("word")
    )
    return words.groupBy(*group_cols, "word").count()


def get_top_words(
    counts: DataFrame, group_cols: Sequence[str] = (), size: int = CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent words per group with their display ``weight``, breaking ties alphabetically."""
    top_words = top_k_per_group(counts, group_cols, [F.desc("count"), "word"], size)
    weight = BASE_WEIGHT + ratio_to_max(group_cols) * WEIGHT_RANGE
    return top_words.select(
        *group_cols, "place", "word", "count", weight.alias("weight")
    )
