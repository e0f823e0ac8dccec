"""Document quality filtering with two fixed thresholds and per-cohort outlier detection.

Text statistics vary by language and source, so each cohort gets its own robust estimate of their
distribution. All logic uses Spark SQL expressions, and the text column is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.errors import SettingError
from ticketrail.llm.frames import (
    pack_rows,
    columns_except,
    bind_once,
    sanitize_text,
    expand_struct,
)
from ticketrail.llm.mcd import (
    broadcast_estimates,
    chi_squared_quantile,
    fit_mcd,
    squared_distance,
)
from ticketrail.storage.workspace import materialize

_WHITESPACE_CHARS = r" \t\n\x0B\f\r"
_REPEAT_WIDTH = 3

# Each feature is a variance-stabilised statistic and its scale, the smallest meaningful difference.
_FEATURES = (
    ("ln(word_chars / n_words)", 0.08),
    ("sqrt(n_symbols / word_chars)", 0.03),
    ("sqrt(n_capitals / word_chars)", 0.06),
    ("sqrt(n_non_letters / word_chars)", 0.06),
    ("n_dup_lines / (n_lines + 2)", 0.10),
    ("n_repeat_words / n_words", 0.10),
    ("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.03),
)


def add_text_statistics(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add count columns for each document. Words are split on ASCII whitespace, and null text has no words.

    * ``n_words``, ``n_distinct_words``, and ``word_chars``, the number of code points in words.
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, and ``n_non_letters`` within words.
    * ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line.
    * ``n_repeat_words``, the words covered by any trigram that occurs more than once.
    """

    def build_counts(content: Column, words: Column, lines: Column) -> Column:
        def count_chars(pattern: str) -> Column:
            return F.length(
                F.array_join(F.regexp_extract_all(content, F.lit(f"{pattern}+"), 0), "")
            )

        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(rf"[^\p{{L}}\p{{M}}{_WHITESPACE_CHARS}]"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_statistics(content: Column) -> Column:
        words = F.regexp_extract_all(content, F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
        lines = F.filter(
            F.split(content, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
        )
        return bind_once(
            words,
            lambda bound_words: bind_once(
                lines,
                lambda bound_lines: build_counts(content, bound_words, bound_lines),
            ),
        )

    return expand_struct(
        docs_df, bind_once(sanitize_text(text_col), compute_statistics)
    )


def evaluate_quality(
    docs_df: DataFrame,
    text_col: str = "text",
    cohort: Sequence[str] = ("lang", "source"),
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.7,
    quantile: float = 0.999,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Replace ``text_col`` with the :func:`add_text_statistics` columns, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words (including null or empty text) or more
    than ``max_repeat_percent`` repeated words; its distance is then null. The remaining documents are used to fit
    the estimates, based on the closest ``support`` fraction of each cohort. They are kept unless their Mahalanobis
    ``distance`` exceeds the ``quantile`` expected of a normally distributed cohort.

    A cohort with fewer than ``min_cohort_size`` documents falls back to a coarser one by dropping its last column,
    and ultimately to the whole corpus. If that is also too small, the distance is null and the document is kept.
    Null is treated as a regular cohort value.
    """
    if not (0.5 <= support < 1 and 0 < quantile < 1 and min_words > 0):
        raise SettingError(
            "support must be from 0.5 to below 1, quantile between 0 and 1, and min_words positive"
        )
    cohort_values = F.array(
        *(F.col("row")[name].cast("string") for name in cohort)
    ).cast("array<string>")
    texts_df = pack_rows(docs_df, text_col).withColumn("labels", cohort_values)
    stats_df = add_text_statistics(texts_df)
    stat_cols = stats_df.columns[len(texts_df.columns) :]
    passthrough_cols = docs_df.select(
        *columns_except(
            docs_df, text_col, *stat_cols, "base_failed", "distance", "kept"
        )
    ).columns
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    prefix_lengths = range(len(cohort), -1, -1)
    stats_df = materialize(
        stats_df.select(
            F.struct(
                *(F.col("row")[name].alias(name) for name in passthrough_cols),
                *stat_cols,
            ).alias("row"),
            base_failed.alias("base_failed"),
            F.when(
                ~base_failed,
                F.array(*(F.expr(expr) / scale for expr, scale in _FEATURES)),
            ).alias("point"),
            F.array(
                *(
                    F.xxhash64(F.to_json(F.slice("labels", 1, length)))
                    for length in prefix_lengths
                )
            ).alias("cohorts"),
        )
    )

    dimensions = len(_FEATURES)
    points_df = stats_df.filter("NOT base_failed").select(
        F.explode("cohorts").alias("cohort"), "point"
    )
    estimates_df = fit_mcd(
        points_df, dimensions, support=support, min_points=min_cohort_size
    )
    estimates_df = broadcast_estimates(estimates_df, dimensions, estimates_df.count())
    scored_df = stats_df.withColumn("squared", F.lit(None).cast("double"))
    for level in range(len(prefix_lengths)):
        scored_df = (
            scored_df.withColumn("cohort", F.col("cohorts")[level])
            .join(estimates_df, "cohort", "left")
            .select(
                *stats_df.columns,
                F.coalesce("squared", squared_distance(dimensions)).alias("squared"),
            )
        )
    is_inlier = F.coalesce(
        F.col("squared") <= chi_squared_quantile(quantile, dimensions), F.lit(True)
    )
    distance = F.round(F.sqrt("squared"), 4).alias("distance")
    return scored_df.select(
        "row.*",
        "base_failed",
        distance,
        (~F.col("base_failed") & is_inlier).alias("kept"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""
    num_ngrams = F.size(words) - (_REPEAT_WIDTH - 1)
    shifted = [
        F.slice(words, 1 + shift, num_ngrams).alias(f"word{shift}")
        for shift in range(_REPEAT_WIDTH)
    ]
    # The hash only speeds up comparisons. The words are still compared, so collisions are harmless.
    ngrams = F.transform(
        F.arrays_zip(*shifted),
        lambda ngram, pos: F.struct(
            F.hash(ngram).alias("hash"), ngram.alias("words"), pos.alias("at")
        ),
    )

    def count_covered_positions(sorted_ngrams: Column) -> Column:
        def matches_previous(index: Column) -> Column:
            current = sorted_ngrams[index]
            previous = sorted_ngrams[index - 1]
            return (current["hash"] == previous["hash"]) & (
                current["words"] == previous["words"]
            )

        def get_positions(index: Column) -> Column:
            return F.array(
                *(
                    sorted_ngrams[index - lag]["at"] + shift
                    for lag in (0, 1)
                    for shift in range(_REPEAT_WIDTH)
                )
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), num_ngrams - 1), matches_previous
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicate_indices, get_positions)))
        )

    return F.when(
        num_ngrams > 1, bind_once(F.sort_array(ngrams), count_covered_positions)
    ).otherwise(0)
