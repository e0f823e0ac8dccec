"""Detect the licence that a file declares or inherits from its parent folders.

Candidate passages are matched to templates by the cosine similarity of sparse TF-IDF vectors over word
unigrams and bigrams. Candidates come from anywhere in any file: lines and their sentences, comment blocks,
docstrings, paragraphs, the whole text, and sliding windows with as many sentences as a template, regardless
of line wrapping. Passages are deduplicated across files before scoring, and those with too little term
overlap to reach the threshold for any template are skipped.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import chain, pairwise, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketrail.llm.frames import column, columns_except, share, sanitize_text
from ticketrail.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from ticketrail.operators.joins import broadcast_if_small, join_aggregate
from ticketrail.storage.workspace import materialize

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]*|\.(md|txt|rst|lesser|lib))?\z"
)
_LICENSE_WORD = "(?i:licen[cs])"
_COMMENT_BLOCK = (
    r"(?sm)/\*.*?(?:\*/|\Z)|<!--.*?(?:-->|\Z)|(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?){2,}"
)
_DOCSTRING = r"""(?s)("{3}|'{3}).*?\1"""
# Treat a clause number as part of the sentence that follows it.
_SENTENCE = r"""(?s)(?=.)[\s\d.*#/-]*+.*?(?:[.!?:]["')]*+(?=\s)|。|\n\s*\n|$)"""
_LINE_OR_SENTENCE_END = r"""\n|。|[.!?]["')]*+\s"""
_OUTPUT_COLUMNS = ("declared", "similarity", "license", "license_file")


def scan_licenses(
    files: DataFrame,
    path: str = "path",
    text: str = "text",
    *,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return ``files`` with the ``text`` column replaced by four licence columns.

    * ``declared`` and ``similarity``: the licence and score of the file's best match, if it reaches ``min_similarity``.
      Any licence grant takes precedence over "all rights reserved", and ties are broken by identifier. A single-word
      match on a longer template, such as the German "mit", counts only if the passage mentions a licence or is a bare
      identifier. If a file matches both a template and an extension of it, the extension takes precedence
      (e.g. BSD-3-Clause over BSD-2-Clause).
    * ``license``: the declared licence, falling back to that of the nearest licence file in the same folder or above.
    * ``license_file``: the path of that licence file, if the licence is inherited.

    An unrecognised licence file propagates a null licence, so that unknown terms are not overridden by a licence
    higher in the tree. A null or empty text has no declared licence, and a null path has no inherited licence.
    """
    path_col = column(path).cast("string")
    is_license_file = F.coalesce(path_col.rlike(_LICENSE_FILE), F.lit(False))
    path_parts = F.filter(F.split(path_col, "/"), lambda part: ~part.isin("", "."))
    index = _build_template_index(files.sparkSession, templates)
    could_match = _gate(index, templates, min_similarity)
    window_sizes = _get_sentence_counts(templates)

    @F.arrow_udf("array<string>")
    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates = [
            (
                list(filter(could_match, _extract_passages(file_text, window_sizes)))
                if could_match(file_text)
                else []
            )
            for file_text in (value.as_py() for value in texts)
        ]
        return pa.array(candidates, pa.list_(pa.string()))

    candidates_df = materialize(
        files.select(
            F.struct(*columns_except(files, text, *_OUTPUT_COLUMNS)).alias("row"),
            F.monotonically_increasing_id().alias("file"),
            path_col.alias("path"),
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "folder"
            ),
            is_license_file.alias("is_license_file"),
            extract_candidates(sanitize_text(text)).alias("passages"),
        )
    )

    passages_df = candidates_df.select(
        "file", F.explode("passages").alias("text")
    ).withColumn("passage", F.unhex(F.md5("text")))
    is_explicit = F.col("text").rlike(_LICENSE_WORD) | F.btrim(
        "text", F.lit(" \t\r\n")
    ).isin(*templates)
    matches_df = _match_templates(
        passages_df.select("passage", "text").distinct(), index, is_explicit
    )
    matches_df = matches_df.filter(F.col("similarity") >= min_similarity)
    sort_key = F.struct(
        F.col("declared") == ALL_RIGHTS_RESERVED,
        -F.col("similarity"),
        "declared",
        "similarity",
        "template",
    )
    by_file = join_aggregate(passages_df.drop("text"), matches_df, "passage").groupBy(
        "file"
    )
    file_matches_df = by_file.agg(
        F.collect_set(sort_key).alias("matches"),
        F.collect_set("template").alias("templates"),
    )
    maximal_matches = F.filter(
        "matches",
        lambda match: ~_is_subtemplate(
            match["template"], F.col("templates"), templates
        ),
    )
    best_match_df = file_matches_df.withColumn(
        "best", F.array_min(maximal_matches)
    ).select("file", "best.declared", "best.similarity")
    declared_df = materialize(
        candidates_df.drop("passages").join(best_match_df, "file", "left")
    )

    is_undeclared = F.col("declared").isNull()
    return join_aggregate(
        declared_df, _resolve_inherited_licenses(declared_df), "folder", "left"
    ).select(
        "row.*",
        "declared",
        "similarity",
        F.coalesce("declared", "inherited").alias("license"),
        F.when(is_undeclared, F.col("license_file")).alias("license_file"),
    )


def _is_subtemplate(
    template: Column, matched_ids: Column, templates: Mapping[str, Sequence[str]]
) -> Column:
    """Check whether the text of ``template`` is a prefix of another licence's template in ``matched_ids``."""
    entries = enumerate(
        (name, text) for name, texts in templates.items() for text in texts
    )
    is_prefix = F.lit(False)
    for (template_id, (name, text)), (
        other_id,
        (other_name, other_text),
    ) in permutations(entries, 2):
        if name != other_name and other_text.startswith(f"{text} "):
            is_prefix |= (template == template_id) & F.array_contains(
                matched_ids, other_id
            )
    return is_prefix


def _get_sentence_counts(templates: Mapping[str, Sequence[str]]) -> list[int]:
    return sorted(
        {
            len(re.findall(_SENTENCE, text.strip()))
            for texts in templates.values()
            for text in texts
        }
    )


def _extract_passages(text: str, window_sizes: Sequence[int]) -> list[str]:
    sentences = re.findall(_SENTENCE, text)
    passages = chain(
        [text],
        *(
            re.split(delimiter, text)
            for delimiter in (r"\n\s*\n", "\n", _LINE_OR_SENTENCE_END)
        ),
        (
            match[0]
            for pattern in (_COMMENT_BLOCK, _DOCSTRING)
            for match in re.finditer(pattern, text)
        ),
        (
            "".join(sentences[start : start + size])
            for size in window_sizes
            for start in range(len(sentences))
        ),
    )
    return list(dict.fromkeys(passages))


def _gate(
    index: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> Callable[[str], bool]:
    """Build a prefilter that rejects a text only if neither it nor any of its passages can match a template.

    By Cauchy-Schwarz, cosine similarity is at most the norm of the template's weights over the terms in the text.
    """
    entries = index.select("term", "weights").collect()
    squared_weights = np.zeros((len(entries), sum(map(len, templates.values()))))
    for row, entry in enumerate(entries):
        for template, _, weight in entry.weights:
            squared_weights[row, template] = weight**2
    term_to_row = {
        tuple(term.split()) if " " in term else term: row
        for row, (term, _) in enumerate(entries)
    }
    shared_index = share(
        index.sparkSession, (term_to_row, squared_weights, set(templates))
    )
    # Allow a tolerance because similarities are rounded to six decimal places before comparison.
    squared_threshold = max(min_similarity - 1e-6, 0) ** 2

    def could_match(text: str) -> bool:
        term_to_row, squared_weights, license_ids = shared_index.value
        words = re.findall(r"[^\W_]+", text.lower())
        overlap = squared_weights[
            [
                term_to_row[term]
                for term in term_to_row.keys() & chain(words, pairwise(words))
            ]
        ]
        upper_bounds = overlap.sum(axis=0)
        if not len(overlap) or upper_bounds.max() < squared_threshold:
            return False
        has_enough_terms = (np.count_nonzero(overlap, axis=0) > 1) | (upper_bounds == 1)
        return bool(
            has_enough_terms[upper_bounds >= squared_threshold].any()
            or text.strip() in license_ids
            or re.search(_LICENSE_WORD, text)
        )

    return could_match


def _compute_term_frequencies(texts_df: DataFrame, *key: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` (word unigram or bigram) in each text."""
    tokenized_df = texts_df.select(
        *key,
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0).alias(
            "words"
        ),
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.array_compact(
        F.zip_with(
            "words",
            next_words,
            lambda word, next_word: F.concat(word, F.lit(" "), next_word),
        )
    )
    terms_df = tokenized_df.select(
        *key, F.explode(F.concat("words", bigrams)).alias("term")
    )
    return terms_df.groupBy(*key, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of each ``term``, its ``idf`` across licences and its L2-normalised template ``weights``."""
    entries = [(name, text) for name, texts in templates.items() for text in texts]
    records = [
        {"template": idx, "declared": name, "text": text}
        for idx, (name, text) in enumerate(entries)
    ]
    templates_df = spark.createDataFrame(pa.Table.from_pylist(records))
    licences_with_term = F.size(
        F.collect_set("declared").over(Window.partitionBy("term"))
    )
    tfidf = F.col("tf") * F.col("idf")
    normalised_tfidf = tfidf / F.sqrt(
        F.sum(tfidf * tfidf).over(Window.partitionBy("template"))
    )
    index = materialize(
        _compute_term_frequencies(templates_df.coalesce(1), "template", "declared")
        .withColumn("idf", 1 + F.log(len(templates) / licences_with_term))
        .withColumn("weight", normalised_tfidf)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "declared", "weight")).alias("weights")
        )
    )
    return broadcast_if_small(index, sum(len(text) for _, text in entries))


def _match_templates(
    passages_df: DataFrame, index: DataFrame, is_explicit: Column
) -> DataFrame:
    """Return the ``declared`` licence and cosine ``similarity`` of the closest template for each ``passage``.

    A single-term match is valid only if that term is the whole template or ``is_explicit`` is true for the passage.
    """
    passages_df = passages_df.repartition("passage").withColumn(
        "is_explicit", is_explicit
    )
    is_valid_match = (
        (F.count("*") > 1) | (F.max("weight") == 1) | F.bool_or("is_explicit")
    )
    # Out-of-vocabulary terms, such as author names, get the minimum IDF, like a term found in every template.
    terms_df = _compute_term_frequencies(passages_df, "passage", "is_explicit").join(
        index, "term", "left"
    )
    tfidf = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    normalised_df = terms_df.withColumn(
        "own", tfidf / F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("passage")))
    )
    similarities_df = (
        normalised_df.select("passage", "is_explicit", "own", F.inline("weights"))
        .groupBy("passage", "template", "declared")
        .agg(
            F.round(F.sum(F.col("own") * F.col("weight")), 6).alias("similarity"),
            is_valid_match.alias("counts"),
        )
        .filter("counts")
    )
    best_match = F.min(
        F.struct(-F.col("similarity"), "declared", "similarity", "template")
    ).alias("best")
    return (
        similarities_df.groupBy("passage")
        .agg(best_match)
        .select("passage", "best.declared", "best.similarity", "best.template")
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest ``license_file`` and its ``inherited`` licence for each ``folder`` at or below a licence file."""
    sort_key = F.struct(
        F.isnull("declared"),
        F.col("declared") == ALL_RIGHTS_RESERVED,
        -F.col("similarity"),
        "path",
        "declared",
    )
    by_folder = files.filter("is_license_file").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licenses_df = by_folder.agg(F.min(sort_key).alias("file"))
    ancestor_paths = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    ancestors_df = (
        files.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestor_paths))
    )
    nearest_file = F.max_by("file", F.size("ancestor")).alias("file")
    return (
        join_aggregate(ancestors_df, folder_licenses_df, "ancestor")
        .groupBy("folder")
        .agg(nearest_file)
        .selectExpr("folder", "file.declared AS inherited", "file.path AS license_file")
    )
