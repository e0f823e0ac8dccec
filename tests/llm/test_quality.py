"""Tests for text statistics against a Python reference, and for robust estimation with injected outliers."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
import regex

from tests.builders import make_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from ticketrail.llm.mcd import fit_mcd, squared_distance
from ticketrail.llm.quality import evaluate_quality, add_text_statistics
from ticketrail.llm.queries import document_quality


def statistics(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": len("".join(words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_capitals": len(regex.findall(r"\p{Lu}", text)),
        "n_non_letters": len(regex.findall(r"[^\p{L}\p{M}]", "".join(words))),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_text_statistics_match_python_reference(spark):
    rng = Random(0)
    fragments = ["a", "A", "b", "#", "é😀", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    texts = [
        *make_edge_case_texts(),
        "a b c",
        "a a a a",
        *("".join(rng.choices(fragments, k=size)) for size in range(200)),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(add_text_statistics(documents(spark, texts))),
        strict=True,
    ):
        assert statistics(text or "").items() <= row.asDict().items()


def test_mcd_estimate_is_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 240, 0], [240, 400, -100], [0, -100, 225]])
    inliers = rng.multivariate_normal([10, 20, 30], covariance, 3000)
    outliers = rng.normal([70, -40, 30], 2, (700, 3))
    rows = [
        *((1, point) for point in [*inliers.tolist(), *outliers.tolist()]),
        (2, [0.0, 0.0, 0.0]),
    ]
    points_df = make_dataframe(spark, rows, "cohort long, point array<double>")
    estimates_df = fit_mcd(points_df, 3, support=0.7, min_points=10)
    (estimate,) = estimates_df.collect()
    whitener = np.zeros((3, 3))
    whitener[np.tril_indices(3)] = estimate.whitener
    assert estimate.centre == pytest.approx([10, 20, 30], abs=1.5)
    assert whitener @ covariance @ whitener.T == pytest.approx(np.eye(3), abs=0.15)
    for point, distance in (
        points_df.join(estimates_df, "cohort")
        .select("point", squared_distance(3))
        .take(20)
    ):
        assert distance == pytest.approx(
            np.sum((whitener @ np.subtract(point, estimate.centre)) ** 2)
        )


def test_quality_is_evaluated_per_cohort(cluster_like):
    rng = Random(1)

    def generate_table_text() -> str:
        return generate_text(rng, 150).replace(" ", "| ")

    inliers = [
        *((generate_text(rng, 150), "aa", "blog") for _ in range(200)),
        *((generate_table_text(), "aa", None) for _ in range(55)),
    ]
    outliers = [
        (generate_table_text(), "aa", "blog"),
        (generate_text(rng, 150).upper(), "aa", "blog"),
        (generate_table_text(), "aa", "tiny source"),
    ]
    singleton_cohort = [(generate_text(rng, 150), None, "tiny source")]
    docs_df = make_dataframe(
        cluster_like,
        [
            (doc_id, *row)
            for doc_id, row in enumerate(inliers + outliers + singleton_cohort)
        ],
        DOCUMENTS_SCHEMA,
    )
    rows = collect_sorted_by_id(evaluate_quality(docs_df))
    assert [row.kept for row in rows] == [True] * len(inliers) + [False] * 3 + [True]
    assert not any(row.base_failed or row.distance is None for row in rows)


def test_small_corpus_uses_only_fixed_thresholds(spark):
    rows = collect_sorted_by_id(
        evaluate_quality(
            with_conflicting_columns(documents(spark, make_edge_case_texts()))
        )
    )
    results = [(row.base_failed, row.distance, row.kept) for row in rows]
    assert results == [(True, None, False)] * 12 + [(False, None, True)]
    assert_columns_preserved(rows, "kept", "n_words")
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_identical_documents_are_kept_with_zero_distance(spark):
    quality_df = evaluate_quality(
        documents(spark, [generate_text(Random(2), 80)] * 60), cohort=()
    )
    assert {(row.distance, row.kept) for row in quality_df.collect()} == {(0, True)}


def test_quality_filter_agrees_with_sample_labels(spark, data_dir):
    source = data_dir / "sf0.01"
    quality_df = document_quality(spark, source).filter("NOT base_failed")
    labelled_rows = quality_df.join(
        spark.read.parquet(f"{source}/labels.parquet"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in labelled_rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in labelled_rows if not row.quality]) <= 0.05
