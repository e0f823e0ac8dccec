"""Tests for the Jaccard similarity join, using a brute-force pairwise comparison as the reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.builders import make_dataframe
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
    words,
)
from ticketrail.llm import jaccard
from ticketrail.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from ticketrail.llm.shingles import (
    align_bitmaps,
    bitmap,
    overlap_upper_bounds,
    intersection_size,
    build_shingle_sets,
)


def reference_shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(
    texts, width: int, threshold: str
) -> dict[tuple[int, int], Fraction]:
    shingle_sets = [
        (doc_id, shingles)
        for doc_id, text in enumerate(texts)
        if (shingles := reference_shingles(text, width))
    ]
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    scores = {
        (a, b): Fraction(overlap, total - overlap) for a, b, overlap, total in overlaps
    }
    return {
        pair: score for pair, score in scores.items() if score >= Fraction(threshold)
    }


def reference_components(num_nodes: int, edges) -> list[int]:
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        roots = [low if root == high else root for root in roots]
    return roots


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate chains and clusters of edited copies near the similarity threshold, with sizes spanning band boundaries."""
    rng = Random(seed)
    boilerplate, texts = words(rng, 25), []
    for length in (3, 20, 35, 66, 68, 130, 135, 260):
        variants = [
            boilerplate * (length > 60) + words(rng, length - 25 * (length > 60))
        ]
        for _ in range(25):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
                edited[pos : pos + rng.randint(0, 3)] = words(rng, rng.randint(0, 3))
            variants.append(edited)
        texts += [rng.choice(" \n\t").join(variant) for variant in variants]
    texts += [*make_edge_case_texts(), "TWICE\tover", "É", "é"]
    return rng.sample(texts, len(texts))


def test_signatures_never_underestimate_overlap():
    shingle_sets = [
        shingles
        for shingles in build_shingle_sets(
            [(text or "").encode() for text in generate_near_duplicates(0)], 2
        )
        if len(shingles)
    ]
    signatures = align_bitmaps([bitmap(shingles) for shingles in shingle_sets])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for index, shingles in enumerate(shingle_sets):
        bounds = overlap_upper_bounds(
            signatures, sizes, index, np.arange(len(shingle_sets))
        )
        assert all(
            bound >= intersection_size(shingles, other)
            for bound, other in zip(bounds, shingle_sets)
        )


@pytest.mark.parametrize(
    "width, threshold, cell_side", [(4, "0.85", 3), (2, "0.45", 256)]
)
def test_groups_match_brute_force_components(
    cluster_like, monkeypatch, width, threshold, cell_side
):
    monkeypatch.setattr(jaccard, "CELL_SIDE", cell_side)
    texts = generate_near_duplicates(width)
    roots = reference_components(
        len(texts), brute_force_similar_pairs(texts, width, threshold)
    )
    groups_df = find_near_duplicate_groups(
        documents(cluster_like, texts), width=width, threshold=float(threshold)
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, len(reference_shingles(text, width)), roots[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    exactly_at_threshold = [
        " ".join(map(str, range(24))),
        " ".join(map(str, range(20))),
    ]
    texts = [*exactly_at_threshold, *generate_near_duplicates(3)]
    pair_scores = brute_force_similar_pairs(texts, 5, "0.8")
    duplicate_ids = {b for (_, b), score in pair_scores.items() if score == 1}
    expected = [
        (a, b, float(s))
        for (a, b), s in pair_scores.items()
        if a not in duplicate_ids and (s == 1 or b not in duplicate_ids)
    ]
    assert (0, 1, 0.8) in expected
    assert_same_rows(find_similar_pairs(documents(spark, texts)), expected)


def test_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = Random(4)
    original_screen = jaccard._screen
    candidate_dfs = []
    monkeypatch.setattr(
        jaccard,
        "_screen",
        lambda *args: candidate_dfs.append(original_screen(*args)) or candidate_dfs[-1],
    )
    base_words = words(rng, 200)
    texts = [
        " ".join([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 + 1 :]])
        for i in range(1500)
    ]
    assert {
        row.component_id
        for row in find_near_duplicate_groups(documents(spark, texts)).collect()
    } == {0}
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    duplicate_text = "one two three four five six"
    other_text = "quite different words"
    input_rows = [
        (3, duplicate_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (5, other_text),
        (5, "unrelated"),
        (6, other_text),
    ]
    input_rows += [(7, None), (8, None), (None, duplicate_text)]
    docs = with_conflicting_columns(make_dataframe(spark, input_rows, DOCUMENTS_SCHEMA))
    result_rows = drop_near_duplicates(docs).collect()
    assert collect_sorted_rows(row[:2] for row in result_rows) == [
        (None, duplicate_text),
        (2, duplicate_text),
        (5, other_text),
        (7, None),
        (8, None),
    ]
    assert_columns_preserved(result_rows)
