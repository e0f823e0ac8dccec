"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
    words,
)
from ticketrail.llm.automaton import build_automaton
from ticketrail.llm.decontamination import decontaminate, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def find_window_matches(
    items: list[list], text: list, width: int
) -> set[tuple[int, int, int]]:
    """Return (start, end, item index) for every benchmark n-gram that occurs in ``text``."""
    ngrams = {
        (item_index, tuple(item[pos : pos + width]))
        for item_index, item in enumerate(items)
        for pos in range(max(len(item) - width + 1, bool(item)))
    }
    starts = [
        pos for pos, word in enumerate(text) if any(word in item for item in items)
    ]
    return {
        (pos, pos + len(ngram), item_index)
        for item_index, ngram in ngrams
        for pos in starts
        if tuple(text[pos : pos + len(ngram)]) == ngram
    }


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(SEQUENCES, max_size=5),
    st.lists(st.integers(-1, 2), max_size=30),
    st.integers(1, 5),
)
def test_automaton_matches_brute_force_search(items, text, width):
    automaton = build_automaton(items, width)
    matches = {
        (start, end, item)
        for start, end, state in automaton.windows_in(text)
        for item in automaton.items[state]
    }
    assert matches == find_window_matches(items, text, width)


@pytest.mark.parametrize("automaton_bytes", [10**6, 150])
def test_contamination_matches_reference_with_one_or_multiple_automata(
    spark, automaton_bytes
):
    rng = Random(0)

    def generate_phrase(size: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" _,\n")
            for _ in range(size)
        )

    items = [
        (9, generate_phrase(2)),
        (10, None),
        (11, "?"),
        (None, generate_phrase(6)),
        *((i % 7, generate_phrase(10)) for i in range(14)),
    ]
    texts = [*make_edge_case_texts(), *map(generate_phrase, range(100))]
    benchmark_df = make_dataframe(spark, items * 2, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, window=4, automaton_bytes=automaton_bytes
    )
    for text, row in zip(texts, collect_sorted_by_id(result_df), strict=True):
        doc_words = split(text)
        matches = find_window_matches([split(item) for _, item in items], doc_words, 4)
        matched_positions = sorted(
            {pos for start, end, _ in matches for pos in range(start, end)}
        )
        assert (row.n_words, row.n_hit) == (len(doc_words), len(matched_positions))
        assert row["items"] == sorted(
            {str(items[item][0]) for *_, item in matches} - {"None"}
        )
        matched_text = " ".join(text[span.start : span.end] for span in row.spans)
        assert split(matched_text) == [doc_words[pos] for pos in matched_positions]


def test_drops_document_at_five_percent_overlap_and_removes_passage_below_it(spark):
    passage = " ".join(f"q{i}" for i in range(13))
    padding = words(Random(1), 248, "cc")
    at_threshold, below_threshold = (
        " ".join([*padding[:count], passage.upper()]) + "!" for count in (247, 248)
    )
    too_short = passage.removesuffix(" q12")
    docs = with_conflicting_columns(
        documents(spark, [at_threshold, below_threshold, too_short, None])
    )
    result_rows = collect_sorted_by_id(
        decontaminate(
            docs, make_dataframe(spark, [(1, f"{passage} and more")], BENCHMARK_SCHEMA)
        )
    )
    assert [row.text for row in result_rows] == [
        " ".join(padding) + " !",
        too_short,
        None,
    ]
    assert_columns_preserved(result_rows)


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, ["two words"])
    empty_benchmark_df = make_dataframe(spark, [], BENCHMARK_SCHEMA)
    assert find_contamination(docs, empty_benchmark_df).select(
        "n_words", "n_hit", "contaminated"
    ).collect() == [(2, 0, False)]
    assert decontaminate(
        documents(spark, []), make_dataframe(spark, [(1, "two")], BENCHMARK_SCHEMA)
    ).isEmpty()
