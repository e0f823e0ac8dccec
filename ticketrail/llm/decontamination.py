"""Detect and remove benchmark passages in training documents, using a suffix automaton of the benchmark items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match must be at
least ``window`` words long or cover an entire shorter item. Documents are streamed through the automaton
within their existing partitions, without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ticketrail.errors import SettingError
from ticketrail.llm.automaton import Automaton, build_automaton
from ticketrail.llm.frames import (
    pack_rows,
    columns_except,
    temp_column_name,
    share,
    sanitize_text,
    unpack_rows,
    expand_struct,
)
from ticketrail.llm.spans import merge_spans, replace_spans
from ticketrail.llm.words import (
    chunk_texts,
    to_code_point_offsets,
    make_translation_table,
    split_words,
)
from ticketrail.storage.workspace import materialize

_PUNCTUATION_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_SPAN_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "first_word", "n_words"], pa.int64())
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
        "remainder": pa.string(),
    }
)


class _BenchmarkIndex(NamedTuple):
    """Search index over one batch of benchmark items."""

    item_ids: list[str | None]
    word_numbers: dict[str, int]
    shortest_window: int
    automaton: tuple


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    *,
    window: int = 13,
    max_coverage: float = 0.05,
    automaton_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Add ``n_words``, the matched ``spans``, their word count ``n_hit``, the sorted ``items`` and ``contaminated``.

    A document is contaminated if matches cover at least ``max_coverage`` of its words. Spans are merged, and their
    ``start`` and ``end`` are code point offsets. For documents with matches, ``remainder`` holds the text with the
    spans removed. Null text has no words.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items without words never match, rows with the same id
    count as one item, and items with a null id match but are not listed. Each automaton indexes about
    ``automaton_bytes`` of item text and needs a hundred times that much memory to build; larger benchmarks take
    multiple passes.
    """
    if window < 1:
        raise SettingError("A window has at least one word")
    matches_col = temp_column_name("found")
    docs = docs.withColumn(
        matches_col, F.lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE))
    )
    for batch_index, items in enumerate(
        _batch_benchmark_items(benchmark, automaton_bytes)
    ):
        search_udf = _make_search_udf(
            share(docs.sparkSession, tuple(_build_index(items, window)))
        )
        docs = expand_struct(
            materialize(docs) if batch_index else docs,
            F.struct(
                search_udf(sanitize_text(text), F.col(matches_col)).alias(matches_col)
            ),
        )

    n_words = F.col(matches_col)["n_words"]
    spans = F.col(matches_col)["spans"]
    n_hit = F.aggregate(spans["n_words"], F.lit(0).cast("long"), lambda acc, x: acc + x)
    output_cols = {
        "n_words": n_words,
        "spans": spans,
        "n_hit": n_hit,
        "items": F.col(matches_col)["items"],
        "remainder": F.col(matches_col)["remainder"],
        "contaminated": (n_hit > 0)
        & (n_hit >= n_words * F.lit(max_coverage).cast("decimal(10, 9)")),
    }
    return docs.select(
        *columns_except(docs, matches_col, *output_cols),
        *(value.alias(name) for name, value in output_cols.items()),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, keeping the same columns.

    ``options`` are passed to :func:`find_contamination`.
    """
    retained_docs = find_contamination(
        pack_rows(docs, text), benchmark, **options
    ).where("NOT contaminated")
    return unpack_rows(retained_docs, {text: F.coalesce("remainder", "text")})


def _batch_benchmark_items(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield the distinct items in one or more batches of up to ``max_bytes``. An oversized item gets its own batch."""
    encoded = benchmark.select(
        F.col("item_id").cast("string"),
        sanitize_text("text").cast("binary").alias("text"),
    )
    items = materialize(encoded.distinct())
    num_partitions = (
        1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // max_bytes
    )
    batch, batch_bytes = [], 0
    for item in items.repartition(num_partitions).toLocalIterator():
        if batch and batch_bytes + len(item.text) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += len(item.text)
    yield batch


def _build_index(items: Sequence[Row], window: int) -> _BenchmarkIndex:
    words = split_words([bytes(item.text) for item in items], _PUNCTUATION_TABLE)
    encoded_items = [
        words.codes[start:stop].tolist() for start, stop in pairwise(words.bounds)
    ]
    return _BenchmarkIndex(
        [item.item_id for item in items],
        {word: word_id for word_id, word in enumerate(words.distinct())},
        min([window, *(len(item) for item in encoded_items if item)]),
        tuple(build_automaton(encoded_items, window)),
    )


def _make_search_udf(broadcast_index: Broadcast) -> Callable[[Column, Column], Column]:
    """Return a UDF that matches a text column against one index and merges in the results of previous passes."""

    @F.arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def match_items(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        index = _BenchmarkIndex(*broadcast_index.value)
        previous_iter = iter(previous_results.to_pylist())
        return pa.array(
            [
                result
                for chunk in chunk_texts(texts)
                for result in _search_texts(chunk, previous_iter, index)
            ],
            _MATCH_RESULT_TYPE,
        )

    return match_items


def _search_texts(
    texts: Sequence[bytes],
    previous_results: Iterator[dict | None],
    index: _BenchmarkIndex,
) -> Iterator[tuple]:
    automaton = Automaton(*index.automaton)
    words = split_words(texts, _PUNCTUATION_TABLE)
    word_ids = np.fromiter(
        map(index.word_numbers.get, words.distinct(), repeat(-1)), np.int64
    )[words.codes]
    runs = _find_known_word_runs(word_ids, words.bounds, index.shortest_window)
    for text, (text_start, text_stop), text_runs in zip(
        texts, pairwise(words.bounds.tolist()), runs
    ):
        previous = next(previous_results) or {"spans": [], "items": []}
        matches = [
            (span["first_word"], span["first_word"] + span["n_words"])
            for span in previous["spans"]
        ]
        matched_states = set()
        for run_start, run_end in text_runs:
            for start, end, state in automaton.windows_in(
                word_ids[run_start:run_end].tolist()
            ):
                matches.append(
                    (run_start - text_start + start, run_start - text_start + end)
                )
                matched_states.add(state)
        item_ids = {
            index.item_ids[item]
            for state in matched_states
            for item in automaton.items[state]
        } - {None}
        spans, remainder = [], None
        if matches:
            start, end = np.transpose(merge_spans(matches))
            char_offsets = to_code_point_offsets(
                text,
                np.stack(
                    [words.starts[text_start + start], words.ends[text_start + end - 1]]
                ),
            )
            spans = list(zip(*char_offsets, start, end - start))
            remainder = replace_spans(text.decode(), zip(*char_offsets.tolist()), "")
        yield text_stop - text_start, spans, sorted(
            item_ids.union(previous["items"])
        ), remainder


def _find_known_word_runs(
    word_ids: np.ndarray, bounds: np.ndarray, min_length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's runs of at least ``min_length`` known words. Out-of-vocabulary words reset the automaton."""
    is_known = word_ids >= 0
    continues_run = np.zeros(len(word_ids) + 1, bool)
    continues_run[1:-1] = is_known[1:] & is_known[:-1]
    continues_run[bounds] = False
    starts = np.flatnonzero(is_known & ~continues_run[:-1])
    ends = np.flatnonzero(is_known & ~continues_run[1:]) + 1
    long_enough = ends - starts >= min_length
    runs = list(zip(starts[long_enough].tolist(), ends[long_enough].tolist()))
    return [
        runs[start:stop]
        for start, stop in pairwise(np.searchsorted(starts[long_enough], bounds))
    ]
