"""Tests for BPE encoding and decoding, using the tokenizer's output on whole texts as the reference."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.builders import make_dataframe
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from ticketrail.errors import SettingError
from ticketrail.llm.bpe import WordCodec, resolve_tokenizer_path
from ticketrail.llm.queries import TOKENIZER

TEXT_FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    ".",
    "!",
    "42",
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u0301",
    "É",
    "少",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.mark.parametrize(
    "name, common_words",
    [(TOKENIZER, 100_000), (TOKENIZER, 0), ("byte_bpe_50k.json", 20)],
)
def test_encode_and_decode_match_reference_tokenizer(cluster_like, name, common_words):
    rng = Random(0)
    texts = [
        *make_edge_case_texts(),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in range(150)),
    ]
    # Include null keys, duplicate keys and duplicate rows.
    input_rows = [
        (index % 3 or None, text, index) for index, text in enumerate(texts)
    ] + [(1, "twice over", 8)] * 2
    docs = with_conflicting_columns(
        make_dataframe(cluster_like, input_rows, "doc_id long, text string, at int")
    )
    path = resolve_tokenizer_path(name)
    codec = WordCodec(cluster_like, path, common_words)
    tokenizer = Tokenizer.from_file(path)
    result_rows = codec.decode(
        codec.encode(docs, decoded=True).withColumnRenamed("decoded", "at_once")
    ).collect()
    assert len(result_rows) == len(input_rows)
    for row in result_rows:
        expected_ids = tokenizer.encode(
            texts[row.at] or "", add_special_tokens=False
        ).ids
        assert row.ids == expected_ids == np.frombuffer(row.packed_ids, "<u4").tolist()
        assert (
            row.decoded
            == row.at_once
            == tokenizer.decode(expected_ids, skip_special_tokens=False)
        )
    assert_columns_preserved(result_rows, "ids", "decoded")


def test_null_and_unknown_ids_are_skipped(spark):
    encoded_df = make_dataframe(
        spark,
        [(1, None), (2, []), (3, [320, None, 10**6, -1, 321])],
        "doc_id long, ids array<int>",
    )
    decoded_df = WordCodec(spark, resolve_tokenizer_path(TOKENIZER)).decode(encoded_df)
    assert collect_sorted_rows(decoded_df.drop("ids")) == [
        (1, ""),
        (2, ""),
        (3, "a</w> b</w>"),
    ]


def test_handles_empty_input(spark):
    codec = WordCodec(spark, resolve_tokenizer_path(TOKENIZER))
    assert codec.decode(codec.encode(documents(spark, []))).isEmpty()


def test_rejects_oversized_broadcast_table(spark):
    with pytest.raises(SettingError):
        WordCodec(spark, resolve_tokenizer_path(TOKENIZER), common_words=10**9)
