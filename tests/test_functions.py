"""Property-based tests comparing column functions with pure Python reference implementations."""

import base64
import re
import unicodedata
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import EPOCH, make_dataframe, to_epoch_micros
from tests.compare import assert_same_rows
from ticketrail.functions.json_values import cast_json_value
from ticketrail.functions.prices import decode_price, encode_price
from ticketrail.functions.text import STOP_WORDS, cloud_words, search_terms, trim_input
from ticketrail.functions.times import (
    batch_start,
    from_millis,
    instant,
    iso_timestamp,
    micros_to_timestamp,
    to_micros,
)
from ticketrail.operators.words import term_frequencies
from ticketrail.schemas import INT, LONG, MONEY, TIME

# Each example is a whole column of values, so a few examples give enough coverage.
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)

TEXT_FRAGMENTS = [
    "the",
    "no",
    "Note",
    "ab",
    "AB",
    "é",
    "e\u0301",
    "2",
    "_",
    "'",
    " ",
    "\n",
    "\u00a0",
    "少",
    "𝒶",
    "🔥",
    "Ⅷ",
]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
prices = st.decimals("-99999999.99", "99999999.99", places=2) | st.decimals(
    "-3", "3", places=2
)


def column_strategy(value_strategy):
    return st.lists(value_strategy, min_size=40, max_size=60)


def evaluate_column_function(spark, function, values, data_type: str) -> list:
    indexed_df = make_dataframe(spark, enumerate(values), f"n int, value {data_type}")
    return [
        result
        for _, result in sorted(
            indexed_df.select("n", function(F.col("value"))).collect()
        )
    ]


def reference_tokenize(text: str) -> list[str]:
    runs = groupby(
        text.lower(), lambda char: char == "_" or unicodedata.category(char)[0] in "LN"
    )
    return ["".join(chars) for is_token, chars in runs if is_token]


@few_examples
@given(column_strategy(texts))
def test_search_terms_and_cloud_words_match_reference_tokenizer(spark, values):
    terms = [reference_tokenize(text) for text in values]
    words = [
        [
            term
            for term in tokens
            if re.fullmatch("[a-z]+", term) and term not in STOP_WORDS
        ]
        for tokens in terms
    ]
    assert evaluate_column_function(spark, search_terms, values, "string") == terms
    assert evaluate_column_function(spark, cloud_words, values, "string") == words


def test_cloud_words_keeps_only_ascii_alphabetic_tokens(spark):
    text = "Don't add jalapeño, 2x extra_cheese; café SPICY-hot"
    assert evaluate_column_function(spark, cloud_words, [text, None], "string") == [
        ["don", "t", "spicy", "hot"],
        None,
    ]
    assert evaluate_column_function(
        spark, lambda value: cloud_words(value, ()), ["add it"], "string"
    ) == [["add", "it"]]


@few_examples
@given(column_strategy(texts))
@example(["a " * 200_000 + "aa aa b", " ".join(f"w{n}" for n in range(50_000))])
def test_term_frequencies_count_all_tokens(spark, values):
    counts = [Counter(reference_tokenize(text)) for text in values]
    lengths = [term_counts.total() for term_counts in counts]
    expected = [
        (n, term, tf, lengths[n])
        for n, term_counts in enumerate(counts)
        for term, tf in term_counts.items()
    ]
    indexed_df = make_dataframe(spark, enumerate(values), "n int, text string")
    assert_same_rows(
        term_frequencies(indexed_df, search_terms(F.col("text")), ["n"]), expected
    )


def test_trim_input_strips_unicode_whitespace(spark):
    inner = "a" + " " * 100_000 + "b"
    values = ["\u00a0\t a b\u3000\n", " \u2028", "", None, "\u200bx", f" {inner} "]
    assert evaluate_column_function(spark, trim_input, values, "string") == [
        "a b",
        None,
        None,
        None,
        "\u200bx",
        inner,
    ]


@few_examples
@given(column_strategy(prices))
def test_prices_encode_at_minimal_width_and_decode_at_any_width(spark, values):
    def reference_encode(price: Decimal, padding: int) -> str:
        cents = int(price * 100)
        width = (cents + (cents < 0)).bit_length() // 8 + 1
        return base64.b64encode(cents.to_bytes(width + padding, signed=True)).decode()

    assert evaluate_column_function(spark, encode_price, values, "decimal(10,2)") == [
        reference_encode(price, 0) for price in values
    ]
    padded = [reference_encode(price, n % 13) for n, price in enumerate(values)]
    assert evaluate_column_function(spark, decode_price, padded, "string") == values


def test_invalid_prices_decode_to_null(spark):
    amounts = [
        10**10,
        -(10**10),
        2**40 - 1,
        -(2**40),
        2**63,
        2**64 - 1,
        -(2**64),
        2**64 + 5,
    ]
    out_of_range = [
        base64.b64encode(cents.to_bytes(9, signed=True)).decode() for cents in amounts
    ]
    assert set(
        evaluate_column_function(
            spark, decode_price, [*out_of_range, "", "12.50", "A", None], "string"
        )
    ) == {None}


@few_examples
@given(column_strategy(st.datetimes()))
@example(
    [
        datetime(2025, 3, 9, 2, 30),
        EPOCH - timedelta(microseconds=1),
        EPOCH - timedelta(seconds=1.5),
    ]
)
def test_time_arithmetic_ignores_session_time_zone(spark, values):
    epoch_micros = [to_epoch_micros(value) for value in values]
    truncated = [
        EPOCH + timedelta(seconds=int(Decimal(micros) / 10**6))
        for micros in epoch_micros
    ]
    batch_starts = [
        EPOCH + timedelta(seconds=micros // 10**7 * 10) for micros in epoch_micros
    ]
    assert (
        evaluate_column_function(spark, to_micros, values, "timestamp_ntz")
        == epoch_micros
    )
    assert (
        evaluate_column_function(spark, micros_to_timestamp, epoch_micros, "long")
        == truncated
    )
    assert (
        evaluate_column_function(spark, batch_start, values, "timestamp_ntz")
        == batch_starts
    )
    assert evaluate_column_function(spark, iso_timestamp, values, "timestamp_ntz") == [
        v.isoformat("T", "seconds") for v in values
    ]


def test_instant_with_offset_is_converted_to_utc(spark):
    assert spark.range(1).select(instant("2025-03-09T04:30+02:00")).first()[
        0
    ] == datetime(2025, 3, 9, 2, 30)


def test_from_millis_returns_null_when_out_of_range(spark):
    assert evaluate_column_function(
        spark, from_millis, [2**63 - 1, -(2**63), 2**63 // 1000, 0], "long"
    ) == [None, None, None, EPOCH]


@pytest.mark.parametrize(
    "kind, fitting, unfit",
    [
        (
            INT,
            {"7": 7, '"-007"': -7},
            ["1.0", "1e2", '" 7"', '"7\\n"', '"+7"', "true", "2147483648", "null"],
        ),
        (LONG, {str(2**63 - 1): 2**63 - 1}, [str(2**63), f'"{2**63}"', "[1]"]),
        (
            MONEY,
            {'"1.005"': Decimal("1.01"), "-2.675": Decimal("-2.68")},
            ['"99999999.995"', '"1e2"', '"4,5"'],
        ),
        (
            TIME,
            {'"2024-02-29 01:02:03.5"': datetime(2024, 2, 29, 1, 2, 3, 500_000)},
            ['"2025"', '"2025-02-01"'],
        ),
    ],
)
def test_json_values_are_cast_strictly(spark, kind, fitting, unfit):
    actual = evaluate_column_function(
        spark,
        lambda text: cast_json_value(F.parse_json(text), kind),
        [*fitting, *unfit],
        "string",
    )
    assert actual == [*fitting.values(), *[None] * len(unfit)]
