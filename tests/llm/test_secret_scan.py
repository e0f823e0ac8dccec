"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from tests.builders import make_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from ticketrail.llm.queries import document_secrets
from ticketrail.llm.randomness import (
    ALPHABETS,
    RANDOMNESS_TESTS,
    infer_encoding,
    p_value,
)
from ticketrail.llm.secret_scan import (
    compute_fdr_thresholds,
    redact_secrets,
    scan_secrets,
)

NON_RANDOM_TOKENS = [
    "getUserAccountBalanceForCustomerId",
    "com/example/project/utilities2/strings",
    "AbstractSingletonProxyFactoryBean",
    "the_quick_brown_fox_jumps_over_2_dogs",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "MAXIMUM_CONNECTION_TIMEOUT_SECONDS",
    "--------------------------------",
]


def key(rng: Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def reference_pattern_matches(text: str) -> str:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            (*m.span(), "assign")
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *(
            (*m.span(), "access")
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 16
        ),
        *(
            (*m.span(), "hex")
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 32
        ),
    ]
    return ",".join(
        f"{kind}:{start}:{end}"
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    )


@pytest.mark.parametrize("test", RANDOMNESS_TESTS)
@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
def test_mean_statistic_matches_degrees_of_freedom_on_random_keys(test, encoding):
    rng = Random(0)
    statistic, degrees_of_freedom = np.mean(
        [test(key(rng, encoding, 48), encoding) for _ in range(2000)], axis=0
    )
    assert statistic == pytest.approx(degrees_of_freedom, rel=0.12)


def test_infers_encoding_with_smallest_alphabet():
    tokens = [
        "00ff",
        "00FF",
        "AZ27",
        "az09",
        "aZ09",
        "a+Z/",
        "a-Z_",
        "a+Z_",
        "1234",
        "Plain",
        "PLAIN",
    ]
    expected = [
        "hex",
        "upper_hex",
        "base32",
        "base36",
        "base62",
        "base64",
        "base64url",
        None,
        None,
        None,
        None,
    ]
    assert list(map(infer_encoding, tokens)) == expected


def test_longer_keys_have_lower_p_values():
    rng = Random(1)
    short_key_p, long_key_p = (
        np.median([p_value(key(rng, "base62", length), "base62") for _ in range(99)])
        for length in (20, 60)
    )
    assert long_key_p < short_key_p / 100 < 0.001


def test_fdr_thresholds_follow_benjamini_hochberg(spark):
    # A grade of 8 * n encodes a p-value of 2 ** -n.
    grade_rows = [
        ("few", 80),
        ("few", 40),
        ("few", 8),
        ("many", 120),
        ("many", 40),
        *[("many", 0)] * 98,
        ("none", 16),
    ]
    assert compute_fdr_thresholds(
        make_dataframe(spark, grade_rows, "stratum string, grade int"), 0.05
    ) == {"few": 40, "many": 120}


def test_detects_random_keys_and_ignores_non_random_tokens(spark):
    rng = Random(2)
    keys = [
        key(rng, encoding, 40)
        for encoding in ["base32", "base62", "base64", "upper_hex"] * 25
    ]
    rows = collect_sorted_by_id(
        scan_secrets(
            documents(spark, [f"😀 see {token}." for token in keys + NON_RANDOM_TOKENS])
        )
    )
    assert sum(row.secrets == [("random", 6, 6, 46)] for row in rows[: len(keys)]) >= 96
    assert [row.secrets for row in rows[len(keys) :]] == [[]] * len(NON_RANDOM_TOKENS)


def test_detects_and_redacts_keys_inside_tokens_matching_no_encoding(spark):
    # The URLs and keys are synthetic.
    rng = Random(4)
    keys = [
        key(rng, encoding, 40)
        for encoding in ["base32", "base62", "base64", "base64url"] * 25
    ]
    urls = [
        f"😀 https://host.example/api-v2/{token}" for token in keys + NON_RANDOM_TOKENS
    ]
    docs_df = documents(spark, urls)
    rows = collect_sorted_by_id(scan_secrets(docs_df))
    redacted_texts = [row.text for row in collect_sorted_by_id(redact_secrets(docs_df))]
    assert sum(len(row.secrets) == 1 for row in rows[: len(keys)]) >= 96
    assert (
        sum(
            text.endswith(("/api-v2/<SECRET>", "/api-<SECRET>"))
            for text in redacted_texts[: len(keys)]
        )
        >= 96
    )
    assert redacted_texts[len(keys) :] == urls[len(keys) :]


def test_known_secret_patterns_match_regex_reference(spark, tmp_path):
    rng = Random(3)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "short",
    ]
    fragments += ["AKIA", "Q7" * 6, "c0ffee" * 3]
    texts = [
        *make_edge_case_texts(),
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts, collect_sorted_by_id(document_secrets(spark, tmp_path)), strict=True
    ):
        expected = reference_pattern_matches(text or "")
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected
        )
        assert row[1:4] == tuple(map(expected.count, ["assign", "access", "hex"]))
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()


def test_redacts_overlapping_matches_once_and_preserves_other_data(spark):
    text_with_secrets = f'é token = "{"0a" * 20}" and AKIA{"X" * 16}'
    rows = collect_sorted_by_id(
        redact_secrets(
            with_conflicting_columns(
                documents(spark, [text_with_secrets, *make_edge_case_texts()])
            )
        )
    )
    assert [row.text for row in rows] == [
        'é token = "<SECRET>" and <SECRET>',
        *make_edge_case_texts(),
    ]
    assert_columns_preserved(rows)


def test_scan_handles_empty_input(spark):
    assert scan_secrets(with_conflicting_columns(documents(spark, []))).isEmpty()
