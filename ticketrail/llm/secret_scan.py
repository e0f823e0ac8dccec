"""Detect credentials in documents by matching known patterns and testing other long tokens for randomness.

Tested tokens are stratified by encoding and length. The Benjamini-Hochberg procedure, run over all tokens
in the corpus, sets a threshold per stratum, so that large numbers of short identifiers cannot mask a long key.
"""

import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ticketrail.llm.frames import column, sanitize_text, expand_struct
from ticketrail.llm.randomness import infer_encoding, p_value
from ticketrail.llm.spans import merge_spans, replace_spans

# Known secret patterns, each with the minimum length of its last capture group, which is the secret value.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM)

_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
# Subtokens produced by splitting a token on / and +, on - and _, or on all four.
_SUBTOKEN_PATTERNS = [
    re.compile(f"[A-Za-z0-9{extra_chars}]{{20,}}") for extra_chars in ("_-", "+/", "")
]
# P-values are rounded up to log-scale bins (grades), this many per halving, to bound the size of their histogram.
_GRADES_PER_HALVING = 8
_MAX_GRADE = 60 * _GRADES_PER_HALVING
_TEST_RESULT_TYPE = pa.struct({"stratum": pa.string(), "grade": pa.int32()})
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **dict.fromkeys(["start", "value_start", "end"], pa.int64()),
        }
    )
)


def scan_secrets(
    docs_df: DataFrame, text_col: str = "text", *, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and ``end``, sorted by start and then in ``SECRET_KINDS`` order.

    Offsets are in code points. Every match of a known pattern is reported; the value begins at ``value_start``, after
    the name in an assignment. A token of at least 20 characters is reported as ``random`` if it tests as random and no
    pattern match covers it. Null text has no secrets. Tokens are deduplicated before the thresholds are computed.
    A token that fits no encoding, such as a path with both / and -, is split on those separators and its parts tested.
    """
    thresholds = compute_fdr_thresholds(
        _score_corpus_tokens(docs_df, text_col), false_discovery_rate
    )

    @F.arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def find_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(list(_find_secrets(texts, thresholds)), _SECRETS_TYPE)

    return expand_struct(
        docs_df, F.struct(find_secrets(sanitize_text(text_col)).alias("secrets"))
    )


def redact_secrets(
    docs_df: DataFrame,
    text_col: str = "text",
    *,
    mask: str = "<SECRET>",
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Replace every secret value that :func:`scan_secrets` detects with ``mask``. Null text stays null."""
    thresholds = compute_fdr_thresholds(
        _score_corpus_tokens(docs_df, text_col), false_discovery_rate
    )

    @F.arrow_udf("string")
    def mask_secrets(texts: pa.Array) -> pa.Array:
        spans_per_text = (
            [secret[-2:] for secret in secrets]
            for secrets in _find_secrets(texts, thresholds)
        )
        masked = [
            replace_spans(texts[i].as_py(), spans, mask) if spans else None
            for i, spans in enumerate(spans_per_text)
        ]
        return pa.array(masked, pa.string())

    return docs_df.withColumn(
        text_col, F.coalesce(mask_secrets(sanitize_text(text_col)), column(text_col))
    )


def compute_fdr_thresholds(
    scored_df: DataFrame, false_discovery_rate: float
) -> Mapping[str, int]:
    """Return the minimum significant ``grade`` for each ``stratum``, omitting strata with no significant tokens."""
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(F.desc("grade"))
    ) / F.sum("count").over(stratum_window)
    histogram_df = (
        scored_df.groupBy("stratum", "grade")
        .count()
        .withColumn("allowed", false_discovery_rate * cumulative_fraction)
    )
    significant_df = histogram_df.where(
        F.pow(2, -F.col("grade") / _GRADES_PER_HALVING) <= F.col("allowed")
    )
    # Safe to collect: there is one stratum per encoding and power-of-two length bucket, a few hundred at most.
    return dict(significant_df.groupBy("stratum").agg(F.min("grade")).collect())


def _score_corpus_tokens(docs_df: DataFrame, text_col: str) -> DataFrame:
    """Return each distinct candidate ``token`` that has an encoding, with its ``stratum`` and ``grade``."""

    @F.arrow_udf("array<string>")
    def extract_tokens(texts: pa.Array) -> pa.Array:
        tokens_per_text = [
            [match[0] for match in matches]
            for matches in _extract_candidate_tokens(texts)
        ]
        return pa.array(tokens_per_text, pa.list_(pa.string()))

    @F.arrow_udf(from_arrow_type(_TEST_RESULT_TYPE))
    def score_tokens(tokens: pa.Array) -> pa.Array:
        return pa.array(list(map(_score_token, tokens.to_pylist())), _TEST_RESULT_TYPE)

    tokens_df = docs_df.select(
        F.explode(extract_tokens(sanitize_text(text_col))).alias("token")
    ).distinct()
    return expand_struct(tokens_df, score_tokens("token")).where("stratum IS NOT NULL")


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[list[re.Match]]:
    """Yield the matches in each text, prefiltering with Arrow's much faster regex engine to skip texts with none."""
    compiled = re.compile(pattern, re.ASCII)
    for i, has_match in enumerate(pc.match_substring_regex(texts, pattern).to_pylist()):
        yield list(compiled.finditer(texts[i].as_py())) if has_match else []


def _extract_candidate_tokens(texts: pa.Array) -> Iterator[list[re.Match]]:
    """Yield the long tokens in each text. A token with no encoding is split into subtokens, which may overlap."""

    def split_token(match: re.Match) -> list[re.Match]:
        by_span = {
            part.span(): part
            for pattern in _SUBTOKEN_PATTERNS
            for part in pattern.finditer(match.string, *match.span())
        }
        return list(by_span.values())

    for matches in _find_matches(texts, _TOKEN_PATTERN):
        yield [
            token
            for match in matches
            for token in ([match] if infer_encoding(match[0]) else split_token(match))
        ]


def _find_secrets(
    texts: pa.Array, thresholds: Mapping[str, int]
) -> Iterator[list[tuple[str, int, int, int]]]:
    """Yield each text's pattern matches and any random tokens they do not cover, sorted by start offset."""

    def is_significant(token: re.Match) -> bool:
        stratum, grade = _score_token(token[0])
        return stratum in thresholds and grade >= thresholds[stratum]

    match_iterators = [
        _find_matches(texts, pattern) for pattern, _ in SECRET_PATTERNS.values()
    ]
    for tokens, *pattern_matches in zip(
        _extract_candidate_tokens(texts), *match_iterators
    ):
        candidates = [
            (kind, match.start(), *match.span(match.lastindex))
            for (kind, (_, min_length)), matches in zip(
                SECRET_PATTERNS.items(), pattern_matches
            )
            for match in matches
            if len(match[match.lastindex]) >= min_length
        ]
        random_spans = merge_spans(
            token.span() for token in filter(is_significant, tokens)
        )
        candidates += [(RANDOM, start, start, end) for start, end in random_spans]
        secrets, max_end = [], 0
        for kind, start, value_start, end in sorted(
            candidates, key=lambda secret: secret[1]
        ):
            if kind != RANDOM or end > max_end:
                secrets.append((kind, start, value_start, end))
                max_end = max(max_end, end)
        yield secrets


def _score_token(token: str) -> tuple[str | None, int | None]:
    """Return the stratum and grade of ``token``. A higher grade means a smaller p-value."""
    encoding = infer_encoding(token)
    if encoding is None:
        return None, None
    neg_log2_p = -math.log2(
        max(p_value(token, encoding), 2 ** -(_MAX_GRADE / _GRADES_PER_HALVING))
    )
    return f"{encoding}:{len(token).bit_length()}", int(
        neg_log2_p * _GRADES_PER_HALVING
    )
