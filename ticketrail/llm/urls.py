"""URL filtering with explicit site rules, falling back to logistic regression on character n-grams.

The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the
path continues from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.
Everything here is a Spark SQL expression, and filtering needs no shuffle.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.errors import SettingError
from ticketrail.llm.frames import column, bind_once, sanitize_text, expand_struct
from ticketrail.llm.logistic import fit_weights, margin, probability

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)


class Rule(NamedTuple):
    """A ``verdict`` for a ``site`` like ``example.com/en/``: that host and its subdomains, under that path."""

    verdict: str
    site: str


def extract_host(url: Column) -> Column:
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def ngram_features(host: Column, path: Column, num_features: int) -> Column:
    """Return the hashed character n-grams of ``host`` and ``path``, using a separate hash namespace for each."""

    def hash_ngrams(part: Column, name: str, size: int) -> Column:
        ngrams = F.regexp_extract_all(part, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(name), ngram), F.lit(num_features)),
        )

    parts = {
        "host": F.concat(F.lit("."), host, F.lit(".")),
        "path": F.concat(
            F.translate(path, string.ascii_uppercase, string.ascii_lowercase),
            F.lit("/"),
        ),
    }
    return F.concat(
        *(
            hash_ngrams(part, name, size)
            for name, part in parts.items()
            for size in NGRAM_SIZES
        )
    )


def fit_url_model(
    labelled_df: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    *,
    max_examples: int = 100_000,
    feature_bits: int = 16,
    penalty: float = 0.03,
    max_steps: int = 30,
) -> np.ndarray:
    """Fit weights on at most ``max_examples`` distinct labelled URLs, sampled by hash.

    Rows with a null URL or label are ignored. With no training examples, every URL gets a risk of 0.5.
    """
    valid_df = labelled_df.filter(
        column(url_col).isNotNull() & column(label_col).isNotNull()
    )
    distinct_df = valid_df.select(
        sanitize_text(url_col).alias("url"),
        column(label_col).cast("boolean").alias("label"),
    ).distinct()
    sample_df = distinct_df.orderBy(F.xxhash64("url"), "url", "label").limit(
        max_examples
    )
    features = ngram_features(
        extract_host(F.col("url")), extract_path(F.col("url")), 2**feature_bits
    )
    return fit_weights(
        sample_df.select(features.alias("features"), "label"),
        2**feature_bits,
        penalty,
        max_steps,
    )


def filter_urls(
    df: DataFrame,
    weights: np.ndarray,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    *,
    max_risk: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` if any, the model's ``risk``, and the ``verdict``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is
    blocked when its risk exceeds ``max_risk``.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise SettingError(f"A rule's verdict is {ALLOW} or {BLOCK}")
    host, path = F.col("host"), F.col("path")
    parsed_df = expand_struct(
        df,
        F.struct(
            extract_host(sanitize_text(url_col)).alias("host"),
            extract_path(sanitize_text(url_col)).alias("path"),
        ),
    )

    def matches_rule(rule: Rule) -> Column:
        domain, slash, path_prefix = rule.site.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.site), rule.verdict != BLOCK)
    )
    matched_rule = F.coalesce(
        *(F.when(matches_rule(rule), rule.site) for rule in sorted_rules),
        F.lit(None).cast("string"),
    )
    log_odds = bind_once(
        ngram_features(host, path, len(weights) - 1),
        lambda features: margin(features, weights),
    )
    scored_df = expand_struct(
        parsed_df,
        F.struct(
            matched_rule.alias("rule"), F.round(probability(log_odds), 6).alias("risk")
        ),
    )
    is_blocked_by_rule = F.col("rule").isin(
        [rule.site for rule in rules if rule.verdict == BLOCK]
    )
    is_blocked = F.when(F.col("rule").isNull(), F.col("risk") > max_risk).otherwise(
        is_blocked_by_rule
    )
    return scored_df.withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
