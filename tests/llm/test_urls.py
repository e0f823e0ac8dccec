"""Tests for URL parsing, site rules and the URL classifier. All URLs are synthetic."""

import re

import numpy as np
import pytest

from tests.builders import make_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_sorted_by_id,
    with_conflicting_columns,
)
from ticketrail.llm.logistic import fit_weights
from ticketrail.llm.queries import SITE_RULES
from ticketrail.llm.url_examples import build_seed_urls
from ticketrail.llm.urls import ALLOW, BLOCK, Rule, filter_urls, fit_url_model

HIGH_RISK_WEIGHTS = np.array([0.0, 5.0])


def pages(spark, urls):
    return make_dataframe(spark, list(enumerate(urls)), "page_id long, url string")


def test_host_and_path_end_at_first_delimiter(spark):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "example.com/en/": ("", ""),
        "HTTP://Üser@WWW.Example.COM:80/En/x?q=/y#z": (
            "Üser@www.example.com:80",
            "/En/x",
        ),
        "a://h?x=b://c/d": ("h", ""),
        "://#/": ("", ""),
        "a://h/line\nbreak": ("h", "/line\nbreak"),
        "a://h/" + "é" * 50_000: ("h", "/" + "é" * 50_000),
    }
    rows = collect_sorted_by_id(
        filter_urls(with_conflicting_columns(pages(spark, expected)), HIGH_RISK_WEIGHTS)
    )
    assert [(row.host, row.path) for row in rows] == list(expected.values())
    assert {(row.rule, row.verdict) for row in rows} == {(None, BLOCK)}
    assert_columns_preserved(rows, "host", "risk")


def test_longest_matching_rule_overrides_model(spark):
    expected = {
        "http://www.example.com/en/1": ("www.example.com/en/", ALLOW),
        "http://a.www.example.com/en/": ("www.example.com/en/", ALLOW),
        "http://example.com/en/1": ("example.com/en/", BLOCK),
        "http://myexample.com/en/1": ("com/", ALLOW),
        "http://example.com/EN/1": ("com/", ALLOW),
        "http://example.com": (None, BLOCK),
        "http://x.net/fr/": ("net/fr/", BLOCK),
        "http://tied.org/": ("org/", BLOCK),
    }
    rules = [*SITE_RULES, Rule(ALLOW, "org/"), Rule(BLOCK, "org/")]
    rows = collect_sorted_by_id(
        filter_urls(pages(spark, [*expected] * 2), HIGH_RISK_WEIGHTS, rules)
    )
    assert [(row.rule, row.verdict) for row in rows] == list(expected.values()) * 2


def test_training_converges_near_minimum_loss(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (60, 4))
    labels = (features < 2).sum(axis=1) + rng.normal(size=60) > 1.3
    design_matrix = np.array(
        [[*np.bincount(feature_ids, minlength=6) / 2, 1] for feature_ids in features]
    )

    def loss(weights):
        return (
            np.sum(
                np.logaddexp(0, design_matrix @ weights)
                - labels * (design_matrix @ weights)
            )
            + weights @ weights / 2
        )

    reference_weights = np.zeros(7)
    for _ in range(5000):
        reference_weights -= 0.01 * (
            design_matrix.T
            @ (1 / (1 + np.exp(-design_matrix @ reference_weights)) - labels)
            + reference_weights
        )
    training_df = make_dataframe(
        spark,
        list(zip(features.tolist(), labels.tolist())),
        "features array<int>, label boolean",
    )
    assert loss(
        fit_weights(training_df, 6, penalty=1.0, max_steps=30)
    ) == pytest.approx(loss(reference_weights), rel=0.005)


def test_classifies_unseen_urls_without_python_udf_or_shuffle(spark, capsys):
    blocked_urls = [
        "https://royalpoker77.test/jackpot",
        "http://viagra-pills.test/buy",
        "https://xxx-webcam.test/",
    ]
    allowed_urls = [
        "https://citylibrary.test/books/12",
        "http://quokka.test/about",
        "https://zimmermann.test/kontakt",
    ]
    classified_df = filter_urls(
        pages(spark, blocked_urls + allowed_urls), fit_url_model(build_seed_urls(spark))
    )
    assert [row.verdict for row in collect_sorted_by_id(classified_df)] == [
        BLOCK
    ] * 3 + [ALLOW] * 3
    filter_urls(
        spark.range(5).selectExpr("string(id) AS url"), HIGH_RISK_WEIGHTS, SITE_RULES
    ).explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_allows_all_urls_without_valid_training_examples(spark):
    invalid_examples_df = make_dataframe(
        spark, [(None, True), ("a://b", None)], "url string, blocked boolean"
    )
    weights = fit_url_model(invalid_examples_df, feature_bits=4)
    assert filter_urls(pages(spark, ["a://b"]), weights).select(
        "risk", "verdict"
    ).collect() == [(0.5, ALLOW)]
    assert filter_urls(pages(spark, []), weights).isEmpty()
