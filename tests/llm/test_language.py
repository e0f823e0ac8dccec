"""Tests for language identification: exact inference, held-out accuracy and code switching."""

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_columns_preserved,
    collect_sorted_by_id,
    documents,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from ticketrail.llm.crf import forward_backward
from ticketrail.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from ticketrail.llm.queries import document_languages


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    examples = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 15)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (90, "unlabelled words", None),
        (91, "123", "digits"),
        examples[0],
    ]
    return make_dataframe(spark, examples + edge_case_rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_conflicting_columns(labelled))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 4, 9, 11])
    scores = 3 * rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(bounds):
        paths = [np.array(path, int) for path in product(range(3), repeat=stop - start)]
        weights = np.exp(
            [
                scores[range(start, stop), p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[range(start, stop), path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    posterior = forward_backward(scores, transitions, bounds)
    assert np.allclose(posterior.marginals, marginals) and np.allclose(
        posterior.transitions, transition_counts
    )


def test_model_prefers_same_language_transitions(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        np.diag(model.transitions).min()
        > model.transitions[~np.eye(3, dtype=bool)].max()
    )


def test_model_is_independent_of_ids_and_partitioning(labelled, model):
    refitted_model = fit_language_model(
        labelled.withColumn("doc_id", F.lit(7)).repartition(5)
    )
    assert np.allclose(refitted_model.weights, model.weights)


def test_detects_code_switching_boundaries(spark, model):
    rng = Random(2)
    parts = [
        generate_text(rng, 30, "cc"),
        generate_text(rng, 6, "bb"),
        generate_text(rng, 20, "cc"),
    ]
    (prediction,) = identify_languages(
        documents(spark, [" ".join(parts)]), model
    ).collect()
    assert [
        prediction.text[start:end] for start, end, _ in prediction.segments
    ] == parts
    assert [segment.lang for segment in prediction.segments] == ["cc", "bb", "cc"]
    assert prediction.lang_pred == "cc" and 0.7 < prediction.score < 0.95


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_sorted_by_id(
        identify_languages(
            with_conflicting_columns(documents(spark, make_edge_case_texts())), model
        )
    )
    assert [(row.lang_pred, row.score, row.segments) for row in predictions[:4]] == [
        ("und", 0, [])
    ] * 4
    assert all(
        row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        for row in predictions[4:]
    )
    assert predictions[-1].segments[-1].end == len(predictions[-1].text)
    assert_columns_preserved(predictions, "lang_pred", "score", "segments")


def test_filter_relabels_retained_documents(spark, model):
    rng = Random(3)
    mixed_text = " ".join(generate_text(rng, 40, lang) for lang in SYLLABLES)
    docs = with_conflicting_columns(
        documents(spark, [None, "42", generate_text(rng, 20, "bb"), mixed_text])
    )
    filtered_df = filter_by_language_score(docs, model, min_score=0.6)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.lang) for row in filtered_df.collect()] == [(2, "bb")]


def test_filter_rejects_scripts_unseen_in_training(spark, model):
    greek_text = "Καλημέρα σε όλο τον κόσμο. "
    known_text = generate_text(Random(4), 60, "cc").upper()
    docs = documents(
        spark,
        [
            greek_text * 40,
            "少放盐" * 200,
            "𐌰𐌱𐌲𐌳𐌴𐌵 ka",
            known_text,
            f"{known_text} {greek_text}",
            None,
        ],
    )
    known_shares = [
        row.known_share for row in collect_sorted_by_id(identify_languages(docs, model))
    ]
    assert known_shares == [0, 0, 0.25, 1, pytest.approx(0.93, abs=0.03), 0]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(filter_by_language_score(docs, model))
    ] == [3, 4]


def test_rare_script_within_label_is_recognised_despite_sampling(spark):
    rng = Random(5)
    docs = documents(
        spark,
        ["Καλημέρα σε όλο τον ΚΌΣΜΟ.", *(generate_text(rng, 40) for _ in range(999))],
    )
    sampled_model = fit_language_model(docs, bytes_per_language=2000)
    assert (
        collect_sorted_by_id(identify_languages(docs, sampled_model))[0].known_share
        == 1
    )
    assert filter_by_language_score(docs, sampled_model).count() == 1000


def test_handles_empty_training_set_or_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    docs = documents(spark, ["some words", "7"])
    assert [
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    ] == ["und", "und"]
    assert [
        row.text for row in filter_by_language_score(docs, empty_model).collect()
    ] == ["some words"]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    true_labels = dict(
        spark.read.parquet(f"{source_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    held_out = document_languages(spark, source_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
