"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, character n-grams and lexicon membership. Learned
transition scores model switches between languages, and forward-backward over the whole text gives
each word a marginal probability for each language.

Labels are usually only available per document, so training sequences are built by concatenating segments
of differently labelled documents. This gives the model both same-language and cross-language transitions.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ticketrail.errors import SettingError
from ticketrail.llm.crf import forward_backward
from ticketrail.llm.frames import (
    MAX_MODEL_BYTES,
    pack_rows,
    column,
    share,
    sanitize_text,
    unpack_rows,
    expand_struct,
)
from ticketrail.llm.word_features import (
    Features,
    extract_alphabetic_words,
    extract_word_features,
)
from ticketrail.llm.words import (
    Words,
    chunk_texts,
    to_code_point_offsets,
    lengths_to_offsets,
)
from ticketrail.storage.workspace import materialize

UNDETERMINED = "und"

_SEGMENT_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "known_share": pa.float64(),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)
_EMPTY_PREDICTION = (UNDETERMINED, 0.0, 0.0, [])
# Size of the chunk a task predicts at once, measured as bytes of text times number of languages.
_CHUNK_CELLS = 2**23
_SCORING_BATCH_SIZE = 4096

_TRAINING_SHARDS = 8
_SEGMENT_WORDS = 24
_CHAIN_WORDS = 60
_WORDS_PER_STEP = 16 * _CHAIN_WORDS
_MIN_STEPS = 60
_WEIGHT_RATE, _TRANSITION_RATE = 0.05, 0.3


class LanguageModel(NamedTuple):
    """CRF parameters. ``weights`` has one row of feature slots per language; ``lexicon`` maps words to features.

    ``alphabet`` holds the lowercased code points of all labelled texts, including those outside the sample.
    """

    languages: Sequence[str]
    alphabet: np.ndarray
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: Sequence[str]) -> Features:
        return extract_word_features(
            words, self.lexicon, self.weights.shape[1].bit_length() - 1
        )

    def scores(self, words: Sequence[str]) -> np.ndarray:
        """Return the emission score of each word for each language."""
        batches = np.array_split(words, 1 + len(words) // _SCORING_BATCH_SIZE)
        return np.concatenate(
            [self.features(batch).scores(self.weights) for batch in batches]
        )

    def known_letters(self, words: Sequence[str], lengths: np.ndarray) -> np.ndarray:
        """Count the letters of each word that are in the alphabet, given the word ``lengths``."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        return np.diff(
            lengths_to_offsets(np.isin(code_points, self.alphabet, kind="table"))[
                lengths_to_offsets(lengths)
            ]
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    bytes_per_language: int = 1_000_000,
    lexicon_size: int = 500,
    feature_bits: int = 17,
) -> LanguageModel:
    """Train on a sample of whole labelled documents, about ``bytes_per_language`` of text per label.

    Sampling is deterministic by content. The sample is deduplicated, and rows with no label or no letters are ignored.
    Shards of the sample are trained in parallel and their weights are averaged. The alphabet is built from all
    labelled documents, so a script that is rare within its label is covered regardless of input size.
    """
    labelled_df = docs.select(
        column(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_MODEL_BYTES // 2 ** (feature_bits + 3)
    languages, sample_df = _sample_training_data(
        labelled_df, bytes_per_language, max_languages
    )
    initial_model = LanguageModel(
        languages,
        _collect_alphabet(labelled_df),
        _build_lexicon(sample_df, lexicon_size),
        np.zeros((len(languages), 2**feature_bits), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
    )
    return _train(initial_model, sample_df) if languages else initial_model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the columns ``lang_pred``, ``score``, ``known_share`` and ``segments`` (single-language spans of words).

    ``lang_pred`` is the language with the largest expected fraction of the letters, with ties broken by name, and
    ``score`` is that fraction. The model can only predict languages it was trained on, so ``known_share`` reports the
    fraction of letters in its alphabet. Each segment has ``start`` and ``end`` code point offsets and a ``lang``.
    Null texts and texts without letters get ``und``, a ``score`` and ``known_share`` of 0, and no segments.
    The same applies to every text if the model has no languages.
    """
    shared_model = share(docs.sparkSession, tuple(model))
    chunk_bytes = _CHUNK_CELLS // max(len(model.languages), 4)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_batch(texts: pa.Array) -> pa.Array:
        crf = LanguageModel(*shared_model.value)
        return pa.array(
            [
                pred
                for chunk in chunk_texts(texts, chunk_bytes)
                for pred in _predict_languages(chunk, crf)
            ],
            _PREDICTION_TYPE,
        )

    return expand_struct(docs, predict_batch(sanitize_text(text)))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    label: str = "lang",
    *,
    min_score: float = 0.4,
    min_known_share: float = 0.5,
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, and set ``label`` to that language.

    Drops null texts, texts without letters, and texts in an unseen script (``known_share`` below
    ``min_known_share``). If the model has no languages, every text with a letter is kept and labels are unchanged.
    """
    if not model.languages:
        return docs.where(sanitize_text(text).rlike(r"\p{L}"))
    predictions_df = identify_languages(pack_rows(docs, text), model).where(
        F.size("segments") > 0
    )
    filtered_df = predictions_df.where(
        (F.col("score") >= min_score) & (F.col("known_share") >= min_known_share)
    )
    return unpack_rows(filtered_df, {label: F.col("lang_pred")})


def _predict_languages(texts: Sequence[bytes], model: LanguageModel) -> Iterator[tuple]:
    words = extract_alphabetic_words(texts)
    if not model.languages or not len(words.codes):
        yield from [_EMPTY_PREDICTION] * len(texts)
        return
    vocabulary = words.distinct()
    marginals = forward_backward(
        model.scores(vocabulary)[words.codes], model.transitions, words.bounds
    ).marginals
    lengths = np.fromiter(map(len, vocabulary), np.float64)
    letter_counts = lengths[words.codes]
    known_counts = model.known_letters(vocabulary, lengths)[words.codes]
    lang_ids = marginals.argmax(axis=1)
    for text, (first, stop) in zip(texts, pairwise(words.bounds.tolist())):
        if first == stop:
            yield _EMPTY_PREDICTION
            continue
        lang_scores = letter_counts[first:stop] @ marginals[first:stop]
        boundaries = (
            first
            + 1
            + np.flatnonzero(lang_ids[first + 1 : stop] != lang_ids[first : stop - 1])
        )
        first_words, last_words = [first, *boundaries], [*boundaries - 1, stop - 1]
        starts, ends = to_code_point_offsets(
            text, np.stack([words.starts[first_words], words.ends[last_words]])
        ).tolist()
        segments = [
            (start, end, model.languages[lang_ids[idx]])
            for start, end, idx in zip(starts, ends, first_words)
        ]
        known_share = known_counts[first:stop].sum() / letter_counts[first:stop].sum()
        yield model.languages[lang_scores.argmax()], round(
            lang_scores.max() / lang_scores.sum(), 6
        ), round(known_share, 6), segments


def _sample_training_data(
    labelled_df: DataFrame, bytes_per_language: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the labels and a deduplicated sample of about ``bytes_per_language`` (at least one text) per label."""
    hashed_df = labelled_df.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    )
    rate = F.greatest(bytes_per_language / F.sum(F.octet_length("text")), F.min("draw"))
    rates = sorted(hashed_df.groupBy("lang").agg(rate).take(max_languages + 1))
    if len(rates) > max_languages:
        raise SettingError(
            f"A model of this many feature bits holds at most {max_languages} languages"
        )
    threshold = (
        F.create_map(*(F.lit(value) for pair in rates for value in pair))[F.col("lang")]
        if rates
        else F.lit(0)
    )
    return [lang for lang, _ in rates], materialize(
        hashed_df.where(F.col("draw") <= threshold).distinct()
    )


def _collect_alphabet(labelled_df: DataFrame) -> np.ndarray:
    """Collect the distinct lowercased code points. The Unicode range bounds the result size, per task and overall."""

    def extract_code_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(sys.maxunicode + 1, bool)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                seen[
                    np.frombuffer(
                        b"".join(chunk).decode().encode("utf-32-le"), np.uint32
                    )
                ] = True
        lowercase_chars = pc.utf8_lower("".join(map(chr, np.flatnonzero(seen)))).as_py()
        yield pa.record_batch(
            [pa.array(map(ord, lowercase_chars), pa.int32())], ["point"]
        )

    code_points_df = (
        labelled_df.select("text")
        .mapInArrow(extract_code_points, "point int")
        .distinct()
    )
    return np.array(
        sorted(code_point for (code_point,) in code_points_df.collect()), int
    )


def _build_lexicon(sample_df: DataFrame, size: int) -> dict[str, int]:
    """Map each language's ``size`` most frequent words to features. Words with the same language set share a feature."""

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = extract_alphabetic_words([text.encode() for text in texts.to_pylist()])
        return pa.ListArray.from_arrays(
            words.bounds, words.vocabulary.take(words.codes).cast(pa.string())
        )

    counts_df = (
        sample_df.select("lang", F.explode(tokenize("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = (
        counts_df.where("count > 1")
        .withColumn("place", rank)
        .where(F.col("place") <= size)
    )
    return dict(
        top_words_df.groupBy("word")
        .agg(F.hash(F.sort_array(F.collect_list("lang"))))
        .collect()
    )


def _train(initial_model: LanguageModel, sample_df: DataFrame) -> LanguageModel:
    shared_model = share(sample_df.sparkSession, tuple(initial_model))

    def train_shard(shard: pa.Table) -> pa.Table:
        model = LanguageModel(*shared_model.value)
        shard = shard.sort_by([("order", "ascending"), ("lang", "ascending")])
        words = extract_alphabetic_words(
            [text.encode() for text in shard["stretch"].to_pylist()]
        )
        labels = np.repeat(
            [model.languages.index(lang) for lang in shard["lang"].to_pylist()],
            np.diff(words.bounds),
        )
        return pa.table(
            {
                "lang": model.languages,
                "parameters": list(_run_adagrad(model, words, labels)),
            }
        )

    # Shard by segment rather than by document so that every task sees every language.
    segments = F.regexp_extract_all(
        "text", F.lit(rf"(?:\S++\s*+){{1,{_SEGMENT_WORDS}}}"), 0
    )
    segments_df = sample_df.select(
        "lang", F.explode(segments).alias("stretch")
    ).withColumn("order", F.xxhash64("stretch"))
    num_shards = min(
        _TRAINING_SHARDS,
        1 + segments_df.count() * _SEGMENT_WORDS // (_MIN_STEPS * _WORDS_PER_STEP),
    )
    by_shard = segments_df.groupBy(F.pmod("order", F.lit(num_shards)).alias("shard"))
    shard_params_df = by_shard.applyInArrow(
        train_shard, "lang string, parameters array<float>"
    )
    zeros = F.array_repeat(
        F.lit(0.0), initial_model.weights.shape[1] + len(initial_model.languages)
    )
    sum_expr = F.reduce(
        F.collect_list("parameters"),
        zeros,
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    param_sums = dict(shard_params_df.groupBy("lang").agg(sum_expr).collect())
    mean_params = (
        np.array([param_sums[lang] for lang in initial_model.languages], np.float32)
        / num_shards
    )
    weights, transitions = np.hsplit(mean_params, [initial_model.weights.shape[1]])
    return initial_model._replace(
        weights=weights.copy(), transitions=transitions.copy()
    )


def _run_adagrad(model: LanguageModel, words: Words, labels: np.ndarray) -> np.ndarray:
    """Run AdaGrad on the conditional log-likelihood of ``labels``; return weights and transitions stacked column-wise."""
    num_languages, num_slots = model.weights.shape
    parameters = np.hstack([model.weights, model.transitions])
    squared_grad_sums = np.ones(parameters.shape, np.float32)
    weights, transitions = np.hsplit(parameters, [num_slots])
    vocab_features = model.features(words.distinct())

    def apply_gradient(
        columns: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        squared_grad_sums[:, columns] += gradient**2
        parameters[:, columns] += (
            learning_rate * gradient / np.sqrt(squared_grad_sums[:, columns])
        )

    batch_starts = range(0, len(labels), _WORDS_PER_STEP)
    for start in list(batch_starts) * max(2, _MIN_STEPS // max(len(batch_starts), 1)):
        targets = np.eye(num_languages)[labels[start : start + _WORDS_PER_STEP]]
        features = vocab_features.take(words.codes[start : start + _WORDS_PER_STEP])
        chain_bounds = np.append(np.arange(0, len(targets), _CHAIN_WORDS), len(targets))
        posterior = forward_backward(
            features.scores(weights), transitions, chain_bounds
        )
        active_slots, inverse_idx = np.unique(features.slots, return_inverse=True)
        errors = np.repeat(
            targets - posterior.marginals, np.diff(features.bounds), axis=0
        )
        apply_gradient(
            active_slots,
            np.stack([np.bincount(inverse_idx, error) for error in errors.T]),
            _WEIGHT_RATE,
        )
        next_idx = np.flatnonzero(np.arange(len(targets)) % _CHAIN_WORDS)
        apply_gradient(
            num_slots + np.arange(num_languages),
            targets[next_idx - 1].T @ targets[next_idx] - posterior.transitions,
            _TRANSITION_RATE,
        )
    return parameters
