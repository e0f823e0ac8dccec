"""Tokenization and hashed word features for language identification."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from ticketrail.llm.words import (
    WHITESPACE_TABLE,
    Words,
    lengths_to_offsets,
    split_words,
)

MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """Sparse word features. Word ``i`` has the feature indices ``slots[bounds[i]:bounds[i + 1]]`` (never empty)."""

    slots: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Features":
        counts = np.diff(self.bounds)[indices]
        bounds = lengths_to_offsets(counts)
        return Features(
            self.slots[
                np.arange(bounds[-1])
                + np.repeat(self.bounds[indices] - bounds[:-1], counts)
            ],
            bounds,
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights per label. ``weights`` has one row per label and one column per feature."""
        return np.stack(
            [np.add.reduceat(row[self.slots], self.bounds[:-1]) for row in weights],
            axis=1,
        )


def extract_alphabetic_words(texts: Sequence[bytes]) -> Words:
    """Return the whitespace-separated words that contain a letter, lower-cased and reduced to letters and marks."""
    tokens = split_words(texts, WHITESPACE_TABLE)
    normalized = pc.utf8_lower(pc.ascii_trim(tokens.vocabulary, ".,"))
    is_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    stripped = pc.replace_substring_regex(
        normalized.filter(is_non_alpha), r"^\PL+|[^\pL\pM]+", ""
    )
    normalized = pc.replace_with_mask(normalized, is_non_alpha, stripped)
    non_empty = np.flatnonzero(pc.binary_length(normalized).to_numpy()[tokens.codes])
    encoded = normalized.dictionary_encode()
    codes = encoded.indices.to_numpy()[tokens.codes[non_empty]]
    return Words(
        encoded.dictionary,
        codes,
        np.searchsorted(non_empty, tokens.bounds),
        tokens.starts[non_empty],
        tokens.ends[non_empty],
    )


def extract_word_features(
    words: Sequence[str], lexicon: Mapping[str, int], feature_bits: int
) -> Features:
    """Hash each word's character n-grams, prefixes, suffixes and ``lexicon`` entry into ``2**feature_bits`` buckets.

    Words are padded with spaces, so an affix is an n-gram that includes the padding. Out-of-vocabulary words
    share a single lexicon entry.
    """
    padded = "".join(f" {word} " for word in words) + " " * MAX_AFFIX_LENGTH
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word_offsets = lengths_to_offsets(lengths)
    num_chars = word_offsets[-1]
    remaining = np.repeat(word_offsets[1:], lengths) - np.arange(num_chars)
    is_word_start = np.zeros(num_chars, bool)
    is_word_start[word_offsets[:-1]] = True

    buckets = np.zeros((num_chars, MAX_AFFIX_LENGTH + 2), np.int32)
    is_valid = np.zeros(buckets.shape, bool)
    buckets[is_word_start, 0] = (
        np.fromiter((lexicon.get(word, 0) for word in words), np.int64, len(words))
        % 2**feature_bits
    )
    is_valid[:, 0] = is_word_start
    hashes = np.zeros(num_chars, np.uint64)
    for size in range(1, MAX_AFFIX_LENGTH + 2):
        hashes = (
            hashes ^ code_points[size - 1 : size - 1 + num_chars]
        ) * _HASH_MULTIPLIER
        buckets[:, size] = hashes >> (64 - feature_bits)
        is_valid[:, size] = (remaining == size) | (
            (remaining > size) & (is_word_start | (size <= MAX_NGRAM_LENGTH))
        )
    valid_indices = np.flatnonzero(is_valid)
    return Features(
        buckets.ravel()[valid_indices],
        np.searchsorted(valid_indices, word_offsets * is_valid.shape[1]),
    )
