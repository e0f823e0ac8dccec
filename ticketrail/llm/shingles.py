"""Word shingle sets as sorted arrays of 64-bit hashes, and bitmap signatures that approximate them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ticketrail.llm.words import WHITESPACE_TABLE, chunk_texts, split_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their sets of ``width``-word shingles have a Jaccard index of ``threshold`` or more."""

    width: int
    threshold: Fraction

    def holds(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold. Also accepts arrays."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            size + other_size - overlap
        )

    def prefix_length(self, size: int) -> int:
        """Return the length of the prefix guaranteed to share a shingle with any similar set."""
        return (
            size + 1 + (-size * self.threshold.numerator // self.threshold.denominator)
        )

    def short_prefix_length(self, size: int) -> int:
        """Return the prefix length for matching sets of equal or greater size, which require more overlap."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size + 1 + (-size * 2 * numerator // (numerator + denominator))

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle set of each text."""
        for chunk in chunk_texts(texts):
            yield from build_shingle_sets(chunk, self.width)


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words has one shingle."""
    words = split_words(texts, WHITESPACE_TABLE)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text still fills one shingle.
    padding = width * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words.distinct()), np.uint64)
    padded[np.arange(len(words.codes)) + np.repeat(padding, word_counts)] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = (hashes + padded[offset : offset - width]) * _GOLDEN_RATIO
        hashes ^= hashes >> 32
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = words.bounds[:-1] + padding
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a signature of one to two bits per shingle, where each shingle flips the bit it hashes to.

    Shared shingles flip the same bits, so the Hamming distance between two signatures is at most the size
    of their sets' symmetric difference (Sandes et al., "Bitmap Filter", 2017).
    """
    num_bits = max(64, 1 << len(shingles).bit_length())
    flip_counts = np.bincount(
        (shingles & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def align_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold the signatures to the narrowest width and return one row of 64-bit words per signature."""
    width = min(map(len, bitmaps)) // 8
    return np.stack(
        [
            np.bitwise_xor.reduce(np.frombuffer(sig, np.uint64).reshape(-1, width))
            for sig in bitmaps
        ]
    )


def overlap_upper_bounds(
    signatures: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the overlap of set ``probe`` with each candidate, using aligned ``signatures``."""
    distances = np.bitwise_count(signatures[candidates] ^ signatures[probe]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (sizes[probe] + sizes[candidates] - distances) // 2,
        np.minimum(sizes[probe], sizes[candidates]),
    )


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]
