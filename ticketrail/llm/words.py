"""Tokenization of a task's texts, in chunks of a few megabytes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2**21
_SPACE = 0x20


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` spans words ``bounds[i]`` up to ``bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as Python strings, indexed by ``codes``."""
        return self.vocabulary.to_numpy(zero_copy_only=False)


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table for :func:`split_words` that lower-cases A-Z and maps ``separators`` to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = make_translation_table(b" \t\n\v\f\r")


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield the UTF-8 encoded ``texts`` in order, in chunks of about ``chunk_bytes``. Texts are never split."""
    encoded = texts.cast(pa.large_binary())
    offsets = np.frombuffer(encoded.buffers()[1], np.int64)[
        encoded.offset : encoded.offset + len(texts)
    ]
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(offsets // chunk_bytes)) + 1, len(texts)]
    ):
        yield encoded[start:stop].to_pylist()


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    """Tokenize ``texts`` using a :func:`make_translation_table` table. Byte offsets are relative to each text."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
    )
    is_word_byte = data != _SPACE
    transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = transitions[::2], transitions[1::2]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_offsets)
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data[is_word_byte]
    )
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts - base_offsets,
        ends - base_offsets,
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to cumulative start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def to_code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in the UTF-8 ``text`` to code point offsets."""
    if text.isascii():
        return byte_offsets
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
