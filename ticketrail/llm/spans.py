"""Utilities for merging and replacing the text spans matched by an operator."""

from collections.abc import Iterable


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sort the spans and merge overlapping or adjacent ones."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Merge ``spans`` and replace each resulting span of ``text`` with ``replacement``."""
    offsets = [
        0,
        *(offset for span in merge_spans(spans) for offset in span),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
