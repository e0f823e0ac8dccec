"""Tokenize free text for search and word clouds."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words excluded from the word cloud.
STOP_WORDS = ("and", "the", "please", "with", "no", "add", "make", "it")

_TERM_CHAR = r"[\p{L}\p{N}_]"
TERM_PATTERN = f"{_TERM_CHAR}+"
_WHITESPACE = r"\p{IsWhite_Space}"
# The lookbehind keeps matching linear on text with long runs of internal whitespace.
_TRIM_PATTERN = rf"\A{_WHITESPACE}+|(?<!{_WHITESPACE}){_WHITESPACE}++\z"


def search_terms(text: Column) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters, numbers and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def cloud_words(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return the lowercased tokens that contain only ``a`` to ``z``, keeping duplicates and dropping stop words.

    "don't" yields two words; "café" and "2x" yield none.
    """
    # The regex consumes each whole token but captures only eligible words; other tokens yield an empty string.
    stop_word_lookahead = f"(?!(?:{'|'.join(map(re.escape, stop_words))})(?![a-z]))"
    pattern = f"{stop_word_lookahead}([a-z]++(?!{_TERM_CHAR}))|{TERM_PATTERN}"
    return F.array_remove(F.regexp_extract_all(F.lower(text), F.lit(pattern), 1), "")


def trim_input(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from user input. Return null if the result is empty."""
    return F.nullif(F.regexp_replace(text, _TRIM_PATTERN, ""), F.lit(""))
