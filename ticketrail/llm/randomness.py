"""Statistical tests that distinguish randomly generated keys from human-written tokens.

Each test measures how far a token deviates from uniform sampling of its encoding's alphabet. The sum of the
statistics is approximately chi-squared for a random token, and grows with length for names, paths and other
human-written tokens. The p-value is the probability that a human-written token of the same length looks at
least as random, so only long tokens can provide strong evidence.
"""

import math
import string
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

# Supported encodings, smallest alphabet first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
# Minimum amount that each character of a human-written token adds to the combined test statistic.
NON_RANDOM_EXCESS = 0.7

_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate(alphabet)}
    for name, alphabet in ALPHABETS.items()
}
_CHAR_CLASSES = str.maketrans(
    {
        **dict.fromkeys(string.digits, "0"),
        **dict.fromkeys(string.ascii_uppercase, "B"),
        **dict.fromkeys(string.ascii_lowercase, "b"),
        **dict.fromkeys("AEIOU", "A"),
        **dict.fromkeys("aeiou", "a"),
        **dict.fromkeys("+/-_", "+"),
    }
)
_CLASS_SIZES = {
    name: dict(Counter(alphabet.translate(_CHAR_CLASSES)))
    for name, alphabet in ALPHABETS.items()
}


class ChiSquaredStatistic(NamedTuple):
    """A test statistic that is approximately chi-squared with ``freedom`` degrees of freedom for a random token."""

    statistic: float
    freedom: int = 1


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that contains every symbol of ``token``. Plain numbers and words return None."""
    if token.isdigit() or (
        token.isalpha() and (token[1:].islower() or token.isupper())
    ):
        return None
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if values.keys() >= symbols),
        None,
    )


def symbol_uniformity(token: str, encoding: str) -> ChiSquaredStatistic:
    """Compute Pearson's chi-squared over symbols, reduced to one degree of freedom so it cannot dominate other tests."""
    size = len(ALPHABETS[encoding])
    statistic = size / len(token) * sum(
        count**2 for count in Counter(token).values()
    ) - len(token)
    return ChiSquaredStatistic(_normal_score(statistic, size - 1) ** 2)


def class_uniformity(token: str, encoding: str) -> ChiSquaredStatistic:
    """Compute Pearson's chi-squared over digits, punctuation, and the vowels and consonants of each case."""
    counts = Counter(token.translate(_CHAR_CLASSES))
    expected_per_symbol = len(token) / len(ALPHABETS[encoding])
    expected = {
        name: size * expected_per_symbol
        for name, size in _CLASS_SIZES[encoding].items()
    }
    return ChiSquaredStatistic(
        sum((counts[name] - mean) ** 2 / mean for name, mean in expected.items()),
        len(expected) - 1,
    )


def runs(token: str, encoding: str) -> ChiSquaredStatistic:
    """Compute the runs test statistic over the lower and upper halves of the alphabet."""
    values = _SYMBOL_VALUES[encoding]
    midpoint = len(ALPHABETS[encoding]) / 2
    transitions = sum(
        (values[left] < midpoint) != (values[right] < midpoint)
        for left, right in pairwise(token)
    )
    return ChiSquaredStatistic(
        (2 * transitions - len(token) + 1) ** 2 / (len(token) - 1)
    )


def serial_correlation(token: str, encoding: str) -> ChiSquaredStatistic:
    """Compute the test statistic for correlation between consecutive symbol values."""
    values = _SYMBOL_VALUES[encoding]
    size = len(ALPHABETS[encoding])
    product_sum = sum(
        left * right
        for left, right in pairwise(values[symbol] - (size - 1) / 2 for symbol in token)
    )
    return ChiSquaredStatistic(
        (12 * product_sum / (size**2 - 1)) ** 2 / (len(token) - 1)
    )


RANDOMNESS_TESTS = (symbol_uniformity, class_uniformity, runs, serial_correlation)


def p_value(token: str, encoding: str) -> float:
    """Return the probability that a human-written token of equal length looks at least as random across all tests."""
    results = [test(token, encoding) for test in RANDOMNESS_TESTS]
    statistic, dof = map(sum, zip(*results))
    # Patnaik's approximation: treat the noncentral chi-squared distribution as a scaled central one.
    noncentrality = NON_RANDOM_EXCESS * len(token)
    scale = (dof + 2 * noncentrality) / (dof + noncentrality)
    return (
        math.erfc(
            -_normal_score(statistic / scale, (dof + noncentrality) / scale)
            / math.sqrt(2)
        )
        / 2
    )


def _normal_score(chi_squared: float, dof: float) -> float:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (math.cbrt(chi_squared / dof) - 1 + variance) / math.sqrt(variance)
