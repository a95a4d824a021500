"""Hashed word shingles of texts, in numpy."""

from __future__ import annotations

import numpy as np

WORDS = 5
_DRAW = np.random.default_rng(20)
BYTES = _DRAW.integers(0, 1 << 64, 256, np.uint64)
BYTES[65:91] = BYTES[97:123]  # A-Z count as a-z
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
PLACES = _DRAW.integers(0, 1 << 64, WORDS, np.uint64) | np.uint64(1)
BASE, BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, n of them at least."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(2 * n, 1 << 16), base, np.uint64)
        held[0] = 1
        _powers[base] = held = np.multiply.accumulate(held)
    return held


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word: a run without blanks, A-Z lower-cased."""
    codes = np.frombuffer((text or "").encode(), np.uint8)
    edge = np.flatnonzero(np.diff(np.r_[True, BLANK[codes], True]))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(BYTES[codes] * _power(BASE, len(codes))[:len(codes)])]
    return mixed((sums[end] - sums[start]) * _power(BASE_INVERSE, len(codes))[start])


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of the text's five-word shingles.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    words = word_hashes(text)
    n = len(words)
    if n == 0:
        return words
    width = min(n, WORDS)
    total = np.full(n - width + 1, width, np.uint64)
    for j in range(width):
        total += words[j:n - width + 1 + j] * PLACES[j]
    return np.unique(mixed(total))
