"""Hashed word shingles and MinHash signatures, vectorised with NumPy."""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        _powers = np.cumprod(np.full(max(length, 64), _BASE, np.uint64))
    return _powers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are runs without ASCII blanks."""
    letters = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[letters], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(np.append(starts, len(letters)))) \
        if starts[0] == 0 else np.concatenate(
            [np.zeros(starts[0], int), np.arange(starts[0], len(letters))
             - np.repeat(starts, np.diff(np.append(starts, len(letters))))])
    weighed = np.where(_BLANK[letters], 0, letters + 1).astype(np.uint64) * _power_table(
        int(place.max()) + 1)[place]
    return _mixed(np.add.reduceat(weighed, starts))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words.

    A text with fewer words has one shingle, and one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(WORDS_PER_SHINGLE, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * _BASE + words[i:i + count]
    return np.unique(_mixed(total))


class MinHasher:
    """Signatures of ``size`` 16-bit values; two sets agree in a value with
    the probability of their Jaccard similarity (and rarely by chance)."""

    def __init__(self, size: int, seed: int = 11):
        self.factors = np.random.default_rng(seed).integers(
            0, 2 ** 64, (size, 1), np.uint64) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), 2 ** 64 - 1, np.uint64)
        for at in range(0, len(shingles), 1024):
            np.minimum(least, (self.factors * shingles[at:at + 1024]).min(axis=1), out=least)
        return (_mixed(least) >> np.uint64(48)).astype(np.uint16)
