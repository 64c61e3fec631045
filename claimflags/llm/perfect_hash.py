"""Minimal perfect hashing of 128-bit keys, vectorised with NumPy.

A key is a row of two uint64 words, which take turns from level to level, so
keys that share one word still part. Keys are thrown into a bit array; those that land alone set their bit, the
others go on to the next, smaller array. A key's number is the count of set
bits before its own, so n keys get exactly the numbers 0 to n-1.
"""

from __future__ import annotations

import numpy as np

ROOM = 2  # bits per remaining key in each level
MIX = np.uint64(0x9E3779B97F4A7C15)


def _slots(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    mixed = (keys[:, level % 2] ^ np.uint64(level * 0x632BE59BD9B4E019 & (2 ** 64 - 1))) * MIX
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX
    return ((mixed >> np.uint64(20)) % np.uint64(width)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays (as bytes) of the levels for distinct ``keys``."""
    levels = []
    while len(keys):
        width = max(64, -(-ROOM * len(keys) // 8) * 8)
        slots = _slots(keys, len(levels), width)
        alone = np.bincount(slots, minlength=width) == 1
        levels.append(np.packbits(alone))
        keys = keys[~alone[slots]]
    return levels


def lookup(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's number; a key that was never indexed gets any number or -1."""
    found = np.full(len(keys), -1, dtype=np.int64)
    open_rows = np.arange(len(keys))
    start = 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(packed)
        slots = _slots(keys[open_rows], level, len(bits))
        hit = bits[slots] == 1
        before = np.cumsum(bits, dtype=np.int64)
        found[open_rows[hit]] = start + before[slots[hit]] - 1
        start += int(before[-1])
        open_rows = open_rows[~hit]
    return found
