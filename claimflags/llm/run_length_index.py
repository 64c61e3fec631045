"""Match lengths of a text with itself from its run-length compressed BWT.

Rows of the Burrows-Wheeler transform that follow each other within a run
continue the same match one letter earlier in the text. So match lengths are
compared letter by letter only for the suffixes at run ends; all others follow
from these samples by walking through the text.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, zeros past the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(text)]
    return words


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Suffixes are ranked by their first row among equals so far; each pass
    sorts only those that still have equals, by what follows.
    """
    n = len(text)
    words = _words(text)
    order = np.argsort(words)
    # Near the end, zero padding may equal real zeros: there the shorter suffix comes first.
    width = 8
    new = np.append(True, words[order[1:]] != words[order[:-1]])[:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    follow = np.maximum(0, np.arange(n) + 8 - n)
    while True:
        alone = new & np.append(new[1:], True)[:n]
        rows = np.flatnonzero(~alone)
        if not len(rows):
            return order
        at = order[rows]
        after = at + width
        inside = after < n
        next_rank = np.where(inside, rank[np.minimum(after, n - 1)] + n, n - 1 - follow[at])
        pair = rank[at] * (2 * n) + next_rank
        sorting = np.argsort(pair)
        pair = pair[sorting]
        order[rows] = at[sorting]
        new[rows] = np.append(True, pair[1:] != pair[:-1])
        rank[order[rows]] = np.maximum.accumulate(np.where(new[rows], rows, 0))
        width *= 2


def _common_lengths(words: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes."""
    room = len(words) - np.maximum(one, two)
    lengths = np.zeros(len(one), np.int64)
    active = np.flatnonzero(room > 0)
    while len(active):
        differ = words[one[active] + lengths[active]] ^ words[two[active] + lengths[active]]
        equal = np.zeros(len(active), np.int64)
        for letters in range(1, 9):
            equal += differ < np.uint64(1 << (64 - 8 * letters))
        lengths[active] = np.minimum(lengths[active] + equal, room[active])
        active = active[(equal == 8) & (lengths[active] < room[active])]
    return lengths


def repeat_lengths(text: np.ndarray) -> np.ndarray:
    """For each position, the longest string from it that also starts elsewhere."""
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    rows = suffix_array(text)
    before = np.where(rows > 0, text[rows - 1].astype(np.int16), -1)
    run_starts = np.append(True, before[1:] != before[:-1]) | (rows == 0)
    run_starts[1:] |= rows[:-1] == 0
    run_ends = np.append(run_starts[1:], True)
    words, longest = _words(text), np.zeros(n, np.int64)
    for at_end, shift in ((run_starts, -1), (run_ends, 1)):
        ends = np.flatnonzero(at_end)
        beside = ends + shift
        paired = (beside >= 0) & (beside < n)
        sampled = np.zeros(n, np.int64)
        sampled[rows[ends[paired]]] = _common_lengths(words, rows[ends[paired]], rows[beside[paired]])
        last = np.zeros(n, np.int64)
        last[rows[ends]] = rows[ends]
        last = np.maximum.accumulate(last)
        np.maximum(longest, sampled[last] - (np.arange(n) - last), out=longest)
    return longest
