"""Duplicate operators against brute-force versions over the same rows."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimflags.llm import perfect_hash
from claimflags.llm.components import connected_components
from claimflags.llm.exact_dedup import exact_duplicates
from claimflags.llm.line_dedup import drop_shared_lines
from claimflags.llm.near_duplicates import VALUES, least_matches, near_duplicates, rows_per_band
from claimflags.llm.repeated_passages import remove_repeated_passages
from claimflags.llm.run_length_index import repeat_lengths
from tests.llm.rows import SCHEMA, odd_rows, table, words


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, keep):
    rows = odd_rows()
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    found = exact_duplicates(table(spark, rows), keep=keep).collect()
    rank = lambda i: -1 if i is None else i
    pick = min if keep == "smallest" else max
    expected = Counter((i, pick(ids, key=rank), len(ids), sha(text))
                       for text, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert kept == Counter(sha(text) for text in groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def line_key(line):
    return line.encode().strip(b" \t\n\x0b\f\r").lower().decode()


@pytest.mark.parametrize("per_shard", [1_000_000, 5])
def test_shared_lines(spark, monkeypatch, per_shard):
    """Few lines a shard give more shards than tasks, and the common line's shard several copies."""
    monkeypatch.setattr("claimflags.llm.line_dedup.LINES_PER_SHARD", per_shard)
    rows = odd_rows() + [(1000 + i, f"{words(i, 5)}\na very common line", "s0") for i in range(200)]
    rank = lambda i: 2 ** 63 if i is None else i
    holders = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(rank(doc_id))
    expected = Counter()
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 10 or min(holders[line_key(x)]) == rank(doc_id)]
        expected[doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    found = drop_shared_lines(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in found) == expected
    assert sum(r.n_dropped for r in found) >= 3


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 2 ** 64, (5000, 2), np.uint64)
    keys[:100, 0] = keys[0, 0]  # keys that share a word
    levels = perfect_hash.build(keys)
    assert sorted(perfect_hash.lookup(levels, keys)) == list(range(5000))


def common_length(text, one, two):
    length = 0
    while max(one, two) + length < len(text) and text[one + length] == text[two + length]:
        length += 1
    return length


@pytest.mark.parametrize("text", [b"", b"a", b"aaaaaaaaaaaaaaaaaaaa", b"abracadabra" * 4, b"ab\0\0ab\0\0\0",
                                  bytes(np.random.default_rng(2).integers(0, 3, 150, np.uint8))])
def test_repeat_lengths(text):
    expected = [max((common_length(text, i, j) for j in range(len(text)) if j != i), default=0)
                for i in range(len(text))]
    assert list(repeat_lengths(np.frombuffer(text, np.uint8))) == expected


@pytest.mark.parametrize("variants", [1, 20_000])
def test_repeated_passages(spark, variants):
    """The one-by-one count of crowded anchors gives the same result as the index."""
    rows = odd_rows()
    found = Counter()
    for _, text, _ in rows:
        data = (text or "").encode()
        found.update(data[i:i + 200] for i in range(len(data) - 199))
    expected = Counter()
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 199):
            if found[data[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        expected[doc_id, len(data), len(data) - len(kept), spans, sha(kept)] += 1
    result = remove_repeated_passages(table(spark, rows), variants_per_index=variants).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in result) == expected
    assert sum(r.n_spans for r in result) >= 6


def shingles(text):
    parts = (text or "").split()
    width = min(5, len(parts))
    return frozenset(tuple(parts[i:i + width]) for i in range(len(parts) - width + 1)) if parts else frozenset()


@pytest.mark.parametrize("per_block, threshold", [(1500, 0.8), (3, 0.8), (1500, 0.5)])
def test_near_duplicates(spark, monkeypatch, per_block, threshold):
    monkeypatch.setattr("claimflags.llm.near_duplicates.NODES_PER_BLOCK", per_block)
    rows = odd_rows()
    base = words(99, 120)
    for i in range(9):  # each copy changes a few words, so some pairs are similar and others not
        copy = list(base)
        for j in range(i):
            copy[13 * j + 3] = f"new{i}{j}"
        rows.append((100 + i, " ".join(copy), "s1"))
    sets = [shingles(text) for _, text, _ in rows]
    same = lambda a, b: a == b or bool(a | b) and len(a & b) >= threshold * len(a | b)
    partners = [[j for j in range(len(rows)) if j != i and same(sets[i], sets[j])] for i in range(len(rows))]
    classes = list(range(len(rows)))
    for _ in rows:
        classes = [min([classes[i], *(classes[j] for j in partners[i])]) for i in range(len(rows))]
    expected = Counter()
    for i, (doc_id, _, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if classes[j] == classes[i] and rows[j][0] is not None]
        expected[doc_id, min(ids, default=None), len(partners[i])] += 1
    found = near_duplicates(table(spark, rows), threshold).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == expected


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.5, 0.6, 0.8, 0.95])
def test_bands_meet_at_every_threshold(threshold):
    rows = rows_per_band(threshold)
    assert (1 - threshold ** rows) ** (VALUES // rows) <= 1e-4


def test_pruning_never_drops_likely_pairs():
    assert least_matches(120, 0.8, 1e-6) < 80
    assert least_matches(24, 0.8, 1e-6) < least_matches(24, 0.8, 1e-2) <= 24


def test_components_of_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(90, 90), (95, 90), (100, 90)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("operator", [exact_duplicates, drop_shared_lines, remove_repeated_passages,
                                      near_duplicates])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).isEmpty()
