"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer as VocabularyFile

from claimflags.llm.token_alignment import Incidence, align_tokenizers, load_tokenizer, row_products
from tests.llm.rows import SCHEMA, odd_rows, table

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = ["a<|endoftext|>b </s><s>", "▁ is no blank", "naïve 日本語 😀👩‍👧 \x00\x01", " two  blanks \r\n\t\n ",
             "ab" * 900, "=" * 301 + "a", "﻿x\x85y", "é ​", "I'll 've 'S 12345.678"]


def test_row_products():
    rng = np.random.default_rng(3)
    left, right = rng.random((7, 9)) < 0.4, rng.random((9, 1)) < 2
    right = np.eye(5, dtype=bool)[rng.integers(0, 5, 9)] & right
    csr = lambda m: Incidence(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1])
    weights = rng.integers(1, 9, 9)
    product = np.zeros((7, 5), int)
    for row, column, value in zip(*row_products(csr(left), csr(right), weights)):
        product[row, column] += value
    assert (product == left.astype(int) @ np.diag(weights) @ right.astype(int)).all()
    back = csr(right).transposed(5)
    assert [back.columns[s:e].tolist() for s, e in zip(back.starts, back.starts[1:])] == [
        np.flatnonzero(right[:, i]).tolist() for i in range(5)]


def walk(text, a, b):
    """(groups text, tokens, linked id pairs) by comparing ends one by one."""
    left, right = a.ids(text) if text else None, b.ids(text) if text else None
    if left is None or right is None:
        return "", (0, 0, 0), []
    groups, links, i, j = [], [], 0, 0
    while i < len(left):
        first, ids = (i, j), (left, right)
        ends = [a.lengths[left[i]], b.lengths[right[j]]]
        i, j = i + 1, j + 1
        while ends[0] != ends[1]:
            if ends[0] < ends[1]:
                ends[0] += a.lengths[left[i]]
                i += 1
            else:
                ends[1] += b.lengths[right[j]]
                j += 1
        groups.append("|".join(",".join(map(str, x[s:e])) for x, s, e in zip(ids, first, (i, j))))
        links.append((left[i - 1], right[j - 1]))
    return ";".join(groups), (len(left), len(right), len(groups)), links


def test_alignment_matches_a_walk(spark):
    a, b = (load_tokenizer(f"{FOLDER}/{name}") for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    rows = odd_rows() + [(100 + i, text, "s") for i, text in enumerate(ODD_TEXTS)]
    found = align_tokenizers(table(spark, rows).repartition(3)).collect()
    walked = [(doc_id, *walk(text, a, b)) for doc_id, text, _ in rows]
    counts = Counter(link for *_, links in walked for link in links)
    highest = defaultdict(int)
    for (_, second), n in counts.items():
        highest[second] = max(highest[second], n)
    expected = Counter(
        (doc_id, *sizes, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for doc_id, groups, sizes, links in walked)
    assert expected == Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
                               for r in found)
    by_id = {r.doc_id: r for r in found}
    assert by_id[101].n_a == 0 and by_id[100].n_a > 0  # a piece's blank mark is not spelled back
    assert all(r.n_links <= r.n_overlaps <= r.n_a + r.n_b and r.n_links <= r.n_shared for r in found)
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_ranks_equal_the_vocabulary_file():
    other = VocabularyFile.from_file(f"{FOLDER}/byte_bpe_50k.json")
    other.encode_special_tokens = True
    ranks = load_tokenizer(f"{FOLDER}/byte_bpe_50k.tiktoken")
    for text in ODD_TEXTS + [t for _, t, _ in odd_rows() if t]:
        assert ranks.ids(text) == other.encode(" " + text, add_special_tokens=False).ids
