"""The word-pair model against counts in plain dictionaries."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflags.llm import language_model, queries
from claimflags.llm.language_model import discounts, score_texts
from tests.llm.rows import SCHEMA, odd_rows, table


def tokens(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["</s>"]


class PlainModel:
    def __init__(self, texts):
        lists = [tokens(t) for t in texts]
        self.words = Counter(w for ws in lists for w in ws)
        self.pairs = Counter(p for ws in lists for p in zip(["<s>"] + ws, ws))
        self.contexts = Counter()
        self.followers, self.before = defaultdict(Counter), Counter()
        for (v, w), n in self.pairs.items():
            self.contexts[v] += n
            self.followers[v][min(n, 3)] += 1
            self.before[w] += 1
        spread = lambda counts: np.array([sum(n == k for n in counts) for k in (1, 2, 3, 4)])
        self.d2, self.d1 = discounts(spread(self.pairs.values())), discounts(spread(self.before.values()))

    def single(self, w):
        if not self.pairs:
            return 1.0
        spared = sum(self.d1[min(n, 3)] for n in self.before.values())
        n = self.before[w]
        return (n - self.d1[min(n, 3)] + spared / (len(self.words) + 1)) / len(self.pairs)

    def chance(self, v, w):
        if not self.contexts[v]:
            return self.single(w)
        n = self.pairs[v, w]
        spared = sum(self.d2[k] * count for k, count in self.followers[v].items())
        return (n - self.d2[min(n, 3)] + spared * self.single(w)) / self.contexts[v]

    def scores(self, text):
        ws, total = tokens(text), sum(self.words.values())
        base = sum(math.log10((self.words[w] + 0.1) / (total + 0.1 * (len(self.words) + 1))) for w in ws)
        return (len(ws), sum(w in self.words for w in ws), total, base,
                sum(math.log10(self.chance(v, w)) for v, w in zip(["<s>"] + ws, ws)))


def in_training(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 != 0


@pytest.mark.parametrize("block_bytes", [5_000, 16_000_000])
def test_scores_match_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rows = odd_rows() + [(60, "ÄB Äb äb \x1f\x0bW1 w1", "s"), (63, "never seen words", "s")]
    found = score_texts(table(spark, rows).repartition(3), F.crc32(F.col("doc_id").cast("string")) % 10 != 0).collect()
    model = PlainModel([text for doc_id, text, _ in rows if in_training(doc_id)])
    key = lambda row: (row[0] is None, row[0] or 0, row[2], row[5])
    expected = sorted(((doc_id, not in_training(doc_id), *model.scores(text)) for doc_id, text, _ in rows), key=key)
    assert len(found) == len(rows)
    for got, want in zip(sorted(map(tuple, found), key=key), expected):
        assert got[:5] == want[:5] and got[5:] == pytest.approx(want[5:], rel=1e-9)


def test_chances_add_up():
    model = PlainModel(["a b a b c", "a c c d", "b b a", "", "e a b"])
    for context in ["<s>", "a", "c", "e", "new"]:
        assert sum(model.chance(context, w) for w in [*model.words, "unknown"]) == pytest.approx(1)


def test_without_training_rows(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
    found = score_texts(table(spark, odd_rows()), F.lit(None).cast("boolean")).collect()
    assert len(found) == len(odd_rows()) and all(r.held_out and r.n_known == r.score == r.base_score == 0 for r in found)


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_root):
    found = queries.language_model_scores(spark, f"{data_root}/sf0.01").where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    print(found)
    assert found[0] > found[1] + 0.2 * found[2]
