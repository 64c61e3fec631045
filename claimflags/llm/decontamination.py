"""Finding benchmark items in training text with a block-max BM25 index."""

from __future__ import annotations

import re
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.llm.scratch import stored

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 4
ITEMS_PER_INDEX = 50_000
SEQUENCE = 5
LEAKS_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def sequences(words: list[str], length: int = SEQUENCE) -> list[tuple[str, ...]]:
    """Runs of ``length`` words; shorter texts are one run."""
    return [tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))]


def _word_counts(batches):
    """Items that hold each word; the row without a word has all items, their words and the longest."""
    for batch in batches:
        texts = [words for text in batch.column("text").to_pylist() if (words := WORD.findall(text.lower()))]
        found = Counter(word for words in texts for word in set(words))
        sizes = [len(words) for words in texts]
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *found], pa.string()), pa.array([len(texts), *found.values()], pa.int64()),
             pa.array([sum(sizes)] + [0] * len(found), pa.int64()),
             pa.array([max(sizes, default=0)] + [0] * len(found), pa.int64())],
            ["word", "items", "words", "longest"])


class ItemIndex:
    """BM25 weights of items by term, with the largest weight of each block of items.

    Weights are divided by the item's score for its own text as the query, so
    1 means that every term of the item was found. ``found`` (items that hold
    each word), ``n_items``, ``mean`` and ``longest`` (words of an item) are those
    of the whole benchmark, so that scores are the same in whatever parts it comes.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float, answer_share: float,
                 found: dict[str, int], n_items: int, mean: float, longest: int):
        texts = [(item_id, WORD.findall(text.lower())) for item_id, text in items]
        texts = sorted((t for t in texts if t[1]), key=lambda t: len(t[1]))
        self.threshold = threshold
        self.item_ids = [item_id for item_id, _ in texts]
        self.longest = longest
        self.terms: dict[str, int] = {}
        postings = []
        telling: dict[int, float] = {}
        for item, (_, words) in enumerate(texts):
            weights = {}
            for word, n in Counter(words).items():
                rarity = np.log(1 + (n_items - found[word] + 0.5) / (found[word] + 0.5))
                weights[word] = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
            whole, common = sum(weights.values()), 0.0
            for word, weight in sorted(weights.items(), key=lambda w: (w[1], w[0])):
                term = self.terms.setdefault(word, len(self.terms))
                postings.append((term, item, weight / whole))
                common += weight / whole
                if common > threshold / 2:  # the item's commoner terms are worth half the threshold
                    telling[term] = max(telling.get(term, 0.0), weight / whole)
        postings.sort()
        term, self.item, self.weight = (np.array(column) for column in zip(*postings)) if postings \
            else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.place = term * len(texts) + self.item  # in order, so a term's next item is found by search
        self.most = np.maximum.reduceat(self.weight, self.start[:-1]) if len(self.terms) else self.weight
        # So any item above the threshold has telling terms worth the other half in the passage.
        self.telling = np.zeros(len(self.terms) + 1)  # the last stands for unknown words
        self.telling[list(telling)] = list(telling.values())
        # Postings of a term are in item order, so each of its blocks is one run.
        block = self.item // ITEMS_PER_BLOCK
        heads = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        self.head_block = block[heads]
        self.head_most = np.maximum.reduceat(self.weight, heads) if len(heads) else self.weight
        self.head_start = np.searchsorted(term[heads], np.arange(len(self.terms) + 1))
        self.parts = []
        for _, words in texts:
            runs = sequences(words)
            cut = min(len(runs) - 1, int(len(runs) * (1 - answer_share)))
            self.parts.append((set(runs[:cut]) or set(runs), set(runs[cut:])))

    def above_threshold(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that score at least the threshold for a passage's distinct terms.

        Blocks whose summed maxima stay below the threshold are closed. In the
        others, each term stands at its next item. Taken in the order of these
        items, the terms up to the pivot are the first whose largest weights
        could reach the threshold together, so no item before the pivot's can.
        """
        least = self.threshold - 1e-9
        heads = _ranges(self.head_start, terms)
        open_blocks = np.flatnonzero(np.bincount(self.head_block[heads], self.head_most[heads]) >= least)
        found, item = [], 0
        while True:
            at = np.searchsorted(open_blocks, item // ITEMS_PER_BLOCK)
            if at == len(open_blocks):
                return found
            item = max(item, int(open_blocks[at]) * ITEMS_PER_BLOCK)
            places = np.searchsorted(self.place, terms * len(self.item_ids) + item)
            left = places < self.start[terms + 1]
            places, most = places[left], self.most[terms[left]]
            order = np.argsort(self.item[places], kind="stable")
            pivot = np.searchsorted(np.cumsum(most[order]), least)
            if pivot == len(order):
                return found
            if (pivot_item := int(self.item[places[order[pivot]]])) > item:
                item = pivot_item  # its block may be closed, and terms before it have to catch up
                continue
            score = float(self.weight[places[self.item[places] == item]].sum())
            if score >= least:
                found.append((item, score))
            item += 1

    def leaks(self, text: str, passage: int) -> dict[int, tuple[float, float, float]]:
        """Items found in ``text``: best score, question overlap and answer overlap.

        Passages of ``passage`` words overlap by the longest item, so every
        item lies whole in one of them.
        """
        words = WORD.findall(text.lower())
        unknown = len(self.terms)
        terms = np.fromiter(map(self.terms.get, words, repeat(unknown)), np.int64, len(words))
        found: dict[int, tuple[float, float, float]] = {}
        stride = max(1, passage - self.longest)
        starts = np.arange(0, max(1, len(words) - passage + stride), stride)
        worth = np.concatenate([[0.0], np.cumsum(self.telling[terms])])
        most = worth[np.minimum(starts + passage, len(words))] - worth[np.minimum(starts, len(words))]
        for start in starts[most >= self.threshold / 2 - 1e-6].tolist():
            distinct = np.unique(terms[start:start + passage])
            likely = self.above_threshold(distinct[distinct < unknown])
            if likely:
                runs_by_length: dict[int, set[tuple[str, ...]]] = {}
                for item, score in likely:
                    question, answer = self.parts[item]
                    length = len(next(iter(answer)))  # an item under five words is one shorter run
                    if length not in runs_by_length:
                        runs_by_length[length] = set(sequences(words[start:start + passage], length))
                    runs = runs_by_length[length]
                    row = (score, len(question & runs) / len(question), len(answer & runs) / len(answer))
                    found[item] = max(found.get(item, row), row, key=lambda r: (min(r[1:]), r[0]))
        return found


def _ranges(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Row numbers of all of the terms' ranges, one after another."""
    first, sizes = starts[terms], starts[terms + 1] - starts[terms]
    skipped = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if len(terms) else first
    return np.arange(len(skipped)) + skipped


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6,
               least_overlap: float = 0.6, answer_share: float = 0.25, passage: int = 256,
               id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find the benchmark items that occur in training documents.

    Every document is cut into overlapping passages, each of which queries the
    index for all items above ``threshold``; items and blocks of items whose
    largest possible score stays below it are skipped (block-max WAND). A retrieved item counts as a
    leak if the passage holds at least ``least_overlap`` of the five-word runs
    of its question (the first part) and of its answer (the last
    ``answer_share``). An item of fewer words has to occur as a whole.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``score``
    and the two overlaps. The index is built from ``ITEMS_PER_INDEX`` items at
    a time, each sent to all tasks, with one pass over the documents for each.
    Null and empty texts on either side, and items with a null id, match
    nothing. Rows repeated on either side give one row. Other columns are
    ignored; an empty table on either side gives an empty result.
    """
    spark = documents.sparkSession
    items = (benchmark.select(F.col(item_column).cast("long").alias("item_id"),
                              F.col(item_text_column).alias("text"))
             .where("item_id is not null and text is not null").distinct())
    parts = max(1, -(-items.count() // ITEMS_PER_INDEX))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                             F.col(text_column).alias("text")).where("text is not null")
    counts_schema = "word string, items long, words long, longest long"
    counts = stored(items.mapInArrow(_word_counts, counts_schema).groupBy("word").agg(
        F.sum("items").alias("items"), F.sum("words").alias("words"), F.max("longest").alias("longest")),
        "leaks_word_counts")
    whole = counts.where("word is null").first()
    n_items, n_words, longest = (whole["items"], whole["words"], whole["longest"]) if whole else (0, 0, 0)
    found = None
    for part in range(parts):
        part_items = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        own_words = part_items.mapInArrow(_word_counts, counts_schema).select("word")
        frequencies = {r["word"]: r["items"] for r in counts.join(own_words, "word", "left_semi").collect()}
        index = ItemIndex([(r.item_id, r.text) for r in part_items.collect()], threshold, answer_share,
                          frequencies, n_items, n_words / max(1, n_items), longest)
        shared = spark.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            index = shared.value
            size = max(passage, 2 * index.longest)
            for batch in batches:
                rows = [(doc_id, index.item_ids[item], *row)
                        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                        for item, row in index.leaks(text, size).items()
                        if min(row[1:]) >= least_overlap]
                columns = list(zip(*rows)) or [()] * 5
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        leaks = texts.mapInArrow(search, LEAKS_SCHEMA)
        found = leaks if found is None else found.union(leaks)
    return (found.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best"))
            .select("doc_id", "item_id", "best.*"))
