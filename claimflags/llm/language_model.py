"""Scores of texts under an interpolated modified Kneser-Ney word-pair model.

Counts are kept as sorted hash arrays. Documents are dealt into blocks of even size;
each block sends its distinct words and word pairs, sorted and cut into shards by
hash, with their counts. A shard adds them up over all blocks and answers each block in the
order of its own keys, so no worker needs a model larger than its block: it maps the block's
slice of the model from a local file and scores the block's documents with it.

The shards also tell each block which pairs it is the first to hold. Counts of distinct
neighbours then are plain sums over the blocks, and a word that follows or precedes a
large part of the vocabulary never gathers in one task.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflags.llm.scratch import stored
from claimflags.llm.shingles import word_hashes

BLOCK_BYTES = 8_000_000
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
MIX = np.uint64(0x9E3779B97F4A7C15)
WORDS, PAIRS, NEIGHBOURS = 0, 1, 2  # what a message counts

MESSAGE = "kind int, shard int, block int, keys binary, counts binary"
ANSWER = "kind int, shard int, block int, totals binary, first binary"
SUMMARY = -1  # in place of a block: how many keys of a shard count 1, 2, 3, 4 or more than 0, and the sum


def _pack(batches):
    """The rows of each block as one compressed table, so that shuffling them costs little."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        order = np.argsort(blocks, kind="stable")
        names, starts = np.unique(blocks[order], return_index=True)
        packed = []
        for start, stop in zip(starts, [*starts[1:], len(blocks)]):
            part = batch.take(pa.array(order[start:stop]))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                writer.write_batch(part)
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(packed, pa.binary())], ["block", "rows"])


def _planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, and so on: small numbers compress well this way."""
    return values.reshape(-1, 1).view(np.uint8).T.tobytes()


def _values(planes: bytes, kind: type, rows: int = 1) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).reshape(rows, -1)


class Block:
    """The tokens of a block of documents, each with the token before it."""

    def __init__(self, packed: pa.Table):
        self.rows = pa.concat_tables(pa.ipc.open_stream(rows).read_all()
                                     for rows in packed.column("rows").to_pylist())
        texts = [word_hashes((text or "").encode().lower()) for text in self.rows.column("text").to_pylist()]
        self.sizes = np.array([len(t) + 1 for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.tokens = np.concatenate([part for text in texts for part in (text, [END])])
        before = np.concatenate([[START], self.tokens[:-1]])
        before[self.starts] = START
        self.training = np.repeat(self.rows.column("training").to_numpy(), self.sizes)
        pairs = (before ^ (before >> np.uint64(29))) * MIX + self.tokens
        pairs = (pairs ^ (pairs >> np.uint64(32))) * MIX
        # Words include the start, which counts as often as it precedes a token.
        self.words, place = np.unique(np.append(self.tokens, START), return_inverse=True)
        self.token_word = place[:-1]
        self.before_word = np.concatenate([place[-1:], place[:-2]])
        self.before_word[self.starts] = place[-1]
        self.distinct, self.sample, self.pair = np.unique(pairs, return_index=True, return_inverse=True)

    def word_counts(self, places: np.ndarray) -> np.ndarray:
        return np.bincount(places, minlength=len(self.words))


def _messages(block: int, kind: int, keys: np.ndarray, counts: list[np.ndarray], shards: int) -> list[tuple]:
    """``counts`` (one array each) of the sorted ``keys``, cut where the shards' hash ranges end."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
    table = np.array(counts, np.int32)
    return [(kind, shard, block, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(table[:, a:b]))
            for shard, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    types = {"int": pa.int32(), "binary": pa.binary()}
    fields = [pa.field(name, types[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    return pa.table([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], pa.schema(fields))


def _count(shards: int):
    def count(packed: pa.Table) -> pa.Table:
        number, block = packed.column("block")[0].as_py(), Block(packed)
        known, starts = block.training, block.starts[block.training[block.starts]]
        words = block.word_counts(np.append(block.token_word[known], block.before_word[starts]))
        pairs = np.bincount(block.pair[known], minlength=len(block.distinct))
        return _table(_messages(number, WORDS, block.words, [words], shards)
                      + _messages(number, PAIRS, block.distinct, [pairs], shards), MESSAGE)
    return count


def _add_up(messages: pa.Table) -> pa.Table:
    """Answer every block's message with the totals over all blocks, and sum up the shard."""
    rows = messages.sort_by("block").to_pylist()
    sizes = [len(r["keys"]) // 8 for r in rows]
    keys = np.concatenate([np.cumsum(_values(r["keys"], np.uint64)) for r in rows])
    counts = np.hstack([_values(r["counts"], np.int32, len(r["counts"]) // 4 // n) for r, n in zip(rows, sizes)])
    seen = np.flatnonzero(counts.any(axis=0))
    known, first = np.unique(keys[seen], return_index=True)
    is_first = np.zeros(len(keys), bool)
    is_first[seen[first]] = True
    # A key that no training document holds finds another one's place, and counts nothing.
    place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    sums = np.array([np.bincount(place[seen], c[seen], len(known)) for c in counts]).astype(np.int64)
    totals = np.where(known[place] == keys, sums[:, place], 0) if len(known) else np.zeros(counts.shape, np.int64)
    summary = np.array([[*((s == k).sum() for k in (1, 2, 3, 4)), (s > 0).sum(), s.sum()] for s in sums], np.int64)
    kind, shard = rows[0]["kind"], rows[0]["shard"]
    stops = np.cumsum(sizes)
    return _table([(kind, shard, SUMMARY, summary.tobytes(), b"")]
                  + [(kind, shard, r["block"], _planes(totals[:, stop - n:stop]), is_first[stop - n:stop].tobytes())
                     for r, stop, n in zip(rows, stops, sizes)], ANSWER)


def _answers(table: pa.Table, kind: int, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The totals of a block's keys, in their order, and whether the block holds them first."""
    rows = sorted((r for r in table.to_pylist() if r["kind"] == kind), key=lambda r: r["shard"])
    return (np.hstack([_values(r["totals"], np.int64, columns) for r in rows]),
            np.concatenate([np.frombuffer(r["first"], bool) for r in rows]))


def _count_neighbours(shards: int):
    """Per word: its followers seen once, twice and more often, and its distinct predecessors."""
    def count(packed: pa.Table, answers: pa.Table) -> pa.Table:
        number, block = packed.column("block")[0].as_py(), Block(packed)
        (totals,), first = _answers(answers, PAIRS)
        sample, totals = block.sample[first], totals[first]
        followers = [block.word_counts(block.before_word[sample[chosen]])
                     for chosen in (totals == 1, totals == 2, totals > 2)]
        predecessors = block.word_counts(block.token_word[sample])
        return _table(_messages(number, NEIGHBOURS, block.words, [*followers, predecessors], shards), MESSAGE)
    return count


def discounts(summary: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many keys count 1 to 4.

    The usual estimate needs keys of all four counts and discounts between 0 and the count; where
    it has none, half the count is taken off.
    """
    n = summary[:4].astype(float)
    found = np.array([0, 0.5, 1.0, 1.5])
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    for k in (1, 2, 3):
        if n[k - 1] and n[k]:
            estimate = k - (k + 1) * share * n[k] / n[k - 1]
            found[k] = estimate if 0 < estimate < k else found[k]
    return found


@dataclass
class Totals:
    """Sums over the whole corpus."""

    tokens: int
    words: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    distinct_pairs: int
    word_share: float  # left by the discounts of single words for all words alike

    @classmethod
    def of(cls, answers: DataFrame, neighbours: DataFrame, documents: int) -> Totals:
        def summed(table: DataFrame, kind: int, column: int) -> np.ndarray:
            found = table.where((F.col("block") == SUMMARY) & (F.col("kind") == kind)).select("totals").toLocalIterator()
            return sum((np.frombuffer(r.totals, np.int64).reshape(-1, 6)[column] for r in found), np.zeros(6, np.int64))
        words, pairs, before = summed(answers, WORDS, 0), summed(answers, PAIRS, 0), summed(neighbours, NEIGHBOURS, 3)
        off = discounts(before)
        left = off[1] * before[0] + off[2] * before[1] + off[3] * (before[4] - before[0] - before[1])
        # The start is among the words but no token.
        return cls(int(words[5]) - documents, int(words[4]) - (documents > 0), discounts(pairs), off,
                   int(before[5]), left / before[5] if before[5] else 1.0)


def _mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a file of this task, mapped into memory; the file has no name and ends with the task."""
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def _score(totals: Totals, names: list[str]):
    def score(packed: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(packed)
        (word_counts,), _ = _answers(answers, WORDS)
        (pair_counts,), _ = _answers(answers, PAIRS)
        (once, twice, often, before), _ = _answers(answers, NEIGHBOURS, 4)
        taken = totals.pair_discounts
        single = totals.word_share / (totals.words + 1) + (
            (before - totals.word_discounts[np.minimum(before, 3)]) / max(totals.distinct_pairs, 1))
        spared = taken[1] * once + taken[2] * twice + taken[3] * often
        first, second = block.before_word[block.sample], block.token_word[block.sample]
        context = word_counts[first]
        seen = np.maximum(context, 1)
        chance = np.where(context > 0, (pair_counts - taken[np.minimum(pair_counts, 3)] + spared[first] * single[second])
                          / seen, single[second])
        base = np.log10((word_counts + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
        pair_scores = _mapped(np.log10(chance))
        per_text = lambda values: np.add.reduceat(values, block.starts)
        return pa.table([
            block.rows.column("doc_id"), pa.array(~block.rows.column("training").to_numpy()), pa.array(block.sizes),
            pa.array(per_text((word_counts[block.token_word] > 0).astype(np.int64))),
            pa.array(np.full(len(block.sizes), totals.tokens)), pa.array(per_text(base[block.token_word])),
            pa.array(per_text(pair_scores[block.pair]))], names)
    return score


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every text with a word-pair model of the rows where ``training`` is true.

    Words are runs without ASCII blanks, A-Z lower-cased; every text closes with an end token. Returns
    per row ``doc_id``, ``held_out`` (not in training), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed counts of single words) and ``score``
    (log10 probability by the model). Words and pairs are told apart by 64-bit hashes.

    A null text counts as empty and has its end token only. Where ``training`` is null the row is held out. Repeated
    rows count each. Without training rows all texts score 0. Other columns are ignored; an empty table
    gives an empty result. A worker holds one block of ``BLOCK_BYTES``, or one text if that is longer.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                             F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1), F.count_if("training")).first()
    blocks = -(-(size[0] or 1) // BLOCK_BYTES)
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")
    packed = texts.select(number, "*").mapInArrow(_pack, "block int, rows binary").groupBy("block")

    def totalled(messages: DataFrame, name: str) -> DataFrame:
        return stored(messages.groupBy("kind", "shard").applyInArrow(_add_up, ANSWER), name)

    def by_block(answers: DataFrame):
        return answers.where(F.col("block") != SUMMARY).groupBy("block")

    counts = totalled(packed.applyInArrow(_count(blocks), MESSAGE), "language_model_counts")
    neighbours = totalled(packed.cogroup(by_block(counts.where(F.col("kind") == PAIRS)))
                          .applyInArrow(_count_neighbours(blocks), MESSAGE), "language_model_neighbours")
    totals = Totals.of(counts, neighbours, size[1])
    schema = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
              "n_known long, train_tokens long, base_score double, score double")
    return packed.cogroup(by_block(counts.unionByName(neighbours))).applyInArrow(
        _score(totals, [field.split()[0] for field in schema.split(", ")]), schema)
