"""Alignment of two tokenizers' tokens by products of sparse incidence matrices.

A token-byte incidence matrix has a row per token and a column per byte of the
text. Bytes that no token boundary parts have equal columns, so each such run of
bytes is kept as one column with its length as weight. The product of one
tokenizer's matrix with the transpose of the other's holds a link for every two
tokens that overlap. Texts are laid end to end, so one product serves a batch.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.llm.scratch import stored

# The published split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 1_000_000

ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, n_overlaps long, n_shared long, "
           "groups_sha256 string, pairs array<long>, pair_links array<int>")


@dataclass
class Tokenizer:
    """``encode`` gives the ids of a text after one space; ``tokens`` the ids' bytes."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def ids(self, text: str) -> list[int] | None:
        """The ids, or None if their bytes do not spell the text."""
        ids = self.encode(text)
        spelled = b"".join(map(self.tokens.__getitem__, ids))
        return ids if spelled == b" " + text.encode() else None


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """Read a vocabulary: byte-level ranks (``.tiktoken``) or pieces (``.model``)."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(model.get_piece_size())
        return Tokenizer(lambda text: model.encode(text, num_threads=1),
                         [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                          else model.id_to_piece(i).replace("▁", " ").encode() for i in pieces])
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Tokenizer(lambda text: encoding.encode_ordinary(" " + text), tokens)


@dataclass
class Incidence:
    """A 0/1 matrix in CSR form: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=width)
        return Incidence(np.concatenate([[0], np.cumsum(counts)]), rows[order])


def row_products(left: Incidence, right: Incidence, weights: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (row, column, value) of ``left · diag(weights) · right``, by Gustavson's rule.

    Row i of the product adds up the rows of ``right`` that the entries of row i
    of ``left`` name. All rows are expanded at once and equal cells added up.
    """
    rows = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    found = right.starts[left.columns + 1] - right.starts[left.columns]
    before = np.cumsum(found) - found
    place = np.arange(found.sum()) - np.repeat(before - right.starts[left.columns], found)
    row, column = np.repeat(rows, found), right.columns[place]
    value = np.repeat(weights[left.columns], found)
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(column) != 0)  # entries of a cell are neighbours
    cells = np.flatnonzero(new)
    return row[cells], column[cells], np.add.reduceat(value, cells) if len(cells) else value


def _incidence(ends: np.ndarray, cuts: np.ndarray) -> Incidence:
    """Tokens ending at ``ends`` over the runs of bytes ending at ``cuts``."""
    return Incidence(np.concatenate([[0], np.searchsorted(cuts, ends) + 1]), np.arange(len(cuts)))


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of A and B that share bytes, and how many; both cover the same text."""
    cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    cuts = cuts[np.diff(cuts, prepend=-1) > 0]
    runs = np.diff(cuts, prepend=0)
    return row_products(_incidence(a_ends, cuts), _incidence(b_ends, cuts).transposed(len(cuts)), runs)


@lru_cache(maxsize=4)
def _labels(size: int, last: bytes) -> np.ndarray:
    """Each id as text followed by a comma, then each followed by ``last``."""
    return np.array([b"%d%b" % (i, mark) for mark in (b",", last) for i in range(size)], object)


def align_texts(texts: list[str | None], a: Tokenizer, b: Tokenizer) -> list[np.ndarray | list]:
    """The columns of ``ALIGNED`` for ``texts``; the last two as (offsets, values) lists."""
    coded = [(x, y) if text and (x := a.ids(text)) is not None and (y := b.ids(text)) is not None
             else ((), ()) for text in texts]
    n_a, n_b = (np.array([len(c[i]) for c in coded], np.int64) for i in (0, 1))
    a_ids, b_ids = (np.fromiter(chain.from_iterable(c[i] for c in coded), np.int64, n.sum())
                    for i, n in ((0, n_a), (1, n_b)))
    a_ends, b_ends = np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])
    left, right, _ = overlap_links(a_ends, b_ends)
    together = a_ends[left] == b_ends[right]
    last_a, last_b = left[together], right[together]  # the last tokens of every group
    document = np.repeat(np.arange(len(texts)), n_a)
    per_text = lambda of, weights=None: np.bincount(of, weights, len(texts)).astype(np.int64)
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)

    # Lay out the groups: each group's A tokens, then its B tokens.
    items = np.empty(len(a_ids) + len(b_ids), object)
    ends_a, ends_b = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    ends_a[last_a] = ends_b[last_b] = 1
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    items[np.arange(len(a_ids)) + (last_b + 1 - in_b)[group_a]] = _labels(
        len(a.tokens), b"|")[a_ids + ends_a * len(a.tokens)]
    items[np.arange(len(b_ids)) + (last_a + 1)[group_b]] = _labels(
        len(b.tokens), b";")[b_ids + ends_b * len(b.tokens)]
    stops = np.cumsum(n_a + n_b)
    digests = [hashlib.sha256(b"".join(items[stop - n:stop].tolist())[:-1]).hexdigest() if n else ""
               for stop, n in zip(stops, n_a + n_b)]

    size = len(a.tokens) * len(b.tokens)
    pairs, links = np.unique(document[last_a] * size + a_ids[last_a] * len(b.tokens) + b_ids[last_b],
                             return_counts=True)
    groups = per_text(document[last_a])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(pairs // size, minlength=len(texts)))])
    return [n_a, n_b, groups, groups, per_text(document[left]),
            per_text(document[last_a], in_a * in_b), digests, (offsets, pairs % size), (offsets, links)]


def _column(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, tuple):
        return pa.ListArray.from_arrays(pa.array(values[0], pa.int32()), pa.array(values[1], kind.value_type))
    return pa.array(values, kind)


def _align(a_path: str, b_path: str):
    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = [field.split()[0] for field in ALIGNED.split(", ")]

    def align(batches):
        a, b = load_tokenizer(a_path), load_tokenizer(b_path)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(
                zero_copy_only=False).astype(np.int64)) // BATCH_BYTES
            cuts = np.flatnonzero(np.diff(sizes, prepend=-1)).tolist() + [batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                part = batch.slice(start, stop - start)
                columns = align_texts(part.column(1).to_pylist(), a, b)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(_column, columns, kinds)], ["doc_id", *names])
    return align


def _count_pairs(batches):
    for batch in batches:
        pairs, links = (batch.column(i).flatten().to_numpy() for i in (0, 1))
        found, place = np.unique(pairs, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(np.bincount(place, links, len(found)).astype(np.int64))],
            ["pair", "links"])


def _score(pairs: np.ndarray, totals: np.ndarray, best: np.ndarray):
    def score(batches):
        for batch in batches:
            rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("pairs").offsets))
            links = batch.column("pair_links").flatten().to_numpy().astype(np.int64)
            place = np.searchsorted(pairs, batch.column("pairs").flatten().to_numpy())
            sums = []
            for values in (links * best[place], links * totals[place]):
                # Whole numbers are added as such: a sum may pass what a double holds exactly.
                total = np.zeros(batch.num_rows, np.int64)
                np.add.at(total, rows, values)
                sums.append(pa.array(total))
            kept = [batch.column(i) for i in range(batch.num_columns - 2)]
            yield pa.RecordBatch.from_arrays([*kept, *sums],
                                             [*batch.schema.names[:-2], "n_best", "count_sum"])
    return score


def align_tokenizers(documents: DataFrame, a_path: str | None = None, b_path: str | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers make of each text.

    ``a_path`` and ``b_path`` are vocabulary files that every executor holds;
    by default ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder that
    the environment variable TOKENIZER_DIR names. Both read the text after one space.

    Returns per row ``doc_id``; the tokens ``n_a`` and ``n_b``; ``n_groups``, the
    smallest stretches at whose ends both tokenizers cut; ``n_links``, pairs of tokens
    that end together; ``n_overlaps``, pairs that share a byte; ``n_shared``, pairs in one
    group; ``groups_sha256`` of the groups' ids (``a1,a2|b1;a3|b2``). A pair of ids counts as
    often as it is linked in all texts: ``n_best`` are the links whose pair counts highest for its
    B id (ties included), and ``count_sum`` adds up the counts of all links.

    Two tokens that end together are a suffix of one another, so there are at most as
    many linked pairs of ids as the two vocabularies have bytes, however large the corpus; their
    counts are sent to every task. A null or empty text, or one that a tokenizer does not
    spell back byte by byte, has no tokens: zeros and an empty digest. Repeated rows
    count each. Other columns are ignored; an empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    a_path = a_path or os.path.join(folder, "byte_bpe_50k.tiktoken")
    b_path = b_path or os.path.join(folder, "piece_bpe_32k.model")
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    aligned = stored(texts.mapInArrow(_align(a_path, b_path), f"doc_id {id_type}, {ALIGNED}"),
                     "token_alignment")
    counts = (aligned.select("pairs", "pair_links").mapInArrow(_count_pairs, "pair long, links long")
              .groupBy("pair").agg(F.sum("links").alias("links")).orderBy("pair").toArrow())
    pairs, totals = (counts.column(i).to_numpy() for i in (0, 1))
    second = pairs % len(load_tokenizer(b_path).tokens)
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, totals)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema[:-2])
    return aligned.mapInArrow(_score(pairs, totals, totals == highest[second]),
                              f"{schema}, n_best long, count_sum long")
