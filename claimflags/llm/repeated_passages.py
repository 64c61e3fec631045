"""Removing every byte that a long repeated string covers, across all documents."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.llm.run_length_index import repeat_lengths
from claimflags.llm.scratch import shuffle_width, stored

ANCHOR = 32  # bytes hashed to choose anchors
PIECE = 1 << 19  # string starts handled at once in a long text
BYTES_PER_INDEX = 2_000_000
VARIANTS_PER_INDEX = 20_000
SEPARATOR = b"\xff"  # occurs in no UTF-8 text
STEP = 0x9E3779B97F4A7C15
DOCUMENT = ["doc_id", "checksum"]

_letters = np.random.default_rng(3).integers(0, 2 ** 64, 256, np.uint64)
_powers = np.cumprod(np.full(PIECE + 2048, STEP, np.uint64))
_inverse = np.cumprod(np.full(PIECE + 2048, pow(STEP, -1, 2 ** 64), np.uint64))


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def text_blocks(text: bytes, length: int) -> np.ndarray:
    """Cut the starts of all ``length``-byte strings of a text into blocks.

    Each string has an anchor, the place in it with the least hash, which
    depends on the string alone; strings in a row with one anchor form a block.
    Rows are the block's first start, its number of starts, the anchor's hash
    and a hash of all bytes that the block's strings cover.
    """
    found = [np.zeros((0, 4), np.uint64)]
    for begin in range(0, len(text) - length + 1, PIECE):
        part = np.frombuffer(text, np.uint8)[begin:begin + PIECE + length - 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_letters[part] * _powers[:len(part)])])

        def hashes(start, end):
            value = (sums[end] - sums[start]) * _inverse[start]
            value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            return value ^ (value >> np.uint64(29))

        grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * _inverse[:len(part) - ANCHOR + 1]
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        place = np.uint64((1 << 20) - 1)
        ranked = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_least_in_windows(ranked, length - ANCHOR + 1) & place).astype(np.int64)
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        ends = np.append(starts[1:], len(anchors))
        found.append(np.stack([(starts + begin).astype(np.uint64), (ends - starts).astype(np.uint64),
                               hashes(anchors[starts], anchors[starts] + ANCHOR),
                               hashes(starts, ends + length - 1)], axis=1))
    return np.concatenate(found)


def _all_blocks(length: int):
    def blocks(batches):
        for batch in batches:
            found = [text_blocks(t.encode(), length) for t in batch.column(2).to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            table = np.concatenate(found or [np.zeros((0, 4), np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(table[:, 0].copy()),
                 pa.array(table[:, 1].astype(np.int32)), pa.array(table[:, 2].copy()),
                 pa.array(table[:, 3].copy())],
                [*DOCUMENT, "start", "starts", "anchor", "content"])
    return blocks


def _cut(length: int):
    def cut(batches):
        for batch in batches:
            ids, checks, starts, counts, anchors, texts = [], [], [], [], [], []
            for doc_id, checksum, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                for block in wanted:
                    ids.append(doc_id)
                    checks.append(checksum)
                    starts.append(block["start"])
                    counts.append(block["starts"])
                    anchors.append(block["anchor"])
                    texts.append(data[block["start"]:block["start"] + block["starts"] + length - 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(checks, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(counts, pa.int32()), pa.array(anchors, pa.int64()), pa.array(texts, pa.binary())],
                [*DOCUMENT, "start", "starts", "anchor", "bytes"])
    return cut


def _index_blocks(length: int):
    """Spans of string starts whose string also starts in another block of the task."""
    def index(table: pa.Table) -> pa.Table:
        texts = table.column("bytes").to_pylist()
        lengths = repeat_lengths(np.frombuffer(SEPARATOR.join(texts), np.uint8))
        sizes = np.array([len(t) + 1 for t in texts])
        begins = np.cumsum(sizes) - sizes
        own = np.repeat(np.arange(len(texts)), sizes)[:len(lengths)]
        place = np.arange(len(lengths)) - begins[own]
        repeated = (lengths >= length) & (place + length < sizes[own])
        edges = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
        first, past = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        rows = pa.array(own[first])
        start = table.column("start").to_numpy()[own[first]] + place[first]
        return pa.table({"doc_id": table.column("doc_id").take(rows),
                         "checksum": table.column("checksum").take(rows),
                         "start": start, "past": start + past - first})
    return index


def _remove(length: int):
    def remove(batches):
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data, merged = text.encode(), []
                for start, end in sorted((s["start"], s["past"] + length - 1) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                cuts = [0, *(place for span in merged for place in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                rows.append((doc_id, len(data), len(data) - len(kept), len(merged), kept,
                             hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
    return remove


def remove_repeated_passages(documents: DataFrame, length: int = 200,
                             variants_per_index: int = VARIANTS_PER_INDEX,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that occurs twice.

    Texts are judged as UTF-8 bytes, all occurrences count, within a document
    too, and none is spared. Strings are gathered by anchor (``text_blocks``),
    so equal strings meet whatever surrounds them. Blocks whose anchor occurs
    once hold no repeat, and blocks that are equal as a whole are repeats. The
    others, at the edges of repeated passages, are joined into texts of bounded
    size, each indexed by its run-length compressed Burrows-Wheeler transform,
    from which match lengths are read off. If one anchor has more than
    ``variants_per_index`` different blocks, too many for one index, the
    strings of those blocks are counted one by one instead.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), the remaining bytes ``kept`` and
    ``kept_sha256``. A null text counts as empty. Repeated rows are repeats of
    each other; null ids are ordinary. Other columns are ignored; an empty
    table gives an empty result. ``length`` must be at least 64.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    width = shuffle_width(documents)
    # A null id travels as zero beside a checksum of its own.
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).select("id", F.coalesce("id", F.lit(0)).alias("doc_id"),
             F.xxhash64("text", F.col("id").isNull()).alias("checksum"), "text")
    blocks = stored(texts.select(*DOCUMENT, "text").mapInArrow(
        _all_blocks(length), "doc_id long, checksum long, start long, starts int, anchor long, content long"),
        "passage_blocks")
    anchors = stored(blocks.groupBy("anchor")
                     .agg(F.count(F.lit(1)).alias("blocks"), F.min("content").alias("least"),
                          F.max("content").alias("most")).where("blocks > 1")
                     .select("anchor", (F.col("least") != F.col("most")).alias("varied")),
                     "passage_anchors")
    repeated = stored(blocks.join(anchors, "anchor"), "passage_repeats")
    varied = repeated.where("varied")
    variants = stored(varied.groupBy("anchor", "content")
                      .agg(F.count(F.lit(1)).alias("blocks"),
                           F.min(F.struct(*DOCUMENT, "start", "starts")).alias("sample")),
                      "passage_variants")
    crowded = stored(variants.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"))
                     .where(F.col("variants") > variants_per_index).select("anchor"), "passage_crowded")
    wanted = (variants.select("anchor", "sample.*").groupBy(*DOCUMENT)
              .agg(F.collect_list(F.struct("start", "starts", "anchor")).alias("wanted")))
    samples = stored(texts.dropDuplicates(DOCUMENT).join(wanted, DOCUMENT).select(*DOCUMENT, "text", "wanted")
                     .mapInArrow(_cut(length), "doc_id long, checksum long, start long, starts int, "
                                               "anchor long, bytes binary"), "passage_samples")
    size = samples.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    tasks = width + size // BYTES_PER_INDEX
    indexed = (samples.join(crowded, "anchor", "left_anti")
               .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
               .applyInArrow(_index_blocks(length), "doc_id long, checksum long, start long, past long"))
    strings = (samples.join(crowded, "anchor", "left_semi")
               .withColumn("skip", F.explode(F.sequence(F.lit(0), F.col("starts") - 1)))
               .select(*DOCUMENT, (F.col("start") + F.col("skip")).alias("start"),
                       F.md5(F.substring("bytes", F.col("skip") + 1, F.lit(length))).alias("string")))
    several = strings.groupBy("string").agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    counted = (strings.join(several, "string")
               .select(*DOCUMENT, "start", (F.col("start") + 1).alias("past")))
    whole = (repeated.where("not varied")
             .unionByName(varied.join(variants.where("blocks > 1").select("anchor", "content"),
                                      ["anchor", "content"]))
             .select(*DOCUMENT, "start", (F.col("start") + F.col("starts")).alias("past")))
    spans = (whole.union(indexed).union(counted).groupBy(*DOCUMENT)
             .agg(F.collect_set(F.struct("start", "past")).alias("spans")))
    return (texts.join(spans, DOCUMENT, "left").select("id", "text", "spans")
            .mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                         "kept binary, kept_sha256 string"))
