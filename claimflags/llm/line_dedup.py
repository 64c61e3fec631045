"""Dropping lines that several documents share, by probing a perfect-hash index."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.llm import perfect_hash
from claimflags.llm.scratch import shuffle_width, stored

BLANKS = b" \t\n\x0b\f\r"
LINES_PER_SHARD = 1_000_000
SHARDS_PER_TASK = 4
PARTS_PER_ID = 1024  # so that rows which repeat an id never meet in one group
NO_ID = 2 ** 63 - 1  # stands for a null document id, so that it sorts last

SHARD_SCHEMA = "shard int, levels array<binary>, fingerprints binary, counts binary, firsts binary"


def line_key(line: bytes, least_chars: int) -> tuple[int, int] | None:
    """Hash and fingerprint of a line's key; None if the key is too short.

    The key is the line without blanks at its ends, A-Z lower-cased.
    """
    key = line.strip(BLANKS).lower()
    if len(key) < least_chars or (len(key) < 4 * least_chars and len(key.decode()) < least_chars):
        return None
    digest = xxhash.xxh3_128_intdigest(key)
    return digest >> 64, digest & (2 ** 64 - 1)


def _signed(values) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def _line_hashes(least_chars: int):
    def hashes(batches):
        for batch in batches:
            ids, parts, first, second = [], [], [], []
            for doc_id, part, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                keys = {line_key(line, least_chars) for line in text.encode().split(b"\n")}
                keys.discard(None)
                ids += [doc_id] * len(keys)
                parts += [part] * len(keys)
                first += [key[0] for key in keys]
                second += [key[1] for key in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), _signed(first), _signed(second)],
                ["doc_id", "part", "line", "fingerprint"])
    return hashes


def _words(table: pa.Table) -> np.ndarray:
    return np.stack([table.column(name).to_numpy().view(np.uint64)
                     for name in ("line", "fingerprint")], axis=1)


def _index_shard(table: pa.Table) -> pa.Table:
    """Arrays of one shard, in the order of the lines' perfect-hash numbers."""
    lines = _words(table)
    levels = perfect_hash.build(lines)
    order = np.argsort(perfect_hash.lookup(levels, lines))
    packed = {name: table.column(name).to_numpy()[order].tobytes()
              for name in ("fingerprint", "documents", "first")}
    return pa.table({"shard": table.column("shard")[:1],
                     "levels": pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary())),
                     "fingerprints": [packed["fingerprint"]], "counts": [packed["documents"]],
                     "firsts": [packed["first"]]})


def _probe(lines: pa.Table, index: pa.Table) -> pa.Table:
    """The (document, line) pairs whose line belongs to an earlier document."""
    found = ["doc_id", "part", "line", "fingerprint"]
    if not index.num_rows or not lines.num_rows:
        return lines.slice(0, 0).select(found)
    row = index.slice(0, 1).to_pylist()[0]
    levels = [np.frombuffer(x, np.uint8) for x in row["levels"]]
    fingerprints, counts, firsts = (np.frombuffer(row[name], np.int64)
                                    for name in ("fingerprints", "counts", "firsts"))
    number = perfect_hash.lookup(levels, _words(lines))
    drop = ((number >= 0) & (fingerprints[number] == lines.column("fingerprint").to_numpy())
            & (counts[number] > 1) & (firsts[number] != lines.column("doc_id").to_numpy()))
    return lines.select(found).filter(pa.array(drop))


def _without_lines(least_chars: int):
    def rewrite(batches):
        for batch in batches:
            rows = []
            for doc_id, text, dropped in zip(*(batch.column(i).to_pylist() for i in range(3))):
                lines = text.encode().split(b"\n")
                gone = {(d["line"] % 2 ** 64, d["fingerprint"] % 2 ** 64) for d in dropped or ()}
                kept = [x for x in lines if line_key(x, least_chars) not in gone] if gone else lines
                clean = b"\n".join(kept)
                rows.append((None if doc_id == NO_ID else doc_id, len(lines), len(lines) - len(kept),
                             clean.decode(), hashlib.sha256(clean).hexdigest()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(),
                                                          pa.string(), pa.string()))],
                ["doc_id", "n_lines", "n_dropped", "text", "kept_sha256"])
    return rewrite


def drop_shared_lines(documents: DataFrame, least_chars: int = 10, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Remove each line found in several documents from all but the smallest id.

    Lines are compared by key (see ``line_key``); keys under ``least_chars``
    code points are never removed. All distinct lines are split into shards. A
    shard's minimal perfect hash numbers its lines and addresses plain arrays
    of fingerprints, document counts and first ids; documents probe these
    arrays with their line hashes. A shard that gets more probes than others,
    because one line occurs in a third of all documents, say, is copied as
    often as its counted probes ask for, and its probes are dealt to the copies.

    Returns ``doc_id``, ``n_lines``, ``n_dropped``, the remaining ``text`` and
    its ``kept_sha256``, one row per input row. A null or empty text is one
    empty line. Rows that repeat an id count as one document; rows with a null
    id count as one document that comes last. Other columns are ignored; an
    empty table gives an empty result.
    """
    width = shuffle_width(documents)
    texts = (documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                              F.coalesce(F.col(text_column), F.lit("")).alias("text"))
             .select("doc_id", F.pmod(F.xxhash64("text"), F.lit(PARTS_PER_ID)).cast("int").alias("part"),
                     "text"))
    lines = stored(texts.mapInArrow(_line_hashes(least_chars),
                                    "doc_id long, part int, line long, fingerprint long"), "line_hashes")
    distinct = stored(lines.groupBy("line", "fingerprint")
                      .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first")),
                      "distinct_lines")
    shards = max(SHARDS_PER_TASK * width, -(-distinct.count() // LINES_PER_SHARD))
    shard = F.pmod(F.xxhash64("line", "fingerprint"), F.lit(shards)).cast("int").alias("shard")
    probed = stored(distinct.groupBy(shard).agg(F.sum("documents").alias("probes")), "line_probes")
    fair_share = 1.5 * (probed.agg(F.sum("probes")).first()[0] or 0) / shards
    # One row for each crowded shard, of a million lines or more on large tables.
    crowded = (probed.where(F.col("probes") > fair_share)
               .select("shard", F.ceil(F.col("probes") / F.lit(fair_share)).cast("int").alias("copies")))
    copies = F.coalesce("copies", F.lit(1))
    index = (distinct.select("*", shard).groupBy("shard").applyInArrow(_index_shard, SHARD_SCHEMA)
             .join(crowded, "shard", "left")
             .withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop("copies"))
    probes = (lines.select("*", shard).join(crowded, "shard", "left")
              .withColumn("copy", F.pmod(F.xxhash64("doc_id", "part"), copies).cast("int")).drop("copies"))
    dropped = (probes.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy"))
               .applyInArrow(_probe, "doc_id long, part int, line long, fingerprint long")
               .groupBy("doc_id", "part")
               .agg(F.collect_set(F.struct("line", "fingerprint")).alias("dropped")))
    return (texts.join(dropped, ["doc_id", "part"], "left").select("doc_id", "text", "dropped")
            .mapInArrow(_without_lines(least_chars),
                        "doc_id long, n_lines long, n_dropped long, text string, kept_sha256 string"))
