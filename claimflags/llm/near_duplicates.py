"""Near duplicates: a Jaccard join on word shingles with Bayesian pruning."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflags.llm.components import connected_components
from claimflags.llm.scratch import shuffle_width, stored
from claimflags.llm.shingles import MinHasher, shingle_set

VALUES = 120  # MinHash values of a signature
MISSED = 1e-4  # largest share of pairs at the threshold that meet in no band
STEP = 24  # MinHash values compared between two looks at the posterior
NODES_PER_BLOCK, SHINGLES_PER_BLOCK = 1_500, 2_000_000
ROWS_PER_TASK = 50_000


def rows_per_band(threshold: float) -> int:
    """Most MinHash values a band can join while at most ``MISSED`` pairs are lost.

    Longer bands bring fewer unlike texts together; a pair at ``threshold``
    agrees in a band of n values with probability ``threshold ** n``.
    """
    return max((n for n in range(1, 11) if VALUES % n == 0
                and (1 - threshold ** n) ** (VALUES // n) <= MISSED), default=1)


def least_matches(values: int, threshold: float, tolerance: float) -> int:
    """Fewest agreeing values, of ``values`` compared, that keep a pair alive.

    With a uniform prior, the posterior probability that the similarity
    reaches ``threshold`` after m agreements equals the chance of at most m
    successes in ``values + 1`` draws that succeed with ``threshold``.
    """
    tail = 0.0
    for matches in range(values + 1):
        tail += comb(values + 1, matches) * threshold ** matches * (1 - threshold) ** (values + 1 - matches)
        if tail >= tolerance:
            return matches
    return values


def united(labels: np.ndarray, row: int, partners: np.ndarray) -> None:
    """Give ``row``, its partners and all that are one with them the least label."""
    if len(partners):
        own = np.unique(np.append(labels[partners], labels[row]))
        labels[np.isin(labels, own)] = own[0]


def _groups(table: pa.Table, columns: list[str]):
    """Slices of ``table`` with equal values in ``columns``."""
    table = table.sort_by([(c, "ascending") for c in columns])
    keys = np.stack([table.column(c).to_numpy() for c in columns])
    heads = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    for start, end in zip(heads, np.append(heads[1:], table.num_rows)):
        yield table.slice(start, end - start)


def _blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks to compare; equal blocks come as one."""
    block = table.column("block").to_numpy()
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    return np.flatnonzero(block == low), np.flatnonzero(block == high)


def _in_block_pairs(rows: DataFrame, group: str, blocks: Column, tasks: int) -> DataFrame:
    """Send rows to every pair of blocks of their group in which they take part.

    A group small enough for one task is one block. Larger ones are cut into
    ``blocks`` by hashed node, and any two blocks meet in a task of their own.
    """
    return (rows.withColumn("blocks", blocks.cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .withColumn("task", F.pmod(F.xxhash64(group, "low", "high"), F.lit(tasks)))
            .drop("other", "blocks"))


def _sketches(hasher: MinHasher):
    def sketch(batches):
        for batch in batches:
            sets = [shingle_set(t.encode()) for t in batch.column("text").to_pylist()]
            keys = np.array([[s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s * (s | np.uint64(1)))]
                             for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("checksum"), pa.array(keys[:, 0].copy()),
                 pa.array(keys[:, 1].copy()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hasher.signature(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "checksum", "set_a", "set_b", "shingles", "signature"])
    return sketch


def _band_keys(rows: int):
    bands = VALUES // rows

    def band_keys(batches):
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
            values = values.reshape(-1, bands, rows).astype(np.uint64)
            keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), values.shape[:2]).copy()
            for i in range(rows):
                keys = (keys ^ values[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).view(np.int64)),
                 pa.array(np.repeat(batch.column("node").to_numpy(), bands))], ["band", "node"])
    return band_keys


def _prune(threshold: float, tolerance: float):
    """Link the nodes of each bucket whose signatures stay likely to the end."""
    stops = [(n, least_matches(n, threshold, tolerance))
             for n in range(STEP, VALUES + 1, STEP)]

    def prune(table: pa.Table) -> pa.Table:
        nodes, roots = [], []
        for bucket in _groups(table, ["band", "low", "high"]):
            signatures = np.frombuffer(b"".join(bucket.column("signature").to_pylist()),
                                       np.uint16).reshape(bucket.num_rows, -1)
            node = bucket.column("node").to_numpy()
            left, right = _blocks(bucket)
            labels = np.arange(bucket.num_rows)
            for at, row in enumerate(left):
                partners = right[at + 1:] if bucket["low"][0] == bucket["high"][0] else right
                matches = np.zeros(len(partners), int)
                for stop, least in stops:
                    part = slice(stop - STEP, stop)
                    matches += (signatures[partners, part] == signatures[row, part]).sum(axis=1)
                    partners, matches = partners[matches >= least], matches[matches >= least]
                united(labels, row, partners)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            nodes.append(node[linked])
            roots.append(node[labels[linked]])
        return pa.table({"node": np.concatenate(nodes), "root": np.concatenate(roots)})
    return prune


def _set_rows(batches):
    for batch in batches:
        sets = [shingle_set(t.encode()).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("family"), batch.column("copies"),
             batch.column("blocks"), pa.array(sets, pa.binary())],
            ["node", "family", "copies", "blocks", "set"])


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of shingles that each set of ``left`` shares with each of ``right``."""
    sizes = [len(s) for s in sets]
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    several = found[column] > 1  # a shingle of one set alone adds nothing
    row, column = row[several], np.unique(column[several], return_inverse=True)[1]
    counts = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        present = np.zeros((len(sets), 4096), np.float32)
        present[row[part], column[part] - start] = 1
        counts += present[left] @ present[right].T
    return counts


def _verify(threshold: float):
    """Count each node's links by exact similarity and unite linked nodes."""
    def verify(table: pa.Table) -> pa.Table:
        nodes, roots, links = [], [], []
        for family in _groups(table, ["family", "low", "high"]):
            node, copies = family.column("node").to_numpy(), family.column("copies").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in family.column("set").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            left, right = _blocks(family)
            same = family["low"][0] == family["high"][0]
            shared = shared_counts(sets, left, right).astype(np.int64)
            either = sizes[left][:, None] + sizes[right][None, :] - shared
            linked = shared >= threshold * either - 1e-9
            if same:
                np.fill_diagonal(linked, False)
            count = np.zeros(len(node), np.int64)
            count[left] += linked @ copies[right]
            if not same:
                count[right] += linked.T @ copies[left]
            labels = np.arange(len(node))
            for at, row in enumerate(left):
                united(labels, row, right[linked[at]])
            own = np.flatnonzero(count)
            nodes.append(node[own])
            roots.append(node[labels[own]])
            links.append(count[own])
        return pa.table({"node": np.concatenate(nodes), "root": np.concatenate(roots),
                         "links": np.concatenate(links)})
    return verify


def near_duplicates(documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``threshold``.

    Similarity is that of the sets of five-word shingles. Texts with one and
    the same set are joined once, as a node. Nodes that share a band of their
    MinHash signatures are compared value by value and dropped as soon as the
    posterior probability of reaching the threshold falls below ``tolerance``.
    Bands follow the threshold: a pair just at it meets in none at most once in
    10,000 times, whatever the threshold from 0.1 up.
    What remains links nodes to families, within which all similarities are
    computed exactly. Only counts and group labels leave a task, never pairs,
    and groups too large for one task are cut into blocks that meet in pairs.

    Returns one row per input row: ``doc_id``, ``class_id`` (smallest id of
    all documents linked directly or through others) and ``n_links`` (rows
    similar enough to this one, copies included). A null or blank text has no
    shingles and is linked to other such texts only. Repeated rows are copies;
    null ids are never a ``class_id`` unless the class has no other. Other
    columns are ignored; an empty table gives an empty result.
    """
    width = shuffle_width(documents)
    texts = (documents.select(F.col(id_column).cast("long").alias("doc_id"),
                              F.coalesce(F.col(text_column), F.lit("")).alias("text"))
             .withColumn("checksum", F.xxhash64("text")))
    sketches = stored(texts.mapInArrow(
        _sketches(MinHasher(VALUES)),
        "doc_id long, checksum long, set_a long, set_b long, shingles long, signature binary"),
        "near_duplicates_sketches")
    nodes = stored(sketches.groupBy("set_a", "set_b", "shingles")
                   .agg(F.min(F.struct("doc_id", "checksum")).alias("sample"),
                        F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"),
                        F.first("signature").alias("signature"))
                   .withColumn("node", F.monotonically_increasing_id()), "near_duplicates_nodes")

    bands = stored(nodes.where("shingles > 0").select("node", "signature")
                   .mapInArrow(_band_keys(rows_per_band(threshold)), "band long, node long"), "near_duplicates_bands")
    # Bands that hold the same nodes would repeat the same comparisons.
    buckets = stored(bands.groupBy("band")
                     .agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("least"),
                          F.bit_xor(F.xxhash64("node")).alias("who")).where("members > 1")
                     .groupBy("members", "least", "who").agg(F.min("band").alias("band")),
                     "near_duplicates_buckets")
    members = stored(bands.join(buckets.select("band", "members"), "band"), "near_duplicates_members")
    tasks = width + members.count() // ROWS_PER_TASK
    compared = _in_block_pairs(members.join(nodes.select("node", "signature"), "node"), "band",
                               F.ceil(F.col("members") / NODES_PER_BLOCK), tasks)
    likely = (compared.groupBy("task")
              .applyInArrow(_prune(threshold, tolerance), "node long, root long"))
    families = stored(connected_components(likely)
                      .join(nodes.select("node", "sample", "copies", "shingles"), "node")
                      .withColumnRenamed("component", "family"), "near_duplicates_families")
    sizes = families.groupBy("family").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / NODES_PER_BLOCK),
                   F.ceil(F.sum("shingles") / SHINGLES_PER_BLOCK)).alias("blocks"))
    wanted = (families.join(sizes, "family")
              .select("node", "family", "copies", "blocks", "sample.doc_id", "sample.checksum"))
    # Merged at any size, so that a run's plan and cost do not jump as the table grows.
    sets = (texts.join(wanted.hint("merge"), texts["doc_id"].eqNullSafe(wanted["doc_id"])
                       & (texts["checksum"] == wanted["checksum"]))
            .select("node", "family", "copies", "blocks", "text")
            .mapInArrow(_set_rows, "node long, family long, copies long, blocks long, set binary"))
    tasks = width + (families.agg(F.sum("shingles")).first()[0] or 0) // SHINGLES_PER_BLOCK
    verified = stored(_in_block_pairs(sets.dropDuplicates(["node"]), "family", F.col("blocks"), tasks)
                      .groupBy("task")
                      .applyInArrow(_verify(threshold), "node long, root long, links long"),
                      "near_duplicates_verified")
    classes = (connected_components(verified.select("node", "root"))
               .join(nodes.select("node", "least_id"), "node"))
    least = classes.groupBy("component").agg(F.min("least_id").alias("class_id"))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    found = (nodes.select("node", "set_a", "set_b", "shingles", "copies", "least_id")
             .join(links, "node", "left")
             .join(classes.join(least, "component").select("node", "class_id"), "node", "left"))
    summary = stored(found.select(
        "set_a", "set_b", "shingles", F.coalesce("class_id", "least_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "near_duplicates_summary")
    return (sketches.select("doc_id", "set_a", "set_b", "shingles")
            .join(summary, ["set_a", "set_b", "shingles"]).select("doc_id", "class_id", "n_links"))
