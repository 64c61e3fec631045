"""Exact duplicates found by a tree merge of sorted digest runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflags.llm.scratch import shuffle_width, stored

FAN_IN = 8
TEXT_KEY = ["digest", "n_bytes", "checksum"]


def _best(keep: str) -> Column:
    pick = {"smallest": F.min, "largest": F.max}[keep]
    return pick("best").alias("best")


def merge_runs(digests: DataFrame, nodes: int, rounds: int, keep: str) -> DataFrame:
    """Merge the partitions' digest runs into one row per text.

    ``digests`` has the text key, ``best`` (id and row), ``members`` and
    ``node`` (the partition the row was read in). Node numbers are written
    with base-``FAN_IN`` digits. In round r the nodes that differ only in
    digit r exchange runs: a text moves to the node whose digit r is that of
    the text's own cell, where up to ``FAN_IN`` sorted runs meet and each text
    keeps one row. After the last round every text lies in one node, and no
    node ever holds more than its share of the distinct texts.
    """
    merged = [_best(keep), F.sum("members").alias("members")]
    runs = digests.groupBy("node", *TEXT_KEY).agg(*merged)
    cell = F.pmod(F.col("checksum"), F.lit(nodes))
    for step in range(rounds):
        unit = FAN_IN ** step
        digit = lambda value: F.floor(value / unit) % FAN_IN
        moved = F.col("node") + (digit(cell) - digit(F.col("node"))) * unit
        runs = (runs.withColumn("node", moved.cast("long"))
                .repartition("node").sortWithinPartitions("node", *TEXT_KEY)
                .groupBy("node", *TEXT_KEY).agg(*merged))
    return runs.drop("node")


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Group documents with identical text and mark the one that stays.

    Texts are compared whole, by SHA-256 verified by byte length and a second
    64-bit checksum. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty, and all empty texts are one group. Of rows
    that repeat both id and text exactly one is kept. A null id loses to any
    other id when the largest is kept and wins when the smallest is. Other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rounds = 1
    while FAN_IN ** rounds < shuffle_width(documents):
        rounds += 1
    nodes = FAN_IN ** rounds
    digests = stored(
        documents.select(F.col(id_column).alias("doc_id"), text.alias("text"))
        .select("doc_id", F.monotonically_increasing_id().alias("row"),
                F.sha2("text", 256).alias("digest"),
                F.octet_length("text").cast("long").alias("n_bytes"),
                F.xxhash64("text").alias("checksum"),
                F.pmod(F.spark_partition_id(), F.lit(nodes)).cast("long").alias("node")),
        "exact_duplicates_digests")
    runs = digests.select("node", *TEXT_KEY, F.struct("doc_id", "row").alias("best"),
                          F.lit(1).cast("long").alias("members"))
    groups = stored(merge_runs(runs, nodes, rounds, keep).where("members > 1"),
                    "exact_duplicates_groups")
    return (digests.join(groups, TEXT_KEY, "left")
            .select("doc_id",
                    F.when(F.col("members").isNull(), F.col("doc_id"))
                    .otherwise(F.col("best.doc_id")).alias("keep_id"),
                    F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
                    F.col("digest").alias("text_sha256")))
