"""Splitting a corpus into shards of near-equal bytes, copies kept together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.llm.ordering import running_sum
from claimflags.llm.scratch import shuffle_width, stored

ROW_OVERHEAD = 16
PIECES_PER_SHARD = 200


def longest_first(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Give every named size, largest first, to the shard with the least so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        placed[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(documents: DataFrame, shards: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Assign every row to a shard so that the shards' bytes are near equal.

    Rows with equal text form a group that stays in one shard, however large.
    Groups larger than ``1 / (shards * PIECES_PER_SHARD)`` of all bytes are
    scheduled one by one; the many smaller ones are first combined by hash into
    as many parcels. So at most ``2 * shards * PIECES_PER_SHARD`` sizes reach
    the scheduler, whatever the number of documents.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, 2, ... within the shard). A null text has no
    bytes and is grouped with empty texts; null and repeated ids are ordinary
    rows. Other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    pieces = shards * PIECES_PER_SHARD
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(
        documents.select(F.col(id_column).alias("doc_id"), text.alias("text"))
        .select("doc_id", (F.octet_length("text") + ROW_OVERHEAD).cast("long").alias("size"),
                F.crc32("text").alias("text_crc32"), F.md5("text").alias("copies"),
                F.pmod(F.xxhash64("text"), F.lit(pieces)).cast("string").alias("parcel")),
        "sharding_rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = stored(rows.groupBy("copies", "parcel").agg(F.sum("size").alias("size"))
                    .withColumn("large", F.col("size") * pieces > total), "sharding_groups")
    units = (groups.groupBy(F.when(F.col("large"), F.col("copies"))
                            .otherwise(F.col("parcel")).alias("unit"))
             .agg(F.sum("size").alias("size")))
    placed = longest_first([(u.unit, u.size) for u in units.collect()], shards)
    # Bounded by the number of pieces, so safe to send to every task.
    plan = F.broadcast(spark.createDataFrame(list(placed.items()), "unit string, shard int"))
    by_group = plan.select(F.col("unit").alias("copies"), F.col("shard").alias("own"))
    by_parcel = plan.select(F.col("unit").alias("parcel"), F.col("shard").alias("shared"))
    slices = 4 * shuffle_width(documents)
    assigned = stored(
        rows.join(by_group, "copies", "left").join(by_parcel, "parcel", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"),
                F.pmod(F.xxhash64("doc_id", "size"), F.lit(slices)).alias("slice")),
        "sharding_assigned")
    numbered = running_sum(assigned, "shard", "slice", ["doc_id", "size", "text_crc32"],
                           F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard",
                           F.col("slot").cast("long").alias("slot"))
