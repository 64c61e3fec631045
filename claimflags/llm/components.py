"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.llm.scratch import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
                 .first())


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node around it."""
    around = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "near")
    # Written first: Spark splits a node with very many neighbours only in joins of plain tables.
    least = stored(around.groupBy("node").agg(F.min("near").alias("least")), "components_least")
    return (around.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())


def _lower_linked_to_least(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of these."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
    return moved.union(least).toDF("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    ``edges`` has two long columns. Two kinds of rewiring alternate until each
    component is a star around its smallest node; the number of rounds grows
    with the logarithm of the longest path, and each round's edges are written
    to shared storage. The smallest nodes themselves are included.
    """
    first, second = edges.columns
    edges = stored(edges.where(F.col(first) != F.col(second))
                   .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
                   .distinct(), "components")
    before = _state(edges)
    while before[0]:
        edges = stored(_lower_linked_to_least(_linked_to_least(edges)), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(edges.select("low", "low").distinct()))
