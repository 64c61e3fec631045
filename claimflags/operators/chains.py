"""Readmission chains: following pointers from stay to stay.

Each readmission link with a match is an edge from a stay to the stay it
names. Chains are explored breadth-first as repeated joins of a frontier
with the edges, the way graph traversals run on Spark: every round joins
only the newly reached stays, drops those already reached from the same
index stay, and writes the rest once, as the round's part of one table. The
loop ends when a round reaches nothing new, so cycles and self-pointers
terminate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.operators.episodes import readmission_link
from claimflags.session import job_folder
from claimflags.sources.storage import write_parquet

SRC = ["member_id", "src_from", "src_to"]
NODE = ["node_from", "node_to"]


def pointer_edges(stays: DataFrame) -> DataFrame:
    """Distinct (member, stay) -> (member, named stay) edges."""
    return (readmission_link(stays)
            .where(F.col("readmit_todate").isNotNull())
            .select("member_id",
                    F.col("prm_fromdate_case").alias("edge_from"),
                    F.col("prm_todate_case").alias("edge_to"),
                    F.col("readmit_fromdate").alias("next_from"),
                    F.col("readmit_todate").alias("next_to"))
            .distinct())


def _same(a: DataFrame, b: DataFrame, pairs: list[tuple[str, str]]):
    cond = None
    for left, right in pairs:
        term = a[left].eqNullSafe(b[right])
        cond = term if cond is None else cond & term
    return cond


def readmission_chains(stays: DataFrame, index: DataFrame) -> DataFrame:
    """Stays reachable from each index stay and the depth of the chain.

    ``reachable_stays`` counts distinct stays other than the index stay
    reachable by one or more edges; ``chain_depth`` is the largest of their
    shortest distances. Both are 0 when nothing is reachable.
    """
    spark = stays.sparkSession
    folder = job_folder(spark, "readmission_chains")

    def written(rows: DataFrame, name: str) -> DataFrame:
        write_parquet(rows, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = written(pointer_edges(stays), "edges")
    sources = (index.select("member_id", F.col("prm_fromdate_case").alias("src_from"),
                            F.col("prm_todate_case").alias("src_to")).distinct())
    depth = 0
    frontier = written(sources.select(*SRC, F.col("src_from").alias("node_from"),
                                      F.col("src_to").alias("node_to")), "reached/depth=0")
    while not frontier.isEmpty():
        depth += 1
        visited = spark.read.parquet(f"{folder}/reached")
        step = frontier.join(edges, _same(frontier, edges, [
            ("member_id", "member_id"), ("node_from", "edge_from"), ("node_to", "edge_to")]))
        reached = step.select(frontier["member_id"], "src_from", "src_to",
                              F.col("next_from").alias("node_from"),
                              F.col("next_to").alias("node_to")).distinct()
        frontier = written(reached.join(visited, _same(reached, visited, [
            (c, c) for c in [*SRC, *NODE]]), "left_anti"), f"reached/depth={depth}")
    visited = spark.read.parquet(f"{folder}/reached")
    reach = (visited.where(F.col("depth") > 0)
             .groupBy(*SRC).agg(F.count("*").alias("reachable_stays"),
                                F.max("depth").alias("chain_depth")))
    return (sources.join(reach, _same(sources, reach, [(c, c) for c in SRC]), "left")
            .select(sources["member_id"],
                    sources["src_from"].alias("prm_fromdate_case"),
                    sources["src_to"].alias("prm_todate_case"),
                    F.coalesce("reachable_stays", F.lit(0)).cast("long").alias("reachable_stays"),
                    F.coalesce("chain_depth", F.lit(0)).cast("int").alias("chain_depth")))
