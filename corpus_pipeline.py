"""From raw documents to training shards, one written table per stage.

Each stage takes (spark, documents, folder) and works on all that the stage
before it kept. Rows are told apart by ``row_key``, a hash of their content,
so null and repeated ids do no harm. The columns of a document travel as one, so
further columns may have any name. Null and empty texts pass every stage but the first, which
judges them like others, and the second, which keeps one of them; empty tables stay empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflags.llm.decontamination import find_leaks
from claimflags.llm.near_duplicates import near_duplicates
from claimflags.llm.quality_classifier import quality_scorer, train_quality_model
from claimflags.llm.queries import SHARDS, held_out
from claimflags.llm.scratch import stored
from claimflags.llm.sharding import shard_documents
from claimflags.llm.source_mixing import mix_sources
from claimflags.sources.tables import read_table

LEAST_QUALITY = 0.3
PHRASE_WORDS, COMMON_PHRASE = 5, 0.001


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.xxhash64("doc_id", "source", "text").alias("row_key"), "doc_id", "source", "text",
                            F.struct("*").alias("document"))


def _learned_quality(spark: SparkSession, documents: DataFrame, folder: str) -> Callable[[Column], Column]:
    labels = read_table(spark, folder, "labels").where(~held_out())
    return quality_scorer(spark, train_quality_model(documents, labels))


def keep_good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = _learned_quality(spark, documents, folder)
    return documents.where(score(F.col("text")) >= LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = _keyed(documents)
    groups = near_duplicates(rows, id_column="row_key")
    first = groups.where("doc_id = class_id").select(F.col("doc_id").alias("row_key"))
    return (rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key", "doc_id"])
            .select("document.*"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    An item of under five words that more than one document in a thousand
    holds is an everyday phrase and drops none.
    """
    rows = _keyed(documents)
    benchmark = read_table(spark, folder, "benchmark")
    leaks = stored(find_leaks(rows, benchmark, id_column="row_key"), "pipeline_leaks")
    phrases = benchmark.where(F.regexp_count("text", F.lit(r"(?U)\w+")) < PHRASE_WORDS).select("item_id")
    common = (leaks.join(phrases, "item_id", "left_semi").groupBy("item_id").agg(F.count(F.lit(1)).alias("found"))
              .where(F.col("found") > COMMON_PHRASE * documents.count()))
    leaks = leaks.join(common, "item_id", "left_anti")
    return (rows.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti")
            .select("document.*"))


def mix_to_target_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, better texts first."""
    rows = _keyed(documents)
    quality = _learned_quality(spark, documents, folder)
    copies = (mix_sources(rows, id_column="row_key", quality=quality).groupBy(F.col("doc_id").alias("row_key"))
              .agg(F.max("copies").cast("int").alias("copies")).where("copies > 0"))
    return (rows.join(copies, "row_key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))


def put_into_shards(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its place in it, instead of any it had."""
    rows = _keyed(documents)
    places = (shard_documents(rows, SHARDS, id_column="row_key")
              .groupBy(F.col("doc_id").alias("row_key"), "shard").agg(F.collect_list("slot").alias("slots")))
    return (rows.dropDuplicates(["row_key", "doc_id"]).join(places, "row_key")
            .select(*[F.col("document")[c].alias(c) for c in documents.columns if c not in ("shard", "slot")],
                    "shard", F.explode("slots").alias("slot")))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), f"pipeline_{name.replace(' ', '_')}")
    return documents
