"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflags.llm.decontamination import find_leaks
from claimflags.llm.exact_dedup import exact_duplicates
from claimflags.llm.language_model import score_texts
from claimflags.llm.line_dedup import drop_shared_lines
from claimflags.llm.near_duplicates import near_duplicates
from claimflags.llm.quality_classifier import quality_scorer, score_quality, train_quality_model
from claimflags.llm.repeated_passages import remove_repeated_passages
from claimflags.llm.sharding import shard_documents
from claimflags.llm.source_mixing import mix_sources
from claimflags.llm.surrogates import replace_personal_data
from claimflags.llm.token_alignment import align_tokenizers
from claimflags.llm.url_filter import filter_urls
from claimflags.llm.whitening import whiten_embeddings
from claimflags.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SHARDS = 40
SURROGATE_KEY = "corpus"  # production runs pass a secret key to replace_personal_data


def held_out() -> Column:
    """One document of five is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal text; the largest id of a group stays."""
    return exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all bytes covered by 200-byte strings that occur more than once."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from the labels not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_quality(documents, train_quality_model(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds as well; report what remains."""
    return drop_shared_lines(read_table(spark, folder, "documents")).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 80% or more."""
    return near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items found in each document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data and credentials in all documents."""
    return replace_personal_data(read_table(spark, folder, "documents"), SURROGATE_KEY)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources at 150% of the corpus, at most two epochs of any, better texts first."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    quality = quality_scorer(spark, train_quality_model(documents, labels))
    return mix_sources(documents, quality=quality)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rule that fits its URL best."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, folder, "pages"), rules)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes."""
    sharded = shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align byte-level and piece tokens of all documents."""
    return align_tokenizers(read_table(spark, folder, "documents"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings on their 16 leading components."""
    return whiten_embeddings(read_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of nine in ten of them, chosen by the checksum of the id."""
    training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return score_texts(read_table(spark, folder, "documents"), training)
