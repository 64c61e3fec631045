"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflags.llm.ordering import running_sum
from claimflags.llm.scratch import shuffle_width, stored

WORD = r"[^\x20\x09-\x0D]+"
LEAST_QUALITY = 1e-6
# Marks that make up table remains, ornament and shouting rather than prose.
MARKS = "|#$%&*!@^_=+<>{}[]~\\/"


def prose_share(text: Column) -> Column:
    """Quality weight of a text: 0.05 plus the share of it that is not marks."""
    length = F.length(text)
    return F.when(length > 0, F.length(F.translate(text, MARKS, "")) / length
                  ).otherwise(F.lit(0.0)) + 0.05


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float,
              most_epochs: float) -> list[float]:
    """Split ``total`` by weight, no source above ``most_epochs`` times its size.

    What a source cannot take is shared again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = total, [i for i, size in enumerate(sizes) if size > 0]
    while open_sources:
        level = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if level * weights[i] >= most_epochs * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(most_epochs * sizes[i]) if full else level * weights[i]
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)] if full else []
    return targets


def mix_sources(documents: DataFrame, weight_cycle: Sequence[float] = (3.0, 1.0, 2.0),
                volume: float = 1.5, most_epochs: int = 2, seed: int = 17,
                quality: Callable[[Column], Column] = prose_share, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Decide how many times each document enters the mix.

    Sources, in code-point order with null last, weigh ``weight_cycle`` in
    turn and share ``volume`` times all words; see ``share_out``. A source's
    whole epochs come first. The remaining fraction is drawn without
    replacement: every document gets the key ``-ln(u) / quality`` with ``u``
    hashed from its id, and documents are taken in key order until the word
    budget is reached, the last one if most of it fits.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``copies`` (times in the mix). The draw depends on ids, texts
    and ``seed`` only, so reruns agree; a quality of 0 or less, or none, counts as ``LEAST_QUALITY``. A null text has no words; documents without words
    take none, but have copies like others. Only one row per source reaches the driver. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    slices = 4 * shuffle_width(documents)
    text = F.coalesce(F.col(text_column), F.lit(""))
    uniform = ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5))
               / F.lit(float(2 ** 53)))
    rows = stored(
        documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                         text.alias("text"))
        .select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
                (-F.log(uniform) / F.greatest(quality(F.col("text")), F.lit(LEAST_QUALITY))).alias("key")),
        "source_mixing_rows")
    sources = sorted(((r.source, r.size) for r in
                      rows.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                     key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [size for _, size in sources]
    weights = [weight_cycle[i % len(weight_cycle)] for i in range(len(sources))]
    targets = share_out(sizes, weights, volume * sum(sizes), most_epochs)
    plan = spark.createDataFrame(
        [(name, i, size, target) for i, ((name, size), target) in enumerate(zip(sources, targets))],
        "source string, source_no int, source_size long, target double")
    # Cuts at quantiles of all keys, so that no source can crowd a slice.
    cuts = rows.approxQuantile("key", [i / slices for i in range(1, slices)], 0.25 / slices)
    splits = [-inf, 0.0, *sorted({cut for cut in cuts if cut > 0}), inf]
    sliced = Bucketizer(splits=splits, inputCol="key", outputCol="slice").transform(rows)
    keyed = stored(
        sliced.join(F.broadcast(plan), sliced["source"].eqNullSafe(plan["source"]))
        .select("doc_id", "size", "key", "source_no", "source_size", "target", "slice"),
        "source_mixing_keyed")
    drawn = running_sum(keyed, "source_no", "slice", ["key", "doc_id", "size"], F.col("size"),
                        "before")
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.col("target") - epochs * F.col("source_size")
    extra = F.when(F.col("before") + F.col("size") / 2 < budget, 1).otherwise(0)
    copies = (epochs + extra).cast("long")
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * copies).alias("taken"), copies.alias("copies"))
