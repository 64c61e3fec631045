"""A quality classifier: support vectors over naive Bayes weighted n-grams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflags.llm.shingles import word_hashes

FEATURE_BITS = 18
ORDERS = (1, 2, 3)  # n-gram lengths in bytes
HASH_STEP = 0x9E3779B1
REPEATED_ORDERS = (1, 2, 3, 4)  # lengths in words of n-grams that follow themselves
REPEATED_SHARES = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5)
FEATURES = 2 ** FEATURE_BITS + len(REPEATED_ORDERS) * len(REPEATED_SHARES)


def repetition_ids(text: bytes) -> list[int]:
    """Ids that tell which shares of the text repeat the 1, 2, 3 or 4 words before.

    Hashed n-grams only say what occurs, so a text that repeats good words
    over and over would pass without these.
    """
    words = word_hashes(text)
    ids = []
    for place, n in enumerate(REPEATED_ORDERS):
        if len(words) > n:
            share = np.mean(words[n:] == words[:-n])
            first = 2 ** FEATURE_BITS + place * len(REPEATED_SHARES)
            ids += range(first, first + int(np.searchsorted(REPEATED_SHARES, share, "right")))
    return ids


def ngram_ids(text: bytes, seen: np.ndarray) -> np.ndarray:
    """Ids of the distinct byte n-grams of ``text`` (hashed) and of its repetitions.

    ``seen`` is an all-false array of ``FEATURES`` flags; it is used as
    scratch space and left all false.
    """
    letters = np.frombuffer(text, np.uint8).astype(np.uint32)
    for n in ORDERS:
        if len(letters) >= n:
            codes = np.full(len(letters) - n + 1, n, np.uint32)
            for i in range(n):
                codes = (codes << np.uint32(8)) | letters[i:len(letters) - n + 1 + i]
            seen[(codes * np.uint32(HASH_STEP)) >> np.uint32(32 - FEATURE_BITS)] = True
    seen[repetition_ids(text)] = True
    ids = np.flatnonzero(seen)
    seen[ids] = False
    return ids


@dataclass
class QualityModel:
    """``score = sigmoid(slope * (weights of the text's n-grams + bias) + shift)``."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    shift: float = 0.0

    def margin(self, ids: np.ndarray) -> float:
        return float(self.weights[ids].sum()) + self.bias

    def score(self, ids: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ids) + self.shift, -500, 500))))


def count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's smoothed share among good and among bad texts."""
    counts = [1.0 + np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == side]),
                                minlength=FEATURES) for side in (1, 0)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray,
                            penalty: float, epochs: int, seed: int) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss model on rows whose active features weigh ``ratios``.

    Each step solves the dual problem exactly for one row's multiplier, which
    stays within 0 and ``penalty``. Returns weights for plain indicators.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [ratios[ids] for ids in rows]
    norms = [float(v @ v) + 1.0 for v in values]
    multipliers = np.zeros(len(rows))
    weights, bias = np.zeros_like(ratios), 0.0
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1.0
            new = min(max(multipliers[i] - slack / norms[i], 0.0), penalty)
            step = (new - multipliers[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                multipliers[i] = new
    return weights * ratios, bias


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve through ``margins``, by Newton steps.

    Targets are drawn in from 0 and 1 by the class sizes, so that perfectly
    separated margins still have a finite best curve.
    """
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    targets = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = float(np.abs(margins).mean()) or 1.0
    design = np.stack([margins / scale, np.ones(len(margins))], axis=1)
    curve = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (targets - chance) - 1e-3 * curve
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        curve += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return curve[0] / scale, curve[1]


def fit_model(rows: list[np.ndarray], labels: np.ndarray, penalty: float = 0.1, epochs: int = 8,
              seed: int = 5) -> QualityModel:
    """Fit on four rows of five and calibrate on the fifth.

    Two rows of each label are the least to learn from; with fewer, every text
    scores the share of label 1 (0.5 without any labels).
    """
    if min((labels == 1).sum(), (labels == 0).sum()) < 2:
        share = (float((labels == 1).sum()) + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(FEATURES), shift=float(np.log(share / (1 - share))))
    mixed = np.random.default_rng(seed).permutation(len(rows))
    aside = np.zeros(len(rows), bool)
    for side in (0, 1):
        aside[mixed[labels[mixed] == side][::5]] = True
    own = [rows[i] for i in np.flatnonzero(~aside)]
    ratios = count_ratios(own, labels[~aside])
    model = QualityModel(*dual_coordinate_descent(own, labels[~aside], ratios, penalty, epochs, seed))
    margins = np.array([model.margin(rows[i]) for i in np.flatnonzero(aside)])
    model.slope, model.shift = calibrate(margins, labels[aside])
    return model


def _features(batches):
    seen = np.zeros(FEATURES, bool)
    for batch in batches:
        ids = [ngram_ids(t.encode(), seen).astype(np.int32) for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32())), batch.column(1)],
                                         ["ids", "label"])


def train_quality_model(documents: DataFrame, labels: DataFrame, most_rows: int = 8_000,
                        id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality") -> QualityModel:
    """Fit the model on at most ``most_rows`` labelled documents, picked by hashed id.

    n-grams are extracted on the executors; only their ids reach the driver.
    Labels other than 0 and 1, and rows with a null id, are ignored.
    """
    picked = (labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).alias("label"))
              .where("doc_id is not null and label in (0, 1)").groupBy("doc_id")
              .agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = documents.select(F.col(id_column).alias("doc_id"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = (texts.join(F.broadcast(picked), "doc_id").select("text", "label")
              .mapInArrow(_features, "ids array<int>, label int").toArrow())
    rows = [np.asarray(ids.values) for ids in sample.column("ids")]
    return fit_model(rows, sample.column("label").to_numpy())


def quality_scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1; null scores like an empty text."""
    shared = spark.sparkContext.broadcast(model)  # its size is fixed

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        seen = np.zeros(FEATURES, bool)
        return pa.array([shared.value.score(ngram_ids((t or "").encode(), seen))
                         for t in texts.to_pylist()], pa.float64())

    return score


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Only the text counts. A null text scores like an empty one. Every input
    row gets a row; null and repeated ids are ordinary. Other columns are
    ignored; an empty table gives an empty result.
    """
    score = quality_scorer(documents.sparkSession, model)
    return (documents.select(F.col(id_column).alias("doc_id"), score(F.col(text_column)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
