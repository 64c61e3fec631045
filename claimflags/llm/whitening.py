"""Whitening of embeddings by block Golub-Kahan-Lanczos bidiagonalisation.

The vectors, centred, are the rows of a matrix X that stays in a table. Each step
multiplies X by a block of right vectors and its transpose by the left vectors
this gives, and keeps both sides orthogonal to all earlier ones. The left vectors
have an entry per row of X, so they are never stored: they lie in the span of X's
columns and are kept by their coefficients.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflags.llm.scratch import stored

SCALE = 64
SHIFT = 1_000_000
FARTHEST = 2.0 ** 31
PRECISION = 1e-13


def quantised(vector: Column) -> Column:
    """Whole-number steps of 1/64, shifted; entries beyond 2^31 steps count as that."""
    steps = lambda c: F.greatest(F.least(c.cast("double") * SCALE, F.lit(FARTHEST)), F.lit(-FARTHEST))
    return F.transform(vector, lambda c: F.floor(steps(c)) + F.lit(SHIFT).cast("long"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str = "double"
           ) -> np.ndarray:
    """The sum of ``partial`` over all blocks of vectors, added up cell by cell in Spark."""
    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             ["cell", "value"])
    cells = (vectors.mapInArrow(add, f"cell long, value {'double' if kind == 'double' else 'long'}")
             .groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("value")).orderBy("cell"))
    return np.array([row.value for row in cells.collect()])


@dataclass
class Centre:
    """The mean, as whole numbers plus a fraction below one, so that no digit is lost."""

    count: int
    whole: np.ndarray
    rest: np.ndarray  # the mean is whole + rest / count

    @classmethod
    def of(cls, vectors: DataFrame) -> Centre:
        count = vectors.count()
        sums = [int(s) for s in summed(vectors, lambda x: x.sum(axis=0), "decimal(38,0)")]
        return cls(count, np.array([s // count for s in sums]), np.array([s % count for s in sums]))

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.count

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact squared distances from the mean times count squared; null beyond 64 bits."""
        fits = (self.centred(x) ** 2).sum(axis=1) * float(self.count) ** 2 < 2.0 ** 63 * (1 - 1e-9)
        parts = self.count * (x - self.whole) - self.rest
        return pa.array((parts ** 2).sum(axis=1), mask=~fits)


def _orthonormal(gram: np.ndarray, largest: float) -> np.ndarray:
    """Combinations of the columns behind ``gram`` that are orthonormal; dependent ones drop out."""
    values, vectors = np.linalg.eigh(gram)
    kept = values > largest * PRECISION
    return vectors[:, kept] / np.sqrt(values[kept])


def singular_vectors(vectors: DataFrame, centre: Centre, wanted: int, block: int | None = None
                     ) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of the centred vectors and their right singular vectors.

    Blocks as wide as ``wanted`` also find repeated singular values, and take
    fewer passes over the data than single vectors. Steps end when the wanted
    vectors have converged to double precision or the basis is complete.
    """
    width = len(centre.whole)
    start = np.random.default_rng(5).standard_normal((width, min(width, block or wanted)))
    right = new = np.linalg.qr(start)[0]
    left = images = np.zeros((width, 0))  # left vectors are X·left, images are Xᵀ·X·left
    largest = 0.0
    while True:
        # X times the new right vectors, freed from the earlier left vectors.
        known = np.hstack([left, new])
        inner = summed(vectors, lambda x: (rows := centre.centred(x) @ known).T @ rows[:, left.shape[1]:]
                       ).reshape(known.shape[1], -1)
        overlap, gram = inner[:left.shape[1]], inner[left.shape[1]:]
        largest = max(largest, np.linalg.eigvalsh(gram)[-1])
        fresh = (new - left @ overlap) @ _orthonormal(gram - overlap.T @ overlap, largest)
        # Xᵀ times the new left vectors; the same pass shows what rounding left of the overlap.
        known = np.hstack([left, fresh])
        both = summed(vectors, lambda x: np.vstack([(c := centre.centred(x)).T @ (c @ fresh),
                                                    (c @ known).T @ (c @ fresh)])
                      ).reshape(width + known.shape[1], -1) if fresh.shape[1] else np.zeros((width, 0))
        if fresh.shape[1]:
            image, overlap, gram = np.split(both, [width, width + left.shape[1]])
            repair = _orthonormal(gram - overlap.T @ overlap, 1.0)
            left = np.hstack([left, (fresh - left @ overlap) @ repair])
            images = np.hstack([images, (image - images @ overlap) @ repair])
        # What the images add to the right basis is the next block.
        small_left, values, small_right = np.linalg.svd(images.T @ right)
        rest = images - right @ (right.T @ images)
        rest -= right @ (right.T @ rest)
        top = min(wanted, len(values))
        missing = np.linalg.norm(rest @ small_left[:, :top], axis=0)
        if not fresh.shape[1] or right.shape[1] == width or (missing <= PRECISION * values[0]).all():
            return values[:top], right @ small_right[:top].T
        basis, sizes, _ = np.linalg.svd(rest, full_matrices=False)
        room = min(start.shape[1], width - right.shape[1])
        new = basis[:, :room][:, sizes[:room] > PRECISION * values[0]]
        new = np.linalg.qr(new - right @ (right.T @ new))[0]
        right = np.hstack([right, new])


@dataclass
class Whitening:
    """Principal components of the distinct vectors, with what is needed to apply them."""

    centre: Centre
    components: np.ndarray  # one column each, by falling variance
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, wanted: int = 16) -> Whitening | None:
    """Components of the whole-number vectors in column ``x`` (all of one length, each given once).

    Directions without variance have no component. None without any component.
    """
    if vectors.isEmpty():
        return None
    centre = Centre.of(vectors)
    total = summed(vectors, lambda x: (centre.centred(x) ** 2).sum(keepdims=True)) / centre.count
    if not total.size or total[0] <= 0:
        return None
    values, components = singular_vectors(vectors, centre, min(wanted, len(centre.whole)))
    variances = values ** 2 / centre.count
    kept = variances > 1e-12 * total[0]
    components, variances = components[:, kept], variances[kept]
    scaled = components / np.sqrt(variances)
    covariance = summed(vectors, lambda x: (rows := centre.centred(x) @ scaled).T @ rows) / centre.count
    error = np.abs(covariance.reshape(len(variances), -1) - np.eye(len(variances))).max()
    return Whitening(centre, components, variances, variances / total[0], float(error))


def _apply(model: Whitening):
    scaled = model.components / np.sqrt(model.variances)
    count = len(model.variances)

    def apply(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            row = pa.array(np.repeat(np.arange(len(x)), count))
            repeated = lambda values: pa.array(np.tile(values, len(x)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), repeated(np.arange(1, count + 1, dtype=np.int32)),
                 repeated(np.int64([model.centre.count] * count)), model.centre.deviations(x).take(row),
                 pa.array((model.centre.centred(x) @ scaled).ravel()), repeated(model.explained),
                 repeated(np.full(count, model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return apply


def whiten_embeddings(embeddings: DataFrame, components: int = 16, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """Project every embedding on the leading components, scaled to unit variance.

    Entries are first put on a grid (see ``quantised``). The components are fitted to
    all distinct grid vectors, so copies weigh once. Returns a row per embedding and component:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (exact squared distance from the mean times n squared; null if it exceeds a
    long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity).

    Left out are null vectors, those with a null or non-finite entry, empty ones and those of
    another length than most (the longer one if two are equally common). There are fewer components if the vectors span
    fewer dimensions, and no rows if all are equal. Repeated rows are returned each. Other columns are
    ignored; an empty table gives an empty result.
    """
    id_type = embeddings.schema[id_column].dataType.simpleString()
    sound = F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = stored(embeddings.where(F.col(vector_column).isNotNull() & sound & (F.size(vector_column) > 0))
                  .select(F.col(id_column).alias("vec_id"), quantised(F.col(vector_column)).alias("x")),
                  "whitening_rows")
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return rows.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length["size"])
    model = fit_whitening(stored(rows.select("x").distinct(), "whitening_vectors"), components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    return rows.mapInArrow(_apply(model), schema)
