"""Whitened embeddings against a dense eigendecomposition."""

import math
from collections import Counter

import numpy as np
import pytest

from claimflags.llm import queries
from claimflags.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def dense(vectors):
    """Mean, falling eigenvalues and eigenvectors over the distinct grid vectors."""
    grid = np.floor(np.asarray(vectors, np.float32).astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(grid, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    return grid, distinct, values[::-1], axes[:, ::-1]


def check(rows, ids, vectors, components):
    grid, distinct, values, axes = dense(vectors)
    n, sums = len(distinct), distinct.sum(axis=0)
    deviation = Counter((i, int(((n * x - sums).astype(object) ** 2).sum())) for i, x in zip(ids, grid))
    assert Counter((r.vec_id, r.deviation) for r in rows if r.component == 1) == deviation
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    by_key = {(r.vec_id, r.component): r for r in rows}
    assert len(by_key) == len(set(ids)) * components and len(rows) == len(ids) * components
    for c in range(1, components + 1):
        found = np.array([by_key[i, c].whitened for i in ids])
        wanted = (grid - distinct.mean(axis=0)) @ axes[:, c - 1] / math.sqrt(values[c - 1])
        assert min(np.abs(found - wanted).max(), np.abs(found + wanted).max()) < 1e-7
        assert by_key[ids[0], c].explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)


def test_whole_table(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()
    check(queries.embedding_whitening(spark, f"{data_root}/sf0.001").collect(), [r.vec_id for r in rows],
          [r.embedding for r in rows], 16)


def test_odd_vectors(spark):
    """Null, unfinished, short and repeated vectors, and fewer dimensions than components."""
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 3)) * [9, 3, 1]).astype(np.float32)
    vectors = np.column_stack([good, good[:, 0], np.ones(300, np.float32)]).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i, vectors[7]) for i in range(300, 700)]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [math.nan] * 5),
           (904, [math.inf] * 5), (905, [1.0, 2.0]), (906, [None] * 5)]
    table = spark.createDataFrame([(i, v, "a", "b") for i, v in rows + odd], SCHEMA).repartition(5)
    check(whiten_embeddings(table).collect(), [i for i, _ in rows], [v for _, v in rows], 3)


def test_equal_variances(spark):
    """A cube's corners vary alike in all directions, so any axes will do."""
    corners = [(i, [float(i >> b & 1) for b in range(6)], "a", "b") for i in range(64)]
    found = whiten_embeddings(spark.createDataFrame(corners, SCHEMA), components=4).collect()
    assert len(found) == 256 and max(r.identity_error for r in found) < 1e-9
    assert all(r.explained == pytest.approx(1 / 6) for r in found)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[]], [[1e38, 1.0], [-1e38, 2.0]]])
def test_few_vectors(spark, vectors):
    table = spark.createDataFrame([(i, v, "a", "b") for i, v in enumerate(vectors)], SCHEMA)
    assert len(whiten_embeddings(table).collect()) == (2 if vectors and vectors[0] and vectors[0][0] > 9 else 0)
