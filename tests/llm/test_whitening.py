"""Whitening against a dense eigensolver, on the sample table and on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import whitening
from tablescope.llm.common import read


def dense(x):
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return centred, values[::-1], vectors[:, ::-1]


def test_embeddings_match_a_dense_solver(spark, small):
    table = read(spark, small, "embeddings").toPandas()
    usable = [(i, v) for i, v in zip(table["vec_id"], table["embedding"], strict=True) if v is not None and np.isfinite(v.astype(float)).all()]
    x = np.floor(1024 * np.array([v for _, v in usable], float)) + 100_000
    centred, values, vectors = dense(x)
    got = whitening.whitened_embeddings(spark, small).toPandas()
    assert len(got) == 8 * len(x) and set(got["n"]) == {len(x)}
    assert got["identity_error"].max() < 1e-10
    white = got.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in usable]].to_numpy()
    for k in range(8):
        expected = centred @ vectors[:, k] / np.sqrt(values[k])
        assert np.abs(np.abs(white[:, k]) - np.abs(expected)).max() < 1e-8
        assert got.loc[got["component"] == k + 1, "explained"].iloc[0] == pytest.approx(values[k] / values.sum(), rel=1e-12)
    whole, n = x.astype(int).tolist(), len(x)
    sums = [sum(c) for c in zip(*whole, strict=True)]
    expected = {i: sum((n * a - s) ** 2 for a, s in zip(row, sums, strict=True)) for (i, _), row in zip(usable, whole, strict=True)}
    assert dict(zip(got["vec_id"], got["deviation"], strict=True)) == expected


@pytest.mark.parametrize("size", [1, 5, 40, 200])
def test_eigenpairs_of_close_and_repeated_values(size):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.standard_normal((size, size)))[0]
    true = np.sort(np.round(rng.random(size), 2) + 1)[::-1]
    matrix = basis * true @ basis.T
    values, vectors = whitening.leading_eigenpairs(lambda v: matrix @ v, size, 8)
    assert np.allclose(values, true[:8], atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0, 3.0]), (2, [2.0, 1.0, 3.0]), (2, [2.0, 1.0, 3.0]), (None, [5.0, 5.0, 3.0]), (4, None), (5, [1.0, None, 2.0])]
    rows += [(6, [nan, 1.0, 1.0]), (7, [float("inf"), 1.0, 1.0]), (8, [1.0]), (9, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", whitening.quantised(F.col("embedding")))
    got = whitening.whiten(frame).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r.n for r in got} == {4}
    assert whitening.whiten(frame.where("vec_id = 2")).count() == 0  # no variance
    assert whitening.whiten(frame.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 1.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    got = whitening.whiten(huge.select("vec_id", whitening.quantised(F.col("embedding")).alias("x"))).collect()
    assert {r.deviation for r in got if r.vec_id != 3} == {None}
