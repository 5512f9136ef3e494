import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from medbuy.llm import queries, whitening

SCHEMA = "vec_id long, vector array<long>, deviation string"  # an extra column named like one of the output


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_query_agrees_with_a_dense_solver(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    x = np.floor(64 * np.array([r.embedding for r in rows], float)) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    white = (x - sums / n) @ vectors / np.sqrt(values)
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums, strict=True)) for own in x]
    got = queries.whitened_embeddings(spark, small_dir).toPandas().sort_values(["vec_id", "component"])
    order = np.argsort([r.vec_id for r in rows])
    table = got["whitened"].to_numpy().reshape(n, 32)
    assert np.allclose(np.abs(table), np.abs(white[order]), atol=1e-6)
    assert got["deviation"].tolist() == [d for i in order for d in [deviation[i]] * 32]
    assert np.allclose(got["explained"].to_numpy()[:32], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("spectrum", [np.repeat([9.0, 4, 1], 10), 10.0 ** -np.arange(0, 10, 0.5), 1 + 1e-10 * np.arange(20), np.ones(1), np.array([3.0, 1.0])])
def test_eigenvectors_of_close_and_spread_values(spectrum):
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum), len(spectrum))))
    matrix = basis @ np.diag(spectrum) @ basis.T
    d, e, q = whitening.tridiagonal(matrix)
    values = whitening.leading_eigenvalues(d, e, len(d))
    vectors = q @ whitening.eigenvectors(d, e, values)
    assert np.allclose(values, np.sort(spectrum)[::-1], atol=1e-13 * spectrum.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(d)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * spectrum.max())


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [[int(a), int(a), int(b), 7] for a, b in rng.integers(-50, 50, (40, 2))]  # rank 2: one repeated and one constant dimension
    odd = frame(spark, [*vectors, None, [1, None, 3, 4], [1, 2, 3], []])
    model = whitening.fit(odd)
    assert model.count == 40 and model.components.shape == (4, 2)
    whitened = whitening.whiten(odd, model)
    assert whitened.count() == 40 and whitening.identity_error(whitened, model) < 1e-12
    for rows in ([], [None], [[]], [[5, 6]], [[5, 6]] * 3):
        alike = frame(spark, rows)
        model = whitening.fit(alike)
        assert model.components.shape[1] == 0
        assert [len(r.vector) for r in whitening.whiten(alike, model).collect()] == [0] * len([r for r in rows if r])


def test_fixed_point(spark):
    rows = [([0.5, -0.01],), ([1.0, None],), ([math.nan, 1.0],), ([math.inf],), ([-math.inf],), ([1e300],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<double>").select(whitening.fixed_point(F.col("v")).alias("x")).collect()
    assert [r.x for r in got] == [[1000032, 999999], None, None, None, None, None, None, []]
