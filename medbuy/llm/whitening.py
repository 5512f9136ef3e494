"""Whitening of embedding vectors: centred, projected on their leading principal components, unit variance.

Sums and the centred covariance are added up by Spark from one partial result per task, so the driver
holds one row per dimension, however many vectors there are. Its symmetric matrix is reduced to
tridiagonal form by Householder reflections. Counting sign changes (a Sturm sequence) tells how many
eigenvalues lie below a value, which brackets each leading eigenvalue by bisection. Inverse iteration
then gives its vector; vectors of close eigenvalues are made orthogonal to each other as they arise.
The small model travels to the tasks that project the vectors.

Vectors are arrays of whole numbers (`fixed_point` makes them), so that sums are exact. Null vectors
and vectors with a null are left out. If lengths differ, those of the most frequent length count, the
longer one among equals. Repeated rows count as often as they occur. Components without variance have
no unit scale and are left out, so equal vectors, a single one or none give no components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDING = 64 * np.finfo(float).eps  # eigenvalues below this share of the largest one are rounding errors


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """floor(scale * entry) + offset of every entry, or null if the vector has a null or non-finite entry.

    Entries too large for exact sums (2**40 and more after scaling) count as non-finite.
    """
    scaled = F.transform(vector, lambda c: F.floor(F.when(F.abs(c.cast("double") * scale) < 2.0**40, c.cast("double") * scale)) + offset)
    return F.when(F.forall(scaled, lambda x: x.isNotNull()), scaled)


def _matrices(batches: Iterator[pa.RecordBatch], length: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of each batch with a vector of one length, and these vectors as a matrix."""
    for batch in batches:
        lengths = np.array([-1 if x is None else x for x in batch.column(1).value_lengths().to_pylist()], np.int64)
        for one in np.unique(lengths[lengths > 0]):
            if length in (None, one):
                rows = batch.filter(pa.array(lengths == one))
                yield rows, rows.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, one)


def _whole(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(vector_column)
    return vectors.where(F.forall(vector, lambda x: x.isNotNull())).select(F.col(id_column).cast("long").alias("vec_id"), vector.cast("array<long>").alias("vector"))


def vector_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their exact sum per dimension, for the most frequent length."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, x in _matrices(batches):
            own = totals.setdefault(x.shape[1], np.zeros(x.shape[1] + 1, np.int64))
            own += np.concatenate(([len(x)], x.sum(0)))
        for length, own in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(length + 1, length)), pa.array(np.arange(length + 1)), pa.array(own)], names=["length", "place", "total"])

    totals = vectors.mapInArrow(partial, "length long, place long, total long").groupBy("length", "place").agg(F.sum("total").alias("total"))
    most = totals.where("place = 0").orderBy(F.desc("total"), F.desc("length")).limit(1).select("length")
    found = totals.join(F.broadcast(most), "length").orderBy("place").toArrow()["total"].to_numpy()
    return (int(found[0]), found[1:]) if len(found) else (0, np.zeros(0, np.int64))


def covariance(vectors: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance matrix of (vec_id, vector) rows around their mean, with divisor `count`."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for _, x in _matrices(batches, len(mean)):
            centred = x - mean
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(products.size)), pa.array(products.ravel())], names=["place", "product"])

    sums = vectors.mapInArrow(partial, "place long, product double").groupBy("place").agg(F.sum("product").alias("product")).orderBy("place")
    matrix = sums.toArrow()["product"].to_numpy().reshape(len(mean), len(mean)) / count
    return (matrix + matrix.T) / 2


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal d, off-diagonal e and orthogonal q with matrix = q @ T(d, e) @ q.T, by Householder reflections."""
    a, q = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :, :] -= 2 * np.outer(v, v @ a[k + 1 :, :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def eigenvalues_below(d: np.ndarray, e: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of T(d, e) lie below each value: the negative pivots of T - value."""
    tiny = np.finfo(float).tiny ** 0.5
    below, pivot = np.zeros(len(values), int), np.ones(len(values))
    for i, own in enumerate(d):
        pivot = own - values - (e[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(d: np.ndarray, e: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues of T(d, e), falling, each bisected down to neighbouring doubles."""
    reach = np.abs(np.concatenate(([0], e))) + np.abs(np.concatenate((e, [0])))
    low, high = np.full(count, (d - reach).min()), np.full(count, (d + reach).max())
    high += np.abs(high) * 1e-12 + np.finfo(float).tiny
    rank = len(d) - np.arange(count)  # so many eigenvalues are not above the wanted one
    while True:
        middle = low + (high - low) / 2
        open_ = (middle > low) & (middle < high)
        if not open_.any():
            return middle
        above = eigenvalues_below(d, e, middle) >= rank
        high, low = np.where(open_ & above, middle, high), np.where(open_ & ~above, middle, low)


def _solve(d: np.ndarray, e: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """Solve (T(d, e) - value) x = right by elimination with row exchanges."""
    n, small = len(d), np.finfo(float).eps * max(np.abs(d).max(), np.abs(e).max() if len(e) else 0, np.finfo(float).tiny)
    rows = np.zeros((n, 3))  # diagonal and the two entries right of it
    x, current = right.copy(), np.array([d[0] - value, e[0] if n > 1 else 0, 0.0])
    for i in range(n - 1):
        below = np.array([e[i], d[i + 1] - value, e[i + 1] if i + 2 < n else 0])
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(current[0]) < small:
            current[0] = small
        factor = below[0] / current[0]
        rows[i] = current
        x[i + 1] -= factor * x[i]
        current = np.array([below[1] - factor * current[1], below[2] - factor * current[2], 0.0])
    rows[-1] = current if abs(current[0]) >= small else [small, 0, 0]
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - sum(rows[i, k] * x[i + k] for k in (1, 2) if i + k < n)) / rows[i, 0]
    return x


def eigenvectors(d: np.ndarray, e: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of T(d, e) as columns, for falling eigenvalues, by inverse iteration."""
    near = 1e-3 * max(np.abs(values).max(initial=0), np.finfo(float).tiny)
    out, first = np.zeros((len(d), len(values))), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > near:
            first = j  # a new cluster of close eigenvalues
        x = np.random.default_rng(j).standard_normal(len(d))
        for _ in range(4):
            x = _solve(d, e, value, x / np.linalg.norm(x))
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= out[:, first:j] @ (out[:, first:j].T @ x)
        out[:, j] = x / np.linalg.norm(x)
    return out


@dataclass
class Whitening:
    """A fitted model: `components` has one unit eigenvector per column, by falling eigenvalue."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, most_components: int = 32, id_column: str = "vec_id", vector_column: str = "vector") -> Whitening:
    """Fit to all vectors: two passes, one for the sums and one for the covariance."""
    whole = _whole(vectors, id_column, vector_column)
    count, sums = vector_sums(whole)
    matrix = covariance(whole, sums / count, count) if count else np.zeros((0, 0))
    if not matrix.any():
        return Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
    d, e, q = tridiagonal(matrix)
    values = leading_eigenvalues(d, e, min(most_components, len(d)))
    values = values[values > _ROUNDING * len(d) * values[0]]
    return Whitening(count, sums, q @ eigenvectors(d, e, values), values, values / np.trace(matrix))


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """(vec_id, deviation, vector): each vector's whitened coordinates, one per component.

    `deviation` is the exact sum over dimensions of (count * entry - sum)^2, which measures a vector's
    distance from the mean without rounding.
    """
    nearest = np.rint(model.sums / max(model.count, 1)).astype(np.int64)  # keeps the exact products small
    rest = model.sums - model.count * nearest
    constant = sum(r * r for r in rest.tolist())
    projection = model.components / np.sqrt(model.eigenvalues)
    mean = model.sums / max(model.count, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in _matrices(batches, len(model.sums)):
            near = x - nearest
            squares, products = (near * near).sum(1).tolist(), [sum(map(int.__mul__, own, rest.tolist())) for own in near.tolist()]
            deviation = [Decimal(model.count**2 * s - 2 * model.count * p + constant) for s, p in zip(squares, products, strict=True)]
            out = (x - mean) @ projection
            ends = pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(out.ravel()))],
                                             names=["vec_id", "deviation", "vector"])

    return _whole(vectors, id_column, vector_column).mapInArrow(run, "vec_id long, deviation decimal(38,0), vector array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity matrix."""
    size = len(model.eigenvalues)
    if not size:
        return 0.0
    return float(np.abs(covariance(whitened.select("vec_id", "vector"), np.zeros(size), model.count) - np.eye(size)).max())
