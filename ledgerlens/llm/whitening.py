"""Whitening: vectors along their main directions, with variance one and no correlation.

Counts, sums and the covariance come from all vectors, added up in tasks; only
numbers per dimension and per pair of dimensions reach the driver. There the
covariance is made tridiagonal by Householder reflections, its largest
eigenvalues are found by bisection on Sturm counts, and their vectors by inverse
iteration, where those of close eigenvalues are kept at right angles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
#: Eigenvalues below this share of the whole variance count as none.
NO_VARIANCE = 1e-13


def complete(vector: str) -> Column:
    """Neither null nor empty, and without null or non-finite entries."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


# ------------------------------------------------------------- eigenvectors
def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis: ``matrix`` = basis · T · basisᵀ for a symmetric matrix."""
    a = np.array(matrix, np.float64)
    size = len(a)
    basis = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1 :, :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    beside = np.concatenate([[0], np.abs(off)]) + np.concatenate([np.abs(off), [0]])
    low, high = np.full(count, (diagonal - beside).min()), np.full(count, (diagonal + beside).max())
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    wanted = np.arange(1, count + 1)
    squares = np.concatenate([[0], off**2])
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        # As many eigenvalues lie above the middle as the pivots have positive signs.
        above, pivot = np.zeros(count, np.int64), np.ones(count)
        for d, square in zip(diagonal, squares):
            pivot = d - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            above += pivot > 0
        low, high = np.where(above >= wanted, middle, low), np.where(above >= wanted, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """The solution of a tridiagonal system by elimination with row exchanges; no pivot is below ``least``."""
    size = len(diagonal)
    main, upper, second = diagonal.copy(), np.append(off, 0.0), np.zeros(size)
    lower, x = off, right.copy()
    for k in range(size - 1):
        below = lower[k]
        if abs(below) > abs(main[k]):
            factor = main[k] / below
            main[k], main[k + 1], upper[k] = below, upper[k] - factor * main[k + 1], main[k + 1]
            second[k], upper[k + 1] = upper[k + 1], -factor * upper[k + 1]
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            main[k] = main[k] if abs(main[k]) > least else least
            factor = below / main[k]
            main[k + 1] -= factor * upper[k]
            x[k + 1] -= factor * x[k]
    main[-1] = main[-1] if abs(main[-1]) > least else least
    for k in range(size - 1, -1, -1):
        rest = (upper[k] * x[k + 1] if k + 1 < size else 0) + (second[k] * x[k + 2] if k + 2 < size else 0)
        x[k] = (x[k] - rest) / main[k]
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, off, basis = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, min(count, len(diagonal)))
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    near, least = 1e-3 * scale, np.finfo(float).eps * scale
    vectors: list[np.ndarray] = []
    start, shift = 0, np.inf
    random = np.random.default_rng(7)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > near:
            start = k
        # Equal eigenvalues are told apart, so that they do not give the same vector.
        shift = min(value, shift - 10 * least) if k > start else value
        x = random.normal(size=len(diagonal))
        for _ in range(5):
            x = _solve(diagonal - shift, off, x / np.linalg.norm(x), least)
            x /= np.abs(x).max()
            for _ in range(2):
                for other in vectors[start:k]:
                    x -= (other @ x) * other
        vectors.append(x / np.linalg.norm(x))
    return values, basis @ np.array(vectors).T


# ------------------------------------------------------------------- tables
@dataclass(frozen=True)
class Whitening:
    """What whitens vectors: their number, the sum of each dimension, variances and directions (columns)."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    variance: float  # of all dimensions together


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the column ``vector`` (array of long) of all rows; None without any usable one.

    Vectors that are null or empty or hold a null take no part, nor do those of
    another dimension than most have (the larger of two equally common ones).
    """
    rows = vectors.where(complete("vector")).select("vector")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common["size"], common["count"]
    rows = rows.where(F.size("vector") == size)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += _matrix(batch.column(0), size).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["dimension", "total"])

    totals = rows.mapInArrow(added, "dimension int, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    sums = np.array([row["total"] for row in totals.orderBy("dimension").collect()])
    mean = sums / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), size) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["dimension", "products"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for dimension, row in zip(batch.column(0).to_pylist(), _matrix(batch.column(1), size)):
                total[dimension] = total.get(dimension, 0) + row
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()))], ["dimension", "products"])

    parts = "dimension int, products array<double>"
    lines = rows.mapInArrow(products, parts).repartition("dimension").mapInArrow(merged, parts).orderBy("dimension").collect()
    covariance = np.array([line["products"] for line in lines]) / n
    covariance = (covariance + covariance.T) / 2
    values, directions = leading_components(covariance, components)
    return Whitening(n, sums, values, directions, float(np.trace(covariance)))


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` that the model knows, each with ``deviation`` and ``whitened``.

    ``deviation`` is the exact squared length of n times the vector less the
    sums; ``whitened`` has one number for each component, null for a component
    without variance. Other columns stay; the column ``vector`` goes.
    """
    size, n, sums = len(model.sums), model.n, model.sums
    mean = sums / n
    varied = model.variances > NO_VARIANCE * model.variance
    scaled = model.directions / np.sqrt(np.where(varied, model.variances, 1))

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = _matrix(batch, size)
            apart = n * x - sums
            if (apart.astype(np.float64) ** 2).sum(axis=1).max(initial=0) < 2**62:
                deviation = pa.array((apart**2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(total) for total in (apart.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))
            found = (x - mean) @ scaled
            missing = np.broadcast_to(~varied, found.shape).ravel()
            values = pa.array(found.ravel(), mask=missing)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32()), values)
            yield pa.StructArray.from_arrays([deviation, lists], ["deviation", "whitened"])

    known = vectors.where(complete("vector") & (F.size("vector") == size))
    others = [name for name in vectors.columns if name != "vector"]
    return known.select(*others, project(F.col("vector")).alias("_found")).select(*others, "_found.deviation", "_found.whitened")


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the column ``whitened`` is from the identity, at most, over components with variance."""
    own = np.flatnonzero(model.variances > NO_VARIANCE * model.variance).tolist()
    if not own:
        return 0.0
    off = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i in own for j in own if i <= j]
    return float(max(rows.agg(*[cell.alias(str(k)) for k, cell in enumerate(off)]).first()))
