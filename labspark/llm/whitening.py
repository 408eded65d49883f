"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Means and covariance are sums over all distinct vectors, made by the tasks and added up by Spark; only a
matrix as wide as a vector reaches the driver. Its leading eigenvectors are found there: Householder
reflections make the matrix tridiagonal, Sturm counts bisect the wanted eigenvalues, and inverse iteration
gives their vectors. These are broadcast, and every vector is projected where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm.common import stored
from labspark.session import ship_package

OFFSET = 1_000_000
BOUND = 2.0**40  # whole numbers beyond it are held there, so that sums fit in 64 bits


def whole_numbers(vectors: pd.Series, scale: float, width: int) -> np.ndarray:
    """floor(scale * component) + OFFSET; vectors shorter than ``width`` count as padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return np.clip(np.floor(scale * out), -BOUND, BOUND).astype(np.int64) + OFFSET


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) with ``q.T @ matrix @ q`` tridiagonal, by Householder reflections."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        length = np.linalg.norm(v)
        if length == 0 or not v[1:].any():
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[i + 1 :] -= 2 * np.outer(v, v @ a[i + 1 :])
        a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ v, v)
        q[:, i + 1 :] -= 2 * np.outer(q[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are less than each ``x``: the negative pivots of
    its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - x
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = d - x - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, bisected until no double lies between the bounds."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max() + np.spacing(np.abs(diagonal).max() + reach.max()))
    wanted = len(diagonal) - np.arange(k)  # this many eigenvalues are below a bound above the i-th largest
    while True:
        middle = low + (high - low) / 2
        inside = (middle > low) & (middle < high)
        if not inside.any():
            return low
        above = eigenvalues_below(diagonal, off, middle) >= wanted
        high, low = np.where(inside & above, middle, high), np.where(inside & ~above, middle, low)


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, as rows.

    Eigenvalues that lie close together form a cluster, in which inverse iteration keeps each
    vector orthogonal to those before it."""
    diagonal, off, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    size = np.abs(diagonal).max() + np.abs(off).max(initial=0) or 1.0
    full = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    start = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            cluster = i
        # a shift a little off the eigenvalue, and off its neighbours' shifts, keeps the matrix regular
        shifted = full - (value - (i - cluster + 1) * 4 * np.finfo(float).eps * size) * np.eye(len(full))
        x = start.standard_normal(len(full))
        for _ in range(4):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                for other in vectors[cluster:]:
                    x -= (other @ x) * other
        vectors.append(x / np.linalg.norm(x))
    return values, np.array(vectors) @ q.T


@dataclass
class Whitening:
    """A fitted whitening: ``n`` distinct vectors with ``sums``, and per component its eigenvalue's
    share of the variance (``explained``) and its ``projection``, scaled to unit variance."""

    scale: float
    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n; the whole part of the mean goes first, so nothing is rounded away."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n


def valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v`` of the rows whose vector is not null and has finite components only."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(v.isNotNull() & finite).select(F.col(id_col).alias("id"), v.cast("array<double>").alias("v"))


def covariance(rows: DataFrame, width: int, centred) -> np.ndarray:
    """Mean outer product of ``centred(x)`` over ``rows`` (``x``: 64-bit numbers), ``width`` squared.

    A task returns one matrix, line by line, and lines are added up by Spark."""

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((width, width)), 0
        for frame in frames:
            c = centred(np.frombuffer(b"".join(frame["x"]), np.int64).reshape(len(frame), -1))
            total, n = total + c.T @ c, n + len(c)
        if n:
            yield pd.DataFrame({"line": range(width), "n": n, "sums": list(total)})

    lines = rows.mapInPandas(products, "line int, n long, sums array<double>").groupBy("line").agg(
        F.sum("n").alias("n"), vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )
    found = sorted(lines.collect())  # as many rows as a vector has components
    return np.array([r["sums"] for r in found]) / found[0]["n"]


def fit_whitening(vectors: DataFrame, components: int = 16, scale: float = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening | None:
    """Fit on each distinct vector once, components rounded down to 1/``scale``; None without vectors.

    Components without variance are left out, so there can be fewer than ``components``."""
    ship_package(vectors.sparkSession)
    valid = valid_vectors(vectors, id_col, vector_col)
    width = valid.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return None

    def rounded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"x": [r.tobytes() for r in whole_numbers(frame["v"], scale, width)]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.frombuffer(b"".join(frame["x"]), np.int64).reshape(len(frame), width)
            yield pd.DataFrame({"at": range(width), "n": len(x), "total": x.sum(0)})

    distinct = stored(valid.select("v").mapInPandas(rounded, "x binary").distinct(), "distinct-vectors")
    sums = sorted(distinct.mapInPandas(add, "at int, n long, total long").groupBy("at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    fitted = Whitening(scale, sums[0]["n"], np.array([r["total"] for r in sums]), np.zeros((0, width)), np.zeros(0), 0.0)
    matrix = covariance(distinct, width, fitted.centred)
    values, directions = leading_eigenvectors(matrix, min(components, width))
    varied = values > 1e-12 * max(np.trace(matrix), np.finfo(float).tiny)
    if varied.any():
        fitted.projection = directions[varied] / np.sqrt(values[varied])[:, None]
        fitted.explained = values[varied] / np.trace(matrix)
        k = len(fitted.projection)
        fitted.identity_error = float(np.abs(covariance(distinct, k, lambda x: fitted.centred(x) @ fitted.projection.T) - np.eye(k)).max())
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row for each vector and component.

    ``deviation`` is the squared distance from the mean times n squared, exact, or null where it
    needs more than 64 bits. ``identity_error`` tells how far the whitened covariance is from the
    identity, measured over all fitted vectors. Rows whose vector is null or has a null or non-finite component
    are left out; repeated rows and ids are kept as they are, and other columns are ignored."""
    ship_package(vectors.sparkSession)
    valid = valid_vectors(vectors, id_col, vector_col)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(fitted.projection) if fitted else 0
        for frame in frames if k else ():
            x = whole_numbers(frame["v"], fitted.scale, len(fitted.sums))
            whitened = fitted.centred(x) @ fitted.projection.T
            away = [[int(a) for a in row] for row in x - fitted.sums // fitted.n]
            rest = [int(r) for r in fitted.sums % fitted.n]
            deviation = [sum((fitted.n * a - r) ** 2 for a, r in zip(row, rest)) for row in away]
            deviation = pd.Series([d if d < 2**63 else None for d in deviation], dtype="Int64")
            yield pd.DataFrame({
                "vec_id": frame["id"].repeat(k).array, "component": np.tile(np.arange(1, k + 1), len(x)), "n": fitted.n,
                "deviation": deviation.repeat(k).array, "whitened": whitened.ravel(), "explained": np.tile(fitted.explained, len(x)),
                "identity_error": fitted.identity_error,
            })

    kind = valid.schema["id"].dataType.simpleString()
    return valid.mapInPandas(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
