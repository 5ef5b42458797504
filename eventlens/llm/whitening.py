"""Whitening of embeddings: project them on the directions in which they vary most, with unit variance.

Spark adds up the mean and the centred covariance over the distinct vectors. Only that matrix, one row for
each dimension, reaches the driver, where its leading eigenvectors are found: Householder reflections make
it tridiagonal, bisection with Sturm counts gives the largest eigenvalues, and inverse iteration their
vectors. Spark then projects every vector on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import Workspace
from eventlens.tables import table_path

COMPONENTS = 4
STEPS = 256
_BLOCK_ROWS = 4096
_EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and unit reflection vectors of a symmetric matrix (Householder)."""
    a, size = np.array(matrix, dtype=np.float64), len(matrix)
    mirrors = []
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        norm = np.linalg.norm(v)
        v = v / norm if norm else v
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        if norm:
            a[k + 1, k] = -np.copysign(length, a[k + 1, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling. All are bisected at once.

    The number of negative terms in the Sturm recurrence at x is the number of eigenvalues below x.
    """
    size, squares = len(diagonal), off**2
    reach = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-290) * _EPS**2
    below = size - 1 - np.arange(count)
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        found = np.zeros(count, dtype=np.int64)
        term = diagonal[0] - middle
        for i in range(size):
            if i:
                term = diagonal[i] - middle - squares[i - 1] / term
            term = np.where(np.abs(term) < tiny, -tiny, term)
            found += term < 0
        low, high = np.where(found <= below, middle, low), np.where(found <= below, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; a zero pivot counts as ``tiny``."""
    size = len(diagonal)
    main, upper, second = diagonal.tolist(), [*off.tolist(), 0.0], [0.0] * size
    x = right.tolist()
    for i in range(size - 1):
        lower = float(off[i])
        if abs(lower) > abs(main[i]):
            share = main[i] / lower
            main[i], upper[i], main[i + 1], second[i] = lower, main[i + 1], upper[i] - share * main[i + 1], upper[i + 1]
            upper[i + 1] = -share * upper[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - share * x[i + 1]
        else:
            main[i] = main[i] or tiny
            share = lower / main[i]
            main[i + 1] -= share * upper[i]
            x[i + 1] -= share * x[i]
    for i in range(size - 1, -1, -1):
        ahead = (upper[i] * x[i + 1] if i + 1 < size else 0.0) + (second[i] * x[i + 2] if i + 2 < size else 0.0)
        pivot = main[i] if abs(main[i]) > tiny else tiny
        x[i] = (x[i] - ahead) / pivot
    return np.array(x)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Vectors whose eigenvalues lie close together are made orthogonal to one another in every step of the
    inverse iteration, so that equal eigenvalues get separate vectors too.
    """
    size = len(matrix)
    count = min(count, size)
    scale = float(np.abs(matrix).max(initial=0))
    if not count or not scale:
        return np.zeros(count), np.eye(size)[:, :count]
    diagonal, off, mirrors = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, off, count)
    spread = float(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0))
    start = np.random.default_rng(11)
    vectors = np.zeros((size, count))
    for j, value in enumerate(values):
        near = [i for i in range(j) if abs(values[i] - value) <= 1e-3 * spread]
        x = start.normal(size=size)
        for _ in range(6):
            x /= np.linalg.norm(x)
            x = _solve(diagonal - value, off, x, _EPS * spread)
            x /= np.abs(x).max()
            for _ in range(2):
                for i in near:
                    x -= (vectors[:, i] @ x) * vectors[:, i]
        vectors[:, j] = x / np.linalg.norm(x)
    for k in range(len(mirrors) - 1, -1, -1):
        v = mirrors[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values * scale, vectors


def _rows(column: pa.Array) -> Iterator[np.ndarray]:
    for at in range(0, len(column), _BLOCK_ROWS):
        part = column.slice(at, _BLOCK_ROWS)
        yield np.asarray(part.flatten(), dtype=np.int64).reshape(len(part), -1)


def _centred(rows: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``rows`` less their mean, with a single rounding for each number where the product fits 64 bits."""
    if n * max(int(np.abs(rows).max(initial=0)), 1) < 1 << 62:
        return (rows * n - np.array(sums, dtype=np.int64)) / n
    return rows - np.array([s / n for s in sums])


def _added_up(rows: DataFrame, add, size: int) -> np.ndarray:
    """Sum ``add(block of rows)`` over all rows: one array for each task, added up by Spark place by place."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in _rows(batch.column(0)):
                total += add(block).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["sums"])

    placed = rows.mapInArrow(sums, "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
    out = np.zeros(size)
    for r in placed.groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[r["place"]] = r["value"]
    return out


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the distinct vectors, and the components they give."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.n, self.sums) @ self.vectors / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int] | np.ndarray:
        """For each row the exact sum of (n * x - S)² over its dimensions."""
        reach = self.n * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0)
        if reach * reach * max(len(self.sums), 1) < 1 << 63:
            return ((rows * self.n - np.array(self.sums, dtype=np.int64)) ** 2).sum(axis=1)
        return [sum((self.n * x - s) ** 2 for x, s in zip(row, self.sums, strict=True)) for row in rows.tolist()]


def fit_whitening(distinct: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on a table with one column of distinct integer vectors; None if they don't vary at all.

    Directions without variance have no component, so there may be fewer than ``components``.
    """
    places = distinct.select(F.posexplode(distinct.columns[0]).alias("place", "x"))
    exact = places.groupBy("place").agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("s"))
    found = sorted(exact.collect())
    if not found:
        return None
    n, sums = found[0]["n"], [int(r["s"]) for r in found]

    def products(block: np.ndarray) -> np.ndarray:
        centred = _centred(block, n, sums)
        return centred.T @ centred

    covariance = _added_up(distinct, products, dimensions**2).reshape(dimensions, dimensions) / n
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    total = float(np.trace(covariance))
    varied = values > 1e-12 * total
    if not varied.any():
        return None
    values, vectors = values[varied], vectors[:, varied]
    return Whitening(n, sums, values, vectors, values / total)


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Project ``embedding`` on the leading components of the whole table, scaled to unit variance.

    Numbers are first rounded down to a multiple of 1/``steps``. Equal vectors count once in the fit and each
    give rows of their own. Returns for every row and component ``vec_id``, ``component`` (from 1), ``n``
    (distinct vectors), ``deviation`` (exact sum of squared distances from the mean times n, a decimal),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity at most). Left out are vectors that are null or empty, hold
    a null, a non-finite number or one of 2**40 or more, or have another length than most. Directions without
    variance give no rows, so a table without two different vectors gives none.
    """
    spark = embeddings.sparkSession
    work = Workspace(spark, "whitening")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(1 << 40)))
    rows = rows.where((F.size("v") > 0) & F.coalesce(sound, F.lit(False)))
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = common["size"] if common else 0
    rows = rows.where(F.size("v") == dimensions).select("vec_id", F.transform("v", lambda c: F.floor(c * steps)).alias("x"))
    distinct = work.store(rows.select("x").distinct(), "distinct")
    fit = fit_whitening(distinct, dimensions, components)

    schema = (
        "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    if fit is None:
        return spark.createDataFrame([], schema)
    kept = len(fit.values)
    spread = _added_up(distinct, lambda block: (w := fit.project(block)).T @ w, kept**2).reshape(kept, kept) / fit.n
    error = float(np.abs(spread - np.eye(kept)).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in _rows(batch.column(1)):
                size = len(block)
                every = pa.array(np.repeat(np.arange(at, at + size), kept))
                at += size
                deviations = pa.array([Decimal(int(d)) for d in fit.deviations(block)], pa.decimal128(38, 0))
                columns = [
                    batch.column(0).take(every),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * kept, fit.n)),
                    deviations.take(pa.array(np.repeat(np.arange(size), kept))),
                    pa.array(fit.project(block).ravel()),
                    pa.array(np.tile(fit.explained, size)),
                    pa.array(np.full(size * kept, error)),
                ]
                names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(projected, schema)


def corpus_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding; a deviation that no long can hold is null."""
    whitened = whiten_embeddings(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
