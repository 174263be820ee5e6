"""Whitening of embeddings on the leading eigenvectors of their covariance.

The covariance is summed by the tasks; its eigenvalues are found by slicing
the spectrum. The signs of the pivots of an LDLᵀ factorisation of V - sI count the
eigenvalues above s (Parlett, "The Symmetric Eigenvalue Problem", chapters 3
and 4), so bisection isolates the largest ones, Rayleigh quotient iteration
refines each, and the counts on both sides of the result prove its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settle
from shoplens.llm.vectors import rows_of_lists

LONG_MAX = (1 << 63) - 1


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``v`` (Householder)."""
    a = v.copy()
    for i in range(len(a) - 2):
        w = a[i + 1:, i].copy()
        w[0] += np.copysign(np.sqrt(w @ w), w[0])
        if norm := np.sqrt(w @ w):
            w /= norm
            a[i + 1:] -= 2 * np.outer(w, w @ a[i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of LDLᵀ = T - shift."""
    tiny = np.finfo(float).tiny
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside, strict=True):
        pivot = d - shifts - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def leading_eigenpairs(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are 0 to double precision are left out, so fewer may return.
    """
    size = len(v)
    scale = np.abs(v).sum(1).max()
    if not scale:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, beside = tridiagonal(v / scale)
    number = np.arange(1, min(k, size) + 1)
    low, high = np.full(len(number), -1.0), np.full(len(number), 1.0 + 1e-12)
    for _ in range(54):
        middle = (low + high) / 2
        above = count_above(diagonal, beside, middle) >= number
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    values, found, rng = [], np.zeros((size, 0)), np.random.default_rng(5)
    for shift in (low + high) / 2:
        if shift < size * 1e-14:
            break
        x = rng.normal(size=size)
        for step in range(12):
            # The vectors found before are projected out, so equal eigenvalues get different ones.
            x -= found @ (found.T @ x)
            x /= np.sqrt(x @ x)
            if step > 1:
                shift = x @ v @ x / scale
            rest = v @ x / scale - shift * x
            if step > 1 and np.sqrt(rest @ rest) < 4e-16 * size:
                break
            try:
                x = np.linalg.solve(v / scale - shift * np.eye(size), x)
            except np.linalg.LinAlgError:
                x = np.linalg.solve(v / scale - (shift + 1e-15) * np.eye(size), x)
        x -= found @ (found.T @ x)
        x /= np.sqrt(x @ x)
        values.append(x @ v @ x / scale)
        found = np.column_stack([found, x])
    order = np.argsort(-np.array(values), kind="stable")
    values, found, number, slack = np.array(values)[order], found[:, order], number[:len(values)], size * 1e-13
    if len(values) and ((count_above(diagonal, beside, values + slack) >= number) | (count_above(diagonal, beside, values - slack) < number)).any():
        raise RuntimeError("an eigenvalue does not have the number it was found under")
    return values * scale, found


def _scatter(vectors: DataFrame, column: str, centre: np.ndarray, about: np.ndarray) -> np.ndarray:
    """Sum of yyᵀ over all rows, y = (vector - centre) - about: summed per task, then per matrix row."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            y = (rows_of_lists(batch[column]) - centre) - about
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"row": pa.array(np.arange(len(total)), pa.int32()), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"row": rows["row"][:1], "sums": pa.array([rows_of_lists(rows["sums"].combine_chunks()).sum(0)], pa.list_(pa.float64()))})

    schema = "row int, sums array<double>"
    parts = vectors.select(column).mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema)
    rows = parts.orderBy("row").toArrow()
    return rows_of_lists(rows["sums"].combine_chunks())


def _project(centre: np.ndarray, n: int, sums: list[int], axes: np.ndarray):
    """Exact squared deviation and whitened coordinates of each row."""
    left = np.array([s - int(c) * n for s, c in zip(sums, centre, strict=True)], object)
    mean = np.array([float(s) / n for s in left])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows_of_lists(batch["vector"]) - centre
            # |nx - S| squared and summed fits 64 bits in all but huge tables; those use Python's integers.
            reach = (float(np.abs(x).max(initial=0)) + 1) * n
            kind = np.int64 if reach * reach * len(centre) < LONG_MAX / 2 else object
            exact = x.astype(kind) * n - left.astype(kind)
            deviation = [int(d) if d <= LONG_MAX else None for d in (exact * exact).sum(1)]
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "deviation": pa.array(deviation, pa.int64()),
                "whitened": pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))})
    return run


def _whiten_length(rows: DataFrame, k: int) -> DataFrame:
    stats = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("at").collect()
    n, sums = stats[0]["n"], [int(r["s"]) for r in stats]
    # Subtracting a whole number near the mean first keeps every digit of the rest.
    centre = np.array([s // n for s in sums], np.int64)
    mean = np.array([float(s - int(c) * n) / n for s, c in zip(sums, centre, strict=True)])
    v = _scatter(rows, "vector", centre, mean) / n
    values, axes = leading_eigenpairs(v, k)
    spread = np.trace(v)
    out = settle(rows.mapInArrow(_project(centre, n, sums, axes / np.sqrt(values)), "vec_id long, deviation long, whitened array<double>"))
    zero = np.zeros(len(values))
    error = float(np.abs(_scatter(out, "whitened", zero, zero) / n - np.eye(len(values))).max()) if len(values) else 0.0
    explained = F.array(*[F.lit(float(e / spread)) for e in values]).cast("array<double>")
    return out.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened coordinates of integer vectors, one row per vector and leading component.

    ``vectors`` has vec_id and vector (whole numbers; scale fractions first).
    Columns: vec_id, component (from 1, by falling eigenvalue), n (vectors fitted), deviation
    (sum over dimensions of (n*x - S)², S their sums; null beyond 64 bits), whitened,
    explained (the component's share of the variance) and identity_error (the largest
    error of the whitened vectors' covariance, measured on all of them).

    Vectors that are null, empty or hold a null are left out. Each vector length is
    fitted by itself. Dimensions without variance add no component, so equal vectors
    return no rows. Repeated rows count as often as they occur. The driver holds one
    matrix of the vectors' dimensions, never rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")).where(
        F.coalesce((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()), F.lit(False)))
    found = [r[0] for r in rows.select(F.size("vector")).distinct().collect()]
    parts = [_whiten_length(rows.where(F.size("vector") == length), components) for length in sorted(found)]
    return reduce(DataFrame.unionByName, parts) if parts else rows.sparkSession.createDataFrame(
        [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
