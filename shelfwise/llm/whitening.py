"""Whitening of vectors along their main directions, found by a block Jacobi-Davidson method.

The covariance matrix is never formed.  Spark computes its product with a
few directions at a time, by centring every vector and adding up what the
tasks return.  Directions span a small subspace, whose best approximations
of eigenvectors are corrected by solving projected equations with MINRES.
Those whose residual reaches double precision are locked.

Vectors hold whole numbers, so that sums, and with them the centring, are
exact whatever the order in which they are added.  Scale and round others,
for instance by ``floor(c * 2**20)``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import store

#: Directions searched beside the wanted ones, and steps of MINRES for a correction.
SPARE = 8
INNER_STEPS = 4
#: Residuals up to this share of the largest eigenvalue are rounding errors.
PRECISION = 100 * np.finfo(float).eps
MOST_ROUNDS = 500

Product = Callable[[np.ndarray], np.ndarray]


def lengths(columns: np.ndarray) -> np.ndarray:
    return np.sqrt((columns * columns).sum(axis=0))


def divided(columns: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Columns over their divisors, 0 where that is 0."""
    return np.divide(columns, by, out=np.zeros_like(columns), where=by > 0)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of a symmetric system for each column of ``right``, all in the same products."""
    solution, before, older, old = (np.zeros_like(right) for _ in range(4))
    beta = rest = lengths(right)
    now = divided(right, beta)
    cos_old, cos, sin_old, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        following = product(now)
        alpha = (now * following).sum(axis=0)
        following = following - alpha * now - beta * before
        new_beta = lengths(following)
        corner = cos * alpha - cos_old * sin * beta
        size = np.hypot(corner, new_beta)
        newest = divided(now - (sin * alpha + cos_old * cos * beta) * old - sin_old * beta * older, size)
        cos_old, cos, sin_old, sin = cos, divided(corner, size), sin, divided(new_beta, size)
        solution += cos * rest * newest
        rest = -sin * rest
        before, now, beta, older, old = now, divided(following, new_beta), new_beta, old, newest
    return solution


def orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``columns`` add to orthonormal ``others``."""
    columns = divided(columns, lengths(columns))
    for _ in range(3):
        for known in others:
            columns = columns - known @ (known.T @ columns)
        left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, sizes > 1e-10]
    return columns


def largest_eigenpairs(product: Product, size: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products."""
    wanted = min(wanted, size)
    space = orthonormal(np.random.default_rng(seed).normal(size=(size, min(size, wanted + SPARE))))
    image = product(space)
    values, locked = np.empty(0), np.empty((size, 0))
    for _ in range(MOST_ROUNDS):
        found, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        missing = wanted - len(values)
        residuals = image[:, :missing] - space[:, :missing] * found[:missing]
        whole = locked.shape[1] + space.shape[1] == size  # nothing is left that could correct anything
        right = (lengths(residuals) <= PRECISION * max(found[0], *values[:1], 0)) | whole
        done = missing if right.all() else int(right.argmin())  # locked in order, so that none is passed over
        values, locked = np.append(values, found[:done]), np.hstack([locked, space[:, :done]])
        if done == missing:
            return values, locked
        space, image, found, residuals = space[:, done:], image[:, done:], found[done:], residuals[:, done:]
        missing -= done
        known = np.hstack([locked, space[:, :missing]])
        outside = lambda columns: columns - known @ (known.T @ columns)
        shifted = lambda columns: outside(product(columns) - columns * found[:missing])
        corrections = minres(shifted, -outside(residuals), INNER_STEPS)
        if space.shape[1] + missing > 3 * (wanted + SPARE):
            space, image = space[:, :missing + SPARE], image[:, :missing + SPARE]
        new = orthonormal(corrections, locked, space)
        if not new.shape[1]:  # corrections within the space: look elsewhere
            new = orthonormal(np.random.default_rng(size).normal(size=(size, 1)), locked, space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise RuntimeError(f"{missing} of {wanted} eigenvectors not found in {MOST_ROUNDS} rounds")


def _added_up(table: DataFrame, column: str, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of the arrays that ``part`` makes from blocks of vectors, ``size`` numbers each."""
    types = pa.schema([("at", pa.int32()), ("value", pa.int64() if kind == "i8" else pa.float64())])

    def run(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(column), kind))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total.ravel())], schema=types)

    sums = table.select(column).mapInArrow(run, f"at int, value {'bigint' if kind == 'i8' else 'double'}").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(size, kind)
    for at, value in sums.collect():  # as many rows as numbers in one array
        out[at] = value
    return out


def _matrix(column, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _packed(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id``, ``dim`` and ``x``, the packed whole numbers of each vector without nulls."""
    value = F.col(vector).cast("array<bigint>")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), value.alias("value")).where(
        F.coalesce(F.forall("value", lambda x: x.isNotNull()) & (F.size("value") > 0), F.lit(False)))

    def run(batches):
        for batch in batches:
            x = [np.array(v, "i8").tobytes() for v in batch.column("value").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([len(v) // 8 for v in x], pa.int32()), pa.array(x, pa.binary())],
                                             names=["vec_id", "dim", "x"])

    return rows.mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, dim int, x binary")


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector", components: int = 32) -> DataFrame:
    """Coordinates of every vector along the main directions of all, each with variance 1.

    One row for each vector and component: ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` (number of vectors), ``deviation`` (sum over
    the dimensions of ``(n * x - sum)**2``, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the covariance of the
    coordinates and the identity matrix).

    Vectors that are null, empty or hold a null are left out, and where
    lengths differ, all but those of the most frequent length (of several,
    the greatest).  Repeated rows count and are returned as often as they
    stand.  Directions without variance have no rows, so a table of equal
    vectors gives none, and neither does an empty one.
    """
    packed = store(_packed(vectors, vec_id, vector), "fixed-point")
    usual = packed.groupBy("dim").agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("dim")).first()
    dim, n = usual or (0, 0)
    packed = packed.where(F.col("dim") == dim)
    sums = _added_up(packed, "x", dim, "i8", lambda x: x.sum(axis=0))
    kind = packed.schema["vec_id"].dataType.simpleString()

    def centre(batches):
        for batch in batches:
            apart = _matrix(batch.column("x"), "i8") * n - sums if batch.num_rows else np.empty((0, dim), "i8")
            exact = apart if not apart.size or float(np.abs(apart).max()) ** 2 * dim < 2 ** 62 else apart.astype(object)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([str(d) for d in (exact * exact).sum(axis=1)], pa.string()),
                 pa.array([row.tobytes() for row in apart / n], pa.binary())], names=["vec_id", "deviation", "c"])

    centred = store(packed.select("vec_id", "x").mapInArrow(centre, f"vec_id {kind}, deviation string, c binary")
                    .withColumn("deviation", F.col("deviation").cast("decimal(38,0)")), "centred")

    def product(directions: np.ndarray) -> np.ndarray:
        return _added_up(centred, "c", directions.size, "f8", lambda c: c.T @ (c @ directions)).reshape(directions.shape) / n

    values, axes = largest_eigenpairs(product, dim, components) if n else (np.empty(0), np.empty((0, 0)))
    varied = values > dim * PRECISION * max(values, default=0)
    values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    total = (centred.agg(F.sum(F.col("deviation").cast("double"))).first()[0] or 0.0) / max(n, 1) ** 3
    explained = values / total if len(values) else values

    def project(batches):
        for batch in batches:
            if batch.num_rows and len(values):
                whitened = _matrix(batch.column("c"), "f8") @ scaled
                own = pa.array(np.repeat(np.arange(batch.num_rows), len(values)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(own), pa.array(np.tile(np.arange(1, len(values) + 1, dtype="i4"), batch.num_rows)),
                     batch.column("deviation").take(own), pa.array(whitened.ravel()), pa.array(np.tile(explained, batch.num_rows))],
                    names=["vec_id", "component", "deviation", "whitened", "explained"])

    rows = centred.mapInArrow(project, f"vec_id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return rows.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
