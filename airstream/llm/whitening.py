"""Whitening of embeddings along the leading eigenvectors of their covariance.

The covariance is never formed.  The eigenvectors come from a block
Jacobi-Davidson iteration that only needs its products with a few vectors at a
time, and each such product is one pass of Spark over the centred rows.  In a
round, Rayleigh-Ritz finds the best vectors in the space searched so far.  Those
whose residual has reached rounding are locked.  For the others, MINRES solves
the correction equation, projected away from all of them, and its solutions
widen the space; the equations advance together, so that a step of all of them
takes one pass.

Rows are integers (scaled and moved components), so that their sums are exact
and every row is centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.session import written
from airstream.sources.tables import read_table

SCALE, OFFSET = 64, 1_000_000
LARGEST = float(2 ** 62)
EXTRA_VECTORS = 8
INNER_STEPS = 6
EPS = np.finfo(float).eps


def integers(vector: Column) -> Column:
    """floor(64 c) + 1000000 of every component; beyond the range of a long, the nearest number within it."""
    limited = lambda c: F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))
    return F.transform(vector, lambda c: F.floor(limited(c)) + F.lit(OFFSET).cast("long"))


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def column_sums(rows: DataFrame, dims: int) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of each column of ``x``."""
    def sums(batches):
        n, high, low = 0, np.zeros(dims, np.int64), np.zeros(dims, np.int64)
        for batch in batches:
            x = _matrix(batch.column(0))
            # In two halves, so that no sum of a task overflows.
            n, high, low = n + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims, dtype=np.int32)), pa.array([n] * dims, pa.int64()),
                                          pa.array(high), pa.array(low)], ["dim", "n", "high", "low"])

    totals = (rows.select("x").mapInArrow(sums, "dim int, n long, high long, low long").groupBy("dim")
              .agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("high", "low")]).collect())
    found = {r.dim: (int(r.high) << 32) + int(r.low) for r in totals}
    return totals[0].n, [found[d] for d in range(dims)]


class Centre:
    """The mean of n integer rows as whole numbers and remainders: S = n * whole + part."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.part = np.array([s % n for s in sums], np.int64)

    def apart(self, x: np.ndarray) -> np.ndarray:
        """x - S / n, without a difference of large rounded numbers."""
        return (x - self.whole) - self.part / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum over columns of (n x - S)^2 per row; None where a long cannot hold it."""
        about = ((self.apart(x) * self.n) ** 2).sum(1)
        if not len(x) or about.max() < 2 ** 62:
            return (((x - self.whole) * self.n - self.part) ** 2).sum(1).tolist()
        exact = [sum((self.n * a - b) ** 2 for a, b in zip(row, self.part.tolist())) for row in (x - self.whole).tolist()]
        return [d if d < 2 ** 63 else None for d in exact]


def covariance_product(rows: DataFrame, centre: Centre) -> Callable[[np.ndarray], np.ndarray]:
    """The covariance of the rows times any matrix of a few columns; a pass over the rows each time."""
    def product(block: np.ndarray) -> np.ndarray:
        cells = np.arange(block.size, dtype=np.int32)

        def sums(batches):
            total = np.zeros(block.shape)
            for batch in batches:
                apart = centre.apart(_matrix(batch.column(0)))
                total += apart.T @ (apart @ block)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "total"])

        result = np.zeros(block.size)
        for r in (rows.select("x").mapInArrow(sums, "cell int, total double")
                  .groupBy("cell").agg(F.sum("total").alias("total")).collect()):
            result[r.cell] = r.total
        return result.reshape(block.shape) / centre.n
    return product


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column of ``right``, all advanced together."""
    def length(m: np.ndarray) -> np.ndarray:
        return np.maximum(np.sqrt(np.einsum("ij,ij->j", m, m)), 1e-300)

    off = length(right)
    now, before = right / off, np.zeros_like(right)
    step, step_before, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, cos_before, sin, sin_before = 1.0, 1.0, 0.0, 0.0
    left, off = off, np.zeros_like(off)
    for _ in range(steps):
        image = product(now)
        diagonal = np.einsum("ij,ij->j", now, image)
        image = image - diagonal * now - off * before
        off_next = length(image)
        # Lanczos turns each system into a tridiagonal one, which plane rotations make triangular.
        turned = cos * diagonal - cos_before * sin * off
        pivot = np.maximum(np.hypot(turned, off_next), 1e-300)
        second, third = sin * diagonal + cos_before * cos * off, sin_before * off
        cos_before, cos, sin_before, sin = cos, turned / pivot, sin, off_next / pivot
        step_before, step = step, (now - third * step_before - second * step) / pivot
        solution += cos * left * step
        left = -sin * left
        before, now, off = now, image / off_next, off_next
    return solution


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal vectors that the block adds to the basis."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), 1e-300)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, sizes > 1e-10][:, :basis.shape[0] - basis.shape[1]]
    # What rounding left of the basis in small remainders goes as well.
    return np.linalg.qr(left - basis @ (basis.T @ left))[0] if left.shape[1] else left


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues (falling) of a symmetric operator and their unit eigenvectors, as columns.

    Ends when every residual is within rounding of the largest eigenvalue, or
    falls no further.
    """
    count = min(count, dims)
    kept = min(dims, count + EXTRA_VECTORS)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, kept)))[0]
    images = product(basis)
    best, stalled = np.inf, 0
    while True:
        values, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        vectors = basis[:, :count]
        residuals = images[:, :count] - vectors * values[:count]
        sizes = np.linalg.norm(residuals, axis=0)
        open_ones = sizes > 8 * EPS * abs(values[0])
        stalled = stalled + 1 if sizes.max() > best / 2 and sizes.max() < 1e-12 * abs(values[0]) else 0
        best = min(best, sizes.max())
        if not open_ones.any() or stalled > 1 or basis.shape[1] == dims and stalled:
            return values[:count], vectors
        if basis.shape[1] == dims:
            # The space is complete: what residuals are left comes from rounding, and fresh products lower it.
            basis = np.linalg.qr(basis)[0]
            images = product(basis)
            stalled += sizes.max() < 1e-12 * abs(values[0])
            continue
        if basis.shape[1] >= 3 * kept:
            basis, images = basis[:, :kept], images[:, :kept]
        shift = values[:count][open_ones]

        def project(block: np.ndarray) -> np.ndarray:
            return block - vectors @ (vectors.T @ block)

        def shifted(block: np.ndarray) -> np.ndarray:
            block = project(block)
            return project(product(block) - block * shift)

        added = _new_directions(minres(shifted, -project(residuals[:, open_ones]), INNER_STEPS), basis)
        if not added.shape[1]:
            return values[:count], vectors
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])


def whitened(table: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every usable vector along the leading principal components, each with variance one.

    Columns: vec_id, n (usable vectors), deviation (n^2 times the squared
    distance from the mean, in the integer units of ``integers``; null where a
    long cannot hold it), whitened (an array, by falling eigenvalue), explained
    (each component's share of the variance) and identity_error (the largest
    entry of the whitened rows' covariance minus the identity).

    Vectors that are null, hold a null, NaN or infinite component or are not as
    long as most others are left out.  Components without variance are left out
    too, so equal vectors get an empty array.  Repeated rows all count; no
    usable vectors give no rows; other columns are ignored.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    usable = table.where(vector.isNotNull() & finite & (F.size(vector) > 0))
    common = usable.groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    out = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if common is None:
        return table.sparkSession.createDataFrame([], out)
    rows = written(usable.where(F.size(vector) == common.dims)
                   .select(F.col(id_column).cast("long").alias("vec_id"), integers(vector).alias("x")), "integer_vectors")
    centre = Centre(*column_sums(rows, common.dims))
    product = covariance_product(rows, centre)
    values, vectors = leading_eigenpairs(product, common.dims, components)
    sure = values > common.dims * EPS * max(values[0], 0)
    values, vectors = values[sure], vectors[:, sure]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    explained = (values / total_variance(rows, centre)).tolist() if len(values) else []

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            along = centre.apart(x) @ scaled
            n = len(x)
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * len(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([centre.n] * n, pa.int64()), pa.array(centre.deviations(x), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(along.ravel())),
                 pa.array([explained] * n, pa.list_(pa.float64())), pa.array([error] * n, pa.float64())],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, out)


def total_variance(rows: DataFrame, centre: Centre) -> float:
    """The trace of the covariance."""
    def squares(batches):
        yield pa.RecordBatch.from_arrays([pa.array([sum(float((centre.apart(_matrix(b.column(0))) ** 2).sum()) for b in batches)])], ["total"])
    return rows.select("x").mapInArrow(squares, "total double").agg(F.sum("total")).first()[0] / centre.n


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along the first 32 whitened principal components, one row per vector and component."""
    rows = whitened(read_table(spark, tables_dir, "embeddings"))
    along = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "along")
    return (rows.select("vec_id", "n", "deviation", "identity_error", along)
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "along.whitened", "along.explained", "identity_error"))
