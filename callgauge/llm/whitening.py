"""Whitening vectors: uncorrelated components of variance one, strongest first.

Workers sum up how the vectors vary. The covariance matrix, whose size depends on the
vectors' length only, is then divided and conquered: the polar decomposition of the matrix
shifted by its mean eigenvalue gives a projector onto the eigenvectors above it, which
splits the matrix into two smaller ones, and so on down to single components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgauge.llm.frames import unused_name


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps with QR factors."""
    n = len(a)
    x = a / np.linalg.norm(a)
    least = max(1 / np.linalg.cond(x, 1), 1e-18) / n
    for _ in range(30):
        square = min(least, 1.0) ** 2
        d = np.cbrt(4 * (1 - square) / square**2)
        weight = np.sqrt(1 + d)
        weight += np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * weight))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        least = least * (weight + b * square) / (1 + c * square)
        if moved < 1e-10 * n and abs(1 - least) < 1e-10:
            break
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    basis = _split(a, np.linalg.norm(a))
    values = np.einsum("ij,ij->j", basis, a @ basis)
    order = np.argsort(-values, kind="stable")
    return values[order], basis[:, order]


def _split(a: np.ndarray, scale: float) -> np.ndarray:
    n = len(a)
    spread = a - np.trace(a) / n * np.eye(n)
    size = np.linalg.norm(spread)
    if n == 1 or size <= 1e-15 * scale:
        return np.eye(n)
    # The mean eigenvalue lies between the smallest and the largest. Where one equals it, the shift moves a little.
    for nudge in (0, 1e-3, -1e-3, 7e-3, -7e-3, 3e-2, -3e-2):
        shifted = spread - nudge * size / n * np.eye(n)
        if np.linalg.cond(shifted, 1) > 1e13:
            continue
        projector = (polar_factor(shifted) + np.eye(n)) / 2
        above = round(float(np.trace(projector)))
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-8:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    # The columns of the projector span the upper eigenvectors, those of its complement the rest.
    upper, lower = (_orthonormal(p, k) for p, k in ((projector, above), (np.eye(n) - projector, n - above)))
    return np.hstack([part @ _split((m := part.T @ a @ part) / 2 + m.T / 2, scale) for part in (upper, lower)])


def _orthonormal(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of what a projector keeps."""
    start = np.random.default_rng(rank).standard_normal((len(projector), rank))
    for _ in range(3):
        start, _ = np.linalg.qr(projector @ start)
    return start


# n, sums, mean, and centred products of the vectors of one length
Moments = tuple[int, np.ndarray, np.ndarray, np.ndarray]
_MOMENTS = "size int, n long, sums array<long>, mean array<double>, products array<double>"


def _of_block(block: np.ndarray) -> Moments:
    mean = block.mean(axis=0)
    centred = block - mean
    sums = block.sum(axis=0) if block.dtype.kind == "i" else np.zeros(block.shape[1], np.int64)
    return len(block), sums, mean, centred.T @ centred


def _merged(a: Moments | None, b: Moments) -> Moments:
    if a is None:
        return b
    n, apart = a[0] + b[0], b[2] - a[2]
    return n, a[1] + b[1], a[2] + apart * b[0] / n, a[3] + b[3] + np.outer(apart, apart) * (a[0] * b[0] / n)


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each vector length in a column of lists."""
    sizes = np.diff(column.offsets.to_numpy())
    flat, starts = column.values.to_numpy(), column.offsets.to_numpy()[:-1]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[starts[rows, None] + np.arange(size)]


def _rows(found: dict[int, Moments]) -> pa.RecordBatch:
    columns = zip(*((size, n, sums, mean, products.ravel()) for size, (n, sums, mean, products) in found.items()))
    kinds = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(columns, kinds)], ["size", "n", "sums", "mean", "products"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, Moments] = {}
    for batch in batches:
        for rows, block in _blocks(batch.column(0)):
            found[block.shape[1]] = _merged(found.get(block.shape[1]), _of_block(block))
    if found:
        yield _rows(found)


def _read(row) -> Moments:
    size = row["size"]
    return row["n"], np.array(row["sums"], np.int64), np.array(row["mean"]), np.array(row["products"]).reshape(size, size)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, Moments] = {}
    for batch in batches:
        for row in batch.to_pylist():
            found[row["size"]] = _merged(found.get(row["size"]), _read(row))
    if found:
        yield _rows(found)


def moments(vectors: DataFrame) -> dict[int, Moments]:
    """Count, sums, mean and centred products of a column of lists, by vector length.

    Partitions' results are merged in groups before the driver merges the groups, so it
    receives a few matrices only, however many partitions there are.
    """
    parts = vectors.mapInArrow(_gather, _MOMENTS)
    groups = parts.repartition(16).mapInArrow(_combine, _MOMENTS)
    found: dict[int, Moments] = {}
    for row in groups.toLocalIterator():
        found[row["size"]] = _merged(found.get(row["size"]), _read(row))
    return found


@dataclass
class Whitening:
    """A fitted whitening of integer vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def fit(vectors: DataFrame, column: str, count: int = 32) -> Whitening:
    """Learn the ``count`` strongest components of all usable vectors, lists of whole numbers.

    Only vectors of the commonest length count, of equally common lengths the longest.
    Directions without variance are no components, so equal vectors, a single one or none
    give no component at all.
    """
    found = moments(vectors.where(usable(column) & (F.size(column) > 0)).select(F.col(column).cast("array<long>")))
    if not found:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    size = max(found, key=lambda k: (found[k][0], k))
    n, sums, _, products = found[size]
    covariance = products / n
    total = float(np.trace(covariance))
    values, basis = eigenvectors(covariance) if total > 0 else (np.zeros(0), np.zeros((size, 0)))
    kept = values[:count] > 1e-12 * total
    return Whitening(n, sums, basis[:, :count][:, kept], values[:count][kept], total)


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``deviation``, n² times the squared distance from the mean, and ``whitened``, a list of component values.

    Unusable vectors, and those of another length than the fitted ones, have nulls in both.
    Names already taken get an underscore in front.
    """
    names = [unused_name(vectors, "deviation"), unused_name(vectors, "whitened")]
    schema = vectors.withColumns({names[0]: F.lit(None).cast("decimal(38,0)"), names[1]: F.lit(None).cast("array<double>")}).schema
    vectors = vectors.withColumn(unused_name(vectors, "whole"), F.when(usable(column), F.col(column).cast("array<long>")))
    sent = vectors.sparkSession.sparkContext.broadcast((fitted.n, fitted.sums, fitted.components / np.sqrt(fitted.variances)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, components = sent.value
        for batch in batches:
            deviation, whitened = [None] * len(batch), [None] * len(batch)
            for rows, block in _blocks(batch.columns[-1]):
                if block.shape[1] != len(sums) or not len(sums):
                    continue
                scaled = n * block.astype(np.int64) - sums
                # Whole numbers stay exact: those too large for 64 bits are squared as Python's.
                exact = scaled if float(np.abs(scaled).max()) ** 2 * len(sums) < 2**62 else scaled.astype(object)
                values = scaled / n @ components
                for row, far, own in zip(rows.tolist(), (exact * exact).sum(axis=1).tolist(), values):
                    deviation[row], whitened[row] = far, own
            added = [pa.array(deviation, pa.decimal128(38, 0)), pa.array(whitened, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*batch.schema.names[:-1], *names])

    return vectors.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, column: str) -> float:
    """How far the covariance of whitened vectors is from the identity, by its worst entry."""
    found = moments(whitened.where(F.size(column) > 0).select(column))
    return max((float(np.abs(products / n - np.eye(size)).max()) for size, (n, _, _, products) in found.items()), default=0.0)


def usable(column: str) -> Column:
    """Whether a vector has all its entries, each a number of less than a trillion."""
    return F.coalesce(F.forall(column, lambda c: F.coalesce(F.abs(c) < 1e12, F.lit(False))), F.lit(False))
