"""Whitening of embeddings: components that are uncorrelated and of unit variance.

Vectors are rounded down to a grid of whole numbers, so that sums over any
number of rows are exact and do not depend on how the rows are dealt out. The
covariance counts each distinct vector once. Its pivoted Cholesky factor is
rotated by one-sided Jacobi sweeps until the columns are orthogonal: their
squared norms are the eigenvalues, the normalised columns the components.
Only that matrix, whose size is the vectors' length squared, is on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank.llm.batches import add_columns
from aerorank.session import shared_dir

GRID = 64
OFFSET = 1_000_000
SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """What is known of the fitted vectors: there are ``n``, with these ``sums`` per dimension."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # unit vectors, one a row, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0  # largest entry of the whitened vectors' covariance minus the identity

    def _apart(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``points`` less a whole number near the mean, and what the mean has beyond that number times ``n``."""
        near = self.sums // max(self.n, 1)
        return points - near, self.sums - self.n * near

    def deviation(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point from the mean, times the square of ``n``: a whole number, exact."""
        away, rest = self._apart(points)
        return np.square(self.n * away - rest).sum(axis=1)

    def whiten(self, points: np.ndarray) -> np.ndarray:
        away, rest = self._apart(points)
        return (away - rest / max(self.n, 1)) @ (self.components / np.sqrt(self.variances)[:, None]).T


def grid_points(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``vectors`` have ``size`` finite entries, and these as whole numbers."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    usable = lengths == size
    entries = vectors.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(entries).all(axis=1)
    usable[usable] = finite
    steps = np.clip(np.floor(GRID * entries[finite]), -(2.0**52), 2.0**52)
    return usable, steps.astype(np.int64) + OFFSET


def _lists(points: np.ndarray) -> pa.Array:
    rows, size = points.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * size), pa.array(points.ravel()))


def _total(points: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all ``points`` of the matrices that ``part`` makes of batches of them.

    Tasks add up their own batches; the rows of their matrices are then added in a task each.
    """

    def add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = part(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), _lists(total)], ["line", "entries"])

    def add_lines(table: pa.Table) -> pa.Table:
        lines = table["entries"].combine_chunks()
        total = lines.flatten().to_numpy(zero_copy_only=False).reshape(len(lines), -1).sum(axis=0, keepdims=True)
        return pa.table({"line": table["line"][:1], "entries": _lists(total)})

    kind = "bigint" if part(np.zeros((1, size), np.int64)).dtype == np.int64 else "double"
    schema = f"line int, entries array<{kind}>"
    lines = points.mapInArrow(add_batches, schema).groupBy("line").applyInArrow(add_lines, schema).collect()
    return np.array([row["entries"] for row in sorted(lines)])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L @ L.T equal to the positive semidefinite ``matrix``, a column for each rank.

    Each step takes the row with most variance left. Up to the order of its rows L is triangular.
    """
    left, columns = matrix.diagonal().copy(), []
    least = len(left) * np.finfo(float).eps * left.max(initial=0.0)
    taken = np.zeros(len(left), bool)
    factor = np.zeros((len(left), 0))
    while not taken.all():
        pivot = int(np.where(taken, -1.0, left).argmax())
        if left[pivot] <= least:
            break
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[taken] = 0.0
        column[pivot] = np.sqrt(left[pivot])
        taken[pivot] = True
        left -= column**2
        columns.append(column)
        factor = np.column_stack(columns)
    return factor


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``n`` columns (an even number) once, in rounds whose pairs have no column in common."""
    circle = np.arange(n)
    for _ in range(n - 1):
        yield circle[: n // 2], circle[: n // 2 - 1 : -1]
        circle = np.concatenate([circle[:1], circle[-1:], circle[1:-1]])


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and its unit eigenvectors, one a row."""
    turned = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    least = np.finfo(float).eps
    for _ in range(SWEEPS if turned.shape[1] else 0):
        quiet = True
        for a, b in _rounds(turned.shape[1]):
            one, other = turned[:, a], turned[:, b]
            size_a, size_b, common = (one * one).sum(axis=0), (other * other).sum(axis=0), (one * other).sum(axis=0)
            turn = np.abs(common) > least * np.sqrt(size_a * size_b)
            if not turn.any():
                continue
            quiet = False
            slope = (size_b - size_a) / (2 * np.where(turn, common, 1.0))
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, a], turned[:, b] = cosine * (one - tangent * other), cosine * (tangent * one + other)
        if quiet:
            break
    norms = np.sqrt((turned**2).sum(axis=0))
    order = np.argsort(-norms, kind="stable")[: factor.shape[1]]
    return norms[order] ** 2, (turned[:, order] / norms[order]).T


def fit(rows: DataFrame, vector: str, components: int = 16) -> Whitening:
    """The mean and up to ``components`` components of the distinct vectors of ``rows``.

    Vectors that are null, hold a null, NaN or infinite entry, or have another
    length than most are left out. There are fewer components if the vectors
    vary in fewer directions, and none for fewer than two distinct vectors.
    """
    shared_dir(rows.sparkSession)
    vectors = rows.select(F.col(f"`{vector}`").cast("array<double>").alias("v")).where("size(v) > 0")
    common = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1

    def to_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_lists(grid_points(batch.column(0), size)[1])], ["x"])

    points = vectors.mapInArrow(to_grid, "x array<bigint>").distinct().checkpoint()
    n = points.count()
    if not n:
        return Whitening(0, np.zeros(size, np.int64), np.zeros((0, size)), np.zeros(0), 0.0)
    sums = _total(points, size, lambda x: x.sum(axis=0, keepdims=True))[0]
    near, rest = sums // n, sums % n

    def products(x: np.ndarray) -> np.ndarray:
        away = (x - near).astype(float)
        return away.T @ away

    # The products are whole numbers, exact below 2**53, and so is what the rest of the mean takes from them.
    whole = _total(points, size, products)
    exact = n * np.array([[int(v) for v in line] for line in whole], object) - np.outer(rest.astype(object), rest.astype(object))
    covariance = (exact / n**2).astype(float)
    variances, found = jacobi(pivoted_cholesky(covariance))
    fitted = Whitening(n, sums, found[:components], variances[:components], float(covariance.trace()))
    if not len(fitted.variances):
        return fitted

    def moments(x: np.ndarray) -> np.ndarray:
        white = fitted.whiten(x)
        white = np.column_stack([white, np.ones(len(white))])
        return white.T @ white

    seen = _total(points, size, moments) / n
    off = seen[:-1, :-1] - np.outer(seen[-1, :-1], seen[-1, :-1]) - np.eye(len(fitted.variances))
    return Whitening(n, sums, fitted.components, fitted.variances, fitted.total_variance, float(np.abs(off).max()))


def whiten(rows: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """The rows whose vector can be whitened, with ``deviation`` and ``whitened``.

    ``whitened`` has a value for each component. Rows that :func:`fit` leaves out are dropped.
    """
    size = len(fitted.sums)

    def compute(vectors: pa.Array) -> list[pa.Array]:
        usable, points = grid_points(vectors.cast(pa.list_(pa.float64())), size)
        row = np.cumsum(usable) - 1
        take = pa.array(row, pa.int64(), mask=~usable)
        return [pa.array(fitted.deviation(points)).take(take), _lists(fitted.whiten(points)).take(take)]

    return add_columns(rows, vector, compute, "deviation bigint, whitened array<double>").where("deviation IS NOT NULL")
