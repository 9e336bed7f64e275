"""Whitening of embeddings along their strongest components, found by contour integration.

Vectors are rounded to whole steps, so sums over all rows are exact and equal
vectors are recognised.  Spark reduces the distinct vectors to one covariance
matrix, whose size depends on the number of dimensions only.  Its largest
eigenvalues are then found as FEAST does (Polizzi, 2009): an interval that holds
them is bracketed by inertia counts, solves with complex shifts around it project
random vectors onto their eigenvectors, and Rayleigh-Ritz extracts these.  The
inertia counts also tell how many there must be, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import saved


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the signs of its pivots (Sylvester's law).

    Pivots are single diagonal entries, or pairs where those are too small; a
    pair always has one eigenvalue on either side (Bunch and Parlett, 1971).
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        one = int(size.diagonal().argmax())
        two = np.unravel_index(np.argmax(size - np.diag(size.diagonal())), size.shape)
        if size[one, one] == 0 and size[two] == 0:
            break
        taken = [one] if size[one, one] >= .64 * size[two] or len(rest) == 1 else list(two)
        above += len(taken) == 2 or rest[one, one] > 0
        left = np.delete(np.arange(len(rest)), taken)
        side = rest[np.ix_(left, taken)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(taken, taken)], side.T)
    return above


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, points: int = 8, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix in (low, high), largest first, and their unit eigenvectors as columns.

    Eigenvectors just outside the interval fade slowly, so the space of search
    vectors has room for them.
    """
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    count = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high)
    near = eigenvalues_above(matrix, low - radius / 2) - eigenvalues_above(matrix, high + radius / 2)
    space = np.random.default_rng(seed).normal(size=(size, min(size, near + 2)))
    shifts = radius * np.exp(1j * np.pi * (np.arange(points) + .5) / points)
    for _ in range(40):
        # The matrix is real, so the lower half of the circle mirrors the upper one.
        space = sum((s * np.linalg.solve((centre + s) * np.eye(size) - matrix, space)).real for s in shifts) / points
        # Twice: one pass leaves directions that are nearly dependent slightly off a right angle.
        space = np.linalg.qr(np.linalg.qr(space)[0])[0]
        values, turn = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ turn
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.linalg.norm(matrix @ space[:, inside] - space[:, inside] * values[inside], axis=0)
        if len(inside) == count and (error <= 1e-14 * size * np.abs(matrix).max()).all():
            return values[inside], space[:, inside]
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def _located(matrix: np.ndarray, nth: int, low: float, high: float) -> float:
    """The ``nth`` largest eigenvalue (from 1), to a ten-millionth of ``high``, by bisection on inertia counts."""
    while high - low > 1e-7 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(matrix, middle) >= nth else (low, middle)
    return (low + high) / 2


def strongest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix and their eigenvectors; zero ones are left out.

    The search interval ends half-way to the next eigenvalue.  Where that one is
    (nearly) equal, it is searched for too, and so on.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    floor = bound * 1e-13
    some = eigenvalues_above(matrix, floor) if bound else 0
    if not some:
        return np.zeros(0), np.zeros((len(matrix), 0))
    first = _located(matrix, 1, floor, bound)
    last = min(count, some)
    low = _located(matrix, last, floor, bound)
    while True:
        after = _located(matrix, last + 1, floor, bound) if last < some else floor
        if low - after > 1e-6 * bound or last == some:
            break
        low, last = after, last + 1
    values, vectors = eigenpairs_between(matrix, (low + after) / 2, first + max((low - after) / 2, 1e-6 * bound))
    return values[:count], vectors[:, :count]


@dataclass
class Whitening:
    """``rows`` distinct vectors with the sums ``sums``; components as columns, their variances, and the total variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / self.rows) @ self.components / np.sqrt(self.variances)


def stepped(vectors: DataFrame, vector: str = "embedding", step: float = 1 / 256) -> DataFrame:
    """``vectors`` with a column steps: each entry divided by ``step`` and rounded down, as longs.

    Rows are left out whose vector is null or empty, or holds a null, an infinite
    or an undefined entry.
    """
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(v.isNotNull() & (F.size(v) > 0)).where(fine) \
        .withColumn("steps", F.transform(v, lambda x: F.floor(x.cast("double") * (1 / step))))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _second_moments(distinct: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of ``centred(steps)`` over all rows, added up in tasks before it is sent."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = centred(_matrix(batch.column("steps")))
                total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "entries"])

    @F.pandas_udf("array<double>")
    def added(parts: pd.Series) -> list[float]:
        return np.sum(np.stack(parts.to_list()), axis=0)
    rows = distinct.mapInArrow(products, "row int, entries array<double>").groupBy("row").agg(added("entries").alias("entries"))
    return np.array([r.entries for r in rows.orderBy("row").collect()])


def fit_whitening(vectors: DataFrame, count: int = 4) -> Whitening | None:
    """The ``count`` strongest components of the distinct ``steps``; None if there are no rows.

    Vectors shorter than the longest take no part.
    Only the sums and the covariance matrix reach the driver: their size depends
    on the number of dimensions, not on the rows.  Components of variance zero
    are left out, so there may be fewer.
    """
    distinct = saved(vectors.select("steps").distinct(), "distinct-vectors")
    distinct = distinct.where(F.size("steps") == distinct.agg(F.max(F.size("steps"))).first()[0])
    sums = distinct.select(F.posexplode("steps").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("*").alias("rows")) \
        .orderBy("at").collect()
    if not sums:
        return None
    rows, total = sums[0]["rows"], np.array([r["sum"] for r in sums])
    covariance = _second_moments(distinct, lambda x: x - total / rows) / rows
    variances, components = strongest_components((covariance + covariance.T) / 2, count)
    model = Whitening(rows, total, components, variances, float(covariance.trace()))
    if len(variances):
        # White vectors have mean zero up to rounding, as the steps are centred on exact sums.
        white = _second_moments(distinct, model.apply) / rows
        model.identity_error = float(np.abs(white - np.eye(len(variances))).max())
    return model


def squared_deviations(steps: np.ndarray, model: Whitening) -> list[int | None]:
    """Per row, the exact sum over dimensions of (rows * step - sum)^2; null where a long can't hold it."""
    bound = float(np.abs(steps).max(initial=0)) * model.rows + float(np.abs(model.sums).max())
    if bound ** 2 * steps.shape[1] < 2.0 ** 62:
        return ((model.rows * steps - model.sums) ** 2).sum(axis=1).tolist()
    exact = ((model.rows * steps.astype(object) - model.sums.astype(object)) ** 2).sum(axis=1)
    return [int(x) if x < 1 << 63 else None for x in exact]


def whiten(vectors: DataFrame, count: int = 4, vector: str = "embedding", step: float = 1 / 256) -> DataFrame:
    """Each vector's coordinates along the ``count`` strongest components, scaled to variance one.

    ``vectors`` needs vec_id and ``vector``; other columns are ignored.  Returns
    one row per vector and component: vec_id, component (from 1, strongest
    first), n (distinct vectors), deviation (see ``squared_deviations``),
    whitened, explained (the component's share of all variance) and
    identity_error (largest entry of the white covariance less the identity).
    Repeated vectors count once in the fit and each get their rows.  Rows that
    ``stepped`` leaves out, and vectors shorter than the longest, give none; nor
    do components without variance.
    """
    rows = stepped(vectors, vector, step).select(F.col("vec_id").cast("long"), "steps")
    model = fit_whitening(rows, count)
    if model is not None:
        rows = rows.where(F.size("steps") == len(model.sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(model.variances):
                continue
            steps, kept = _matrix(batch.column("steps")), len(model.variances)
            each = np.repeat(np.arange(len(batch)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(each), model.rows)), pa.array(squared_deviations(steps, model), pa.int64()).take(pa.array(each)),
                 pa.array(model.apply(steps).ravel()), pa.array(np.tile(model.variances / model.total, len(batch))),
                 pa.array(np.full(len(each), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
