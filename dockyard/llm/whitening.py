"""Whitened embeddings: principal components with unit variance.

Entries become whole numbers on a grid of 1/64, so that equal vectors are recognised and sums
are exact.  Each distinct vector counts once, which keeps copies from bending the components.
Spark adds up the covariance; only that matrix, as wide as a vector is long, comes to the driver.
There its components are found by spectral divide and conquer: the polar factor of the covariance
less a shift (by dynamically weighted Halley steps, QDWH) tells the directions above the shift
from those below, and each half is split again until one direction is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.links import written

GRID = 64
OFFSET = 1_000_000
MOST_COMPONENTS = 16
LARGEST = float(1 << 40)
LONG = float((1 << 63) - 1024)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, which has its eigenvectors and eigenvalues 1 and -1."""
    x, low, one = a / np.linalg.norm(a), np.finfo(float).eps, np.eye(len(a))
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        w = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (w - 1) ** 2 / 4
        c = w + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, one]))[0]
        step = b / c * x + (w - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        change, x = np.linalg.norm(step - x), (step + step.T) / 2
        low = min(low * (w + b * square) / (1 + c * square), 1 - 1e-16)
        if change < 1e-14 * len(a):
            break
    return x


def _halves(a: np.ndarray, shift: float) -> tuple[float, int, np.ndarray]:
    """(coupling, k, basis): the first k columns span the directions of ``a`` above ``shift``, the others the rest."""
    upper = (polar_factor(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
    k = int(round(np.trace(upper)))
    if not 0 < k < len(a):
        return np.inf, k, a
    basis = np.linalg.qr(upper @ np.random.default_rng(len(a)).normal(size=(len(a), k)))[0]
    basis = np.linalg.qr(upper @ basis, mode="complete")[0]
    return float(np.linalg.norm(basis[:, :k].T @ a @ basis[:, k:])), k, basis


def principal_components(a: np.ndarray, size: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of a symmetric matrix, largest first."""
    size = np.linalg.norm(a) if size is None else size
    values = a.diagonal()
    # The mean of the eigenvalues lies between the outermost, unless all are equal.
    if len(a) == 1 or np.linalg.norm(a - np.diag(values)) <= np.finfo(float).eps * size:
        order = np.argsort(-values, kind="stable")
        return values[order], np.eye(len(a))[:, order]
    mean, spread, best = values.mean(), np.linalg.norm(a - values.mean() * np.eye(len(a))) / len(a), None
    for shift in (np.median(values), mean, mean + spread / 3, mean - spread / 3, mean + spread / 7, mean - spread / 7):
        found = _halves(a, shift)
        best = found if best is None or found[0] < best[0] else best
        if best[0] <= 4 * len(a) * np.finfo(float).eps * size:  # no eigenvalue is too close to the shift
            break
    _, k, basis = best
    parts = [(block.T @ a @ block, block) for block in (basis[:, :k], basis[:, k:])]
    solved = [(*principal_components((inner + inner.T) / 2, size), block) for inner, block in parts]
    values = np.concatenate([v for v, _, _ in solved])
    vectors = np.hstack([block @ inner for _, inner, block in solved])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know about a collection: n distinct vectors with ``sums`` per dimension."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def width(self) -> int:
        return len(self.sums)


def grid_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable rows: floor(64 * entry) + 1000000 for each entry."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)) & (F.size("embedding") > 0)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID) + F.lit(OFFSET).cast("long"))
    return rows.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("x"))


def _grid(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centred(x: np.ndarray, n: int, sums: tuple[int, ...]) -> np.ndarray:
    """x - sums / n, without losing digits to the offset."""
    return (x - np.array([s // n for s in sums])) - np.array([s % n / n for s in sums])


def _covariance(vectors: DataFrame, n: int, sums: tuple[int, ...], basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors along the columns of ``basis``; each task adds up its own rows first."""
    size = basis.shape[1]
    above = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            seen = _centred(_grid(batch.column("x"), len(sums)), n, sums) @ basis
            total += seen.T @ seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(above[0]))), pa.array(total[above])], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    table, out = cells.toArrow(), np.zeros((size, size))
    at = table.column("cell").to_numpy()
    out[above[0][at], above[1][at]] = out[above[1][at], above[0][at]] = table.column("value").to_numpy() / n
    return out


def fit_whitening(rows: DataFrame, *, most: int = MOST_COMPONENTS) -> Whitening | None:
    """Components of all distinct vectors of ``rows``; None if there is no usable vector.

    Directions in which the vectors don't differ have no components.
    """
    distinct = written(grid_vectors(rows).select("x").distinct(), "grid-vectors")
    lengths = distinct.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("width")).first()
    if usual is None:
        return None
    distinct = distinct.where(F.size("x") == usual["width"])
    totals = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    n, sums = usual["n"], tuple(int(Decimal(r["total"])) for r in totals.orderBy("pos").collect())
    covariance = _covariance(distinct, n, sums, np.eye(len(sums)))
    values, vectors = principal_components(covariance)
    there = int((values[:most] > len(sums) * np.finfo(float).eps * max(values[0], 0)).sum())
    values, vectors, total = values[:there], vectors[:, :there], np.trace(covariance)
    error = 0.0
    if there:
        seen = _covariance(distinct, n, sums, vectors / np.sqrt(values))
        error = float(np.abs(seen - np.eye(there)).max())
    return Whitening(n, sums, vectors, values, values / total, error)


def whiten(rows: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per usable vector and component, the one with the largest variance being number 1.

    ``whitened`` is the vector's place along the component, with variance 1 over the distinct
    vectors; ``deviation`` is the exact sum of (n * x - sum)**2 over all dimensions, null beyond the
    range of a long.  Vectors that are null or empty, hold nulls or values that aren't finite (or
    beyond 2**40), or are of another length than most, have no rows.  Repeated rows each have theirs, rows
    without a vec_id too.  Columns other than vec_id and embedding are not read.
    """
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None or not len(model.eigenvalues):
        return rows.sparkSession.createDataFrame([], schema)
    count, basis = len(model.eigenvalues), model.components / np.sqrt(model.eigenvalues)
    whole, rest = (np.array([part(s, model.n) for s in model.sums]) for part in (int.__floordiv__, int.__mod__))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _grid(batch.column("x"), model.width)
            places = _centred(x, model.n, model.sums) @ basis
            apart = x - whole
            fits = ((float(model.n) * apart - rest) ** 2).sum(1) < LONG
            deviation = ((model.n * apart - rest) ** 2).sum(1)
            row = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), model.n)),
                    pa.array(deviation[row], mask=~fits[row]),
                    pa.array(places.ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(row), model.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return grid_vectors(rows).where(F.size("x") == model.width).mapInArrow(run, schema)
