"""Whitened embeddings: each vector's place along the main directions of all vectors, with equal spread.

The leading eigenvectors of the covariance C are found by slicing its
spectrum. The signs of the pivots in the LDL' factorisation of C - s I tell
how many eigenvalues lie above s, so halving an interval by these counts
isolates the k-th one. Rayleigh quotient iteration then converges on it from
inside the interval, and the counts just below and above the result certify
that it is the k-th and no other. Reflections first bring C to tridiagonal
form, which keeps its eigenvalues and makes each count a single loop.

Only sums, one covariance and the directions reach Spark's driver; their
size depends on the dimension of the vectors, not on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
_LARGEST = 2**40
_ROWS = 8192


_EPS = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    left = np.array(matrix, float)
    for i in range(len(left) - 2):
        mirror = left[i + 1 :, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if not mirror.any():
            continue
        mirror /= np.linalg.norm(mirror)
        left[i + 1 :] -= 2 * np.outer(mirror, mirror @ left[i + 1 :])
        left[:, i + 1 :] -= 2 * np.outer(left[:, i + 1 :] @ mirror, mirror)
    return np.diag(left).tolist(), (np.diag(left, 1) ** 2).tolist()


def eigenvalues_above(diagonal: list[float], squares: list[float], shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: the positive pivots in the LDL' factorisation of the shifted matrix."""
    least = _EPS * _EPS * max([1e-280, *map(abs, diagonal), *squares])
    pivot, above = 1.0, 0
    for entry, square in zip(diagonal, [0.0, *squares]):
        pivot = entry - shift - square / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def leading_directions(covariance: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as rows) of the largest eigenvalues, falling.

    Eigenvalues that are zero but for rounding are left out: nothing varies along them.
    """
    size = len(covariance)
    bound = float(np.abs(covariance).sum(1).max()) if size else 0.0
    rounding = 16 * size * _EPS * bound
    form = tridiagonal(covariance)
    values: list[float] = []
    found = np.zeros((0, size))
    random = np.random.default_rng(0)
    for number in range(1, min(components, size) + 1):
        low, high = -rounding, bound + rounding
        while (width := high - low) > rounding / 4:
            # Done once the neighbours are far away, measured by the width: then few steps lead to this eigenvalue.
            if eigenvalues_above(*form, low - 8 * width) == number and eigenvalues_above(*form, high + 8 * width) == number - 1:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(*form, middle) >= number else (low, middle)
        if high <= rounding:
            break
        vector, shift = random.standard_normal(size), (low + high) / 2
        for _ in range(50):
            vector = np.linalg.solve(covariance - (shift + _EPS * bound * random.random()) * np.eye(size), vector)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= found.T @ (found @ vector)  # equal eigenvalues share their directions
            vector /= np.linalg.norm(vector)
            quotient = float(vector @ covariance @ vector)
            residual = float(np.linalg.norm(covariance @ vector - quotient * vector))
            if residual <= rounding / 4:
                break
            if low <= quotient <= high:
                shift = quotient
        if not eigenvalues_above(*form, quotient + residual + rounding) < number <= eigenvalues_above(*form, quotient - residual - rounding):
            raise ArithmeticError(f"eigenvalue {number} of the covariance was not found")
        values.append(quotient)
        found = np.vstack([found, vector])
    return np.array(values), found


def _valid(column: pa.Array, size: int | None = None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the places of the usable vectors, and their entries as whole numbers."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    starts = np.cumsum(lengths) - lengths
    found = {}
    for length in np.unique(lengths[lengths > 0]) if size is None else [size]:
        at = np.flatnonzero(lengths == length)
        entries = np.floor(SCALE * flat[starts[at][:, None] + np.arange(length)]) + OFFSET
        usable = (np.abs(entries) <= _LARGEST).all(1)  # false for NaN
        found[int(length)] = at[usable], entries[usable].astype(np.int64)
    return found


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, (_, entries) in _valid(batch.column(0)).items():
            totals[length] = totals.get(length, 0) + np.append(len(entries), entries.sum(0))
    rows = list(totals.items())
    yield pa.record_batch([pa.array([k for k, _ in rows], pa.int32()), pa.array([v for _, v in rows], pa.list_(pa.int64()))], names=["length", "sums"])


@dataclass
class Centre:
    """Number and sums of the usable vectors."""

    n: int
    sums: np.ndarray

    def scaled(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of the usable vectors, and n times their distance from the mean, exact."""
        at, entries = _valid(column, len(self.sums))[len(self.sums)]
        return at, self.n * entries - self.sums


def _products(centre: Centre, directions: np.ndarray | None = None):
    """One row for each row of the matrix of products, summed over a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre.sums) if directions is None else len(directions)
        total = np.zeros((size, size))
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                away = centre.scaled(batch.column(0).slice(low, _ROWS))[1] / centre.n
                away = away if directions is None else away @ directions.T
                total += away.T @ away
        yield pa.record_batch([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "products"])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    total = np.sum(table.column("products").to_pylist(), axis=0)
    return pa.table({"row": table.column("row")[:1], "products": pa.array([total], pa.list_(pa.float64()))})


def _covariance(vectors: DataFrame, centre: Centre, directions: np.ndarray | None = None) -> np.ndarray:
    rows = vectors.mapInArrow(_products(centre, directions), "row int, products array<double>")
    added = rows.groupBy("row").applyInArrow(_add_up, "row int, products array<double>").collect()
    return np.array([r.products for r in sorted(added)]) / centre.n


def find_centre(vectors: DataFrame) -> Centre | None:
    """Number and sums of the vectors in the only column, for the length that most of them have; None without any."""
    parts = vectors.mapInArrow(_sums, "length int, sums array<long>").select("length", F.posexplode("sums"))
    found: dict[int, list[int]] = {}
    for r in parts.groupBy("length", "pos").agg(F.sum("col").alias("total")).orderBy("length", "pos").collect():
        found.setdefault(r.length, []).append(r.total)
    n, _, sums = max(((s[0], length, s[1:]) for length, s in found.items()), default=(0, 0, []))
    return Centre(n, np.array(sums, np.int64)) if n else None


def _spread(away: np.ndarray) -> pa.Array:
    """Sum of the squares of each row; null where a 64-bit integer can't hold it."""
    if not away.size or float(np.abs(away).max()) ** 2 * away.shape[1] < 2**63:
        return pa.array((away * away).sum(1))
    exact = [sum(x * x for x in row) for row in away.tolist()]
    return pa.array([x if x < 2**63 else None for x in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling eigenvalue.

    Entries count as floor(1024 * entry) + 100000. Columns: the id,
    component, n (usable vectors), deviation (squared distance from the mean,
    times n squared, null if a long can't hold it), whitened, explained (share of the
    variance) and identity_error (how far the covariance of all whitened values is from
    the identity, at most). All other columns are left out.

    Vectors are left out if they are null or empty, hold null, NaN, infinite or astronomic
    entries (over 2 ** 40), or have another length than most. Ids may be null or repeat. There
    are fewer components where the vectors vary in fewer directions; equal vectors give no rows.
    """
    only = vectors.select(vector_column)
    centre = find_centre(only)
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if centre is None:
        return vectors.sparkSession.createDataFrame([], schema)
    covariance = _covariance(only, centre)
    values, directions = leading_directions(covariance, components)
    scale = directions / np.sqrt(values)[:, None]
    count = len(values)
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    error = float(np.abs(_covariance(only, centre, scale) - np.eye(count)).max()) if count else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                part = batch.slice(low, _ROWS)
                at, away = centre.scaled(part.column(1))
                rows = np.repeat(np.arange(len(at)), count)
                columns = [
                    part.column(0).take(pa.array(at[rows])),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(len(rows), centre.n)),
                    _spread(away).take(pa.array(rows)),
                    pa.array((away / centre.n @ scale.T).ravel()),
                    pa.array(np.tile(explained, len(at))),
                    pa.array(np.full(len(rows), error)),
                ]
                yield pa.record_batch(columns, names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(id_column, vector_column).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{path}/embeddings.parquet"))
