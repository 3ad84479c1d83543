"""Whitened vectors against exact sums and a plain eigenvalue solver; vectors are made up."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pantry.llm import whitening


def spd(values: list[float], seed: int = 0) -> np.ndarray:
    turned = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))[0]
    matrix = turned @ np.diag(values) @ turned.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [[2.0], [5, 3, 1], [4, 4, 4, 1, 1, 1], [7, 7 - 1e-9, 7 - 2e-9, 5, 5, 2, 1, 1, 1, 0.5, 0.5], [1] * 20, [1e8, 1, 1e-3, 0, 0], [3, 0, 0, 0]],
)
def test_directions_equal_those_of_a_plain_solver(values):
    matrix = spd(values)
    found, directions = whitening.leading_directions(matrix)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][: len(found)]
    assert np.allclose(found, expected, rtol=0, atol=1e-13 * max(values))
    assert len(found) == min(8, sum(v > 0 for v in values))
    assert np.allclose(directions @ directions.T, np.eye(len(found)), atol=1e-13)
    assert np.allclose(directions @ matrix, found[:, None] * directions, atol=1e-12 * max(values))


def test_counts_of_eigenvalues():
    matrix = spd([5, 3, 3, 1, -2], 1)
    form = whitening.tridiagonal(matrix)
    assert [whitening.eigenvalues_above(*form, s) for s in (6, 4, 2, 0, -3)] == [0, 1, 3, 4, 5]
    assert whitening.leading_directions(np.zeros((4, 4)))[0].size == 0


def test_every_column_of_the_whitened_rows(spark):
    random = np.random.default_rng(4)
    vectors = (random.standard_normal((300, 12)) @ random.standard_normal((12, 12)) / 30).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [None, *[0.5] * 11], [math.nan] * 12, [math.inf, *[0.0] * 11], [1e30] * 12]
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:1] * 100 + odd)] + [(None, vectors[3]), (3, vectors[3])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("component", F.lit("a column of that name"))
    good = [(i, [math.floor(1024 * c) + 100_000 for c in v]) for i, v in rows if v and len(v) == 12 and all(c is not None and abs(c) < 1e9 for c in v)]
    n, sums = len(good), [sum(x) for x in zip(*(v for _, v in good))]
    away = np.array([[float(x - Fraction(s, n)) for x, s in zip(v, sums)] for _, v in good])
    values, vectors = np.linalg.eigh(away.T @ away / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = sorted((str(i), k + 1, n, sum((n * x - s) ** 2 for x, s in zip(v, sums))) for i, v in good for k in range(8))
    got = whitening.whiten(table.repartition(3)).collect()
    assert sorted((str(r.vec_id), r.component, r.n, r.deviation) for r in got) == expected
    assert all(abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9 for r in got)
    for k in range(8):
        plain = sorted(abs(away @ vectors[:, k]) / math.sqrt(values[k]))
        assert np.allclose(sorted(abs(r.whitened) for r in got if r.component == k + 1), plain, atol=1e-8)


def test_tables_without_variation(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.where("false")).count() == 0
    assert whitening.whiten(table.withColumn("embedding", F.lit(None).cast("array<float>"))).count() == 0
