"""Sketch-based estimates stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from pantry.plans import sketches
from tests import brute
from tests.oracle import duckdb_rows

DATASETS = ["sf0.01", "odd"]


def _within(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize(
    "query,sql",
    [
        (sketches.approx_distinct_receivers_per_location, sketches.APPROX_DISTINCT_RECEIVERS_PER_LOCATION_SQL),
        (sketches.approx_daily_active_receivers, sketches.APPROX_DAILY_ACTIVE_RECEIVERS_SQL),
    ],
    ids=["per_location", "per_day"],
)
def test_distinct_estimates_within_error(spark, data_root, dataset, query, sql):
    folder = f"{data_root}/{dataset}"
    _, exact_rows = duckdb_rows(folder, sql)
    exact = {r[0]: r[1] for r in exact_rows}
    got = {r[0]: r[1] for r in query(spark, folder).collect()}
    assert set(got) == set(exact)
    bad = [(k, got[k], exact[k]) for k in exact if not _within(got[k], exact[k])]
    assert not bad, bad[:5]


@pytest.mark.parametrize("dataset", DATASETS)
def test_quantiles_within_rank_error(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    groups = {}
    for r in brute.rows(folder, "food_listings"):
        if r["quantity"] is not None:
            groups.setdefault(r["food_type"], []).append(r["quantity"])
    got = {r.food_type: (r.q50, r.q90) for r in sketches.approx_quantity_quantiles_by_food_type(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for p, est in zip((0.5, 0.9), got[key]):
            target = math.ceil(p * n)  # 1-based exact position
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert values[lo - 1] <= est <= values[hi - 1], (key, p, est, values[lo - 1], values[hi - 1])


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters_within_bounds(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    _, exact_rows = duckdb_rows(
        folder,
        "with c as (select distinct * from claims where food_id is not null) "
        "select food_id, count(*) from c group by food_id",
    )
    exact = dict(exact_rows)
    n = sum(exact.values())
    got = {r.food_id: r.est_claims for r in sketches.heavy_hitter_foods(spark, folder).collect()}
    _, must_rows = duckdb_rows(folder, sketches.HEAVY_HITTER_FOODS_SQL)
    must = {f for f, _ in must_rows}
    assert must == {f for f, c in exact.items() if c >= 0.001 * n}
    assert must and must <= set(got)
    assert all(exact[f] >= 0.0009 * n for f in got)
    assert all(abs(got[f] - exact[f]) <= 0.0001 * n for f in got)


def test_heavy_hitters_with_a_hot_listing(spark, scratch_dir):
    """Made-up claims: listing 1 holds a third of them, many repeat, the rest spread thin."""
    import datetime as dt

    from pantry.schemas import CLAIMS

    rows = []
    for i in range(1, 30001):
        food = 1 if i % 3 == 0 else 1000 + i % 5000
        rows.append((i, food, 7, "Completed", dt.datetime(2025, 1, 1)))
    rows += rows[:9000]  # repeated copies, mostly of listing 1's neighbours
    spark.createDataFrame(rows, CLAIMS).write.parquet(f"{scratch_dir}/claims.parquet")
    got = {r.food_id: r.est_claims for r in sketches.heavy_hitter_foods(spark, scratch_dir).collect()}
    assert got == {1: 10000}
