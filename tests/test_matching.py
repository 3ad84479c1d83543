"""Open listings are shared out evenly; food pairs and wide claims equal reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from pantry.plans import matching
from tests import brute


def _name(text):
    return (text or "").strip(" ").lower()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_open_listings_are_shared_evenly(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    claimed = {r["food_id"] for r in brute.rows(folder, "claims") if r["status"] is not None}
    want = {
        r["food_id"]: r["location"] for r in brute.rows(folder, "food_listings")
        if r["expiry_date"] and r["expiry_date"] >= dt.date(2025, 6, 30) and (r["quantity"] or 0) > 0 and r["food_id"] not in claimed
    }
    local = defaultdict(set)
    for r in brute.rows(folder, "receivers"):
        local[_name(r["city"])].add(r["receiver_id"])
    local.pop("", None)
    rows = matching.assign_open_listings(spark, folder).collect()
    assert len(rows) == len(want) and {r.food_id: r.location for r in rows} == want
    given = Counter(r.receiver_id for r in rows)
    for r in rows:
        assert r.receiver_id in local[_name(r.location)] if _name(r.location) in local else r.receiver_id is None
    for receivers in local.values():
        counts = [given[i] for i in receivers]
        assert not counts or max(counts) - min(counts) <= 1


@pytest.mark.parametrize("dataset,min_share", [("sf0.001", 0.25), ("odd", 0.35)])
def test_bundles_equal_closed_sets_grown_one_food_at_a_time(spark, data_root, dataset, min_share):
    folder = f"{data_root}/{dataset}"
    foods = {r["food_id"]: _name(r["food_name"]) for r in brute.rows(folder, "food_listings")}
    claimed = defaultdict(set)
    for r in brute.rows(folder, "claims"):
        if r["receiver_id"] is not None and foods.get(r["food_id"]):
            claimed[foods[r["food_id"]]].add(r["receiver_id"])
    everyone = set().union(*claimed.values())
    least = min_share * len(everyone)
    popular = {f: who for f, who in claimed.items() if len(who) >= least}
    found, level = {}, {frozenset([f]): who for f, who in popular.items()}
    while level:
        grown = {s | {f}: who & popular[f] for s, who in level.items() for f in popular if f > max(s) and len(who & popular[f]) >= least}
        found |= {s: who for s, who in level.items() if len(s) >= 3 and not any(f not in s and who <= popular[f] for f in popular)}
        level = grown
    rows = matching.food_bundles(spark, folder, min_share).collect()
    assert found and {frozenset(r.foods): r.receivers for r in rows} == {s: len(who) for s, who in found.items()}
    assert len(rows) == len(found) and all(list(r.foods) == sorted(r.foods) and r.share == r.receivers / len(everyone) for r in rows)
