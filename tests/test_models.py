"""Model jobs: hold-out quality on a learnable signal, exact forecast arithmetic, stable segments."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pantry.plans import models, named, reports
from pantry.schemas import CLAIMS, FOOD_LISTINGS, PROVIDERS, RECEIVERS
from pantry.sources.tables import Tables
from tests import brute
from tests.oracle import normalized


def _write_made_up_tables(spark, folder, n_claims=3000, seed=3):
    """Made-up tables for the test: Dinner listings are almost always completed, others cancelled."""
    rnd = random.Random(seed)
    meals = ["Breakfast", "Lunch", "Snacks", "Dinner"]
    providers = [(i, f"P{i}", "Restaurant", "x", "Vale", "c") for i in range(1, 6)]
    receivers = [(i, f"R{i}", "NGO", "Vale", "c") for i in range(1, 21)]
    listings = [
        (i, "Soup", rnd.randint(1, 50), dt.date(2025, 1, 1), rnd.randint(1, 5), "Restaurant", "Vale", "Vegan",
         meals[i % 4])
        for i in range(1, 201)
    ]
    claims = []
    for c in range(1, n_claims + 1):
        food = rnd.randint(1, 200)
        dinner = food % 4 == 3
        p = 0.95 if dinner else 0.05
        status = "Pending" if rnd.random() < 0.1 else ("Completed" if rnd.random() < p else "Cancelled")
        claims.append((c, food, rnd.randint(1, 20), status, dt.datetime(2024, 12, 1) + dt.timedelta(hours=c)))
    for name, rows, schema in [("providers", providers, PROVIDERS), ("receivers", receivers, RECEIVERS),
                               ("food_listings", listings, FOOD_LISTINGS), ("claims", claims, CLAIMS)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return claims


def test_completion_model_learns_signal(spark, scratch_dir):
    claims = _write_made_up_tables(spark, scratch_dir)
    features = models.claim_features(Tables(spark, scratch_dir))
    assert models.holdout_auc(features) > 0.9
    scored = models.claim_completion_model(spark, scratch_dir).collect()
    pending = {c[0] for c in claims if c[3] == "Pending"}
    assert {r.claim_id for r in scored} == pending
    assert all(0.0 <= r.completion_probability <= 1.0 for r in scored)


def test_forecast_matches_weekday_means(spark, data_root):
    folder = f"{data_root}/sf0.01"
    city = {r["receiver_id"]: r["city"] for r in brute.rows(folder, "receivers")}
    once = {r["claim_id"]: r for r in brute.rows(folder, "claims")}
    daily = {}
    for r in once.values():
        if r["receiver_id"] in city and city[r["receiver_id"]] is not None and r["timestamp"] is not None:
            key = (city[r["receiver_id"]], r["timestamp"].date())
            daily[key] = daily.get(key, 0) + 1
    last = max(d for _, d in daily)
    first = min(d for _, d in daily)
    weekdays = [(first + dt.timedelta(days=i)).weekday() for i in range((last - first).days + 1)]
    sums = {}
    for (c, d), n in daily.items():
        if first <= d <= last:
            sums[(c, d.weekday())] = sums.get((c, d.weekday()), 0) + n
    cities = {c for c, _ in daily}
    want = []
    for c in cities:
        for k in range(1, 29):
            d = last + dt.timedelta(days=k)
            want.append((c, d, sums.get((c, d.weekday()), 0) / weekdays.count(d.weekday())))
    got = models.daily_claims_forecast(spark, folder).collect()
    assert normalized(got) == normalized(want)


def test_segments_cover_active_receivers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    seg = models.receiver_segments(spark, folder)
    rows = seg.collect()
    active = {r["receiver_id"] for r in brute.rows(folder, "claims") if r["receiver_id"] is not None}
    active &= {r["receiver_id"] for r in brute.rows(folder, "receivers")}
    assert {r.receiver_id for r in rows} == active
    assert {r.segment for r in rows} <= set(range(models.SEGMENTS))
    again = {r.receiver_id: r.segment for r in models.receiver_segments(spark, folder).collect()}
    assert again == {r.receiver_id: r.segment for r in rows}
    profiles = {p.segment: p for p in models.segment_profiles(seg).collect()}
    assert sum(p.receivers for p in profiles.values()) == len(rows)
    assert sum(p.claims for p in profiles.values()) == sum(r.claims for r in rows)


def test_named_report_runs_the_titled_report(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = named.run_named_report(spark, folder, "Claims per food item")
    assert normalized(got.collect()) == normalized(reports.claims_per_food_name(spark, folder).collect())
    with pytest.raises(KeyError):
        named.run_named_report(spark, folder, "No such report")


def test_backtest_scores_a_weekly_pattern_exactly(spark, scratch_dir):
    """Made-up claims that repeat the same weekly pattern: the weekday mean has zero held-out error."""
    receivers = [(1, "R1", "NGO", "Vale", "c"), (2, "R2", "NGO", "Lund", "c")]
    claims, cid = [], 0
    start = dt.date(2025, 1, 6)  # a Monday
    for day in range(7 * 12):
        d = start + dt.timedelta(days=day)
        for rid, per_weekday in ((1, [3, 1, 0, 2, 5, 0, 1]), (2, [0, 0, 4, 0, 0, 1, 0])):
            for _ in range(per_weekday[d.weekday()]):
                cid += 1
                claims.append((cid, 1, rid, "Completed", dt.datetime(d.year, d.month, d.day, 12)))
    spark.createDataFrame(receivers, RECEIVERS).write.parquet(f"{scratch_dir}/receivers.parquet")
    spark.createDataFrame(claims, CLAIMS).write.parquet(f"{scratch_dir}/claims.parquet")
    got = {r.method: (r.mae, r.points) for r in models.forecast_backtest(spark, scratch_dir).collect()}
    assert got["weekday_mean"] == (0.0, 2 * 28)
    assert got["last_week"] == (0.0, 2 * 28)
    fc = models.daily_claims_forecast(spark, scratch_dir).collect()
    vale_monday = [r.forecast for r in fc if r.city == "Vale" and r.forecast_date.weekday() == 0]
    assert vale_monday and all(v == 3.0 for v in vale_monday)


def test_every_named_report_runs(spark, data_root):
    for title, report in named.REPORTS.items():
        assert named.run_named_report(spark, f"{data_root}/sf0.001", title).columns == report(
            spark, f"{data_root}/sf0.001").columns, title


def test_report_picker_passes_the_search_text(spark, data_root):
    folder = f"{data_root}/sf0.001"
    city = next(r["city"] for r in brute.rows(folder, "providers") if r["city"])
    got = named.run_named_report(spark, folder, "Providers in a city", text=city).collect()
    assert got and normalized(got) == normalized(reports.providers_in_city_search(spark, folder, city).collect())
    with pytest.raises(ValueError, match="search"):
        named.run_named_report(spark, folder, "Claims per day", text="vale")


def test_placeholder_dates_and_stray_spellings_in_features(spark, scratch_dir):
    """Made-up rows: one claim on a dated listing, one on a listing with a placeholder date."""
    for name, rows, schema in [
        ("providers", [(1, "P", "Food Truck", "x", "Vale", "c")], PROVIDERS),
        ("receivers", [(1, "R", "NGO", "Vale", "c")], RECEIVERS),
        ("food_listings", [(i, "Soup", None, day, 1, "restaurant", "Vale", "Vegan", None)
                           for i, day in [(1, dt.date(2025, 1, 3)), (2, dt.date(2099, 12, 31))]], FOOD_LISTINGS),
        ("claims", [(i, i, 1, "Pending", dt.datetime(2025, 1, 1, 9)) for i in (1, 2)], CLAIMS),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    dated, placeholder = models.claim_features(Tables(spark, scratch_dir)).orderBy("claim_id").collect()
    assert (dated.days_to_expiry, dated.days_to_expiry_missing) == (2, 0)
    assert (placeholder.days_to_expiry, placeholder.days_to_expiry_missing) == (0, 1)
    assert (dated.provider_type, dated.provider_kind, dated.receiver_kind, dated.meal_type) == ("(other)", "(other)", "NGO", "(missing)")
    assert (dated.quantity, dated.quantity_missing) == (0, 1)
