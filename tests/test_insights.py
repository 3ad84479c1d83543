"""Insights, chart feeds, profiles and audits equal their reference SQL."""

from __future__ import annotations

import pytest

from pantry.plans import audits, insights, profile


def test_column_types_lists_every_column(spark, data_root):
    rows = profile.column_types(spark, f"{data_root}/sf0.01").collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert sorted(by_table) == ["claims", "food_listings", "providers", "receivers"]
    claims = sorted(by_table["claims"], key=lambda r: r.position)
    assert [(r.column_name, r.data_type, r.is_pk) for r in claims] == [
        ("claim_id", "bigint", True),
        ("food_id", "bigint", False),
        ("receiver_id", "bigint", False),
        ("status", "string", False),
        ("timestamp", "timestamp_ntz", False),
    ]
    quantity = [r for r in by_table["food_listings"] if r.column_name == "quantity"][0]
    assert (quantity.position, quantity.data_type) == (3, "int")


def test_preview_table_shows_first_rows_in_key_order(spark, data_root):
    rows = profile.preview_table(spark, f"{data_root}/odd", "food_listings").collect()
    keys = [r.food_id for r in rows]
    assert len(rows) == 5 and keys == sorted(keys)
    assert list(rows[0].asDict()) == [
        "food_id", "food_name", "quantity", "expiry_date", "provider_id", "provider_type", "location",
        "food_type", "meal_type"]


def test_shared_name_members_match_the_lists(spark, data_root):
    folder = f"{data_root}/odd"
    lists = {r.name: (r.providers, list(r.provider_ids)) for r in insights.shared_provider_names(spark, folder).collect()}
    members = {}
    for r in insights.shared_provider_name_members(spark, folder).collect():
        members.setdefault(r.name, (r.providers, []))[1].append(r.provider_id)
    assert {k: (n, sorted(ids)) for k, (n, ids) in members.items()} == lists
