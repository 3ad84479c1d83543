"""Physical-plan properties the jobs rely on for scale."""

from __future__ import annotations

import re

import pytest

from pantry.plans import profile, reports
from pantry.schemas import PRIMARY_KEYS, SCHEMAS

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top5_is_take_ordered(spark, data_root):
    plan = reports.top5_locations_completed(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan()
    assert "TakeOrderedAndProject" in plan.toString()


def test_status_filter_reaches_the_scan(spark, data_root):
    plan = _final_plan(reports.top5_locations_completed(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(status,Completed)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _final_plan(reports.claims_per_food_name(spark, f"{data_root}/sf0.01"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<claim_id:bigint,food_id:bigint>" in schemas
    assert not any("timestamp" in s or "status" in s for s in schemas)


def test_threshold_shares_the_aggregate(spark, data_root):
    plan = _final_plan(reports.top_receivers_by_claims(spark, f"{data_root}/sf0.01"))
    assert "Reused" in plan


def test_rank_window_sees_distinct_counts_only(spark, data_root):
    """The ranking window's input is the distinct counts, not one row per food name."""
    df = reports.food_rank_by_claims(spark, f"{data_root}/sf0.01")
    plan = _final_plan(df)
    after_window = plan[plan.index("Window [dense_rank"):]
    feeding = after_window[after_window.index("Exchange SinglePartition"):]
    # The single partition receives a DISTINCT over the counts (keys = the count only).
    assert re.search(r"HashAggregate\(keys=\[no_of_claimed_food#\d+L\], functions=\[\]", feeding)


def test_heavy_hitters_shuffle_only_candidate_rows(spark, data_root):
    """The exchange that deduplicates claims sits above the broadcast semi join with the candidates."""
    from pantry.plans import sketches

    plan = _final_plan(sketches.heavy_hitter_foods(spark, f"{data_root}/sf0.01"))
    semi = plan.index("LeftSemi")
    exchange = re.search(r"Exchange hashpartitioning\((claim_id|food_id)#\d+L, (claim_id|food_id)#\d+L", plan)
    assert exchange and exchange.start() < semi  # printed above, so it consumes the join's output
    assert "BroadcastExchange" in plan


def test_preview_compares_only_the_least_keys(spark, tmp_path):
    for table, key in PRIMARY_KEYS.items():
        rows = spark.range(3, 3000).selectExpr(f"id div 2 as {key}")  # each key twice
        rows.selectExpr(*[f.name if f.name == key else f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in SCHEMAS[table]]).write.parquet(f"{tmp_path}/{table}.parquet")
    preview = profile.preview_rows(spark, str(tmp_path))
    assert sorted((r.table_name, r.position, r.row_key) for r in preview.collect()) == sorted((t, i, i) for t in PRIMARY_KEYS for i in range(1, 6))
    plan = preview._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"<= coalesce\(scalar-subquery", plan)) == len(PRIMARY_KEYS)
