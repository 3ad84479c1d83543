"""Tables stored in buckets give the same reports, and claims aren't shuffled to meet their listings."""

from __future__ import annotations

import pytest

from pantry.plans import insights, reports
from pantry.sources.tables import DATABASE_CONF, store_by_listing


@pytest.fixture()
def stored(spark, data_root, scratch_dir):
    store_by_listing(spark, f"{data_root}/odd", "stored_by_listing", scratch_dir, buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    spark.conf.unset(DATABASE_CONF)
    spark.sql("drop database stored_by_listing cascade")


def test_claims_meet_listings_without_a_shuffle(spark, data_root, stored):
    folder = f"{data_root}/odd"
    plain = {f: sorted(map(str, f(spark, folder).collect())) for f in (reports.claims_per_food_name, insights.claims_after_expiry)}
    spark.conf.set(DATABASE_CONF, "stored_by_listing")
    for job, rows in plain.items():
        assert sorted(map(str, job(spark, folder).collect())) == rows
    plan = reports.claims_per_food_name(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("Join") :], plan  # what stands below the join
