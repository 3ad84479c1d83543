"""Each canned report equals its reference SQL on generated and odd tables."""

from __future__ import annotations

import pytest

from pantry.plans import reports as r
from tests.oracle import assert_same

CASES = [
    (r.city_provider_receiver_counts, r.CITY_PROVIDER_RECEIVER_COUNTS_SQL),
    (r.top_provider_type_by_quantity, r.TOP_PROVIDER_TYPE_BY_QUANTITY_SQL),
    (r.providers_in_city_search, r.PROVIDERS_IN_CITY_SEARCH_SQL),
    (r.top_receivers_by_claims, r.TOP_RECEIVERS_BY_CLAIMS_SQL),
    (r.total_quantity_available, r.TOTAL_QUANTITY_AVAILABLE_SQL),
    (r.top_location_by_listings, r.TOP_LOCATION_BY_LISTINGS_SQL),
    (r.listings_per_food_type, r.LISTINGS_PER_FOOD_TYPE_SQL),
    (r.claims_per_food_name, r.CLAIMS_PER_FOOD_NAME_SQL),
    (r.top_provider_by_completed_claims, r.TOP_PROVIDER_BY_COMPLETED_CLAIMS_SQL),
    (r.claim_status_percentage, r.CLAIM_STATUS_PERCENTAGE_SQL),
    (r.avg_claimed_quantity_per_receiver, r.AVG_CLAIMED_QUANTITY_PER_RECEIVER_SQL),
    (r.top_meal_type_by_claims, r.TOP_MEAL_TYPE_BY_CLAIMS_SQL),
    (r.quantity_per_provider_name, r.QUANTITY_PER_PROVIDER_NAME_SQL),
    (r.top_provider_type_by_count, r.TOP_PROVIDER_TYPE_BY_COUNT_SQL),
    (r.top_receiver_name_by_count, r.TOP_RECEIVER_NAME_BY_COUNT_SQL),
    (r.top_meal_type_listed, r.TOP_MEAL_TYPE_LISTED_SQL),
    (r.food_rank_by_claims, r.FOOD_RANK_BY_CLAIMS_SQL),
    (r.unclaimed_quantity_per_food, r.UNCLAIMED_QUANTITY_PER_FOOD_SQL),
    (r.top5_locations_completed, r.TOP5_LOCATIONS_COMPLETED_SQL),
    (r.provider_status_breakdown, r.PROVIDER_STATUS_BREAKDOWN_SQL),
    (r.distinct_foods_per_provider, r.DISTINCT_FOODS_PER_PROVIDER_SQL),
    (r.avg_quantity_per_food_type, r.AVG_QUANTITY_PER_FOOD_TYPE_SQL),
    (r.claims_per_day, r.CLAIMS_PER_DAY_SQL),
    (r.top1_provider_type_by_quantity, r.TOP1_PROVIDER_TYPE_BY_QUANTITY_SQL),
    (r.top_receiver_ids_by_claims, r.TOP_RECEIVER_IDS_BY_CLAIMS_SQL),
    (r.top5_receiver_names, r.TOP5_RECEIVER_NAMES_SQL),
    (r.locations_by_listing_count, r.LOCATIONS_BY_LISTING_COUNT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_reference_sql(spark, data_root, dataset, query, sql):
    folder = f"{data_root}/{dataset}"
    assert_same(query(spark, folder), folder, sql)


def test_clean_claims_skip_deduplication(spark, data_root, scratch_dir):
    """With a deduplicated claims table and the setting on, reports give the same rows."""
    import os

    from pantry.plans import profile
    from pantry.sources.tables import CLAIMS_DEDUPLICATED_CONF

    folder = f"{data_root}/odd"
    clean = f"{scratch_dir}/clean"
    os.makedirs(clean)
    for name in ("providers", "receivers", "food_listings"):
        os.symlink(f"{folder}/{name}.parquet", f"{clean}/{name}.parquet")
    profile.dedupe_claims(spark, folder, output=f"{clean}/claims.parquet")
    spark.conf.set(CLAIMS_DEDUPLICATED_CONF, "true")
    try:
        assert_same(r.top_provider_by_completed_claims(spark, clean), folder, r.TOP_PROVIDER_BY_COMPLETED_CLAIMS_SQL)
        assert_same(r.claim_status_percentage(spark, clean), folder, r.CLAIM_STATUS_PERCENTAGE_SQL)
    finally:
        spark.conf.unset(CLAIMS_DEDUPLICATED_CONF)


def test_table_location_override(spark, data_root, scratch_dir):
    """A session setting points the claims table at a cleaned copy; results are unchanged."""
    from pantry.plans import profile
    from pantry.sources.tables import CLAIMS_DEDUPLICATED_CONF, TABLE_LOCATION_CONF

    folder = f"{data_root}/sf0.01"
    clean = profile.dedupe_claims(spark, folder, output=f"{scratch_dir}/clean_claims")
    assert clean.count() == clean.select("claim_id").distinct().count()
    spark.conf.set(TABLE_LOCATION_CONF + "claims", f"{scratch_dir}/clean_claims")
    spark.conf.set(CLAIMS_DEDUPLICATED_CONF, "true")
    try:
        assert_same(r.claims_per_food_name(spark, folder), folder, r.CLAIMS_PER_FOOD_NAME_SQL)
        assert_same(r.top_receivers_by_claims(spark, folder), folder, r.TOP_RECEIVERS_BY_CLAIMS_SQL)
    finally:
        spark.conf.unset(TABLE_LOCATION_CONF + "claims")
        spark.conf.unset(CLAIMS_DEDUPLICATED_CONF)
