"""Invariants that hold on any data: sums, bounds, partitions of the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pantry.plans import changes
from pantry.sources.tables import Tables

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_change_batches_partition_their_requests(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    t = Tables(spark, folder)
    refused = changes.change_rejects(spark, folder)
    for source, batch in [("listing_changes", t.listing_changes), ("claim_changes", t.claim_changes)]:
        n_refused = refused.where(F.col("source") == source).count()
        evaluated = (changes.evaluated_listing_changes(t) if source == "listing_changes"
                     else changes.evaluated_claim_changes(t))
        not_refused = evaluated.where("reason is null").count()
        assert n_refused + not_refused == batch.count()


def test_insert_then_delete_is_identity(spark, data_root, scratch_dir):
    """Made-up inserts of new listings followed by their deletes leave the table as it was."""
    folder = f"{data_root}/odd"
    t = Tables(spark, folder)
    new_ids = [9_000_001, 9_000_002, 9_000_003]
    rows = [(i, "insert", str(k), "Soup", "5", "2025-03-07", None, "Restaurant", "Vale", "Vegan", "Lunch", None)
            for i, k in enumerate(new_ids, start=1)]
    rows += [(10 + i, "delete", str(k), "", "", "", None, "", "", "", "", None) for i, k in enumerate(new_ids)]
    schema = ("op_seq long, action string, food_id string, food_name string, quantity string, expiry_date string, "
              "provider_id string, provider_type string, location string, food_type string, meal_type string, "
              "set_columns array<string>")
    after = changes.apply_changes(spark, folder, "food_listings", spark.createDataFrame(rows, schema),
                                  output=f"{scratch_dir}/out")
    assert after.exceptAll(t.food_listings).count() == 0 and t.food_listings.exceptAll(after).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/out/rejects").count() == 0
