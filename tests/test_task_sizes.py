"""Tasks stay small however large the tables are."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from pantry.plans import insights, models
from pantry.session import session_with, with_small_tasks
from pantry.sources.tables import Tables

SHARE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPLIT = "spark.sql.files.maxPartitionBytes"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_shares_follow_the_size_of_the_tables(spark):
    before = dict(spark.conf.getAll)
    large = with_small_tasks(spark, 8 << 30)
    assert (large.conf.get(SHARE), large.conf.get(SPLIT)) == ("32m", "16m")
    assert large.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "1024"
    assert with_small_tasks(session_with(spark, {SHARE: "4m"}), 0).conf.get(SHARE) == "4m"
    assert dict(spark.conf.getAll) == before


def test_training_rows_are_read_in_small_shares(spark, data_root):
    features = models.claim_features(Tables(spark, f"{data_root}/sf0.001"))
    assert features.sparkSession.conf.get(SPLIT) == "16m"


def _most_rows_in_a_file(spark, folder) -> int:
    return spark.read.parquet(folder).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_training_rows_are_stored_in_small_files(spark, data_root, scratch_dir, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_SMALL_FILE", 500)
    monkeypatch.setattr(models, "new_work_dir", lambda spark, purpose: f"{scratch_dir}/{purpose}")
    models.claim_completion_model(spark, f"{data_root}/sf0.001")
    assert _most_rows_in_a_file(spark, f"{scratch_dir}/claim-features") == 500


def test_subtotals_never_multiply_receivers(spark, data_root):
    plan = _plan(insights.claims_with_subtotals(spark, f"{data_root}/sf0.001"))
    keys = re.findall(r"Aggregate \[([^\]]*grouping_id[^\]]*)\]", plan)
    assert keys and not any("receiver_id" in k for k in keys)
