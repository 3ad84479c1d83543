"""Expiry alerts: equal to reference SQL over all claims, whatever the batches, stops and late arrivals."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pytest

from pantry.streaming import alerts
from tests.oracle import assert_same
from tests.test_streaming import _claim_chunks, _drop_last_commit, _write_part


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_one_run_matches_reference_sql(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    assert_same(alerts.expiry_alerts_stream(spark, folder), folder, alerts.EXPIRY_ALERTS_STREAM_SQL)


def test_stops_and_late_claims_change_nothing(spark, data_root, scratch_dir):
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    chunks = _claim_chunks(data_root)
    for i, chunk in enumerate(chunks[:2]):
        _write_part(src, "claims", i, chunk)
    shutil.copy(f"{data_root}/odd/food_listings.parquet", f"{src}/food_listings.parquet")
    early = {r.food_id for r in alerts.expiry_alerts_stream(spark, src, output=out, max_files_per_trigger=1).collect()}
    for i, chunk in enumerate(chunks[2:], start=2):
        _write_part(src, "claims", i, chunk)
    alerts.expiry_alerts_stream(spark, src, output=out, max_files_per_trigger=1)
    _drop_last_commit(f"{out}/checkpoint")  # as if the job died before committing its last batch
    result = alerts.expiry_alerts_stream(spark, src, output=out, max_files_per_trigger=1)
    assert_same(result, f"{data_root}/odd", alerts.EXPIRY_ALERTS_STREAM_SQL)
    assert early - {r.food_id for r in result.collect()}  # some alerts were withdrawn


def test_alerts_come_and_go_while_claims_arrive(spark, scratch_dir):
    day = lambda n, hour=12: dt.datetime(2025, 3, n, hour)
    listings = [(i, None, 5, dt.date(2025, 3, 5 + i), 1, None, "Town", None, None) for i in range(4)] + [(9, None, 0, dt.date(2025, 3, 5), 1, None, "Town", None, None)]
    from pantry.schemas import CLAIMS, FOOD_LISTINGS

    spark.createDataFrame(listings, FOOD_LISTINGS).write.parquet(f"{scratch_dir}/food_listings.parquet")
    schema = spark.createDataFrame([], CLAIMS).toArrow().schema
    batches = [
        ([(1, 99, 1, "Pending", day(1))], set()),
        ([(2, 99, 1, None, day(5))], {0, 1}),
        ([(3, 1, 1, "Completed", day(2)), (4, 0, 1, "Cancelled", day(2)), (5, 0, 1, "Pending", day(4))], {0}),
        ([(6, 2, 1, "Pending", day(3)), (7, 99, 1, "Pending", day(20))], {0, 3}),
    ]
    for i, (claims, expected) in enumerate(batches):
        _write_part(scratch_dir, "claims", i, pa.Table.from_pylist([dict(zip(schema.names, c)) for c in claims], schema))
        got = alerts.expiry_alerts_stream(spark, scratch_dir, output=f"{scratch_dir}/out").collect()
        assert {r.food_id for r in got} == expected
    assert all(r.alert_at == dt.datetime(2025, 3, 4 + r.food_id) and r.location == "Town" for r in got)
