"""Random claim times (made up by hypothesis): bucketed sessions equal a plain sort-and-split."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pantry.operators.sessions import session_buckets, stitch_sessions
from tests.oracle import normalized

BASE = dt.datetime(2025, 3, 1, 0, 0)
# Offsets in seconds, dense around the 30-minute gap so boundaries are exercised.
OFFSET = st.one_of(st.integers(0, 6 * 3600), st.sampled_from([0, 1799, 1800, 1801, 3600, 5400, 5401]))


def reference(rows):
    by_receiver = {}
    for rid, ts in rows:
        by_receiver.setdefault(rid, []).append(ts)
    out = []
    for rid, times in by_receiver.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for ts in times[1:]:
            if ts - prev > dt.timedelta(minutes=30):
                out.append((rid, start, prev, n))
                start, n = ts, 0
            prev = ts
            n += 1
        out.append((rid, start, prev, n))
    return out


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), OFFSET), min_size=1, max_size=40))
def test_bucketed_sessions_equal_sort_and_split(spark, points):
    rows = [(rid, BASE + dt.timedelta(seconds=s)) for rid, s in points]
    df = spark.createDataFrame(rows, "receiver_id bigint, timestamp timestamp_ntz")
    got = stitch_sessions(session_buckets(df, "receiver_id", "timestamp"), "receiver_id").collect()
    assert normalized(got) == normalized(reference(rows))
