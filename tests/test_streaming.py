"""Streaming jobs: resumable, replay-safe, and equal to the batch result."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pantry.operators.sessions import session_buckets, stitch_sessions
from tests.oracle import normalized


def _split(table: pa.Table, parts: int) -> list[pa.Table]:
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _write_part(folder: str, name: str, index: int, table: pa.Table) -> None:
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    path = f"{folder}/{name}.parquet/part-{index:03d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _claim_chunks(data_root):
    claims = pq.read_table(f"{data_root}/odd/claims.parquet")
    # Shuffle deterministically so repeated rows and late rows fall into different files.
    order = pa.array(sorted(range(claims.num_rows), key=lambda i: (i * 7919) % claims.num_rows))
    chunks = _split(claims.take(order), 4)
    chunks.append(chunks[1].slice(0, 500))  # a batch that re-sends rows already processed
    return chunks


def _rows(df):
    return normalized(df.collect())


def _drop_last_commit(checkpoint: str) -> None:
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def _python_sessions(rows):
    """Reference sessionisation: per receiver, sort times, split where the gap exceeds 30 minutes."""
    import datetime as dt

    by_receiver = {}
    for r in rows:
        by_receiver.setdefault(r["receiver_id"], []).append(r["timestamp"])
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
    return sorted(out)


def test_sessions_on_made_up_times(spark):
    import datetime as dt

    base = dt.datetime(2025, 3, 1, 9, 0)
    # Made-up claim times: a chain of 29-minute gaps crossing bucket edges, an exact 30-minute gap,
    # a 31-minute gap, and a lone claim.
    minutes = [0, 29, 58, 87, 117, 148, 600]
    rows = [(1, base + dt.timedelta(minutes=m)) for m in minutes]
    df = spark.createDataFrame(rows, "receiver_id bigint, timestamp timestamp_ntz")
    got = _rows(stitch_sessions(session_buckets(df, "receiver_id", "timestamp"), "receiver_id"))
    want = _python_sessions([{"receiver_id": r, "timestamp": t} for r, t in rows])
    assert got == normalized(want)
    assert sorted(g[3] for g in got) == [1, 1, 5]
