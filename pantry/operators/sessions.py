"""Gap-based sessions (bursts of events separated by more than a gap).

A per-key window over every event would put a hot key (the regional food
bank's claims) into one task. Instead events are first reduced to fixed
buckets as wide as the gap: any two events in one bucket are less than a
gap apart, so each bucket holds one piece of one session, summarised as
(first, last, count). A plain aggregate computes the buckets (and can be
maintained by a streaming aggregation); sessions are then stitched over
the bucket summaries, whose number per key is bounded by the time span
divided by the gap, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30


def session_buckets(events: DataFrame, key: str, ts: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """(key, bucket_start, first_at, last_at, n) per gap-wide time bucket."""
    bucket = F.window(ts, f"{gap_minutes} minutes")
    return events.groupBy(key, bucket.start.alias("bucket_start")).agg(
        F.min(ts).alias("first_at"), F.max(ts).alias("last_at"), F.count(F.lit(1)).alias("n")
    )


def stitch_sessions(buckets: DataFrame, key: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join consecutive buckets whose boundary gap is at most the gap into sessions."""
    order = Window.partitionBy(key).orderBy("bucket_start")
    prev_last = F.lag("last_at").over(order)
    starts = buckets.withColumn(
        "_new",
        F.when(prev_last.isNull(), 1)
        .when(F.col("first_at") > prev_last + F.expr(f"INTERVAL {gap_minutes} MINUTES"), 1)
        .otherwise(0),
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(key, "_session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("n").cast("bigint").alias("claims"),
    ).drop("_session")
