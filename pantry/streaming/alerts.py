"""Alerts for listings about to expire that nobody has claimed, while claims arrive.

The clock of the stream is the latest claim time seen. Each micro-batch gives
the alerts that fall due as the clock moves on, and withdraws those whose
listing turns out to be claimed in time by a claim that arrived late. So a
batch looks only at the listings that fall due and at those it names itself.

Three logs keep what later batches need: the clock, the listings taken and the
alerts. Each holds one folder for each batch, so a batch that runs again after
a stop replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.schemas import CLAIMS, COMPLETED, PENDING
from pantry.session import new_work_dir
from pantry.sources.tables import Tables
from pantry.streaming.io import BatchLog, run_to_completion, table_stream

_CLOCK = T.StructType([T.StructField("latest", T.TimestampNTZType())])
_TAKEN = T.StructType([T.StructField("food_id", T.LongType()), T.StructField("alert_at", T.TimestampNTZType())])
_ALERTS = T.StructType(
    [*_TAKEN.fields, T.StructField("location", T.StringType()), T.StructField("quantity", T.IntegerType()), T.StructField("active", T.BooleanType())]
)

EXPIRY_ALERTS_STREAM_SQL = """
select food_id, location, quantity, cast(expiry_date - 1 as timestamp) as alert_at from food_listings l
where quantity > 0 and expiry_date - 1 <= (select max("timestamp") from claims) and not exists (
    select 1 from claims c where c.food_id = l.food_id and status in ('Pending', 'Completed') and "timestamp" < cast(l.expiry_date - 1 as timestamp)
)
"""


def expiry_alerts_stream(
    spark: SparkSession, path: str, days: int = 1, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Listings with food left that expire in ``days`` days or fewer and that no claim has taken in time.

    Runs over the claims available now. The alerts in force can be read at any time with
    ``current_alerts``; the same ``output`` folder resumes where the last run stopped.
    """
    out = output or new_work_dir(spark, "expiry-alerts")
    clock, taken, alerts = BatchLog(f"{out}/clock"), BatchLog(f"{out}/taken"), BatchLog(f"{out}/alerts")
    listings = Tables(spark, path).food_listings.where("quantity > 0 and expiry_date is not null").select(
        "food_id", "location", "quantity", "expiry_date", F.date_sub("expiry_date", days).cast("timestamp_ntz").alias("alert_at")
    )

    def on_batch(claims: DataFrame, batch_id: int) -> None:
        before = clock.read(spark, _CLOCK).where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
        latest = claims.agg(F.max("timestamp")).first()[0]
        now = max((time for time in (before, latest) if time is not None), default=None)
        clock.write(spark.createDataFrame([(now,)], _CLOCK), batch_id)

        claimed = claims.where(F.col("status").isin(PENDING, COMPLETED) & F.col("timestamp").isNotNull())
        first = claimed.groupBy("food_id").agg(F.min("timestamp").alias("claimed_at"))
        taken.write(listings.join(first, "food_id").where("claimed_at < alert_at").select("food_id", "alert_at"), batch_id)

        since = F.lit(before or dt.datetime.min).cast("timestamp_ntz")
        given = listings.where("false")
        if now is not None:
            # The same limits on the stored date let the scan skip what isn't due.
            due = listings.where((F.col("alert_at") > since) & (F.col("alert_at") <= F.lit(now).cast("timestamp_ntz")))
            due = due.where(F.col("expiry_date") <= now.date() + dt.timedelta(days))
            due = due.where(F.col("expiry_date") >= before.date() + dt.timedelta(days)) if before else due
            known = taken.read(spark, _TAKEN).where((F.col("batch") <= batch_id) & (F.col("alert_at") > since))
            given = due.join(known, "food_id", "left_anti")
        late = spark.read.schema(_TAKEN).parquet(taken.path(batch_id)).where(F.col("alert_at") <= since).select("food_id")
        withdrawn = listings.join(late, "food_id", "left_semi")
        changes = given.withColumn("active", F.lit(True)).unionByName(withdrawn.withColumn("active", F.lit(False)))
        alerts.write(changes.select(*_ALERTS.fieldNames()), batch_id)

    claims = table_stream(spark, path, "claims", CLAIMS, max_files_per_trigger).select("food_id", "status", "timestamp")
    run_to_completion(claims, f"{out}/checkpoint", on_batch, output_mode="append", name="expiry_alerts")
    return current_alerts(spark, out)


def current_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts in force in the ``output`` folder of a run, finished or not."""
    latest = BatchLog(f"{output}/alerts").latest(spark, _ALERTS, ["food_id"])
    return latest.where("active").select("food_id", "location", "quantity", "alert_at")
