"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters.

* Distinct receivers use HyperLogLog sketches (``hll_sketch_agg``), one per
  location or day: each task sketches its own rows and only sketches are
  merged. Repeated pairs of listing and receiver are dropped before listings
  are joined, so a hot listing brings each receiver once. lg_k = 14 gives about 0.8 % relative
  standard error, and small sets are counted almost exactly.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna style summary)
  with accuracy 10 000, i.e. a rank error of at most n / 10 000.
* Heavy hitters are picked by their raw row counts, which each task sums
  for its own rows first. The few candidates are then counted exactly; no
  step shuffles all claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.sources.tables import Tables

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.001  # a heavy listing has at least 0.1 % of all claims
DISTINCT_RSD = 0.005  # relative standard error of the distinct-claims estimate
DISTINCT_MARGIN = 0.05  # ten standard errors: N >= estimate / (1 + margin)

APPROX_DISTINCT_RECEIVERS_PER_LOCATION_SQL = """
select f.location, count(distinct c.receiver_id) as receivers
from claims c join food_listings f on c.food_id = f.food_id
group by f.location
"""


def approx_distinct_receivers_per_location(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct receivers per listing location (HLL sketches, merged)."""
    t = Tables(spark, path)
    pairs = t.claims.where(F.col("food_id").isNotNull()).select("food_id", "receiver_id").distinct()
    return (
        pairs.join(t.food_listings.select("food_id", "location"), on="food_id", how="inner")
        .groupBy("location")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("receiver_id", HLL_LG_K)).alias("receivers"))
    )


APPROX_DAILY_ACTIVE_RECEIVERS_SQL = """
select cast("timestamp" as date) as claim_date, count(distinct receiver_id) as receivers
from claims where "timestamp" is not null and receiver_id is not null
group by 1
"""


def approx_daily_active_receivers(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct receivers claiming on each day."""
    t = Tables(spark, path)
    return (
        t.claims.where(F.col("timestamp").isNotNull() & F.col("receiver_id").isNotNull())
        .groupBy(F.to_date("timestamp").alias("claim_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("receiver_id", HLL_LG_K)).alias("receivers"))
    )


def approx_quantity_quantiles_by_food_type(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile of listed quantity per food type, one pass."""
    t = Tables(spark, path)
    q = F.percentile_approx("quantity", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        t.food_listings.where(F.col("quantity").isNotNull())
        .groupBy("food_type")
        .agg(q.alias("q"))
        .select("food_type", F.col("q")[0].cast("int").alias("q50"), F.col("q")[1].cast("int").alias("q90"))
    )


HEAVY_HITTER_FOODS_SQL = """
with c as (select distinct * from claims where food_id is not null),
g as (select food_id, count(*) as est_claims from c group by food_id)
select food_id, est_claims from g where est_claims >= 0.001 * (select count(*) from c)
"""


def heavy_hitter_foods(spark: SparkSession, path: str) -> DataFrame:
    """Listings with at least 0.1 % of all claims, found with bounded memory, no full shuffle.

    1. One scan counts claim rows with a food_id and estimates the number
       N of distinct claims among them (HLL, relative error 0.5 %).
    2. Rows are counted per listing. Copies of a claim only raise a listing's
       count, so every listing with 0.1 % of the distinct claims has at least
       0.1 % x N rows. No more than 1000 x rows / N listings can have that
       many, a proven bound, so these candidates are broadcast.
    3. Only the candidates' rows are deduplicated and counted exactly.

    est_claims is exact. The cut is 0.1 % of a lower bound on N (N
    divided by one plus the estimate's error margin), so every listing at
    or above 0.1 % of N is returned, and a listing only slightly below it
    (never under 0.09 %) may be returned too.
    """
    t = Tables(spark, path)
    with_food = t.claims.where(F.col("food_id").isNotNull()).select("claim_id", "food_id")
    stats = with_food.agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("claim_id", DISTINCT_RSD).alias("distinct")
    ).first()
    schema = "food_id bigint, est_claims bigint"
    if not stats["rows"]:
        return spark.createDataFrame([], schema)
    n_low = stats["distinct"] / (1 + DISTINCT_MARGIN)
    rows = with_food.groupBy("food_id").agg(F.count(F.lit(1)).alias("rows"))
    candidates = rows.where(F.col("rows") >= F.lit(HEAVY_SHARE * n_low)).select("food_id")
    counts = (
        with_food.join(F.broadcast(candidates), on="food_id", how="left_semi")
        .distinct()
        .groupBy("food_id")
        .agg(F.count(F.lit(1)).alias("est_claims"))
    )
    return counts.where(F.col("est_claims") >= F.lit(HEAVY_SHARE * n_low))
