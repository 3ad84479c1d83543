"""Operational insights beyond the canned reports: stock at risk, waste,
per-provider and per-receiver activity, city balance, time trends.

Same conventions as ``pantry.plans.reports``: claims deduplicated on
claim_id after projection, claims pre-aggregated per food_id before they
meet listings, and reference SQL (DuckDB) beside each query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.functions.measures import exact_avg, null_safe_differs
from pantry.functions.text import normalize_text
from pantry.operators.topk import dense_rank_desc
from pantry.plans.reports import claims_by_day, claims_per_food, claims_per_food_status
from pantry.schemas import CANCELLED, COMPLETED, PENDING
from pantry.session import partitions_for_bytes, table_bytes
from pantry.sources.tables import Tables

DEFAULT_AS_OF = "2025-06-30"


def _date(value: str | dt.date) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def completed_food_ids(t: Tables) -> DataFrame:
    """Distinct food_id having at least one claim with status exactly 'Completed'."""
    return (
        t.claims.where((F.col("status") == COMPLETED) & F.col("food_id").isNotNull())
        .select("food_id")
        .distinct()
    )


EXPIRING_UNCLAIMED_STOCK_SQL = """
select location, count(*) as listings, cast(sum(quantity) as bigint) as total_quantity
from food_listings f
where expiry_date between date '2025-06-30' and date '2025-06-30' + interval 3 day
  and not exists (select 1 from claims c where c.food_id = f.food_id and c.status = 'Completed')
group by location
"""


def expiring_unclaimed_stock(
    spark: SparkSession, path: str, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 3
) -> DataFrame:
    """Listings expiring from ``as_of`` to ``as_of + days`` with no completed claim, per location.

    The expiry window is pushed into the listings scan; the completed-claim
    test is an anti join against the distinct completed food ids.
    """
    t = Tables(spark, path)
    start = _date(as_of)
    at_risk = t.food_listings.where(
        (F.col("expiry_date") >= start) & (F.col("expiry_date") <= F.date_add(start, days))
    ).join(completed_food_ids(t), on="food_id", how="left_anti")
    return at_risk.groupBy("location").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("quantity").cast("bigint").alias("total_quantity")
    )


WASTE_BY_PROVIDER_TYPE_SQL = """
with l as (
    select f.provider_type, f.quantity,
        f.expiry_date < date '2025-06-30' as expired,
        not exists (select 1 from claims c where c.food_id = f.food_id and c.status = 'Completed') as unclaimed
    from food_listings f where f.expiry_date is not null
)
select provider_type,
    count(*) filter (where expired) as expired,
    count(*) filter (where expired and unclaimed) as wasted,
    cast(sum(quantity) filter (where expired and unclaimed) as bigint) as wasted_quantity,
    (count(*) filter (where expired and unclaimed)) / (count(*) filter (where expired)) as waste_share
from l group by provider_type having count(*) filter (where expired) > 0
"""


def waste_by_provider_type(spark: SparkSession, path: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expired listings and those expired without a completed claim, per provider type."""
    t = Tables(spark, path)
    done = completed_food_ids(t).withColumn("completed", F.lit(True))
    expired = (
        t.food_listings.where(F.col("expiry_date") < _date(as_of))
        .select("food_id", "provider_type", "quantity")
        .join(done, on="food_id", how="left")
    )
    wasted = F.col("completed").isNull()
    return (
        expired.groupBy("provider_type")
        .agg(
            F.count(F.lit(1)).alias("expired"),
            F.count_if(wasted).alias("wasted"),
            F.sum(F.when(wasted, F.col("quantity"))).cast("bigint").alias("wasted_quantity"),
        )
        .withColumn("waste_share", F.col("wasted") / F.col("expired"))
    )


PROVIDER_SCORECARD_SQL = """
with c as (select distinct * from claims),
per_food as (
    select food_id, count(*) as claims, count(*) filter (where status = 'Completed') as completed
    from c group by food_id
),
per_provider as (
    select f.provider_id, count(*) as listings, cast(sum(f.quantity) as bigint) as total_quantity,
        coalesce(sum(pf.claims), 0) as claims, coalesce(sum(pf.completed), 0) as completed
    from food_listings f left join per_food pf on pf.food_id = f.food_id
    group by f.provider_id
)
select p.provider_id, p.name, coalesce(pp.listings, 0) as listings, pp.total_quantity,
    cast(coalesce(pp.claims, 0) as bigint) as claims, cast(coalesce(pp.completed, 0) as bigint) as completed,
    case when coalesce(pp.claims, 0) > 0 then pp.completed / pp.claims end as completion_rate
from providers p left join per_provider pp on pp.provider_id = p.provider_id
"""


def provider_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Per provider row: listings, quantity offered, claims received, completed claims."""
    t = Tables(spark, path)
    per_food = claims_per_food_status(t).groupBy("food_id").agg(
        F.sum("n").alias("claims"), F.sum(F.when(F.col("status") == COMPLETED, F.col("n"))).alias("completed")
    )
    per_provider = (
        t.food_listings.where(F.col("provider_id").isNotNull())
        .select("food_id", "provider_id", "quantity")
        .join(per_food, on="food_id", how="left")
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("claims").alias("claims"),
            F.sum("completed").alias("completed"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        t.providers.select("provider_id", "name")
        .join(per_provider, on="provider_id", how="left")
        .select(
            "provider_id",
            "name",
            F.coalesce(F.col("listings"), zero).alias("listings"),
            "total_quantity",
            F.coalesce(F.col("claims"), zero).cast("bigint").alias("claims"),
            F.coalesce(F.col("completed"), zero).cast("bigint").alias("completed"),
        )
        .withColumn(
            "completion_rate",
            F.when(F.col("claims") > 0, F.col("completed").cast("double") / F.col("claims")),
        )
    )


RECEIVER_ACTIVITY_SQL = """
with c as (select distinct * from claims)
select r.receiver_id, count(*) as claims,
    count(*) filter (where c.status = 'Completed') as completed,
    count(*) filter (where c.status = 'Pending') as pending,
    count(*) filter (where c.status = 'Cancelled') as cancelled,
    count(distinct c.food_id) as distinct_foods,
    min(c."timestamp") as first_claim_at, max(c."timestamp") as last_claim_at
from receivers r join c on c.receiver_id = r.receiver_id
group by r.receiver_id
"""


def receiver_activity(spark: SparkSession, path: str) -> DataFrame:
    """Per receiver with claims: counts by status, distinct listings, first and last claim."""
    t = Tables(spark, path)
    per_receiver = (
        t.claims_once("receiver_id", "food_id", "status", "timestamp")
        .where(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(F.col("status") == COMPLETED).alias("completed"),
            F.count_if(F.col("status") == PENDING).alias("pending"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
            F.count_distinct("food_id").alias("distinct_foods"),
            F.min("timestamp").alias("first_claim_at"),
            F.max("timestamp").alias("last_claim_at"),
        )
    )
    return per_receiver.join(t.receivers.select("receiver_id"), on="receiver_id", how="left_semi")


CITY_SUPPLY_DEMAND_BALANCE_SQL = """
with c as (select distinct * from claims where status = 'Completed'),
listed as (
    select location as city, coalesce(sum(quantity), 0) as q from food_listings
    where location is not null group by location
),
collected as (
    select r.city, coalesce(sum(f.quantity), 0) as q
    from c join food_listings f on c.food_id = f.food_id join receivers r on c.receiver_id = r.receiver_id
    where r.city is not null group by r.city
)
select coalesce(l.city, k.city) as city, cast(coalesce(l.q, 0) as bigint) as listed_quantity,
    cast(coalesce(k.q, 0) as bigint) as collected_quantity,
    cast(coalesce(l.q, 0) - coalesce(k.q, 0) as bigint) as balance
from listed l full outer join collected k on l.city = k.city
"""


def city_supply_demand_balance(spark: SparkSession, path: str) -> DataFrame:
    """Per city: quantity listed there against quantity collected by its receivers.

    Completed claims are rolled up per (food_id, receiver_id), weighted by
    listing quantity per receiver, then per receiver city; the two small
    per-city aggregates meet in a full outer join.
    """
    t = Tables(spark, path)
    listed = (
        t.food_listings.where(F.col("location").isNotNull())
        .groupBy(F.col("location").alias("city"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("listed"))
    )
    pairs = (
        t.claims_once("food_id", "receiver_id", "status")
        .where((F.col("status") == COMPLETED) & F.col("food_id").isNotNull() & F.col("receiver_id").isNotNull())
        .groupBy("food_id", "receiver_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_receiver = (
        pairs.join(t.food_listings.select("food_id", "quantity"), on="food_id", how="inner")
        .groupBy("receiver_id")
        .agg(F.sum(F.col("quantity").cast("bigint") * F.col("n")).alias("q"))
    )
    collected = (
        per_receiver.join(t.receivers.select("receiver_id", "city"), on="receiver_id", how="inner")
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.coalesce(F.sum("q"), F.lit(0)).alias("collected"))
    )
    both = listed.join(collected, on="city", how="full_outer")
    l_q = F.coalesce(F.col("listed"), F.lit(0)).cast("bigint")
    c_q = F.coalesce(F.col("collected"), F.lit(0)).cast("bigint")
    return both.select(
        "city", l_q.alias("listed_quantity"), c_q.alias("collected_quantity"), (l_q - c_q).alias("balance")
    )


CLAIMS_AFTER_EXPIRY_SQL = """
with c as (select distinct * from claims)
select c.claim_id, c.food_id, c.status,
    cast(date_diff('day', f.expiry_date, cast(c."timestamp" as date)) as integer) as days_late
from c join food_listings f on c.food_id = f.food_id
where cast(c."timestamp" as date) > f.expiry_date
"""


def claims_after_expiry(spark: SparkSession, path: str) -> DataFrame:
    """Claims made on a calendar day after the claimed listing expired."""
    t = Tables(spark, path)
    claims = t.claims_once("food_id", "status", "timestamp").where(
        F.col("food_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    listings = t.food_listings.where(F.col("expiry_date").isNotNull()).select("food_id", "expiry_date")
    joined = claims.join(listings, on="food_id", how="inner").withColumn("claim_date", F.to_date("timestamp"))
    return joined.where(F.col("claim_date") > F.col("expiry_date")).select(
        "claim_id", "food_id", "status", F.datediff("claim_date", "expiry_date").cast("int").alias("days_late")
    )


REPEAT_CLAIMS_SAME_PAIR_SQL = """
with c as (select distinct * from claims)
select food_id, receiver_id, count(*) as claims, min("timestamp") as first_at, max("timestamp") as last_at
from c where food_id is not null and receiver_id is not null
group by food_id, receiver_id having count(*) >= 2
"""


def repeat_claims_same_pair(spark: SparkSession, path: str) -> DataFrame:
    """(food_id, receiver_id) pairs claimed two or more times, with the time span."""
    t = Tables(spark, path)
    return (
        t.claims_once("food_id", "receiver_id", "timestamp")
        .where(F.col("food_id").isNotNull() & F.col("receiver_id").isNotNull())
        .groupBy("food_id", "receiver_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .where(F.col("claims") >= 2)
    )


MONTHLY_CLAIMS_BY_STATUS_SQL = """
with c as (select distinct * from claims)
select cast(date_trunc('month', "timestamp") as date) as month, status, count(*) as claims
from c where "timestamp" is not null group by month, status
"""


def monthly_claims_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Claims per calendar month (first day) and status."""
    t = Tables(spark, path)
    return (
        t.claims_once("status", "timestamp")
        .where(F.col("timestamp").isNotNull())
        .groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("claims"))
        .orderBy("month", F.col("status").asc_nulls_last())
    )


ROLLING_7DAY_CLAIMS_SQL = """
with c as (select distinct * from claims where "timestamp" is not null),
d as (select cast("timestamp" as date) as claim_date, count(*) as count from c group by 1)
select d.claim_date, d.count,
    (select sum(e.count) from d e where e.claim_date between d.claim_date - 6 and d.claim_date) as count_7d
from d
"""


def rolling_7day_claims(spark: SparkSession, path: str) -> DataFrame:
    """Daily claims with the total over that day and the six calendar days before it.

    Each day's count is spread to the seven days it contributes to
    (``explode`` of a 7-element offset array) and summed per target day,
    so no window has to hold the whole calendar in one partition.
    """
    t = Tables(spark, path)
    daily = claims_by_day(t).where(F.col("claim_date").isNotNull())
    spread = daily.select(
        "claim_date", F.col("count").alias("c"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("offset")
    ).select(F.date_add("claim_date", F.col("offset")).alias("claim_date"), "c")
    window_sums = spread.groupBy("claim_date").agg(F.sum("c").cast("bigint").alias("count_7d"))
    return daily.join(window_sums, on="claim_date", how="inner").orderBy("claim_date")


TOP3_FOODS_PER_LOCATION_SQL = """
with c as (select distinct * from claims),
g as (select f.location, f.food_name, count(*) as claims
      from c join food_listings f on c.food_id = f.food_id group by f.location, f.food_name),
r as (select *, dense_rank() over (partition by location order by claims desc) as food_rank from g)
select location, food_name, claims, food_rank from r where food_rank <= 3
"""


def top3_foods_per_location(spark: SparkSession, path: str) -> DataFrame:
    """Per listing location, the food names in the top three claim-count ranks (ties kept)."""
    t = Tables(spark, path)
    counts = (
        claims_per_food(t)
        .join(t.food_listings.select("food_id", "location", "food_name"), on="food_id", how="inner")
        .groupBy("location", "food_name")
        .agg(F.sum("n").cast("bigint").alias("claims"))
    )
    ranked = dense_rank_desc(counts, "claims", "food_rank", partition=["location"])
    return ranked.where(F.col("food_rank") <= 3).select("location", "food_name", "claims", "food_rank")


LISTING_PROVIDER_MISMATCH_SQL = """
select f.food_id, f.provider_id,
    f.provider_type is distinct from p.type as type_differs,
    f.location is distinct from p.city as city_differs
from food_listings f join providers p on p.provider_id = f.provider_id
where f.provider_type is distinct from p.type or f.location is distinct from p.city
"""


def listing_provider_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Listings whose stored provider type or location differs from the provider's record."""
    t = Tables(spark, path)
    joined = t.food_listings.select("food_id", "provider_id", "provider_type", "location").join(
        t.providers.select("provider_id", "type", "city"), on="provider_id", how="inner"
    )
    return (
        joined.select(
            "food_id",
            "provider_id",
            null_safe_differs(F.col("provider_type"), F.col("type")).alias("type_differs"),
            null_safe_differs(F.col("location"), F.col("city")).alias("city_differs"),
        )
        .where(F.col("type_differs") | F.col("city_differs"))
    )


SHARED_PROVIDER_NAMES_SQL = """
select name, count(*) as providers, list_sort(list(provider_id)) as provider_ids
from providers where name is not null group by name having count(*) >= 2
"""


def shared_provider_names(spark: SparkSession, path: str) -> DataFrame:
    """Provider names carried by two or more provider rows, with their ids ascending.

    The id list is gathered only for names that are shared: counts are
    computed first and the lists built after a semi join, so the common
    single-owner names never build a list.
    """
    t = Tables(spark, path)
    named = t.providers.where(F.col("name").isNotNull()).select("name", "provider_id")
    shared = named.groupBy("name").agg(F.count(F.lit(1)).alias("providers")).where(F.col("providers") >= 2)
    lists = (
        named.join(shared.select("name"), on="name", how="left_semi")
        .groupBy("name")
        .agg(F.sort_array(F.collect_list("provider_id")).alias("provider_ids"))
    )
    return shared.join(lists, on="name", how="inner")


def shared_provider_name_members(spark: SparkSession, path: str) -> DataFrame:
    """The members of shared provider names, one row per (name, provider_id).

    Same content as ``shared_provider_names`` without the per-name id list,
    so rows stay small however many providers share a name.
    """
    t = Tables(spark, path)
    named = t.providers.where(F.col("name").isNotNull()).select("name", "provider_id")
    shared = named.groupBy("name").agg(F.count(F.lit(1)).alias("providers")).where(F.col("providers") >= 2)
    return named.join(shared, on="name", how="inner").select("name", "providers", "provider_id")


HOURLY_CLAIMS_PROFILE_SQL = """
with c as (select distinct * from claims)
select cast(hour("timestamp") as integer) as hour, status, count(*) as claims
from c where "timestamp" is not null group by 1, 2
"""


def hourly_claims_profile(spark: SparkSession, path: str) -> DataFrame:
    """Claims per hour of day (0-23) and status."""
    t = Tables(spark, path)
    return (
        t.claims_once("status", "timestamp")
        .where(F.col("timestamp").isNotNull())
        .groupBy(F.hour("timestamp").cast("int").alias("hour"), "status")
        .agg(F.count(F.lit(1)).alias("claims"))
        .orderBy("hour", F.col("status").asc_nulls_last())
    )


COMPLETION_RATE_BY_MEAL_TYPE_SQL = """
with c as (select distinct * from claims)
select f.meal_type, count(*) as claims, count(*) filter (where c.status = 'Completed') as completed,
    (count(*) filter (where c.status = 'Completed')) / count(*) as completed_share
from c join food_listings f on c.food_id = f.food_id group by f.meal_type
"""


def completion_rate_by_meal_type(spark: SparkSession, path: str) -> DataFrame:
    """Share of claims completed per meal type of the claimed listing."""
    t = Tables(spark, path)
    per_food = claims_per_food_status(t).groupBy("food_id").agg(
        F.sum("n").alias("claims"),
        F.coalesce(F.sum(F.when(F.col("status") == COMPLETED, F.col("n"))), F.lit(0)).alias("completed"),
    )
    return (
        per_food.join(t.food_listings.select("food_id", "meal_type"), on="food_id", how="inner")
        .groupBy("meal_type")
        .agg(F.sum("claims").cast("bigint").alias("claims"), F.sum("completed").cast("bigint").alias("completed"))
        .withColumn("completed_share", F.col("completed") / F.col("claims"))
    )


LISTING_CLAIM_COVERAGE_SQL = """
with per_food as (
    select food_id, bool_or(status = 'Completed') as done from claims where food_id is not null group by food_id
)
select f.provider_type, count(*) as listings, count(pf.food_id) as claimed_listings,
    count(*) filter (where pf.done) as completed_listings,
    count(pf.food_id) / count(*) as coverage,
    (count(*) filter (where pf.done)) / count(*) as completed_coverage
from food_listings f left join per_food pf on pf.food_id = f.food_id
group by f.provider_type
"""


def listing_claim_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Per listing provider type: how many listings drew any claim, and a completed one.

    Shows which kinds of supplier list food that nobody collects. Claims
    collapse to one flag row per food_id (an aggregate, no deduplication
    needed for "at least one"), then meet listings one-to-one.
    """
    t = Tables(spark, path)
    per_food = (
        t.claims.where(F.col("food_id").isNotNull())
        .groupBy("food_id")
        .agg(F.max((F.col("status") == COMPLETED).cast("int")).alias("done"))
        .withColumn("claimed", F.lit(1))
    )
    return (
        t.food_listings.select("food_id", "provider_type")
        .join(per_food, on="food_id", how="left")
        .groupBy("provider_type")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("claimed").alias("claimed_listings"),
            F.count_if(F.col("done") == 1).alias("completed_listings"),
        )
        .withColumn("coverage", F.col("claimed_listings") / F.col("listings"))
        .withColumn("completed_coverage", F.col("completed_listings") / F.col("listings"))
    )


DEMAND_BY_RECEIVER_TYPE_SQL = """
with c as (select distinct * from claims)
select r.type as receiver_type, count(distinct r.receiver_id) as receivers, count(*) as claims,
    count(*) filter (where c.status = 'Completed') as completed,
    cast(sum(f.quantity) filter (where c.status = 'Completed') as bigint) as collected_quantity
from c join receivers r on r.receiver_id = c.receiver_id
left join food_listings f on f.food_id = c.food_id
group by r.type
"""


def demand_by_receiver_type(spark: SparkSession, path: str) -> DataFrame:
    """Per receiver type: active receivers, claims, completed claims, quantity collected.

    Claims are rolled up per (receiver_id, food_id, status) before the
    listing quantities and receiver types are attached, so the regional
    food bank's share of claims becomes a few rows per listing.
    """
    t = Tables(spark, path)
    per_pair = (
        t.claims_once("receiver_id", "food_id", "status")
        .where(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id", "food_id", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    weighted = per_pair.join(t.food_listings.select("food_id", "quantity"), on="food_id", how="left")
    completed = F.col("status") == COMPLETED
    per_receiver = weighted.groupBy("receiver_id").agg(
        F.sum("n").alias("claims"),
        F.sum(F.when(completed, F.col("n"))).alias("completed"),
        F.sum(F.when(completed, F.col("quantity").cast("bigint") * F.col("n"))).alias("collected"),
    )
    return (
        per_receiver.join(t.receivers.select("receiver_id", F.col("type").alias("receiver_type")),
                          on="receiver_id", how="inner")
        .groupBy("receiver_type")
        .agg(
            F.count(F.lit(1)).alias("receivers"),
            F.sum("claims").cast("bigint").alias("claims"),
            F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint").alias("completed"),
            F.sum("collected").cast("bigint").alias("collected_quantity"),
        )
    )


CLAIM_LEAD_TIME_BY_FOOD_TYPE_SQL = """
with c as (select distinct * from claims where "timestamp" is not null),
d as (
    select f.food_type, date_diff('day', cast(c."timestamp" as date), f.expiry_date) as lead
    from c join food_listings f on f.food_id = c.food_id
    where f.expiry_date is not null
)
select food_type, count(*) as claims,
    cast(cast(sign(sum(lead)) * ((abs(sum(lead)) * 200 + count(*)) // (2 * count(*))) as decimal(20,0)) * 0.01
        as decimal(20,2)) as avg_lead_days,
    count(*) filter (where lead <= 0) as on_or_after_expiry,
    (count(*) filter (where lead <= 0)) / count(*) as late_share
from d group by food_type
"""


def claim_lead_time_by_food_type(spark: SparkSession, path: str) -> DataFrame:
    """How long before expiry food gets claimed, per food type of the listing.

    For claims with a timestamp on listings with an expiry date: the
    number of such claims, the exact mean of (expiry date - claim date) in
    days rounded half away from zero, and how many (and which share) were
    made on or after the expiry day. Claims are first reduced to counts
    per (food_id, claim date), so a hot listing meets the listings table
    as one row per day.
    """
    t = Tables(spark, path)
    per_food_day = (
        t.claims_once("food_id", "timestamp")
        .where(F.col("food_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("food_id", F.to_date("timestamp").alias("claim_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    leads = (
        per_food_day.join(
            t.food_listings.where(F.col("expiry_date").isNotNull()).select("food_id", "food_type", "expiry_date"),
            on="food_id",
            how="inner",
        )
        .withColumn("lead", F.datediff("expiry_date", "claim_date"))
    )
    late = F.col("lead") <= 0
    return (
        leads.groupBy("food_type")
        .agg(
            F.sum("n").cast("bigint").alias("claims"),
            F.sum(F.col("lead").cast("bigint") * F.col("n")).alias("_lead_total"),
            F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("on_or_after_expiry"),
        )
        .select(
            "food_type",
            "claims",
            exact_avg(F.col("_lead_total"), F.col("claims")).alias("avg_lead_days"),
            "on_or_after_expiry",
            (F.col("on_or_after_expiry") / F.col("claims")).alias("late_share"),
        )
    )


LOCAL_CLAIM_SHARE_BY_CITY_SQL = """
with c as (select distinct * from claims)
select f.location as city, count(*) as claims,
    count(*) filter (where r.city = f.location) as local_claims,
    (count(*) filter (where r.city = f.location)) / count(*) as local_share
from c join food_listings f on f.food_id = c.food_id
join receivers r on r.receiver_id = c.receiver_id
where f.location is not null
group by f.location
"""


def local_claim_share_by_city(spark: SparkSession, path: str) -> DataFrame:
    """Per listing city: claims by known receivers and the share made by receivers of the same city.

    Claims are reduced to counts per (food_id, receiver_id) first; the
    listing location and receiver city are then attached one-to-one.
    """
    t = Tables(spark, path)
    pairs = (
        t.claims_once("food_id", "receiver_id")
        .where(F.col("food_id").isNotNull() & F.col("receiver_id").isNotNull())
        .groupBy("food_id", "receiver_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = (
        pairs.join(t.food_listings.where(F.col("location").isNotNull()).select("food_id", "location"),
                   on="food_id", how="inner")
        .join(t.receivers.select("receiver_id", F.col("city").alias("receiver_city")), on="receiver_id", how="inner")
    )
    local = F.col("receiver_city") == F.col("location")
    return (
        joined.groupBy(F.col("location").alias("city"))
        .agg(
            F.sum("n").cast("bigint").alias("claims"),
            F.coalesce(F.sum(F.when(local, F.col("n"))), F.lit(0)).cast("bigint").alias("local_claims"),
        )
        .withColumn("local_share", F.col("local_claims") / F.col("claims"))
    )


FOOD_NAME_VARIANTS_SQL = """
with n as (
    select food_name, lower(trim(regexp_replace(food_name, '\\s+', ' ', 'g'))) as normalized_name
    from food_listings where food_name is not null
),
v as (select normalized_name, food_name, count(*) as listings from n group by normalized_name, food_name),
g as (select normalized_name, count(*) as spellings from v group by normalized_name having count(*) >= 2)
select v.normalized_name, v.food_name, v.listings, g.spellings
from v join g on g.normalized_name = v.normalized_name
"""


def food_name_variants(spark: SparkSession, path: str) -> DataFrame:
    """Food names that differ only by case or spacing, one row per stored spelling.

    Exact-text reports count 'Veg Soup', 'veg soup' and ' Veg  Soup' as
    different foods; this lists every spelling of a name that has more
    than one, with its listing count and the number of spellings, so the
    data can be cleaned at the source. Two aggregates and a join; no
    per-name lists are built.
    """
    t = Tables(spark, path)
    spelled = t.food_listings.where(F.col("food_name").isNotNull()).select(
        "food_name", normalize_text(F.col("food_name")).alias("normalized_name")
    )
    per_spelling = spelled.groupBy("normalized_name", "food_name").agg(F.count(F.lit(1)).alias("listings"))
    multi = (
        per_spelling.groupBy("normalized_name")
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") >= 2)
    )
    return per_spelling.join(multi, on="normalized_name", how="inner").select(
        "normalized_name", "food_name", "listings", "spellings"
    )


RESERVED_FOOD_PERIODS_SQL = """
with first as (
    select food_id, min(cast("timestamp" as date)) as day from claims
    where status in ('Pending', 'Completed') and "timestamp" is not null group by food_id
),
r as (
    select location, unnest(generate_series(cast(day as timestamp), cast(expiry_date as timestamp), interval 1 day)) as day, coalesce(quantity, 0) as quantity
    from food_listings join first using (food_id) where expiry_date >= day
),
d as (select location, cast(day as date) as day, count(*) as listings, sum(quantity) as quantity from r group by all),
g as (
    select *, day - cast(row_number() over (partition by location, listings, quantity order by day) as int) as run from d
)
select location, min(day) as from_date, max(day) as to_date, listings, cast(quantity as bigint) as quantity
from g group by location, listings, quantity, run
"""


def reserved_food_periods(spark: SparkSession, path: str) -> DataFrame:
    """How much claimed food each location has to keep, as periods in which the amount stays the same.

    A listing is kept from the day of its first pending or completed claim
    until it expires. It adds one row for the day it comes and one for the day
    after it goes, never a row for each day. Those are summed up by location and
    day first, so the running total goes over days, not over listings.
    """
    t = Tables(spark, path)
    claimed = t.claims.where(F.col("status").isin(PENDING, COMPLETED) & F.col("timestamp").isNotNull() & F.col("food_id").isNotNull())
    first = claimed.groupBy("food_id").agg(F.to_date(F.min("timestamp")).alias("day"))
    kept = t.food_listings.select("food_id", "location", "quantity", "expiry_date").join(first, "food_id").where("expiry_date >= day")
    amount = F.coalesce("quantity", F.lit(0)).cast("long")
    moves = F.array(
        F.struct(F.col("day").alias("from_date"), F.lit(1).alias("listings"), amount.alias("quantity")),
        F.struct(F.date_add("expiry_date", 1).alias("from_date"), F.lit(-1).alias("listings"), (-amount).alias("quantity")),
    )
    changes = kept.select("location", F.explode(moves).alias("_move")).select("location", "_move.*").groupBy("location", "from_date").agg(
        F.sum("listings").alias("listings"), F.sum("quantity").alias("quantity")
    )
    along = Window.partitionBy("location").orderBy("from_date")
    periods = changes.where("listings != 0 or quantity != 0").select(
        "location",
        "from_date",
        F.date_sub(F.lead("from_date").over(along), 1).alias("to_date"),
        F.sum("listings").over(along).alias("listings"),
        F.sum("quantity").over(along).alias("quantity"),
    )
    return periods.where("listings > 0")


CLAIMS_WITH_SUBTOTALS_SQL = """
with c as (select distinct claim_id, food_id, receiver_id, status from claims)
select concat_ws(',', case when grouping(location) = 0 then 'location' end, case when grouping(provider_type) = 0 then 'provider_type' end,
        case when grouping(meal_type) = 0 then 'meal_type' end) as grouped_by,
    location, provider_type, meal_type, count(*) as claims, count(*) filter (status = 'Completed') as completed, count(distinct receiver_id) as receivers
from c join food_listings using (food_id) group by cube (location, provider_type, meal_type)
"""


def claims_with_subtotals(spark: SparkSession, path: str) -> DataFrame:
    """Claims, completed claims and people served by location, provider type and meal type, in all combinations.

    grouped_by names the columns that a row is grouped by, which tells a
    subtotal from a group whose value is missing. Claims are summed up for
    each receiver and kind of listing first. For each way of grouping, one row
    of a receiver in each group is marked, so people are counted by adding up
    marks: the combinations multiply sums, never receivers.
    """
    t = Tables(spark, path)
    columns = ["location", "provider_type", "meal_type"]
    per_food = t.claims_once("food_id", "receiver_id", "status").groupBy("food_id", "receiver_id").agg(
        F.count("*").alias("claims"), F.count_if(F.col("status") == COMPLETED).alias("completed")
    )
    joined = per_food.join(t.food_listings.select("food_id", *columns), "food_id")
    sums = [F.sum("claims").alias("claims"), F.sum("completed").alias("completed")]
    # Three sorts at once need much memory a row, so tasks are as many as the stored claims ask for.
    tasks = partitions_for_bytes(table_bytes(spark, t.location("claims")), spark.sparkContext.defaultParallelism, 4 << 20)
    marked = joined.groupBy("receiver_id", *columns).agg(*sums).repartition(tasks, "receiver_id")
    marks = {tuple(columns): F.col("receiver_id").isNotNull()}
    # Ways of grouping that begin alike share an order, so three sorts do for all of them.
    for order, lengths in ((columns, (0, 1, 2)), (["provider_type", "meal_type", "location"], (1, 2)), (["meal_type", "location", "provider_type"], (1, 2))):
        for n in lengths:
            chosen = tuple(c for c in columns if c in order[:n])
            mark = "_first_" + "_".join(chosen)
            same = Window.partitionBy("receiver_id", *order[:n]).orderBy(*order[n:])
            marked = marked.withColumn(mark, F.col("receiver_id").isNotNull() & (F.row_number().over(same) == 1))
            marks[chosen] = F.col(mark)
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    receivers = [F.count_if(mark).alias("_people_" + ",".join(chosen)) for chosen, mark in marks.items()]
    totals = marked.groupingSets([list(chosen) for chosen in marks], *columns).agg(*sums, *receivers, grouped_by.alias("grouped_by"))
    people = F.coalesce(*[F.when(F.col("grouped_by") == ",".join(chosen), F.col("`_people_" + ",".join(chosen) + "`")) for chosen in marks])
    return totals.select("grouped_by", *columns, "claims", "completed", people.alias("receivers"))


RECEIVER_RETENTION_SQL = """
with m as (
    select distinct receiver_id, date_trunc('month', "timestamp") as month from claims where receiver_id is not null and "timestamp" is not null
),
f as (select *, min(month) over (partition by receiver_id) as cohort, max(month) over () as latest from m),
n as (select cohort, datediff('month', cohort, month) as months_after, count(*) as receivers from f group by all),
every as (select cohort, unnest(generate_series(0, datediff('month', cohort, latest))) as months_after from f group by cohort, latest)
select cast(cohort as date) as cohort, cast(months_after as int) as months_after, coalesce(receivers, 0) as receivers,
    coalesce(receivers, 0) / first_value(receivers) over (partition by cohort order by months_after) as share
from every left join n using (cohort, months_after)
"""


def receiver_retention(spark: SparkSession, path: str) -> DataFrame:
    """Of the receivers who first claimed in a month, how many claim again in each later month.

    Claims shrink to one row for each receiver and month before anything is
    compared. Months without returning receivers are given with 0.
    """
    t = Tables(spark, path)
    known = t.claims.where(F.col("receiver_id").isNotNull() & F.col("timestamp").isNotNull())
    active = known.select("receiver_id", F.trunc("timestamp", "month").alias("month")).distinct()
    first = active.groupBy("receiver_id").agg(F.min("month").alias("cohort"))
    after = F.months_between("month", "cohort").cast("int").alias("months_after")
    counts = active.join(first, "receiver_id").groupBy("cohort", after).agg(F.count("*").alias("receivers"))
    sizes = counts.where("months_after = 0").select("cohort", F.col("receivers").alias("size"))
    latest = active.agg(F.max("month").alias("latest"))
    every = sizes.join(F.broadcast(latest)).select(
        "cohort", "size", F.explode(F.sequence(F.lit(0), F.months_between("latest", "cohort").cast("int"))).alias("months_after")
    )
    receivers = F.coalesce("receivers", F.lit(0))
    return every.join(counts, ["cohort", "months_after"], "left").select(
        "cohort", "months_after", receivers.alias("receivers"), (receivers / F.col("size")).alias("share")
    )
