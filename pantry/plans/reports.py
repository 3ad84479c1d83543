"""The canned reports: supply, demand and claim outcomes.

Every report takes ``(spark, path)`` and returns a lazy DataFrame. Shared
patterns:

* Claims are deduplicated on claim_id (the export repeats some rows) after
  projecting to the columns a report needs.
* Claims are pre-aggregated per food_id (or per food_id and status) before
  they meet food_listings, so a hot listing is one row in the join rather
  than millions: the join is one-to-one on food_id and cannot skew.
* "All ties kept" reports filter an aggregate against an uncorrelated
  scalar subquery (see ``top_with_ties``), never ``limit 1``.
* Rows come ordered as the reports are read (NULLs last ascending, first
  descending), although consumers should not rely on row order.

Each report has a reference SQL constant beside it (DuckDB dialect, over
views named like the tables) that states the same result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.measures import exact_avg, floor_percent
from pantry.operators.topk import dense_rank_desc, top_n, top_with_ties
from pantry.schemas import COMPLETED
from pantry.sources.tables import Tables

# ---------------------------------------------------------------- building blocks


def claims_per_food(t: Tables, status: str | None = None) -> DataFrame:
    """(food_id, n): distinct claims per non-null food_id, optionally of one status."""
    claims = t.claims_once("food_id", "status") if status else t.claims_once("food_id")
    if status is not None:
        claims = claims.where(F.col("status") == status)
    return claims.where(F.col("food_id").isNotNull()).groupBy("food_id").agg(F.count(F.lit(1)).alias("n"))


def claims_per_food_status(t: Tables) -> DataFrame:
    """(food_id, status, n): distinct claims per non-null food_id and status."""
    return (
        t.claims_once("food_id", "status")
        .where(F.col("food_id").isNotNull())
        .groupBy("food_id", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def claims_per_receiver(t: Tables) -> DataFrame:
    """(receiver_id, n): distinct claims per receiver_id, the NULL id as one group."""
    return t.claims_once("receiver_id").groupBy("receiver_id").agg(F.count(F.lit(1)).alias("n"))


def _claim_counts_by_listing_column(t: Tables, column: str, status: str | None = None) -> DataFrame:
    """(column, n): claims matched to listings, counted per a listing column."""
    listings = t.food_listings.select("food_id", column)
    return (
        claims_per_food(t, status)
        .join(listings, on="food_id", how="inner")
        .groupBy(column)
        .agg(F.sum("n").alias("n"))
    )


def join_keeping_plan(groups: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Inner join of an aggregate with a parent table on its (never NULL) key.

    The match is null-safe, which gives the same rows because a parent key
    is never NULL, but keeps the optimizer from pushing ``key IS NOT NULL``
    below the aggregate. The aggregate's plan then stays identical to the
    one its threshold subquery reads, and Spark computes it (and its claim
    deduplication shuffle) once and reuses the exchange.
    """
    renamed = parent.withColumnRenamed(key, "_parent_key")
    joined = groups.join(renamed, groups[key].eqNullSafe(renamed["_parent_key"]), "inner")
    return joined.drop("_parent_key")


def provider_quantity_by_name(t: Tables) -> DataFrame:
    """(provider_name, total_quantity): listed quantity per provider name."""
    per_provider = (
        t.food_listings.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.sum("quantity").alias("q"))
    )
    return (
        per_provider.join(t.providers.select("provider_id", "name"), on="provider_id", how="inner")
        .groupBy(F.col("name").alias("provider_name"))
        .agg(F.sum("q").cast("bigint").alias("total_quantity"))
    )


def provider_status_counts(t: Tables) -> DataFrame:
    """(name, status, total): claims per provider name and claim status."""
    per_provider_status = (
        claims_per_food_status(t)
        .join(t.food_listings.select("food_id", "provider_id"), on="food_id", how="inner")
        .where(F.col("provider_id").isNotNull())
        .groupBy("provider_id", "status")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_provider_status.join(t.providers.select("provider_id", "name"), on="provider_id", how="inner")
        .groupBy("name", "status")
        .agg(F.sum("n").cast("bigint").alias("total"))
    )


def claims_by_day(t: Tables) -> DataFrame:
    """(claim_date, count): distinct claims per calendar day, NULL day included."""
    return (
        t.claims_once("timestamp")
        .groupBy(F.to_date("timestamp").alias("claim_date"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


# ---------------------------------------------------------------- reports

CITY_PROVIDER_RECEIVER_COUNTS_SQL = """
with p as (select coalesce('=' || city, '') as k, count(*) as n from providers group by k),
r as (select coalesce('=' || city, '') as k, count(*) as n from receivers group by k)
select nullif(coalesce(p.k, r.k), '')[2:] as city, coalesce(p.n, 0) as total_providers, coalesce(r.n, 0) as total_receivers
from p full join r on p.k = r.k
"""


def city_provider_receiver_counts(spark: SparkSession, path: str) -> DataFrame:
    """Providers and receivers per city (exact city text, NULL city one group).

    Both sides are stacked with UNION ALL and counted in one aggregate, so
    a city present on one side gets 0 on the other without a join.
    """
    t = Tables(spark, path)
    sides = t.providers.select("city", F.lit(1).alias("p"), F.lit(0).alias("r")).unionByName(
        t.receivers.select("city", F.lit(0).alias("p"), F.lit(1).alias("r"))
    )
    return (
        sides.groupBy("city")
        .agg(F.sum("p").cast("bigint").alias("total_providers"), F.sum("r").cast("bigint").alias("total_receivers"))
        .orderBy(F.col("city").asc_nulls_last())
    )


TOP_PROVIDER_TYPE_BY_QUANTITY_SQL = """
with g as (
    select provider_type, cast(sum(quantity) as bigint) as total_quantity
    from food_listings group by provider_type
)
select provider_type, total_quantity from g
where total_quantity = (select max(total_quantity) from g)
"""


def provider_type_quantities(t: Tables) -> DataFrame:
    return t.food_listings.groupBy("provider_type").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def top_provider_type_by_quantity(spark: SparkSession, path: str) -> DataFrame:
    """Provider type(s), as stored on the listing, with the greatest total quantity."""
    return top_with_ties(provider_type_quantities(Tables(spark, path)), "total_quantity")


PROVIDERS_IN_CITY_SEARCH_SQL = """
select provider_id, name, type, address, city, contact
from providers where lower(city) like '%harbor%'
"""


def providers_in_city_search(spark: SparkSession, path: str, text: str = "harbor") -> DataFrame:
    """Providers whose city contains ``text``, ignoring case.

    ``%`` and ``_`` typed by the user stay wildcards, as a search box
    expects; the text is passed as a value (never spliced into SQL), so
    quotes are ordinary characters and a backslash matches itself. Empty
    text returns no rows. The predicate cannot be pushed into Parquet, but
    the scan reads only the six provider columns it returns.
    """
    t = Tables(spark, path)
    if text == "":
        return t.providers.where(F.lit(False))
    pattern = "%" + text.replace("\\", "\\\\") + "%"
    return t.providers.where(F.like(F.lower("city"), F.lower(F.lit(pattern))))


TOP_RECEIVERS_BY_CLAIMS_SQL = """
with c as (select distinct * from claims),
g as (select receiver_id, count(*) as n from c group by receiver_id)
select r.name, g.n as total_claims
from g join receivers r on r.receiver_id = g.receiver_id
where g.n = (select max(n) from g)
"""


def top_receivers_by_claims(spark: SparkSession, path: str) -> DataFrame:
    """Receivers whose claim count equals the busiest receiver_id in claims alone.

    The bar counts the NULL and unknown receiver ids as groups, so the
    result is empty when one of those is the busiest. Receivers with equal
    names stay apart (grouped by id).
    """
    t = Tables(spark, path)
    per_receiver = claims_per_receiver(t)
    candidates = join_keeping_plan(per_receiver, t.receivers.select("receiver_id", "name"), "receiver_id")
    top = top_with_ties(candidates, "n", threshold=per_receiver.select("n"))
    return top.orderBy("receiver_id").select("name", F.col("n").alias("total_claims"))


TOTAL_QUANTITY_AVAILABLE_SQL = """
select cast(sum(quantity) as bigint) as total_quantity_available from food_listings
"""


def total_quantity_available(spark: SparkSession, path: str) -> DataFrame:
    """Grand total of listed quantity (NULL when no quantity is known)."""
    t = Tables(spark, path)
    return t.food_listings.agg(F.sum("quantity").cast("bigint").alias("total_quantity_available"))


TOP_LOCATION_BY_LISTINGS_SQL = """
with g as (select location, count(*) as total_listings from food_listings group by location)
select location, total_listings from g where total_listings = (select max(total_listings) from g)
"""


def listings_by_location(t: Tables) -> DataFrame:
    return t.food_listings.groupBy("location").agg(F.count(F.lit(1)).alias("total_listings"))


def top_location_by_listings(spark: SparkSession, path: str) -> DataFrame:
    """Location(s) with the most listings; the NULL location can win."""
    return top_with_ties(listings_by_location(Tables(spark, path)), "total_listings")


LISTINGS_PER_FOOD_TYPE_SQL = """
select food_type, count(*) as most_common_foodtype from food_listings group by food_type
"""


def listings_per_food_type(spark: SparkSession, path: str) -> DataFrame:
    """Listings per food type, commonest first."""
    t = Tables(spark, path)
    return (
        t.food_listings.groupBy("food_type")
        .agg(F.count(F.lit(1)).alias("most_common_foodtype"))
        .orderBy(F.col("most_common_foodtype").desc_nulls_first())
    )


CLAIMS_PER_FOOD_NAME_SQL = """
with c as (select distinct * from claims)
select f.food_name, count(*) as no_of_food_claims
from c join food_listings f on c.food_id = f.food_id
group by f.food_name
"""


def food_name_claim_counts(t: Tables) -> DataFrame:
    return _claim_counts_by_listing_column(t, "food_name").select(
        "food_name", F.col("n").cast("bigint").alias("no_of_food_claims")
    )


def claims_per_food_name(spark: SparkSession, path: str) -> DataFrame:
    """Claims per food name of the claimed listing; never-claimed names are absent."""
    return food_name_claim_counts(Tables(spark, path)).orderBy(F.col("no_of_food_claims").asc_nulls_last())


TOP_PROVIDER_BY_COMPLETED_CLAIMS_SQL = """
with c as (select distinct * from claims where status = 'Completed'),
cl as (select c.claim_id, f.provider_id from c join food_listings f on c.food_id = f.food_id),
by_id as (select provider_id, count(*) as n from cl group by provider_id),
by_name as (
    select p.name, count(*) as n from cl join providers p on p.provider_id = cl.provider_id group by p.name
)
select name, n as successful_claims from by_name where n = (select max(n) from by_id)
"""


def top_provider_by_completed_claims(spark: SparkSession, path: str) -> DataFrame:
    """Provider name(s) whose completed-claim count equals the best single provider id.

    The bar is per listing provider_id (NULL and unknown ids included); the
    candidates are per provider name, so a name shared by several ids can
    exceed the bar and drop out. Both sides share one per-provider_id
    aggregate.
    """
    t = Tables(spark, path)
    per_provider = (
        claims_per_food(t, COMPLETED)
        .join(t.food_listings.select("food_id", "provider_id"), on="food_id", how="inner")
        .groupBy("provider_id")
        .agg(F.sum("n").alias("n"))
    )
    per_name = (
        join_keeping_plan(per_provider, t.providers.select("provider_id", "name"), "provider_id")
        .groupBy("name")
        .agg(F.sum("n").cast("bigint").alias("successful_claims"))
    )
    return top_with_ties(per_name, "successful_claims", threshold=per_provider.select("n"))


CLAIM_STATUS_PERCENTAGE_SQL = """
with c as (select distinct * from claims),
g as (select status, count(*) as n from c group by status)
select status, cast((100 * n) // (select sum(n) from g) as decimal(20,2)) as percentage from g
"""


def status_counts(t: Tables) -> DataFrame:
    """(status, claims): distinct claims per status, NULL status one group."""
    return t.claims_once("status").groupBy("status").agg(F.count(F.lit(1)).alias("claims"))


def claim_status_percentage(spark: SparkSession, path: str) -> DataFrame:
    """Whole-number percentage of claims per status (truncated, as decimal(20,2))."""
    counts = status_counts(Tables(spark, path))
    total = counts.select(F.sum("claims")).scalar()
    return counts.select("status", floor_percent(F.col("claims"), total).alias("percentage"))


AVG_CLAIMED_QUANTITY_PER_RECEIVER_SQL = """
with c as (select distinct * from claims),
g as (
    select r.name, sum(f.quantity) as s, count(f.quantity) as k
    from c join food_listings f on c.food_id = f.food_id
    join receivers r on c.receiver_id = r.receiver_id
    group by r.name
)
select name,
    case when k > 0 then cast(cast(sign(s) * ((abs(s) * 200 + k) // (2 * k)) as decimal(20,0)) * 0.01
        as decimal(20,2)) end as average_quantity
from g
"""


def avg_claimed_quantity_per_receiver(spark: SparkSession, path: str) -> DataFrame:
    """Mean quantity of the listings each receiver name claimed (exact, 2 decimals).

    Claims are first counted per (food_id, receiver_id), then weighted by
    the listing's quantity and rolled up per receiver_id before the
    receiver names are attached, so the name join sees one row per id.
    """
    t = Tables(spark, path)
    pairs = (
        t.claims_once("food_id", "receiver_id")
        .where(F.col("food_id").isNotNull() & F.col("receiver_id").isNotNull())
        .groupBy("food_id", "receiver_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_receiver = (
        pairs.join(t.food_listings.select("food_id", "quantity"), on="food_id", how="inner")
        .groupBy("receiver_id")
        .agg(
            F.sum(F.col("quantity") * F.col("n")).alias("s"),
            F.sum(F.when(F.col("quantity").isNotNull(), F.col("n"))).alias("k"),
        )
    )
    return (
        per_receiver.join(t.receivers.select("receiver_id", "name"), on="receiver_id", how="inner")
        .groupBy("name")
        .agg(F.sum("s").alias("s"), F.coalesce(F.sum("k"), F.lit(0)).alias("k"))
        .select("name", exact_avg(F.col("s"), F.col("k")).alias("average_quantity"))
    )


TOP_MEAL_TYPE_BY_CLAIMS_SQL = """
with c as (select distinct * from claims),
g as (select f.meal_type, count(*) as total_claims from c join food_listings f on c.food_id = f.food_id
      group by f.meal_type)
select meal_type, total_claims from g where total_claims = (select max(total_claims) from g)
"""


def top_meal_type_by_claims(spark: SparkSession, path: str) -> DataFrame:
    """Meal type(s) of the claimed listings claimed most often."""
    counts = _claim_counts_by_listing_column(Tables(spark, path), "meal_type").select(
        "meal_type", F.col("n").cast("bigint").alias("total_claims")
    )
    return top_with_ties(counts, "total_claims")


QUANTITY_PER_PROVIDER_NAME_SQL = """
select p.name as provider_name, cast(sum(f.quantity) as bigint) as total_quantity
from providers p join food_listings f on p.provider_id = f.provider_id
group by p.name
"""


def quantity_per_provider_name(spark: SparkSession, path: str) -> DataFrame:
    """Listed quantity per provider name, largest first (NULL totals first)."""
    return provider_quantity_by_name(Tables(spark, path)).orderBy(F.col("total_quantity").desc_nulls_first())


TOP_PROVIDER_TYPE_BY_COUNT_SQL = """
with g as (select type, count(*) as total_providers from providers group by type)
select type, total_providers from g where total_providers = (select max(total_providers) from g)
"""


def top_provider_type_by_count(spark: SparkSession, path: str) -> DataFrame:
    """Commonest provider type(s) among provider records."""
    t = Tables(spark, path)
    counts = t.providers.groupBy("type").agg(F.count(F.lit(1)).alias("total_providers"))
    return top_with_ties(counts, "total_providers")


TOP_RECEIVER_NAME_BY_COUNT_SQL = """
with g as (select name, count(*) as total_received from receivers group by name)
select name, total_received from g where total_received = (select max(total_received) from g)
"""


def top_receiver_name_by_count(spark: SparkSession, path: str) -> DataFrame:
    """Receiver name(s) carried by the most receiver records."""
    t = Tables(spark, path)
    counts = t.receivers.groupBy("name").agg(F.count(F.lit(1)).alias("total_received"))
    return top_with_ties(counts, "total_received")


TOP_MEAL_TYPE_LISTED_SQL = """
with g as (select meal_type, count(provider_id) as meal_type_count from food_listings group by meal_type)
select meal_type, meal_type_count from g where meal_type_count = (select max(meal_type_count) from g)
"""


def top_meal_type_listed(spark: SparkSession, path: str) -> DataFrame:
    """Meal type(s) listed most often, counting only listings with a provider."""
    t = Tables(spark, path)
    counts = t.food_listings.groupBy("meal_type").agg(F.count("provider_id").alias("meal_type_count"))
    return top_with_ties(counts, "meal_type_count")


FOOD_RANK_BY_CLAIMS_SQL = """
with c as (select distinct * from claims),
g as (select f.food_name, count(*) as no_of_claimed_food from c join food_listings f on c.food_id = f.food_id
      group by f.food_name)
select food_name, no_of_claimed_food,
    dense_rank() over (order by no_of_claimed_food desc) as food_rank
from g
"""


def food_rank_by_claims(spark: SparkSession, path: str) -> DataFrame:
    """Dense rank of food names by claim count, highest first.

    Ranks are computed over the distinct counts only and joined back, so no
    window ever holds every food name in one partition.
    """
    counts = food_name_claim_counts(Tables(spark, path)).withColumnRenamed("no_of_food_claims", "no_of_claimed_food")
    ranked = dense_rank_desc(counts, "no_of_claimed_food", "food_rank")
    return ranked.select("food_name", "no_of_claimed_food", "food_rank").orderBy("food_rank")


UNCLAIMED_QUANTITY_PER_FOOD_SQL = """
with c as (select distinct * from claims)
select f.food_name, cast(sum(f.quantity) as bigint) as total_item
from food_listings f left join c on f.food_id = c.food_id
where c.status is null
group by f.food_name
"""


def unclaimed_quantity_per_food(spark: SparkSession, path: str) -> DataFrame:
    """Quantity per food name over listings lacking a claim status.

    A listing with no claim counts once; a listing with claims counts once
    per claim whose status is NULL (a left join keeps those pairs).
    Claims are reduced to one weight per food_id first, so the listing
    join is one-to-one.
    """
    t = Tables(spark, path)
    per_food = (
        t.claims_once("food_id", "status")
        .where(F.col("food_id").isNotNull())
        .groupBy("food_id")
        .agg(F.count_if(F.col("status").isNull()).alias("null_status"))
    )
    weighted = (
        t.food_listings.select("food_id", "food_name", "quantity")
        .join(per_food, on="food_id", how="left")
        .withColumn("w", F.coalesce(F.col("null_status"), F.lit(1)))
        .where(F.col("w") > 0)
    )
    return weighted.groupBy("food_name").agg(
        F.sum(F.col("quantity").cast("bigint") * F.col("w")).cast("bigint").alias("total_item")
    )


TOP5_LOCATIONS_COMPLETED_SQL = """
with c as (select distinct * from claims where status = 'Completed')
select f.location, count(*) as completed_claims
from c join food_listings f on c.food_id = f.food_id
group by f.location
order by completed_claims desc, location asc nulls last
limit 5
"""


def top5_locations_completed(spark: SparkSession, path: str) -> DataFrame:
    """Five listing locations with the most completed claims (ties by location)."""
    counts = _claim_counts_by_listing_column(Tables(spark, path), "location", COMPLETED).select(
        "location", F.col("n").cast("bigint").alias("completed_claims")
    )
    return top_n(counts, 5, [F.col("completed_claims").desc(), F.col("location").asc_nulls_last()])


PROVIDER_STATUS_BREAKDOWN_SQL = """
with c as (select distinct * from claims)
select p.name, c.status, count(*) as total
from c join food_listings f on c.food_id = f.food_id
join providers p on p.provider_id = f.provider_id
group by p.name, c.status
"""


def provider_status_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Claims per (provider name, status); NULL name and NULL status are values."""
    return provider_status_counts(Tables(spark, path)).orderBy(
        F.col("name").asc_nulls_last(), F.col("status").asc_nulls_last()
    )


DISTINCT_FOODS_PER_PROVIDER_SQL = """
select p.name as provider_name, count(distinct f.food_name) as unique_food
from food_listings f join providers p on p.provider_id = f.provider_id
group by p.name
"""


def distinct_foods_per_provider(spark: SparkSession, path: str) -> DataFrame:
    """Distinct non-null food names per provider name.

    Listings are first reduced to distinct (provider_id, food_name) pairs,
    which absorbs the wholesale provider's volume map-side.
    """
    t = Tables(spark, path)
    pairs = t.food_listings.where(F.col("provider_id").isNotNull()).select("provider_id", "food_name").distinct()
    return (
        pairs.join(t.providers.select("provider_id", "name"), on="provider_id", how="inner")
        .groupBy(F.col("name").alias("provider_name"))
        .agg(F.count_distinct("food_name").alias("unique_food"))
        .orderBy(F.col("unique_food").asc_nulls_last())
    )


AVG_QUANTITY_PER_FOOD_TYPE_SQL = """
with g as (select food_type, sum(quantity) as s, count(quantity) as k from food_listings group by food_type)
select food_type,
    case when k > 0 then cast(cast(sign(s) * ((abs(s) * 200 + k) // (2 * k)) as decimal(20,0)) * 0.01
        as decimal(20,2)) end as avg_quantity
from g
"""


def avg_quantity_per_food_type(spark: SparkSession, path: str) -> DataFrame:
    """Exact mean listed quantity per food type, rounded half away from zero."""
    t = Tables(spark, path)
    return (
        t.food_listings.groupBy("food_type")
        .agg(F.sum("quantity").alias("s"), F.count("quantity").alias("k"))
        .select("food_type", exact_avg(F.col("s"), F.col("k")).alias("avg_quantity"))
        .orderBy(F.col("avg_quantity").asc_nulls_last())
    )


CLAIMS_PER_DAY_SQL = """
with c as (select distinct * from claims)
select cast("timestamp" as date) as claim_date, count(*) as count from c group by claim_date
"""


def claims_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Distinct claims per calendar day; NULL timestamps form one NULL day."""
    return claims_by_day(Tables(spark, path)).orderBy(F.col("claim_date").asc_nulls_last())


TOP1_PROVIDER_TYPE_BY_QUANTITY_SQL = """
select provider_type, cast(sum(quantity) as bigint) as total_quantity
from food_listings group by provider_type
order by total_quantity desc nulls first, provider_type asc nulls last
limit 1
"""


def top1_provider_type_by_quantity(spark: SparkSession, path: str) -> DataFrame:
    """The single provider type with the greatest total (a NULL total sorts first)."""
    totals = provider_type_quantities(Tables(spark, path))
    return top_n(totals, 1, [F.col("total_quantity").desc_nulls_first(), F.col("provider_type").asc_nulls_last()])


TOP_RECEIVER_IDS_BY_CLAIMS_SQL = """
with c as (select distinct * from claims),
g as (select receiver_id, count(*) as total_claim from c group by receiver_id)
select receiver_id, total_claim from g where total_claim = (select max(total_claim) from g)
"""


def top_receiver_ids_by_claims(spark: SparkSession, path: str) -> DataFrame:
    """Receiver id(s) with the most claims in claims alone; NULL can win."""
    counts = claims_per_receiver(Tables(spark, path)).withColumnRenamed("n", "total_claim")
    return top_with_ties(counts, "total_claim")


TOP5_RECEIVER_NAMES_SQL = """
with c as (select distinct * from claims)
select r.name, count(*) as total_claims
from c join receivers r on c.receiver_id = r.receiver_id
group by r.name
order by total_claims desc, name asc nulls last
limit 5
"""


def top5_receiver_names(spark: SparkSession, path: str) -> DataFrame:
    """Five receiver names with the most claims (equal names merge; ties by name)."""
    t = Tables(spark, path)
    per_name = (
        claims_per_receiver(t)
        .join(t.receivers.select("receiver_id", "name"), on="receiver_id", how="inner")
        .groupBy("name")
        .agg(F.sum("n").cast("bigint").alias("total_claims"))
    )
    return top_n(per_name, 5, [F.col("total_claims").desc(), F.col("name").asc_nulls_last()])


LOCATIONS_BY_LISTING_COUNT_SQL = """
select location, count(*) as total_listings from food_listings group by location
"""


def locations_by_listing_count(spark: SparkSession, path: str) -> DataFrame:
    """Every listing location with its number of listings, most first."""
    return listings_by_location(Tables(spark, path)).orderBy(F.col("total_listings").desc_nulls_first())
