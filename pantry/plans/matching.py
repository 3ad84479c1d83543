"""Bring food and receivers together: who gets open listings, which foods go together."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators.positions import global_position
from pantry.session import new_work_dir
from pantry.sources.files import write_table
from pantry.sources.tables import Tables


def _name(text: str) -> Column:
    """Text without outer spaces and in lower case; NULL if nothing is left."""
    name = F.lower(F.trim(text))
    return F.when(name != "", name)


def _claimed_foods(t: Tables) -> DataFrame:
    """(receiver_id, food): the foods that each receiver has claimed, once each."""
    foods = t.food_listings.select("food_id", _name("food_name").alias("food")).where(F.col("food").isNotNull())
    pairs = t.claims.where(F.col("receiver_id").isNotNull()).select("receiver_id", "food_id").distinct()
    return pairs.join(foods, "food_id").select("receiver_id", "food").distinct()


FOODS_CLAIMED_TOGETHER_SQL = """
with foods as (select food_id, lower(trim(food_name, ' ')) as food from food_listings where trim(food_name, ' ') != ''),
r as (select distinct receiver_id, food from claims join foods using (food_id) where receiver_id is not null),
n as (select food, count(*) as n from r group by food),
p as (
    select a.food as food_a, b.food as food_b, count(*) as receivers
    from r a join r b on a.receiver_id = b.receiver_id and a.food < b.food group by all
)
select food_a, food_b, receivers, a.n as receivers_a, b.n as receivers_b, receivers / (a.n + b.n - receivers) as overlap
from p join n a on food_a = a.food join n b on food_b = b.food
"""


def foods_claimed_together(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of foods that the same receivers claim, with the share of their receivers that claim both.

    Claims are cut down to distinct receivers and foods first, so a receiver
    brings no more rows than there are dishes, however much it claims.
    """
    claimed = _claimed_foods(Tables(spark, path))
    a, b = (claimed.select("receiver_id", F.col("food").alias(f"food_{x}")) for x in "ab")
    both = a.join(b, "receiver_id").where("food_a < food_b").groupBy("food_a", "food_b").agg(F.count("*").alias("receivers"))
    each = claimed.groupBy("food").agg(F.count("*").alias("n"))
    for x in "ab":
        both = both.join(each.toDF(f"food_{x}", f"receivers_{x}"), f"food_{x}")
    either = F.col("receivers_a") + F.col("receivers_b") - F.col("receivers")
    return both.select("food_a", "food_b", "receivers", "receivers_a", "receivers_b", (F.col("receivers") / either).alias("overlap"))


def food_bundles(spark: SparkSession, path: str, min_share: float = 0.25) -> DataFrame:
    """Sets of three or more foods that at least ``min_share`` of all receivers claim, to offer as parcels.

    Frequent sets come from pattern trees, which Spark grows for each food on
    its own. A set is left out if another food could join it without losing a
    receiver; such a set has a superset with one food more and as many
    receivers, so each set is compared with those next in size only.
    """
    baskets = _claimed_foods(Tables(spark, path)).groupBy("receiver_id").agg(F.collect_list("food").alias("items"))
    baskets = write_table(baskets.select("items"), new_work_dir(spark, "baskets"))
    receivers = baskets.count()
    # A little below the limit, so that rounding can't lose a set; the exact limit follows.
    frequent = FPGrowth(minSupport=min_share * (1 - 1e-9)).fit(baskets).freqItemsets
    frequent = frequent.select(F.sort_array("items").alias("foods"), F.col("freq").alias("receivers")).where("size(foods) >= 3")
    frequent = write_table(frequent.where(F.col("receivers") >= min_share * receivers), new_work_dir(spark, "bundles"))
    without_one = F.transform(F.col("foods"), lambda food: F.array_remove("foods", food))
    smaller = frequent.select(F.explode(without_one).alias("foods"), "receivers").distinct()
    bundles = frequent.join(smaller, ["foods", "receivers"], "left_anti")
    return bundles.withColumn("share", F.col("receivers") / F.lit(receivers))


def _numbered_in_city(df: DataFrame, key: str) -> DataFrame:
    """Add ``number``, gapless from 0 in each city. A city isn't taken by one task: positions are global."""
    placed = global_position(df, [F.col("city"), F.col(key)])
    first = placed.groupBy("city").agg(F.min("position").alias("_first"))
    return placed.join(first, "city").withColumn("number", F.col("position") - F.col("_first")).drop("position", "_first")


def assign_open_listings(spark: SparkSession, path: str, as_of: str | dt.date = "2025-06-30") -> DataFrame:
    """Offer every open listing to one receiver in its city, in turn, so that all get equally many.

    A listing is open if it hasn't expired by ``as_of``, has food left and no
    claim with a status. Where a city has no receiver, receiver_id is NULL.
    """
    t = Tables(spark, path)
    day = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    claimed = t.claims.where(F.col("status").isNotNull()).select("food_id").distinct()
    listings = (
        t.food_listings.where((F.col("expiry_date") >= day) & (F.col("quantity") > 0))
        .select("food_id", "location", F.coalesce(_name("location"), F.lit("")).alias("city"))
        .join(claimed, "food_id", "left_anti")
    )
    receivers = t.receivers.select("receiver_id", _name("city").alias("city")).where(F.col("city").isNotNull())
    turns = _numbered_in_city(receivers, "receiver_id").withColumnRenamed("number", "turn")
    in_city = turns.groupBy("city").agg(F.count("*").alias("receivers"))
    offered = _numbered_in_city(listings, "food_id").join(in_city, "city", "left")
    offered = offered.withColumn("turn", F.col("number") % F.col("receivers"))
    return offered.join(turns, ["city", "turn"], "left").select("food_id", "location", "receiver_id")
