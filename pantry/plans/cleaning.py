"""Clean the stored tables: one spelling for each value, one record for each business."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.plans.networks import duplicate_provider_groups
from pantry.schemas import CLAIMS, DOMAINS, PRIMARY_KEYS, PROVIDERS, SCHEMAS, STORED_TABLES
from pantry.session import new_work_dir
from pantry.sources.files import write_table
from pantry.sources.tables import Tables

# Columns whose values have no list of allowed texts, by what they name.
FREE_TEXT = {"city": [("providers", "city"), ("receivers", "city"), ("food_listings", "location")], "food": [("food_listings", "food_name")]}


def _alike(column: str) -> Column:
    """What alike values have in common; NULL for empty ones."""
    key = F.lower(F.trim(column))
    return F.when(key != "", key)


def _spellings(t: Tables, columns: list[tuple[str, str]]) -> DataFrame:
    """(alike, text): the spelling stored most often among alike values, the first one of equally frequent ones."""
    stored = [t.read(table).groupBy(F.trim(column).alias("text")).agg(F.count("*").alias("n")) for table, column in columns]
    counts = reduce(DataFrame.unionByName, stored).groupBy("text").agg(F.sum("n").alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("n"), "text"))
    return counts.groupBy(_alike("text").alias("alike")).agg(most.alias("_best")).where("alike is not null").select("alike", F.col("_best.text").alias("text"))


def clean_text_values(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """One row for each stored value that gets another spelling, so that reports stop splitting it.

    Values that differ only by case or outer spaces are alike. Types and
    statuses take the text that the forms offer; cities (of all tables together) and foods the
    spelling that is stored most often. The cleaned tables are written
    to ``<output>/<table>.parquet``, with each claim once.
    """
    t = Tables(spark, path)
    out = output or new_work_dir(spark, "cleaned")
    spelled = {kind: write_table(_spellings(t, columns), f"{out}/spellings/{kind}") for kind, columns in FREE_TEXT.items()}
    kinds = {place: kind for kind, columns in FREE_TEXT.items() for place in columns}
    changed = []
    for table in STORED_TABLES:
        rows = t.claims_once(*CLAIMS.fieldNames()[1:]) if table == "claims" else t.read(table)
        columns = SCHEMAS[table].fieldNames()
        new = {}
        for column in columns:
            if (table, column) in DOMAINS:
                allowed = F.create_map(*[F.lit(x) for text in DOMAINS[table, column] for x in (text.lower(), text)])
                new[column] = F.coalesce(F.try_element_at(allowed, _alike(column)), column)
            elif (table, column) in kinds:
                known = spelled[kinds[table, column]].select(F.col("alike").alias(f"_alike_{column}"), F.col("text").alias(f"_text_{column}"))
                rows = rows.join(known, _alike(column) == F.col(f"_alike_{column}"), "left")
                new[column] = F.coalesce(f"_text_{column}", column)
        both = rows.select(*columns, *[value.alias(f"_new_{column}") for column, value in new.items()])
        rows.select(*[new.get(c, F.col(c)).alias(c) for c in columns]).write.parquet(f"{out}/{table}.parquet")
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(f"_new_{c}").alias("new_value")) for c in new])
        each = both.select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_key"), F.explode(values).alias("_value"))
        changed.append(each.select("table_name", "row_key", "_value.*").where("old_value != new_value"))
    return reduce(DataFrame.unionByName, changed)


def merge_duplicate_providers(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Providers with one record for each business, and how many records and listings it stands for.

    Records of one group (see ``duplicate_provider_groups``) become one with
    the smallest id; each column takes the first known value in the order of
    ids. Written below ``output``: ``providers.parquet``, ``food_listings.parquet`` with the
    listings of merged records moved to the one that remains, and
    ``replaced``, the old and new id of each record merged away.
    """
    t = Tables(spark, path)
    out = output or new_work_dir(spark, "merged-providers")
    groups = duplicate_provider_groups(spark, path)
    replaced = write_table(
        groups.where("provider_id != group_id").select(F.col("provider_id").alias("old_id"), F.col("group_id").alias("new_id")), f"{out}/replaced"
    )
    remains = F.coalesce("new_id", "provider_id")
    records = t.providers.join(replaced, F.col("provider_id") == F.col("old_id"), "left")
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("provider_id"))).alias(c) for c in PROVIDERS.fieldNames()[1:]]
    merged = records.groupBy(remains.alias("_id")).agg(*first, F.count("*").alias("merged")).withColumnRenamed("_id", "provider_id")
    merged = write_table(merged, f"{out}/merged")
    merged.drop("merged").write.parquet(f"{out}/providers.parquet")

    moved = t.food_listings.join(replaced, F.col("provider_id") == F.col("old_id"), "left").withColumn("provider_id", remains)
    moved = write_table(moved.select(*SCHEMAS["food_listings"].fieldNames()), f"{out}/food_listings.parquet")
    counts = moved.groupBy("provider_id").agg(F.count("*").alias("listings"))
    return merged.join(counts, "provider_id", "left").fillna(0, ["listings"])
