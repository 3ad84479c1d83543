"""Audits of the stored tables: declared keys and references, form domains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.schemas import DOMAINS, FOREIGN_KEYS, MAX_QUANTITY, PRIMARY_KEYS
from pantry.sources.tables import Tables

CHECK_CONSTRAINTS_SQL = """
select 'providers' as table_name, 'duplicate_key' as rule, 'provider_id' as column_name,
    provider_id as row_key, cast(null as bigint) as ref_value
from providers where provider_id is not null group by provider_id having count(*) > 1
union all
select 'receivers', 'duplicate_key', 'receiver_id', receiver_id, null
from receivers where receiver_id is not null group by receiver_id having count(*) > 1
union all
select 'food_listings', 'duplicate_key', 'food_id', food_id, null
from food_listings where food_id is not null group by food_id having count(*) > 1
union all
select 'claims', 'duplicate_key', 'claim_id', claim_id, null
from claims where claim_id is not null group by claim_id having count(*) > 1
union all
select distinct 'providers', 'null_key', 'provider_id', cast(null as bigint), null from providers where provider_id is null
union all
select distinct 'receivers', 'null_key', 'receiver_id', cast(null as bigint), null from receivers where receiver_id is null
union all
select distinct 'food_listings', 'null_key', 'food_id', cast(null as bigint), null from food_listings where food_id is null
union all
select distinct 'claims', 'null_key', 'claim_id', cast(null as bigint), null from claims where claim_id is null
union all
select distinct 'food_listings', 'orphan', 'provider_id', f.food_id, f.provider_id
from food_listings f where f.provider_id is not null
  and not exists (select 1 from providers p where p.provider_id = f.provider_id)
union all
select distinct 'claims', 'orphan', 'food_id', c.claim_id, c.food_id
from claims c where c.food_id is not null
  and not exists (select 1 from food_listings f where f.food_id = c.food_id)
union all
select distinct 'claims', 'orphan', 'receiver_id', c.claim_id, c.receiver_id
from claims c where c.receiver_id is not null
  and not exists (select 1 from receivers r where r.receiver_id = c.receiver_id)
"""


def _null_long() -> Column:
    return F.lit(None).cast("bigint")


def _violations(df: DataFrame, table: str, rule: str, column: str, row_key: Column, ref: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        row_key.cast("bigint").alias("row_key"),
        ref.cast("bigint").alias("ref_value"),
    )


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Duplicate and NULL primary keys and orphan references across the four tables.

    Duplicate keys are one aggregate per table; orphans are anti joins of
    the child's non-NULL reference against the parent's keys (AQE splits a
    hot reference value on the child side). Results are distinct rows.
    """
    t = Tables(spark, path)
    parts = []
    for table, pk in PRIMARY_KEYS.items():
        df = t.read(table)
        dup = df.where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        parts.append(_violations(dup, table, "duplicate_key", pk, F.col(pk), _null_long()))
        nulls = df.where(F.col(pk).isNull())
        parts.append(_violations(nulls, table, "null_key", pk, _null_long(), _null_long()).distinct())
    for child, column, parent, key in FOREIGN_KEYS:
        child_pk = PRIMARY_KEYS[child]
        refs = t.read(child).where(F.col(column).isNotNull()).select(child_pk, column)
        parent_keys = t.read(parent).select(F.col(key).alias(column))
        orphans = refs.join(parent_keys, on=column, how="left_anti")
        parts.append(_violations(orphans, child, "orphan", column, F.col(child_pk), F.col(column)).distinct())
    return reduce(DataFrame.unionByName, parts)


def _domain_sql() -> str:
    parts = []
    for (table, column), allowed in DOMAINS.items():
        values = ", ".join("'" + v + "'" for v in allowed)
        pk = PRIMARY_KEYS[table]
        parts.append(
            f"select distinct '{table}' as table_name, {pk} as row_key, '{column}' as column_name, "
            f"cast({column} as varchar) as value from {table} "
            f"where {column} is not null and {column} not in ({values})"
        )
    parts.append(
        "select distinct 'food_listings', food_id, 'quantity', cast(quantity as varchar) "
        f"from food_listings where quantity > {MAX_QUANTITY}"
    )
    return "\nunion all\n".join(parts)


VALIDATE_DOMAINS_SQL = _domain_sql()


def validate_domains(spark: SparkSession, path: str) -> DataFrame:
    """Stored values outside what the entry forms allow, one scan per table.

    Each table is read once: every rule becomes an optional struct in an
    array, ``array_compact`` keeps the broken ones and ``explode`` emits a
    row per violation. NULL values never violate; repeated claim rows
    appear once.
    """
    t = Tables(spark, path)
    rules: dict[str, list[Column]] = {}
    for (table, column), allowed in DOMAINS.items():
        broken = F.col(column).isNotNull() & ~F.col(column).isin(*allowed)
        rules.setdefault(table, []).append(
            F.when(broken, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")))
        )
    rules["food_listings"].append(
        F.when(
            F.col("quantity") > MAX_QUANTITY,
            F.struct(F.lit("quantity").alias("column_name"), F.col("quantity").cast("string").alias("value")),
        )
    )
    parts = []
    for table, checks in rules.items():
        pk = PRIMARY_KEYS[table]
        exploded = t.read(table).select(
            F.col(pk).alias("row_key"), F.explode(F.array_compact(F.array(*checks))).alias("v")
        )
        parts.append(exploded.select(F.lit(table).alias("table_name"), "row_key", "v.column_name", "v.value"))
    return reduce(DataFrame.unionByName, parts).distinct()
