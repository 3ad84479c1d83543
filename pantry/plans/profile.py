"""Profiling of the stored tables: null counts, column types, previews, cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.schemas import PRIMARY_KEYS, SCHEMAS, STORED_TABLES, type_name
from pantry.session import new_work_dir
from pantry.sources.files import write_table
from pantry.sources.tables import Tables


def _null_counts_sql() -> str:
    parts = []
    for table in STORED_TABLES:
        cols = ", ".join(f"count(*) - count(\"{c}\") as \"{c}\"" for c in _columns(table))
        parts.append(
            f"select '{table}' as table_name, column_name, nulls "
            f"from (unpivot (select {cols} from {table}) on columns(*) into name column_name value nulls)"
        )
    return "\nunion all\n".join(parts)


def _columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()


NULL_COUNTS_SQL = _null_counts_sql()


def null_counts(spark: SparkSession, path: str) -> DataFrame:
    """NULLs per column of the four stored tables, one scan per table.

    Each table is reduced in a single aggregate (one ``count_if`` per
    column), and the one-row result is unpivoted to (column_name, nulls).
    """
    t = Tables(spark, path)
    per_table = []
    for table in STORED_TABLES:
        df = t.read(table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "nulls")
        per_table.append(long.select(F.lit(table).alias("table_name"), "column_name", "nulls"))
    return reduce(DataFrame.unionByName, per_table)


_TYPE_NAMES = {"timestamp": "timestamp_ntz"}


def column_types(spark: SparkSession, path: str) -> DataFrame:
    """Each column of the four stored tables with position, type and PK flag.

    Types come from the Parquet footers (schema discovery reads no rows).
    Only metadata passes through the driver: a few rows per table.
    """
    rows = []
    for table in STORED_TABLES:
        schema = spark.read.parquet(Tables(spark, path).location(table)).schema
        for position, field in enumerate(schema.fields, start=1):
            name = type_name(field.dataType)
            rows.append((table, field.name, position, _TYPE_NAMES.get(name, name), position == 1))
    out_schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("is_pk", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, out_schema)


PREVIEW_ROWS_SQL = "\nunion all\n".join(
    f"select '{table}' as table_name, cast(row_number() over (order by {pk}) as integer) as position, "
    f"{pk} as row_key from (select distinct {pk} from {table} where {pk} is not null order by {pk} limit 5)"
    for table, pk in PRIMARY_KEYS.items()
)


PREVIEW_BUCKETS = 64


def preview_rows(spark: SparkSession, path: str) -> DataFrame:
    """The five smallest distinct primary keys of each stored table, with position.

    Keys are dealt into a few buckets first, and the smallest of each is
    taken. Those keys all differ, so the fifth of them bounds the five wanted,
    and only the few keys up to it are compared for repeats. Two scans of the
    key column do it, with a handful of rows in memory, however large the table.
    """
    t = Tables(spark, path)
    parts = []
    for table, pk in PRIMARY_KEYS.items():
        keys = t.read(table).where(F.col(pk).isNotNull()).select(F.col(pk).alias("row_key"))
        least = keys.groupBy(F.pmod(F.xxhash64("row_key"), F.lit(PREVIEW_BUCKETS))).agg(F.min("row_key").alias("row_key"))
        fifth = least.orderBy("row_key").limit(5).select(F.when(F.count("*") == 5, F.max("row_key")))
        near = keys.where(F.col("row_key") <= F.coalesce(fifth.scalar(), F.lit(2**63 - 1)))
        top = near.distinct().orderBy("row_key").limit(5)
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy("row_key")).cast("int"))
        parts.append(ranked.select(F.lit(table).alias("table_name"), "position", "row_key"))
    return reduce(DataFrame.unionByName, parts)


def preview_table(spark: SparkSession, path: str, table: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of a stored table in primary-key order, all columns (a top-k)."""
    df = Tables(spark, path).read(table)
    return df.orderBy(F.col(PRIMARY_KEYS[table]).asc_nulls_last()).limit(rows)


DEDUPE_CLAIMS_SQL = """
select claim_id, any_value(food_id) as food_id, any_value(receiver_id) as receiver_id,
    any_value(status) as status, any_value("timestamp") as "timestamp", count(*) as copies
from claims group by claim_id
"""


def deduplicated_claims(claims: DataFrame) -> DataFrame:
    """One row per claim_id with its columns and the number of stored copies.

    Copies are identical rows, so grouping by all five columns is grouping
    by claim_id; it runs as a hash aggregate with a map-side partial count.
    """
    return claims.groupBy(*claims.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_claims(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write a clean copy of claims (each claim_id once) and return it.

    Copies share a claim_id and are identical, so one aggregate both
    removes them and counts them. The clean table is written
    to ``output`` (default: a new folder below the checkpoint root) and
    the returned frame reads the written files.
    """
    t = Tables(spark, path)
    target = output or new_work_dir(spark, "clean-claims")
    return write_table(deduplicated_claims(t.claims), target)
