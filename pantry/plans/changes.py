"""Batched form changes to food_listings and claims.

The entry forms changed one row per request. Here a whole batch of
requests (``listing_changes``, ``claim_changes``) is applied at once with
the same per-request semantics (see ``pantry.operators.changes``); the new
table is written to a new folder, never over the one being read, and the
refused requests are written beside it with their reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions.parsing import parse_int, parse_iso_date, parse_iso_timestamp
from pantry.operators.changes import ChangeSpec, apply_evaluated, evaluate_changes
from pantry.plans.loads import as_parties
from pantry.schemas import (
    CLAIM_STATUSES,
    FOOD_TYPES,
    MAX_QUANTITY,
    MEAL_TYPES,
    PROVIDER_TYPES,
    RECEIVER_TYPES,
    SCHEMAS,
)
from pantry.session import new_work_dir
from pantry.sources.files import batch_from_file, write_table
from pantry.sources.tables import Tables

LISTING_VALUE_COLUMNS = [
    "food_name", "quantity", "expiry_date", "provider_id", "provider_type", "location", "food_type", "meal_type",
]
CLAIM_VALUE_COLUMNS = ["food_id", "receiver_id", "status", "timestamp"]


def _outside(allowed: tuple[str, ...]):
    return lambda c: ~c.isin(*allowed)


def listing_spec(t: Tables) -> ChangeSpec:
    """Form rules for food_listings requests."""
    return ChangeSpec(
        key="food_id",
        columns=LISTING_VALUE_COLUMNS,
        converters={
            "quantity": lambda c: parse_int(c, bits=32),
            "expiry_date": parse_iso_date,
            "provider_id": parse_int,
        },
        violations={
            "quantity": lambda c: c > MAX_QUANTITY,
            "provider_type": _outside(PROVIDER_TYPES),
            "food_type": _outside(FOOD_TYPES),
            "meal_type": _outside(MEAL_TYPES),
        },
        references={"provider_id": t.providers.select("provider_id")},
        referenced_keys=t.claims.where(F.col("food_id").isNotNull()).select("food_id"),
    )


def claim_spec(t: Tables) -> ChangeSpec:
    """Form rules for claims requests."""
    return ChangeSpec(
        key="claim_id",
        columns=CLAIM_VALUE_COLUMNS,
        converters={"food_id": parse_int, "receiver_id": parse_int, "timestamp": parse_iso_timestamp},
        violations={"status": _outside(CLAIM_STATUSES)},
        references={
            "food_id": t.food_listings.select("food_id"),
            "receiver_id": t.receivers.select("receiver_id"),
        },
    )


PROVIDER_VALUE_COLUMNS = ["name", "type", "address", "city", "contact"]
RECEIVER_VALUE_COLUMNS = ["name", "type", "city", "contact"]


def provider_spec(t: Tables) -> ChangeSpec:
    """Form rules for providers requests: type from the form list; deletes refused while listed."""
    return ChangeSpec(
        key="provider_id",
        columns=PROVIDER_VALUE_COLUMNS,
        violations={"type": _outside(PROVIDER_TYPES)},
        referenced_keys=t.food_listings.where(F.col("provider_id").isNotNull()).select("provider_id"),
    )


def receiver_spec(t: Tables) -> ChangeSpec:
    """Form rules for receivers requests: type from the form list; deletes refused while claiming."""
    return ChangeSpec(
        key="receiver_id",
        columns=RECEIVER_VALUE_COLUMNS,
        violations={"type": _outside(RECEIVER_TYPES)},
        referenced_keys=t.claims.where(F.col("receiver_id").isNotNull()).select("receiver_id"),
    )


SPECS = {
    "providers": provider_spec,
    "receivers": receiver_spec,
    "food_listings": listing_spec,
    "claims": claim_spec,
}


def apply_changes(
    spark: SparkSession, path: str, table: str, requests: DataFrame, output: str | None = None
) -> DataFrame:
    """Apply a batch of text requests to any of the four stored tables; returns the new table.

    ``requests`` has op_seq, action, the key and value columns as text and
    set_columns (the columns an update sets). The same rules as the
    listing and claim batches apply: form checks first, then duplicate
    keys, unknown references and deletes of referenced rows, one request
    at a time in op_seq order. Writes ``<output>/table`` and
    ``<output>/rejects``.
    """
    t = Tables(spark, path)
    spec = SPECS[table](t)
    current = t.claims_once(*CLAIM_VALUE_COLUMNS) if table == "claims" else t.read(table)
    out = output or new_work_dir(spark, f"{table}-changes")
    return _apply(evaluate_changes(requests, t.read(table), spec), current, spec, out)


def apply_change_file(spark: SparkSession, path: str, table: str, file: str, output: str | None = None) -> DataFrame:
    """Apply the requests of a CSV or Parquet file to one of the four stored tables; returns the new table.

    The file has the columns action, the table's own ones and set_columns, in
    which an update names the columns that it sets, separated by commas. Requests apply in the order of
    op_seq, or of the file's lines if it has no such column.
    """
    schema = T.StructType().add("op_seq", "long").add("action", "string")
    for column in SCHEMAS[table].fieldNames():
        schema.add(column, "string")
    return apply_changes(spark, path, table, batch_from_file(spark, file, schema.add("set_columns", T.ArrayType(T.StringType()))), output)


def apply_provider_changes(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Apply provider_changes to providers and receiver_changes to receivers; returns both new tables as one.

    The new tables and the refused requests with their reasons are written to
    ``table`` and ``rejects`` below ``<output>/batch=<change table>``.
    """
    t = Tables(spark, path)
    out = output or new_work_dir(spark, "provider-changes")
    changed = [
        as_parties(
            apply_changes(spark, path, table, t.read(batch), f"{out}/batch={batch}"), table, F.lit(table).alias("table_name")
        )
        for batch, table in [("provider_changes", "providers"), ("receiver_changes", "receivers")]
    ]
    return changed[0].unionByName(changed[1])


def evaluated_listing_changes(t: Tables) -> DataFrame:
    return evaluate_changes(t.listing_changes, t.food_listings, listing_spec(t))


def evaluated_claim_changes(t: Tables) -> DataFrame:
    return evaluate_changes(t.claim_changes, t.claims, claim_spec(t))


def _apply(evaluated: DataFrame, table: DataFrame, spec: ChangeSpec, output: str) -> DataFrame:
    stored = write_table(evaluated, f"{output}/evaluated")
    stored.where(F.col("reason").isNotNull()).select("op_seq", "reason").write.parquet(f"{output}/rejects")
    return write_table(apply_evaluated(stored, table, spec), f"{output}/table")


def apply_listing_changes(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Apply listing_changes to food_listings; returns the new table.

    Writes ``<output>/table`` (the new food_listings) and
    ``<output>/rejects`` (op_seq, reason).
    """
    t = Tables(spark, path)
    spec = listing_spec(t)
    out = output or new_work_dir(spark, "listing-changes")
    evaluated = evaluate_changes(t.listing_changes, t.food_listings, spec)
    return _apply(evaluated, t.food_listings, spec, out)


def apply_claim_changes(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Apply claim_changes to claims (each claim_id once); returns the new table."""
    t = Tables(spark, path)
    spec = claim_spec(t)
    out = output or new_work_dir(spark, "claim-changes")
    table = t.claims_once(*CLAIM_VALUE_COLUMNS)
    evaluated = evaluate_changes(t.claim_changes, t.claims, spec)
    return _apply(evaluated, table, spec, out)


def change_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Refused requests of both batches with the first reason each was refused."""
    t = Tables(spark, path)
    listing = evaluated_listing_changes(t).where(F.col("reason").isNotNull())
    claim = evaluated_claim_changes(t).where(F.col("reason").isNotNull())
    return listing.select(F.lit("listing_changes").alias("source"), "op_seq", "reason").unionByName(
        claim.select(F.lit("claim_changes").alias("source"), "op_seq", "reason")
    )


COERCE_CHANGE_VALUES_SQL = """
with p as (
    select op_seq, food_id as t_food, quantity as t_qty, expiry_date as t_exp, provider_id as t_prov,
        case when regexp_full_match(trim(food_id, ' '), '-?[0-9]+')
            then try_cast(trim(food_id, ' ') as bigint) end as food_id,
        case when regexp_full_match(trim(quantity, ' '), '-?[0-9]+')
            then try_cast(trim(quantity, ' ') as integer) end as quantity,
        case when regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then cast(try_strptime(expiry_date, '%Y-%m-%d') as date) end as expiry_date,
        case when regexp_full_match(trim(provider_id, ' '), '-?[0-9]+')
            then try_cast(trim(provider_id, ' ') as bigint) end as provider_id
    from listing_changes
)
select op_seq, food_id, quantity, expiry_date, provider_id,
    list_filter([
        case when t_food is not null and food_id is null then 'food_id' end,
        case when t_qty is not null and quantity is null then 'quantity' end,
        case when t_exp is not null and expiry_date is null then 'expiry_date' end,
        case when t_prov is not null and provider_id is null then 'provider_id' end
    ], lambda x: x is not null) as bad_columns
from p
"""


def coerce_change_values(spark: SparkSession, path: str) -> DataFrame:
    """Typed values of every listing request and the columns whose text failed."""
    t = Tables(spark, path)
    conversions: list[tuple[str, Column]] = [
        ("food_id", parse_int("food_id")),
        ("quantity", parse_int("quantity", bits=32)),
        ("expiry_date", parse_iso_date("expiry_date")),
        ("provider_id", parse_int("provider_id")),
    ]
    flags = [F.when(F.col(c).isNotNull() & typed.isNull(), F.lit(c)) for c, typed in conversions]
    return t.listing_changes.select(
        "op_seq",
        *[typed.alias(c) for c, typed in conversions],
        F.array_compact(F.array(*flags)).alias("bad_columns"),
    )


DEFAULT_EXPIRY_DATES_SQL = """
select op_seq,
    case
        when expiry_date is null or trim(expiry_date, ' ') = '' then date '2025-06-30' + interval 1 day
        when regexp_full_match(expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then cast(try_strptime(expiry_date, '%Y-%m-%d') as date)
    end::date as expiry_date
from listing_changes where action = 'insert'
"""


def default_expiry_dates(spark: SparkSession, path: str, as_of: str | dt.date = "2025-06-30") -> DataFrame:
    """Expiry date of each insert request, defaulting blank text to the day after ``as_of``."""
    t = Tables(spark, path)
    run_date = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    text = F.col("expiry_date")
    blank = text.isNull() | (F.trim(text) == "")
    return t.listing_changes.where(F.col("action") == "insert").select(
        "op_seq", F.when(blank, F.date_add(run_date, 1)).otherwise(parse_iso_date(text)).alias("expiry_date")
    )
