"""The nightly run: load the day's uploads, apply its change batches, put the new database in place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators.changes import apply_evaluated, evaluate_changes
from pantry.plans.changes import SPECS
from pantry.plans.loads import PARTY_UPLOADS, check_claim_lines, check_listing_upload, check_party_upload
from pantry.schemas import CLAIMS, PRIMARY_KEYS, SCHEMAS, STORED_TABLES
from pantry.session import new_work_dir
from pantry.sources.files import batch_from_file, publish_folder, write_table
from pantry.sources.tables import Tables

UPLOADS = {**PARTY_UPLOADS, "listing_upload": "food_listings", "claim_upload": "claims"}
CHANGES = {"provider_changes": "providers", "receiver_changes": "receivers", "listing_changes": "food_listings", "claim_changes": "claims"}

_COLUMNS = list(dict.fromkeys(f for table in STORED_TABLES for f in SCHEMAS[table].fieldNames()[1:]))


def _checked(t: Tables, source: str, upload: DataFrame) -> DataFrame:
    if source == "listing_upload":
        return check_listing_upload(t, upload)
    if source == "claim_upload":
        return check_claim_lines(upload.distinct(), t, t.food_listings.select("food_id"))
    return check_party_upload(t, UPLOADS[source], upload)


def _as_one(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of all tables with the columns of all; those that a table lacks are null."""
    types = {f.name: f.dataType for table in STORED_TABLES for f in SCHEMAS[table].fields}
    parts = []
    for table, rows in tables.items():
        key, *own = SCHEMAS[table].fieldNames()
        columns = [F.col(c) if c in own else F.lit(None).cast(types[c]).alias(c) for c in _COLUMNS]
        parts.append(rows.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), *columns))
    return reduce(DataFrame.unionByName, parts)


def nightly_update(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    provider_upload: str = "",
    receiver_upload: str = "",
    listing_upload: str = "",
    claim_upload: str = "",
    provider_changes: str = "",
    receiver_changes: str = "",
    listing_changes: str = "",
    claim_changes: str = "",
) -> DataFrame:
    """Load all uploads, then apply all change batches, and publish the four new tables together.

    Each batch is a CSV or Parquet file, or the table of that name in ``path`` if none is named. Every check sees the
    tables as the steps before it left them: a listing may name a provider added
    tonight. Refused lines and requests change nothing and are written to
    ``<output>/refused`` with their source, position and reason.

    The new tables appear as ``<output>/database`` in one step once all of them are
    written, so readers never see some of them; that folder is the data folder of
    the next run. Returns all their rows.
    """
    files = {
        "provider_upload": provider_upload, "receiver_upload": receiver_upload, "listing_upload": listing_upload, "claim_upload": claim_upload,
        "provider_changes": provider_changes, "receiver_changes": receiver_changes, "listing_changes": listing_changes, "claim_changes": claim_changes,
    }
    out = output or new_work_dir(spark, "nightly")
    stored = Tables(spark, path)
    batches = {name: batch_from_file(spark, file, stored.read(name).schema) if file else stored.read(name) for name, file in files.items()}
    now = {table: stored.read(table) for table in STORED_TABLES}
    now["claims"] = stored.claims_once(*CLAIMS.fieldNames()[1:])
    refused = []

    for source, table in UPLOADS.items():
        checked = write_table(_checked(Tables(spark, path, now), source, batches[source]), f"{out}/checked/{source}")
        now[table] = now[table].unionByName(checked.where("reason is null").select(*SCHEMAS[table].fieldNames()))
        refused.append(checked.select(F.lit(source).alias("source"), F.col("upload_line").alias("position"), "reason"))

    for source, table in CHANGES.items():
        t = Tables(spark, path, now)
        spec = SPECS[table](t)
        evaluated = write_table(evaluate_changes(batches[source], now[table], spec), f"{out}/checked/{source}")
        now[table] = write_table(apply_evaluated(evaluated, now[table], spec).select(*SCHEMAS[table].fieldNames()), f"{out}/new/{table}.parquet")
        refused.append(evaluated.select(F.lit(source).alias("source"), F.col("op_seq").alias("position"), "reason"))

    reduce(DataFrame.unionByName, refused).where("reason is not null").write.parquet(f"{out}/refused")
    publish_folder(spark, f"{out}/new", f"{out}/database")
    done = Tables(spark, f"{out}/database")
    return _as_one({table: spark.read.schema(SCHEMAS[table]).parquet(done.location(table)) for table in STORED_TABLES})
