"""Access to the stored tables of one dataset folder.

Each table is one Parquet dataset ``<path>/<name>.parquet`` read with its
declared schema, so scans never infer types and column pruning and filter
pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.schemas import SCHEMAS
from pantry.session import partitions_for_bytes, table_bytes, with_small_tasks


def claims_once(claims: DataFrame, *columns: str) -> DataFrame:
    """Claims with each claim_id once, projected to ``columns``.

    The claims export repeats about one claim in two hundred, always as an
    identical row, so a DISTINCT over (claim_id, columns) keeps each claim
    exactly once. Written that way it is a hash aggregate over the few
    projected columns (map-side combine, one shuffle spread by claim_id),
    and filters on those columns pass below it into the Parquet scan,
    which a first-value-per-claim_id deduplication would block.
    """
    cols = ["claim_id", *[c for c in columns if c != "claim_id"]]
    return claims.select(*cols).distinct()


# Session setting: "true" when the claims table at the given paths holds each
# claim_id once already (for example the output of dedupe_claims), so jobs
# can skip their own deduplication shuffle.
CLAIMS_DEDUPLICATED_CONF = "pantry.claims.deduplicated"

# Session setting prefix: "pantry.table.<name>" = a location that replaces
# <path>/<name>.parquet for that table (for example a cleaned claims table).
TABLE_LOCATION_CONF = "pantry.table."

# Session setting: the database that holds tables stored by listing (see store_by_listing).
DATABASE_CONF = "pantry.database"

_BY_LISTING = ("food_listings", "claims")


def store_by_listing(spark: SparkSession, path: str, database: str, folder: str, buckets: int | None = None) -> None:
    """Store claims and listings in buckets of food_id, so that they meet without a shuffle.

    Writes both tables below ``folder`` and enters them in ``database``; sessions with the setting ``DATABASE_CONF``
    read them from there. Each task then joins a bucket of claims with the same bucket of
    listings. The claims of one listing stay together, so keep the plain layout where a single
    listing holds a large share of all claims: its bucket would be one very long task.
    """
    spark.sql(f"create database if not exists `{database}`")
    t = Tables(spark, path)
    size = table_bytes(spark, t.location("claims"))
    count = buckets or partitions_for_bytes(size, spark.sparkContext.defaultParallelism)
    for name in _BY_LISTING:
        # Dealt out before the write, so that each bucket is one file.
        dealt = t.read(name).repartition(count, "food_id")
        dealt.write.bucketBy(count, "food_id").sortBy("food_id").option("path", f"{folder.rstrip('/')}/{name}").saveAsTable(f"`{database}`.{name}")


class Tables:
    """Lazy handles on the tables below one folder. ``frames`` stand in for the tables that they are named after.

    The tables are read in a session of their own, ``spark``, with the settings of the given one and
    smaller tasks, so that a task needs no more memory where there are more claims.
    """

    def __init__(self, spark: SparkSession, path: str, frames: dict[str, DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.spark = spark
        self.spark = with_small_tasks(spark, table_bytes(spark, self.location("claims")))
        self._cache: dict[str, DataFrame] = dict(frames or {})
        self.claims_deduplicated = spark.conf.get(CLAIMS_DEDUPLICATED_CONF, "false").lower() == "true"

    def location(self, name: str) -> str:
        """Where table ``name`` is read from: a session override or ``<path>/<name>.parquet``."""
        return self.spark.conf.get(TABLE_LOCATION_CONF + name, None) or f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        database = self.spark.conf.get(DATABASE_CONF, None)
        if name not in self._cache and database and name in _BY_LISTING:
            self._cache[name] = self.spark.table(f"`{database}`.{name}")
        if name not in self._cache:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._cache[name] = reader.parquet(self.location(name))
        return self._cache[name]

    @property
    def providers(self) -> DataFrame:
        return self.read("providers")

    @property
    def receivers(self) -> DataFrame:
        return self.read("receivers")

    @property
    def food_listings(self) -> DataFrame:
        return self.read("food_listings")

    @property
    def claims(self) -> DataFrame:
        return self.read("claims")

    def claims_once(self, *columns: str) -> DataFrame:
        if self.claims_deduplicated:
            return self.claims.select("claim_id", *[c for c in columns if c != "claim_id"])
        return claims_once(self.claims, *columns)

    @property
    def listing_upload(self) -> DataFrame:
        return self.read("listing_upload")

    @property
    def claim_upload(self) -> DataFrame:
        return self.read("claim_upload")

    @property
    def listing_changes(self) -> DataFrame:
        return self.read("listing_changes")

    @property
    def claim_changes(self) -> DataFrame:
        return self.read("claim_changes")
