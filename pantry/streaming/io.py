"""Streaming sources and an exactly-once, replay-safe sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.sources.tables import Tables


def _matching(spark: SparkSession, pattern: str) -> list:
    """Status of the files and folders that match ``pattern`` on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.globStatus(hpath) or [])


def table_stream(
    spark: SparkSession, path: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` below ``path`` with an explicit schema.

    The table's location may be a folder that receives new files (the
    usual landing zone) or a single file, streamed from its folder through
    a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = Tables(spark, path).location(name)
    if any(found.isDirectory() for found in _matching(spark, location)):
        return reader.parquet(location)
    folder, file = location.rsplit("/", 1)
    return reader.option("pathGlobFilter", file).parquet(folder)


class BatchLog:
    """A foreachBatch sink that keeps each micro-batch's output in its own folder.

    Batch ``i`` is written to ``<root>/batch=<i>`` with overwrite, so when a
    failed run replays a batch (same id, same input, by the checkpoint's
    offset log) it replaces its own earlier attempt instead of adding to
    it. Readers see the folder as one table with a ``batch`` column.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        try:
            return spark.read.schema(full).parquet(self.root)
        except Exception as err:  # nothing written yet: an empty table
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return spark.createDataFrame([], full)

    def latest(self, spark: SparkSession, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
        """Per key, the values from the last batch that emitted the key (update-mode output)."""
        values = [f.name for f in schema.fields if f.name not in keys]
        log = self.read(spark, schema)
        latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
        return latest.select(
            *[F.col(f.name) if f.name in keys else F.col(f"v.{f.name}").alias(f.name) for f in schema.fields]
        )


class VersionedTable:
    """A table that is published whole, each version in a folder of its own.

    Readers get the last finished version, told by the ``_SUCCESS`` file that
    Spark writes last, so one that was cut short is never read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _last(self, pattern: str) -> int:
        found = [str(status.getPath()) for status in _matching(self.spark, f"{self.root}/{pattern}")]
        return max((int(path.rsplit("version=", 1)[1].split("/")[0]) for path in found), default=0)

    def _read(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/version={version}")

    def latest(self) -> DataFrame | None:
        """The last finished version, or None if there is none."""
        version = self._last("version=*/_SUCCESS")
        return self._read(version) if version else None

    def publish(self, df: DataFrame, *partition_by: str) -> DataFrame:
        version = self._last("version=*") + 1
        df.select(*self.schema.fieldNames()).write.partitionBy(*partition_by).parquet(f"{self.root}/version={version}")
        return self._read(version)


def run_to_completion(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``.

    Restarting with the same checkpoint resumes after the last committed
    batch, so a stopped or failed run loses and repeats nothing.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(on_batch).trigger(availableNow=True).start()
    query.awaitTermination()
