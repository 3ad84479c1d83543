"""Session settings and the shared work folder."""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed join partitions
# (hot listings, the regional food bank receiver, the wholesale provider).
# Streaming state (claim ids seen, open windows) lives in RocksDB on local
# disk, spread over the shuffle partitions, rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Files of checkpoints that nothing refers to any more are deleted while the application runs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pantry", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session of the same application with the settings of ``spark``, except those given."""
    own = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        if own.conf.get(name, None) != value:
            try:
                own.conf.set(name, value)
            except AnalysisException:  # one of the application's own settings, which no session can change
                if name in settings:
                    raise
    return own


# Most MB that a task reads of stored files, that it gets from a shuffle, and that it gets where keys are uneven.
TASK_MB = {
    "spark.sql.files.maxPartitionBytes": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 128,
}
STORED_MB_PER_SHUFFLE_PARTITION = 8

# The same for checks of uploads: their lines are text, and are sorted for several joins in one task.
UPLOAD_TASK_MB = TASK_MB | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 4}


def with_small_tasks(spark: SparkSession, stored_bytes: int, task_mb: dict[str, int] = TASK_MB) -> SparkSession:
    """A session like ``spark`` whose tasks take few rows each, for tables with ``stored_bytes`` in the largest.

    A stored claim takes about ten bytes, and ten to twenty times that while it is
    sorted or grouped, so Spark's usual shares of 64 and 128 MB would need gigabytes a
    task. Smaller shares that the session has already are kept.
    """
    settings = {}
    for name, most in task_mb.items():
        size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
        if size > most << 20:
            settings[name] = f"{most}m"
    partitions = math.ceil(stored_bytes / (STORED_MB_PER_SHUFFLE_PARTITION << 20))
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if partitions > int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        settings[initial] = str(partitions)
    return session_with(spark, settings) if settings else spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so it
    must be a folder every executor and the driver can reach (HDFS, S3,
    a shared volume). The session decides; nothing here invents one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example --conf spark.checkpoint.dir=s3a://bucket/pantry)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/pantry-{purpose}-{uuid.uuid4().hex}"


TARGET_SHUFFLE_PARTITION_BYTES = 128 * 1024 * 1024


def table_bytes(spark: SparkSession, location: str) -> int:
    """Stored size of a file or folder, from the file system's metadata (no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def size_shuffle_partitions(spark: SparkSession, path: str, target_bytes: int = TARGET_SHUFFLE_PARTITION_BYTES) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of the claims table, unless set explicitly.

    The largest shuffles move a few claim columns, so one partition per
    ``target_bytes`` of stored claims keeps every shuffle partition near
    or below that size; AQE coalesces the partitions of smaller stages.
    Never goes below twice the default parallelism. Returns the value in
    effect.
    """
    conf = spark.sparkContext.getConf()
    if conf.contains("spark.sql.shuffle.partitions"):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    claims = table_bytes(spark, f"{path.rstrip('/')}/claims.parquet")
    partitions = partitions_for_bytes(claims, spark.sparkContext.defaultParallelism, target_bytes)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions


def partitions_for_bytes(total_bytes: int, parallelism: int, target_bytes: int = TARGET_SHUFFLE_PARTITION_BYTES) -> int:
    """One partition per ``target_bytes``, at least twice the parallelism."""
    return max(2 * parallelism, math.ceil(total_bytes / target_bytes))
