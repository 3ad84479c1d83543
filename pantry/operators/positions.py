"""Gap-free 1-based positions in a global sort order, fully distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..count in the order given, without a one-partition window.

    The frame is range-partitioned and sorted (the usual distributed sort)
    and each row is tagged with its partition index and its index within
    the partition. The tagged frame is checkpointed to the shared
    checkpoint folder so both of its readers see one fixed partitioning
    (and a lost executor cannot reshuffle it). A table of per-partition row
    counts, one row per partition and so bounded by the partition count,
    gives each partition its starting offset. Tied rows get adjacent
    positions in an unspecified order.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_rid", _ROW_BITS))
        .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), on="_part", how="inner").withColumn(
        name, (F.col("_offset") + F.col("_idx") + 1).cast("bigint")
    )
    return positioned.drop("_rid", "_part", "_idx", "_offset")
