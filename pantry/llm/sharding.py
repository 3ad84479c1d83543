"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring, the keys are hashed onto the same
ring, and a key belongs to the next point clockwise. A shard takes no more
rows than its share; keys that find it full go on clockwise to the next
shard that has room. The loads are bounded as tightly as can be: in the end
any two shards differ by one row at most, while most keys stay where the
ring put them when the number of shards changes.

Rows are ranked around the ring by Spark's range-partitioned sort. Which
ranks overflow depends only on how many rows lie in each of ``CELLS`` equal
stretches of the ring, a table whose size the data can't change. The driver
walks around that table once; everything per row is a join with the result.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators.positions import global_position

CELLS = 1 << 16
SHARDS = 40
VIRTUAL_NODES = 128


def ring_points(spark: SparkSession, shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(last cell, shard) of each virtual node's stretch, clockwise. A shard's points don't depend on the others."""
    nodes = spark.range(shards * virtual_nodes).select((F.col("id") / virtual_nodes).cast("int").alias("shard"), (F.col("id") % virtual_nodes).alias("node"))
    placed = nodes.select(F.pmod(F.xxhash64(F.lit("ring point"), "shard", "node"), F.lit(CELLS)).cast("int").alias("cell"), "shard")
    return sorted((r.cell, r.shard) for r in placed.collect())


def fill(sizes: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int]]:
    """(from rank, to rank, shard) when stretches of ``sizes`` keys go to their owners or on clockwise.

    First each shard takes keys of its own stretches, clockwise, up to the
    whole part of its share. What is left over walks clockwise past all
    stretches and fills the room it finds. The remainder, fewer keys than
    shards, walks on with room for one more key in each shard.
    """
    share = sum(sizes) // shards
    room = [share] * shards
    taken: list[tuple[int, int, int]] = []
    left: list[list[tuple[int, int]]] = []
    start = 0
    for size, shard in zip(sizes, owners):
        n = min(size, room[shard])
        room[shard] -= n
        if n:
            taken.append((start, start + n, shard))
        left.append([(start + n, start + size)] if n < size else [])
        start += size
    walking: list[tuple[int, int]] = []
    for lap in range(4):
        if lap == 2:
            room = [r + 1 for r in room]
        for i, shard in enumerate(owners):
            if lap == 0:
                walking += left[i]
            while walking and room[shard]:
                low, high = walking.pop()
                n = min(high - low, room[shard])
                room[shard] -= n
                taken.append((low, low + n, shard))
                if low + n < high:
                    walking.append((low + n, high))
    return sorted(taken)


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with the columns shard (0 to shards - 1) and slot (0, 1, ... within the shard), in place of any of those names.

    Any columns may come along. Null keys share a place on the ring, and so
    do repeated keys; they are ranked one by one, so even a key with a third
    of all rows is spread over sort partitions and over shards. An empty
    table stays empty.
    """
    spark, rows = rows.sparkSession, rows.drop("shard", "slot")
    placed = rows.withColumns({
        "_cell": F.pmod(F.xxhash64(F.lit("key"), F.col(key)), F.lit(CELLS)).cast("int"),
        "_hash": F.xxhash64(F.col(key)),
        "_row": F.monotonically_increasing_id(),
    })
    ranked = global_position(placed, [F.col("_cell"), F.col("_hash"), F.col("_row")], "_rank")
    in_cell = dict.fromkeys(range(CELLS), 0) | {r[0]: r[1] for r in ranked.groupBy("_cell").count().collect()}
    before = [0, *accumulate(in_cell[c] for c in range(CELLS))]
    points = ring_points(spark, shards, virtual_nodes)
    ends = [before[cell + 1] for cell, _ in points]
    stretches = [(b - a, shard) for a, b, (_, shard) in zip([0, *ends], ends, points)]
    stretches.append((before[-1] - ends[-1], points[0][1]))  # past the last point: on to the first
    segments = fill([n for n, _ in stretches], [s for _, s in stretches], shards)
    used = [0] * shards
    plan: list[tuple[int, int, int, int, int]] = []
    for low, high, shard in segments:
        cell = bisect_left(before, low + 1) - 1
        while cell < CELLS and before[cell] < high:
            if in_cell[cell]:
                plan.append((cell, low, high, shard, used[shard]))
            cell += 1
        used[shard] += high - low
    table = spark.createDataFrame(plan, "_cell int, _low long, _high long, shard int, _base long")
    within = (F.col("_rank") > F.col("_low")) & (F.col("_rank") <= F.col("_high"))
    joined = ranked.join(F.broadcast(table), (ranked["_cell"] == table["_cell"]) & within)
    slot = (F.col("_base") + F.col("_rank") - 1 - F.col("_low")).alias("slot")
    return joined.select(*[ranked[c] for c in rows.columns], "shard", slot)


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document's shard and slot, with row counts that differ by one at most."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
