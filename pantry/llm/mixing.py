"""Mixing sources to target weights by temperature.

A source with token share p gets a weight in proportion to p ** exponent:
1 keeps the natural mix, 0 weighs all sources alike. The exponent is found
by bisection, so that the mix reaches a target entropy or repeats its
scarcest source no more often than a limit allows.

The weights become a schedule of blocks. Each pass over a source is a
permutation of its documents by hash, the last pass stops where the
source's token budget ends, and the passes of all sources are laid over
the same blocks, so every block holds the sources in the target weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.session import checkpoint_root

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1 << 20
_POINTS = 15  # exponents tried at once: four halvings
_PASSES = 6
_BINS = 4096
_BROADCAST_SOURCES = 100_000  # a row is under 100 bytes and a source's name


def _source(column: str = "source") -> Column:
    """A null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def _place(repeat: Column | int, seed: int) -> Column:
    """Where a document stands in one pass over its source: 0 to 2**52 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(repeat) if isinstance(repeat, int) else repeat, "_key"), 12)


def solve_exponent(totals: DataFrame, fits: Callable[[float, float], bool]) -> float:
    """The smallest exponent from 0 to 1 whose mix fits; 1 if only the natural mix does.

    ``totals`` has a row for each source with its tokens. ``fits`` gets the
    entropy in nats and how often the scarcest source is repeated when the
    largest is used once. Both fall as the exponent rises.
    """
    p = F.log(F.col("tokens") / (totals.agg(F.max("tokens")).first()[0] or 1))
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / (_POINTS + 1) for i in range(_POINTS + 1)]
        row = totals.where("tokens > 0").agg(*[
            F.struct(F.sum(F.exp(p * a)).alias("z"), F.sum(F.exp(p * a) * p * a).alias("s"), F.max(F.exp(p * (a - 1))).alias("r")) for a in tried
        ]).first()
        fit = [x.z is None or fits(math.log(x.z) - x.s / x.z, x.r) for x in row]
        first = fit.index(True) if True in fit else len(tried)
        if first == 0:
            return low
        low, high = tried[first - 1], (tried[first] if first < len(tried) else high)
    return high


def mix(
    docs: DataFrame,
    max_repeats: float | None = MAX_REPEATS,
    target_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with each document as often as the mix uses it.

    Adds n_tokens (words), repeat (0 for the first use), block and place
    (order within the whole schedule, from 0 up to 1). The exponent is the
    smallest that keeps the entropy at or under ``target_entropy`` and the
    repeats at or under ``max_repeats``. ``budget`` is the number of tokens
    to schedule; without it the largest source is used exactly once, so
    every document appears. Null and empty texts have no tokens and are
    used once. Sources may be null; an empty table stays empty. The added
    columns replace those of the same names.
    """
    docs = docs.drop("n_tokens", "repeat", "block", "place")
    checkpoint_root(docs.sparkSession)
    keyed = docs.withColumns({
        "_source": _source(),
        "_key": F.xxhash64("doc_id", "text"),
        "n_tokens": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
    })
    counted = keyed.select("_source", "_key", "n_tokens").checkpoint()
    totals = counted.groupBy("_source").agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    exponent = solve_exponent(
        totals, lambda entropy, repeats: (target_entropy is None or entropy <= target_entropy) and (max_repeats is None or repeats <= max_repeats)
    )
    known = totals.where("tokens > 0").agg(
        F.count("*").alias("sources"), F.max("tokens").alias("largest"), F.sum(F.pow("tokens", F.lit(exponent))).alias("z")
    ).first()
    largest = known.largest or 1
    total = budget if budget is not None else largest / largest**exponent * (known.z or 1)
    uses = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent - 1)) * (total / (known.z or 1))).otherwise(1.0)
    uses = F.round(uses, 9)
    plan = totals.select("_source", "tokens", uses.alias("_uses"), F.floor(uses).cast("int").alias("_whole"))

    # The last, partial pass ends at a hash: first the bin where the budget runs out, then the document.
    placed = counted.join(plan, "_source").where("_uses > _whole").select(
        "_source", "n_tokens", ((F.col("_uses") - F.col("_whole")) * F.col("tokens")).alias("_budget"), _place(F.col("_whole"), seed).alias("_at")
    )
    binned = placed.withColumn("_bin", F.floor(F.col("_at") / ((1 << 52) // _BINS)))
    up_to = Window.partitionBy("_source").orderBy("_bin")
    bins = binned.groupBy("_source", "_bin").agg(F.sum("n_tokens").alias("_n"), F.first("_budget").alias("_budget"))
    last = bins.withColumn("_upto", F.sum("_n").over(up_to)).where("_upto > _budget").groupBy("_source").agg(
        F.min(F.struct("_bin", (F.col("_upto") - F.col("_n")).alias("_before"))).alias("_last")
    ).select("_source", "_last.*")
    inside = binned.join(last, ["_source", "_bin"]).withColumn("_upto", F.col("_before") + F.sum("n_tokens").over(Window.partitionBy("_source").orderBy("_at")))
    ends = inside.where("_upto > _budget").groupBy("_source").agg(F.min("_at").alias("_end"))
    plan = plan.join(ends, "_source", "left").select("_source", "_uses", "_whole", F.coalesce("_end", F.lit(1 << 52)).alias("_end")).checkpoint()

    if known.sources <= _BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    partial = (F.col("_uses") > F.col("_whole")) & (_place(F.col("_whole"), seed) < F.col("_end"))
    times = F.col("_whole") + partial.cast("int")
    used = keyed.join(plan, "_source").withColumn("_times", times).where("_times > 0")
    used = used.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    place = (F.col("repeat") + _place(F.col("repeat"), seed) / float(1 << 52)) / F.greatest("_uses", F.lit(1e-9))
    blocks = max(1, math.ceil(total / block_tokens))
    used = used.withColumn("place", F.least(place, F.lit(1 - 2**-53)))
    return used.select(*docs.columns, "n_tokens", "repeat", F.floor(F.col("place") * blocks).alias("block"), "place")


def mixing_schedule(spark: SparkSession, path: str) -> DataFrame:
    """The schedule of the corpus: which document stands in which block, and for the how manieth time."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", "n_tokens", "repeat", "block", "place")
