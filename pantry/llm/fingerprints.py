"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash that lies below a fixed fraction of the
hash range, so its size follows the text's and two sketches of very
unequal texts can still be compared or merged: each is complete below the
threshold. A text with no hash there keeps its smallest one, so only texts without words have
an empty sketch.

All of it is DataFrame functions. A sketch is an array column: its hashes in
ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
FRACTION = 4  # one hash in four is kept
_TOP = -(1 << 63) + (1 << 64) // FRACTION


def _keep(hashes: Column) -> Column:
    """The hashes below the threshold, or the smallest one if there is none; in order, once each."""
    smallest = F.array_min(hashes)
    below = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < F.lit(_TOP))))
    return F.when(smallest < F.lit(_TOP), below).otherwise(F.array_compact(F.array(smallest)))


def add_fingerprint(rows: DataFrame, text: str, name: str, shingle: int = SHINGLE) -> DataFrame:
    """``rows`` with the sketch of the text column ``text`` as column ``name``.

    A shingle is ``shingle`` words in a row; a text with fewer words is one
    shingle, and an empty or null text has an empty sketch. Equal texts have
    equal sketches, and repeated shingles count once.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\x09-\\x0D]+"), lambda w: w != "")
    hashed = rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    count = F.greatest(F.size("_words") - (shingle - 1), F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice("_words", i, shingle)))
    hashed = hashed.withColumn("_runs", F.when(F.size("_words") > 0, runs).otherwise(F.array().cast("array<bigint>")))
    return hashed.withColumn(name, _keep(F.col("_runs"))).drop("_words", "_runs")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of either text that both have (0 to 1)."""
    both = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(0.0))).cast("double")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too, whatever the sizes of the two texts."""
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(a)), F.lit(0.0))).cast("double")


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts taken together, from their sketches."""
    return _keep(F.concat(a, b))


def to_text(sketch: Column) -> Column:
    """A sketch as text: the hashes in hexadecimal."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")
