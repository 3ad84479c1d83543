"""Pairs of texts that are a few edits apart, found without comparing all with all.

One edit changes two of a text's pairs of neighbouring letters at most. So of
two texts that are ``edits`` apart, the longer one's pairs all occur in the
other but for 2 * edits. If each text looks only at its 2 * edits + 1 rarest
pairs, the two still meet in one of them. Rare pairs lead to few texts, so
few are compared letter by letter. Texts too short for this rule meet
under a mark of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _letter_pairs(text: str) -> Column:
    """The text's pairs of letters, its two ends included. Equal pairs are numbered, so the list is a set."""
    framed = F.concat(F.lit("\x02"), F.col(text), F.lit("\x03"))
    pairs = F.array_sort(F.transform(F.sequence(F.lit(1), F.length(framed) - 1), lambda i: F.substring(framed, i, F.lit(2))))
    return F.transform(pairs, lambda pair, i: F.concat(pair, (i + 1 - F.array_position(pairs, pair)).cast("string")))


def similar_texts(texts: DataFrame, group: str, edits: int) -> DataFrame:
    """(group, text_a, text_b, edits): different texts of one group that ``edits`` changes at most turn into each other.

    ``texts`` has the columns ``group`` and text; text_a is the smaller text. An edit adds,
    removes or replaces a character. Repeated rows count once, null texts never.
    """
    once = texts.select(group, "text").where(F.col("text").isNotNull()).distinct()
    pairs = once.select("text").distinct().select("text", F.explode(_letter_pairs("text")).alias("pair"))
    common = pairs.groupBy("pair").agg(F.count("*").alias("n"))
    rarest = pairs.join(common, "pair").groupBy("text").agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("_pairs"))
    marks = F.transform(F.slice("_pairs", 1, 2 * edits + 1), lambda p: p["pair"])
    short = F.size("_pairs") <= 2 * edits
    marks = F.when(short, F.concat(marks, F.array(F.lit("short")))).otherwise(marks)
    marked = once.join(rarest.select("text", F.explode(marks).alias("mark")), "text")
    a, b = (marked.select(group, "mark", F.col("text").alias(f"text_{x}")) for x in "ab")
    near = F.abs(F.length("text_a") - F.length("text_b")) <= edits
    met = a.join(b, [group, "mark"]).where(F.col("text_a") < F.col("text_b")).where(near).select(group, "text_a", "text_b").distinct()
    return met.withColumn("edits", F.levenshtein("text_a", "text_b", edits)).where("edits >= 0")
