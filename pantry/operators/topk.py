"""Top-with-ties, top-n and dense ranking over aggregated groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(groups: DataFrame, value: str, threshold: DataFrame | None = None) -> DataFrame:
    """Rows of ``groups`` whose ``value`` equals the greatest value.

    ``threshold`` is an optional other aggregate (one numeric column) whose
    maximum is the bar; by default the bar is the maximum of ``groups``
    itself. The bar is an uncorrelated scalar subquery: Catalyst runs it
    once and reuses the shared aggregate's shuffle. NULL values never
    qualify, and an all-NULL bar keeps nothing.
    """
    source = groups if threshold is None else threshold
    col = value if threshold is None else threshold.columns[0]
    bar = source.select(F.max(col)).scalar()
    return groups.where(F.col(value) == bar)


def top_n(groups: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (TakeOrderedAndProject: a partial
    top-n per partition, then a final merge of at most n rows per task)."""
    return groups.orderBy(*order).limit(n)


def dense_rank_desc(groups: DataFrame, value: str, rank_col: str, partition: Sequence[str] = ()) -> DataFrame:
    """Dense rank of ``value``, highest first, optionally within ``partition``.

    Equal values share a rank, so the rank depends only on the set of
    distinct values. Those are ranked on their own (there are at most
    sqrt(2 * total) distinct counts when values are counts summing to
    total) and joined back on the value, so no window ever sees all groups.
    """
    keys = [*partition, value]
    distinct_values = groups.select(*keys).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    ranks = distinct_values.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], F.dense_rank().over(w).cast("bigint").alias(rank_col)
    )
    # Partition values may be NULL (a NULL location is a group), so match null-safely.
    cond = [groups[k].eqNullSafe(ranks[f"_r_{k}"]) for k in partition] + [groups[value] == ranks[f"_r_{value}"]]
    joined = groups.join(ranks, on=cond, how="left")
    return joined.drop(*[f"_r_{k}" for k in keys])
