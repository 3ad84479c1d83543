"""Existence flags against a key table, looking up only the keys in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_known(df: DataFrame, column: str, keys: DataFrame, flag: str, wanted: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: does the non-NULL ``df[column]`` occur among ``keys`` (one column)?

    Only the keys the frame mentions are looked up: the key table is
    semi-joined with the distinct wanted values first (Spark broadcasts
    that side when its measured size allows), then the small result is
    joined back. A value repeated on many rows of ``df`` meets one key row,
    and AQE splits the hot partition of that join. Pass the frame that ``df``
    was built from as ``wanted`` when ``df`` has joins of its own: the wanted
    values then come from there, and those joins aren't run again for them.
    The keys found are dealt out once more, so that no task has to hold both
    the search among all keys and the join with the frame.
    """
    wanted = (df if wanted is None else wanted).select(column).where(F.col(column).isNotNull()).distinct()
    found = keys.toDF(column).join(wanted, on=column, how="left_semi").hint("rebalance").distinct().withColumn(flag, F.lit(True))
    return df.join(found, on=column, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
