"""Measures with the reports' rounding rules: whole-number percentages, half-away-from-zero means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_2 = "decimal(20,2)"


def floor_percent(part: Column, whole: Column) -> Column:
    """floor(100 * part / whole) as decimal(20,2), computed exactly.

    The percentages divide whole counts, so they truncate and always end
    in .00. The remainder is subtracted first so the division is exact.
    """
    scaled = part.cast("decimal(38,0)") * 100
    whole_d = whole.cast("decimal(38,0)")
    return ((scaled - F.pmod(scaled, whole_d)) / whole_d).cast(DECIMAL_2)


def exact_avg(total: Column, count: Column) -> Column:
    """Exact mean total/count rounded half away from zero to two decimals.

    ``total`` is a sum of integers and ``count`` the number of non-null
    terms; NULL when count is 0. Decimal division keeps 18 fractional
    digits, so rounding is exact for any realistic group size.
    """
    mean = total.cast("decimal(20,0)") / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(mean, 2)).cast(DECIMAL_2)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when a and b differ, with NULL equal to NULL and unequal to text."""
    return ~a.eqNullSafe(b)
