"""Text normalisation for fuzzy matching of records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case (Unicode)."""
    collapsed = F.regexp_replace(text, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)
