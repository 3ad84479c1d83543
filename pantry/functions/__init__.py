"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""
from pantry.functions.measures import exact_avg, floor_percent, null_safe_differs
from pantry.functions.text import normalize_text

__all__ = [
    "exact_avg",
    "floor_percent",
    "null_safe_differs",
    "normalize_text",
]
