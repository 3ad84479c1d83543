"""Reusable DataFrame operators that Spark does not ship as one call."""

from pantry.operators.topk import dense_rank_desc, top_n, top_with_ties
from pantry.operators.lookups import flag_known
from pantry.operators.positions import global_position

__all__ = ["dense_rank_desc", "flag_known", "top_n", "top_with_ties", "global_position"]
