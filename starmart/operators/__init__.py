"""Reusable DataFrame operators that Spark has no single call for."""

from starmart.operators.dedup import keep_last
from starmart.operators.calendar import date_spine
from starmart.operators.ranking import global_rank, share_of_total, top_k
from starmart.operators.sequence import neighbours

__all__ = ["keep_last", "date_spine", "global_rank", "neighbours", "share_of_total", "top_k"]
