"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase_date(ts: Column | str = "order_purchase_timestamp") -> Column:
    """Calendar date of a time-zone-free timestamp; the session time zone plays no part."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("date")


def year_text(d: Column | str) -> Column:
    """Four-digit year as text, as the calendar stores it."""
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d).cast("string")


def month_text(d: Column | str) -> Column:
    """Year and month as 'yyyy-MM'."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "yyyy-MM")
