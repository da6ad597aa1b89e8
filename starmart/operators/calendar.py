"""Day-grain calendar generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, in column ``date_key``.

    The size is fixed by the two dates (366 rows a year), not by any data.
    """
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"calendar end {e} is before its start {s}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
