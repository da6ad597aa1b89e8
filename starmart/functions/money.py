"""Exact money arithmetic.

Amounts are stored as doubles, but summing doubles gives results that depend on how rows are
split into partitions. Sums therefore cast each amount to DECIMAL(18,4), add exactly, and
cast the total back to double: the same input gives the same total on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)


def money(c: Column | str) -> Column:
    """An amount as an exact decimal. NaN and infinite amounts raise an error: as nulls they
    would vanish from sums."""
    c = F.col(c) if isinstance(c, str) else c
    broken = F.isnan(c) | (F.abs(c) == float("inf"))
    return F.when(broken, F.raise_error(F.lit("an amount is not a finite number"))).otherwise(c.cast(MONEY))


def line_revenue(price: str = "price", freight: str = "freight_value") -> Column:
    """What the buyer pays for a line: price plus freight, as an exact decimal."""
    return money(price) + money(freight)


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of decimal amounts, returned as double (null over no rows)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("double")


def money_total(c: Column | str) -> Column:
    """Aggregate: exact sum of double amounts, returned as double (null over no rows)."""
    return F.sum(money(c)).cast("double")
