"""Number parsing for sizes that the product export stores as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, digits with an optional point (or a point then digits),
# an optional exponent, optional white space. Group 1 is the number without the white space.
NUMBER_PATTERN = r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def is_number(c: Column) -> Column:
    """True when the text is a plain decimal number as described by NUMBER_PATTERN."""
    return c.rlike(NUMBER_PATTERN)


def number_or_zero(c: Column) -> Column:
    """The number written in the text, or 0.0 when it is missing or not a plain number.

    ``'300.0'`` gives 300.0, ``' 12 '`` gives 12.0 and ``'1e3'`` gives 1000.0, while ``'abc'``,
    ``'1,5'``, ``'inf'``, ``'7kg'`` and ``''`` give 0.0. The pattern is checked before the cast,
    so the cast never fails under ANSI mode and never accepts forms such as ``NaN`` or ``2f``.
    """
    return F.when(is_number(c), F.regexp_extract(c, NUMBER_PATTERN, 1).cast("double")).otherwise(
        F.lit(0.0)
    )
