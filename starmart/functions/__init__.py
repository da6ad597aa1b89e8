"""Column expressions shared by the table builds and reports.

All of them are compositions of built-in Spark SQL functions, so they stay inside whole-stage
code generation and run on the executors; none is a Python UDF.
"""

from starmart.functions.text import (
    MISSING_TOKENS,
    blank_to_null,
    capitalize_first,
    fill_missing,
    is_missing,
    title_case,
)
from starmart.functions.numbers import NUMBER_PATTERN, is_number, number_or_zero
from starmart.functions.money import MONEY, line_revenue, money, money_sum, money_total
from starmart.functions.dates import purchase_date, year_text, month_text

__all__ = [
    "MISSING_TOKENS",
    "blank_to_null",
    "capitalize_first",
    "fill_missing",
    "is_missing",
    "title_case",
    "NUMBER_PATTERN",
    "is_number",
    "number_or_zero",
    "MONEY",
    "line_revenue",
    "money",
    "money_sum",
    "money_total",
    "purchase_date",
    "year_text",
    "month_text",
]
