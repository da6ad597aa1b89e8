"""Building blocks of the reference SQL (DuckDB dialect) that tests compare queries with.

Each report's reference SQL reads the raw tables (registered as views under their own names)
and rebuilds the warehouse tables it needs as common table expressions.
"""

from __future__ import annotations

from starmart.plans.dimensions import (
    DIM_CUSTOMER_SQL,
    DIM_DATE_SQL,
    DIM_PRODUCT_SQL,
    DIM_SELLER_SQL,
)
from starmart.plans.facts import FACT_PAYMENTS_SQL, FACT_SALES_SQL

TABLE_SQL = {
    "dim_date": DIM_DATE_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_seller": DIM_SELLER_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_payments": FACT_PAYMENTS_SQL,
}

# Exact money: each amount as DECIMAL(18,4), summed, the total back to DOUBLE.
REVENUE = "CAST(f.price AS DECIMAL(18,4)) + CAST(f.freight_value AS DECIMAL(18,4))"


def money_sum(expr: str) -> str:
    return f"CAST(SUM({expr}) AS DOUBLE)"


def with_tables(*names: str, extra: str = "") -> str:
    """A WITH clause defining the named warehouse tables (plus ``extra`` CTE text)."""
    parts = [f"{n} AS ({TABLE_SQL[n]})" for n in names]
    if extra:
        parts.append(extra)
    return "WITH " + ",\n".join(parts) + "\n"


# Calendar facts: fact rows whose date_key is a calendar day, with the calendar attributes.
CAL_SALES = "fact_sales f JOIN dim_date d ON f.date_key = d.date_key"
CAL_PAYMENTS = "fact_payments f JOIN dim_date d ON f.date_key = d.date_key"
