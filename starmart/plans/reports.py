"""The dashboard reports of one year: KPIs, monthly revenue, top categories, payment mix,
installments and revenue by buyer state, plus the payment-type and state shares.

Counted rows are always facts whose date_key is a calendar day of the chosen year; purchases
outside the calendar never count. Revenue is price plus freight, summed exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import line_revenue, money_sum, money_total
from starmart.operators import share_of_total, top_k
from starmart.plans.sql import CAL_PAYMENTS, CAL_SALES, REVENUE, with_tables
from starmart.plans.sql import money_sum as sql_sum
from starmart.plans.warehouse import Warehouse

DEFAULT_YEAR = "2018"
YEAR_CAP = "2018"
TOP_K = 10


def available_years(wh: Warehouse, cap: str = YEAR_CAP) -> DataFrame:
    """Calendar years up to ``cap`` (compared as text), newest first: the year picker."""
    return (
        wh.dim_date().where(F.col("year") <= F.lit(cap)).select("year").distinct()
        .orderBy(F.desc("year"))
    )


def yearly_kpis(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """One row: revenue, distinct delivered orders and distinct buying persons of the year.

    An empty year gives (0.0, 0, 0) rather than a null revenue.
    """
    f = wh.calendar_facts("sales", year)
    return f.agg(
        F.coalesce(money_sum(line_revenue()), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
    )


def monthly_revenue(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """Revenue per month of the year, ascending; months without sales are absent."""
    f = wh.calendar_facts("sales", year)
    return (
        f.groupBy("month").agg(money_sum(line_revenue()).alias("monthly_revenue"))
        .orderBy("month")
    )


def top_categories(wh: Warehouse, year: str = DEFAULT_YEAR, k: int = TOP_K) -> DataFrame:
    """The ``k`` English categories with the most sold lines in the year (a line count).

    Lines of products missing from dim_product drop out; 'Unknown' competes like any other
    category. Ties are broken by category name, also at the cutoff.
    """
    f = wh.calendar_facts("sales", year)
    per_product = f.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        per_product.join(wh.dim_product(), "product_id")
        .groupBy("category_name").agg(F.sum("n").alias("total_sales"))
    )
    return top_k(counts, [F.desc("total_sales"), F.asc("category_name")], k)


def payment_mix(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """Amount paid per payment type in the year, zero amounts and installments included."""
    f = wh.calendar_facts("payments", year)
    return f.groupBy("payment_type").agg(money_total("payment_value").alias("total_payment"))


def installment_profile(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """Distinct orders and amount paid per positive installment count, ascending.

    An order paid in two ways counts under each of its installment counts.
    """
    f = wh.calendar_facts("payments", year).where(F.col("payment_installments") > 0)
    return (
        f.groupBy("payment_installments")
        .agg(
            F.count_distinct("order_id").alias("num_orders"),
            money_total("payment_value").alias("total_value"),
        )
        .orderBy("payment_installments")
    )


def revenue_by_person(f: DataFrame) -> DataFrame:
    """Exact revenue per person (decimal), one row per customer_id.

    Aggregating before joining the person dimension means a person with a very large share
    of lines (a shared guest record) is combined on the map side and never skews the join.
    """
    return f.groupBy("customer_id").agg(F.sum(line_revenue()).alias("_rev"))


def revenue_by_state(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """Revenue per buyer state, each person's revenue going to their last-listed state."""
    per_person = revenue_by_person(wh.calendar_facts("sales", year))
    return (
        per_person.join(wh.dim_customer(), "customer_id")
        .groupBy("state").agg(money_sum("_rev").alias("total_sales"))
    )


def payment_share(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """payment_mix plus each type's share of the amount paid (null when the total is 0)."""
    return share_of_total(payment_mix(wh, year), "total_payment")


def state_share(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """revenue_by_state plus each state's share of revenue (null when the total is 0)."""
    return share_of_total(revenue_by_state(wh, year), "total_sales")


#: The dashboard's reports, each with the column that labels its rows (none: a single row).
DASHBOARD = (
    (yearly_kpis, None),
    (monthly_revenue, "month"),
    (top_categories, "category_name"),
    (payment_mix, "payment_type"),
    (installment_profile, "payment_installments"),
    (revenue_by_state, "state"),
)


def dashboard_reports(wh: Warehouse, cap: str = YEAR_CAP) -> DataFrame:
    """Every dashboard report of every calendar year up to ``cap``, one row per measure:
    year, report, label, measure, value.

    Over a stored warehouse each report reads only its year's folder of the facts.
    """
    parts = []
    for (year,) in available_years(wh, cap).collect():
        for report, label in DASHBOARD:
            rows = report(wh, year)
            measures = F.array(
                *(
                    F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in rows.columns
                    if c != label
                )
            )
            parts.append(
                rows.select(
                    F.lit(year).alias("year"),
                    F.lit(report.__name__).alias("report"),
                    (F.col(label).cast("string") if label else F.lit("")).alias("label"),
                    F.inline(measures),
                )
            )
    return reduce(DataFrame.union, parts)


# Reference SQL for the default parameters (year '2018', k 10).
YEARLY_KPIS_SQL = with_tables("fact_sales", "dim_date") + f"""
SELECT COALESCE({sql_sum(REVENUE)}, 0.0) AS total_revenue,
       COUNT(DISTINCT f.order_id) AS total_orders, COUNT(DISTINCT f.customer_id) AS total_customers
FROM {CAL_SALES} WHERE d.year = '2018'
"""

MONTHLY_REVENUE_SQL = with_tables("fact_sales", "dim_date") + f"""
SELECT d.month, {sql_sum(REVENUE)} AS monthly_revenue
FROM {CAL_SALES} WHERE d.year = '2018' GROUP BY d.month ORDER BY d.month
"""

TOP_CATEGORIES_SQL = with_tables("fact_sales", "dim_date", "dim_product") + f"""
SELECT p.category_name, COUNT(*) AS total_sales
FROM {CAL_SALES} JOIN dim_product p ON f.product_id = p.product_id
WHERE d.year = '2018' GROUP BY p.category_name ORDER BY total_sales DESC, p.category_name LIMIT 10
"""

PAYMENT_MIX_SQL = with_tables("fact_payments", "dim_date") + f"""
SELECT f.payment_type, {sql_sum('CAST(f.payment_value AS DECIMAL(18,4))')} AS total_payment
FROM {CAL_PAYMENTS} WHERE d.year = '2018' GROUP BY f.payment_type
"""

INSTALLMENT_PROFILE_SQL = with_tables("fact_payments", "dim_date") + f"""
SELECT f.payment_installments, COUNT(DISTINCT f.order_id) AS num_orders,
       {sql_sum('CAST(f.payment_value AS DECIMAL(18,4))')} AS total_value
FROM {CAL_PAYMENTS} WHERE d.year = '2018' AND f.payment_installments > 0
GROUP BY f.payment_installments ORDER BY f.payment_installments
"""

REVENUE_BY_STATE_SQL = with_tables("fact_sales", "dim_date", "dim_customer") + f"""
SELECT c.state, {sql_sum(REVENUE)} AS total_sales
FROM {CAL_SALES} JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE d.year = '2018' GROUP BY c.state
"""

PAYMENT_SHARE_SQL = with_tables("fact_payments", "dim_date") + f"""
, mix AS (
  SELECT f.payment_type, {sql_sum('CAST(f.payment_value AS DECIMAL(18,4))')} AS total_payment
  FROM {CAL_PAYMENTS} WHERE d.year = '2018' GROUP BY f.payment_type)
SELECT payment_type, total_payment,
       CASE WHEN SUM(total_payment) OVER () = 0 THEN NULL
            ELSE total_payment / SUM(total_payment) OVER () END AS share
FROM mix
"""

STATE_SHARE_SQL = with_tables("fact_sales", "dim_date", "dim_customer") + f"""
, rev AS (
  SELECT c.state, {sql_sum(REVENUE)} AS total_sales
  FROM {CAL_SALES} JOIN dim_customer c ON f.customer_id = c.customer_id
  WHERE d.year = '2018' GROUP BY c.state)
SELECT state, total_sales,
       CASE WHEN SUM(total_sales) OVER () = 0 THEN NULL
            ELSE total_sales / SUM(total_sales) OVER () END AS share
FROM rev
"""

_PAID = sql_sum("CAST(f.payment_value AS DECIMAL(18,4))")

DASHBOARD_REPORTS_SQL = with_tables(
    "fact_sales", "fact_payments", "dim_date", "dim_product", "dim_customer"
) + f"""
, kpis AS (
  SELECT d.year, COALESCE({sql_sum(REVENUE)}, 0.0) AS total_revenue,
         COUNT(DISTINCT f.order_id) AS total_orders, COUNT(DISTINCT f.customer_id) AS total_customers
  FROM dim_date d LEFT JOIN fact_sales f ON f.date_key = d.date_key GROUP BY d.year),
installments AS (
  SELECT d.year, CAST(f.payment_installments AS VARCHAR) AS label,
         COUNT(DISTINCT f.order_id) AS num_orders, {_PAID} AS total_value
  FROM {CAL_PAYMENTS} WHERE f.payment_installments > 0 GROUP BY d.year, f.payment_installments),
answers AS (
  SELECT year, 'yearly_kpis' AS report, '' AS label, 'total_revenue' AS measure, total_revenue AS value FROM kpis
  UNION ALL SELECT year, 'yearly_kpis', '', 'total_orders', total_orders FROM kpis
  UNION ALL SELECT year, 'yearly_kpis', '', 'total_customers', total_customers FROM kpis
  UNION ALL SELECT d.year, 'monthly_revenue', CAST(d.month AS VARCHAR), 'monthly_revenue', {sql_sum(REVENUE)}
    FROM {CAL_SALES} GROUP BY d.year, d.month
  UNION ALL (SELECT d.year, 'top_categories', p.category_name, 'total_sales', COUNT(*)
    FROM {CAL_SALES} JOIN dim_product p ON f.product_id = p.product_id GROUP BY d.year, p.category_name
    QUALIFY ROW_NUMBER() OVER (PARTITION BY d.year ORDER BY COUNT(*) DESC, p.category_name) <= 10)
  UNION ALL SELECT d.year, 'payment_mix', f.payment_type, 'total_payment', {_PAID}
    FROM {CAL_PAYMENTS} GROUP BY d.year, f.payment_type
  UNION ALL SELECT year, 'installment_profile', label, 'num_orders', num_orders FROM installments
  UNION ALL SELECT year, 'installment_profile', label, 'total_value', total_value FROM installments
  UNION ALL SELECT d.year, 'revenue_by_state', c.state, 'total_sales', {sql_sum(REVENUE)}
    FROM {CAL_SALES} JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY d.year, c.state)
SELECT year, report, label, measure, CAST(value AS DOUBLE) AS value FROM answers WHERE year <= '2018'
"""
