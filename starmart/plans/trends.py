"""Revenue over time: all years at once, quarters, weekdays, weekends, order value, running
and rolling totals, and growth against the previous month or year.

All of these read calendar facts: fact rows whose date_key is a calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import line_revenue, money_sum
from starmart.plans.reports import DEFAULT_YEAR
from starmart.plans.sql import CAL_SALES, REVENUE, with_tables
from starmart.plans.sql import money_sum as sql_sum
from starmart.plans.warehouse import Warehouse

ROLLING_DAYS = 7


def yearly_kpis_all_years(wh: Warehouse) -> DataFrame:
    """yearly_kpis for every calendar year at once; years without sales give 0.0, 0, 0."""
    f = wh.calendar_facts("sales")
    per_year = f.groupBy("year").agg(
        money_sum(line_revenue()).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    years = wh.dim_date().select("year").distinct()
    return years.join(per_year, "year", "left").select(
        "year",
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
    )


def monthly_revenue_all_years(wh: Warehouse) -> DataFrame:
    """Revenue and distinct orders per (year, month) with sales, for a multi-year trend."""
    f = wh.calendar_facts("sales")
    return f.groupBy("year", "month").agg(
        money_sum(line_revenue()).alias("revenue"), F.count_distinct("order_id").alias("orders")
    )


def quarterly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue, distinct orders and distinct buyers per (year, quarter) with sales."""
    f = wh.calendar_facts("sales")
    return f.groupBy("year", "quarter").agg(
        money_sum(line_revenue()).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def revenue_by_weekday(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """Revenue, lines and distinct orders per weekday of purchase in one year."""
    f = wh.calendar_facts("sales", year)
    return f.groupBy("day_name").agg(
        money_sum(line_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def weekend_revenue_split(wh: Warehouse) -> DataFrame:
    """Revenue and distinct orders on weekend (1) versus weekday (0) purchase dates, per year."""
    f = wh.calendar_facts("sales")
    return f.groupBy("year", "is_weekend").agg(
        money_sum(line_revenue()).alias("revenue"), F.count_distinct("order_id").alias("orders")
    )


def average_order_value_by_month(wh: Warehouse) -> DataFrame:
    """Revenue, distinct orders and revenue per order for each (year, month) with sales."""
    m = monthly_revenue_all_years(wh)
    return m.withColumn("avg_order_value", F.col("revenue") / F.col("orders"))


def _daily(wh: Warehouse) -> DataFrame:
    """Exact (decimal) revenue per calendar day with sales, with the day's year."""
    f = wh.calendar_facts("sales")
    return f.groupBy("date_key", "year").agg(F.sum(line_revenue()).alias("_rev"))


def cumulative_revenue_by_year(wh: Warehouse) -> DataFrame:
    """Daily revenue and year-to-date revenue at each purchase day with sales.

    The running sum is a window per calendar year, so no window partition holds more than
    366 rows however large the data.
    """
    d = _daily(wh)
    ytd = Window.partitionBy("year").orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return d.select(
        "date_key",
        F.col("_rev").cast("double").alias("daily_revenue"),
        F.sum("_rev").over(ytd).cast("double").alias("ytd_revenue"),
    )


def rolling_7day_revenue(wh: Warehouse, days: int = ROLLING_DAYS) -> DataFrame:
    """Daily revenue and the revenue of the ``days`` calendar days ending at each sales day.

    Each day's revenue is sent to the ``days`` days it counts for and summed per target day,
    so the trailing sum is an ordinary grouped aggregate: no ordered window over all days and
    no range join. Days without sales add nothing; only days with sales are reported.
    """
    d = _daily(wh).select("date_key", "_rev")
    spread = d.select(
        "date_key", "_rev", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k")
    ).select(F.date_add("date_key", F.col("_k")).alias("date_key"), "_rev")
    trailing = spread.groupBy("date_key").agg(F.sum("_rev").alias("_r7"))
    return d.join(trailing, "date_key").select(
        "date_key",
        F.col("_rev").cast("double").alias("daily_revenue"),
        F.col("_r7").cast("double").alias("revenue_7d"),
    )


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year).cast("int") * 12 + F.col(month) - 1


def month_over_month_growth(wh: Warehouse) -> DataFrame:
    """Monthly revenue against the immediately preceding calendar month (null if absent)."""
    m = monthly_revenue_all_years(wh).select("year", "month", "revenue")
    prev = m.select((_month_index() + 1).alias("_idx"), F.col("revenue").alias("prev_revenue"))
    return (
        m.withColumn("_idx", _month_index())
        .join(prev, "_idx", "left")
        .select(
            "year", "month", "revenue", "prev_revenue",
            (F.try_divide(F.col("revenue"), F.col("prev_revenue")) - 1).alias("growth"),
        )
    )


def year_over_year_growth_by_month(wh: Warehouse) -> DataFrame:
    """Monthly revenue against the same month of the previous year (null if absent)."""
    m = monthly_revenue_all_years(wh).select("year", "month", "revenue")
    prev = m.select(
        (F.col("year").cast("int") + 1).cast("string").alias("year"),
        "month",
        F.col("revenue").alias("prev_year_revenue"),
    )
    return m.join(prev, ["year", "month"], "left").select(
        "year", "month", "revenue", "prev_year_revenue",
        (F.try_divide(F.col("revenue"), F.col("prev_year_revenue")) - 1).alias("growth"),
    )


# Reference SQL.
YEARLY_KPIS_ALL_YEARS_SQL = with_tables("fact_sales", "dim_date") + f"""
, k AS (SELECT d.year, {sql_sum(REVENUE)} AS rev, COUNT(DISTINCT f.order_id) AS o,
               COUNT(DISTINCT f.customer_id) AS c FROM {CAL_SALES} GROUP BY d.year)
SELECT y.year, COALESCE(k.rev, 0.0) AS total_revenue, COALESCE(k.o, 0) AS total_orders,
       COALESCE(k.c, 0) AS total_customers
FROM (SELECT DISTINCT year FROM dim_date) y LEFT JOIN k ON y.year = k.year
"""

MONTHLY_REVENUE_ALL_YEARS_SQL = with_tables("fact_sales", "dim_date") + f"""
SELECT d.year, d.month, {sql_sum(REVENUE)} AS revenue, COUNT(DISTINCT f.order_id) AS orders
FROM {CAL_SALES} GROUP BY d.year, d.month
"""

QUARTERLY_REVENUE_SQL = with_tables("fact_sales", "dim_date") + f"""
SELECT d.year, d.quarter, {sql_sum(REVENUE)} AS revenue, COUNT(DISTINCT f.order_id) AS orders,
       COUNT(DISTINCT f.customer_id) AS customers
FROM {CAL_SALES} GROUP BY d.year, d.quarter
"""

REVENUE_BY_WEEKDAY_SQL = with_tables("fact_sales", "dim_date") + f"""
SELECT d.day_name, {sql_sum(REVENUE)} AS revenue, COUNT(*) AS lines,
       COUNT(DISTINCT f.order_id) AS orders
FROM {CAL_SALES} WHERE d.year = '2018' GROUP BY d.day_name
"""

WEEKEND_REVENUE_SPLIT_SQL = with_tables("fact_sales", "dim_date") + f"""
SELECT d.year, d.is_weekend, {sql_sum(REVENUE)} AS revenue, COUNT(DISTINCT f.order_id) AS orders
FROM {CAL_SALES} GROUP BY d.year, d.is_weekend
"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = with_tables("fact_sales", "dim_date") + f"""
SELECT year, month, revenue, orders, revenue / orders AS avg_order_value FROM (
  SELECT d.year, d.month, {sql_sum(REVENUE)} AS revenue, COUNT(DISTINCT f.order_id) AS orders
  FROM {CAL_SALES} GROUP BY d.year, d.month)
"""

CUMULATIVE_REVENUE_BY_YEAR_SQL = with_tables("fact_sales", "dim_date") + f"""
, daily AS (SELECT f.date_key, d.year, SUM({REVENUE}) AS rev FROM {CAL_SALES}
            GROUP BY f.date_key, d.year)
SELECT date_key, CAST(rev AS DOUBLE) AS daily_revenue,
       CAST(SUM(rev) OVER (PARTITION BY year ORDER BY date_key
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd_revenue
FROM daily
"""

ROLLING_7DAY_REVENUE_SQL = with_tables("fact_sales", "dim_date") + f"""
, daily AS (SELECT f.date_key, SUM({REVENUE}) AS rev FROM {CAL_SALES} GROUP BY f.date_key)
SELECT a.date_key, CAST(a.rev AS DOUBLE) AS daily_revenue, CAST(SUM(b.rev) AS DOUBLE) AS revenue_7d
FROM daily a JOIN daily b ON b.date_key BETWEEN a.date_key - INTERVAL 6 DAY AND a.date_key
GROUP BY a.date_key, a.rev
"""

_MONTHLY = f"""
, m AS (SELECT d.year, d.month, {sql_sum(REVENUE)} AS revenue FROM {CAL_SALES}
        GROUP BY d.year, d.month)
"""

MONTH_OVER_MONTH_GROWTH_SQL = with_tables("fact_sales", "dim_date") + _MONTHLY + """
SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE a.revenue / b.revenue - 1 END AS growth
FROM m a LEFT JOIN m b
  ON CAST(b.year AS INTEGER) * 12 + b.month = CAST(a.year AS INTEGER) * 12 + a.month - 1
"""

YEAR_OVER_YEAR_GROWTH_BY_MONTH_SQL = with_tables("fact_sales", "dim_date") + _MONTHLY + """
SELECT a.year, a.month, a.revenue, b.revenue AS prev_year_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE a.revenue / b.revenue - 1 END AS growth
FROM m a LEFT JOIN m b ON CAST(b.year AS INTEGER) = CAST(a.year AS INTEGER) - 1 AND b.month = a.month
"""
