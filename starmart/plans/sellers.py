"""Seller reports: top sellers, revenue by seller state, flows between seller and buyer
states, and how concentrated revenue is among sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import line_revenue, money_sum
from starmart.operators import global_rank, top_k
from starmart.plans.reports import DEFAULT_YEAR, TOP_K
from starmart.plans.sql import CAL_SALES, REVENUE, with_tables
from starmart.plans.sql import money_sum as sql_sum
from starmart.plans.warehouse import Warehouse


def _per_seller(f: DataFrame, orders: bool = False) -> DataFrame:
    """Exact revenue (and optionally distinct orders) per seller.

    One seller can hold a large share of all lines; the aggregate combines them on the map
    side, so the shuffle carries one row per seller and input partition.
    """
    aggs = [F.sum(line_revenue()).alias("_rev")]
    if orders:
        aggs.append(F.count_distinct("order_id").alias("orders"))
    return f.groupBy("seller_id").agg(*aggs)


def top_sellers_by_revenue(wh: Warehouse, year: str = DEFAULT_YEAR, k: int = TOP_K) -> DataFrame:
    """The ``k`` sellers with most revenue in the year (ties by seller_id), with their state.

    The state is looked up for the ``k`` winners only; it is null for sellers missing from
    dim_seller.
    """
    per = _per_seller(wh.calendar_facts("sales", year), orders=True).select(
        "seller_id", F.col("_rev").cast("double").alias("revenue"), "orders"
    )
    best = top_k(per, [F.desc("revenue"), F.asc("seller_id")], k, rank_col="rank")
    states = wh.dim_seller().select("seller_id", F.col("state").alias("seller_state"))
    return best.join(states, "seller_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "seller_id", "seller_state", "revenue", "orders"
    )


def revenue_by_seller_state(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """Revenue and number of sellers per seller state in the year; unknown sellers drop out."""
    per = _per_seller(wh.calendar_facts("sales", year))
    return (
        per.join(wh.dim_seller().select("seller_id", "state"), "seller_id")
        .groupBy("state")
        .agg(money_sum("_rev").alias("total_sales"), F.count(F.lit(1)).alias("sellers"))
    )


def seller_customer_state_flows(wh: Warehouse, year: str = DEFAULT_YEAR) -> DataFrame:
    """Revenue and lines from each seller state to each buyer state in the year.

    Lines are summed per (seller, person) first, so neither a dominant seller nor a shared
    guest person skews the two dimension joins.
    """
    f = wh.calendar_facts("sales", year)
    per = f.groupBy("seller_id", "customer_id").agg(
        F.sum(line_revenue()).alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    s = wh.dim_seller().select("seller_id", F.col("state").alias("seller_state"))
    c = wh.dim_customer().select("customer_id", F.col("state").alias("customer_state"))
    return (
        per.join(s, "seller_id").join(c, "customer_id")
        .groupBy("seller_state", "customer_state")
        .agg(money_sum("_rev").alias("revenue"), F.sum("_n").alias("lines"))
    )


def seller_revenue_concentration(wh: Warehouse) -> DataFrame:
    """Every seller's revenue rank, revenue share and cumulative share over the calendar.

    Ranking all sellers needs a global order; :func:`global_rank` gets it from a distributed
    sort instead of an unpartitioned window, so no task holds every seller. Running and
    grand totals are exact decimals, so the last cumulative share is exactly 1.
    """
    per = _per_seller(wh.calendar_facts("sales"))
    ranked = global_rank(
        per, [F.desc("_rev"), F.asc("seller_id")], "rank", running={"_cum": "_rev"}, totals=True
    )
    total = F.col("_total__cum").cast("double")
    return ranked.select(
        "seller_id",
        "rank",
        F.col("_rev").cast("double").alias("revenue"),
        F.try_divide(F.col("_rev").cast("double"), total).alias("share"),
        F.try_divide(F.col("_cum").cast("double"), total).alias("cumulative_share"),
    )


# Reference SQL.
TOP_SELLERS_BY_REVENUE_SQL = with_tables("fact_sales", "dim_date", "dim_seller") + f"""
, per AS (SELECT f.seller_id, {sql_sum(REVENUE)} AS revenue, COUNT(DISTINCT f.order_id) AS orders
          FROM {CAL_SALES} WHERE d.year = '2018' GROUP BY f.seller_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, per.seller_id) AS INTEGER) AS rank,
       per.seller_id, s.state AS seller_state, revenue, orders
FROM per LEFT JOIN dim_seller s ON per.seller_id = s.seller_id
ORDER BY revenue DESC, per.seller_id LIMIT 10
"""

REVENUE_BY_SELLER_STATE_SQL = with_tables("fact_sales", "dim_date", "dim_seller") + f"""
SELECT s.state, {sql_sum(REVENUE)} AS total_sales, COUNT(DISTINCT f.seller_id) AS sellers
FROM {CAL_SALES} JOIN dim_seller s ON f.seller_id = s.seller_id
WHERE d.year = '2018' GROUP BY s.state
"""

SELLER_CUSTOMER_STATE_FLOWS_SQL = with_tables(
    "fact_sales", "dim_date", "dim_seller", "dim_customer"
) + f"""
SELECT s.state AS seller_state, c.state AS customer_state, {sql_sum(REVENUE)} AS revenue,
       COUNT(*) AS lines
FROM {CAL_SALES} JOIN dim_seller s ON f.seller_id = s.seller_id
JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE d.year = '2018' GROUP BY s.state, c.state
"""

SELLER_REVENUE_CONCENTRATION_SQL = with_tables("fact_sales", "dim_date") + f"""
, per AS (SELECT f.seller_id, SUM({REVENUE}) AS rev FROM {CAL_SALES} GROUP BY f.seller_id)
SELECT seller_id,
       CAST(row_number() OVER (ORDER BY rev DESC, seller_id) AS INTEGER) AS rank,
       CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER () AS DOUBLE) AS share,
       CAST(SUM(rev) OVER (ORDER BY rev DESC, seller_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / CAST(SUM(rev) OVER () AS DOUBLE) AS cumulative_share
FROM per
"""


def seller_scorecard(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month ('yyyy-MM') of calendar facts: revenue, lines and
    distinct orders, and for those orders that have a delivery date (from the raw
    ``orders``, copies counted once) how many were delivered, how many late, the late rate
    and the mean days from purchase to delivery. Months without dated deliveries show 0
    delivered and null rate and days.

    Sales and deliveries are both aggregated per (seller, month) before they meet, so a
    dominant seller is combined on the map side.
    """
    from starmart.functions import month_text
    from starmart.plans.delivery import delivered_with_dates

    f = wh.calendar_facts("sales").withColumn("month", month_text("date_key"))
    sales = f.groupBy("seller_id", "month").agg(
        money_sum(line_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )
    pairs = f.select("seller_id", "month", "order_id").distinct()
    dated = delivered_with_dates(orders).select("order_id", "late", "seconds")
    deliveries = pairs.join(dated, "order_id").groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("_d"), F.sum("late").alias("_l"), F.sum("seconds").alias("_s")
    )
    delivered = F.coalesce(F.col("_d"), F.lit(0)).cast("bigint")
    return sales.join(deliveries, ["seller_id", "month"], "left").select(
        "seller_id", "month", "revenue", "lines", "orders",
        delivered.alias("delivered"),
        F.coalesce(F.col("_l"), F.lit(0)).cast("bigint").alias("late"),
        (F.col("_l") / F.col("_d")).alias("late_rate"),
        (F.col("_s") / (F.col("_d") * 86400.0)).alias("avg_delivery_days"),
    )


SELLER_SCORECARD_SQL = with_tables("fact_sales", "dim_date") + f"""
, f AS (SELECT f.*, strftime(f.date_key, '%Y-%m') AS month FROM {CAL_SALES}),
sales AS (SELECT seller_id, month, {sql_sum(REVENUE)} AS revenue, COUNT(*) AS lines,
                 COUNT(DISTINCT order_id) AS orders FROM f GROUP BY seller_id, month),
dated AS (SELECT DISTINCT order_id,
                 CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late,
                 date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS seconds
          FROM purchase_orders
          WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
deliveries AS (SELECT p.seller_id, p.month, COUNT(*) AS d, SUM(dated.late) AS l, SUM(dated.seconds) AS s
               FROM (SELECT DISTINCT seller_id, month, order_id FROM f) p JOIN dated USING (order_id)
               GROUP BY p.seller_id, p.month)
SELECT sales.seller_id, sales.month, revenue, lines, orders, COALESCE(d, 0) AS delivered,
       COALESCE(l, 0) AS late, l / d AS late_rate, s / (d * 86400.0) AS avg_delivery_days
FROM sales LEFT JOIN deliveries USING (seller_id, month)
"""
