"""Basket sizes: how many delivered orders have one, two, three or more lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import line_revenue, money_sum
from starmart.plans.sql import with_tables
from starmart.plans.warehouse import Warehouse


def basket_size_distribution(wh: Warehouse) -> DataFrame:
    """Orders and revenue per basket size over all delivered orders, any date.

    A basket's size is its number of distinct line numbers. Copies of an order or customer
    row repeat fact rows, so lines are first reduced to one per (order, line number), all of
    whose copies are identical; revenue counts each line once.
    """
    lines = wh.sales().select("order_id", "line_item_id", "price", "freight_value").distinct()
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("basket_size"), F.sum(line_revenue()).alias("_rev")
    )
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("_rev").alias("revenue")
    )


# Reference SQL.
BASKET_SIZE_DISTRIBUTION_SQL = with_tables("fact_sales") + """
, lines AS (SELECT DISTINCT order_id, line_item_id, price, freight_value FROM fact_sales),
per_order AS (
  SELECT order_id, CAST(COUNT(*) AS INTEGER) AS basket_size,
         SUM(CAST(price AS DECIMAL(18,4)) + CAST(freight_value AS DECIMAL(18,4))) AS rev
  FROM lines GROUP BY order_id)
SELECT basket_size, COUNT(*) AS orders, CAST(SUM(rev) AS DOUBLE) AS revenue
FROM per_order GROUP BY basket_size
"""
