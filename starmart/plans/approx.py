"""Approximate answers with stated error bounds, for questions where an exact answer would
cost more than it is worth at scale: distinct buyers per month, order-value quantiles per
state, and the best-selling products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import line_revenue
from starmart.operators import top_k
from starmart.plans.sql import with_tables
from starmart.plans.warehouse import Warehouse

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
TOP_PRODUCTS = 20


def approx_distinct_customers_by_month(wh: Warehouse, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying persons per (year, month) of calendar facts.

    HyperLogLog++ with relative standard deviation ``rsd``: a fixed-size sketch per month that
    merges across partitions, exact-looking for small counts (sparse representation).
    """
    f = wh.calendar_facts("sales")
    return f.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate")
    )


def order_values(wh: Warehouse) -> DataFrame:
    """Value (price plus freight over its lines) and person of every delivered order."""
    return wh.sales().groupBy("order_id", "customer_id").agg(
        F.sum(line_revenue()).cast("double").alias("value")
    )


def approx_order_value_quantiles_by_state(
    wh: Warehouse, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact order count and approximate 50th, 90th and 99th percentile of order value per
    buyer state (the person's dim_customer state), over all delivered orders.

    ``percentile_approx`` merges bounded quantile summaries, returns values that occur, and
    has a rank error of about 1 / ``accuracy`` of the state's orders.
    """
    v = order_values(wh).join(wh.dim_customer().select("customer_id", "state"), "customer_id")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "state", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(wh: Warehouse, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products with the most delivered lines (any date, unknown products too).

    The counts are exact, so they meet any count-error bound: a grouped count combines lines
    on the map side (one row per product and input partition crosses the network, however
    skewed popularity is), and the top-k keeps at most ``k`` rows per partition.
    """
    counts = wh.sales().groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return top_k(counts, [F.desc("lines_estimate"), F.asc("product_id")], k)


# Reference SQL for approx_top_products, whose counts are exact (ties by product_id).
APPROX_TOP_PRODUCTS_SQL = with_tables("fact_sales") + """
SELECT product_id, COUNT(*) AS lines_estimate FROM fact_sales
GROUP BY product_id ORDER BY lines_estimate DESC, product_id LIMIT 20
"""
