"""Payment reports: voucher use per month, installment bands per type, and reconciliation
of payments against line totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import line_revenue, money, money_sum, money_total
from starmart.plans.facts import DELIVERED
from starmart.plans.sql import CAL_PAYMENTS, with_tables
from starmart.plans.warehouse import Warehouse

VOUCHER = "voucher"
RECONCILE_TOLERANCE = "0.01"


def voucher_usage_by_month(wh: Warehouse) -> DataFrame:
    """Per (year, month): delivered orders, orders paid partly by voucher, voucher amount and
    total amount. Payments are first summed per order (all payments of an order share its
    purchase month), so the month totals need no distinct counts."""
    f = wh.calendar_facts("payments")
    is_voucher = F.col("payment_type") == VOUCHER
    per_order = f.groupBy("year", "month", "order_id").agg(
        F.max(is_voucher.cast("int")).alias("_v"),
        F.sum(F.when(is_voucher, money("payment_value"))).alias("_vv"),
        F.sum(money("payment_value")).alias("_tv"),
    )
    return per_order.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_v").cast("bigint").alias("voucher_orders"),
        F.coalesce(money_sum("_vv"), F.lit(0.0)).alias("voucher_value"),
        money_sum("_tv").alias("total_value"),
    )


def installment_band(n) -> F.Column:
    """'0', '1', '2-3', '4-6', '7-10' or '11+' for an installment count."""
    return (
        F.when(n <= 0, "0").when(n == 1, "1").when(n <= 3, "2-3").when(n <= 6, "4-6")
        .when(n <= 10, "7-10").otherwise("11+")
    )


def installment_bands_by_type(wh: Warehouse) -> DataFrame:
    """Payments, amount and distinct orders per (year, payment type, installment band)."""
    f = wh.calendar_facts("payments")
    return f.groupBy(
        "year", "payment_type", installment_band(F.col("payment_installments")).alias("band")
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        money_total("payment_value").alias("total_value"),
        F.count_distinct("order_id").alias("orders"),
    )


def payment_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Delivered orders whose paid total differs from the line total by more than 0.01, or
    that have no lines or no payments. Copies of rows count once; totals are exact."""
    delivered = orders.where(F.col("order_status") == DELIVERED).select("order_id").distinct()
    items_total = items.distinct().groupBy("order_id").agg(F.sum(line_revenue()).alias("_i"))
    paid_total = payments.distinct().groupBy("order_id").agg(
        F.sum(money("payment_value")).alias("_p")
    )
    j = delivered.join(items_total, "order_id", "left").join(paid_total, "order_id", "left")
    diff = F.col("_p") - F.col("_i")
    return j.where(
        F.col("_i").isNull() | F.col("_p").isNull() | (F.abs(diff) > F.lit(RECONCILE_TOLERANCE).cast("decimal(4,2)"))
    ).select(
        "order_id",
        F.col("_i").cast("double").alias("items_total"),
        F.col("_p").cast("double").alias("paid_total"),
        diff.cast("double").alias("difference"),
    )


# Reference SQL.
VOUCHER_USAGE_BY_MONTH_SQL = with_tables("fact_payments", "dim_date") + f"""
SELECT d.year, d.month, COUNT(DISTINCT f.order_id) AS orders,
       COUNT(DISTINCT f.order_id) FILTER (WHERE f.payment_type = 'voucher') AS voucher_orders,
       COALESCE(CAST(SUM(CAST(f.payment_value AS DECIMAL(18,4))) FILTER (WHERE f.payment_type = 'voucher') AS DOUBLE), 0.0) AS voucher_value,
       CAST(SUM(CAST(f.payment_value AS DECIMAL(18,4))) AS DOUBLE) AS total_value
FROM {CAL_PAYMENTS} GROUP BY d.year, d.month
"""

INSTALLMENT_BANDS_BY_TYPE_SQL = with_tables("fact_payments", "dim_date") + f"""
SELECT d.year, f.payment_type,
       CASE WHEN f.payment_installments <= 0 THEN '0' WHEN f.payment_installments = 1 THEN '1'
            WHEN f.payment_installments <= 3 THEN '2-3' WHEN f.payment_installments <= 6 THEN '4-6'
            WHEN f.payment_installments <= 10 THEN '7-10' ELSE '11+' END AS band,
       COUNT(*) AS payments, CAST(SUM(CAST(f.payment_value AS DECIMAL(18,4))) AS DOUBLE) AS total_value,
       COUNT(DISTINCT f.order_id) AS orders
FROM {CAL_PAYMENTS} GROUP BY 1, 2, 3
"""

PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM purchase_orders WHERE order_status = 'delivered'),
i AS (SELECT order_id, SUM(CAST(price AS DECIMAL(18,4)) + CAST(freight_value AS DECIMAL(18,4))) AS t
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,4))) AS t
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT o.order_id, CAST(i.t AS DOUBLE) AS items_total, CAST(p.t AS DOUBLE) AS paid_total,
       CAST(p.t - i.t AS DOUBLE) AS difference
FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
WHERE i.t IS NULL OR p.t IS NULL OR abs(p.t - i.t) > 0.01
"""
