"""The warehouse facts: sold lines, payments and reviews of delivered orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import line_revenue, money_total, purchase_date

DELIVERED = "delivered"


def _purchase_window(
    orders: DataFrame, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Orders purchased on or after ``start`` and before ``end`` (dates; either may be None).

    Written on the raw timestamp column, so the range reaches the Parquet scan as a pushed
    filter and row groups outside it are skipped.
    """
    ts = F.col("order_purchase_timestamp")
    if start is not None:
        orders = orders.where(ts >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        orders = orders.where(ts < F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz"))
    return orders


def delivered_orders(
    orders: DataFrame,
    customers: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Delivered orders resolved to the buying person and the purchase date.

    Status must equal 'delivered' exactly. The order's customer record is resolved to
    ``customer_unique_id`` through the raw customers table (an inner join: orders whose record
    is absent drop out). Copies of an order row or a customer record are not removed; each
    combination stays a row. Result columns: order_id, person, date_key.

    One shared guest record can hold a large share of all orders; the join on its record id is
    the skewed one, and adaptive execution splits that partition (skew join) rather than
    sending all of its orders to one task.
    """
    o = _purchase_window(orders, start, end).where(F.col("order_status") == DELIVERED)
    o = o.select("order_id", "customer_id", purchase_date().alias("date_key"))
    people = customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    return o.join(people, "customer_id").select("order_id", "person", "date_key")


def build_fact_sales(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Every line of a delivered order, with the buying person and the purchase date.

    Orders are resolved to persons first and the lines joined last, so the largest table
    is shuffled once, on ``order_id``. Unknown products and sellers stay; lines without a
    delivered order or a customer record drop out. ``start``/``end`` restrict purchase dates.
    """
    return sales_rows(items, delivered_orders(orders, customers, start, end))


def sales_rows(items: DataFrame, resolved: DataFrame) -> DataFrame:
    """The fact_sales rows of some order lines and some resolved orders (:func:`delivered_orders`)."""
    return items.join(resolved, "order_id").select(
        "order_id",
        F.col("order_item_id").alias("line_item_id"),
        F.col("person").alias("customer_id"),
        "product_id",
        "seller_id",
        "date_key",
        "price",
        "freight_value",
    )


def build_fact_payments(
    payments: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Every payment of a delivered order, with the paying person and the purchase date.

    All payments of an order carry the order's purchase date, whatever the installments;
    zero installments and zero amounts stay.
    """
    return payment_rows(payments, delivered_orders(orders, customers, start, end))


def payment_rows(payments: DataFrame, resolved: DataFrame) -> DataFrame:
    """The fact_payments rows of some payments and some resolved orders."""
    return payments.join(resolved, "order_id").select(
        "order_id",
        F.col("person").alias("customer_id"),
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "date_key",
    )


def build_fact_reviews(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every review of a delivered order, with the buying person and the purchase date.

    An order with two reviews has both, and a review given for two orders appears for each.
    """
    return reviews.join(delivered_orders(orders, customers), "order_id").select(
        "review_id",
        "order_id",
        F.col("person").alias("customer_id"),
        "review_score",
        F.col("review_creation_date").cast("date").alias("review_date"),
        "date_key",
    )


def build_fact_orders(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per order of any status: its lines and their revenue, what was paid, the days until
    delivery and whether that was late (null without a delivery), and its mean review score.

    Repeated rows count once in every table; orders whose customer record is absent drop out. Each
    table is shuffled once, by order, for its repeats, its totals and the join.
    """

    def by_order(rows: DataFrame, keys: list[str], *totals: F.Column) -> DataFrame:
        return rows.repartition("order_id").dropDuplicates(keys).groupBy("order_id").agg(*totals)

    lines = by_order(
        items.select("order_id", "order_item_id", "price", "freight_value"), ["order_id", "order_item_id"],
        F.count(F.lit(1)).alias("lines"), F.sum(line_revenue()).cast("double").alias("revenue"),
    )
    paid = by_order(
        payments.select("order_id", "payment_sequential", "payment_value"), ["order_id", "payment_sequential"],
        money_total("payment_value").alias("paid"),
    )
    scores = by_order(
        reviews.select("order_id", "review_id", "review_score"), ["order_id", "review_id"],
        F.avg("review_score").alias("review_score"),
    )
    people = customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    resolved = orders.dropDuplicates(["order_id"]).join(people.dropDuplicates(["customer_id"]), "customer_id")
    return (
        resolved.join(lines, "order_id", "left").join(paid, "order_id", "left").join(scores, "order_id", "left")
        .select(
            "order_id",
            F.col("person").alias("customer_id"),
            purchase_date().alias("date_key"),
            "order_status",
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("paid", F.lit(0.0)).alias("paid"),
            (F.timestamp_diff("SECOND", bought, delivered) / 86_400).alias("delivery_days"),
            (delivered > F.col("order_estimated_delivery_date")).cast("int").alias("late"),
            "review_score",
        )
    )


# Reference SQL (DuckDB, raw tables as views) for the facts.
FACT_ORDERS_SQL = """
SELECT o.order_id, c.customer_unique_id AS customer_id,
       CAST(o.order_purchase_timestamp AS DATE) AS date_key, o.order_status,
       COALESCE(i.lines, 0) AS lines, COALESCE(i.revenue, 0) AS revenue, COALESCE(p.paid, 0) AS paid,
       date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400 AS delivery_days,
       CAST(o.order_delivered_customer_date > o.order_estimated_delivery_date AS INTEGER) AS late,
       r.review_score
FROM (SELECT DISTINCT * FROM purchase_orders) o
JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT order_id, COUNT(*) AS lines,
                  CAST(SUM(CAST(price AS DECIMAL(18,4)) + CAST(freight_value AS DECIMAL(18,4))) AS DOUBLE) AS revenue
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id) i ON o.order_id = i.order_id
LEFT JOIN (SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,4))) AS DOUBLE) AS paid
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id) p ON o.order_id = p.order_id
LEFT JOIN (SELECT order_id, AVG(review_score) AS review_score
           FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews)
           GROUP BY order_id) r ON o.order_id = r.order_id
"""

FACT_SALES_SQL = """
SELECT i.order_id, i.order_item_id AS line_item_id, c.customer_unique_id AS customer_id,
       i.product_id, i.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS date_key,
       i.price, i.freight_value
FROM order_items i
JOIN purchase_orders o ON i.order_id = o.order_id AND o.order_status = 'delivered'
JOIN customers c ON o.customer_id = c.customer_id
"""

FACT_PAYMENTS_SQL = """
SELECT p.order_id, c.customer_unique_id AS customer_id, p.payment_sequential, p.payment_type,
       p.payment_installments, p.payment_value, CAST(o.order_purchase_timestamp AS DATE) AS date_key
FROM order_payments p
JOIN purchase_orders o ON p.order_id = o.order_id AND o.order_status = 'delivered'
JOIN customers c ON o.customer_id = c.customer_id
"""

FACT_REVIEWS_SQL = """
SELECT r.review_id, r.order_id, c.customer_unique_id AS customer_id, r.review_score,
       CAST(r.review_creation_date AS DATE) AS review_date,
       CAST(o.order_purchase_timestamp AS DATE) AS date_key
FROM order_reviews r
JOIN purchase_orders o ON r.order_id = o.order_id AND o.order_status = 'delivered'
JOIN customers c ON o.customer_id = c.customer_id
"""
