"""Delivery reports: on-time rate, delivery time, its percentiles, and late sellers.

They read the raw orders (delivery dates are not in the warehouse). Copies of an order row
count once. An order is delivered when its status is exactly 'delivered' and it has a
delivery date, and late when that date is after the estimated delivery date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import fill_missing, month_text, purchase_date
from starmart.plans.dimensions import CALENDAR_END, CALENDAR_START, _fill
from starmart.plans.facts import DELIVERED

MIN_SELLER_ORDERS = 20
PERCENTILE_ACCURACY = 10_000


def delivered_with_dates(orders: DataFrame) -> DataFrame:
    """Distinct delivered orders that have a delivery date, with lateness and days taken."""
    o = orders.where(
        (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).distinct()
    seconds = F.timestamp_diff(
        "SECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    )
    return o.select(
        "order_id",
        "customer_id",
        month_text("order_purchase_timestamp").alias("month"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        .cast("int").alias("late"),
        seconds.alias("seconds"),
    )


def record_states(customers: DataFrame) -> DataFrame:
    """The state of each customer record (copies are identical), missing as ''."""
    return customers.select(
        "customer_id", fill_missing("customer_state").alias("state")
    ).distinct()


def delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered and late orders and the on-time rate per (buyer state, purchase month).

    Orders are counted per (customer record, month) before the state lookup, so a record
    shared by many orders (guest checkout) reaches the join as a few rows.
    """
    d = delivered_with_dates(orders)
    per = d.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("late").alias("_late")
    )
    return (
        per.join(record_states(customers), "customer_id")
        .groupBy("state", "month")
        .agg(F.sum("_n").alias("delivered"), F.sum("_late").alias("late"))
        .withColumn("on_time_rate", 1 - F.col("late") / F.col("delivered"))
    )


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, mean and longest days from purchase to delivery per buyer state.

    Seconds are summed as integers, so the mean does not depend on summation order.
    """
    d = delivered_with_dates(orders)
    per = d.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("seconds").alias("_s"),
        F.max("seconds").alias("_m"),
    )
    return (
        per.join(record_states(customers), "customer_id")
        .groupBy("state")
        .agg(F.sum("_n").alias("orders"), F.sum("_s").alias("_s"), F.max("_m").alias("_m"))
        .select(
            "state",
            "orders",
            (F.col("_s") / (F.col("orders") * 86400.0)).alias("avg_days"),
            (F.col("_m") / 86400.0).alias("max_days"),
        )
    )


def approx_delivery_days_percentiles(
    orders: DataFrame, customers: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Exact order count and approximate median and 95th percentile of days per buyer state.

    ``percentile_approx`` keeps a mergeable quantile summary per state (partial aggregation,
    so a large state never gathers its orders in one task) and returns values that occur in
    the data, with a rank error of about 1 / ``accuracy`` of the state's orders.
    """
    d = delivered_with_dates(orders).withColumn("days", F.col("seconds") / 86400.0)
    q = F.percentile_approx("days", [0.5, 0.95], accuracy)
    return (
        d.join(record_states(customers), "customer_id")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("state", "orders", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p95_days"))
    )


def late_delivery_by_seller(
    orders: DataFrame, items: DataFrame, min_orders: int = MIN_SELLER_ORDERS
) -> DataFrame:
    """Sellers with at least ``min_orders`` delivered orders: orders, late ones, late rate.

    An order counts for every seller among its lines (each once); unknown sellers stay.
    """
    d = delivered_with_dates(orders).select("order_id", "late")
    pairs = items.select("order_id", "seller_id").distinct()
    return (
        pairs.join(d, "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("late").cast("bigint").alias("late"))
        .where(F.col("orders") >= min_orders)
        .withColumn("late_rate", F.col("late") / F.col("orders"))
    )


def time_to_delivery_curve(orders: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Share of orders still undelivered after each number of days, per buyer state (the
    Kaplan-Meier estimate).

    An order that is still open at ``as_of`` (a timestamp, by default the latest purchase) counts
    for as long as it has waited, so slow deliveries are not hidden by those that have not ended.
    Cancelled orders and ones without a usable delivery date are left out. One row per state and
    day with a delivery; the windows run over these, never over orders."""
    bought, got = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    if as_of is None:
        as_of = orders.agg(F.max(bought)).first()[0]
    until = F.lit(as_of).cast("timestamp_ntz")
    known = ~F.col("order_status").isin("canceled", "unavailable") & (
        (F.col("order_status") != DELIVERED) | got.isNotNull()
    )
    used = orders.where(known & (got.isNull() | (got >= bought)) & (bought <= until))
    used = used.select("order_id", "customer_id", bought, got).distinct()
    arrived = got.isNotNull() & (got <= until)
    seconds = F.timestamp_diff("SECOND", bought, F.when(arrived, got).otherwise(until))
    per_record = used.groupBy("customer_id", F.floor(seconds / 86400).cast("int").alias("day")).agg(
        F.count("*").alias("n"), F.count_if(arrived).alias("delivered")
    )
    per_day = per_record.join(record_states(customers), "customer_id").groupBy("state", "day").agg(
        F.sum("n").alias("n"), F.sum("delivered").alias("delivered")
    )
    onward = Window.partitionBy("state").orderBy(F.desc("day"))
    upto = Window.partitionBy("state").orderBy("day")
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(onward)).where("delivered > 0")
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(upto)
    return at_risk.select("state", "day", "at_risk", "delivered", left.alias("undelivered_share"))


# Reference SQL.
_MISSING_SQL = (
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', "
    "'#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)
_DELIVERED_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
         order_estimated_delivery_date
  FROM purchase_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
c AS (SELECT DISTINCT customer_id,
             CASE WHEN customer_state IS NULL OR customer_state IN {_MISSING_SQL} THEN ''
                  ELSE customer_state END AS state FROM customers),
d AS (SELECT o.*, c.state, strftime(order_purchase_timestamp, '%Y-%m') AS month,
             CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late,
             date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS seconds
      FROM o JOIN c USING (customer_id))
"""

DELIVERY_PERFORMANCE_SQL = _DELIVERED_SQL + """
SELECT state, month, COUNT(*) AS delivered, SUM(late) AS late,
       1 - SUM(late) / COUNT(*) AS on_time_rate
FROM d GROUP BY state, month
"""

DELIVERY_DAYS_BY_STATE_SQL = _DELIVERED_SQL + """
SELECT state, COUNT(*) AS orders, SUM(seconds) / (COUNT(*) * 86400.0) AS avg_days,
       MAX(seconds) / 86400.0 AS max_days
FROM d GROUP BY state
"""

LATE_DELIVERY_BY_SELLER_SQL = """
WITH o AS (
  SELECT DISTINCT order_id,
         CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late
  FROM purchase_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
p AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT p.seller_id, COUNT(*) AS orders, SUM(o.late) AS late, SUM(o.late) / COUNT(*) AS late_rate
FROM p JOIN o USING (order_id) GROUP BY p.seller_id HAVING COUNT(*) >= 20
"""


def order_lead_time_breakdown(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Where delivery time goes, per buyer state and purchase month ('yyyy-MM').

    Over distinct delivered orders (status exactly 'delivered', copies once) whose record has
    a customers row: the mean hours from purchase to approval, approval to carrier hand-over
    and hand-over to delivery, each over the orders that have both timestamps of that step,
    with the number of such orders per step. Steps are summed per (customer record, month)
    before the state lookup, so a shared record reaches the join as a few rows.
    """
    o = orders.where(F.col("order_status") == DELIVERED).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date",
    ).distinct()
    steps = {
        "approval": ("order_purchase_timestamp", "order_approved_at"),
        "carrier": ("order_approved_at", "order_delivered_carrier_date"),
        "delivery": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    }
    secs = {k: F.timestamp_diff("SECOND", F.col(a), F.col(b)) for k, (a, b) in steps.items()}
    per = o.groupBy("customer_id", month_text("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("_orders"),
        *[F.sum(v).alias(f"_s_{k}") for k, v in secs.items()],
        *[F.count(v).alias(f"_n_{k}") for k, v in secs.items()],
    )
    totals = per.join(record_states(customers), "customer_id").groupBy("state", "month").agg(
        F.sum("_orders").alias("orders"),
        *[F.sum(f"_s_{k}").alias(f"_s_{k}") for k in steps],
        *[F.sum(f"_n_{k}").alias(f"{k}_orders") for k in steps],
    )
    return totals.select(
        "state", "month", "orders",
        *[(F.col(f"_s_{k}") / (F.col(f"{k}_orders") * 3600.0)).alias(f"{k}_hours") for k in steps],
        *[f"{k}_orders" for k in steps],
    )


ORDER_LEAD_TIME_BREAKDOWN_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date
  FROM purchase_orders WHERE order_status = 'delivered'),
c AS (SELECT DISTINCT customer_id,
             CASE WHEN customer_state IS NULL OR customer_state IN {_MISSING_SQL} THEN ''
                  ELSE customer_state END AS state FROM customers),
s AS (SELECT c.state, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
             date_diff('second', order_purchase_timestamp, order_approved_at) AS a,
             date_diff('second', order_approved_at, order_delivered_carrier_date) AS b,
             date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) AS d
      FROM o JOIN c USING (customer_id))
SELECT state, month, COUNT(*) AS orders,
       SUM(a) / (COUNT(a) * 3600.0) AS approval_hours, SUM(b) / (COUNT(b) * 3600.0) AS carrier_hours,
       SUM(d) / (COUNT(d) * 3600.0) AS delivery_hours,
       COUNT(a) AS approval_orders, COUNT(b) AS carrier_orders, COUNT(d) AS delivery_orders
FROM s GROUP BY state, month
"""

TIME_TO_DELIVERY_CURVE_SQL = f"""
WITH t AS (SELECT MAX(order_purchase_timestamp) AS until FROM purchase_orders),
o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS b, order_delivered_customer_date AS g
      FROM purchase_orders
      WHERE order_status NOT IN ('canceled', 'unavailable')
        AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL)
        AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= order_purchase_timestamp)),
c AS (SELECT DISTINCT customer_id, {_fill('customer_state')} AS state FROM customers),
d AS (SELECT c.state, coalesce(o.g <= until, false) AS arrived,
             CAST(floor(epoch(CASE WHEN o.g <= until THEN o.g ELSE until END - o.b) / 86400) AS INTEGER) AS day
      FROM o JOIN c USING (customer_id), t),
n AS (SELECT state, day, COUNT(*) AS n, COUNT(*) FILTER (WHERE arrived) AS delivered FROM d GROUP BY ALL),
r AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY state ORDER BY day DESC) AS BIGINT) AS at_risk FROM n)
SELECT state, day, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY state ORDER BY day) AS undelivered_share
FROM r WHERE delivered > 0
"""


def open_orders_by_day(
    orders: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Orders placed, delivered, still open and overdue at the end of each day, from the first to
    the last day on which one was placed between ``start`` and ``end``.

    Canceled and unavailable orders are left out, and so are those with impossible deliveries: none
    for a delivered order, or one before the purchase. An order is overdue from the day it was
    promised for until it is delivered. Each order adds to the days on which it changes a count;
    only these daily changes, no more than calendar days, are summed up in order.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    status, day = F.col("order_status"), purchase_date()
    rows = (
        orders.where(day.between(F.lit(start), F.lit(end)) & ~status.isin("canceled", "unavailable"))
        .where(F.when(delivered.isNull(), status != DELIVERED).otherwise(delivered >= bought))
        .dropDuplicates(["order_id"])
        .select(
            day.alias("placed"),
            delivered.cast("date").alias("done"),
            F.greatest(day, F.col("order_estimated_delivery_date").cast("date")).alias("due"),
        )
    )
    was_due = (F.col("done").isNull() | (F.col("due") < F.col("done"))).cast("int")

    def change(when: str, placed, delivered, overdue) -> F.Column:
        counts = zip((placed, delivered, overdue), ("placed", "delivered", "overdue"), strict=True)
        return F.struct(F.col(when).alias("date_key"), *(c.alias(name) for c, name in counts))

    no, one = F.lit(0), F.lit(1)
    changes = rows.select(
        F.inline(F.array(
            change("placed", one, no, no), change("done", no, one, -was_due), change("due", no, no, was_due)
        ))
    ).groupBy("date_key").agg(*(F.sum(c).alias(c) for c in ("placed", "delivered", "overdue")))
    placed = F.when(F.col("placed") > 0, F.col("date_key"))
    days = changes.agg(F.min(placed).alias("first"), F.max(placed).alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("date_key")
    )
    so_far = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, "date_key", "left").na.fill(0).select(
        "date_key",
        "placed",
        "delivered",
        F.sum(F.col("placed") - F.col("delivered")).over(so_far).alias("open"),
        F.sum("overdue").over(so_far).alias("overdue"),
    )


# Reference SQL (DuckDB, raw tables as views): every day looks at every order.
OPEN_ORDERS_BY_DAY_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS done,
         order_estimated_delivery_date AS due
  FROM purchase_orders
  WHERE order_purchase_timestamp >= DATE '2016-01-01' AND order_purchase_timestamp < DATE '2022-01-01'
    AND order_status NOT IN ('canceled', 'unavailable')
    AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
    AND COALESCE(order_delivered_customer_date >= order_purchase_timestamp, true)),
days AS (
  SELECT CAST(unnest(generate_series(MIN(bought)::DATE, MAX(bought)::DATE, INTERVAL 1 DAY)) AS DATE) AS d FROM o)
SELECT d AS date_key, COUNT(*) FILTER (bought::DATE = d) AS placed, COUNT(*) FILTER (done::DATE = d) AS delivered,
       COUNT(*) FILTER (done IS NULL OR done >= d + INTERVAL 1 DAY) AS open,
       COUNT(*) FILTER ((done IS NULL OR done >= d + INTERVAL 1 DAY) AND due < d + INTERVAL 1 DAY) AS overdue
FROM days JOIN o ON bought < d + INTERVAL 1 DAY GROUP BY d
"""
