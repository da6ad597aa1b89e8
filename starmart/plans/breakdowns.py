"""Revenue broken down: by state, category and quarter at every level, and by the state where
buyers lived when they bought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import line_revenue, money_sum
from starmart.functions.money import MONEY
from starmart.plans.customers import CUSTOMER_ADDRESS_HISTORY_SQL, customer_address_history
from starmart.plans.facts import DELIVERED
from starmart.plans.sql import CAL_SALES, REVENUE, with_tables
from starmart.plans.sql import money_sum as sql_sum
from starmart.plans.warehouse import RawWarehouse, Warehouse


# The labels of the cube, from the highest bit of grouping_id to the lowest.
LABELS = ("state", "category_name", "quarter")


def revenue_cube(wh: Warehouse) -> DataFrame:
    """Revenue, lines, orders and buyers by buyer state, category and quarter, at all eight levels of
    detail; a label that a level leaves out is null.

    A distinct count at some level is the number of rows that are the first of their order or buyer
    with the labels which that level keeps. These marks add up, so the levels are formed from one row
    per combination of labels, and no order or buyer is repeated for each level."""
    quarter = F.concat_ws("-Q", "year", F.col("quarter").cast("string"))
    sales = wh.calendar_facts("sales").withColumn("quarter", quarter)
    lines = sales.groupBy("product_id", "customer_id", "order_id", "quarter").agg(
        F.sum(line_revenue()).alias("amount"), F.count("*").alias("n")
    )
    labelled = lines.join(wh.dim_product().select("product_id", "category_name"), "product_id").join(
        wh.dim_customer().select("customer_id", "state"), "customer_id"
    )
    # The labels of each order, and those of each buyer.
    ids = ("order_id", "customer_id")
    rows = labelled.groupingSets([[*LABELS, i] for i in ids], *LABELS, *ids).agg(
        F.sum("amount").alias("amount"), F.sum("n").alias("n"), F.grouping("customer_id").alias("is_order")
    )
    # Sorted by state, category and quarter, a row is the first with its state, or with its state and
    # category, when the row before it differs in them. Sorting by category first and by quarter first
    # serves the other levels. Levels are numbered as grouping_id does: a set bit for each label left out.
    for labels in (LABELS, LABELS[1:] + LABELS[:1], LABELS[2:] + LABELS[:2]):
        by_labels = Window.partitionBy(*ids).orderBy(*labels)
        first, level = F.row_number().over(by_labels) == 1, 7
        marks = {f"first_{level}": first}
        for label in labels[:2]:
            first |= ~F.lag(label).over(by_labels).eqNullSafe(F.col(label))
            level -= 4 >> LABELS.index(label)
            marks[f"first_{level}"] = first
        rows = rows.withColumns(marks)
    rows, levels = rows.withColumn("first_0", F.lit(True)), range(8)
    order = F.col("is_order") == 1
    sums = rows.groupBy(*LABELS).agg(
        F.sum(F.when(order, F.col("amount"))).alias("amount"),
        F.sum(F.when(order, F.col("n"))).alias("n"),
        *(F.count_if(order & F.col(f"first_{level}")).alias(f"orders_{level}") for level in levels),
        *(F.count_if(~order & F.col(f"first_{level}")).alias(f"customers_{level}") for level in levels),
    )
    return sums.cube(*LABELS).agg(
        money_sum("amount").alias("revenue"),
        F.sum("n").alias("lines"),
        F.array(*(F.sum(f"orders_{level}") for level in levels))[F.grouping_id()].alias("orders"),
        F.array(*(F.sum(f"customers_{level}") for level in levels))[F.grouping_id()].alias("customers"),
    ).where("lines is not null")


def revenue_by_purchase_state(wh: RawWarehouse) -> DataFrame:
    """Revenue per year and state, once by the state where the buyer lived at the time of the
    purchase and once by the buyer's latest state.

    Each order is matched with the address that was valid at its purchase time. Addresses are
    first spread over the calendar years in which they were valid, so an order meets only its
    buyer's addresses of that year, and a buyer with very many orders is spread too."""
    raw = wh.raw
    first, last = wh.calendar_start, wh.calendar_end
    ts = F.col("order_purchase_timestamp")
    begin, end = (
        F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")
        for d in (first, last + dt.timedelta(days=1))
    )
    orders = raw.orders.where((F.col("order_status") == DELIVERED) & (ts >= begin) & (ts < end))
    people = raw.unordered("customers").select("customer_id", F.col("customer_unique_id").alias("person"))
    orders = orders.select("order_id", "customer_id", ts.alias("bought")).join(people, "customer_id")
    orders = orders.select("order_id", "person", "bought", F.year("bought").alias("year"))

    valid_to = F.coalesce("valid_to", end)
    addresses = customer_address_history(raw.customers, raw.orders).where(
        (F.col("valid_from") < end) & (valid_to >= begin)
    )
    years = F.sequence(
        F.greatest(F.year("valid_from"), F.lit(first.year)), F.least(F.year(valid_to), F.lit(last.year))
    )
    addresses = addresses.select(
        F.col("customer_unique_id").alias("person"),
        F.explode(years).alias("year"),
        F.col("state").alias("purchase_state"),
        "valid_from",
        valid_to.alias("valid_to"),
    )
    placed = orders.join(addresses, ["person", "year"]).where("valid_from <= bought and bought < valid_to")
    per_person = (
        raw.items.join(placed, "order_id")
        .groupBy("year", "person", "purchase_state")
        .agg(F.sum(line_revenue()).cast(MONEY).alias("amount"))
    )
    latest = wh.dim_customer().select(F.col("customer_id").alias("person"), "state")
    nothing = F.lit(0).cast(MONEY)
    both = per_person.join(latest, "person").select(
        F.col("year").cast("string").alias("year"),
        F.inline(
            F.array(
                F.struct(F.col("purchase_state").alias("state"), F.col("amount").alias("then"), nothing.alias("now")),
                F.struct(F.col("state"), nothing.alias("then"), F.col("amount").alias("now")),
            )
        ),
    )
    return both.groupBy("year", "state").agg(
        money_sum("then").alias("purchase_state_revenue"), money_sum("now").alias("current_state_revenue")
    )


# Reference SQL (DuckDB, raw tables as views).
REVENUE_CUBE_SQL = with_tables("fact_sales", "dim_date", "dim_product", "dim_customer") + f"""
SELECT c.state, p.category_name, d.year || '-Q' || d.quarter AS quarter, {sql_sum(REVENUE)} AS revenue,
       COUNT(*) AS lines, COUNT(DISTINCT f.order_id) AS orders, COUNT(DISTINCT f.customer_id) AS customers
FROM {CAL_SALES} JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY CUBE (c.state, p.category_name, d.year || '-Q' || d.quarter)
"""

REVENUE_BY_PURCHASE_STATE_SQL = with_tables("dim_customer") + f"""
, h AS ({CUSTOMER_ADDRESS_HISTORY_SQL}),
f AS (
  SELECT CAST(year(o.order_purchase_timestamp) AS VARCHAR) AS year, h.state AS past, c.state AS now, {REVENUE} AS amount
  FROM order_items f
  JOIN purchase_orders o ON f.order_id = o.order_id AND o.order_status = 'delivered'
  JOIN customers r ON o.customer_id = r.customer_id
  JOIN dim_customer c ON r.customer_unique_id = c.customer_id
  JOIN h ON h.customer_unique_id = r.customer_unique_id AND h.valid_from <= o.order_purchase_timestamp
        AND (h.valid_to IS NULL OR o.order_purchase_timestamp < h.valid_to)
  WHERE year(o.order_purchase_timestamp) BETWEEN 2016 AND 2021)
SELECT year, state, CAST(SUM(past) AS DOUBLE) AS purchase_state_revenue, CAST(SUM(now) AS DOUBLE) AS current_state_revenue
FROM (SELECT year, past AS state, amount AS past, 0 AS now FROM f
      UNION ALL SELECT year, now, 0, amount FROM f)
GROUP BY year, state
"""
