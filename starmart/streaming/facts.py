"""Incremental fact builds: order lines or payments arrive as files and are joined to the
(complete) orders and customers as they come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import line_revenue
from starmart.plans.facts import delivered_orders, payment_rows, sales_rows
from starmart.sources.storage import checkpointed
from starmart.streaming.sinks import current_table_writer, read_raw_stream, run_to_end


def _resolved(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders resolved to (order_id, person, date_key), cut from their lineage.

    The static side is the same for every micro-batch, so it is computed once,
    hash-partitioned on order_id (the join key) and checkpointed (reliably, to the session's
    checkpoint folder) instead of being rebuilt, with two shuffles, for each batch.
    """
    return checkpointed(delivered_orders(orders, customers).repartition("order_id"))


def stream_fact_sales(
    spark: SparkSession,
    items_source: str,
    orders: DataFrame,
    customers: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the fact_sales rows of arriving order lines to the Parquet table at
    ``table_path`` and stop once every arrived file is processed.

    The file sink commits each micro-batch in its own log, so readers of ``table_path`` see
    whole batches only, and a batch replayed after a stop is not written twice. The stored
    rows equal build_fact_sales over the lines processed, however the files are batched.
    """
    items = read_raw_stream(spark, items_source, "order_items", max_files_per_trigger)
    facts = sales_rows(items, _resolved(orders, customers))
    writer = (
        facts.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer, table_path)


def stream_fact_payments(
    spark: SparkSession,
    payments_source: str,
    orders: DataFrame,
    customers: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the fact_payments rows of arriving payments to the table at ``table_path``;
    exactly once per payment row, as for :func:`stream_fact_sales`."""
    payments = read_raw_stream(spark, payments_source, "order_payments", max_files_per_trigger)
    facts = payment_rows(payments, _resolved(orders, customers))
    writer = (
        facts.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer, table_path)


def stream_daily_revenue(
    spark: SparkSession,
    items_source: str,
    orders: DataFrame,
    customers: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep revenue and line count per purchase day current as order lines arrive.

    A running aggregate per date_key (state: one exact decimal sum and one count per day,
    bounded by the calendar) brings the days each micro-batch changed into the table at
    ``table_path``, which :func:`starmart.streaming.current_rows` reads.
    """
    items = read_raw_stream(spark, items_source, "order_items", max_files_per_trigger)
    daily = (
        items.join(_resolved(orders, customers), "order_id")
        .groupBy("date_key")
        .agg(F.sum(line_revenue()).alias("_rev"), F.count(F.lit(1)).alias("lines"))
        .select("date_key", F.col("_rev").cast("double").alias("revenue"), "lines")
    )
    writer = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(current_table_writer(table_path, ["date_key"]))
    )
    return run_to_end(writer)


# Reference SQL (DuckDB, raw tables as views) for the final daily totals.
DAILY_REVENUE_SQL = """
WITH f AS (
  SELECT i.price, i.freight_value, CAST(o.order_purchase_timestamp AS DATE) AS date_key
  FROM order_items i
  JOIN purchase_orders o ON i.order_id = o.order_id AND o.order_status = 'delivered'
  JOIN customers c ON o.customer_id = c.customer_id)
SELECT date_key,
       CAST(SUM(CAST(price AS DECIMAL(18,4)) + CAST(freight_value AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
       COUNT(*) AS lines
FROM f GROUP BY date_key
"""
