"""Matching payments with their orders while both feeds are still arriving."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.streaming.sinks import read_raw_stream, run_to_end


def stream_order_payment_match(
    spark: SparkSession,
    orders_source: str,
    payments_source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each payment with its order to the table at ``table_path`` as soon as both are there.

    Either side may come first and wait for any time: the state of the join holds the orders and
    payments seen so far, three times over with the two that pass repeated rows only once. It is
    spread by order over the shuffle partitions; on a cluster a RocksDB state store keeps it on the
    executors' disks. The file sink commits whole batches, so a restart repeats no match."""
    orders = read_raw_stream(spark, orders_source, "purchase_orders", max_files_per_trigger)
    payments = read_raw_stream(spark, payments_source, "order_payments", max_files_per_trigger)
    orders = orders.select("order_id", "order_status", "order_purchase_timestamp")
    payments = payments.select("order_id", "payment_sequential", "payment_type", "payment_value")
    matched = payments.dropDuplicates(["order_id", "payment_sequential"]).join(
        orders.dropDuplicates(["order_id"]), "order_id"
    )
    return run_to_end(
        matched.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint),
        table_path,
    )


# Reference SQL (DuckDB, raw tables as views) for the matches after both feeds have ended.
ORDER_PAYMENT_MATCH_SQL = """
SELECT DISTINCT p.order_id, p.payment_sequential, p.payment_type, p.payment_value,
       o.order_status, o.order_purchase_timestamp
FROM order_payments p JOIN purchase_orders o USING (order_id)
"""
