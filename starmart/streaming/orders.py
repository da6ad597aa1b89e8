"""Streams over the order feed: pass each order once, and count orders per purchase hour."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.streaming.sinks import current_table_writer, read_raw_stream, run_to_end, update_log_writer

HOUR = "1 hour"


EVENT_TIME = "_event_time"


def _as_instant(ntz: str) -> F.Column:
    """A time-zone-free timestamp as the instant it names in UTC (watermarks need an instant;
    going through epoch microseconds avoids the session time zone and its DST gaps)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ntz})")
    return F.timestamp_micros(micros)


def _as_wall_clock(instant: F.Column) -> F.Column:
    """The inverse of :func:`_as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz"))


def _deduplicated(orders, max_lateness: str | None):
    """Orders passed once per order_id: kept forever in state, or, with ``max_lateness``,
    for that long in purchase time behind the latest purchase seen (rows later than that
    are dropped as late). With a lateness bound the rows carry ``_event_time``."""
    if max_lateness is None:
        return orders.dropDuplicates(["order_id"])
    timed = orders.withColumn(EVENT_TIME, _as_instant("order_purchase_timestamp"))
    return timed.withWatermark(EVENT_TIME, max_lateness).dropDuplicatesWithinWatermark(["order_id"])


def stream_order_dedup(
    spark: SparkSession,
    orders_source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Append each order to the table at ``table_path`` the first time its order_id arrives.

    The seen ids are kept in the stream's state store, checkpointed with the progress, so
    an id that returns in a later batch, or after a restart, is not emitted again. By default
    no watermark evicts them: orders with clock-error purchase times may arrive at any point,
    and a watermark would drop those as late. The state then grows with the number of
    distinct orders; a RocksDB state store keeps it on local disk of the executors, spread
    across the shuffle partitions. A feed that honours a lateness bound can pass it as
    ``max_lateness`` (for example ``"40 days"``) to keep the state bounded instead.
    """
    orders = read_raw_stream(spark, orders_source, "purchase_orders", max_files_per_trigger)
    passed = _deduplicated(orders, max_lateness)
    if max_lateness is not None:
        passed = passed.drop(EVENT_TIME)
    writer = (
        passed
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer, table_path)


def stream_hourly_orders(
    spark: SparkSession,
    orders_source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Distinct orders per clock hour of purchase, counting rows however late they arrive.

    Orders are first passed once per order_id (as in :func:`stream_order_dedup`), then
    counted per one-hour window of purchase time. Each micro-batch brings the windows it
    changed into the table at ``table_path``, which :func:`starmart.streaming.current_rows`
    reads. With ``max_lateness`` the state is bounded by a watermark instead, and each window
    is appended to the table once, when the watermark has passed its end.
    """
    orders = read_raw_stream(spark, orders_source, "purchase_orders", max_files_per_trigger)
    if max_lateness is None:
        counts = (
            _deduplicated(orders, None)
            .groupBy(F.window("order_purchase_timestamp", HOUR).alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders"
            )
        )
    else:
        counts = (
            _deduplicated(orders, max_lateness)
            .groupBy(F.window(EVENT_TIME, HOUR).alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(
                _as_wall_clock(F.col("w.start")).alias("window_start"),
                _as_wall_clock(F.col("w.end")).alias("window_end"),
                "orders",
            )
        )
    if max_lateness is None:
        mode, write = "update", current_table_writer(table_path, ["window_start"])
    else:
        mode, write = "append", update_log_writer(table_path)
    writer = (
        counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    )
    return run_to_end(writer)


# Reference SQL (DuckDB, raw tables as views) for the final state of the two streams.
ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM purchase_orders"

HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start,
       date_trunc('hour', order_purchase_timestamp) + INTERVAL 1 HOUR AS window_end,
       COUNT(DISTINCT order_id) AS orders
FROM purchase_orders GROUP BY 1, 2
"""
