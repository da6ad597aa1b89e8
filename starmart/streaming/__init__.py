"""Structured Streaming jobs that keep warehouse tables current as raw files arrive.

Every job records its progress in a checkpoint folder, so a stopped job restarts where it
left off; outputs are written so that a replayed micro-batch neither loses nor doubles rows.
"""

from starmart.streaming.facts import stream_daily_revenue, stream_fact_payments, stream_fact_sales
from starmart.streaming.imports import import_report, imported_table, stream_csv_import
from starmart.streaming.matching import stream_order_payment_match
from starmart.streaming.orders import stream_hourly_orders, stream_order_dedup
from starmart.streaming.sessions import current_sessions, sessions, stream_sessions
from starmart.streaming.sinks import current_rows, run_to_end

__all__ = [
    "current_sessions",
    "sessions",
    "stream_sessions",
    "import_report",
    "imported_table",
    "stream_csv_import",
    "stream_daily_revenue",
    "stream_fact_payments",
    "stream_fact_sales",
    "stream_hourly_orders",
    "stream_order_payment_match",
    "stream_order_dedup",
    "current_rows",
    "run_to_end",
]
