"""Sessions of a live log, stopped and restarted, with events in any order, equal those of the
stored log; and orders meet their payments whichever comes first."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starmart import streaming
from starmart.sources.raw import RawTables
from starmart.streaming.matching import ORDER_PAYMENT_MATCH_SQL
from starmart.streaming.sessions import EVENTS

from tests.conftest import assert_same_rows, raw_dir, rows_of, sql_rows

START = dt.datetime(2024, 1, 1, 23, 0)


def event(i, minutes, user=1, kind="view"):
    at = None if minutes is None else START + dt.timedelta(minutes=minutes)
    return i, at, user, kind, None, None


def test_pauses_midnight_and_repeated_rows(spark):
    # Made-up events: a pause of exactly 30 minutes parts, one of a second less does not.
    rows = [
        event(1, 0), event(2, 29.99, kind="purchase"), event(3, 59.5), event(4, 89.5), event(5, 89.5),
        event(5, 89.5), event(6, 10, user=2, kind=None), event(7, None), event(8, 5, user=None),
    ]
    found = streaming.sessions(spark.createDataFrame(rows, EVENTS))
    first, end, next_day, other = (START + dt.timedelta(minutes=m) for m in (0, 59.5, 89.5, 10))
    assert_same_rows(
        rows_of(found), [(1, first, end, 3, 1), (1, next_day, next_day, 2, 0), (2, other, other, 1, 0)]
    )


def test_live_sessions_equal_stored_ones_over_restarts(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        event(i, rng.randint(0, 4000), rng.randint(1, 6), rng.choice(["view", "purchase", None]))
        for i in range(400)
    ]
    rows += rows[:50]  # repeated rows, which will arrive in other files
    rng.shuffle(rows)
    landing, root = tmp_path / "in", str(tmp_path / "state")
    for n in range(5):
        spark.createDataFrame(rows[n * 90 : n * 90 + 90], EVENTS).coalesce(1).write.parquet(str(landing / f"f{n}"))
        if n in (1, 4):
            streaming.stream_sessions(spark, f"{landing}/*", root, max_files_per_trigger=1)
    streaming.stream_sessions(spark, f"{landing}/*", root)
    live = streaming.current_sessions(spark, f"{root}/sessions").drop("bucket")
    assert_same_rows(rows_of(live), rows_of(streaming.sessions(spark.createDataFrame(rows, EVENTS))))


def test_orders_and_payments_match_whichever_comes_first(spark, tmp_path):
    raw = RawTables(spark, raw_dir("odd"))
    feeds = {"orders": raw.orders, "payments": raw.payments}
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    # Payments of one half of the orders come first, those of the other half last; all rows of the
    # first half come again at the end.
    half = F.pmod(F.xxhash64("order_id"), F.lit(2))
    for step, (orders, payments) in enumerate([(1, 0), (0, 1), (0, 0)]):
        for name, part in (("orders", orders), ("payments", payments)):
            feeds[name].where(half == part).coalesce(1).write.parquet(str(tmp_path / name / f"f{step}"))
        streaming.stream_order_payment_match(
            spark, str(tmp_path / "orders" / "*"), str(tmp_path / "payments" / "*"), table, progress
        )
    assert_same_rows(rows_of(spark.read.parquet(table)), sql_rows(raw_dir("odd"), ORDER_PAYMENT_MATCH_SQL))
