"""Streams fed file by file, stopped and restarted, end equal to the batch builds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart import streaming
from starmart.plans.facts import build_fact_sales
from starmart.sources.raw import RawTables
from starmart.sources.schemas import RAW_SCHEMAS

from tests.conftest import assert_same_rows, raw_dir, rows_of


def _chunks(df, parts):
    """``df`` cut into ``parts`` consecutive chunks in table order (copies kept)."""
    rows = df.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    total = rows.count()
    bounds = [total * n // parts for n in range(parts + 1)]
    return [
        rows.where((F.col("_i") >= bounds[n]) & (F.col("_i") < bounds[n + 1])).drop("_i")
        for n in range(parts)
    ]


def test_fact_sales_stream_survives_restart(spark, tmp_path):
    raw = RawTables(spark, raw_dir("odd"))
    landing = str(tmp_path / "landing")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    # two files arrive, the stream runs and stops; two more arrive and it resumes
    for i, chunk in enumerate(_chunks(raw.items, 4)):
        chunk.coalesce(1).write.parquet(f"{landing}/part{i:03d}")
        if i in (1, 3):
            streaming.stream_fact_sales(
                spark, f"{landing}/*", raw.orders, raw.customers, table, ckpt,
                max_files_per_trigger=1,
            )
    # a run with nothing new changes nothing
    streaming.stream_fact_sales(spark, f"{landing}/*", raw.orders, raw.customers, table, ckpt)
    got = rows_of(spark.read.parquet(table))
    want = rows_of(build_fact_sales(raw.items, raw.orders, raw.customers))
    assert_same_rows(got, want)


def test_order_streams_count_each_order_once(spark, tmp_path):
    raw = RawTables(spark, raw_dir("sf0.001"))
    orders = raw.orders
    # the feed repeats every order: the table twice, in two files
    landing = tmp_path / "orders"
    orders.coalesce(1).write.parquet(str(landing / "a"))
    orders.coalesce(1).write.parquet(str(landing / "b"))
    src = str(landing / "*")
    streaming.stream_order_dedup(spark, src, str(tmp_path / "dedup"), str(tmp_path / "c1"), 1)
    streaming.stream_hourly_orders(spark, src, str(tmp_path / "log"), str(tmp_path / "c2"), 1)
    dedup = spark.read.parquet(str(tmp_path / "dedup"))
    assert dedup.count() == orders.select("order_id").distinct().count()
    hourly = streaming.current_rows(spark, str(tmp_path / "log"))
    want = orders.groupBy(F.date_trunc("hour", "order_purchase_timestamp").alias("w")).agg(
        F.count_distinct("order_id").alias("n")
    )
    assert_same_rows(
        rows_of(hourly.select("window_start", "orders")), rows_of(want)
    )


def test_daily_revenue_stream_across_batches_and_restart(spark, tmp_path):
    from starmart.functions import line_revenue

    raw = RawTables(spark, raw_dir("odd"))
    landing = str(tmp_path / "landing")
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(_chunks(raw.items, 3)):
        chunk.coalesce(1).write.parquet(f"{landing}/part{i:03d}")
        streaming.stream_daily_revenue(
            spark, f"{landing}/*", raw.orders, raw.customers, log, ckpt, max_files_per_trigger=1
        )
    got = rows_of(streaming.current_rows(spark, log))
    facts = build_fact_sales(raw.items, raw.orders, raw.customers)
    want = rows_of(
        facts.groupBy("date_key").agg(
            F.sum(line_revenue()).cast("double").alias("revenue"), F.count(F.lit(1)).alias("lines")
        )
    )
    assert_same_rows(got, want)


def test_bounded_lateness_writes_each_finished_window_once(spark, tmp_path):
    import datetime as dt

    # made-up feed: 300 orders an hour apart, each repeated two files later
    base = dt.datetime(2018, 1, 1)
    rows = [(f"o{i}", "c", "delivered", base + dt.timedelta(hours=i, minutes=5), None, None, None,
             base + dt.timedelta(days=30)) for i in range(300)]
    schema = ("order_id string, customer_id string, order_status string, "
              "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
              "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
              "order_estimated_delivery_date timestamp_ntz")
    landing = str(tmp_path / "feed")
    for n in range(6):
        part = rows[n * 50:(n + 1) * 50] + (rows[(n - 2) * 50:(n - 1) * 50] if n >= 2 else [])
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{landing}/p{n}")
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    streaming.stream_hourly_orders(spark, f"{landing}/*", log, ckpt, 1, max_lateness="3 days")
    got = spark.read.parquet(log)
    # every window written is finished and written once, with its exact count
    assert got.count() == got.select("window_start").distinct().count()
    assert set(r.orders for r in got.collect()) == {1}
    assert got.count() > 0
    assert dict(got.dtypes)["window_start"] == "timestamp_ntz"
    starts = sorted(r.window_start for r in got.collect())
    assert starts[0] == base and all(t.minute == 0 for t in starts)


def _full_width_stages(spark, query):
    """How many of a stream's stages ran with one task per shuffle partition."""
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    widths = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    return widths.count(int(spark.conf.get("spark.sql.shuffle.partitions")))


def _orders(spark, days=20):
    """One delivered order a day."""
    bought = [dt.datetime(2018, 1, 1, 9) + dt.timedelta(days=n) for n in range(days)]
    rows = [(f"o{n}", "c", "delivered", t, t, t, t, t) for n, t in enumerate(bought)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["purchase_orders"]).coalesce(1)


def test_daily_totals_are_merged_in_parallel(spark, tmp_path):
    orders = _orders(spark)
    people = spark.createDataFrame([("c", "person")], "customer_id string, customer_unique_id string")
    lines = orders.selectExpr(
        "order_id", "1 AS order_item_id", "'p' AS product_id", "'s' AS seller_id",
        "order_purchase_timestamp AS shipping_limit_date", "10.0D AS price", "1.5D AS freight_value",
    )
    typed = [F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["order_items"]]
    lines.select(*typed).write.parquet(str(tmp_path / "items" / "a"))
    table = str(tmp_path / "table")
    query = streaming.stream_daily_revenue(
        spark, str(tmp_path / "items" / "*"), orders, people, table, str(tmp_path / "progress")
    )
    totals = streaming.current_rows(spark, table).collect()
    assert len(totals) == 20 and {(r.revenue, r.lines) for r in totals} == {(11.5, 1)}
    # adding up days and merging them into the table
    assert _full_width_stages(spark, query) == 1


def test_hourly_counts_are_merged_in_parallel(spark, tmp_path):
    _orders(spark).write.parquet(str(tmp_path / "orders" / "a"))
    query = streaming.stream_hourly_orders(
        spark, str(tmp_path / "orders" / "*"), str(tmp_path / "table"), str(tmp_path / "progress")
    )
    # passing each order once; counting hours; merging them into the table
    assert _full_width_stages(spark, query) == 3
