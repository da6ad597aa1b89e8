"""Runs that were cut off, files of any age, and records that arrive later lose no rows."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from starmart import jobs, streaming
from starmart.functions import line_revenue, money_sum
from starmart.plans import incremental
from starmart.plans.dimensions import build_dim_customer
from starmart.plans.warehouse import refresh_warehouse
from starmart.sources.raw import RawTables
from starmart.sources.storage import save_replacing

from tests.conftest import assert_same_rows, raw_dir, rows_of


def test_stream_reads_files_older_than_those_read_before(spark, tmp_path):
    orders = spark.read.parquet(f"{raw_dir('sf0.001')}/purchase_orders.parquet").dropDuplicates(["order_id"])
    source = tmp_path / "purchase_orders"
    want = 0
    for i, age_days in enumerate((0, 30)):
        part = orders.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == i).toPandas()
        source.mkdir(exist_ok=True)
        part.to_parquet(source / f"{i}.parquet", coerce_timestamps="us")
        then = time.time() - age_days * 86400
        os.utime(source / f"{i}.parquet", (then, then))
        streaming.stream_order_dedup(spark, str(source), str(tmp_path / "out"), str(tmp_path / "progress"))
        want += len(part)
        assert spark.read.parquet(str(tmp_path / "out")).count() == want


def test_a_cut_off_write_is_replaced_by_the_next(spark, tmp_path):
    path = tmp_path / "table"
    save_replacing(spark.range(3), str(path))
    for name in ("_SUCCESS", "._SUCCESS.crc"):
        (path / name).rename(tmp_path / f"moved{name}")  # what is left looks unfinished
    (path / "_temporary" / "0").mkdir(parents=True)
    save_replacing(spark.range(5), str(path))
    assert spark.read.parquet(str(path)).count() == 5


def test_merges_see_uneven_files_and_rows_added_later(spark, tmp_path):
    whole = spark.read.parquet(f"{raw_dir('sf0.001')}/customers.parquet").toPandas()
    folder = tmp_path / "raw" / "customers.parquet"
    folder.mkdir(parents=True)
    cuts = [0, 7, len(whole) // 2, len(whole)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        whole[a:b].to_parquet(folder / f"part-{i}.parquet")
        if i:
            rows = RawTables(spark, str(tmp_path / "raw")).customers
            got = incremental.merge_new_rows(
                spark, str(tmp_path / "store"), "dim_customer", rows, incremental.customer_builder(), 3
            )
            assert_same_rows(rows_of(got), rows_of(build_dim_customer(rows)))


def test_merges_see_new_files_whatever_their_names(spark, tmp_path):
    whole = spark.read.parquet(f"{raw_dir('sf0.001')}/customers.parquet").toPandas()
    whole = whole.drop_duplicates("customer_unique_id")
    folder = tmp_path / "raw" / "customers.parquet"
    folder.mkdir(parents=True)
    third = len(whole) // 3
    for i, name in enumerate(("part-7", "part-0", "part-3")):
        whole[i * third : (i + 1) * third].to_parquet(folder / f"{name}.parquet")
        rows = RawTables(spark, str(tmp_path / "raw")).customers
        for _ in range(2):  # the second merge finds nothing new
            got = incremental.merge_new_rows(
                spark, str(tmp_path / "store"), "dim_customer", rows, incremental.customer_builder(), 2
            )
            assert_same_rows(rows_of(got), rows_of(build_dim_customer(rows)))
        assert incremental.applied_slices(spark, str(tmp_path / "store")) == 2 * (i + 1)


def test_amounts_that_are_no_numbers_raise(spark):
    for bad in (float("nan"), float("inf")):
        lines = spark.createDataFrame([(1.0, 2.0), (bad, 0.0)], "price double, freight_value double")
        with pytest.raises(Exception, match="not a finite number"):
            lines.agg(money_sum(line_revenue())).collect()


def test_reports_read_the_stored_warehouse(spark, tmp_path):
    raw = raw_dir("sf0.001")
    refresh_warehouse(RawTables(spark, raw), str(tmp_path / "wh"), namespace="stored_check")
    report = jobs.monthly_revenue(spark, str(tmp_path / "wh"))
    assert_same_rows(rows_of(report), rows_of(jobs.monthly_revenue(spark, raw)))
    assert "order_year" not in spark.table("stored_check.fact_sales").columns
