"""Merging slices of raw records gives the full build, whatever the slicing."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import incremental
from starmart.plans.dimensions import build_dim_customer, build_dim_product
from starmart.sources.raw import TABLE_ORDER, RawTables

from tests.conftest import assert_same_rows, raw_dir, rows_of


def _slices(df, n):
    total = df.count()
    b = [total * i // n for i in range(n + 1)]
    pos = F.col(f"{TABLE_ORDER}.row")
    return [df.where((pos >= b[i]) & (pos < b[i + 1])) for i in range(n)]


def test_customer_merges_equal_full_build(spark, tmp_path):
    raw = RawTables(spark, raw_dir("odd"))
    want = rows_of(build_dim_customer(raw.customers))
    for n in (1, 3):
        store = str(tmp_path / f"s{n}")
        got = incremental.apply_slices(spark, store, "dim_customer", _slices(raw.customers, n),
                                       incremental.customer_builder())
        assert_same_rows(rows_of(got), want)


def test_resume_and_reapply(spark, tmp_path):
    raw = RawTables(spark, raw_dir("sf0.001"))
    slices = _slices(raw.products, 4)
    build = incremental.product_builder(raw.category_translation)
    store = str(tmp_path / "p")
    # stop after two slices, then resume with all four
    incremental.apply_slices(spark, store, "dim_product", slices[:2], build)
    assert incremental.applied_slices(spark, store) == 2
    final = incremental.apply_slices(spark, store, "dim_product", slices, build)
    want = rows_of(build_dim_product(raw.products, raw.category_translation))
    assert_same_rows(rows_of(final), want)
    # re-applying the last slice changes nothing
    incremental.merge_slice(spark, store, "dim_product", 5, slices[3], build)
    again = incremental.read_version(spark, store, "dim_product", 5)
    assert_same_rows(rows_of(again), want)


def test_merged_rows_show_in_the_named_table(spark, tmp_path):
    raw = RawTables(spark, raw_dir("sf0.001"))
    incremental.merge_new_rows(spark, str(tmp_path / "c"), "dim_customer", raw.customers,
                               incremental.customer_builder(), 2, "merged_test")
    got = spark.sql("SELECT * FROM merged_test.dim_customer")
    assert_same_rows(rows_of(got), rows_of(build_dim_customer(raw.customers)))
