"""Queries without reference SQL, checked against brute force, exact counts, error bounds
or held-out accuracy."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starmart.plans import approx, categories, delivery
from starmart.plans.warehouse import RawWarehouse
from starmart.sources.raw import RawTables

from tests.conftest import raw_dir


def test_frequent_category_sets_match_brute_force(spark):
    wh = RawWarehouse.of(spark, raw_dir("sf0.01"))
    sets = [tuple(r.categories) for r in categories.order_categories(wh).collect()]
    for min_orders in (3, 20):
        counts = Counter()
        for s in sets:
            for size in range(1, len(s) + 1):
                counts.update(itertools.combinations(s, size))
        want = {k: v for k, v in counts.items() if v >= min_orders}
        got = {
            tuple(r.categories): (r.size, r.orders)
            for r in categories.frequent_category_sets(wh, min_orders).collect()
        }
        assert got == {k: (len(k), v) for k, v in want.items()}


def test_approx_distinct_within_bound(spark):
    wh = RawWarehouse.of(spark, raw_dir("sf0.01"))
    exact = {
        (r.year, r.month): r.n
        for r in wh.calendar_facts("sales").groupBy("year", "month")
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    got = {(r.year, r.month): r.customers_estimate
           for r in approx.approx_distinct_customers_by_month(wh).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and any(abs(r - q * n) <= tol for r in ranks)


def test_order_value_quantiles_within_rank_error(spark):
    wh = RawWarehouse.of(spark, raw_dir("odd"))
    vals = (
        approx.order_values(wh)
        .join(wh.dim_customer().select("customer_id", "state"), "customer_id")
        .groupBy("state").agg(F.collect_list("value").alias("v")).collect()
    )
    exact = {r.state: r.v for r in vals}
    for r in approx.approx_order_value_quantiles_by_state(wh).collect():
        v = exact[r.state]
        assert r.orders == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, q, got), (r.state, q)


def test_delivery_percentiles_within_rank_error(spark):
    raw = RawTables(spark, raw_dir("sf0.01"))
    days = (
        delivery.delivered_with_dates(raw.orders)
        .join(delivery.record_states(raw.customers), "customer_id")
        .groupBy("state").agg(F.collect_list(F.col("seconds") / 86400.0).alias("d")).collect()
    )
    exact = {r.state: r.d for r in days}
    for r in delivery.approx_delivery_days_percentiles(raw.orders, raw.customers).collect():
        assert r.orders == len(exact[r.state])
        assert _rank_ok(exact[r.state], 0.5, r.p50_days)
        assert _rank_ok(exact[r.state], 0.95, r.p95_days)


def test_top_products_counts_and_membership(spark):
    wh = RawWarehouse.of(spark, raw_dir("sf0.01"))
    counts = {r.product_id: r.n for r in wh.sales().groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.product_id: r.lines_estimate for r in approx.approx_top_products(wh).collect()}
    assert len(got) == min(20, len(counts))
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    for p, n in counts.items():
        if n > twentieth + 0.002 * total:
            assert p in got
