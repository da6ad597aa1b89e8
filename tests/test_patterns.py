"""Recommendations, recurring sequences, unusual days and delivery curves on small tables made up
for the tests, against plain versions or values worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from starmart import jobs
from starmart.plans import patterns
from starmart.plans.delivery import time_to_delivery_curve

from tests.conftest import raw_dir, rows_of

SALES = "customer_id string, order_id string, product_id string"


def tastes(people=400, groups=8, seed=4):
    """Purchases of persons who mostly buy from one group of products, popular products of all
    groups first, and each person's last purchase held out."""
    rng = random.Random(seed)
    rows, held = [], {}
    for i in range(people):
        group = i % groups
        bought = []
        while len(bought) < 5:
            of = group if rng.random() < 0.9 else rng.randrange(groups)
            product = f"p{of}-{min(int(rng.expovariate(0.35)), 14):02d}"
            if product not in bought:
                bought.append(product)
        held[f"c{i}"] = bought.pop()
        rows += [(f"c{i}", f"o{i}-{n}", p) for n, p in enumerate(bought)]
    return rows, held


def has(sequence, wanted):
    days = iter(sequence)
    return all(any(set(w) <= set(day) for day in days) for w in wanted)


def test_sequences_equal_a_search_of_all_candidates(spark):
    rng = random.Random(2)
    people = [
        [sorted(rng.sample("abcd", rng.randint(1, 2))) for _ in range(rng.randint(1, 4))] for _ in range(25)
    ]
    found = patterns.frequent_sequences(
        spark.createDataFrame([(p,) for p in people], "sequence array<array<string>>"), 5
    )
    sets = [list(s) for n in (1, 2, 3) for s in combinations("abcd", n)]
    want, longer = {}, [[]]
    while longer:
        grown = [[*s, x] for s in longer for x in sets]
        counted = {tuple(map(tuple, s)): sum(has(p, s) for p in people) for s in grown}
        frequent = {s: n for s, n in counted.items() if n >= 5}
        want |= frequent
        longer = [list(map(list, s)) for s in frequent]
    assert len(want) > 15
    got = [(tuple(map(tuple, r["sequence"])), r["persons"]) for r in found.collect()]
    assert len(got) == len(want) and dict(got) == want


def test_sequences_follow_purchase_days(spark):
    found = jobs.category_purchase_sequences(spark, raw_dir("sf0.001"), min_persons=3).collect()
    counts = {tuple(map(tuple, r["sequence"])): r["persons"] for r in found}
    assert len(counts) == len(found) and min(counts.values()) >= 3
    for sequence, n in counts.items():
        for i in range(len(sequence)):
            rest = sequence[:i] + sequence[i + 1 :]
            assert not rest or counts[rest] >= n


def test_the_sale_day_is_unusual(spark):
    found = jobs.unusual_sales_days(spark, raw_dir("sf0.1")).collect()
    spike = [r for r in found if r["date_key"] == dt.date(2017, 11, 24)]
    assert len(spike) >= 5 and all(r["lines"] > r["usual_lines"] for r in spike)


def test_delivery_curve_counts_open_orders_while_they_wait(spark):
    start = dt.datetime(2018, 1, 1, 12)

    def order(i, days, status="delivered", customer="c", bought=start):
        got = None if days is None else bought + dt.timedelta(days=days)
        return f"o{i}", customer, status, bought, got

    rows = [
        order(1, 2.5), order(1, 2.5), order(2, 2), order(3, 5), order(4, None, "shipped"),
        order(5, 30), order(6, None), order(7, 1, "canceled"), order(8, -1), order(9, 1, customer="unknown"),
        order(10, 1, bought=start + dt.timedelta(days=11)),
    ]
    orders = spark.createDataFrame(
        rows,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz",
    )
    customers = spark.createDataFrame([("c", "SP"), ("c", "SP")], "customer_id string, customer_state string")
    # At the tenth day, orders 4 and 5 are open; 6 to 10 take no part.
    curve = time_to_delivery_curve(orders, customers, as_of=start + dt.timedelta(days=10))
    assert sorted(rows_of(curve)) == [("SP", 2, 5, 2, 0.6), ("SP", 5, 3, 1, 0.4)]
