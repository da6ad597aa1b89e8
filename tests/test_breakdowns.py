"""Revenue broken down, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.plans.breakdowns import revenue_cube
from starmart.plans.warehouse import Warehouse

from tests.conftest import assert_same_rows, rows_of

SALES = "order_id string, customer_id string, product_id string, date_key date, price double, freight_value double"
# Product p4 has no row.
CATEGORIES = {"p1": "Toys", "p2": "Toys", "p3": "Unknown"}
STATES = {"ann": "SP", "bob": "SP", "cem": ""}


@dataclass
class Sold(Warehouse):
    """A warehouse of the given order lines."""

    lines: tuple = ()
    calendar_is_generated = True

    def sales(self, start=None, end=None) -> DataFrame:
        return self.spark.createDataFrame(self.lines, SALES)

    def dim_product(self) -> DataFrame:
        return self.spark.createDataFrame([*CATEGORIES.items()], "product_id string, category_name string")

    def dim_customer(self) -> DataFrame:
        return self.spark.createDataFrame([*STATES.items()], "customer_id string, state string")


def cube_of(lines):
    """The cube by its definition: every level on its own."""
    sold = [
        (STATES[c], CATEGORIES[p], f"{d.year}-Q{(d.month + 2) // 3}", o, c, price + freight)
        for o, c, p, d, price, freight in lines
        if p in CATEGORIES and c in STATES
    ]
    for kept in itertools.product((True, False), repeat=3):
        groups = {}
        for row in sold:
            groups.setdefault(tuple(v if k else None for k, v in zip(kept, row)), []).append(row)
        for labels, rows in groups.items():
            orders, buyers = len({r[3] for r in rows}), len({r[4] for r in rows})
            yield (*labels, float(sum(r[5] for r in rows)), len(rows), orders, buyers)


def nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def test_cube_counts_orders_and_buyers_once_at_every_level(spark):
    may, july = dt.date(2018, 5, 1), dt.date(2018, 7, 1)
    lines = [
        ("o1", "ann", "p1", may, 1.0, 0.5), ("o1", "ann", "p1", may, 1.0, 0.5), ("o1", "ann", "p2", may, 2.0, 0.0),
        ("o1", "ann", "p3", may, 4.0, 0.0), ("o2", "ann", "p3", july, 8.0, 0.0), ("o3", "ann", "p1", july, 16.0, 0.0),
        # One order id with several buyers and days.
        ("o4", "ann", "p1", may, 32.0, 0.0), ("o4", "bob", "p1", july, 64.0, 0.0), ("o4", "cem", "p3", may, 128.0, 0.0),
        # An order and a buyer of the same name, an empty id, an unknown product and an unknown or missing buyer.
        ("ann", "bob", "p2", july, 256.0, 0.0), ("", "cem", "p2", july, 512.0, 0.0), ("o5", "bob", "p4", may, 1.0, 0.0),
        ("o6", "dan", "p1", may, 1.0, 0.0), ("o7", None, "p1", may, 1.0, 0.0),
    ]
    assert_same_rows(rows_of(revenue_cube(Sold(spark, lines=lines))), [*cube_of(lines)])
    assert rows_of(revenue_cube(Sold(spark))) == []


def test_cube_does_not_repeat_orders_and_buyers_for_each_level(spark):
    plan = revenue_cube(Sold(spark))._jdf.queryExecution().analyzed()
    plan = spark._jsparkSession.sessionState().optimizer().execute(plan)
    repeats = {
        name: node.projections().size()
        for node in nodes(plan)
        if node.nodeName() == "Expand"
        for name in ("order_id", "customer_id")
        if name in node.output().mkString(" ")
    }
    assert repeats == {"order_id": 2, "customer_id": 2}
