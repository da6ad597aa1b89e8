"""A warehouse kept current by deliveries equals one built from all rows delivered so far."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import deliveries
from starmart.plans.dimensions import build_dim_customer, build_dim_product, build_dim_seller
from starmart.plans.facts import build_fact_payments, build_fact_sales
from starmart.sources.raw import TABLE_ORDER
from starmart.sources.schemas import RAW_SCHEMAS

from tests.conftest import assert_same_rows, raw_dir, rows_of

DAY = dt.datetime(2018, 3, 5, 10)


def _order(order, record, status="delivered"):
    return (order, record, status, DAY, None, None, None, DAY)


# Made-up deliveries: lines before their order (o1), an order before its customer record (o2), a line
# and an order that come again, a person who moves, and a translation that changes later.
DELIVERIES = [
    {
        "order_items": [("o1", 1, "p1", "s1", DAY, 10.0, 1.0), ("o2", 1, "p2", "s1", DAY, 5.0, 0.0)],
        "order_payments": [("o1", 1, "voucher", 1, 11.0)],
        "purchase_orders": [_order("o2", "c2"), _order("o3", "c1", "canceled")],
        "customers": [("c1", "ann", "01000", "old town", "SP")],
        "products": [("p1", "casa", "1", "1", "1", "300", "1", "1", "1")],
        "category_translation": [("casa", "home")],
        "sellers": [("s1", "02000", "rio", "RJ")],
    },
    {
        "purchase_orders": [_order("o1", "c1")],
        "customers": [("c2", "bob", None, "NA", "MG"), ("c3", "ann", "03000", "new town", "SP")],
        "order_items": [("o1", 1, "p1", "s1", DAY, 10.0, 1.0), ("o3", 1, "p1", "s1", DAY, 9.0, 1.0)],
        "category_translation": [("casa", "house")],
    },
    {},
    {
        "purchase_orders": [_order("o1", "c1")],
        "customers": [("c1", "ann", "01000", "old town", "SP")],
        "products": [("p2", "casa", "1", "1", "1", "7kg", "1", "1", "1"), ("p1", None, *["2"] * 7)],
        "sellers": [("s1", "02001", "niteroi", "RJ"), ("s2", "1", "x", "SP")],
        "order_payments": [("o2", 1, "boleto", 1, 5.0), ("o9", 1, "boleto", 1, 5.0)],
    },
]


def _raw(spark, parts):
    tables = {}
    for name in deliveries.DELIVERED:
        rows = [(*row, (f"part-{n}", i)) for n, part in enumerate(parts) for i, row in enumerate(part.get(name, []))]
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[name])
        tables[name] = spark.createDataFrame(rows, f"{types}, {TABLE_ORDER} struct<file: string, row: int>")
    return tables


def _built(raw):
    facts = raw["purchase_orders"], raw["customers"]
    return {
        "dim_customer": build_dim_customer(raw["customers"]),
        "dim_seller": build_dim_seller(raw["sellers"]),
        "dim_product": build_dim_product(raw["products"], raw["category_translation"]),
        "fact_sales": build_fact_sales(raw["order_items"], *facts),
        "fact_payments": build_fact_payments(raw["order_payments"], *facts),
    }


def test_each_delivery_leaves_the_tables_of_a_full_build(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    for n in range(1, len(DELIVERIES) + 1):
        raw = _raw(spark, DELIVERIES[n - 1 : n])
        assert deliveries.apply_delivery(spark, root, n, raw, "delivered_test")
        assert not deliveries.apply_delivery(spark, root, n, raw)  # sent again
        held = {r.table_name: r.row_count for r in deliveries.row_counts(spark, root).where(F.col("delivery") == n).collect()}
        stored = deliveries.DeliveredWarehouse.current(spark, root)
        for name, table in _built(_raw(spark, DELIVERIES[:n])).items():
            want = rows_of(table)
            assert_same_rows(rows_of(stored.table(name)), want)
            assert_same_rows(rows_of(spark.table(f"delivered_test.{name}")), want)
            assert held[name] == len(want)
    # o1 has two lines, two order rows and two copies of its record; o2 has one line.
    assert held["fact_sales"] == 2 * 2 * 2 + 1
    assert rows_of(jobs.yearly_kpis(spark, root, "2018")) == [(8 * 11.0 + 5.0, 2, 2)]


def test_a_stopped_delivery_is_run_again(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    first, second = (_raw(spark, DELIVERIES[i : i + 1]) for i in (0, 1))
    deliveries.apply_delivery(spark, root, 1, first)
    write = deliveries.write_table

    def stop_at_payments(rows, path, schema, table, *rest):
        if table == "fact_payments":
            raise RuntimeError("stopped")
        return write(rows, path, schema, table, *rest)

    monkeypatch.setattr(deliveries, "write_table", stop_at_payments)
    with pytest.raises(RuntimeError, match="stopped"):
        deliveries.apply_delivery(spark, root, 2, second)
    # Readers still see the first delivery only.
    assert deliveries.DeliveredWarehouse.current(spark, root).sales().count() == 0
    monkeypatch.undo()
    with pytest.raises(ValueError, match="2 is next"):
        deliveries.apply_delivery(spark, root, 3, second)
    assert deliveries.apply_delivery(spark, root, 2, second)
    want = _built(_raw(spark, DELIVERIES[:2]))["fact_sales"]
    assert_same_rows(rows_of(deliveries.DeliveredWarehouse.current(spark, root).sales()), rows_of(want))


def test_reports_from_a_delivered_export(spark, tmp_path):
    export, root = raw_dir("odd"), str(tmp_path / "warehouse")
    counts = jobs.apply_delivery(spark, export, root, 1).drop("delivery")
    assert_same_rows(rows_of(counts), rows_of(jobs.refresh_warehouse(spark, export)))
    for report in (jobs.revenue_by_state, jobs.payment_mix, jobs.category_revenue):
        assert_same_rows(rows_of(report(spark, root)), rows_of(report(spark, export)))


def test_only_orders_met_across_deliveries_are_joined_again(spark, tmp_path):
    root, met = str(tmp_path / "warehouse"), []
    for n in range(1, len(DELIVERIES) + 1):
        deliveries.apply_delivery(spark, root, n, _raw(spark, DELIVERIES[n - 1 : n]))
        ids = [spark.read.parquet(f"{root}/met/{side}/delivery={n}").select("order_id") for side in ("late", "again")]
        met.append(tuple({r.order_id for r in rows.collect()} for rows in ids))
    # o1 and o2 are completed after their lines came; o1 comes again, and a payment of o2 comes last.
    assert met == [(set(), set()), ({"o1", "o2"}, set()), (set(), set()), ({"o1"}, {"o2"})]
