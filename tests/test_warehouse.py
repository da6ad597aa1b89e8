"""Storing the warehouse: refresh, rerun, reports over stored tables, failures, plans."""

from __future__ import annotations

import pytest

from starmart.plans import reports, trends
from starmart.plans.warehouse import RawWarehouse, StoredWarehouse, refresh_warehouse, warehouse_sql
from starmart.sources.raw import RawTables
from starmart.sources.schemas import WAREHOUSE_SCHEMAS
from starmart.sources.storage import write_table

from tests.conftest import assert_same_rows, raw_dir, rows_of


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("wh"))
    counts = refresh_warehouse(RawTables(spark, raw_dir("sf0.01")), root, namespace=None)
    return root, counts


def test_refresh_counts_and_rerun(spark, stored):
    root, counts = stored
    names = [n for n, _ in counts]
    assert names == ["dim_date", "dim_customer", "dim_product", "dim_seller", "fact_sales", "fact_payments"]
    wh = StoredWarehouse(spark=spark, root=root)
    for name, n in counts:
        assert wh.table(name).count() == n
    before = {n: rows_of(wh.table(n)) for n in names}
    again = refresh_warehouse(RawTables(spark, raw_dir("sf0.01")), root, namespace=None)
    assert again == counts
    for n in names:
        assert_same_rows(rows_of(wh.table(n)), before[n])


def test_dimension_keys_are_unique(spark, stored):
    wh = StoredWarehouse(spark=spark, root=stored[0])
    for name, key in [("dim_customer", "customer_id"), ("dim_product", "product_id"),
                      ("dim_seller", "seller_id"), ("dim_date", "date_key")]:
        t = wh.table(name)
        assert t.count() == t.select(key).distinct().count()


def test_invariants(spark, stored):
    wh = StoredWarehouse(spark=spark, root=stored[0])
    total = reports.yearly_kpis(wh).first().total_revenue
    months = sum(r.monthly_revenue for r in reports.monthly_revenue(wh).collect())
    states = sum(r.total_sales for r in reports.revenue_by_state(wh).collect())
    assert abs(months - total) < 1e-6 and abs(states - total) < 1e-6


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_stored_year_report_prunes_partitions(spark, stored):
    wh = StoredWarehouse(spark=spark, root=stored[0])
    plan = formatted_plan(reports.monthly_revenue(wh))
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert "(order_year" in plan and ">= 2018)" in plan


def test_raw_year_report_pushes_purchase_range_to_scan(spark):
    wh = RawWarehouse.of(spark, raw_dir("sf0.01"))
    plan = formatted_plan(reports.monthly_revenue(wh))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan
    assert "LessThan(order_purchase_timestamp" in plan


def test_no_python_udf_or_cartesian_product(spark):
    wh = RawWarehouse.of(spark, raw_dir("sf0.001"))
    for df in (reports.top_categories(wh), trends.rolling_7day_revenue(wh),
               reports.state_share(wh), trends.month_over_month_growth(wh)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Cartesian" not in plan and "NestedLoop" not in plan
        assert "PythonUDF" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_null_fact_value_fails_the_write(spark, tmp_path):
    bad = spark.createDataFrame(
        [("o1", 1, "u1", "p1", "s1", None, 1.0, 1.0)],
        "order_id string, line_item_id int, customer_id string, product_id string, "
        "seller_id string, date_key date, price double, freight_value double",
    )
    with pytest.raises(Exception, match="null value in column date_key"):
        write_table(bad, str(tmp_path / "f"), WAREHOUSE_SCHEMAS["fact_sales"], "fact_sales",
                    ("date_key", "order_id"))


def test_bad_timestamp_text_fails(spark, tmp_path):
    path = tmp_path / "purchase_orders.csv"
    path.write_text("order_id,customer_id,order_status,order_purchase_timestamp\n"
                    "o1,c1,delivered,not a time\n")
    raw = RawTables(spark, str(tmp_path), fmt="csv")
    with pytest.raises(Exception):
        raw.orders.collect()


def test_warehouse_sql_binds_parameters(spark):
    wh = RawWarehouse.of(spark, raw_dir("sf0.001"))
    got = warehouse_sql(
        wh, "SELECT COUNT(*) AS n FROM dim_date WHERE year = :y", {"y": "2016"}
    ).first().n
    assert got == 366


def test_write_refuses_to_replace_foreign_folder(spark, tmp_path):
    foreign = tmp_path / "not_a_table"
    foreign.mkdir()
    (foreign / "notes.txt").write_text("kept")
    df = spark.createDataFrame([("u1", "1", "C", "S")], "customer_id string, zip_code string, city string, state string")
    with pytest.raises(RuntimeError, match="refusing to replace"):
        write_table(df, str(foreign), WAREHOUSE_SCHEMAS["dim_customer"], "dim_customer", ("customer_id",))
    assert (foreign / "notes.txt").read_text() == "kept"
    ours = str(tmp_path / "dim_customer")
    assert write_table(df, ours, WAREHOUSE_SCHEMAS["dim_customer"], "dim_customer", ("customer_id",)) == 1
    assert write_table(df, ours, WAREHOUSE_SCHEMAS["dim_customer"], "dim_customer", ("customer_id",)) == 1


def test_refresh_registers_readable_tables(spark, tmp_path):
    counts = refresh_warehouse(RawTables(spark, raw_dir("sf0.001")), str(tmp_path), namespace="starmart_check")
    for name, n in counts:
        assert spark.table(f"starmart_check.{name}").count() == n


def test_missing_raw_column_fails(spark, tmp_path):
    # made-up export whose sellers file lacks the state column
    (tmp_path / "sellers.csv").write_text("seller_id,seller_zip_code_prefix,seller_city\ns1,01000,campinas\n")
    raw = RawTables(spark, str(tmp_path), fmt="csv")
    with pytest.raises(Exception, match="seller_state"):
        raw.sellers.collect()


def test_hot_customer_record_is_split_by_skew_join(spark):
    import datetime as dt

    from starmart.plans.facts import delivered_orders

    # made-up orders: one shared record holds a third of them
    orders = spark.createDataFrame(
        [(f"o{i}", "guest" if i % 3 == 0 else f"c{i % 5000}", "delivered", dt.datetime(2018, 1, 1 + i % 28))
         for i in range(30000)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )
    customers = spark.createDataFrame(
        [("guest", "u-guest")] + [(f"c{i}", f"u{i}") for i in range(5000)],
        "customer_id string, customer_unique_id string",
    )
    confs = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for k, v in confs.items():
        spark.conf.set(k, v)
    try:
        df = delivered_orders(orders, customers)
        assert df.count() == 30000
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in confs:
            spark.conf.unset(k)
    assert "SortMergeJoin(skew=true)" in plan
