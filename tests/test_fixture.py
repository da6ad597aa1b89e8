"""Hand-derived expectations on a tiny raw export with the edge cases of every build and
report, read from CSV files (so the CSV reader is exercised too).

The rows are made up for this test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans.warehouse import RawWarehouse

CUSTOMERS = """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01310,sao paulo,SP
c2,u2,03450,santa barbara d'oeste,SP
c3,u1,20040,RIO DE JANEIRO,RJ
c4,u3,,NA,MG
"""
SELLERS = """seller_id,seller_zip_code_prefix,seller_city,seller_state
s1,01000,campinas,SP
s2,80010,são josé,PR
s1,13840,MOGI-GUACU,SP
"""
PRODUCTS = """product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,beleza_saude,10,100,1,100,10,10,10
p2,,,,,,,,
p3,sem_traducao,10,100,1,abc,1e1,NaN,2f
p4,em_branco,10,100,1,1,2,3,4
p5,brinquedos,10,100,1,5,6,7,8
p1,beleza_saude,10,100,1,250,20,5,15
"""
TRANSLATION = """product_category_name,product_category_name_english
beleza_saude,health_BEAUTY
em_branco," "
brinquedos,old toys
brinquedos,toys and games
"""
ORDERS = """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-15 10:00:00,,,,
o2,c3,delivered,2018-03-31 23:59:59,,,2018-04-09 12:00:00,
o3,c2,delivered,2018-01-20 08:00:00,,,,
o4,c2,canceled,2018-02-01 09:00:00,,,,
o5,c4,delivered,2017-12-31 23:59:59,,,2018-01-05 12:00:00,
o6,c9,delivered,2018-04-01 09:00:00,,,,
o7,c4,delivered,2015-06-01 09:00:00,,,,
o8,c4,Delivered,2018-05-01 09:00:00,,,,
"""
ITEMS = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,,100.00,10.00
o1,2,p1,s1,,100.00,10.00
o2,1,p2,s2,,50.00,5.50
o3,1,p3,s1,,20.00,2.25
o3,2,p9,s1,,7.00,1.00
o3,3,p5,s2,,10.00,0.00
o4,1,p1,s1,,999.00,9.00
o5,1,p4,s2,,30.00,3.00
o6,1,p1,s1,,888.00,8.00
o7,1,p1,s1,,40.00,4.00
o8,1,p1,s1,,777.00,7.00
"""
PAYMENTS = """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,200.00
o1,2,voucher,1,10.00
o1,3,voucher,1,10.00
o2,1,boleto,1,55.50
o3,1,credit_card,0,40.25
o4,1,credit_card,2,1008.00
o5,1,debit_card,1,33.00
o6,1,boleto,1,896.00
o7,1,boleto,1,44.00
"""


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("fixture")
    for name, text in [
        ("customers", CUSTOMERS), ("sellers", SELLERS), ("products", PRODUCTS),
        ("category_translation", TRANSLATION), ("purchase_orders", ORDERS),
        ("order_items", ITEMS), ("order_payments", PAYMENTS),
    ]:
        with open(os.path.join(root, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return RawWarehouse.of(spark, str(root), fmt="csv")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_calendar(wh):
    d = wh.dim_date()
    assert d.count() == 2192
    assert d.where(F.col("is_weekend") == 1).count() == 626


def test_dimensions(wh):
    assert sorted(rows(wh.dim_customer())) == [
        ("u1", "20040", "Rio De Janeiro", "RJ"),
        ("u2", "03450", "Santa Barbara D'Oeste", "SP"),
        ("u3", "", "", "MG"),
    ]
    assert sorted(rows(wh.dim_product())) == [
        ("p1", "Health_beauty", 250.0, 20.0, 5.0, 15.0),
        ("p2", "Unknown", 0.0, 0.0, 0.0, 0.0),
        ("p3", "Unknown", 0.0, 10.0, 0.0, 0.0),
        ("p4", "Unknown", 1.0, 2.0, 3.0, 4.0),
        ("p5", "Toys and games", 5.0, 6.0, 7.0, 8.0),
    ]
    assert sorted(rows(wh.dim_seller())) == [
        ("s1", "13840", "Mogi-Guacu", "SP"), ("s2", "80010", "São José", "PR"),
    ]


def test_facts(wh):
    per_order = lambda df: sorted(rows(df.groupBy("order_id", "customer_id").count()))
    assert per_order(wh.sales()) == [
        ("o1", "u1", 2), ("o2", "u1", 1), ("o3", "u2", 3), ("o5", "u3", 1), ("o7", "u3", 1),
    ]
    assert per_order(wh.payments()) == [
        ("o1", "u1", 3), ("o2", "u1", 1), ("o3", "u2", 1), ("o5", "u3", 1), ("o7", "u3", 1),
    ]


def test_reports(wh):
    assert rows(reports.available_years(wh)) == [("2018",), ("2017",), ("2016",)]
    assert rows(reports.yearly_kpis(wh, "2018")) == [(315.75, 3, 2)]
    assert rows(reports.yearly_kpis(wh, "2017")) == [(33.0, 1, 1)]
    assert rows(reports.yearly_kpis(wh, "2016")) == [(0.0, 0, 0)]
    assert rows(reports.yearly_kpis(wh, "2015")) == [(0.0, 0, 0)]
    assert rows(reports.monthly_revenue(wh, "2018")) == [(1, 260.25), (3, 55.5)]
    assert rows(reports.top_categories(wh, "2018")) == [
        ("Health_beauty", 2), ("Unknown", 2), ("Toys and games", 1),
    ]
    assert rows(reports.top_categories(wh, "2018", k=1)) == [("Health_beauty", 2)]
    assert sorted(rows(reports.payment_mix(wh, "2018"))) == [
        ("boleto", 55.5), ("credit_card", 240.25), ("voucher", 20.0),
    ]
    assert rows(reports.installment_profile(wh, "2018")) == [(1, 2, 75.5), (3, 1, 200.0)]
    assert sorted(rows(reports.revenue_by_state(wh, "2018"))) == [("RJ", 275.5), ("SP", 40.25)]


def test_shares_sum_to_one(wh):
    s = rows(reports.state_share(wh, "2018"))
    assert abs(sum(r[2] for r in s) - 1.0) < 1e-12
    assert rows(reports.payment_share(wh, "2016")) == []


def test_jobs_read_dataset_named_csv_exports(spark, tmp_path):
    from starmart import jobs

    names = {
        "customers": "shop_customers_dataset.csv", "sellers": "shop_sellers_dataset.csv",
        "products": "shop_products_dataset.csv",
        "category_translation": "product_category_name_translation.csv",
        "purchase_orders": "shop_orders_dataset.csv", "order_items": "shop_order_items_dataset.csv",
        "order_payments": "shop_order_payments_dataset.csv",
    }
    texts = {
        "customers": CUSTOMERS, "sellers": SELLERS, "products": PRODUCTS,
        "category_translation": TRANSLATION, "purchase_orders": ORDERS, "order_items": ITEMS,
        "order_payments": PAYMENTS,
    }
    for table, file in names.items():
        (tmp_path / file).write_text(texts[table], encoding="utf-8")
    assert rows(jobs.yearly_kpis(spark, str(tmp_path))) == [(315.75, 3, 2)]
    assert sorted(rows(jobs.revenue_by_state(spark, str(tmp_path)))) == [("RJ", 275.5), ("SP", 40.25)]


def test_csv_quoted_fields(spark, tmp_path):
    from starmart.plans.dimensions import build_dim_seller
    from starmart.sources.raw import RawTables

    # made-up sellers: a doubled quote inside a field, and a line break inside a quoted field
    (tmp_path / "sellers.csv").write_text(
        'seller_id,seller_zip_code_prefix,seller_city,seller_state\n'
        's1,01000,"rio ""novo""",SP\n'
        's2,02000,"two\nlines",RJ\n',
        encoding="utf-8",
    )
    raw = RawTables(spark, str(tmp_path), fmt="csv", multiline=True)
    got = sorted(tuple(r) for r in build_dim_seller(raw.sellers).collect())
    assert got == [("s1", "01000", 'Rio "Novo"', "SP"), ("s2", "02000", "Two\nLines", "RJ")]


def test_parquet_types_are_cast_by_name(spark, tmp_path):
    from starmart.sources.raw import RawTables

    # made-up line stored with wider types and columns in another order
    spark.createDataFrame(
        [(12.5, 1.5, 3, "s1", "p1", "o1", None)],
        "price double, freight_value float, order_item_id bigint, seller_id string, "
        "product_id string, order_id string, shipping_limit_date timestamp_ntz",
    ).write.parquet(str(tmp_path / "order_items.parquet"))
    items = RawTables(spark, str(tmp_path)).items
    assert dict(items.dtypes)["order_item_id"] == "int"
    row = items.first()
    assert (row.order_id, row.order_item_id, row.price, row.freight_value) == ("o1", 3, 12.5, 1.5)
