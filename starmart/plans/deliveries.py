"""Keeping the six warehouse tables current from deliveries of raw rows, instead of rebuilding them.

Deliveries are numbered from 1. Under the warehouse's root, each writes folders of its own:

* ``received/<name>/delivery=n``: what later deliveries may have to be joined with;
* ``changed/<name>/delivery=n``: the rows that replace earlier ones of a dimension;
* ``met/<name>/delivery=n``: the resolved orders that have lines or payments on the other side of the
  delivery: new orders of earlier lines (``late``), earlier orders of new lines (``again``);
* ``<dimension>/delivery=n``: the whole dimension as it is after delivery n;
* ``<fact>/delivery=n``: the rows that delivery n adds to the fact;
* ``applied/delivery=n``: the rows that each table then holds. It is written last.

Readers take the last applied delivery and what belongs to it, so they see all of a delivery or none
of it. One that was stopped is run again and replaces its own folders.

An order line, its order and the order's customer record may come in any order. A fact row belongs to
the delivery that completes the three, so each delivery joins its own lines with all orders known by
then, and earlier lines only with the orders that it completes. Facts written before are never read.
Such meetings are found by order id alone, as most lines come with their order: the lines themselves
are then joined with few orders, and earlier lines are left alone when none of their orders came.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starmart.operators.dedup import keep_last
from starmart.plans.dimensions import (
    build_dim_customer,
    build_dim_date,
    build_dim_seller,
    current_products,
    current_translations,
    translated_products,
)
from starmart.plans.facts import DELIVERED as DELIVERED_STATUS
from starmart.plans.facts import delivered_orders, payment_rows, sales_rows
from starmart.plans.warehouse import TABLES, StoredWarehouse, register_table
from starmart.sources.schemas import PARTITIONED_TABLES, SORT_KEYS, WAREHOUSE_SCHEMAS
from starmart.sources.storage import list_names, path_exists, save_replacing, write_table

#: The raw tables of a delivery.
DELIVERED = (
    "customers", "sellers", "products", "category_translation",
    "purchase_orders", "order_items", "order_payments",
)
NUMBER = "delivery"
AGE = "_age"
COUNTS = "table_name string, row_count bigint"


def _folder(root: str, name: str, number: int) -> str:
    return f"{root.rstrip('/')}/{name}/{NUMBER}={number}"


def _read(spark: SparkSession, root: str, name: str, schema: StructType | str) -> DataFrame:
    """All deliveries' rows of one kind, with the number of the delivery."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = StructType([*fields, StructField(NUMBER, IntegerType())])
    return spark.read.schema(stored).parquet(f"{root.rstrip('/')}/{name}")


def last_applied(spark: SparkSession, root: str) -> int:
    """The number of the last delivery that was applied as a whole; 0 before the first."""
    numbers = [int(n.partition("=")[2]) for n in list_names(spark, f"{root.rstrip('/')}/applied")
               if n.startswith(f"{NUMBER}=")]
    done = [n for n in numbers if path_exists(spark, f"{_folder(root, 'applied', n)}/_SUCCESS")]
    return max(done, default=0)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """(``delivery``, ``table_name``, ``row_count``): the rows of each table after each delivery."""
    counts = _read(spark, root, "applied", COUNTS).where(F.col(NUMBER) <= last_applied(spark, root))
    return counts.select(NUMBER, "table_name", "row_count")


@dataclass
class DeliveredWarehouse(StoredWarehouse):
    """The warehouse as it is after delivery ``number``, for all reports."""

    number: int = 0

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> "DeliveredWarehouse":
        return cls(spark=spark, root=root, number=last_applied(spark, root))

    def _read(self, name: str) -> DataFrame:
        rows = _read(self.spark, self.root, name, WAREHOUSE_SCHEMAS[name])
        return rows.where(_belongs(name, self.number)).drop(NUMBER)

    def _fact(self, name: str, start, end) -> DataFrame:
        rows = self._read(name)
        if start is not None:
            rows = rows.where(F.col("date_key") >= F.lit(start))
        if end is not None:
            rows = rows.where(F.col("date_key") < F.lit(end))
        return rows


def _belongs(name: str, number: int) -> str:
    """Which stored rows of a table it holds after a delivery, as a SQL condition."""
    return f"{NUMBER} {'<=' if name in PARTITIONED_TABLES else '='} {number}"


def _together(*steps: Callable[[], object]) -> list:
    """The results of steps that do not need each other, run at the same time: most deliveries are
    small, and one small write leaves a cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [started.result() for started in [pool.submit(step) for step in steps]]


def _with_age(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of both, with an order in which those of ``fresh`` come last."""
    return old.withColumn(AGE, F.lit(0)).unionByName(fresh.withColumn(AGE, F.lit(1)))


def apply_delivery(
    spark: SparkSession,
    root: str,
    number: int,
    raw: Mapping[str, DataFrame],
    namespace: str | None = None,
) -> bool:
    """Bring the warehouse under ``root`` up to date with delivery ``number``: afterwards its tables
    hold what a refresh would build from all rows delivered so far. ``raw`` has the delivery's rows
    by raw table, those of customers, sellers, products and translations with their table order.

    False, and nothing changes, for a delivery that was applied before; one that skips a number is
    refused. With ``namespace`` the tables can be queried by name there.

    A delivery reads the order ids of all earlier lines and payments, but writes only its own facts.
    ``raw`` is read a few times, so it should hold no more than the delivery.
    The dimensions are written as a whole; their earlier versions stay for readers that use them."""
    done = last_applied(spark, root)
    if number <= done:
        return False
    if number != done + 1:
        raise ValueError(f"delivery {number} cannot be applied: {done + 1} is next")

    def keep(name: str, rows: DataFrame) -> Callable[[], None]:
        return lambda: save_replacing(rows, _folder(root, name, number))

    def stored(name: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
        """The rows of earlier deliveries and those of this one."""
        rows = _read(spark, root, name, schema)
        return tuple(rows.where(when).drop(NUMBER) for when in (F.col(NUMBER) < number, F.col(NUMBER) == number))

    def replaced(name: str, changed: str) -> DataFrame:
        """The version of a table that the delivery before left, and the rows that replace some of it."""
        schema = fresh[changed].schema
        new = stored(f"changed/{changed}", schema)[1]
        old = _read(spark, root, name, schema).where(F.col(NUMBER) == done).drop(NUMBER) if done else new.limit(0)
        return _with_age(old, new)

    orders = raw["purchase_orders"].where(F.col("order_status") == DELIVERED_STATUS).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )
    inputs = {
        "orders": orders,
        "records": raw["customers"].select("customer_id", "customer_unique_id"),
        "items": raw["order_items"].drop("shipping_limit_date"),
        "payments": raw["order_payments"],
    }
    fresh = {
        "people": build_dim_customer(raw["customers"]),
        "sellers": build_dim_seller(raw["sellers"]),
        "products": current_products(raw["products"]),
        "translations": current_translations(raw["category_translation"]),
    }
    _together(
        *(keep(f"received/{name}", rows) for name, rows in inputs.items()),
        *(keep(f"changed/{name}", rows) for name, rows in fresh.items()),
    )
    old_orders, new_orders = stored("received/orders", orders.schema)
    old_records, new_records = stored("received/records", inputs["records"].schema)
    completed = delivered_orders(new_orders, old_records.union(new_records)).union(
        delivered_orders(old_orders, new_records)
    )
    latest = {"products": "product_id", "translations": "product_category_name"}
    _together(
        keep("received/resolved", completed),
        *(keep(f"received/{name}", keep_last(replaced(f"received/{name}", name), [key], AGE))
          for name, key in latest.items()),
    )
    lines = {name: stored(f"received/{name}", inputs[name].schema) for name in ("items", "payments")}
    old_ids, new_ids = (
        items.select("order_id").union(payments.select("order_id"))
        for items, payments in zip(lines["items"], lines["payments"], strict=True)
    )
    old_resolved, new_resolved = stored("received/resolved", completed.schema)
    _together(
        keep("met/late", new_resolved.join(old_ids, "order_id", "left_semi")),
        keep("met/again", old_resolved.join(new_ids, "order_id", "left_semi")),
    )
    late, again = (stored(f"met/{name}", completed.schema)[1] for name in ("late", "again"))

    def facts(name: str, rows_of: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        old, new = lines[name]
        return rows_of(new, again.union(new_resolved)).union(rows_of(old, late))

    tables = {
        "dim_date": build_dim_date(spark),
        "dim_customer": replaced("dim_customer", "people"),
        "dim_product": translated_products(*(
            stored(f"received/{name}", fresh[name].schema)[1] for name in latest
        )),
        "dim_seller": replaced("dim_seller", "sellers"),
        "fact_sales": facts("items", sales_rows),
        "fact_payments": facts("payments", payment_rows),
    }

    def store(name: str) -> Callable[[], int]:
        keys = SORT_KEYS[name]
        merge = (lambda rows: keep_last(rows, keys, AGE)) if AGE in tables[name].columns else None
        return lambda: write_table(
            tables[name], _folder(root, name, number), WAREHOUSE_SCHEMAS[name], name, keys, (), None, merge
        )

    written = dict(zip(TABLES, _together(*(store(name) for name in TABLES)), strict=True))
    if done:
        held = row_counts(spark, root).where(F.col(NUMBER) == done).drop(NUMBER)
        written |= {name: n + written[name] for name, n in held.collect() if name in PARTITIONED_TABLES}
    counts = spark.createDataFrame(list(written.items()), COUNTS)
    save_replacing(counts.coalesce(1), _folder(root, "applied", number))
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        for name in TABLES:
            register_table(spark, namespace, name, f"{root.rstrip('/')}/{name}", _belongs(name, number))
    return True
