"""Access to the six warehouse tables, the full refresh, and ad hoc SQL over the warehouse.

Reports are written against :class:`Warehouse`, so the same report code runs on tables stored
by :func:`refresh_warehouse` (:class:`StoredWarehouse`) or on a plan that builds them from the
raw exports on the fly (:class:`RawWarehouse`). Both narrow fact reads to a purchase-date range
at the source: the raw variant as a timestamp range pushed into the orders scan, the stored
variant by pruning the ``order_year`` partition folders.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.calendar import as_date
from starmart.plans.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_dim_seller,
    calendar_attributes,
)
from starmart.plans.facts import build_fact_payments, build_fact_sales
from starmart.sources.raw import RawTables
from starmart.sources.schemas import (
    PARTITION_COLUMN,
    PARTITIONED_TABLES,
    SORT_KEYS,
    WAREHOUSE_SCHEMAS,
)
from starmart.sources.storage import write_table

TABLES = ("dim_date", "dim_customer", "dim_product", "dim_seller", "fact_sales", "fact_payments")

# A calendar join is broadcast only while the calendar stays below this many days; the size is
# known from the two calendar dates, before any data is read.
MAX_BROADCAST_DAYS = 200_000


def year_range(year: str) -> tuple[dt.date, dt.date] | None:
    """[1 January, next 1 January) of a four-digit year given as text; None if not a year."""
    try:
        y = int(year)
    except (TypeError, ValueError):
        return None
    if not 1 <= y <= 9998 or str(year) != f"{y:04d}":
        return None
    return dt.date(y, 1, 1), dt.date(y + 1, 1, 1)


@dataclass
class Warehouse:
    """The six warehouse tables of one calendar."""

    spark: SparkSession
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END

    # True when dim_date is generated from the two calendar dates rather than stored.
    calendar_is_generated = False

    def dim_date(self) -> DataFrame:
        raise NotImplementedError

    def dim_customer(self) -> DataFrame:
        raise NotImplementedError

    def dim_product(self) -> DataFrame:
        raise NotImplementedError

    def dim_seller(self) -> DataFrame:
        raise NotImplementedError

    def sales(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """fact_sales rows with start <= date_key < end (either bound optional)."""
        raise NotImplementedError

    def payments(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """fact_payments rows with start <= date_key < end (either bound optional)."""
        raise NotImplementedError

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        if name == "fact_sales":
            return self.sales()
        if name == "fact_payments":
            return self.payments()
        return getattr(self, name)()

    # Facts limited to the calendar, with calendar attributes attached.
    def _window(self, year: str | None) -> tuple[dt.date, dt.date]:
        lo, hi = self.calendar_start, self.calendar_end + dt.timedelta(days=1)
        if year is not None:
            yr = year_range(year)
            if yr is not None:
                lo, hi = max(lo, yr[0]), min(hi, yr[1])
        return lo, max(lo, hi)

    def calendar(self, year: str | None = None) -> DataFrame:
        cal = self.dim_date()
        if year is not None:
            cal = cal.where(F.col("year") == F.lit(str(year)))
        days = (self.calendar_end - self.calendar_start).days + 1
        return F.broadcast(cal) if days <= MAX_BROADCAST_DAYS else cal

    def calendar_facts(
        self, kind: str = "sales", year: str | None = None, before: dt.date | None = None
    ) -> DataFrame:
        """Fact rows whose date_key is a calendar day (of ``year`` if given, and before
        ``before`` if given), with the day's calendar attributes (year, quarter, month, day,
        day_name, is_weekend).

        The fact read is first narrowed to the calendar or the year at its source. A
        generated calendar is a function of the date, so its attributes are then computed;
        a stored one is joined, broadcast because its size follows from its two dates.
        """
        lo, hi = self._window(year)
        if before is not None:
            hi = max(lo, min(hi, before))
        facts = self.sales(lo, hi) if kind == "sales" else self.payments(lo, hi)
        if self.calendar_is_generated:
            # The calendar is every day of [calendar_start, calendar_end] and the fact read is
            # already limited to that range, so its attributes are computed, not joined.
            facts = facts.withColumns(calendar_attributes(F.col("date_key")))
            if year is not None:
                facts = facts.where(F.col("year") == F.lit(str(year)))
            return facts
        cal = self.calendar(year)
        if before is not None:
            cal = cal.where(F.col("date_key") < F.lit(before))
        return facts.join(cal, "date_key")


@dataclass
class RawWarehouse(Warehouse):
    """The warehouse as a plan over the raw exports; nothing is stored."""

    raw: RawTables | None = None
    _dims: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    calendar_is_generated = True

    @classmethod
    def of(cls, spark: SparkSession, raw_dir: str, fmt: str | None = None, **calendar) -> "RawWarehouse":
        """The warehouse over the export in ``raw_dir``; the layout is detected unless
        ``fmt`` names it."""
        raw = RawTables(spark, raw_dir, fmt) if fmt else RawTables.open(spark, raw_dir)
        return cls(spark=spark, raw=raw, **calendar)

    def _dim(self, name: str, make) -> DataFrame:
        if name not in self._dims:
            self._dims[name] = make()
        return self._dims[name]

    def dim_date(self) -> DataFrame:
        return self._dim(
            "dim_date", lambda: build_dim_date(self.spark, self.calendar_start, self.calendar_end)
        )

    def dim_customer(self) -> DataFrame:
        return self._dim("dim_customer", lambda: build_dim_customer(self.raw.customers))

    def dim_product(self) -> DataFrame:
        return self._dim(
            "dim_product",
            lambda: build_dim_product(self.raw.products, self.raw.category_translation),
        )

    def dim_seller(self) -> DataFrame:
        return self._dim("dim_seller", lambda: build_dim_seller(self.raw.sellers))

    def sales(self, start=None, end=None) -> DataFrame:
        return build_fact_sales(
            self.raw.items, self.raw.orders, self.raw.unordered("customers"), start, end
        )

    def payments(self, start=None, end=None) -> DataFrame:
        return build_fact_payments(
            self.raw.payments, self.raw.orders, self.raw.unordered("customers"), start, end
        )


@dataclass
class StoredWarehouse(Warehouse):
    """The warehouse as stored under one root folder by :func:`refresh_warehouse`."""

    root: str = ""

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}")

    def dim_date(self) -> DataFrame:
        return self._read("dim_date")

    def dim_customer(self) -> DataFrame:
        return self._read("dim_customer")

    def dim_product(self) -> DataFrame:
        return self._read("dim_product")

    def dim_seller(self) -> DataFrame:
        return self._read("dim_seller")

    def _fact(self, name: str, start, end) -> DataFrame:
        df = self._read(name)
        part, d = F.col(PARTITION_COLUMN), F.col("date_key")
        if start is not None:
            df = df.where((part >= start.year) & (d >= F.lit(start)))
        if end is not None:
            last = end - dt.timedelta(days=1)
            df = df.where((part <= last.year) & (d < F.lit(end)))
        return df.select(*WAREHOUSE_SCHEMAS[name].fieldNames())

    def sales(self, start=None, end=None) -> DataFrame:
        return self._fact("fact_sales", start, end)

    def payments(self, start=None, end=None) -> DataFrame:
        return self._fact("fact_payments", start, end)


def register_table(
    spark: SparkSession, namespace: str, name: str, path: str, where: str = "true"
) -> None:
    """Make a stored table usable by name, as a view of its declared columns: the folder column
    of the facts stays hidden, and years that are added later are found without a repair.
    ``where`` names the stored rows that belong to the table."""
    full = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        kind = "VIEW" if spark.catalog.getTable(f"{namespace}.{name}").tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {full}")
    columns = ", ".join(WAREHOUSE_SCHEMAS[name].fieldNames())
    spark.sql(f"CREATE VIEW {full} AS SELECT {columns} FROM parquet.`{path}` WHERE {where}")


def refresh_warehouse(
    raw: RawTables,
    root: str,
    namespace: str | None = "starmart",
    calendar_start: dt.date | str = CALENDAR_START,
    calendar_end: dt.date | str = CALENDAR_END,
) -> list[tuple[str, int]]:
    """Rebuild all six tables from the raw exports under ``root`` and return their row counts.

    Each table is replaced as a whole (static overwrite, so years that vanished from the input
    vanish from storage), laid out sorted by its key, with facts partitioned by purchase year.
    Tables are built one after another and the first failing build stops the refresh; tables
    already replaced stay replaced. When ``namespace`` is given it is created if missing and
    each table is registered in it, pointing at its folder.
    """
    spark = raw.spark
    wh = RawWarehouse(spark=spark, raw=raw, calendar_start=as_date(calendar_start),
                      calendar_end=as_date(calendar_end))
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{root.rstrip('/')}'")
    counts = []
    for name in TABLES:
        path = f"{root.rstrip('/')}/{name}"
        partition_by: tuple[str, ...] = ()
        exprs = None
        if name in PARTITIONED_TABLES:
            partition_by = (PARTITION_COLUMN,)
            exprs = {PARTITION_COLUMN: F.year("date_key")}
        n = write_table(
            wh.table(name), path, WAREHOUSE_SCHEMAS[name], name, SORT_KEYS[name],
            partition_by, exprs,
        )
        if namespace:
            register_table(spark, namespace, name, path)
        counts.append((name, n))
    return counts


def warehouse_sql(wh: Warehouse, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL text against the six tables, which it names as dim_date, fact_sales, ...

    The tables are bound as session views under their own names. Values belong in ``args``
    (``:name`` markers), never spliced into the text.
    """
    for name in TABLES:
        wh.table(name).createOrReplaceTempView(name)
    return wh.spark.sql(text, args=args)


def _refresh_counts_sql() -> str:
    from starmart.plans.sql import TABLE_SQL

    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({TABLE_SQL[name]})"
        for name in TABLES
    )


# Reference SQL (DuckDB, raw tables as views): the rows each table of a refresh holds.
REFRESH_WAREHOUSE_SQL = _refresh_counts_sql()


def _yearly_totals_sql() -> str:
    from starmart.plans.sql import REVENUE, with_tables

    return with_tables("fact_sales", "dim_date") + f"""
SELECT d.year, CAST(SUM({REVENUE}) AS DOUBLE) AS total_revenue,
       COUNT(DISTINCT f.order_id) AS total_orders, COUNT(DISTINCT f.customer_id) AS total_customers
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
WHERE d.year <= '2018' GROUP BY d.year ORDER BY d.year DESC
"""


# Reference SQL (DuckDB) for the example ad hoc query of the warehouse_sql job (cap '2018').
YEARLY_TOTALS_SQL = _yearly_totals_sql()
