"""Runnable jobs: each takes a Spark session and the folder of raw exports.

These are the entry points a scheduler or a notebook calls. Each reads the raw tables (one
``<name>.parquet`` file or folder per table) from ``raw_dir``, builds what it needs and returns
a DataFrame; jobs that must store something write it under the session's shared checkpoint
folder (see :func:`starmart.sources.storage.scratch_dir`), in a sub-folder named after the
input, so runs over different inputs never mix.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import streaming
from starmart.plans import (
    approx,
    baskets,
    breakdowns,
    categories,
    customers,
    deliveries,
    delivery,
    facts,
    models,
    patterns,
    payments,
    quality,
    recommendations,
    reports,
    reviews,
    sellers,
    trends,
)
from starmart.plans.quality import revenue_audit as _revenue_audit
from starmart.plans.warehouse import RawWarehouse, StoredWarehouse, Warehouse, register_table
from starmart.plans.warehouse import refresh_warehouse as _refresh
from starmart.plans.warehouse import warehouse_sql as _warehouse_sql
from starmart.sources.raw import RawTables, stream_path
from starmart.sources.schemas import (
    PARTITION_COLUMN,
    PARTITIONED_TABLES,
    RAW_SCHEMAS,
    SORT_KEYS,
    WAREHOUSE_SCHEMAS,
)
from starmart.sources.storage import input_tag, path_exists, save_replacing, scratch_dir, write_table

log = logging.getLogger(__name__)


def _warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The warehouse stored in ``raw_dir`` by deliveries or by a refresh, if there is one, else
    the warehouse as a plan over the raw exports there."""
    if deliveries.last_applied(spark, raw_dir):
        return deliveries.DeliveredWarehouse.current(spark, raw_dir)
    if path_exists(spark, f"{raw_dir.rstrip('/')}/fact_sales"):
        return StoredWarehouse(spark=spark, root=raw_dir)
    return RawWarehouse.of(spark, raw_dir)


def _warehouse_root(spark: SparkSession, raw_dir: str) -> str:
    return scratch_dir(spark, "warehouse", input_tag(raw_dir))


def _store(spark: SparkSession, raw_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Replace the stored copy of one warehouse table and return the stored table."""
    path = f"{_warehouse_root(spark, raw_dir)}/{name}"
    parts: tuple[str, ...] = ()
    exprs = None
    if name in PARTITIONED_TABLES:
        parts, exprs = (PARTITION_COLUMN,), {PARTITION_COLUMN: F.year("date_key")}
    n = write_table(table, path, WAREHOUSE_SCHEMAS[name], name, SORT_KEYS[name], parts, exprs)
    spark.sql("CREATE DATABASE IF NOT EXISTS starmart")
    register_table(spark, "starmart", name, path)
    log.warning("stored %d rows in %s", n, name)
    return spark.read.parquet(path).select(*WAREHOUSE_SCHEMAS[name].fieldNames())


# Table builds: each replaces its stored table and returns it.
def build_dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "dim_customer", RawWarehouse.of(spark, raw_dir).table("dim_customer"))


def build_dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "dim_seller", RawWarehouse.of(spark, raw_dir).table("dim_seller"))


def build_dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "dim_product", RawWarehouse.of(spark, raw_dir).table("dim_product"))


def build_fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "fact_sales", RawWarehouse.of(spark, raw_dir).table("fact_sales"))


def build_fact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _store(spark, raw_dir, "fact_payments", RawWarehouse.of(spark, raw_dir).table("fact_payments"))


def build_fact_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    table = facts.build_fact_reviews(raw.reviews, raw.orders, raw.unordered("customers"))
    return _store(spark, raw_dir, "fact_reviews", table)


def build_fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    table = facts.build_fact_orders(
        raw.orders, raw.unordered("customers"), raw.items, raw.payments, raw.reviews
    )
    return _store(spark, raw_dir, "fact_orders", table)


def refresh_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and store all six tables; one row per table with the rows stored."""
    counts = _refresh(RawTables.open(spark, raw_dir), _warehouse_root(spark, raw_dir))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def apply_delivery(spark: SparkSession, delivery_dir: str, root: str, number: int) -> DataFrame:
    """Bring the warehouse under ``root`` up to date with delivery ``number``, the raw exports in
    ``delivery_dir``; the rows that each table held after each delivery so far."""
    raw = RawTables.open(spark, delivery_dir)
    tables = {name: raw.table(name) for name in deliveries.DELIVERED}
    deliveries.apply_delivery(spark, root, number, tables, "starmart")
    return deliveries.row_counts(spark, root)


# Example ad hoc query: the KPIs of every year up to a cap, newest first.
DEFAULT_SQL = """
SELECT d.year,
       CAST(SUM(CAST(f.price AS DECIMAL(18,4)) + CAST(f.freight_value AS DECIMAL(18,4))) AS DOUBLE)
         AS total_revenue,
       COUNT(DISTINCT f.order_id) AS total_orders, COUNT(DISTINCT f.customer_id) AS total_customers
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
WHERE d.year <= :cap
GROUP BY d.year ORDER BY d.year DESC
"""


def warehouse_sql(spark: SparkSession, raw_dir: str, text: str = DEFAULT_SQL,
                  args: dict | None = None) -> DataFrame:
    """Run SQL text over the six tables of the warehouse built from ``raw_dir``."""
    return _warehouse_sql(_warehouse(spark, raw_dir), text, args if args is not None else {"cap": "2018"})


# Dashboard reports of one year.
def yearly_kpis(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.yearly_kpis(_warehouse(spark, raw_dir), year)


def monthly_revenue(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.monthly_revenue(_warehouse(spark, raw_dir), year)


def top_categories(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR,
                   k: int = reports.TOP_K) -> DataFrame:
    return reports.top_categories(_warehouse(spark, raw_dir), year, k)


def payment_mix(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.payment_mix(_warehouse(spark, raw_dir), year)


def installment_profile(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.installment_profile(_warehouse(spark, raw_dir), year)


def revenue_by_state(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.revenue_by_state(_warehouse(spark, raw_dir), year)


def payment_share(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.payment_share(_warehouse(spark, raw_dir), year)


def state_share(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return reports.state_share(_warehouse(spark, raw_dir), year)


def dashboard_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All dashboard reports of all years from the stored tables; raw exports are stored first."""
    wh = _warehouse(spark, raw_dir)
    if not isinstance(wh, StoredWarehouse):
        root = _warehouse_root(spark, raw_dir)
        _refresh(RawTables.open(spark, raw_dir), root)
        wh = StoredWarehouse(spark=spark, root=root)
    return reports.dashboard_reports(wh)


# Revenue over time.
def yearly_kpis_all_years(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.yearly_kpis_all_years(_warehouse(spark, raw_dir))


def monthly_revenue_all_years(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.monthly_revenue_all_years(_warehouse(spark, raw_dir))


def quarterly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.quarterly_revenue(_warehouse(spark, raw_dir))


def revenue_by_weekday(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return trends.revenue_by_weekday(_warehouse(spark, raw_dir), year)


def weekend_revenue_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.weekend_revenue_split(_warehouse(spark, raw_dir))


def average_order_value_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.average_order_value_by_month(_warehouse(spark, raw_dir))


def cumulative_revenue_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.cumulative_revenue_by_year(_warehouse(spark, raw_dir))


def rolling_7day_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.rolling_7day_revenue(_warehouse(spark, raw_dir))


def month_over_month_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.month_over_month_growth(_warehouse(spark, raw_dir))


def year_over_year_growth_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trends.year_over_year_growth_by_month(_warehouse(spark, raw_dir))


def revenue_by_purchase_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return breakdowns.revenue_by_purchase_state(RawWarehouse.of(spark, raw_dir))


def revenue_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    return breakdowns.revenue_cube(_warehouse(spark, raw_dir))


def unusual_sales_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return patterns.unusual_sales_days(_warehouse(spark, raw_dir))


# Baskets and categories.
def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.basket_size_distribution(_warehouse(spark, raw_dir))


def category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return categories.category_revenue(_warehouse(spark, raw_dir))


def category_price_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return categories.category_price_bands(_warehouse(spark, raw_dir))


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return categories.top_products_per_category(_warehouse(spark, raw_dir))


def freight_share_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return categories.freight_share_by_category(_warehouse(spark, raw_dir))


def category_pair_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return categories.category_pair_counts(_warehouse(spark, raw_dir))


def frequent_category_sets(spark: SparkSession, raw_dir: str,
                           min_orders: int = categories.MIN_SET_ORDERS) -> DataFrame:
    return categories.frequent_category_sets(_warehouse(spark, raw_dir), min_orders)


def category_purchase_sequences(spark: SparkSession, raw_dir: str,
                                min_persons: int = patterns.MIN_PERSONS) -> DataFrame:
    return patterns.category_purchase_sequences(_warehouse(spark, raw_dir), min_persons)


def product_recommendations(spark: SparkSession, raw_dir: str,
                            k: int = recommendations.RECOMMENDED) -> DataFrame:
    return recommendations.product_recommendations(_warehouse(spark, raw_dir), k)


# Sellers.
def top_sellers_by_revenue(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR,
                           k: int = reports.TOP_K) -> DataFrame:
    return sellers.top_sellers_by_revenue(_warehouse(spark, raw_dir), year, k)


def revenue_by_seller_state(spark: SparkSession, raw_dir: str, year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return sellers.revenue_by_seller_state(_warehouse(spark, raw_dir), year)


def seller_customer_state_flows(spark: SparkSession, raw_dir: str,
                                year: str = reports.DEFAULT_YEAR) -> DataFrame:
    return sellers.seller_customer_state_flows(_warehouse(spark, raw_dir), year)


def seller_revenue_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sellers.seller_revenue_concentration(_warehouse(spark, raw_dir))


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse(spark, raw_dir)
    return sellers.seller_scorecard(wh, wh.raw.orders)


# Buyers.
def repeat_purchase_interval(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.repeat_purchase_interval(_warehouse(spark, raw_dir))


def review_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return reviews.review_report(raw.reviews, raw.orders)


def review_complaint_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reviews.review_complaint_words(RawTables.open(spark, raw_dir).reviews)


def revenue_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _revenue_audit(RawWarehouse.of(spark, raw_dir))


def repeat_customer_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.repeat_customer_rate(_warehouse(spark, raw_dir))


def customer_rfm(spark: SparkSession, raw_dir: str, as_of=customers.RFM_AS_OF) -> DataFrame:
    return customers.customer_rfm(_warehouse(spark, raw_dir), as_of)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.cohort_retention(_warehouse(spark, raw_dir))


def new_vs_returning_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.new_vs_returning_revenue(_warehouse(spark, raw_dir))


def top_customers_by_revenue(spark: SparkSession, raw_dir: str,
                             k: int = customers.TOP_CUSTOMERS) -> DataFrame:
    return customers.top_customers_by_revenue(_warehouse(spark, raw_dir), k)


def customers_who_moved(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customers_who_moved(RawTables.open(spark, raw_dir).customers)


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return customers.customer_address_history(raw.customers, raw.orders)


# Delivery.
def delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return delivery.delivery_performance(raw.orders, raw.unordered("customers"))


def delivery_days_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return delivery.delivery_days_by_state(raw.orders, raw.unordered("customers"))


def approx_delivery_days_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return delivery.approx_delivery_days_percentiles(raw.orders, raw.unordered("customers"))


def order_lead_time_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return delivery.order_lead_time_breakdown(raw.orders, raw.unordered("customers"))


def time_to_delivery_curve(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return delivery.time_to_delivery_curve(raw.orders, raw.unordered("customers"), as_of)


def open_orders_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.open_orders_by_day(RawTables.open(spark, raw_dir).orders)


def late_delivery_by_seller(spark: SparkSession, raw_dir: str,
                            min_orders: int = delivery.MIN_SELLER_ORDERS) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return delivery.late_delivery_by_seller(raw.orders, raw.items, min_orders)


# Payments.
def voucher_usage_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payments.voucher_usage_by_month(_warehouse(spark, raw_dir))


def installment_bands_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payments.installment_bands_by_type(_warehouse(spark, raw_dir))


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return payments.payment_reconciliation(raw.orders, raw.items, raw.payments)


# Data quality.
def _quality_root(spark: SparkSession, raw_dir: str) -> str:
    return scratch_dir(spark, "quality", input_tag(raw_dir))


def raw_input_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count rule violations in the raw tables, store the report, and return it."""
    path = f"{_quality_root(spark, raw_dir)}/raw_input_quality_report"
    save_replacing(quality.raw_input_quality_report(RawTables.open(spark, raw_dir)).coalesce(1), path)
    return spark.read.parquet(path)


def quarantine_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store clean and quarantined order lines as two tables; return the quarantined ones."""
    raw = RawTables.open(spark, raw_dir)
    clean, quarantined = quality.quarantine_order_items(
        raw.items, raw.orders, raw.unordered("products"), raw.unordered("sellers")
    )
    root = _quality_root(spark, raw_dir)
    save_replacing(clean, f"{root}/order_items_clean")
    save_replacing(quarantined, f"{root}/order_items_quarantine")
    return spark.read.parquet(f"{root}/order_items_quarantine")


def product_size_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.product_size_anomalies(RawTables.open(spark, raw_dir).products)


def translation_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables.open(spark, raw_dir)
    return quality.translation_coverage(raw.products, raw.category_translation)


def order_timeline_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.order_timeline_violations(RawTables.open(spark, raw_dir).orders)


def status_counts_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.status_counts_by_month(RawTables.open(spark, raw_dir).orders)


# Approximate answers.
def approx_distinct_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(_warehouse(spark, raw_dir))


def approx_order_value_quantiles_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles_by_state(_warehouse(spark, raw_dir))


def approx_top_products(spark: SparkSession, raw_dir: str, k: int = approx.TOP_PRODUCTS) -> DataFrame:
    return approx.approx_top_products(_warehouse(spark, raw_dir), k)


# Models.
def late_delivery_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.late_delivery_model(RawTables.open(spark, raw_dir))


def delivery_time_estimate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.delivery_time_estimate(RawTables.open(spark, raw_dir))


def customer_segments_kmeans(spark: SparkSession, raw_dir: str, k: int = models.SEGMENTS) -> DataFrame:
    return models.customer_segments_kmeans(_warehouse(spark, raw_dir), k)


def category_demand_forecast(spark: SparkSession, raw_dir: str,
                             horizon: int = models.FORECAST_HORIZON) -> DataFrame:
    return models.category_demand_forecast(_warehouse(spark, raw_dir), horizon)


# Streaming builds over the raw folder: each runs until every arrived file is processed and
# returns the table it keeps. Progress lives in a checkpoint beside the table, so running a
# job again resumes it (and, with no new files, changes nothing).
def _stream_root(spark: SparkSession, raw_dir: str, name: str) -> str:
    return scratch_dir(spark, "streams", name, input_tag(raw_dir))


def streaming_fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw, root = RawTables.open(spark, raw_dir), _stream_root(spark, raw_dir, "fact_sales")
    streaming.stream_fact_sales(
        spark, stream_path(raw_dir, "order_items"), raw.orders, raw.unordered("customers"),
        f"{root}/table", f"{root}/checkpoint",
    )
    spark.sql("CREATE DATABASE IF NOT EXISTS starmart")
    register_table(spark, "starmart", "fact_sales", f"{root}/table")
    return spark.table("starmart.fact_sales")


def streaming_fact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw, root = RawTables.open(spark, raw_dir), _stream_root(spark, raw_dir, "fact_payments")
    streaming.stream_fact_payments(
        spark, stream_path(raw_dir, "order_payments"), raw.orders, raw.unordered("customers"),
        f"{root}/table", f"{root}/checkpoint",
    )
    spark.sql("CREATE DATABASE IF NOT EXISTS starmart")
    register_table(spark, "starmart", "fact_payments", f"{root}/table")
    return spark.table("starmart.fact_payments")


def streaming_order_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = _stream_root(spark, raw_dir, "order_dedup")
    streaming.stream_order_dedup(
        spark, stream_path(raw_dir, "purchase_orders"), f"{root}/table", f"{root}/checkpoint"
    )
    return spark.read.schema(RAW_SCHEMAS["purchase_orders"]).parquet(f"{root}/table")


def streaming_hourly_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = _stream_root(spark, raw_dir, "hourly_orders")
    streaming.stream_hourly_orders(
        spark, stream_path(raw_dir, "purchase_orders"), f"{root}/current", f"{root}/progress"
    )
    return streaming.current_rows(spark, f"{root}/current").select("window_start", "window_end", "orders")


def streaming_daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw, root = RawTables.open(spark, raw_dir), _stream_root(spark, raw_dir, "daily_revenue")
    streaming.stream_daily_revenue(
        spark, stream_path(raw_dir, "order_items"), raw.orders, raw.unordered("customers"),
        f"{root}/current", f"{root}/progress",
    )
    return streaming.current_rows(spark, f"{root}/current")


def streaming_order_payment_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = _stream_root(spark, raw_dir, "order_payment_match")
    streaming.stream_order_payment_match(
        spark, stream_path(raw_dir, "purchase_orders"), stream_path(raw_dir, "order_payments"),
        f"{root}/table", f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/table")


def event_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Visits of each user: the session table, brought up to date with the event files of the
    folder. (:func:`starmart.streaming.sessions` gives the same from a stored log.)"""
    root = _stream_root(spark, raw_dir, "event_sessions")
    streaming.stream_sessions(spark, stream_path(raw_dir, "events"), root)
    return streaming.current_sessions(spark, f"{root}/sessions").drop("bucket")
