"""Schemas of the raw exports and of the warehouse tables, and the warehouse sort keys."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object], nullable: bool = True) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t in fields])


S, I, D, TS, DT = StringType(), IntegerType(), DoubleType(), TimestampNTZType(), DateType()

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", S),
        ("product_description_lenght", S), ("product_photos_qty", S), ("product_weight_g", S),
        ("product_length_cm", S), ("product_height_cm", S), ("product_width_cm", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "purchase_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
}

# Warehouse tables: no column may hold a null once stored, but for an order's delivery and review.
WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_date": _schema(
        ("date_key", DT), ("year", S), ("quarter", I), ("month", I), ("day", I),
        ("day_name", S), ("is_weekend", I), nullable=False,
    ),
    "dim_customer": _schema(
        ("customer_id", S), ("zip_code", S), ("city", S), ("state", S), nullable=False,
    ),
    "dim_product": _schema(
        ("product_id", S), ("category_name", S), ("weight_g", D), ("length_cm", D),
        ("height_cm", D), ("width_cm", D), nullable=False,
    ),
    "dim_seller": _schema(
        ("seller_id", S), ("zip_code", S), ("city", S), ("state", S), nullable=False,
    ),
    "fact_sales": _schema(
        ("order_id", S), ("line_item_id", I), ("customer_id", S), ("product_id", S),
        ("seller_id", S), ("date_key", DT), ("price", D), ("freight_value", D), nullable=False,
    ),
    "fact_payments": _schema(
        ("order_id", S), ("customer_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D), ("date_key", DT), nullable=False,
    ),
    "fact_reviews": _schema(
        ("review_id", S), ("order_id", S), ("customer_id", S), ("review_score", I),
        ("review_date", DT), ("date_key", DT), nullable=False,
    ),
    "fact_orders": StructType([
        *_schema(
            ("order_id", S), ("customer_id", S), ("date_key", DT), ("order_status", S),
            ("lines", LongType()), ("revenue", D), ("paid", D), nullable=False,
        ),
        *_schema(("delivery_days", D), ("late", I), ("review_score", D)),
    ]),
}

SORT_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_key",),
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id",),
    "fact_sales": ("date_key", "order_id"),
    "fact_payments": ("date_key", "order_id", "payment_sequential"),
    "fact_reviews": ("date_key", "order_id", "review_id"),
    "fact_orders": ("date_key", "order_id"),
}

# Facts are stored partitioned by the purchase year so that reports for one year read one
# folder. The column exists only in storage; it is not part of the table schema above.
PARTITION_COLUMN = "order_year"
PARTITIONED_TABLES = ("fact_sales", "fact_payments", "fact_reviews", "fact_orders")
