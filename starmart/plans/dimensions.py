"""The four warehouse dimensions: calendar, person, product and seller."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    blank_to_null,
    capitalize_first,
    fill_missing,
    number_or_zero,
    title_case,
)
from starmart.operators import date_spine, keep_last
from starmart.sources.raw import TABLE_ORDER

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2021, 12, 31)
SIZE_COLUMNS = ("weight_g", "length_cm", "height_cm", "width_cm")
UNKNOWN_CATEGORY = "Unknown"


def calendar_attributes(d: F.Column) -> dict[str, F.Column]:
    """The calendar's attributes of a date: year (text), quarter, month, day, English weekday
    name and a weekend flag (1 for Saturday and Sunday)."""
    day_name = F.date_format(d, "EEEE")
    return {
        "year": F.year(d).cast("string"),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_name": day_name,
        "is_weekend": day_name.isin("Saturday", "Sunday").cast("int"),
    }


def build_dim_date(
    spark: SparkSession, start: dt.date | str = CALENDAR_START, end: dt.date | str = CALENDAR_END
) -> DataFrame:
    """The calendar: one row per day from ``start`` to ``end`` with its attributes."""
    d = F.col("date_key")
    return date_spine(spark, start, end).select(
        d, *[c.alias(name) for name, c in calendar_attributes(d).items()]
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Raw customer records with missing text as '' (``src_order`` kept)."""
    return customers.select(
        fill_missing("customer_id").alias("customer_id"),
        fill_missing("customer_unique_id").alias("customer_unique_id"),
        fill_missing("customer_zip_code_prefix").alias("zip_code"),
        fill_missing("customer_city").alias("city"),
        fill_missing("customer_state").alias("state"),
        TABLE_ORDER,
    )


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """One row per person (``customer_unique_id``), from the person's last record in table order.

    Zip code and state are kept as written; the city is title-cased after the last record is
    picked, so the interpreted string function runs once per person rather than per record.
    A person who moved therefore carries the address of the last listed record.
    """
    last = keep_last(
        clean_customers(customers).drop("customer_id"), ["customer_unique_id"], TABLE_ORDER
    )
    return last.select(
        F.col("customer_unique_id").alias("customer_id"),
        "zip_code",
        title_case("city").alias("city"),
        "state",
    )


def build_dim_seller(sellers: DataFrame) -> DataFrame:
    """One row per seller, from the seller's last row in table order, city title-cased."""
    cleaned = sellers.select(
        fill_missing("seller_id").alias("seller_id"),
        fill_missing("seller_zip_code_prefix").alias("zip_code"),
        fill_missing("seller_city").alias("city"),
        fill_missing("seller_state").alias("state"),
        TABLE_ORDER,
    )
    last = keep_last(cleaned, ["seller_id"], TABLE_ORDER)
    return last.select("seller_id", "zip_code", title_case("city").alias("city"), "state")


def current_translations(translation: DataFrame) -> DataFrame:
    """The last translation row per Portuguese category name, missing text as ''."""
    cleaned = translation.select(
        fill_missing("product_category_name").alias("product_category_name"),
        fill_missing("product_category_name_english").alias("english"),
        TABLE_ORDER,
    )
    return keep_last(cleaned, ["product_category_name"], TABLE_ORDER)


def current_products(products: DataFrame) -> DataFrame:
    """The last raw row per product, all text columns with missing values as ''."""
    cols = ["product_id", "product_category_name", *[f"product_{c}" for c in SIZE_COLUMNS]]
    cleaned = products.select(*[fill_missing(c).alias(c) for c in cols], TABLE_ORDER)
    return keep_last(cleaned, ["product_id"], TABLE_ORDER)


def english_category(english) -> F.Column:
    """'Unknown' for no translation or a blank one, else the translation capitalized."""
    return F.coalesce(capitalize_first(blank_to_null(english)), F.lit(UNKNOWN_CATEGORY))


def build_dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product: English category (or 'Unknown') and four sizes as numbers.

    The category comes from the last translation row for the product's exact category text;
    no translation, or one that is empty or white space, gives 'Unknown', and the Portuguese
    name is never used. Sizes that are missing or not plain numbers become 0.0. The last row
    per product is picked before the join, so the join sees one row per product; the lookup
    is one row per category, which adaptive execution broadcasts once it has measured it.
    """
    return translated_products(current_products(products), current_translations(translation))


def translated_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """The dim_product rows of :func:`current_products` and :func:`current_translations`."""
    joined = products.join(translations, "product_category_name", "left")
    return joined.select(
        "product_id",
        english_category(F.col("english")).alias("category_name"),
        *[number_or_zero(F.col(f"product_{c}")).alias(c) for c in SIZE_COLUMNS],
    )


# Reference SQL (DuckDB, over the raw tables as views) for the dimension builds. Missing text
# is null or one of the missing tokens; table order is the scan order of each raw table.
_MISSING = (
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', "
    "'#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)


def _fill(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} IN {_MISSING} THEN '' ELSE {col} END"


def _title(col: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all("
        + col
        + r", '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), "
        + "lambda w: upper(left(w, 1)) || lower(substr(w, 2))), '')"
    )


DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS VARCHAR) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name,
       CASE WHEN dayname(d) IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend
FROM range(DATE '2016-01-01', DATE '2022-01-01', INTERVAL 1 DAY) t(d)
"""

DIM_CUSTOMER_SQL = f"""
SELECT customer_id, zip_code, {_title('city')} AS city, state FROM (
  SELECT {_fill('customer_unique_id')} AS customer_id,
         {_fill('customer_zip_code_prefix')} AS zip_code,
         {_fill('customer_city')} AS city, {_fill('customer_state')} AS state,
         row_number() OVER (PARTITION BY {_fill('customer_unique_id')} ORDER BY rn DESC) AS pick
  FROM (SELECT *, row_number() OVER () AS rn FROM customers)
) WHERE pick = 1
"""

DIM_SELLER_SQL = f"""
SELECT seller_id, zip_code, {_title('city')} AS city, state FROM (
  SELECT {_fill('seller_id')} AS seller_id, {_fill('seller_zip_code_prefix')} AS zip_code,
         {_fill('seller_city')} AS city, {_fill('seller_state')} AS state,
         row_number() OVER (PARTITION BY {_fill('seller_id')} ORDER BY rn DESC) AS pick
  FROM (SELECT *, row_number() OVER () AS rn FROM sellers)
) WHERE pick = 1
"""

_NUM = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'"


def _number(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, {_NUM}) "
        f"THEN CAST(trim(regexp_extract({col}, {_NUM}, 1)) AS DOUBLE) ELSE 0.0 END"
    )


DIM_PRODUCT_SQL = f"""
WITH p AS (
  SELECT * FROM (
    SELECT {_fill('product_id')} AS product_id, {_fill('product_category_name')} AS cat,
           {_fill('product_weight_g')} AS w, {_fill('product_length_cm')} AS l,
           {_fill('product_height_cm')} AS h, {_fill('product_width_cm')} AS wd,
           row_number() OVER (PARTITION BY {_fill('product_id')} ORDER BY rn DESC) AS pick
    FROM (SELECT *, row_number() OVER () AS rn FROM products)
  ) WHERE pick = 1
), t AS (
  SELECT * FROM (
    SELECT {_fill('product_category_name')} AS cat,
           {_fill('product_category_name_english')} AS english,
           row_number() OVER (PARTITION BY {_fill('product_category_name')} ORDER BY rn DESC) AS pick
    FROM (SELECT *, row_number() OVER () AS rn FROM category_translation)
  ) WHERE pick = 1
)
SELECT p.product_id,
       CASE WHEN t.english IS NULL OR regexp_matches(t.english, '^\\s*$') THEN 'Unknown'
            ELSE upper(left(t.english, 1)) || lower(substr(t.english, 2)) END AS category_name,
       {_number('p.w')} AS weight_g, {_number('p.l')} AS length_cm,
       {_number('p.h')} AS height_cm, {_number('p.wd')} AS width_cm
FROM p LEFT JOIN t ON p.cat = t.cat
"""
