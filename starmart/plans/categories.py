"""Product-category reports: money per category, best sellers per category, the freight
share, categories bought together, and frequent category sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import line_revenue, money_sum
from starmart.plans.sql import CAL_SALES, REVENUE, with_tables
from starmart.plans.sql import money_sum as sql_sum
from starmart.plans.warehouse import Warehouse
from starmart.sources.storage import checkpointed

TOP_PER_CATEGORY = 3


def category_revenue(wh: Warehouse) -> DataFrame:
    """Revenue, lines and distinct orders per (year, English category) of calendar facts.

    Lines of products missing from dim_product drop out; 'Unknown' is a category like any.
    Lines are first summed per (year, product, order), so the join to the product dimension
    sees each order's product once.
    """
    f = wh.calendar_facts("sales")
    per = f.groupBy("year", "product_id", "order_id").agg(
        F.sum(line_revenue()).alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    return (
        per.join(wh.dim_product().select("product_id", "category_name"), "product_id")
        .groupBy("year", "category_name")
        .agg(
            money_sum("_rev").alias("revenue"),
            F.sum("_n").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def top_products_per_category(wh: Warehouse, k: int = TOP_PER_CATEGORY) -> DataFrame:
    """The ``k`` products with the most lines in each category (ties by product_id).

    Lines are counted per product before the join (hot products combine on the map side).
    The rank filter lets Spark keep only the best ``k`` rows per category in each partition
    before the shuffle (a window group limit), so a category with very many products never
    sends them all to one task.
    """
    f = wh.calendar_facts("sales")
    per_product = f.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    ranked = per_product.join(
        wh.dim_product().select("product_id", "category_name"), "product_id"
    ).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category_name").orderBy(F.desc("lines"), F.asc("product_id"))
        ),
    )
    return ranked.where(F.col("rank") <= k).select("category_name", "rank", "product_id", "lines")


def freight_share_by_category(wh: Warehouse) -> DataFrame:
    """Price total, freight total and freight / (price + freight) per category."""
    f = wh.calendar_facts("sales")
    per_product = f.groupBy("product_id").agg(
        F.sum(F.col("price").cast("decimal(18,4)")).alias("_p"),
        F.sum(F.col("freight_value").cast("decimal(18,4)")).alias("_f"),
    )
    totals = (
        per_product.join(wh.dim_product().select("product_id", "category_name"), "product_id")
        .groupBy("category_name")
        .agg(money_sum("_p").alias("price_total"), money_sum("_f").alias("freight_total"))
    )
    return totals.withColumn(
        "freight_share",
        F.try_divide(F.col("freight_total"), F.col("price_total") + F.col("freight_total")),
    )


def order_categories(wh: Warehouse) -> DataFrame:
    """Each delivered order with the sorted, distinct categories of its known products.

    Over all fact rows, any date. The category set of one order is bounded by the number of
    categories, so collecting it per order is safe.
    """
    f = wh.sales().select("order_id", "product_id")
    return (
        f.join(wh.dim_product().select("product_id", "category_name"), "product_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category_name")).alias("categories"))
    )


def category_pair_counts(wh: Warehouse) -> DataFrame:
    """For each pair of categories bought in one order, the number of such orders.

    Orders are first grouped by their exact category set, so pairs are generated once per
    distinct set (with the number of orders holding it) rather than once per order; the
    pairs of a set are bounded by the number of categories, not by the data.
    """
    sets = order_categories(wh).where(F.size("categories") >= 2)
    by_set = sets.groupBy("categories").agg(F.count(F.lit(1)).alias("_orders"))
    a = F.posexplode("categories").alias("_i", "category_a")
    first = by_set.select("categories", "_orders", a)
    pairs = first.select(
        "category_a",
        "_orders",
        F.explode(F.slice("categories", F.col("_i") + 2, F.size("categories"))).alias("category_b"),
    )
    return pairs.groupBy("category_a", "category_b").agg(F.sum("_orders").alias("orders"))


# Reference SQL.
CATEGORY_REVENUE_SQL = with_tables("fact_sales", "dim_date", "dim_product") + f"""
SELECT d.year, p.category_name, {sql_sum(REVENUE)} AS revenue, COUNT(*) AS lines,
       COUNT(DISTINCT f.order_id) AS orders
FROM {CAL_SALES} JOIN dim_product p ON f.product_id = p.product_id
GROUP BY d.year, p.category_name
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = with_tables("fact_sales", "dim_date", "dim_product") + f"""
SELECT category_name, rank, product_id, lines FROM (
  SELECT p.category_name, f.product_id, COUNT(*) AS lines,
         CAST(row_number() OVER (PARTITION BY p.category_name
                                 ORDER BY COUNT(*) DESC, f.product_id) AS INTEGER) AS rank
  FROM {CAL_SALES} JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.category_name, f.product_id)
WHERE rank <= 3
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = with_tables("fact_sales", "dim_date", "dim_product") + f"""
SELECT category_name, price_total, freight_total,
       CASE WHEN price_total + freight_total = 0 THEN NULL
            ELSE freight_total / (price_total + freight_total) END AS freight_share
FROM (SELECT p.category_name, {sql_sum('CAST(f.price AS DECIMAL(18,4))')} AS price_total,
             {sql_sum('CAST(f.freight_value AS DECIMAL(18,4))')} AS freight_total
      FROM {CAL_SALES} JOIN dim_product p ON f.product_id = p.product_id
      GROUP BY p.category_name)
"""

CATEGORY_PAIR_COUNTS_SQL = with_tables("fact_sales", "dim_product") + """
, oc AS (SELECT DISTINCT f.order_id, p.category_name FROM fact_sales f
         JOIN dim_product p ON f.product_id = p.product_id)
SELECT a.category_name AS category_a, b.category_name AS category_b, COUNT(*) AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category_name < b.category_name
GROUP BY a.category_name, b.category_name
"""


MIN_SET_ORDERS = 20


def frequent_category_sets(wh: Warehouse, min_orders: int = MIN_SET_ORDERS) -> DataFrame:
    """Every category set contained in the category sets of at least ``min_orders`` orders.

    Mined with Spark ML's parallel FP-growth over one transaction per delivered order (its
    distinct categories). FP-growth takes a support fraction and keeps sets whose count is at
    least ceil(fraction x orders); the fraction (min_orders - 0.5) / orders makes that ceiling
    exactly ``min_orders`` whatever the rounding of the division. The number of orders is the
    one value brought to the driver.
    """
    from pyspark.ml.fpm import FPGrowth

    schema = "categories array<string>, size int, orders bigint"
    sets = checkpointed(order_categories(wh).select("categories"))
    n = sets.count()
    min_orders = max(1, int(min_orders))
    if n == 0 or min_orders > n:
        return wh.spark.createDataFrame([], schema)
    model = FPGrowth(itemsCol="categories", minSupport=(min_orders - 0.5) / n).fit(sets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("categories"),
        F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
    )


# Price bands of a sold line, by unit price: lower bound included, upper bound excluded.
PRICE_BANDS = (("<25", 25.0), ("25-50", 50.0), ("50-100", 100.0), ("100-200", 200.0),
               ("200-500", 500.0))
TOP_PRICE_BAND = "500+"


def price_band(price: F.Column) -> F.Column:
    """The band label of a unit price."""
    band = None
    for label, upper in PRICE_BANDS:
        band = (F.when(price < upper, label) if band is None else band.when(price < upper, label))
    return band.otherwise(TOP_PRICE_BAND)


def category_price_bands(wh: Warehouse) -> DataFrame:
    """Sold lines, distinct orders and revenue per (year, English category, price band) of
    calendar facts whose product has a dim_product row: the price mix of each category."""
    f = wh.calendar_facts("sales").withColumn("price_band", price_band(F.col("price")))
    per = f.groupBy("year", "product_id", "price_band", "order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(line_revenue()).alias("_rev")
    )
    return (
        per.join(wh.dim_product().select("product_id", "category_name"), "product_id")
        .groupBy("year", "category_name", "price_band")
        .agg(
            F.sum("_n").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            money_sum("_rev").alias("revenue"),
        )
    )


CATEGORY_PRICE_BANDS_SQL = with_tables("fact_sales", "dim_date", "dim_product") + f"""
SELECT d.year, p.category_name,
       CASE WHEN f.price < 25 THEN '<25' WHEN f.price < 50 THEN '25-50'
            WHEN f.price < 100 THEN '50-100' WHEN f.price < 200 THEN '100-200'
            WHEN f.price < 500 THEN '200-500' ELSE '500+' END AS price_band,
       COUNT(*) AS lines, COUNT(DISTINCT f.order_id) AS orders, {sql_sum(REVENUE)} AS revenue
FROM {CAL_SALES} JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
"""
