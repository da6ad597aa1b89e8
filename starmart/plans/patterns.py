"""Patterns over time: unusual sales days per category, and category sequences that recur across
the purchases of different persons."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.sql import CAL_SALES, with_tables
from starmart.plans.warehouse import Warehouse
from starmart.sources.storage import checkpointed

COMPARED_WEEKS = 8
#: Makes the median distance from the median estimate the standard deviation of normal data.
MEDIAN_TO_DEVIATION = 1.4826
UNUSUAL_SPREADS = 5
MIN_PERSONS = 5


def array_median(values: Column) -> Column:
    """Median of an array of numbers, the mean of the middle two for an even count."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return F.when(n > 0, (F.get(ordered, low) + F.get(ordered, high)) / 2)


def unusual_sales_days(wh: Warehouse) -> DataFrame:
    """Days on which a category sold far more or fewer lines than on the same weekday of the eight
    weeks before and after.

    ``usual_lines`` is the median of these days, and a day is reported if it lies more than five
    typical deviations from it (at least five lines). Medians keep one sale day from raising the
    bar for the others. Days without sales count as 0. The windows run over one row per category
    and calendar day."""
    sold = wh.calendar_facts("sales").groupBy("product_id", "date_key").count()
    daily = checkpointed(
        sold.join(wh.dim_product().select("product_id", "category_name"), "product_id")
        .groupBy("category_name", "date_key")
        .agg(F.sum("count").alias("sold"))
    )
    first, last = daily.agg(F.min("date_key"), F.max("date_key")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date_key")
    grid = daily.select("category_name").distinct().select("category_name", days)
    grid = grid.join(daily, ["category_name", "date_key"], "left").select(
        "category_name", "date_key", F.coalesce("sold", F.lit(0)).alias("lines")
    )
    order = Window.partitionBy("category_name").orderBy("date_key")
    weeks = range(1, COMPARED_WEEKS + 1)
    others = F.array(*(f("lines", 7 * w).over(order) for w in weeks for f in (F.lag, F.lead)))
    # Saved in between, as the distances would otherwise work out the median for each day again.
    compared = checkpointed(grid.withColumn("others", F.array_compact(others)))
    compared = checkpointed(compared.withColumn("usual_lines", array_median(F.col("others"))))
    apart = F.transform("others", lambda x: F.abs(x - F.col("usual_lines")))
    spread = MEDIAN_TO_DEVIATION * array_median(apart)
    unusual = F.abs(F.col("lines") - F.col("usual_lines")) > UNUSUAL_SPREADS * F.greatest(spread, F.lit(1.0))
    return compared.where(unusual).select("category_name", "date_key", "lines", "usual_lines")


def purchase_sequences(wh: Warehouse) -> DataFrame:
    """Each person's ``sequence`` of purchase days in order, a day being the set of its categories.
    Its length is bounded by the calendar and the number of categories."""
    sold = wh.sales().select("customer_id", "date_key", "product_id").distinct()
    bought = sold.join(wh.dim_product().select("product_id", "category_name"), "product_id")
    days = bought.groupBy("customer_id", "date_key").agg(
        F.array_sort(F.collect_set("category_name")).alias("categories")
    )
    people = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("date_key", "categories"))).alias("days"))
    return people.select("customer_id", F.col("days.categories").alias("sequence"))


def frequent_sequences(people: DataFrame, min_persons: int) -> DataFrame:
    """``sequence`` and ``persons`` of all sequences of sets that at least ``min_persons`` rows of
    ``people`` have, of any length (PrefixSpan)."""
    people = checkpointed(people.select("sequence"))
    total = people.count()
    if not total:
        return people.withColumn("persons", F.lit(0).cast("bigint"))
    # Half a person less, so that rounding the share back to a count cannot miss.
    miner = PrefixSpan(minSupport=min(1.0, (min_persons - 0.5) / total), maxPatternLength=(1 << 31) - 1)
    found = miner.findFrequentSequentialPatterns(people)
    return found.where(F.col("freq") >= min_persons).select(
        F.transform("sequence", lambda s: F.array_sort(s)).alias("sequence"), F.col("freq").alias("persons")
    )


def category_purchase_sequences(wh: Warehouse, min_persons: int = MIN_PERSONS) -> DataFrame:
    """What people buy next: sequences of category sets that ``min_persons`` persons or more have
    bought in this order, with other purchases between them or not."""
    return frequent_sequences(purchase_sequences(wh), min_persons)


# Reference SQL (DuckDB, raw tables as views).
UNUSUAL_SALES_DAYS_SQL = with_tables("fact_sales", "dim_date", "dim_product") + f"""
, s AS (SELECT p.category_name, f.date_key FROM {CAL_SALES} JOIN dim_product p ON f.product_id = p.product_id),
span AS (SELECT MIN(date_key) AS a, MAX(date_key) AS b FROM s),
g AS (SELECT category_name, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date_key
      FROM (SELECT DISTINCT category_name FROM s), span),
l AS (SELECT g.category_name, g.date_key, COUNT(s.date_key) AS lines
      FROM g LEFT JOIN s ON g.category_name = s.category_name AND g.date_key = s.date_key GROUP BY ALL),
o AS (SELECT l.category_name, l.date_key, l.lines, x.lines AS other
      FROM l JOIN l x ON l.category_name = x.category_name AND l.date_key <> x.date_key
       AND abs(l.date_key - x.date_key) <= 56 AND (l.date_key - x.date_key) % 7 = 0),
u AS (SELECT category_name, date_key, lines, list(other) AS others, median(other) AS usual_lines FROM o GROUP BY ALL)
SELECT category_name, date_key, lines, usual_lines FROM u
WHERE abs(lines - usual_lines)
  > 5 * greatest(1.4826 * list_median(list_transform(others, lambda x: abs(x - usual_lines))), 1)
"""
