"""Buyer reviews: satisfaction by delivery, and the words that go with complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import MISSING_TOKENS

LOW_SCORE = 2
MIN_REVIEWS = 20


def review_report(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month and delivery (on_time, late or none): number of reviews, mean score,
    share of low scores and mean days to an answer. Repeated rows count once."""
    order = orders.dropDuplicates(["order_id"]).select(
        "order_id",
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"),
        F.when(F.col("order_delivered_customer_date").isNull(), "none")
        .when(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), "late")
        .otherwise("on_time")
        .alias("delivery"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    return (
        reviews.dropDuplicates(["review_id", "order_id"]).join(order, "order_id")
        .groupBy("month", "delivery")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            F.avg((F.col("review_score") <= LOW_SCORE).cast("int")).alias("low_share"),
            (F.avg(seconds) / 86400).alias("avg_answer_days"),
        )
    )


def review_complaint_words(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Per word in at least ``min_reviews`` comments: how many reviews hold it, and how many of
    them have a low score. A word is a run of letters and combining marks in lower case."""
    comment = F.col("review_comment_message")
    words = F.array_distinct(F.regexp_extract_all(F.lower(comment), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    return (
        reviews.dropDuplicates(["review_id", "order_id"])
        .where(comment.isNotNull() & ~comment.isin(*MISSING_TOKENS))
        .select(F.explode(words).alias("word"), (F.col("review_score") <= LOW_SCORE).cast("int").alias("low"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
        .where(F.col("reviews") >= min_reviews)
        .withColumn("low_share", F.col("low_reviews") / F.col("reviews"))
    )


REVIEW_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders), r AS (SELECT DISTINCT * FROM order_reviews)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       CASE WHEN o.order_delivered_customer_date IS NULL THEN 'none'
            WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 'late'
            ELSE 'on_time' END AS delivery,
       COUNT(*) AS reviews, AVG(r.review_score) AS avg_score,
       AVG(CASE WHEN r.review_score <= 2 THEN 1 ELSE 0 END) AS low_share,
       AVG(date_diff('second', r.review_creation_date, r.review_answer_timestamp)) / 86400 AS avg_answer_days
FROM r JOIN o ON r.order_id = o.order_id GROUP BY 1, 2
"""

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)

REVIEW_COMPLAINT_WORDS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM order_reviews), w AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\\p{{L}}\\p{{M}}]+'))) AS word,
         CASE WHEN review_score <= 2 THEN 1 ELSE 0 END AS low
  FROM r WHERE review_comment_message NOT IN ({_TOKENS}))
SELECT word, COUNT(*) AS reviews, CAST(SUM(low) AS BIGINT) AS low_reviews, SUM(low) / COUNT(*) AS low_share
FROM w GROUP BY word HAVING COUNT(*) >= {MIN_REVIEWS}
"""
