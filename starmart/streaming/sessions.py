"""Visits: each user's events cut into sessions at long pauses, from a stored log or a live one.

Sessions are built from parts. Parts of one user whose gap is shorter than the pause belong
together, whatever the order in which they are merged, so the same rule joins single events, the
pieces of one session from different hours, and late events with sessions stored long before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.storage import path_exists, save_replacing
from starmart.streaming.sinks import BATCH_COLUMN, run_to_end

PAUSE = "30 minutes"
BUCKETS = 64
PURCHASE = "purchase"
EVENTS = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
)
SESSION = ["user_id", "session_start", "session_end", "events", "purchases"]


def merge_parts(parts: DataFrame, pause: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Join the parts of sessions (``SESSION`` columns) of each user, and of equal ``within``, that are
    less than ``pause`` apart."""
    keys = ["user_id", *within]
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.col("session_start") >= before + F.expr(f"INTERVAL {pause}"))
    numbered = parts.withColumn("begins", starts.cast("int")).withColumn("number", F.sum("begins").over(order))
    return numbered.groupBy(*keys, "number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    ).select(*SESSION)


def sessions(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """``user_id``, ``session_start``, ``session_end``, ``events`` and ``purchases`` of every session.

    Equal rows count once; events without a time or a user are left out. Events are first joined
    within each hour, so a user with very many events is spread over tasks by the hour, and only a
    few parts an hour meet in the window over the whole user."""
    named = events.where("ts is not null and user_id is not null").withColumn("hour", F.date_trunc("hour", "ts"))
    # Equal rows share user and hour, so one shuffle serves both steps.
    once = named.repartition("user_id", "hour").distinct()
    single = once.select(
        "user_id",
        "hour",
        F.col("ts").alias("session_start"),
        F.col("ts").alias("session_end"),
        F.lit(1).cast("bigint").alias("events"),
        F.coalesce(F.col("event_type") == PURCHASE, F.lit(False)).cast("bigint").alias("purchases"),
    )
    return merge_parts(merge_parts(single, pause, ("hour",)), pause)


def _unseen(spark: SparkSession, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The distinct events of ``batch`` that no earlier batch brought; only stored events of the same
    days are read."""
    new = batch.where("ts is not null and user_id is not null").distinct()
    new = new.withColumn("day", F.col("ts").cast("date"))
    if not path_exists(spark, path):
        return new
    days = [r["day"] for r in new.select("day").distinct().collect()]
    seen = spark.read.schema(f"{EVENTS}, {BATCH_COLUMN} bigint, day date").parquet(path)
    seen = seen.where((F.col(BATCH_COLUMN) < batch_id) & F.col("day").isin(days)).alias("seen")
    same = [F.col(f"seen.{c}").eqNullSafe(new[c]) for c in batch.columns]
    return new.join(seen, [F.col("seen.user_id") == new["user_id"], F.col("seen.ts") == new["ts"], *same], "left_anti")


def current_sessions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The sessions stored at ``path`` with their ``bucket``: of each bucket what the latest batch wrote
    (the latest before batch ``before``, if given)."""
    stored = spark.read.schema(
        "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, "
        f"purchases bigint, {BATCH_COLUMN} bigint, bucket int"
    ).parquet(path)
    if before is not None:
        stored = stored.where(F.col(BATCH_COLUMN) < before)
    latest = stored.groupBy("bucket").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return stored.join(F.broadcast(latest), ["bucket", BATCH_COLUMN]).select(*SESSION, "bucket")


def stream_sessions(
    spark: SparkSession,
    source: str,
    root: str,
    pause: str = PAUSE,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Bring the sessions stored under ``root`` up to date with the event files that arrived under
    ``source`` and stop. Read them with :func:`current_sessions` at ``root/sessions``.

    Events count however late they come: one can lengthen a session or join two. Users fall into
    buckets; a batch merges its events with the stored sessions of the buckets that it touches and
    writes only these anew, under its own number. A batch that is repeated after a stop starts
    from the same earlier state and replaces its own files, so nothing is lost or counted twice.
    Use the same ``pause`` for all runs over one ``root``."""
    reader = spark.readStream.schema(EVENTS).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    seen, table = f"{root}/events", f"{root}/sessions"

    def update(batch: DataFrame, batch_id: int) -> None:
        folder = f"{seen}/{BATCH_COLUMN}={batch_id}"
        save_replacing(_unseen(spark, batch, seen, batch_id), folder, ("day",))
        new = spark.read.schema(f"{EVENTS}, day date").parquet(folder).drop("day")
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int")
        parts = sessions(new, pause).withColumn("bucket", bucket)
        if path_exists(spark, table):
            touched = F.broadcast(parts.select("bucket").distinct())
            stored = current_sessions(spark, table, batch_id)
            parts = parts.unionByName(stored.join(touched, "bucket", "left_semi"))
        merged = merge_parts(parts, pause).withColumn("bucket", bucket)
        save_replacing(merged.repartition("bucket"), f"{table}/{BATCH_COLUMN}={batch_id}", ("bucket",))

    events = reader.parquet(source)
    return run_to_end(
        events.writeStream.option("checkpointLocation", f"{root}/progress").foreachBatch(update)
    )


# Reference SQL (DuckDB, the event log as view ``events``) for sessions cut at pauses of 30 minutes.
SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
b AS (SELECT *, coalesce(ts - lag(ts) OVER w < INTERVAL 30 MINUTE, false) AS goes_on FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, COUNT(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS number FROM b)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM n GROUP BY user_id, number
"""
