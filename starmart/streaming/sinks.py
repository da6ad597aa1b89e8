"""Stream sources, idempotent update logs, and running a stream over what has arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.operators.dedup import keep_last
from starmart.plans.incremental import applied_slices, version_path
from starmart.sources.schemas import RAW_SCHEMAS
from starmart.sources.storage import save_replacing

BATCH_COLUMN = "batch_id"


def read_raw_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw table as a stream of Parquet files under ``source`` (a folder or glob), with the
    declared raw schema. Files are taken oldest first; ``max_files_per_trigger`` bounds the
    size of one micro-batch."""
    # Without a long age limit, files a week older than the newest one would never be read.
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def run_to_end(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start the stream with an available-now trigger (process everything that has arrived,
    in as many micro-batches as the source limits ask for, then stop) and wait for it."""
    writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    query.awaitTermination()
    return query


def update_log_writer(path: str):
    """A foreachBatch function that writes each micro-batch's updated rows to
    ``path/batch_id=<id>``, replacing that folder. A batch replayed after a failure rewrites
    its own folder, so the log never holds a batch twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        save_replacing(batch, f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def current_table_writer(path: str, keys: Sequence[str]):
    """A foreachBatch function that keeps a table of the latest row per key under ``path``.

    Each micro-batch brings the rows that changed and writes the next version of the table, committed
    as a whole; :func:`current_rows` reads the last one. A batch replayed after a stop starts from the
    same version as before. Meant for tables of totals, which stay small however long the stream runs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COLUMN, F.lit(1))
        before = min(applied_slices(batch.sparkSession, path), batch_id)
        if before:
            old = batch.sparkSession.read.parquet(version_path(path, before))
            rows = old.withColumn(BATCH_COLUMN, F.lit(0)).unionByName(rows)
        # A shuffle: coalesce would run the whole last step of the stream in one task.
        save_replacing(keep_last(rows, keys, BATCH_COLUMN).repartition(1), version_path(path, batch_id + 1))

    return write


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`current_table_writer` keeps, as its last whole batch left it."""
    return spark.read.parquet(version_path(path, applied_slices(spark, path)))
