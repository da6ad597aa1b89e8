"""Loading CSV exports into typed raw tables as their files arrive.

A stream passes on only the names of new files. Each batch reads the header of every file, so
columns are matched by name whatever their order, and stores the batch under its own number:
a batch that is repeated after a stop replaces what it had written.
"""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.text import is_missing
from starmart.sources.schemas import RAW_SCHEMAS
from starmart.sources.storage import save_replacing
from starmart.streaming.sinks import BATCH_COLUMN, run_to_end

FILES_PER_BATCH = 1000


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a CSV file's first line; an empty file has none."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line.removeprefix("﻿")]), ())) if line else ()


def read_exports(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """The rows of CSV files of one raw table, with the table's columns and types.

    Files may order their columns differently and have more of them. A file without a needed
    column, a row that is cut short and a value that does not fit its type are errors. Missing
    values become null in every column; all other text is kept as it is."""
    schema = RAW_SCHEMAS[table]
    by_header: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path in paths:
        if header := read_header(spark, path):
            by_header[header].append(path)
    rows = spark.createDataFrame([], schema)
    for header, files in by_header.items():
        lost = [f.name for f in schema if f.name not in header]
        if lost:
            raise ValueError(f"{files[0]} lacks column {', '.join(lost)} of table {table}")
        read = (
            spark.read.schema(StructType([StructField(c, StringType()) for c in header]))
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(files)
        )
        # NaN is one of the missing tokens, so no number is NaN after this.
        typed = [F.when(~is_missing(f.name), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema]
        rows = rows.unionByName(read.select(*typed))
    return rows


def stream_csv_import(
    spark: SparkSession,
    source: str,
    table: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Add the CSV files that arrived under ``source`` to the stored raw table at ``table_path``
    and stop. Each file is loaded once, whatever its age, also over stops and restarts.

    A file is read by one task, because fields may hold line breaks; exports of many files load
    in parallel. Read the table with :func:`imported_table`."""

    def store(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        save_replacing(read_exports(spark, paths, table), f"{table_path}/{BATCH_COLUMN}={batch_id}")

    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFileAge", "36500d")
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .option("pathGlobFilter", "*.csv")
        .load(source)
        .select("path")
    )
    return run_to_end(
        files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    )


def imported_table(spark: SparkSession, table: str, table_path: str) -> DataFrame:
    """The raw table stored at ``table_path``."""
    stored = StructType([*RAW_SCHEMAS[table], StructField(BATCH_COLUMN, StringType())])
    return spark.read.schema(stored).parquet(table_path).drop(BATCH_COLUMN)


def import_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count`` and ``missing_values`` (nulls in all columns) per table."""
    report = None
    for name, rows in tables.items():
        nulls = sum((F.col(c).isNull().cast("bigint") for c in rows.columns), F.lit(0))
        line = rows.agg(
            F.count("*").alias("row_count"), F.coalesce(F.sum(nulls), F.lit(0)).alias("missing_values")
        ).select(F.lit(name).alias("table_name"), "row_count", "missing_values")
        report = line if report is None else report.unionByName(line)
    return report
