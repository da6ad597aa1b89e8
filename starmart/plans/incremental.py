"""Merging batches of raw records into stored dimensions instead of rebuilding them.

A dimension store is a folder of versions ``v000001``, ``v000002``, ...: version n is the
dimension after slice n was merged, written in full and committed by Spark's ``_SUCCESS``
marker. Merging slice n reads version n - 1, replaces the rows of every key in the slice by
the slice's last row for that key (cleaned exactly as the full build cleans it), keeps all
other rows, and writes version n. So

* re-merging a slice rewrites the same version with the same rows;
* after a stop, the next slice to merge is one past the highest committed version;
* after all slices the store equals the full build over the concatenated slices, because
  the last row of a key over the whole table is its last row in the last slice holding it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.dimensions import build_dim_customer, build_dim_product, build_dim_seller
from starmart.plans.warehouse import register_table
from starmart.sources.raw import TABLE_ORDER
from starmart.sources.schemas import SORT_KEYS, WAREHOUSE_SCHEMAS
from starmart.sources.storage import list_names, path_exists, save_replacing, write_table

Build = Callable[[DataFrame], DataFrame]


def version_path(store: str, n: int) -> str:
    return f"{store.rstrip('/')}/v{n:06d}"


def applied_slices(spark: SparkSession, store: str) -> int:
    """Number of the last committed slice (0 when nothing is merged yet)."""
    done = 0
    for name in list_names(spark, store):
        if name.startswith("v") and name[1:].isdigit():
            n = int(name[1:])
            if n > done and path_exists(spark, f"{version_path(store, n)}/_SUCCESS"):
                done = n
    return done


def read_version(spark: SparkSession, store: str, table: str, n: int) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[table]
    if n == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(store, n))


def merge_slice(
    spark: SparkSession, store: str, table: str, n: int, rows: DataFrame, build: Build
) -> int:
    """Merge slice number ``n`` (raw rows with ``src_order``) into version n - 1 of the
    store and commit it as version n. Returns the rows stored."""
    key = SORT_KEYS[table][0]
    fresh = build(rows)
    kept = read_version(spark, store, table, n - 1).join(fresh.select(key), key, "left_anti")
    merged = kept.unionByName(fresh.select(*kept.columns))
    return write_table(
        merged, version_path(store, n), WAREHOUSE_SCHEMAS[table], table, SORT_KEYS[table]
    )


def apply_slices(
    spark: SparkSession, store: str, table: str, slices: Sequence[DataFrame], build: Build
) -> DataFrame:
    """Merge the slices not yet merged, in order, and return the current dimension.

    ``slices`` are consecutive slices of the raw table in table order; slice i (from 1) is
    skipped when version i is already committed, so a stopped run resumes where it stopped.
    """
    start = applied_slices(spark, store) + 1
    for n in range(start, len(slices) + 1):
        merge_slice(spark, store, table, n, slices[n - 1], build)
    return read_version(spark, store, table, max(len(slices), start - 1))


def _cuts(pending: DataFrame, slices: int) -> list[dict[str, int]]:
    """Consecutive slices of about equal size: for each, the last row it takes from each of its
    files, in table order. Only the files' row counts reach the driver, so a table may be spread
    unevenly over many files."""
    order = F.col(TABLE_ORDER)
    files = (
        pending.groupBy(order["file"].alias("file"))
        .agg(F.min(order["row"]).alias("first"), F.max(order["row"]).alias("last"))
        .orderBy("file")
        .collect()
    )
    total = sum(f["last"] - f["first"] + 1 for f in files)
    wanted = sorted({total * i // slices for i in range(1, slices + 1)})
    cuts, taken, before = [], {}, 0
    for f in files:
        size = f["last"] - f["first"] + 1
        for w in wanted:
            if before < w <= before + size:
                cuts.append({**taken, f["file"]: f["first"] + w - before - 1})
                taken = {}
        taken[f["file"]] = f["last"]
        before += size
    return cuts


def merge_new_rows(
    spark: SparkSession, store: str, table: str, rows: DataFrame, build: Build, slices: int = 1,
    namespace: str | None = None,
) -> DataFrame:
    """Merge the rows that came after those merged before, and return the current dimension.

    ``rows`` is the whole raw table with its table order, (file, row). The last merged row of each
    file is noted before a version is written, so a stopped run resumes behind the last committed
    version, and rows in new files, whatever their names, or at the end of a file are found by the
    next run. Rows found by a later run replace those of earlier runs; within a run the table order
    decides. A store without these notes gets the whole table merged again. With ``namespace`` the
    dimension is the table of its name there, current after every slice.
    """
    root = store.rstrip("/")
    done = applied_slices(spark, store)
    order = F.col(TABLE_ORDER)
    position = F.struct(order["file"].alias("file"), order["row"].alias("row"))

    def at(end: tuple[str, int]) -> F.Column:
        return F.struct(F.lit(end[0]).alias("file"), F.lit(end[1]).cast("bigint").alias("row"))

    merged, pending = {}, rows
    if done and path_exists(spark, f"{root}/merged/{done}"):
        seen = spark.read.parquet(f"{root}/merged/{done}")
        merged = dict(seen.collect())
        seen = F.broadcast(seen.toDF("merged_file", "merged_row"))
        pending = rows.join(seen, order["file"] == F.col("merged_file"), "left")
        pending = pending.where(order["row"] > F.coalesce("merged_row", F.lit(-1))).select(rows.columns)
    last = None
    for cut in _cuts(pending, slices):
        end = list(cut.items())[-1]
        part = pending.where(position <= at(end))
        part = part.where(position > at(last)) if last else part
        done += 1
        merged |= cut
        notes = spark.createDataFrame(list(merged.items()), "file string, row bigint")
        save_replacing(notes.coalesce(1), f"{root}/merged/{done}")
        merge_slice(spark, store, table, done, part, build)
        if namespace:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
            register_table(spark, namespace, table, version_path(store, done))
        last = end
    return read_version(spark, store, table, done)


def customer_builder() -> Build:
    return build_dim_customer


def seller_builder() -> Build:
    return build_dim_seller


def product_builder(translation: DataFrame) -> Build:
    """Products are translated with the complete, fixed translation table."""
    return lambda rows: build_dim_product(rows, translation)
