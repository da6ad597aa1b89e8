"""Ranking, top-k and share-of-total operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.storage import checkpointed


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``, with an optional 1-based ``rank_col``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so no task sees more than ``k`` rows per input partition. The
    rank is numbered over those ``k`` rows only. ``order`` must break all ties for the result
    to be deterministic.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def share_of_total(df: DataFrame, value: str, share: str = "share") -> DataFrame:
    """Add ``share`` = value / sum of value over all rows; null when that sum is 0.

    The sum runs over one unpartitioned window, so this is meant for already aggregated rows
    (one per state or per payment type), whose number does not grow with the data.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(share, F.try_divide(F.col(value), total))


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    running: dict[str, str] | None = None,
    totals: bool = False,
) -> DataFrame:
    """Number all rows 1..n by ``order`` and add running sums, without a single-task window.

    ``Window.orderBy`` with no partition moves every row into one task. Here the rows are
    globally sorted instead (a range-partitioned, distributed sort); each sorted partition
    counts its rows and sums the ``running`` columns; a prefix over those per-partition totals
    (one row per partition, so a small, bounded broadcast) gives each partition its offset;
    and the rank and running sums are the offset plus a window inside the partition.
    ``order`` must break all ties. ``running`` maps an output column to the input column it
    accumulates; with ``totals`` each row also gets ``_total_<output>``, the grand total.
    """
    running = running or {}
    # The sorted, partition-tagged rows are saved once (a reliable checkpoint), so both
    # branches below read the same tags and positions, whatever sampling or partition
    # coalescing a recomputation would pick.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = checkpointed(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    per_part = sorted_df.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(src).alias(f"_t_{out}") for out, src in running.items()],
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[
            F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}")
            for out in running
        ],
        *[
            F.sum(f"_t_{out}").over(everything).alias(f"_total_{out}")
            for out in (running if totals else {})
        ],
    )
    in_part = Window.partitionBy("_part").orderBy("_pos")
    upto = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sorted_df.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.col("_off") + F.row_number().over(in_part)).cast("int").alias(rank_col),
        *[(F.col(f"_o_{out}") + F.sum(src).over(upto)).alias(out) for out, src in running.items()],
        *[f"_total_{out}" for out in (running if totals else {})],
    )
