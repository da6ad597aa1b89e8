"""Previous and next rows within ordered groups, without putting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.storage import checkpointed


def neighbours(
    df: DataFrame, group: str, order: str, cols: Sequence[str],
    prev: str = "_prev", next_: str = "_next", part: str | None = None,
) -> DataFrame:
    """Add structs ``prev`` and ``next_`` holding ``order`` and ``cols`` of the previous and
    next row of the same ``group`` by ``order`` (null at either end of the group).

    ``lag``/``lead`` over ``Window.partitionBy(group)`` would send every row of a group to
    one task. Here rows are range-partitioned on (group, order), which splits a very large
    group over several partitions; neighbours are taken inside each partition, and the first
    and last row of each partition take their outer neighbour from the edge rows of the
    adjacent non-empty partitions (two rows per partition, a small broadcast). ``order``
    must be unique within a group.

    With ``part`` the result keeps each row's partition number under that name. A second call with
    it, on some rows of that result and with the same ``group`` and ``order``, leaves them where they are.
    """
    keep = [order, *[c for c in cols if c != order]]
    columns = [c for c in df.columns if c != part]
    if part in df.columns:
        rows = df.withColumnRenamed(part, "_part")
    else:
        # The partition-tagged rows are saved once (a reliable checkpoint): the branches below
        # then read the same tags, whatever sampling or partition coalescing a recomputation
        # would pick, and a lost executor costs a re-read.
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = checkpointed(
            df.repartitionByRange(n, group, order).withColumn("_part", F.spark_partition_id())
        )
    w = Window.partitionBy("_part", group).orderBy(order)

    def beside(step) -> Column:
        # Column by column: a struct of them would be shuffled beside the columns themselves.
        values = F.struct(*[step(F.col(c)).over(w).alias(c) for c in keep])
        return F.when(step(F.lit(True)).over(w), values)

    inside = rows.withColumn("_p", beside(F.lag)).withColumn("_n", beside(F.lead))

    here = F.struct(*[F.col(c) for c in keep])
    key = F.struct(F.col(group).alias("g"), F.col(order).alias("o"))
    edge_row = F.struct(F.col(group).alias("g"), F.col(order).alias("o"), here.alias("v"))
    edges = rows.groupBy("_part").agg(
        F.min_by(edge_row, key).alias("_first"), F.max_by(edge_row, key).alias("_last")
    )
    across = Window.orderBy("_part")
    edges = edges.select(
        "_part",
        F.col("_first.g").alias("_fg"), F.col("_first.o").alias("_fo"),
        F.col("_last.g").alias("_lg"), F.col("_last.o").alias("_lo"),
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"),
    )
    j = inside.join(F.broadcast(edges), "_part")
    is_first = (F.col(group) == F.col("_fg")) & (F.col(order) == F.col("_fo"))
    is_last = (F.col(group) == F.col("_lg")) & (F.col(order) == F.col("_lo"))
    prev_col = F.when(
        is_first & (F.col("_before.g") == F.col(group)), F.col("_before.v")
    ).otherwise(F.col("_p"))
    next_col = F.when(
        is_last & (F.col("_after.g") == F.col(group)), F.col("_after.v")
    ).otherwise(F.col("_n"))
    kept = [F.col("_part").alias(part)] if part else []
    return j.select(*columns, *kept, prev_col.alias(prev), next_col.alias(next_))
