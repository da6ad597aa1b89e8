"""Sharding by a weighted hash tree of regions, racks and shards.

Every shard makes a random draw for a key: an exponential variate whose rate is the shard's
weight, from a hash of the two. The least draw below a node is the node's own draw and has the
sum of the weights as its rate, so a key that descends from region to rack to shard, taking the
least draw at each level, reaches each shard in proportion to its weight. A changed weight changes
only that shard's draws: keys move only into or out of it, and the other subtrees keep theirs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 4096


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """``shards`` equal shards; a new one joins the last rack or opens the next."""
    return [Shard(s // (per_rack * racks_per_region), s // per_rack, s) for s in range(shards)]


def _spans(keys: Sequence) -> list[tuple[int, int]]:
    """(1-based start, length) of each run of equal keys."""
    spans, start = [], 1
    for _, run in groupby(keys):
        n = len(list(run))
        spans.append((start, n))
        start += n
    return spans


def with_shard(df: DataFrame, key: str, tree: Sequence[Shard], name: str = "shard") -> DataFrame:
    """``df`` with the shard of ``key`` in the column ``name``. The costs per row are one hash
    for each shard of the tree. Shards of weight 0 get nothing; null keys go to one shard."""
    tree = sorted((s for s in tree if s.weight > 0), key=lambda s: (s.region, s.rack, s.shard))
    if not tree:
        raise ValueError("the tree has no shard with a weight")

    def draw(s: Shard) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(s.shard)), 11) + 0.5) / 2.0**53
        return -F.log(uniform) / s.weight

    def least(draws: str, spans: list[tuple[int, int]]) -> Column:
        return F.array(*(F.array_min(F.slice(draws, start, n)) for start, n in spans))

    def step(draws: str, spans: list[tuple[int, int]], parent: Column) -> Column:
        """Position of the least draw among the children of ``parent`` (a 1-based position)."""
        start = F.element_at(F.array(*(F.lit(s) for s, _ in spans)), parent)
        size = F.element_at(F.array(*(F.lit(n) for _, n in spans)), parent)
        mine = F.slice(draws, start, size)
        return (start + F.array_position(mine, F.array_min(mine)) - 1).cast("int")

    racks = _spans([(s.region, s.rack) for s in tree])
    regions = _spans([r for r, _ in dict.fromkeys((s.region, s.rack) for s in tree)])
    shards, of_racks, of_regions, at = (f"_{name}_{x}" for x in ("draws", "racks", "regions", "at"))
    out = df.withColumn(shards, F.array(*map(draw, tree)))
    out = out.withColumn(of_racks, least(shards, racks)).withColumn(of_regions, least(of_racks, regions))
    out = out.withColumn(at, F.array_position(of_regions, F.array_min(of_regions)).cast("int"))
    out = out.withColumn(at, step(of_racks, regions, F.col(at)))
    out = out.withColumn(at, step(shards, racks, F.col(at)))
    shard = F.element_at(F.array(*(F.lit(s.shard) for s in tree)), F.col(at))
    return out.withColumn(name, shard).drop(shards, of_racks, of_regions, at)


def with_slots(df: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``df`` with each row's place in its shard, from 0 without gaps.

    A shard's rows fall into buckets by a hash of ``key``; each bucket is numbered on its own
    and starts behind the rows of the buckets before it, so no task sees a whole shard. Rows
    with equal keys share a bucket and are numbered in any order."""
    buckets = max(1, df.count() // ROWS_PER_BUCKET)
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(buckets)))
    counts = rows.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        shard, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key))
    return (
        rows.withColumn("_place", place)
        .join(starts, [shard, "_bucket"])
        .withColumn(slot, F.col("_start") + F.col("_place") - 1)
        .drop("_bucket", "_start", "_place")
    )


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder per shard. A shard's rows are spread over all
    writing tasks by the key, so a large shard does not wait for one of them."""
    with_shard(docs, key, tree).write.partitionBy("shard").parquet(path)
