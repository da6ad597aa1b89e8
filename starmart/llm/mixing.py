"""Mixing sources to target weights by a budget that flows down a tree of sources.

The tree's levels are columns, such as domain, language and source. A node's token budget is
divided among its children in proportion to their weights. A child that has fewer tokens than its
share gives the rest to its siblings; only what a whole family cannot use reaches the families
beside it. Each leaf then takes that many tokens from seeded epochs: every epoch holds the leaf's
documents in a new random order, and the last one is cut at the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.storage import checkpointed

MISSING = "unknown"
ROWS_PER_BUCKET = 4096
MOST_BROADCAST_LEAVES = 100_000


def _weight(levels: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight of the node named by ``levels`` among its siblings: 1 unless it is given."""
    chosen = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(levels):
            here = F.lit(True)
            for level, name in zip(levels, path, strict=True):
                here = here & (F.col(level) == name)
            chosen = F.when(here, F.lit(float(weight))).otherwise(chosen)
    return chosen


def leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float],
    total: float,
    max_epochs: int,
) -> DataFrame:
    """``leaves`` (the level columns and ``tokens``) with ``budget``, the tokens to take.

    Siblings are filled in the order of capacity over weight: as long as a sibling's capacity is
    below its share of what is left, it gets all it has; the others share the rest by weight.
    The windows run over one row per node, never over documents."""
    usable = F.lit(True)
    for depth in range(1, len(levels) + 1):
        usable = usable & (_weight(levels[:depth], weights) > 0)
    capacity = F.when(usable, F.col("tokens") * F.lit(float(max_epochs))).otherwise(F.lit(0.0))
    leaves = leaves.withColumn("capacity", capacity)
    budgets = None
    for depth in range(1, len(levels) + 1):
        above, here = list(levels[: depth - 1]), list(levels[:depth])
        nodes = leaves.groupBy(*here).agg(F.sum("capacity").alias("capacity")).where("capacity > 0")
        nodes = nodes.withColumn("weight", _weight(here, weights))
        if budgets is None:
            nodes = nodes.withColumn("given", F.lit(float(total)))
        else:
            nodes = nodes.join(budgets.withColumnRenamed("budget", "given"), above)
        order = Window.partitionBy(*above).orderBy(F.col("capacity") / F.col("weight"), levels[depth - 1])
        filled = F.coalesce(
            F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        )
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("given") - filled) / open_weight)
        full = F.col("capacity") <= F.col("level") * F.col("weight")
        everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        nodes = nodes.withColumn("full", full).withColumn(
            "level", F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everyone)
        )
        # Behind the first sibling that is not full, none is.
        share = F.least("capacity", F.col("weight") * F.coalesce("level", F.lit(float("inf"))))
        budgets = nodes.select(*here, share.alias("budget"))
    return leaves.join(budgets, list(levels), "left").select(
        *levels, "tokens", "rows", F.coalesce("budget", F.lit(0.0)).alias("budget")
    )


def mix(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float],
    share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Choose documents so that the tokens of the tree's nodes follow ``weights``.

    ``docs`` has ``doc_id``, ``n_tokens`` and the ``levels`` columns. ``weights`` maps a path,
    such as ``("web", "en")``, to the node's weight among its siblings (default 1; 0 leaves the
    node out). The budget is ``share`` of all tokens; no document is taken more than
    ``max_epochs`` times. Returns one row per document and epoch in which it was chosen:
    ``doc_id``, the levels, ``n_tokens``, ``epoch``. The document at the cut is taken whole, so a
    leaf exceeds its budget by less than one document. A null level counts as ``unknown``; null
    ``n_tokens`` and documents without tokens are not chosen.

    A leaf's order is not a sort of all its rows: its documents fall into random buckets of
    about ROWS_PER_BUCKET, whole buckets are taken by their sums, and only the bucket at the cut
    is ordered. A source with a third of all rows is spread like any other.
    """
    levels = list(levels)
    named = {c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in levels}
    rows = checkpointed(
        docs.withColumns(named).where("n_tokens > 0").select("doc_id", *levels, "n_tokens")
    )
    leaves = checkpointed(
        rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows"))
    )
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    plan = leaf_budgets(leaves, levels, weights, total, max_epochs)
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = checkpointed(
        plan.select(
            *levels,
            epochs.alias("epochs"),
            F.greatest(F.col("budget") - epochs * F.col("tokens"), F.lit(0.0)).alias("cut"),
            F.ceil(F.col("rows") / ROWS_PER_BUCKET).alias("buckets"),
        )
    )
    if plan.count() <= MOST_BROADCAST_LEAVES:
        plan = F.broadcast(plan)
    draw = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    drawn = (
        rows.join(plan, levels)
        .withColumn("draw", draw)
        .withColumn("bucket", F.pmod("draw", F.col("buckets")))
    )
    place = Window.partitionBy(*levels).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = drawn.where("cut > 0").groupBy(*levels, "bucket").agg(F.sum("n_tokens").alias("in_bucket"))
    sums = sums.withColumn("before", F.coalesce(F.sum("in_bucket").over(place), F.lit(0)))
    # The window leaves the sums dealt by leaf; left so, all rows of a leaf would meet in one task.
    sums = sums.repartition(*levels, "bucket")
    last = drawn.join(sums, [*levels, "bucket"]).where("before < cut")
    whole = last.where("before + in_bucket <= cut")
    within = (
        Window.partitionBy(*levels, "bucket")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split = (
        last.where("before + in_bucket > cut")
        .withColumn("start", F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .where("start < cut")
    )
    out = ["doc_id", *levels, "n_tokens"]
    full = drawn.where("epochs > 0").select(
        *out, F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")
    )
    part = [x.select(*out, F.col("epochs").alias("epoch")) for x in (whole, split)]
    return full.union(part[0]).union(part[1])
