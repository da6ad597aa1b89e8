"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import checkpointed


def star_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components of some links as stars: (node, smallest node of its component), the
    smallest nodes themselves left out. At most one link per node, whatever the number of
    links that came in, and the same components."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with ``links`` (``a``, ``b``, both bigint) as its edges.

    Returns (``node``, ``component``), component being the smallest node that can be reached;
    nodes that are the smallest of their component have no row. Repeated links, loops and
    either direction are allowed; rows with a null end are ignored.

    Each round hangs the neighbours of every node under the smallest of them, first those above
    the node, then those below, so paths shrink by a factor each round and the links end as one
    star per component. A node with very many links is never gathered: only its minimum is,
    which combines map-side, and the join back is one that adaptive execution can split.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges = checkpointed(edges.distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.explode(
                F.array(
                    F.struct(F.col("a"), F.col("low").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                )
            ).alias("e")
        )
        edges = checkpointed(small.select("e.a", "e.b").where("a <> b").distinct())
        after = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
