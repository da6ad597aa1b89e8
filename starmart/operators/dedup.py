"""Keep the last row per key, in table order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``, all its columns kept.

    Written as an aggregate (``max_by``) rather than a ``row_number`` window: the aggregate
    combines rows on the map side before the shuffle, so a key that holds a large share of the
    rows costs one row per input partition in the exchange instead of all of its rows in one
    task. ``order_col`` must be unique per row (``src_order`` is), so the pick is deterministic
    and ``dropDuplicates``' arbitrary choice is avoided. ``order_col`` is dropped.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys and c != order_col]
    if not values:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(order_col)).alias("_last")
    )
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])
