"""Whitening of embeddings whose vectors repeat.

Vectors are cut to a grid, equal ones are grouped, and everything is computed once per distinct
vector: the exact sums, the covariance, the projection onto its strongest components. The results
are then joined back to the rows. Copies count once in the fit or, if asked, as often as they
occur.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.storage import scratch_dir

COMPONENTS = 4
GRID = 256
#: Vectors with more than this share of all rows are joined by broadcast; fewer than its inverse
#: can exist.
COMMON_SHARE = 0.001
RESULT = (
    "component int, n bigint, deviation bigint, whitened double, explained double, "
    "identity_error double"
)


class Fit(NamedTuple):
    """Weight and exact sums of the fitted vectors, and the components as columns of ``axes``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    values: np.ndarray
    trace: float


def usable(vector: str) -> Column:
    """True for a vector that is not null or empty and holds only finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def on_grid(vector: str) -> Column:
    """The vector in whole steps of 1/GRID, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The total ``weight`` and the weighted sum of ``x`` per dimension, as whole numbers."""

    def run(batches):
        for b in batches:
            x, w = _matrix(b["x"]), b["weight"].to_numpy()
            if np.abs(x.astype(float)).max(initial=0) * float(w.sum()) > 2.0**62:
                x, w = x.astype(object), w.astype(object)
            sums = [int(s) for s in w @ x] + [int(w.sum())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.decimal128(38))],
                ["dimension", "total"],
            )

    parts = vectors.select("x", "weight").mapInArrow(run, "dimension int, total decimal(38,0)")
    found = parts.groupBy("dimension").agg(F.sum("total").alias("total")).collect()
    *sums, n = [int(r["total"]) for r in sorted(found)] or [0]
    return n, sums


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance of ``column`` about ``mean`` with divisor ``n``: each task multiplies
    its centred vectors, and the tasks' matrices are added up by Spark."""
    size = len(mean)

    def run(batches):
        total = np.zeros((size, size))
        for b in batches:
            centred = _matrix(b[column]) - mean
            total += (centred * b["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array(list(total))], ["i", "line"]
        )

    lines = vectors.select(column, "weight").mapInArrow(run, "i int, line array<double>")
    cells = lines.select("i", F.posexplode("line").alias("j", "v")).groupBy("i", "j")
    out = np.zeros((size, size))
    for r in cells.agg(F.sum("v").alias("v")).collect():
        out[r["i"], r["j"]] = r["v"] / n
    return out


def fit(vectors: DataFrame, components: int) -> Fit | None:
    """The strongest components of ``vectors`` (``x``, ``weight``); None if nothing varies."""
    n, sums = exact_sums(vectors)
    if not n:
        return None
    matrix = covariance(vectors, "x", np.array([s / n for s in sums]), n)
    values, axes = np.linalg.eigh((matrix + matrix.T) / 2)
    trace = float(np.trace(matrix))
    real = values > trace * len(sums) * np.finfo(float).eps
    best = [i for i in np.argsort(-values, kind="stable") if real[i]][:components]
    return Fit(n, sums, axes[:, best], values[best], trace) if best else None


def projector(found: Fit):
    """A function of ``x`` that gives the whitened vector and its ``deviation``, the squared
    length of n*x - sums (null where that does not fit a bigint)."""
    n, sums, scale = found.n, found.sums, found.axes / np.sqrt(found.values)
    mean = np.array([s / n for s in sums])
    whole = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)

    @F.arrow_udf("struct<whitened array<double>, deviation bigint>")
    def project(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        centred = x - mean
        # Whole numbers wrap around at 64 bits, which leaves every result that fits exact.
        apart = x * np.int64(n) - whole
        fits = (centred**2).sum(axis=1) * float(n) ** 2 < 2.0**63
        return pa.StructArray.from_arrays(
            [
                pa.array(list(centred @ scale), pa.list_(pa.float64())),
                pa.array((apart * apart).sum(axis=1), mask=~fits),
            ],
            ["whitened", "deviation"],
        )

    return project


def whiten(
    rows: DataFrame,
    key: str,
    vector: str,
    components: int = COMPONENTS,
    count_copies: bool = False,
) -> DataFrame:
    """Whitened coordinates of ``rows``, one result row per row and component.

    Only ``key`` and ``vector`` are read. Rows whose vector is null, empty or not finite are left
    out, and so are those of another length than most vectors have. The result has ``key``,
    ``component`` (from 1, by falling variance), ``n`` (the weight of the fitted vectors),
    ``deviation`` (the exact squared length of n*x minus the sums), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error``, the largest distance of the
    whitened vectors' covariance from the identity. Components without variance are left out, so
    a table whose vectors are all equal gives no rows, as does an empty one. Repeated rows stay.
    """
    spark = rows.sparkSession
    rows = rows.select(key, vector).where(usable(vector))
    lengths = rows.groupBy(F.size(vector).alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size(vector) == (usual["size"] if usual else 0))
    rows = rows.select(key, on_grid(vector).alias("x"))
    nothing = spark.createDataFrame([], StructType([rows.schema[key], *StructType.fromDDL(RESULT)]))
    if not usual:
        return nothing

    folder = scratch_dir(spark, "whitening", uuid.uuid4().hex)
    copies = rows.groupBy("x").agg(F.count("*").alias("copies"))
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    copies.withColumn("weight", weight).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    found = fit(vectors, components)
    if not found:
        return nothing
    vectors.withColumn("at", projector(found)("x")).select("x", "copies", "weight", "at.*").write.parquet(
        f"{folder}/whitened"
    )
    white = spark.read.parquet(f"{folder}/whitened")
    size = len(found.values)
    means = white.agg(
        *(F.sum(F.col("whitened")[i] * F.col("weight")) / found.n for i in range(size))
    ).first()
    spread = covariance(white, "whitened", np.array(means), found.n)
    error = float(np.abs(spread - np.eye(size)).max())

    results = white.select("x", "copies", "whitened", "deviation")
    is_common = F.col("copies") > usual["count"] * COMMON_SHARE
    common = F.broadcast(results.where(is_common))
    joined = rows.join(common, "x").unionByName(
        rows.join(common.select("x"), "x", "left_anti").join(results.where(~is_common), "x")
    )
    explained = F.array(*(F.lit(float(v / found.trace)) for v in found.values))
    return joined.select(
        key, "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        key,
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
