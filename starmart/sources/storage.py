"""Writing warehouse tables and locating the job's shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


_LOCAL_SCRATCH: dict[str, str] = {}


def scratch_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under ``<checkpoint folder>/starmart`` for this job's files.

    The folder is taken from ``spark.checkpoint.dir``. Only a local session without that
    setting (a test or a laptop run) gets a fresh temporary folder, kept for the life of the
    application so later calls agree; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this job")
        root = _LOCAL_SCRATCH.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="starmart-"))
    return "/".join([root.rstrip("/"), "starmart", *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint folder, its lineage cut.

    For inputs that an algorithm reads many times (iterative model fitting): later passes
    read the saved files instead of re-running the plan, and a lost executor costs a
    re-read, not a recomputation.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir(df.sparkSession, "rdd-checkpoints"))
    return df.checkpoint(eager=True)


def input_tag(*paths: str) -> str:
    """A short stable tag naming a set of inputs, so outputs of different inputs never mix."""
    return hashlib.sha1("\n".join(paths).encode()).hexdigest()[:12]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when the folder does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _marker(path: str) -> str:
    """The file beside a table's folder that marks the folder as this library's."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.starmart"


def claim_table(spark: SparkSession, path: str) -> None:
    """Mark the folder at ``path`` as a table of this library before it is written.

    Replacing a table deletes the folder's files, so a non-empty folder without the mark is
    refused. The mark lies outside the folder and is set first: a write that is cut off leaves
    a folder that the next run may replace."""
    marker = _marker(path)
    if path_exists(spark, marker):
        return
    old_marker = f"{path.rstrip('/')}/_starmart_table"
    if list_names(spark, path) and not path_exists(spark, old_marker):
        raise RuntimeError(f"refusing to replace {path}: it is not a table written by starmart")
    p, fs = _hadoop_path(spark, marker)
    fs.create(p, True).close()


def save_replacing(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what an earlier run of this library
    wrote there (and only that; see :func:`claim_table`)."""
    claim_table(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Columns of ``schema`` by name, cast to its types; a null in a non-null column fails.

    The error names the table and the column, and is raised on the executor that meets the
    row, so a bad value stops the write instead of being stored.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(
                c.isNull(),
                F.raise_error(F.lit(f"null value in column {f.name} of table {table}")),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_table(
    df: DataFrame,
    path: str,
    schema: StructType,
    table: str,
    sort_keys: tuple[str, ...],
    partition_by: tuple[str, ...] = (),
    partition_exprs: dict | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Replace the table at ``path`` with ``df``, laid out sorted by ``sort_keys``.

    The rows are range-partitioned on the sort keys and sorted within each partition, so every
    file covers a narrow key range and Parquet min/max statistics prune well. ``partition_by``
    names storage-only columns (computed by ``partition_exprs``) used as folders. Returns the
    number of rows written, counted while writing after the range repartition (placed before
    it, the sampling pass would be counted too). ``merge`` is applied to the range-partitioned
    rows: it can bring the rows of a key together without a shuffle of its own. A non-empty folder at ``path`` that this
    library did not write is left alone and the call fails.
    """
    spark = df.sparkSession
    claim_table(spark, path)
    if merge:
        df = merge(df.repartitionByRange(*sort_keys))
    out = conform(df, schema, table)
    if partition_exprs:
        out = out.withColumns(partition_exprs)
    if not merge:
        out = out.repartitionByRange(*sort_keys)
    out = out.sortWithinPartitions(*partition_by, *sort_keys)
    obs = Observation(f"rows_{table}")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])
