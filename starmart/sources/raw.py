"""Readers for the raw marketplace exports.

Several builds keep "the last row in table order" per key, so readers of the tables that are
deduplicated that way attach a ``src_order`` column: a struct that sorts like the rows of the
table. For Parquet it is (file path, row index in the file), which the reader supplies through
the hidden ``_metadata`` column; for CSV, which has no row index, it is (file path, block
start, monotonically increasing id), which sorts the same way because ids grow within a split
and splits of one file are ordered by their start. The column is taken on the scan, before any
shuffle, so it does not depend on how the data is later partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import MISSING_TOKENS
from starmart.sources.schemas import RAW_SCHEMAS

TABLE_ORDER = "src_order"

# Tables whose text holds line breaks.
MULTILINE_TABLES = ("order_reviews",)

# Tables whose builds keep the last row per key.
ORDERED_TABLES = ("customers", "sellers", "products", "category_translation")


def _cast_by_name(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    schema = RAW_SCHEMAS[name]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [TABLE_ORDER] if TABLE_ORDER in df.columns else []
    return df.select(*cols, *extra)


def stream_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path pattern under which a streaming file source finds a table's files.

    A table may be a single file or a folder of part files. A file stream source needs a
    folder or a glob pattern; the one-alternative brace ``{parquet}`` turns the path into a
    glob that matches exactly this file or folder.
    """
    return f"{raw_dir.rstrip('/')}/{name}.{{{fmt}}}"


# File names (globs) under which the public marketplace dataset ships its CSV exports.
DATASET_CSV_FILES = {
    "customers": "*_customers_dataset.csv",
    "sellers": "*_sellers_dataset.csv",
    "products": "*_products_dataset.csv",
    "category_translation": "product_category_name_translation.csv",
    "purchase_orders": "*_orders_dataset.csv",
    "order_items": "*_order_items_dataset.csv",
    "order_payments": "*_order_payments_dataset.csv",
    "order_reviews": "*_order_reviews_dataset.csv",
}


def _matches(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


@dataclass
class RawTables:
    """The seven raw tables of one export, read lazily by name.

    ``fmt`` is ``parquet`` (one ``<name>.parquet`` file or folder per table) or ``csv`` (one
    ``<name>.csv`` file or folder per table, with a header line); ``files`` overrides the file
    name (or glob) per table. ``multiline`` lets quoted CSV fields hold line breaks; it stops
    Spark from splitting a file across tasks, so it is off unless asked for, but for reviews. CSV fields are
    read as text, missing tokens become null for
    non-text columns, and columns are cast by name, never by position.
    """

    spark: SparkSession
    raw_dir: str
    fmt: str = "parquet"
    files: dict[str, str] | None = None
    multiline: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, raw_dir: str) -> "RawTables":
        """The export in ``raw_dir``, whichever of three layouts it has: ``<table>.parquet``,
        ``<table>.csv``, or CSV files named as the public dataset names them."""
        root = raw_dir.rstrip("/")
        if _matches(spark, f"{root}/customers.parquet"):
            return cls(spark, raw_dir)
        if _matches(spark, f"{root}/customers.csv"):
            return cls(spark, raw_dir, fmt="csv")
        if _matches(spark, f"{root}/{DATASET_CSV_FILES['customers']}"):
            return cls(spark, raw_dir, fmt="csv", files=DATASET_CSV_FILES)
        return cls(spark, raw_dir)

    def path(self, name: str) -> str:
        """Path (or glob) of one table: ``files[name]`` if given, else ``<name>.<fmt>``."""
        file = (self.files or {}).get(name, f"{name}.{self.fmt}")
        return f"{self.raw_dir.rstrip('/')}/{file}"

    def table(self, name: str) -> DataFrame:
        """The raw table, with ``src_order`` for the tables deduplicated by table order."""
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def unordered(self, name: str) -> DataFrame:
        """The raw table without ``src_order``, for uses where row order plays no part (the
        scan then does not produce row positions)."""
        key = f"{name}/unordered"
        if key not in self._cache:
            self._cache[key] = self._read(name, ordered=False)
        return self._cache[key]

    def _read(self, name: str, ordered: bool = True) -> DataFrame:
        ordered = ordered and name in ORDERED_TABLES
        if self.fmt == "parquet":
            # The file's own schema is read each time: a replaced export that lacks a column
            # must fail below, not read as nulls.
            df = self.spark.read.parquet(self.path(name))
            if ordered:
                df = df.withColumn(
                    TABLE_ORDER,
                    F.struct(
                        F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.row_index").alias("row"),
                    ),
                )
            return _cast_by_name(df, name)
        if self.fmt == "csv":
            df = (
                self.spark.read.option("header", True)
                .option("escape", '"')
                .option("inferSchema", False)
                .option("multiLine", self.multiline or name in MULTILINE_TABLES)
                .csv(self.path(name))
            )
            if ordered:
                df = df.withColumn(
                    TABLE_ORDER,
                    F.struct(
                        F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("row"),
                    ),
                )
            schema = RAW_SCHEMAS[name]
            nulled = [
                F.when(F.col(f.name).isin(*MISSING_TOKENS), None)
                .otherwise(F.col(f.name))
                .alias(f.name)
                if f.dataType.typeName() != "string"
                else F.col(f.name)
                for f in schema.fields
            ]
            extra = [TABLE_ORDER] if TABLE_ORDER in df.columns else []
            return _cast_by_name(df.select(*nulled, *extra), name)
        raise ValueError(f"unsupported raw format {self.fmt!r}")

    # Named accessors, for readability at the call sites.
    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def category_translation(self) -> DataFrame:
        return self.table("category_translation")

    @property
    def orders(self) -> DataFrame:
        return self.table("purchase_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")
