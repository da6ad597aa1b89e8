"""From raw documents to token files: each stage works on all documents that the one before kept.

``run(spark, folder)`` applies the stages to the documents of a folder of tables. Every stage's
result is written as Parquet and read again, so a lost executor never costs more than a stage.

A document without an id gets one made from its text in the first stage and is then treated like
any other. Of rows that share an id, near-duplicate removal keeps one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, language_id, near_dedup, queries
from starmart.sources.storage import scratch_dir

#: The mixture takes this share of the words that are left, each document at most once.
MIXTURE_SHARE = 0.9
#: Ids made for documents without one start here, so that a copy with an id of its own is preferred.
MADE_IDS = 1 << 62


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a recognisable language; ``lang`` becomes the predicted one. Null
    ids are filled, equal texts getting the same."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(MADE_IDS))
    docs = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), made))
    model = queries.train_languages(docs)
    return docs.withColumn("lang", language_id.language("text", model)).where(
        F.col("lang") != language_id.UNKNOWN
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, in a single row."""
    docs = near_dedup.one_row_per_id(docs)
    groups = near_dedup.near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    return near_dedup.keep_one_per_group(docs, groups).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    hits = decontamination.benchmark_hits(docs, items)
    return decontamination.drop_contaminated(docs, hits).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that the target weights choose."""
    chosen = queries.mix_documents(docs, share=MIXTURE_SHARE, max_epochs=1).select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files and returns what they hold, per document."""
    return queries.encode_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the last stage's result."""
    out = scratch_dir(spark, "corpus-pipeline", uuid.uuid4().hex)
    docs = queries.documents(spark, folder)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
