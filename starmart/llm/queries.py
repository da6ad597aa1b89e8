"""The operations of this package with production parameters, over the tables of a folder.

Each function takes (spark, folder), reads its whole table and returns one row per document,
page, hit or chosen copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    importance,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    quality_rules,
    sharding,
    token_counts,
    token_files,
    url_filter,
    whitening,
)
from starmart.sources.storage import scratch_dir

END_ID = 2
SHINGLE_WORDS = 3
MAX_BITS = 2
SHARDS = 24
LEVELS = ("domain", "lang", "source")
#: English gets three times the weight of each other language, long texts twice that of short.
WEIGHTS = {("long",): 2.0, ("long", "en"): 3.0, ("short", "en"): 3.0}
LONG_WORDS = 500


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the numbers of its lines that repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines(documents(spark, folder))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Encode all texts into token files in the job's shared folder and read them back: per
    document its place in the token stream, its number of ids and their checksum."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "token-files", uuid.uuid4().hex)
    parts = token_files.write_token_files(docs, folder, token_files.default_tokenizer(), END_ID)
    return token_files.read_token_files(spark, parts)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`encode_documents`."""
    return encode_documents(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its SimHash and the smallest doc_id of its group of near copies."""
    return near_dedup.near_duplicates(documents(spark, folder), SHINGLE_WORDS, MAX_BITS)


def train_languages(docs: DataFrame) -> language_id.LanguageModel:
    """A model of the documents that are not held out."""
    return language_id.train(docs.where(~language_id.held_out()))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the predicted language and its confidence, and whether it was held out."""
    docs = documents(spark, folder)
    found = language_id.predict_languages(docs, train_languages(docs))
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The places where documents hold a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.benchmark_hits(documents(spark, folder), items)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its text measures and whether the quality rules keep it."""
    return quality_rules.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules",
    )


def mix_documents(docs: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Documents chosen so that text lengths, languages and sources follow WEIGHTS; a
    document's tokens are counted as its words."""
    words = F.size(quality_rules.word_array(F.coalesce("text", F.lit(""))))
    counted = docs.select("doc_id", "lang", "source", words.alias("n_tokens"))
    domain = F.when(F.col("n_tokens") >= LONG_WORDS, "long").otherwise("short")
    return mixing.mix(counted.withColumn("domain", domain), LEVELS, WEIGHTS, share, max_epochs)


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture as large as the corpus, in which small sources repeat up to four times."""
    return mix_documents(documents(spark, folder), share=1.0, max_epochs=4)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size and checksum, its shard and place in it, and the shard that it
    would have if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = sharding.with_shard(rows, "doc_id", sharding.even_tree(SHARDS))
    rows = sharding.with_shard(rows, "doc_id", sharding.even_tree(SHARDS + 1), "grown_shard")
    return sharding.with_slots(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint"), "grown_shard"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page its host and path, the listed rule that fits and whether it is blocked."""
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding its coordinates on the strongest components, scaled to unit variance."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return whitening.whiten(rows, "vec_id", "embedding")


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much it resembles the benchmark's texts, and its place among the quarter
    of longer documents drawn by that."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance.resample(documents(spark, folder), items)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size in bytes and in tokens of the word-level BPE vocabulary."""
    path = token_files.default_tokenizer("word_bpe_49k.json")
    return token_counts.count_tokens(documents(spark, folder), path)
