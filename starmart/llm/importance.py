"""Choosing documents that resemble a target text collection, by importance resampling.

Single words and runs of neighbouring words are hashed into buckets by CRC-32. A document's weight
is the mean log ratio of its buckets' frequency in the target to that in the whole corpus; seeded
Gumbel noise on the weights makes the highest scores a draw without replacement.

The runs are never built as text. The distinct words of a block of documents, with a delimiter on
either side, go into an Aho-Corasick automaton that holds a number for each; one scan of the block
gives the words' numbers in order. Each number stands for the word's CRC and length, and from
these the CRC of neighbouring words follows by arithmetic. Texts are scanned once: counting and
scoring read the stored buckets.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator
from string import ascii_letters, digits

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import global_rank
from starmart.sources.storage import checkpointed, scratch_dir

BUCKETS = 10_000
RUN_WORDS = 2
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
BLOCK_BYTES = 4 << 20
SPACE = b" "
#: Lower-cases A to Z, keeps digits and all bytes above ASCII, and blanks the rest.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if chr(b) in ascii_letters + digits else b if b > 127 else 32
    for b in range(256)
)
HIT = np.dtype([("end", np.int64), ("word", np.int64)])


def _zero_bytes_operators() -> list[np.ndarray]:
    """Tables that carry a CRC-32 over 1, 2, 4, ... 2^31 zero bytes, one row of 256 entries for
    each of the CRC's four bytes."""
    columns = np.array([1 << i for i in range(32)], np.uint32)
    low = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    columns = (columns >> np.uint32(8)) ^ low[columns & np.uint32(255)]
    tables = []
    for _ in range(32):
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        parts = [
            np.bitwise_xor.reduce(np.where(bits, columns[8 * k : 8 * k + 8], 0), axis=1)
            for k in range(4)
        ]
        tables.append(np.array(parts, np.uint32))
        columns = _carried(columns, tables[-1])
    return tables


def _carried(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    octets = [(crc >> np.uint32(8 * k)) & np.uint32(255) for k in range(4)]
    return table[0][octets[0]] ^ table[1][octets[1]] ^ table[2][octets[2]] ^ table[3][octets[3]]


OPERATORS = _zero_bytes_operators()


def joined_crc(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts one after the other, from their CRCs and the second's length."""
    first = first.copy()
    for k in range(int(second_bytes.max(initial=0)).bit_length()):
        at = np.flatnonzero((second_bytes >> k) & 1)
        first[at] = _carried(first[at], OPERATORS[k])
    return first ^ second


def scan(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block of texts in order: the number of the text, the CRC and the length."""
    block = b" ".join([b"", *texts, b""]).translate(WORD_BYTES)
    words = list(set(block.split()))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", i)  # one character for each byte
    automaton.make_automaton()
    hits = np.fromiter(automaton.iter(block.decode("latin-1")), HIT)
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    size = np.fromiter(map(len, words), np.int64, len(words))
    text = np.searchsorted(starts, hits["end"] - 1, side="right") - 1
    return text, crc[hits["word"]], size[hits["word"]]


def feature_buckets(texts: list[bytes], buckets: int, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``run_words`` words, and the number of its text."""
    text, crc, size = scan(texts)
    runs, where, found = crc, text, [crc % buckets]
    owners = [text]
    blank = np.uint32(zlib.crc32(SPACE))
    for k in range(1, run_words):
        runs = joined_crc(runs[:-1], blank, np.ones(max(0, len(runs) - 1), np.int64))
        runs = joined_crc(runs, crc[k:], size[k:])
        inside = where[:-1] == text[k:]
        where = np.where(inside, text[k:], -1)
        found.append(runs[inside] % buckets)
        owners.append(where[inside])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


def _bucket_type(buckets: int) -> np.dtype:
    return np.dtype("<u2" if buckets <= 1 << 16 else "<u4")


def _blocks(column: pa.Array) -> Iterator[list[bytes]]:
    """Whole texts in blocks of about BLOCK_BYTES; a longer text is a block of its own."""
    block, size = [], 0
    for text in column:
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_features(docs: DataFrame, buckets: int, run_words: int) -> DataFrame:
    """``doc_id`` and ``features``, the buckets of the whole text's runs as little-endian numbers
    of two bytes (four if there are more than 65,536 buckets), in no particular order."""
    dtype = _bucket_type(buckets)

    def run(batches):
        for b in batches:
            done = 0
            for texts in _blocks(b.column(1)):
                bucket, text = feature_buckets(texts, buckets, run_words)
                data = bucket[np.argsort(text, kind="stable")].astype(dtype).tobytes()
                ends = np.cumsum(np.bincount(text, minlength=len(texts))) * dtype.itemsize
                parts = [data[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
                ids = b.column(0).slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(parts, pa.binary())], ["doc_id", "features"])

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return source.mapInArrow(run, "doc_id bigint, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    dtype = _bucket_type(buckets)

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for one in b.column(0):
                total += np.bincount(np.frombuffer(one.as_buffer(), dtype), minlength=buckets)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(buckets), pa.int32()), pa.array(total)], ["bucket", "n"]
        )

    parts = features.select("features").mapInArrow(run, "bucket int, n bigint")
    counts = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in target and source."""
    s_all, t_all, size = int(source.sum()), int(target.sum()), len(source)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def document_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight``, the mean gain rounded down (0 without features)."""
    dtype = _bucket_type(len(gains))

    def run(batches):
        for b in batches:
            found = [np.frombuffer(one.as_buffer(), dtype) for one in b.column(1)]
            weights = [int(gains[f].sum()) // max(1, len(f)) for f in found]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_features", "weight"],
            )

    return features.mapInArrow(run, "doc_id bigint, n_features bigint, weight bigint")


def gumbel_noise(seed: int) -> Column:
    """Thousandths of standard Gumbel noise, drawn by a hash of seed and ``doc_id``."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))


def resample(
    docs: DataFrame,
    target: DataFrame,
    share_percent: int = SHARE_PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    run_words: int = RUN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``share_percent`` of the documents of ``min_words`` words or more, likelier the more
    they resemble the texts of ``target``.

    Returns every row of ``docs`` (of which ``doc_id`` and ``text`` are read) with ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank``, its place among the drawn or null. Words
    are runs of letters, digits and characters beyond ASCII, A to Z counting as a to z. A null or
    empty text has no features and weight 0. Equal scores are ordered by doc_id; rows that share
    both, as copies do, get places of their own. An empty corpus gives an empty result, an empty
    target weights documents by the rarity of their words."""
    folder = scratch_dir(docs.sparkSession, "importance", uuid.uuid4().hex)
    with_features(docs, buckets, run_words).write.parquet(folder)
    features = docs.sparkSession.read.parquet(folder)
    wanted = with_features(target.select(F.lit(None).alias("doc_id"), "text"), buckets, run_words)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    # n words make n + (n - 1) + ... runs, so the number of runs tells whether there are enough.
    enough = sum(max(0, min_words - k) for k in range(run_words))
    scored = document_weights(features, gains).withColumns(
        {
            "score": F.col("weight") + gumbel_noise(seed),
            "able": (F.col("n_features") >= enough).cast("bigint"),
        }
    )
    order = [F.desc("able"), F.desc("score"), F.asc("doc_id")]
    ranked = global_rank(
        checkpointed(scored), order, rank_col="row", running={"place": "able"}, totals=True
    )
    drawn = (F.col("able") == 1) & (F.col("place") <= F.floor(F.col("_total_place") * share_percent / 100))
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank")
    )
