"""Near-duplicate documents by SimHash, found through a hierarchical index in Gray order.

A document's fingerprint has 64 bits; documents whose fingerprints differ in few bits are near
copies. Fingerprints are sorted by their rank in the Gray code, where neighbours share most of
their bits. Runs of neighbours form the leaves of a tree; every node keeps the bits that all
fingerprints below it share, without those that its parent keeps. A search walks down the tree
and adds up the differences in the shared bits; once the sum exceeds the radius, the whole
group below the node is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, star_links
from starmart.sources.storage import checkpointed

SEED = 42
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
SIGN = np.uint64(1 << 63)
HASHES_AT_ONCE = 1 << 16
NODES_AT_ONCE = 1 << 14


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of UTF-8 text: a bit is set if it is set in over half of the shingles'
    hashes. Words end at ASCII white space; A to Z count as a to z. Text with fewer words than a
    shingle is one shingle; text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        octets = hashes[i : i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence, in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over bit patterns that are sorted by Gray rank.

    ``values`` are the patterns, ``masks`` the bits of each that count (all by default)."""

    def __init__(self, values: np.ndarray, masks: np.ndarray | None = None, fanout: int = 16):
        self.fanout = fanout
        masks = np.full(len(values), ALL_BITS) if masks is None else masks
        levels = [(values & masks, masks)]
        while len(levels[-1][0]) > fanout:
            values, masks = levels[-1]
            starts = np.arange(0, len(values), fanout)
            first = np.repeat(values[starts], fanout)[: len(values)]
            shared = np.bitwise_and.reduceat(masks, starts) & ~np.bitwise_or.reduceat(
                values ^ first, starts
            )
            levels.append((values[starts] & shared, shared))
        above = [np.repeat(m, fanout) for _, m in levels[1:]] + [np.zeros(fanout, np.uint64)]
        self.levels = [
            (v, m & ~up[: len(m)]) for (v, m), up in zip(levels, above, strict=True)
        ][::-1]

    def search(
        self, queries: np.ndarray, radius: int, at_once: int = 512
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query number, pattern number) that differ in at most ``radius`` counting bits.

        Queries are taken in blocks, and where many of them stay close to many nodes, as in a
        large group of near copies, the walk goes on in pieces, so that memory stays bounded."""
        for start in range(0, len(queries), at_once):
            part = queries[start : start + at_once]
            top = len(self.levels[0][0])
            who = np.repeat(np.arange(len(part)), top)
            waiting = [(0, who, np.tile(np.arange(top), len(part)), np.zeros(len(who), np.uint8))]
            while waiting:
                depth, who, node, apart = waiting.pop()
                if depth:
                    node = (node[:, None] * self.fanout + np.arange(self.fanout)).ravel()
                    real = node < len(self.levels[depth][0])
                    who = np.repeat(who, self.fanout)[real]
                    apart = np.repeat(apart, self.fanout)[real]
                    node = node[real]
                values, masks = self.levels[depth]
                apart = apart + np.bitwise_count((part[who] ^ values[node]) & masks[node])
                near = apart <= radius
                who, node, apart = who[near], node[near], apart[near]
                if depth == len(self.levels) - 1:
                    yield who + start, node
                    continue
                for i in range(0, len(who), NODES_AT_ONCE):
                    piece = slice(i, i + NODES_AT_ONCE)
                    waiting.append((depth + 1, who[piece], node[piece], apart[piece]))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``gray``) of every whole text: the SimHash as a signed
    bigint and its Gray rank, shifted so that signed order is rank order. Null text counts as
    empty."""

    def run(batches):
        for b in batches:
            codes = np.fromiter(
                (simhash(t or b"", shingle_words) for t in b.column(1).to_pylist()),
                np.uint64,
                b.num_rows,
            )
            yield pa.RecordBatch.from_arrays(
                [b.column(0), codes.view(np.int64), (gray_rank(codes) ^ SIGN).view(np.int64)],
                ["doc_id", "fingerprint", "gray"],
            )

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return source.mapInArrow(run, "doc_id bigint, fingerprint bigint, gray bigint")


def near_links(
    distinct: DataFrame, max_bits: int, block_size: int = 8192, most_blocks: int = 65536
) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has each ``fingerprint`` once, with ``gray`` and the ``doc_id`` that stands for
    it. The Gray sequence is cut at quantiles into blocks of about ``block_size`` fingerprints,
    at most ``most_blocks``. The blocks' shared bits are the upper nodes of the index and the
    only part of it that the driver and every task see (16 bytes a block). Each fingerprint goes
    to its own block and to the earlier ones that these nodes cannot rule out; a block's task
    builds the lower nodes and searches them. From each block come links that connect what it
    found, not all pairs."""
    n = distinct.count()
    blocks = int(min(most_blocks, max(64, n // block_size)))
    cuts = distinct.approxQuantile("gray", [i / blocks for i in range(1, blocks)], 0.25 / blocks)
    cuts = np.unique(np.array([min(int(c), (1 << 63) - 1) for c in cuts], np.int64))

    def placed(batches):
        for b in batches:
            gray = b.column("gray").to_numpy()
            block = np.searchsorted(cuts, gray, side="right").astype(np.int32)
            yield b.append_column("block", pa.array(block))

    members = distinct.mapInArrow(
        placed, "doc_id bigint, fingerprint bigint, gray bigint, block int"
    )
    upper = (
        members.groupBy("block")
        .agg(F.bit_and("fingerprint").alias("ones"), F.bit_or("fingerprint").alias("any"))
        .orderBy("block")
        .collect()
    )
    numbers = np.array([r["block"] for r in upper], np.int32)
    ones = np.array([r["ones"] for r in upper], np.int64).view(np.uint64)
    some = np.array([r["any"] for r in upper], np.int64).view(np.uint64)

    def routed(batches):
        index = GrayIndex(ones, ~(ones ^ some))
        for b in batches:
            codes = b.column("fingerprint").to_numpy().view(np.uint64)
            own = b.column("block").to_numpy()
            for who, node in index.search(codes, max_bits):
                there = numbers[node] <= own[who]
                who, to = who[there], numbers[node[there]]
                rows = b.select(["doc_id", "fingerprint", "gray"]).take(pa.array(who))
                yield rows.append_column("block", pa.array(to)).append_column(
                    "own", pa.array(own[who] == to)
                )

    def linked(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        codes = table.column("fingerprint").to_numpy().view(np.uint64)
        own = np.flatnonzero(table.column("own").to_numpy())
        own = own[np.argsort(table.column("gray").to_numpy()[own])]
        a = b = ids[:0]
        for who, node in GrayIndex(codes[own]).search(codes, max_bits):
            other = who != own[node]
            if other.any():
                left, right = ids[who[other]], ids[own[node[other]]]
                a, b = star_links(np.append(a, left), np.append(b, right))
        return pa.table({"a": a, "b": b})

    visits = members.mapInArrow(
        routed, "doc_id bigint, fingerprint bigint, gray bigint, block int, own boolean"
    )
    return visits.groupBy("block").applyInArrow(linked, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id that can be reached over fingerprints at most ``max_bits`` apart.

    Only ``doc_id`` and ``text`` are read. Null and empty texts share fingerprint 0 and are
    linked like any others; exact copies meet in one fingerprint before the search, so a group
    of copies of any size costs one search. An empty table gives an empty result."""
    marks = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(
        marks.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.first("gray").alias("gray"))
        .select("doc_id", "fingerprint", "gray")
    )
    found = connected_components(near_links(distinct, max_bits))
    groups = distinct.join(found, distinct["doc_id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marks.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with a single row for each ``doc_id``: the largest by its other columns, in their
    order. Only rows whose id repeats are moved."""
    repeated = checkpointed(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    others = F.struct(*(c for c in docs.columns if c != "doc_id"))
    chosen = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(others).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(chosen.select("doc_id", "row.*"))


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that stand for their group: those whose id is the component's."""
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
