"""Finding benchmark items inside training documents.

Each document is looked at through windows as long as the benchmark item. A window's SimHash is
compared with the items' through a multi-index: fingerprints are cut into one block more than the
radius, so two within the radius agree in some block. What the index returns is then verified by
the weighted Jaccard similarity of the two texts' word shingles.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: A similarity of 0.8 puts two SimHashes about 9 bits apart, with a deviation below 3.
RADIUS = 20
ITEMS_PER_PASS = 50_000
MIX = np.uint64(0x9E3779B97F4A7C15)

HITS = (
    "doc_id bigint, item_id bigint, start_word int, n_words int, similarity double, bits_apart int"
)


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return WORD.findall((text or "").lower())


def shingles_of(words: list[str], k: int) -> list[str]:
    return [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)]


def weighted_jaccard(a: Counter, b: Counter) -> float:
    """Shared over joint weight of two multisets of shingles."""
    both = (a & b).total()
    return both / (a.total() + b.total() - both)


def bits_of(shingles: list[str]) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of each shingle's hash."""
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(0)), np.uint64, len(shingles)
    )
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little").astype(np.int32) * 2 - 1


def fold(sums: np.ndarray) -> np.ndarray:
    """SimHashes from the bits' sums, one row each."""
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8").ravel()


class MultiIndex:
    """All fingerprints within ``radius`` bits of a query, by blocks that must agree."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        cuts = np.linspace(0, 64, min(radius, 63) + 2).astype(int)
        self.blocks = []
        for low, high in zip(cuts, cuts[1:], strict=False):
            keep = np.uint64((1 << int(high - low)) - 1)
            values = (codes >> np.uint64(low)) & keep
            order = np.argsort(values, kind="stable")
            self.blocks.append((np.uint64(low), keep, values[order], order))

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(query number, code number, bits apart), each pair once."""
        found = []
        for low, keep, values, order in self.blocks:
            wanted = (queries >> low) & keep
            first = np.searchsorted(values, wanted, "left")
            count = np.searchsorted(values, wanted, "right") - first
            who = np.repeat(np.arange(len(queries)), count)
            step = np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)
            found.append(who * len(self.codes) + order[np.repeat(first, count) + step])
        pairs = np.unique(np.concatenate(found))
        who, which = pairs // len(self.codes), pairs % len(self.codes)
        apart = np.bitwise_count(queries[who] ^ self.codes[which])
        near = apart <= self.radius
        yield from zip(who[near].tolist(), which[near].tolist(), apart[near].tolist(), strict=True)


class ItemSearch:
    """Finds windows of a document that match one of a set of items."""

    def __init__(self, items: list[tuple[int, str | None]], radius: int, min_similarity: float):
        self.min_similarity = min_similarity
        self.vocabulary: dict[str, int] = {}
        sizes = defaultdict(list)
        self.anchors: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            ids = np.array(
                [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            )
            k = min(SHINGLE_WORDS, len(words))
            shingles = shingles_of(words, k)
            code = fold(bits_of(shingles).sum(axis=0, keepdims=True))[0]
            sizes[len(words)].append((item_id, code, Counter(shingles)))
            for key in self.keys(ids, k)[1].tolist():
                self.anchors[k][key].add(len(words))
        self.sizes = {
            n: (MultiIndex(np.array([c for _, c, _ in group], np.uint64), radius), group)
            for n, group in sizes.items()
        }
        self.sorted = {k: np.sort(np.array(list(v), np.uint64)) for k, v in self.anchors.items()}

    @staticmethod
    def keys(ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where ``k`` words in a row are known (not 0), and a key for each such run."""
        n = len(ids) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        known = np.concatenate([[0], np.cumsum(ids == 0)])
        at = np.flatnonzero(known[k:] == known[:n])
        key = np.zeros(len(at), np.uint64)
        for i in range(k):
            key = (key + ids[at + i].astype(np.uint64)) * MIX
            key ^= key >> np.uint64(29)
        return at, key

    def find(self, text: str | None) -> list[tuple[int, int, int, float, int]]:
        """(item_id, first word, words, similarity, bits apart) of the best window in each
        place where an item is matched. Windows that share no shingle with any item of their
        size have similarity 0 and are not looked at."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        starts = defaultdict(set)
        for k, anchors in self.anchors.items():
            at, key = self.keys(ids, k)
            known = self.sorted[k]
            hit = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
            for place, value in zip(at[hit].tolist(), key[hit].tolist(), strict=True):
                for n in anchors[value]:
                    last = max(0, len(words) - n)
                    starts[n].update(
                        range(min(last, max(0, place + k - n)), min(place, last) + 1)
                    )
        found = []
        for n, where in starts.items():
            found += self._verify(words, n, sorted(where))
        return found

    def _verify(self, words: list[str], n: int, starts: list[int]):
        """Windows of ``n`` words (all words, if there are fewer) at ``starts``."""
        k = min(SHINGLE_WORDS, n)
        index, group = self.sizes[n]
        best: dict[int, list[tuple[int, int, int, float, int]]] = defaultdict(list)
        runs = np.split(np.array(starts), np.flatnonzero(np.diff(starts) > 1) + 1)
        for run in runs:
            first, end = int(run[0]), min(len(words), int(run[-1]) + n)
            shingles = shingles_of(words[first:end], k)
            if not shingles:
                continue
            width = min(n, len(words)) - k + 1
            sums = np.zeros((len(shingles) + 1, 64), np.int32)
            np.cumsum(bits_of(shingles), axis=0, out=sums[1:])
            codes = fold(sums[width:][: len(run)] - sums[: len(run)])
            for i, which, apart in index.search(codes):
                item_id, _, weights = group[which]
                similarity = weighted_jaccard(Counter(shingles[i : i + width]), weights)
                if similarity < self.min_similarity:
                    continue
                hit = (item_id, first + i, min(n, len(words)), similarity, apart)
                places = best[which]
                if places and hit[1] < places[-1][1] + n:
                    if similarity > places[-1][3]:
                        places[-1] = hit
                else:
                    places.append(hit)
        return [hit for places in best.values() for hit in places]


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    radius: int = RADIUS,
    min_similarity: float = MIN_SIMILARITY,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """One row per place in ``docs`` (``doc_id``, ``text``) that matches one of ``items``
    (``item_id``, ``text``): first word and length of the window, its similarity to the item and
    the distance of their SimHashes. Documents without a match have no row.

    Words are runs of letters and digits, whatever their case; shingles have five words, or all
    words of a shorter item. Items without a word and null texts match nothing. Every task holds
    at most about ``items_per_pass`` items; a larger benchmark takes several passes over the
    documents. Equal items are each reported; repeated documents each have their rows.
    """
    passes = -(-max(1, items.count()) // items_per_pass)
    hits = None
    for i in range(passes):
        block = [
            tuple(r)
            for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
            .select(F.col("item_id").cast("bigint"), "text")
            .collect()
        ]

        def run(batches, block=block):
            search = ItemSearch(block, radius, min_similarity)
            for b in batches:
                rows = [
                    (doc_id, *hit)
                    for doc_id, text in zip(*(c.to_pylist() for c in b.columns), strict=True)
                    for hit in search.find(text)
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "item_id", "start_word", "n_words", "similarity", "bits_apart"],
                )

        part = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, HITS)
        hits = part if hits is None else hits.union(part)
    return hits


def drop_contaminated(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """The documents without a hit."""
    return docs.join(hits.select("doc_id").distinct(), "doc_id", "left_anti")
