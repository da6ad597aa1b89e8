"""Removing lines that repeat across documents, exactly or with a few characters changed.

How many edits two lines may be apart depends on the length of the shorter one, so that short lines
with different meanings stay apart; the shortest must be equal. Two lines within ``k`` edits of each
other must agree in one of ``k + 1`` segments of the shorter one. Segments of every line are indexed by the line's length, the
segment's number and its characters; every line looks up those of its own substrings that could
be such a segment, given where the edits before and after it can have moved it. What the index
returns is verified by edit distance.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.sources.storage import checkpointed

MAX_EDITS = 2
#: A line may differ by one edit for each so many characters that it has, up to ``max_edits``.
CHARS_PER_EDIT = 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
KEYS = "key bigint, line_id bigint, parity bigint, n_chars int"
#: Up to this many line ids (8 bytes each) are sent to every task; more are joined by a shuffle.
MOST_SENT_IDS = 500_000
#: Lines that make up this share of all are looked up in every task instead of being gathered in one;
#: there can be no more of them than its inverse.
COMMON_SHARE = 1e-4


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``most`` insertions, deletions and replacements.

    Bit-parallel over a band: the bits of an integer hold the vertical differences of the
    2 * most + 1 cells around the diagonal, and one step computes a whole column of them."""
    head = len(commonprefix((a, b)))
    a, b = a[head:], b[head:]
    tail = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    if len(a) <= most:
        return True
    width = 2 * most + 1
    full = (1 << width) - 1
    up, down = full ^ ((1 << most) - 1), 0  # rows above the table count as steps up to it
    apart, last = most, width - 1
    places: dict[str, int] = {}
    for row, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << row + most
    for column, c in enumerate(b):
        equal = places.get(c, 0) >> column & full
        flat = ((equal & up) + up ^ up | equal | down) & full
        right = down | full & ~(flat | up)
        left = flat & up
        if column + most < len(a):  # down the band's lower edge, then along the last row
            apart += not flat >> last & 1
        else:
            last -= 1
            apart += (right >> last & 1) - (left >> last & 1)
        if apart > 2 * most:
            return False
        up = left | full & ~(flat >> 1 | right)
        down = flat >> 1 & right
    return apart <= most


def segment_keys(
    lines: list[str], ids: np.ndarray, most: int, lookups: bool, chars_per_edit: int = 1
) -> dict[str, np.ndarray]:
    """The index entries of some distinct lines, or their ``lookups``, as columns named in KEYS.
    Lines too short for an edit have none.

    ``parity`` has a bit for each hash of two neighbouring characters that occurs an odd number
    of times. One edit changes at most four of the pairs, so lines whose parities differ in more
    than ``4 * most`` bits are too far apart."""
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    start = np.cumsum(size) - size
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    # A substring's hash is a difference of prefix sums, freed from its place by a power of BASE.
    power, back = (np.cumprod(np.append(np.uint64(1), np.full(len(chars), b))) for b in (BASE, INVERSE))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars + np.uint64(1)) * power[:-1], out=sums[1:])

    pairs = (chars * np.uint64(31) + np.append(chars[1:], np.uint64(0))) * BASE
    bits = np.uint64(1) << (pairs >> np.uint64(58))
    bits[start + size - 1] = 0  # a line's last character has no neighbour
    parity = np.bitwise_xor.reduceat(bits, start).view(np.int64)

    out = {name: [] for name in ("key", "line_id", "parity", "n_chars")}

    def add(rows: np.ndarray, length: np.ndarray, segment: int, at: np.ndarray, n: np.ndarray):
        low = start[rows] + at
        key = (sums[low + n] - sums[low]) * back[low]
        key = (key ^ (length * (most + 1) + segment).astype(np.uint64)) * BASE
        out["key"].append((key ^ key >> np.uint64(32)).view(np.int64))
        out["line_id"].append(ids[rows])
        out["parity"].append(parity[rows])
        out["n_chars"].append(size[rows].astype(np.int32))

    for shorter in range(most + 1 if lookups else 1):
        edits = np.minimum(most, (size - shorter) // chars_per_edit)
        for k in range(max(1, shorter), most + 1):
            own = np.flatnonzero((edits == k) & (size - shorter > k))
            length = size[own] - shorter
            for i in range(k + 1):
                low, high = length * i // (k + 1), length * (i + 1) // (k + 1)
                if not lookups:
                    add(own, length, i, low, high - low)
                    continue
                first = max(-i, shorter - (k - i))
                for move in range(first, min(i, shorter + k - i) + 1):
                    fits = (low + move >= 0) & (high + move <= size[own])
                    add(own[fits], length[fits], i, low[fits] + move, (high - low)[fits])
    return {name: np.concatenate(parts) for name, parts in out.items()}


def lines_with_words(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``line_no``, ``line``) of the lines that hold a letter or a digit."""
    lines = docs.select(F.col("doc_id").cast("bigint"), F.posexplode(F.split("text", "\n")))
    return lines.toDF("doc_id", "line_no", "line").where(F.col("line").rlike(r"[\p{L}\p{N}]"))


def similar_lines(lines: DataFrame, max_edits: int, chars_per_edit: int = 1) -> DataFrame:
    """Links (``a``, ``b``) between the ids of different lines within ``max_edits`` edits, or
    fewer where the shorter line has less than ``chars_per_edit`` characters for each.
    ``lines`` has ``line_id``, a 64-bit hash of ``line``, and may repeat."""

    def keys(lookups: bool, suffix: str) -> DataFrame:
        def run(batches):
            for b in batches:
                ids, first = np.unique(b.column("line_id").to_numpy(), return_index=True)
                if len(ids):
                    distinct = b.column("line").take(pa.array(first)).to_pylist()
                    found = segment_keys(distinct, ids, max_edits, lookups, chars_per_edit)
                    yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in found.items()})

        editable = lines.where(F.char_length("line") >= chars_per_edit).select("line_id", "line")
        found = editable.mapInArrow(run, KEYS).repartition("key").distinct()
        return found.toDF("key", *(name + suffix for name in ("line_", "parity_", "n_")))

    entries, lookups = keys(False, "a"), keys(True, "b")
    pairs = entries.join(
        lookups,
        (entries["key"] == lookups["key"])
        & ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("line_a") < F.col("line_b"))))
        & (F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= 4 * max_edits),
    )
    pairs = checkpointed(pairs.select("line_a", "line_b").distinct().toDF("a", "b"))
    wanted = pairs.select(F.col("a").alias("line_id")).union(pairs.select("b"))
    wanted = checkpointed(wanted.distinct())
    if wanted.count() <= MOST_SENT_IDS:
        wanted = F.broadcast(wanted)
    texts = checkpointed(
        lines.join(wanted, "line_id", "left_semi").groupBy("line_id").agg(F.min("line").alias("line"))
    )
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")

    def verify(batches):
        for b in batches:
            near = [
                within_edits(x, y, min(max_edits, min(len(x), len(y)) // chars_per_edit))
                for x, y in zip(b["line_a"].to_pylist(), b["line_b"].to_pylist(), strict=True)
            ]
            yield b.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(verify, "a bigint, b bigint")


def repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines`` and ``repeated``, the numbers (from 0)
    of its lines that repeat an earlier line of this or another document.

    Lines with a letter or a digit count; blank lines and rules are never repeats. Equal lines of any
    length and lines within ``max_edits`` edits, at most one for each ``chars_per_edit`` characters
    of the shorter, form classes, links between them included; the line that comes first by
    (doc_id, line number) is no repeat. Lines are known by a 64-bit hash. Null and
    empty texts have no lines."""
    lines = lines_with_words(docs).withColumn("line_id", F.xxhash64("line"))
    classes = connected_components(similar_lines(lines, max_edits, chars_per_edit))
    where = checkpointed(lines.select("doc_id", "line_no", "line_id"))
    place = F.struct("doc_id", "line_no")
    distinct = where.groupBy("line_id").agg(F.min(place).alias("own"), F.count(F.lit(1)).alias("n"))
    distinct = distinct.join(classes, distinct["line_id"] == classes["node"], "left").select(
        "line_id", "own", "n", F.coalesce("component", "line_id").alias("class_id")
    )
    first = distinct.groupBy("class_id").agg(F.min("own").alias("first"), F.sum("n").alias("size"))
    found = checkpointed(
        distinct.join(first.where("size > 1"), "class_id").select("line_id", "first", "n")
    )
    common = F.col("n") >= where.count() * COMMON_SHARE
    marked = where.join(F.broadcast(found.where(common).drop("n")), "line_id", "left")
    rare = marked.where("first is null").drop("first").join(found.where(~common).drop("n"), "line_id")
    again = marked.where("first is not null").unionByName(rare).where(place != F.col("first"))
    counts = where.select("doc_id", F.lit(None).cast("int").alias("line_no"), F.lit(1).alias("n"))
    repeats = again.select("doc_id", "line_no", F.lit(0).alias("n"))
    none = docs.select("doc_id", F.lit(None).cast("int").alias("line_no"), F.lit(0).alias("n"))
    return (
        counts.union(repeats).union(none)
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_lines"), F.sort_array(F.collect_list("line_no")).alias("repeated"))
    )


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``. Documents without a row in ``repeated``,
    and null texts, stay as they are."""
    found = repeated.select("doc_id", F.col("repeated").alias("_repeated_lines"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_repeated_lines", i))
    text = F.when(F.size("_repeated_lines") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    return docs.join(found, "doc_id", "left").withColumn("text", text).select(*docs.columns)
