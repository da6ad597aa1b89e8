"""Numbers of tokens per document without encoding the documents.

A tokenizer first splits a text into pre-tokens (words, digits, punctuation) and then cuts each of
these into pieces on its own. So every distinct pre-token of the corpus is cut once, and a
document's count is the sum over its pre-tokens of frequency times pieces. Frequent pre-tokens are
joined by broadcast, as only so many can exist; the others by a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.sources.storage import checkpointed

TOKEN_LIMIT = 2048
#: Pre-tokens with at least this share of all occurrences are joined by broadcast: at most a
#: million can exist.
FREQUENT_SHARE = 1e-6
#: Longer pre-tokens are cut where they occur, so that no long text is moved or broadcast.
LONG_CHARS = 64
BLOCK_CHARS = 8 << 20
MARK = "\0"


class Splitter:
    """Splits texts into pre-tokens and counts the pieces of one pre-token.

    Texts are first cut at blanks and line ends, over which no pre-token reaches for a tokenizer
    that drops white space. Special tokens inside a text count as the tokenizer counts them by
    default: as one piece each."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        special.sort(key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        # Most words are plain letters, perhaps with a stop behind them. If the tokenizer takes
        # letters together, lower-cases them and parts them from stops, these need no call.
        self.letters = self._cut(ascii_letters) == [ascii_letters.lower()]
        self.letters &= not any(map(str.isalpha, special))
        self.stops = {c for c in ".,;:!?" if self._cut("a" + c) == ["a", c]}

    def _cut(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def split(self, word: str) -> list[str]:
        """The pre-tokens of a word; a special token is marked, as text could look the same."""
        if self.letters and word.isascii():
            if word.isalpha():
                return [word.lower()]
            if word[-1:] in self.stops and word[:-1].isalpha():
                return [word[:-1].lower(), word[-1]]
        found, start = [], 0
        for special in self.special.finditer(word) if self.special else ():
            found += [*self._cut(word[start : special.start()]), MARK + special.group()]
            start = special.end()
        return found + self._cut(word[start:])

    def pieces(self, pre_token: str) -> int:
        return 1 if pre_token.startswith(MARK) else len(self.tokenizer.model.tokenize(pre_token))


@lru_cache(maxsize=1)
def splitter(tokenizer_path: str) -> Splitter:
    """The splitter of this Python process."""
    return Splitter(tokenizer_path)


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def _blocks(texts: Iterable[str | None]) -> Iterator[list[list[str]]]:
    """The words of whole texts, in blocks of about BLOCK_CHARS characters."""
    block, size = [], 0
    for text in texts:
        block.append(_words(text or ""))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def distinct_pre_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each ``pre_token`` of the corpus once, with its ``uses`` and its number of ``pieces``;
    those over LONG_CHARS are left out."""

    def run(batches):
        split = splitter(tokenizer_path).split
        for b in batches:
            for block in _blocks(b.column(0).to_pylist()):
                words = Counter()
                for text in block:
                    words.update(text)
                uses: dict[str, int] = {}
                for word, n in words.items():
                    for p in split(word):
                        if len(p) <= LONG_CHARS:
                            uses[p] = uses.get(p, 0) + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())],
                    ["pre_token", "uses"],
                )

    @F.arrow_udf("int")
    def pieces(column: pa.Array) -> pa.Array:
        return pa.array(map(splitter(tokenizer_path).pieces, column.to_pylist()), pa.int32())

    parts = docs.select("text").mapInArrow(run, "pre_token string, uses bigint")
    once = parts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return once.withColumn("pieces", pieces("pre_token"))


def pre_token_frequencies(docs: DataFrame, tokenizer_path: str, frequent: dict[str, int]) -> DataFrame:
    """The pre-tokens of ``docs`` (``row``, ``doc_id``, ``n_bytes``, ``text``), each with its ``uses``.

    Pre-tokens in ``frequent``, which maps them to their pieces, and long ones are summed up at
    once. Each document's sum is a row of its own, under a key that is no pre-token; only this row
    carries ``doc_id`` and ``n_bytes``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        cutter, known = splitter(tokenizer_path), shared.value
        for b in batches:
            done = 0
            for block in _blocks(b.column("text").to_pylist()):
                sums, rare = {}, {}
                for word in set().union(*block):
                    parts = cutter.split(word)
                    others = [p for p in parts if p not in known]
                    sums[word] = sum(known[p] for p in parts if p in known) + sum(
                        cutter.pieces(p) for p in others if len(p) > LONG_CHARS
                    )
                    others = [p for p in others if len(p) <= LONG_CHARS]
                    if others:
                        rare[word] = others
                rows, keys, uses, first = b.column("row").slice(done, len(block)).to_pylist(), [], [], []
                owner = []
                for row, words in zip(rows, block, strict=True):
                    left = Counter(p for w in words if w in rare for p in rare[w])
                    first.append(len(keys))
                    owner += [row] * (len(left) + 1)
                    keys += [f"{MARK}{row}", *left]
                    uses += [sum(map(sums.__getitem__, words)), *left.values()]
                at = np.full(len(keys), -1)
                at[first] = np.arange(done, done + len(block))
                at = pa.array(at, mask=at < 0)
                done += len(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(owner, pa.int64()),
                        b.column("doc_id").take(at),
                        b.column("n_bytes").take(at),
                        pa.array(keys),
                        pa.array(uses, pa.int64()),
                    ],
                    ["row", "doc_id", "n_bytes", "pre_token", "uses"],
                )

    return docs.mapInArrow(
        run, "row bigint, doc_id bigint, n_bytes bigint, pre_token string, uses bigint"
    )


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of
    every whole text.

    The tokenizer must drop white space between pre-tokens. Begin and end tokens are not counted.
    A null text counts as empty and has no tokens. Repeated rows are all returned, and rows that
    share only their id keep their own counts. An empty table gives an empty result.
    """
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "text",
    )
    known = checkpointed(distinct_pre_tokens(docs, tokenizer_path))
    all_uses = known.agg(F.sum("uses")).first()[0] or 0
    is_frequent = F.col("uses") >= all_uses * FREQUENT_SHARE
    frequent = {r["pre_token"]: r["pieces"] for r in known.where(is_frequent).toLocalIterator()}
    rest = known.where(~is_frequent).select("pre_token", "pieces")
    counted = (
        pre_token_frequencies(docs, tokenizer_path, frequent)
        .join(rest, "pre_token", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(F.col("uses") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"),
        )
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
