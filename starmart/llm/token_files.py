"""Token ids of documents in Arrow files of equal-length sequences, and reading them back.

A folder holds one pair of Arrow IPC files per part. ``<part>.tokens.arrow`` has two
fixed-size-list columns, ``ids`` and ``mask``: the ids of the part's documents one after another,
cut into sequences of equal length; the mask is false only behind the last id. All its batches
but the last hold the same number of sequences, so sequence i is found by division and read from
a memory map without a copy. ``<part>.documents.arrow`` lists the part's documents in order with
their numbers of ids. Files are not compressed, which a memory map needs.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.sources.storage import checkpointed

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
TEXT_AT_ONCE = 4 << 20
WORDS_AT_ONCE = 10_000
MOST_KNOWN_WORDS = 400_000
#: A space before white space or the end, in the syntax of Arrow's expressions.
SPACE_RUN = r" (?:[\t-\r\x{85}\p{Z}]|\z)"
WORD_START = re.compile(r"(?= \S)")


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, each distinct word of a group once.

    Byte-level BPE never joins a token over the space before a word, so a text's ids are those
    of its words, each with the space before it. The new words of a group of texts are encoded
    together and told apart by the bytes that their tokens cover. The first ``most_words`` words
    met, which are the frequent ones, are known to later groups. Words and ids stay in Arrow
    arrays, which take a tenth of the memory of Python objects.
    """

    def __init__(self, tokenizer_path: str, most_words: int = MOST_KNOWN_WORDS):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.octets = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.octets[i] = len(token)  # one character stands for one byte
        self.most_words = most_words
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.large_binary())

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # The batch call leaves out the offsets, which nobody reads here.
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, self.dtype) for f in found]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word with a space before it."""
        (ids,) = self._encode([" " + " ".join(words.to_pylist())])
        ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
        cuts = np.searchsorted(np.cumsum(self.octets[ids]), ends) + 1
        offsets = np.concatenate([[0], cuts * self.dtype.itemsize])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, none of them null, as little-endian bytes of ``dtype``."""
        split = split_words(texts)
        first = pc.list_element(split, 0).dictionary_encode()
        starts = [x.tobytes() for x in self._encode(first.dictionary.to_pylist())]
        rest = pc.list_slice(split, 1)
        coded = pa.concat_arrays([self.words, rest.flatten()]).dictionary_encode()[len(self.words) :]
        words, ids = coded.dictionary, [self.ids]
        for i in range(len(self.words), len(words), WORDS_AT_ONCE):
            ids.append(self._encode_words(words.slice(i, WORDS_AT_ONCE)))
        ids = pa.concat_arrays(ids)
        if len(self.words) < self.most_words:
            self.words, self.ids = words[: self.most_words], ids[: self.most_words]
        ids = pa.ListArray.from_arrays(rest.offsets, ids.take(coded.indices))
        ends = pc.binary_join(ids, pa.scalar(b"", pa.large_binary()))
        return [starts[i] + e for i, e in zip(first.indices.to_pylist(), ends.to_pylist(), strict=True)]


def split_words(texts: pa.Array) -> pa.Array:
    """Each text cut at the spaces before its words; other white space stays with the word before."""
    odd = pc.match_substring_regex(texts, SPACE_RUN)
    plain = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
    if len(plain) == len(texts):
        return plain
    cut = [WORD_START.split(t) for t in texts.filter(odd).to_pylist()]
    cut = pa.array([[first, *(w[1:] for w in rest)] for first, *rest in cut], plain.type)
    return pa.concat_arrays([plain, cut]).take(pc.array_sort_indices(pc.array_sort_indices(odd)))


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of this Python process, which keeps its words from task to task."""
    return TextEncoder(tokenizer_path)


class SequenceWriter:
    """Packs ids into the fixed-size batches of one file."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.dtype, self.rest = length, dtype, []
        self.waiting = 0
        self.schema = pa.schema(
            {
                "ids": pa.list_(pa.from_numpy_dtype(dtype), length),
                "mask": pa.list_(pa.bool_(), length),
            }
        )
        self.out = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.rest.append(ids)
        self.waiting += len(ids) // self.dtype.itemsize
        if self.waiting >= self.length * SEQUENCES_PER_BATCH:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.rest), self.dtype)
        size = self.length * SEQUENCES_PER_BATCH
        for start in range(0, len(ids), size):
            part = ids[start : start + size]
            if len(part) < size and not last:
                break
            full = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            full[: len(part)] = part
            columns = [full, np.arange(len(full)) < len(part)]
            self.out.write_batch(
                pa.RecordBatch.from_arrays(
                    [
                        pa.FixedSizeListArray.from_arrays(pa.array(c), self.length)
                        for c in columns
                    ],
                    schema=self.schema,
                )
            )
        else:
            start = len(ids)
        self.rest = [ids[start:].tobytes()]
        self.waiting = len(ids[start:])

    def close(self) -> None:
        self._write(last=True)
        self.out.close()


class SequenceFile:
    """Random access to the sequences of one file; local files are mapped, not read."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(
            pa.memory_map(inner) if local else system.open_input_file(inner)
        )

    def __len__(self) -> int:
        n = self.file.num_record_batches
        if not n:
            return 0
        return (n - 1) * SEQUENCES_PER_BATCH + self.file.get_batch(n - 1).num_rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``, as views of the file."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch = self.file.get_batch(i // SEQUENCES_PER_BATCH)
        row = i % SEQUENCES_PER_BATCH
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values

    def stream(self) -> Iterator[np.ndarray]:
        """All ids that the mask marks as real, batch by batch."""
        for k in range(self.file.num_record_batches):
            batch = self.file.get_batch(k)
            yield batch["ids"].flatten().to_numpy()[: batch["mask"].flatten().true_count]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 2,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode every whole text, in ascending ``doc_id`` order, into files under ``folder``.

    Each document's ids are followed by ``end_id``; a null text counts as empty. ``folder`` is a
    path or URI that all executors reach. Returns one row per part: ``part`` (its place in the
    order), ``path`` (without the two files' endings), ``n_docs`` and ``n_tokens``. A task that
    runs again writes under another name, so only the files named in the result count. Rows with
    equal doc_id are ordered by text.
    """

    def run(batches):
        enc = encoder(tokenizer_path)
        end = np.array([end_id], enc.dtype).tobytes()
        system, inner = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        writer, listed, n_docs, n_tokens = None, None, 0, 0
        schema = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
        for b in batches:
            if writer is None and b.num_rows:
                system.create_dir(inner, recursive=True)
                sink = system.open_output_stream(f"{inner}/{name}.tokens.arrow")
                writer = SequenceWriter(sink, enc.dtype, length)
                list_sink = system.open_output_stream(f"{inner}/{name}.documents.arrow")
                listed = pa.ipc.new_file(list_sink, schema)
            texts = b.column(1).cast(pa.string()).fill_null("")
            groups = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // TEXT_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), b.num_rows]
            for start, stop in pairwise(cuts if b.num_rows else []):
                some, sizes = b.slice(start, stop - start), []
                for ids in enc.encode(texts[start:stop]):
                    writer.add(ids + end)
                    sizes.append(len(ids) // enc.dtype.itemsize + 1)
                listed.write_batch(
                    pa.RecordBatch.from_arrays([some.column(0), pa.array(sizes, pa.int64())], schema=schema)
                )
                n_docs, n_tokens = n_docs + len(sizes), n_tokens + sum(sizes)
        if writer is not None:
            for x, s in ((writer, sink), (listed, list_sink)):
                x.close()
                s.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [f"{folder}/{name}"], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return checkpointed(
        ordered.mapInArrow(run, "part bigint, path string, n_docs bigint, n_tokens bigint")
    )


def read_token_files(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """What the files of ``parts`` (see :func:`write_token_files`) hold, per document:
    ``doc_id``, ``start`` (the number of ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""

    def run(batches):
        for b in batches:
            for path, start in zip(b["path"].to_pylist(), b["start"].to_pylist(), strict=True):
                system, inner = fs.FileSystem.from_uri(f"{path}.documents.arrow")
                with system.open_input_file(inner) as source:
                    listed = pa.ipc.open_file(source).read_all()
                sizes = listed["n_tokens"].to_numpy()
                stream, rest, sums = SequenceFile(f"{path}.tokens.arrow").stream(), [], []
                have = 0
                for size in sizes.tolist():
                    while have < size:
                        rest.append(next(stream))
                        have += len(rest[-1])
                    ids = np.concatenate(rest) if len(rest) > 1 else rest[0]
                    sums.append(zlib.crc32(ids[:size].astype("<u4").tobytes()))
                    rest, have = [ids[size:]], have - size
                yield pa.RecordBatch.from_arrays(
                    [
                        listed["doc_id"].combine_chunks(),
                        pa.array(start + np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # One row per part: few rows, whose number follows the number of tasks that wrote them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return starts.repartition(slots, "path").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
