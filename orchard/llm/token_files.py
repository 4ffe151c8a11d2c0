"""Token files: the ids of many documents end to end, with Elias-Fano coded document boundaries.

A folder of token files is one long array of token ids in ascending order of the documents' keys. Each file
holds whole documents: a header, where each document ends, its key, and the ids in 2 or 4 bytes. Both the
ends and the keys only rise, so Elias-Fano coding stores them in a few bits each and still gives direct
access (``TokenFile``). A small Parquet index beside the files says where in the long array each file begins.

Files are written by Spark's text writer, one row of bytes to a file, and read by its binary reader, so any
store that Spark reaches will do, and a lost executor's files are written again.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm import elias_fano
from orchard.session import output_dir

#: Bounds of one file; a document of more tokens has a file of its own.
FILE_TOKENS, FILE_DOCUMENTS = 8_000_000, 500_000
#: Texts encoded together, in bytes.
BLOCK_BYTES = 4_000_000
#: An encoder that remembers the ids of this many words adds no more.
KNOWN_WORDS = 1_000_000
WORDS_AT_ONCE = 10_000

#: Mark, task, file within the task, documents, documents without a key, tokens, smallest key, bytes per id, bytes of ends, bytes of keys.
_HEAD = struct.Struct(">4sIIQQQqBQQ")
_MAGIC = b"TOK1"


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space, each distinct word encoded once.

    Such a tokenizer never lets a token reach across a space or line end, nor from a letter to a full stop
    or comma, so a text's ids are those of its words and marks in turn.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._words = pa.array([], pa.large_string())
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, counts): the ids of all texts end to end, ``end_id`` behind each, and each text's number of ids."""
        spaced = pc.replace_substring_regex(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), r"([A-Za-z])([.,])", r"\1 \2")
        lists = pc.split_pattern(spaced, " ")
        coded = lists.flatten().dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self._words)
        new = coded.dictionary.filter(known.is_null())
        found = [e.ids for first in range(0, len(new), WORDS_AT_ONCE)  # an encoding holds far more than its ids
                 for e in self._tokenizer.encode_batch_fast(new[first : first + WORDS_AT_ONCE].to_pylist(), add_special_tokens=False)]
        ids, lengths = np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))
        places, n_known = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64), len(self._words)
        places[places < 0] = np.arange(n_known, n_known + len(new))
        table, sizes = np.concatenate((self._ids, ids, np.array([end_id], np.uint32))), np.concatenate((self._sizes, lengths, [1]))
        if n_known < KNOWN_WORDS:  # frequent words come early
            self._words, self._ids, self._sizes = pa.concat_arrays([self._words, new]), table[:-1], sizes[:-1]
        starts = np.cumsum(sizes) - sizes
        which = places[coded.indices.to_numpy()]
        n = np.diff(lists.offsets.to_numpy())
        with_ends = np.full(len(which) + len(n), len(sizes) - 1)
        with_ends[np.arange(len(which)) + np.repeat(np.arange(len(n)), n)] = which
        each = sizes[with_ends]
        before = np.cumsum(each) - each
        out = table[np.arange(each.sum()) + np.repeat(starts[with_ends] - before, each)]
        return out, np.add.reduceat(each, np.cumsum(n + 1) - (n + 1)) if len(n) else n


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return WordEncoder(definition)


def pack(task: int, number: int, keys: pa.Array, counts: np.ndarray, ids: np.ndarray, width: int) -> bytes:
    """One file's bytes; ``keys`` rise, nulls first."""
    known = keys.drop_null().to_numpy()
    first = int(known[0]) if len(known) else 0
    ends = elias_fano.encode(np.cumsum(counts))
    shifted = elias_fano.encode(known.astype(np.int64).view(np.uint64) - np.array([first]).view(np.uint64))
    head = _HEAD.pack(_MAGIC, task, number, len(keys), keys.null_count, len(ids), first, width, len(ends), len(shifted))
    return b"".join((head, ends, shifted, ids.astype(f"<u{width}").tobytes()))


class TokenFile:
    """One token file read in place: ``tokens(i)`` gives document i, ``find(key)`` its place."""

    def __init__(self, data: bytes):
        magic, self.task, self.number, self.n_docs, self.n_unkeyed, self.n_tokens, self.first_key, width, ends, keys = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        view, at = memoryview(data), _HEAD.size
        self.ends = elias_fano.EliasFano(view[at : at + ends])
        self.keys = elias_fano.EliasFano(view[at + ends : at + ends + keys])
        self.ids = np.frombuffer(data, f"<u{width}", self.n_tokens, at + ends + keys)

    def tokens(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def find(self, key: int) -> int | None:
        """Place of the first document with this key, or null."""
        low, high = 0, len(self.keys)
        while low < high:
            middle = (low + high) // 2
            if self.keys[middle] + self.first_key < key:
                low = middle + 1
            else:
                high = middle
        return low + self.n_unkeyed if low < len(self.keys) and self.keys[low] + self.first_key == key else None

    def all_keys(self) -> pa.Array:
        known = (self.keys.to_numpy() + np.array([self.first_key]).view(np.uint64)).view(np.int64)
        return pa.concat_arrays([pa.nulls(self.n_unkeyed, pa.int64()), pa.array(known)])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text",
                      file_tokens: int = FILE_TOKENS) -> None:
    """Encode every whole ``text`` with a tokenizer that drops white space and write the ids in order of ``key``.

    ``key`` is a whole number. Documents without one come first, equal keys stay together, null texts are
    empty, and every document ends with ``end_id``. An empty table gives a folder without documents.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        width = 2 if max(encoder._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        task, number, held = TaskContext.get().partitionId(), 0, []

        def flush() -> pa.RecordBatch:
            nonlocal number
            keys, counts, ids = zip(*held, strict=True)
            data = pack(task, number, pa.concat_arrays(keys), np.concatenate(counts), np.concatenate(ids), width)
            number += 1
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["file"])

        tokens = documents = 0
        for keys, texts in _blocks(batches):
            ids, counts = encoder(texts, end_id)
            ids, ends, first = ids.astype(f"<u{width}"), np.cumsum(counts), 0
            while first < len(counts):
                before = int(ends[first - 1]) if first else 0
                end = int(np.searchsorted(ends, before + file_tokens - tokens, "right"))
                end = min(max(end, first + (not held)), first + FILE_DOCUMENTS - documents, len(counts))
                if end > first:
                    held.append((keys[first:end], counts[first:end], ids[before : ends[end - 1]]))
                    tokens, documents = tokens + int(ends[end - 1]) - before, documents + end - first
                if end < len(counts):
                    yield flush()
                    tokens = documents = 0
                first = end
        if held:
            yield flush()

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    files = rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(encode, "file binary")
    files.select(F.col("file").cast("string")).write.mode("overwrite").option("maxRecordsPerFile", 1).text(f"{path}/files")
    _write_index(docs.sparkSession, path)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Keys and texts in runs of about ``BLOCK_BYTES``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(ends):
            end = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BLOCK_BYTES, "right")))
            yield batch.column(0)[first:end], batch.column(1)[first:end]
            first = end


def _write_index(spark: SparkSession, path: str) -> None:
    """(task, number, first_key, n_docs, n_tokens, start) for each file, from the headers of the written files."""
    def field(at: int, size: int):
        return F.conv(F.hex(F.substring("content", at + 1, size)), 16, -10).cast("bigint")

    files = _files(spark, path).select(field(4, 4).alias("task"), field(8, 4).alias("number"), field(12, 8).alias("n_docs"),
                                       field(28, 8).alias("n_tokens"), field(36, 8).alias("first_key"))
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.mode("overwrite").parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/files").where("length > 1").select("content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids) for each document: its place in the whole array, and its ids as little-endian unsigned 32-bit numbers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                ends = np.concatenate(([0], file.ends.to_numpy().astype(np.int64)))
                keys, first = file.all_keys(), 0
                while first < file.n_docs:
                    end = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES // 4, "right")) - 1)
                    at = ends[first : end + 1]
                    ids = pa.Array.from_buffers(pa.large_binary(), end - first, [None, pa.py_buffer((at - at[0]) * 4), pa.py_buffer(file.ids[at[0] : at[-1]].astype("<u4"))])
                    n = end - first
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, file.task)), pa.array(np.full(n, file.number)), keys[first:end], pa.array(at[:-1]), pa.array(np.diff(at)), ids.cast(pa.binary())],
                        names=["task", "number", "key", "within", "n_tokens", "ids"])
                    first = end

    rows = _files(spark, path).mapInArrow(decode, "task bigint, number bigint, key bigint, within bigint, n_tokens bigint, ids binary")
    starts = spark.read.parquet(f"{path}/index").select("task", "number", "start")
    return rows.join(starts, ["task", "number"]).select("key", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids, read the files back, and list each document's place, size and checksum.

    The tokenizer is the word-level BPE file in the folder that ``TOKENIZER_DIR`` names.
    """
    path = output_dir(spark, "document_tokens", sf_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
