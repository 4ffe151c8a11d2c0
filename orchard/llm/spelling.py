"""Spelling variants: each word's neighbours one letter away, and the usual spelling they point to.

Every edit of a word that could be another word is generated and looked up in a Bloom filter of the whole
vocabulary. Filters are kept apart by word length, so a task loads only those of its own words, and each
entry lies in one 64-bit block, so a lookup reads one number. Only edits that the filters know are written
out as words and shuffled, to a join with the vocabulary that removes the filters' false answers.

A pair is generated from one side only: by deleting a letter of the longer word, or by replacing a letter
of the smaller word by a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.tables import saved
from orchard.llm.words import mix

#: All filters together take at most this much. A larger vocabulary gets fewer bits for each word, hence more false answers to remove.
FILTER_BYTES = 64_000_000
WORD_BITS = 32
#: Words of this many letters and more share one filter.
LONG_WORD = 48
#: Edits looked up at once.
PROBES = 2_000_000
#: Words in one task.
TASK_WORDS = 20_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def letter_runs(text: Column) -> Column:
    """Every run of Latin letters (A-Z and U+00C0 to U+00FF) of ``text``, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def _letter_codes(letters: np.ndarray) -> np.ndarray:
    return mix((letters.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


class _Letters:
    """The letters of many words end to end, with running sums that give the hash of any word after an edit."""

    def __init__(self, words: pa.Array):
        self.letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        place = np.arange(len(self.letters)) - self.starts[self.word]
        powers = np.full(int(self.lengths.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.power = powers[place]
        self.terms = _letter_codes(self.letters) * self.power
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.terms)))
        self.before = sums[:-1] - sums[self.starts[self.word]]
        self.hashes = sums[self.starts + self.lengths] - sums[self.starts]

    def edited(self, at: int, letter: int | None) -> str:
        """The word of the letter at ``at`` with that letter replaced, or deleted."""
        start = self.starts[self.word[at]]
        end = start + self.lengths[self.word[at]]
        new = [] if letter is None else [letter]
        return np.concatenate((self.letters[start:at], np.array(new, np.uint32), self.letters[at + 1 : end])).tobytes().decode("utf-32-le")


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(hashes)
    bits = np.zeros(len(h), np.uint64)
    for shift in range(0, 30, 6):
        bits |= np.uint64(1) << (h >> np.uint64(shift) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _filters(vocabulary: DataFrame, filter_bytes: int) -> dict[int, Broadcast]:
    """A filter for each word length, up to ``filter_bytes`` together."""
    sizes = {r.size: r.n for r in vocabulary.groupBy("size").agg(F.count("*").alias("n")).collect()}  # at most LONG_WORD rows
    bits = min(WORD_BITS, filter_bytes * 8 / max(1, sum(sizes.values())))
    blocks = {size: int(n * bits / 64) + 1 for size, n in sizes.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, size = _Letters(batch.column(0)).hashes, batch.column(1).to_numpy()
            for s in np.unique(size):
                block, mask = _block_and_bits(hashes[size == s], blocks[s])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), s, np.int32)), pa.array(block), pa.array(mask.view(np.int64))], names=["size", "block", "bits"])

    rows = vocabulary.select("word", "size").mapInArrow(place, "size int, block bigint, bits bigint")
    filled = rows.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toArrow()  # 8 bytes of filter each
    size, block, mask = (filled.column(i).to_numpy() for i in range(3))
    made = {}
    for s in sizes:
        made[s] = np.zeros(blocks[s], np.uint64)
        made[s][block[size == s]] = mask[size == s].view(np.uint64)
    return {s: vocabulary.sparkSession.sparkContext.broadcast(f) for s, f in made.items()}


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(word, n, other, other_n) for every ordered pair of words one inserted, deleted or replaced letter apart.

    ``vocabulary`` holds distinct words and their counts (word, n).
    """
    vocabulary = saved(vocabulary.select("word", "n", F.least(F.length("word"), F.lit(LONG_WORD)).alias("size")))
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().collect()  # an alphabet
    alphabet = np.array(sorted(ord(r.c) for r in letters if r.c), np.uint32)
    codes = _letter_codes(alphabet)
    filters = _filters(vocabulary, filter_bytes)

    def known(hashes: np.ndarray, size: int) -> np.ndarray:
        table = filters[size].value
        block, bits = _block_and_bits(hashes, len(table))
        return table[block] & bits == bits

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column(0), batch.column(1)
            x = _Letters(words)
            repeats = np.concatenate(([False], (x.letters[1:] == x.letters[:-1]) & (x.word[1:] == x.word[:-1])))[: len(x.letters)]
            step = max(1, PROBES // max(1, len(alphabet)))
            for size in np.unique(np.minimum(x.lengths, LONG_WORD)):
                places = np.flatnonzero(np.minimum(x.lengths, LONG_WORD)[x.word] == size)
                for at in np.array_split(places, len(places) // step + 1):
                    total = x.hashes[x.word[at]]
                    found = [(i, None) for i in _shorter(x, at[~repeats[at]], filters, known)]
                    changed = (total - x.terms[at])[:, None] + codes * x.power[at][:, None]
                    row, letter = np.nonzero(alphabet > x.letters[at][:, None])
                    hit = known(changed[row, letter], int(size))
                    found += zip(at[row[hit]], alphabet[letter[hit]], strict=True)
                    which = pa.array([int(x.word[i]) for i, _ in found], pa.int64())
                    yield pa.RecordBatch.from_arrays([words.take(which), n.take(which), pa.array([x.edited(i, c) for i, c in found], pa.string())], names=["word", "n", "other"])

    tasks = vocabulary.count() // TASK_WORDS + 1
    edits = vocabulary.repartitionByRange(tasks, "size", "word").select("word", "n").mapInArrow(probe, "word string, n bigint, other string")
    pairs = saved(edits.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select("word", "n", "other", "other_n"))
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def _shorter(x: _Letters, at: np.ndarray, filters: dict[int, Broadcast], known) -> np.ndarray:
    """Those of the letters ``at`` whose deletion may leave a word. Of a letter that is repeated, only the first one counts."""
    shorter = x.before[at] + (x.hashes[x.word[at]] - x.before[at] - x.terms[at]) * _INVERSE
    size = np.minimum(x.lengths[x.word[at]] - 1, LONG_WORD)
    hit = np.zeros(len(at), bool)
    for s in np.unique(size):
        if s in filters:
            hit[size == s] = known(shorter[size == s], int(s))
    return at[hit]


def group_spellings(words: DataFrame, word: str = "word", min_length: int = 6, min_count: int = 5, ratio: int = 5,
                    filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``min_length`` letters and ``min_count`` rows.

    ``words`` has one row for each occurrence; nulls are left out. Two words are near if one inserted,
    deleted or replaced letter parts them. A word's ``form`` is its most frequent near word (ties: the first
    by code point), if that is at least ``ratio`` times as frequent; ``root`` is where forms lead in the end.
    """
    vocabulary = saved(words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
                       .where((F.col("n") >= min_count) & (F.length("word") >= min_length)))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(vocabulary, filter_bytes).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    near = saved(near.select("word", "n_near", F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    rows = vocabulary.join(near, "word", "left").join(_roots(near, ratio), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def _roots(near: DataFrame, ratio: int) -> DataFrame:
    """(word, root) for every word with a form, level by level from the roots down.

    Each level joins on a form, which has no more words than there are edits of it. Frequencies grow by
    ``ratio`` from level to level, so there are few levels.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could run in circles")
    forms = near.where("form is not null").select("word", "form")
    level = saved(forms.join(forms.select(F.col("word").alias("form")), "form", "left_anti").select("word", F.col("form").alias("root")))
    found = level
    while not level.isEmpty():
        level = saved(forms.join(level.select(F.col("word").alias("form"), "root"), "form").select("word", "root"))
        found = found.unionByName(level)
    return found
