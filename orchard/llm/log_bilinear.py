"""A log-bilinear neural language model, trained by noise-contrastive estimation on the whole corpus.

The model predicts the next word from the two before it: their vectors, each scaled for its position,
are added and multiplied with the vector of every possible word. It does so over ``UNITS`` units: the
most frequent words, the end of a text, and classes that gather all other words by their last two
bytes. Within its class a word has its discounted share of the class's occurrences; what the discounts
leave is the probability of a word never seen in training, so the whole vocabulary and one unknown
word sum to 1. As the score is a sum over positions, batched matrix products give the normaliser of
every pair of units at once, and scoring a text takes only table lookups.

Spark counts every training word; tasks train on their own share of the texts and their models are
averaged. Frequent words' counts go to every task, those of all others are joined by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.words import Words, mix, text_blocks
from orchard.session import cut_lineage

FREQUENT, CLASSES, END = 511, 256, 511
UNITS = FREQUENT + 1 + CLASSES
DIM = 32
ROUNDS, BATCH, NOISE, RATE = 2, 4096, 64, 0.15
#: Words whose counts every task holds: 4 MB.
HELD_WORDS = 1 << 18
DISCOUNT = 0.75


def _classes(words: Words) -> np.ndarray:
    """Class of every word by its last two bytes."""
    last = words.data[words.ends - 1].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    return (mix(last * np.uint64(256) + before) >> np.uint64(56)).astype(np.int64)


def _lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in sorted ``table``, whether it is there) for each value."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _units(words: Words, held: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(units with an END behind every text, first place of each text, place in ``held``, whether held)."""
    at, known = _lookup(held, words.hashes)
    ids = FREQUENT + 1 + _classes(words)
    if len(held):
        ids = np.where(known & (unit[at] < FREQUENT), unit[at], ids)
    n = len(words.offsets) - 1
    out = np.full(len(ids) + n, END)
    out[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(words.offsets))] = ids
    return out, words.offsets + np.arange(n + 1), at, known


def _contexts(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unit before each place and the one before that; END beyond the start of a text."""
    one = np.concatenate(([END], ids[:-1]))
    two = np.concatenate(([END], one[:-1]))
    two[starts[:-1]] = END
    return one, two


class Model:
    """Parameters in one flat vector, so that models can be summed and averaged."""

    def __init__(self, flat: np.ndarray):
        self.flat = flat.astype(np.float32)
        split = np.cumsum([UNITS * DIM, UNITS * DIM, UNITS, DIM])
        seen, said, self.bias, self.near, self.far = np.split(self.flat, split)
        self.seen, self.said = seen.reshape(UNITS, DIM), said.reshape(UNITS, DIM)

    @classmethod
    def start(cls, unigram: np.ndarray) -> Model:
        flat = np.random.default_rng(5).normal(0, 0.1, UNITS * (2 * DIM + 1) + 2 * DIM)
        flat[2 * UNITS * DIM : 2 * UNITS * DIM + UNITS] = np.log(unigram)
        flat[-2 * DIM :] = 1.0
        return cls(flat)

    def train(self, ids: np.ndarray, starts: np.ndarray, unigram: np.ndarray, squares: np.ndarray, rng: np.random.Generator) -> None:
        """One pass of noise-contrastive estimation with AdaGrad; all words of a batch share their noise."""
        one, two = _contexts(ids, starts)
        shift = np.log(NOISE * unigram).astype(np.float32)
        gradient = Model(np.zeros_like(self.flat))
        for batch in np.array_split(rng.permutation(len(ids)), len(ids) // BATCH + 1):
            word, w1, w2 = ids[batch], one[batch], two[batch]
            noise = rng.choice(UNITS, NOISE, p=unigram)
            r1, r2 = self.seen[w1], self.seen[w2]
            context = r1 * self.near + r2 * self.far
            true = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, self.said[word]) + self.bias[word] - shift[word]))
            false = -1 / (1 + np.exp(-(context @ self.said[noise].T + self.bias[noise] - shift[noise])))
            back = true[:, None] * self.said[word] + false @ self.said[noise]
            gradient.flat[:] = 0
            np.add.at(gradient.said, noise, false.T @ context)
            np.add.at(gradient.bias, noise, false.sum(0))
            gradient.bias += np.bincount(word, true, UNITS)
            for d in range(DIM):
                gradient.said[:, d] += np.bincount(word, true * context[:, d], UNITS)
                gradient.seen[:, d] = np.bincount(w1, back[:, d] * self.near[d], UNITS) + np.bincount(w2, back[:, d] * self.far[d], UNITS)
            gradient.near[:], gradient.far[:] = (back * r1).sum(0), (back * r2).sum(0)
            gradient.flat /= max(len(batch), 1) ** 0.5
            squares += gradient.flat**2
            self.flat += RATE * gradient.flat / np.sqrt(squares + 1e-4)

    def tables(self, unseen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Score parts by nearer and by farther word, log normaliser, and log probability of an unknown word, for all pairs of units."""
        near = (self.seen * self.near) @ self.said.T + self.bias
        far = (self.seen * self.far) @ self.said.T
        norm, unknown = np.empty((UNITS, UNITS), np.float32), np.empty((UNITS, UNITS), np.float32)
        for u in range(UNITS):
            p = np.exp(near[u] + far)
            norm[u], unknown[u] = np.log(p.sum(1)), np.log(np.maximum(p @ unseen, 1e-30))
        return near, far, norm, unknown - norm


def _count_words(texts: DataFrame) -> DataFrame:
    """(word, n, class) for every distinct word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, _, words in text_blocks(batch.column(0)):
                h, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                parts.append((h, n, _classes(words)[first]))
            if parts:
                h, n, c = (np.concatenate(x) for x in zip(*parts, strict=True))
                keys, first, where = np.unique(h, return_index=True, return_inverse=True)
                sums = np.bincount(where, n, len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums), pa.array(c[first])], names=["word", "n", "class"])

    rows = texts.mapInArrow(count, "word bigint, n bigint, class bigint")
    return rows.groupBy("word").agg(F.sum("n").alias("n"), F.min("class").cast("int").alias("class"))


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for each distinct key.

    ``score`` is the model's log10 probability of the whole text with its end; ``base_score`` that of
    single words by add-one smoothed counts. The model learns from the rows for which ``train`` holds.
    Null texts are empty; rows equal in key and text count once.
    """
    context = docs.sparkSession.sparkContext
    learning = docs.where(train).select(F.col(text).alias("text"))
    counts = cut_lineage(_count_words(learning))
    n_texts = learning.count()
    step = F.floor(F.log2("n") * 8).cast("int")
    levels = counts.groupBy(step.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    n_words, total = sum(r.words for r in levels), sum(r.n for r in levels) + n_texts
    vocabulary = n_words + (n_texts > 0)
    reach = np.cumsum([r.words for r in levels])
    lowest = min([r.level for r, c in zip(levels, reach, strict=True) if c <= HELD_WORDS], default=1 << 30)
    top = counts.where(step >= lowest).toPandas().sort_values("word", key=lambda w: w.to_numpy(np.int64).view(np.uint64))
    held, held_n, held_class = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), top["class"].to_numpy(np.int64)
    unit = np.full(len(held), FREQUENT)
    best = np.lexsort((held, -held_n))[:FREQUENT]
    unit[best] = np.arange(len(best))

    mass, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        mass[r["class"]], kinds[r["class"]] = r.n, r.k
    np.subtract.at(mass, held_class[best], held_n[best])
    np.subtract.at(kinds, held_class[best], 1)
    unigram = np.zeros(UNITS)
    unigram[: len(best)], unigram[END], unigram[END + 1 :] = held_n[best], n_texts, mass
    unigram = (unigram + 0.5) / (unigram + 0.5).sum()
    unseen = np.zeros(UNITS)
    unseen[len(best) : FREQUENT] = 1.0  # units without a word
    unseen[END + 1 :] = np.where(mass > 0, DISCOUNT * kinds / np.maximum(mass, 1), 1.0)

    model = Model.start(unigram)
    for turn in range(ROUNDS):
        shared = context.broadcast((held, unit, unigram, model.flat))

        def train_part(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            held, unit, unigram, flat = shared.value
            own, squares, rng, seen, k = Model(flat.copy()), np.zeros(len(flat), np.float32), np.random.default_rng(turn), 0, 0
            for batch in batches:
                for _, _, words in text_blocks(batch.column(0)):
                    k += 1
                    if k % ROUNDS == turn or k == 1:  # each round takes its share of the blocks; a single block serves all
                        ids, starts, _, _ = _units(words, held, unit)
                        own.train(ids, starts, unigram, squares, rng)
                        seen += len(ids)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(own.flat.astype(float) * seen), pa.array(np.full(len(flat), float(seen)))], names=["i", "v", "w"])

        merged = learning.mapInArrow(train_part, "i bigint, v double, w double").groupBy("i").agg((F.sum("v") / F.sum("w")).alias("v")).toPandas()
        if len(merged):
            flat = np.empty(len(merged))
            flat[merged["i"].to_numpy()] = merged["v"].to_numpy()
            model = Model(flat)

    floor = float(np.log10(total + vocabulary + 1))
    shared = context.broadcast((held, held_n, unit, np.log10(np.maximum(mass, 1)), model.tables(unseen.astype(np.float32))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_n, unit, log_mass, (near, far, norm, unknown) = shared.value
        for batch in batches:
            for first, end, words in text_blocks(batch.column(1)):
                ids, starts, at, known = _units(words, held, unit)
                one, two = _contexts(ids, starts)
                lp = (near[one, ids] + far[two, ids] - norm[one, two]) / np.log(10)
                lp = np.where(ids > END, lp - log_mass[np.maximum(ids - END - 1, 0)], lp).astype(float)
                n = end - first
                is_word = ids != END
                is_word[:] = True
                is_word[starts[1:] - 1] = False
                text_of = np.repeat(np.arange(n), np.diff(words.offsets))
                word_lp, word_unknown = lp[is_word], (unknown[one, two][is_word] / np.log(10)).astype(float)
                c = held_n[at[known]]
                inner = np.where(unit[at[known]] < FREQUENT, 0.0, np.log10(c - DISCOUNT))
                tokens = np.diff(starts)
                end_n = 1 if n_texts else 0
                base = np.bincount(text_of[known], np.log10(c + 1.0) - floor, n) + np.log10(n_texts + 1.0) - floor
                total_lp = np.bincount(text_of[known], word_lp[known] + inner, n) + lp[starts[1:] - 1]
                n_known = np.bincount(text_of[known], minlength=n) + end_n
                keys = batch.column(0).slice(first, n)
                salt = mix(np.arange(first, end).astype(np.uint64) + np.uint64(1 << 40)).view(np.int64)
                yield pa.RecordBatch.from_arrays([keys, pa.array(salt), pa.array(np.ones(n, np.int32)), pa.array(tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(total_lp), pa.array(np.zeros(n))], names=names)
                # all other words meet their counts in a join
                rare = ~known
                group = np.lexsort((words.hashes[rare], text_of[rare]))
                t, h = text_of[rare][group], words.hashes[rare][group]
                if len(t):
                    new = np.flatnonzero(np.concatenate(([True], (t[1:] != t[:-1]) | (h[1:] != h[:-1]))))
                    sums = [np.add.reduceat(x[rare][group], new) for x in (np.ones(len(known)), word_lp, word_unknown)]
                    zero = np.zeros(len(new))
                    yield pa.RecordBatch.from_arrays([keys.take(pa.array(t[new])), pa.array(h[new].view(np.int64)), pa.array(zero.astype(np.int32)), pa.array(sums[0].astype(np.int64)), pa.array(zero.astype(np.int64)), pa.array(zero), pa.array(sums[1]), pa.array(sums[2])], names=names)

    names = ["key", "word", "whole", "tokens", "known", "base", "lp", "unknown"]
    kind = docs.schema[key].dataType.simpleString()
    entries = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        score, f"key {kind}, word bigint, whole int, tokens bigint, known bigint, base double, lp double, unknown double")
    joined = entries.join(counts.where(step < lowest).select("word", "n"), "word", "left")
    rare, seen = F.col("whole") == 0, F.col("n").isNotNull()
    tokens = F.col("tokens")
    rows = joined.select(
        "key", "whole", F.when(~rare, tokens).otherwise(0).alias("tokens"),
        F.when(rare, F.when(seen, tokens).otherwise(0)).otherwise(F.col("known")).alias("known"),
        F.when(rare, tokens * (F.log10(F.coalesce("n", F.lit(0)) + 1.0) - floor)).otherwise(F.col("base")).alias("base"),
        F.when(rare, F.when(seen, F.col("lp") + tokens * F.log10(F.col("n") - DISCOUNT)).otherwise(F.col("unknown"))).otherwise(F.col("lp")).alias("lp"))
    copies = F.sum("whole")
    return rows.groupBy("key").agg(
        (F.sum("tokens") / copies).cast("long").alias("n_tokens"), (F.sum("known") / copies).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.sum("base") / copies).alias("base_score"), (F.sum("lp") / copies).alias("score")).withColumnRenamed("key", key)


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log probability, by a model that has not seen one seventh of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
