"""Toxicity of texts, read through obfuscation.

Insults are disguised as in "1d10t", "m.o.r.o.n", "stuuupid" or "s c u m". Such spellings are the output of
a noisy channel: every character of a suspicious word opens a few letters (or none) that it may stand
for, and Viterbi decoding finds the path through this lattice that a character trigram model finds most
likely. The trigram model is counted over all texts. Decoded are words of at least three letters or
lookalikes that hold a lookalike, a symbol between letters or a letter three times in a row, and letters
set apart, between which the path can also end a word.

The classifier sees the beginnings (4 to 8 bytes) of all words of a text and of its restored words, and
words of up to 3 letters whole. It is a logistic regression on how often each of the telling ones occurs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.words import Words, prefix_hashes, span_hashes, text_blocks
from orchard.session import cut_lineage

#: Labelled texts that the classifier is fitted on, taken by hash order.
MAX_LABELLED = 20_000
MAX_FEATURES = 1500
PREFIXES = range(4, 9)
#: Letters that a symbol or digit may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "*": "aeiou", "#": "h",
}
#: log10 cost of reading a symbol as a letter, of dropping a symbol, and of dropping a letter within a run of three or more.
READ, DROP, REPEAT = -0.2, -2.5, -0.2

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOOKALIKE = np.zeros(256, bool)
_LOOKALIKE[[ord(c) for c in LOOKALIKES]] = True
#: Symbols that make a word even without a letter, as in "@$$".
_SIGN = np.zeros(256, bool)
_SIGN[[ord("@"), ord("$")]] = True
#: Character codes: 0 between words, 1 to 26 letters, 27 all others.
_CODE = np.where(_LETTER, 27, 0).astype(np.int64)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)


def _trigram_model(texts: DataFrame) -> np.ndarray:
    """log10 P(c | a, b) over character codes, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28**3, np.int64)
        for batch in batches:
            for _, _, words in text_blocks(batch.column(0)):
                c = np.concatenate(([0, 0], _CODE[words.data], [0]))
                total += np.bincount(c[:-2] * 784 + c[1:-1] * 28 + c[2:], minlength=28**3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(28**3)), pa.array(total)], names=["i", "n"])

    counts = np.zeros(28**3)
    for row in texts.mapInArrow(count, "i bigint, n bigint").groupBy("i").agg(F.sum("n").alias("n")).collect():
        counts[row.i] = row.n
    counts = counts.reshape(28, 28, 28) + 0.01
    return np.log10(counts / counts.sum(2, keepdims=True))


def restore(word: str, log_p: list, breaks: bool = False) -> str:
    """The most likely letters behind ``word``; characters that can stand for no letter only separate.

    With ``breaks``, a word can end after any letter, and the result can hold several words.
    """
    paths = {(0, 0): (0.0, "")}
    for i, char in enumerate(word):
        lower = char.lower()
        if lower.isalpha():
            stretched = word[i - 1 : i].lower() == lower and lower in (word[i - 2 : i - 1].lower(), word[i + 1 : i + 2].lower())
            options = [(lower, 0.0)] + ([("", REPEAT)] if stretched else [])
        else:
            options = [(c, READ) for c in LOOKALIKES.get(char, "")] + [("", DROP)]
        after = {}
        for (a, b), (score, text) in paths.items():
            for letter, cost in options:
                if letter:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    state, value = (b, code), score + cost + log_p[a][b][code]
                else:
                    state, value = (a, b), score + cost
                if state not in after or after[state][0] < value:
                    after[state] = (value, text + letter)
        if breaks and i < len(word) - 1:
            for (a, b), (score, text) in list(after.items()):
                state, value = (b, 0), score + log_p[a][b][0]
                if b and (state not in after or after[state][0] < value):
                    after[state] = (value, text + " ")
        paths = after
    return max(((score + log_p[a][b][0], text) for (a, b), (score, text) in paths.items()))[1]


def _suspicious(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words to decode, first words and ends of runs of at least three single letters or lookalikes)."""
    data, starts, ends = words.data, words.starts, words.ends
    letter = _LETTER[data]

    def number(of: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(of)))
        return total[ends] - total[starts]

    letters, lookalikes = number(letter), number(_LOOKALIKE[data])
    turns = np.concatenate(([0], np.cumsum(letter[1:] & ~letter[:-1]), [0]))
    again = np.zeros(len(data) + 1, np.int64)
    again[3:] = np.cumsum((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & letter[2:])
    inner = turns[ends - 1] - turns[starts] > 0
    repeated = again[ends] - again[np.minimum(starts + 2, ends)] > 0
    odd = (letters + lookalikes >= 3) & (2 * letters + number(_SIGN[data]) >= 2) & (inner | repeated | (lookalikes > 0))
    single = (ends - starts == 1) & (letters + lookalikes == 1)
    text_start = np.zeros(len(starts) + 1, bool)
    text_start[words.offsets] = True
    first = np.flatnonzero(single & (np.concatenate(([True], ~single))[:-1] | text_start[:-1]))
    end = np.flatnonzero(single & (np.concatenate((~single, [True]))[1:] | text_start[1:])) + 1
    total = np.concatenate(([0], np.cumsum(letters)))
    run = (end - first >= 3) & (total[end] - total[first] >= 2)  # others are rows of numbers
    return np.flatnonzero(odd), first[run], end[run]


def _restored(words: Words, log_p: list, known: dict[bytes, str]) -> list[str]:
    """For each text, its restored words joined by blanks."""
    odd, first, end = _suspicious(words)
    out: list[list[str]] = [[] for _ in range(len(words.offsets) - 1)]
    for breaks, begins, ends in ((False, odd, odd + 1), (True, first, end)):
        owners = np.searchsorted(words.offsets, begins, "right") - 1
        for i, j, t in zip(begins.tolist(), ends.tolist(), owners.tolist(), strict=True):
            # the letters of a run are told from a word of the same letters by the blanks between them
            raw = b" ".join(words.data[words.starts[k] : words.ends[k]].tobytes() for k in range(i, j))
            if raw not in known:
                # separators split what is no single word; a word is at most this long, so a long token is decoded in pieces
                text = raw.decode(errors="replace").replace(" ", "")
                known[raw] = " ".join(restore(text[k : k + 40], log_p, breaks) for k in range(0, len(text), 40))
            out[t].append(known[raw])
    return [" ".join(x) for x in out]


def _short_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(words, hashes): the words of 1 to 3 bytes between their first and last letter, without the symbols around them."""
    at = np.arange(len(words.data))
    letter = _LETTER[words.data]
    first = np.minimum.accumulate(np.where(letter, at, len(at))[::-1])[::-1][words.starts]
    end = np.maximum.accumulate(np.where(letter, at, -1))[words.ends - 1] + 1
    which = np.flatnonzero((end > first) & (end - first < PREFIXES[0]))
    return which, span_hashes(words, first[which], end[which])


def _features(words: Words, log_p: list, known: dict[bytes, str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every beginning of every word and restored word, and for every short one."""
    texts, features = [], []
    extra = pa.array(_restored(words, log_p, known), pa.string())
    sources = [(0, words)] + ([(first, w) for first, _, w in text_blocks(extra)] if any(map(len, extra.to_pylist())) else [])
    for first, w in sources:
        owner = np.repeat(np.arange(len(w.offsets) - 1), np.diff(w.offsets)) + first
        for which, hashes in (_short_words(w), *(prefix_hashes(w, size) for size in PREFIXES)):
            texts.append(owner[which])
            features.append(hashes)
    return np.concatenate(texts), np.concatenate(features)


def _inputs(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Classifier inputs of each text: log counts of the features, and their rates in a hundred words."""
    counts = counts.astype(np.float32)
    return np.hstack((np.log1p(counts), np.log1p(100 * counts / np.maximum(n_words, 20)[:, None])))


def _counts(words: Words, chosen: np.ndarray, log_p: list, known: dict[bytes, str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, counts of the chosen features, numbers of words), a thousand texts at a time."""
    t, f = _features(words, log_p, known)
    at = np.minimum(np.searchsorted(chosen, f), len(chosen) - 1)
    hit = np.flatnonzero(chosen[at] == f)
    hit = hit[np.argsort(t[hit], kind="stable")]
    t, at, n_words = t[hit], at[hit], np.diff(words.offsets)
    for a in range(0, len(n_words), 1000):
        b = min(a + 1000, len(n_words))
        lo, hi = np.searchsorted(t, (a, b))
        counts = np.bincount((t[lo:hi] - a) * len(chosen) + at[lo:hi], minlength=(b - a) * len(chosen)).reshape(b - a, -1)
        yield a, b, np.minimum(counts, 65535).astype(np.uint16), n_words[a:b]


def _fit(counts: np.ndarray, n_words: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and bias of an L2-regularised logistic regression, by Adam steps over a thousand texts each."""
    w = np.zeros(2 * counts.shape[1] + 1, np.float32)
    w[-1] = np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))
    m, v, rng, order = np.zeros_like(w), np.zeros_like(w), np.random.default_rng(3), np.zeros(0, int)
    for t in range(1, 401):
        if not len(order):
            order = rng.permutation(len(y))
        batch, order = order[:1000], order[1000:]
        x = _inputs(counts[batch], n_words[batch])
        error = 1 / (1 + np.exp(-(x @ w[:-1] + w[-1]))) - y[batch]
        g = np.append(x.T @ error / len(batch) + 1e-4 * w[:-1], error.mean()).astype(np.float32)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.1 * 0.99 ** (t / 4) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-7)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``: the probability, 0 to 1, that the text is toxic.

    ``labels`` (key, toxic 0 or 1) names the documents that the classifier learns from; rows with a null
    are left out, and without labels every score is 0.5. Null texts are empty. A column of ``docs`` that is
    already named ``score`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    log_p = context.broadcast(_trigram_model(docs.select(text)).tolist())
    chosen_labels = labels.select(F.col(key), F.col("toxic").cast("int").alias("toxic")).dropna().distinct().orderBy(F.xxhash64(key), "toxic").limit(MAX_LABELLED)
    # MAX_LABELLED rows of two numbers
    sample = cut_lineage(docs.select(key, text).join(F.broadcast(chosen_labels), key).select(F.col(text).alias("text"), "toxic"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, str] = {}
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for first, _, words in text_blocks(batch.column(0)):
                t, f = _features(words, log_p.value, known)
                order = np.lexsort((f, t))
                t, f = t[order], f[order]
                new = np.concatenate(([True], (t[1:] != t[:-1]) | (f[1:] != f[:-1])))[: len(t)]
                keys, where = np.unique(f[new], return_inverse=True)
                label = toxic[first + t[new]]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(where, label, len(keys)).astype(np.int64)), pa.array(np.bincount(where, 1 - label, len(keys)).astype(np.int64))], names=["f", "yes", "no"])

    n, yes = sample.agg(F.count("*"), F.sum("toxic")).first()
    weights, chosen = np.zeros(1, np.float32), np.zeros(0, np.uint64)
    if n and 0 < yes < n:
        found = sample.mapInArrow(describe, "f bigint, yes bigint, no bigint").groupBy("f").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).where("yes + no >= 5")
        share = yes / n
        surprise = (F.col("yes") - (F.col("yes") + F.col("no")) * share) / F.sqrt((F.col("yes") + F.col("no")) * share * (1 - share))
        top = found.orderBy(F.desc(surprise), "f").limit(MAX_FEATURES).collect()
        chosen = np.sort(np.array([r.f for r in top], np.int64).view(np.uint64))
        chosen = chosen[:0] if not len(top) else chosen

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: dict[bytes, str] = {}
            for batch in batches:
                for first, _, words in text_blocks(batch.column(0)):
                    for a, b, counts, n_words in _counts(words, chosen, log_p.value, known):
                        packed = pa.array([zlib.compress(row.tobytes(), 1) for row in counts], pa.binary())  # mostly zeros
                        yield pa.RecordBatch.from_arrays([packed, pa.array(n_words), batch.column(1).slice(first + a, b - a)], names=["counts", "n_words", "toxic"])

        if len(chosen):
            rows = sample.mapInArrow(count, "counts binary, n_words bigint, toxic int").collect()
            counts = np.empty((len(rows), len(chosen)), np.uint16)
            for i, r in enumerate(rows):
                counts[i] = np.frombuffer(zlib.decompress(r.counts), np.uint16)
            weights = _fit(counts, np.array([r.n_words for r in rows]), np.array([r.toxic for r in rows], np.float32))
    elif n:
        weights[-1] = 10.0 if yes else -10.0
    model = context.broadcast((chosen, weights))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, weights = model.value
        known: dict[bytes, str] = {}
        for batch in batches:
            out = np.full(batch.num_rows, 1 / (1 + np.exp(-float(weights[-1]))))
            for first, _, words in text_blocks(batch.column(batch.schema.get_field_index(text))):
                for a, b, counts, n_words in _counts(words, chosen, log_p.value, known) if len(chosen) else ():
                    out[first + a : first + b] = 1 / (1 + np.exp(-(_inputs(counts, n_words) @ weights[:-1] + weights[-1]).astype(float)))
            known.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], names=[*batch.schema.names, score])

    rows = docs.drop(score)
    return rows.mapInArrow(judge, rows.withColumn(score, F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learnt without the documents held out for testing."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
