"""Benchmark decontamination: BM25 retrieval of test items from every training passage.

The test items form an inverted index whose postings carry BM25 impacts, scaled so that an item's own
text scores 1. Every passage of every document is a query. Items lie in blocks, and each term keeps
its largest impact per block: a block whose summed maxima stay below the threshold holds no hit and is
skipped (block-max WAND), so only a few passages are scored item by item. Passages above the threshold
are hits once enough of the item's question and of its answer stand in them word for word.

The index is held in memory by every task. It is built from at most ``SHARD_ITEMS`` items; further
items form further shards, each a pass of its own over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.words import Words, shingles, text_blocks

SHARD_ITEMS = 20_000
BLOCK_ITEMS = 16
#: Share of an item's BM25 weight that a passage must hold.
MIN_SCORE = 0.6
#: Share of the three-word runs of the question, and of the answer, that must stand in the passage.
MIN_OVERLAP = 0.5
#: Passages overlap by half and are at least twice as long as this and as the longest item.
MIN_STEP = 64
_K1, _B = 1.2, 0.75

_HIT = pa.struct([("item", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64()), ("first_word", pa.int64())])
_HIT_DDL = "array<struct<item:bigint,score:double,question_overlap:double,answer_overlap:double,first_word:bigint>>"


class ItemIndex:
    """Inverted index over the texts of test items; items without words are never found."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, np.int64)
        lengths, terms, counts, items, self.runs = [], [], [], [], []
        for _, _, words in text_blocks(pa.array(texts, pa.string())):
            runs, bounds = shingles(words, 3)
            for i in range(len(bounds) - 1):
                a, b = words.offsets[i], words.offsets[i + 1]
                t, c = np.unique(words.hashes[a:b], return_counts=True)
                items.append(np.full(len(t), len(lengths)))
                terms.append(t)
                counts.append(c)
                own = runs[bounds[i]:bounds[i + 1]]
                cut = self._answer_at(words, a, b)
                self.runs.append((np.unique(own[:cut]), np.unique(own[cut:])))
                lengths.append(b - a)
        lengths, terms, counts, items = np.array(lengths), np.concatenate(terms), np.concatenate(counts), np.concatenate(items)
        self.step = max(MIN_STEP, int(lengths.max(initial=0)))
        self.terms, term = np.unique(terms, return_inverse=True)
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((len(lengths) - df + 0.5) / (df + 0.5))
        weight = idf[term] * counts * (_K1 + 1) / (counts + _K1 * (1 - _B + _B * lengths[items] / max(lengths.mean(), 1)))
        weight /= np.bincount(items, weight, len(lengths))[items]
        order = np.lexsort((items, term))
        self.item, self.impact = items[order], weight[order]
        self.start = np.concatenate(([0], np.cumsum(df)))
        self.n_blocks = len(lengths) // BLOCK_ITEMS + 1
        key = term[order] * self.n_blocks + self.item // BLOCK_ITEMS
        keys, first = np.unique(key, return_index=True)
        self.block, self.block_max = keys % self.n_blocks, np.maximum.reduceat(self.impact, first) if len(first) else self.impact
        self.block_start = np.searchsorted(keys, np.arange(len(self.terms) + 1) * self.n_blocks)

    @staticmethod
    def _answer_at(words: Words, a: int, b: int) -> int:
        """Run at which the answer starts: the last sentence, or the last third of a single sentence."""
        closes = np.flatnonzero(np.isin(words.data[words.ends[a:b] - 1], np.frombuffer(b".?!", np.uint8)))
        closes = closes[closes < b - a - 3]
        return max(1, int(closes[-1]) + 1 if len(closes) else (b - a) * 2 // 3)

    @staticmethod
    def _spread(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index into rows, posting) for all postings of the given terms."""
        n = starts[rows + 1] - starts[rows]
        who = np.repeat(np.arange(len(rows)), n)
        return who, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + starts[rows][who]

    def hits(self, words: Words) -> Iterator[tuple[int, dict]]:
        """(text, hit) with each text's best passage for each item."""
        if not len(self.terms) or not len(words.hashes):
            return
        found = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[found] == words.hashes)
        # a text's words fall into cells of ``step`` words; passage c is cells c and c + 1
        cells = np.diff(words.offsets) // self.step + 2
        first = np.concatenate(([0], np.cumsum(cells)))
        text = np.searchsorted(words.offsets, at, "right") - 1
        cell = first[text] + (at - words.offsets[text]) // self.step + 1
        n_terms = len(self.terms)
        pairs = np.unique(np.concatenate((cell, cell - 1)) * n_terms + np.concatenate((found[at], found[at])))
        passage, term = pairs // n_terms, pairs % n_terms
        who, posting = self._spread(self.block_start, term)
        bound = np.bincount(passage[who] * self.n_blocks + self.block[posting], self.block_max[posting], first[-1] * self.n_blocks)
        open_blocks = bound >= MIN_SCORE - 1e-9
        alive = open_blocks.reshape(-1, self.n_blocks).any(1)[passage]
        passage, term = passage[alive], term[alive]
        who, posting = self._spread(self.start, term)
        item = self.item[posting]
        use = open_blocks[passage[who] * self.n_blocks + item // BLOCK_ITEMS]
        keys, where = np.unique(passage[who][use] * len(self.ids) + item[use], return_inverse=True)
        score = np.bincount(where, self.impact[posting][use], len(keys))
        best: dict[tuple[int, int], dict] = {}
        for key, value in zip(keys[score >= MIN_SCORE - 1e-9].tolist(), score[score >= MIN_SCORE - 1e-9].tolist(), strict=True):
            p, i = divmod(key, len(self.ids))
            t = int(np.searchsorted(first, p, "right")) - 1
            begin = max(0, (p - first[t] - 1) * self.step)
            a = words.offsets[t] + begin
            b = min(words.offsets[t + 1], words.offsets[t] + (p - first[t] + 1) * self.step)
            own, _ = shingles(_Slice(words.hashes[a:b]), 3)
            question, answer = (float(np.isin(r, own).mean()) if len(r) else 1.0 for r in self.runs[i])
            if min(question, answer) >= MIN_OVERLAP and (best.get((t, i)) is None or best[t, i]["score"] < value):
                best[t, i] = {"item": int(self.ids[i]), "score": min(value, 1.0), "question_overlap": question, "answer_overlap": answer, "first_word": int(begin)}
        for (t, _), hit in best.items():
            yield t, hit


class _Slice:
    def __init__(self, hashes: np.ndarray):
        self.hashes, self.offsets = hashes, np.array([0, len(hashes)])


def mark_leaks(docs: DataFrame, items: DataFrame, text: str = "text", leaks: str = "leaks", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the array column ``leaks``: the test items found in each text, empty for clean ones.

    Null texts are clean. Items with a null id or text are left out; equal items are all found.
    A column of ``docs`` that is already named ``leaks`` is replaced.
    """
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).dropna().where("trim(text) != ''")
    shards = max(1, -(-items.count() // SHARD_ITEMS))
    marked = docs.drop(leaks).withColumn(leaks, F.array().cast(_HIT_DDL))
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(shards)) == shard).orderBy("id", "text").collect()
        if not rows:
            continue
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r.id for r in rows], [r.text for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column, old = batch.schema.get_field_index(text), batch.schema.get_field_index(leaks)
                hits = batch.column(old).to_pylist()
                for first, _, words in text_blocks(batch.column(column)):
                    for t, hit in index.value.hits(words):
                        hits[first + t].append(hit)
                yield pa.RecordBatch.from_arrays([*batch.columns[:old], pa.array(hits, pa.list_(_HIT))], names=batch.schema.names)

        marked = marked.mapInArrow(search, marked.schema)
    return marked


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, item_id, score, overlaps, place) for every test item that stands in a document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.select("doc_id", F.explode("leaks").alias("hit")).select("doc_id", F.col("hit.item").alias("item_id"), "hit.score", "hit.question_overlap", "hit.answer_overlap", "hit.first_word")
