"""Exact set-similarity join of documents by their word shingles, with skipping by set relations.

Texts with equal shingle sets form one class. The classes meet in inverted lists of the rarest shingles
of each set: two sets that reach the threshold share one of these (prefix filter). Comparing all sets
of a list would take the square of its length, so relations between sets are used to skip most pairs:

* Index lists are skipped by position. An entry knows its shingle's place in its set, which bounds the
  overlap that is still possible from there on, and entries that cannot reach the threshold never meet.
* Every list has one pivot, the set in which the shingle comes first, and all others are compared with
  it. Sets linked to the pivot are in its component, so pairs among them need no further work. Only the
  sets that are not linked meet the rest of the list, and their answers are derived from the pivot's:
  Jaccard distance is a metric, so sets whose distances to the pivot differ by more than the allowed
  distance cannot be linked.

Candidate pairs are first held against parity bitmaps: two sets differ in at least as many shingles as
their bitmaps in bits, so most chance meetings end there. The bitmaps grow with the sets, since many
shingles on few bits would make any two long texts look alike. Only the rest are compared shingle by
shingle, and only those that links found before have not already brought together. No link between different components is lost, and nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.llm.tables import saved
from orchard.llm.words import Words, mix, shingles, text_blocks

#: Shingles repeated this often within 2 MB of text are counted; all others share the lowest rank.
_RECURS = 4
#: Shingles with a rank of their own, 2 MB in every task. The order only decides speed, never results.
_RANKED = 1 << 18
#: Least number of bits in a set's parity bitmap; larger sets have the next power of two from their size on.
_PARITY = 1024
#: Bits of the bitmap that picks the texts to read again, 8 MB in every task.
_PICKED = 1 << 26


def _ordered_sets(words: Words, size: int, ranked: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(elements, offsets): each text's distinct shingles as 63-bit numbers, the rarest first."""
    runs, offsets = shingles(words, size)
    rank = np.zeros(len(runs), np.uint64)
    if len(ranked):
        at = np.minimum(np.searchsorted(ranked, runs), len(ranked) - 1)
        rank = np.where(ranked[at] == runs, ranks[at], np.uint64(0))
    elements = (rank << np.uint64(57)) | (runs >> np.uint64(7))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        elements[a:b].sort()
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    return elements[new], np.concatenate(([0], np.cumsum(np.bincount(owner[new], minlength=len(offsets) - 1))))


def _common_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in order of their hash, and a rank from 1 to 63 that grows with the frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in text_blocks(batch.column(0)):
                h, n = np.unique(shingles(words, size)[0], return_counts=True)
                often = n >= _RECURS
                yield pa.RecordBatch.from_arrays([pa.array(h[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"])

    counted = texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(_RANKED).toArrow()
    order = np.argsort(top["shingle"].to_numpy().view(np.uint64))
    ranks = np.minimum(1 + np.log2(np.maximum(top["n"].to_numpy().astype(float), 1)) * 2, 63).astype(np.uint64)
    return top["shingle"].to_numpy().view(np.uint64)[order], ranks[order]


def _set_ids(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each set, from the sum of its elements' hashes."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(elements))))
    return mix((sums[offsets[1:]] - sums[offsets[:-1]]) ^ np.diff(offsets).astype(np.uint64)).view(np.int64)


def _parities(elements: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(longs, offsets): a bitmap of each set, in which a bit is on if an odd number of elements fall on it."""
    n = np.diff(offsets)
    bits = np.maximum(_PARITY, 1 << np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64))
    starts = np.concatenate(([0], np.cumsum(bits)))
    at = (mix(elements ^ np.uint64(1)) & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64) + np.repeat(starts[:-1], n)
    out = []
    for a in range(0, len(n), 1000):
        b = min(a + 1000, len(n))
        odd = np.bincount(at[offsets[a] : offsets[b]] - starts[a], minlength=starts[b] - starts[a]) & 1
        out.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return np.concatenate(out), starts // 64


def _folded(bitmap: str, size: str) -> str:
    """SQL for a bitmap as it would be with only ``size`` longs, a power of two up to its own length."""
    rest = f"aggregate(sequence(i + {size}, size({bitmap}) - 1, {size}), p, (x, j) -> x ^ {bitmap}[j])"
    return f"if(size({bitmap}) = {size}, {bitmap}, transform(slice({bitmap}, 1, {size}), (p, i) -> {rest}))"


def _picked(keys: DataFrame) -> np.ndarray:
    """Bitmap of the low bits of all keys; a key that is not among them passes it by chance at most."""
    low = F.col("text_key").bitwiseAND(F.lit(_PICKED - 1))
    rows = keys.select(low.alias("k")).groupBy(F.shiftright("k", 6).alias("i")).agg(F.bit_or(F.expr("shiftleft(1L, cast(k & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(_PICKED // 64, np.int64)
    bits[rows["i"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def similar_text_classes(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(text_key, set_id, n_shingles, class_id) for every row of ``texts`` (text_key, text).

    ``text_key`` must be equal for equal texts only. Rows have the same ``class_id`` when a chain of
    texts links them, each with ``100 * overlap >= percent * union`` shingles of ``size`` words in common
    with the next. Texts without words have a null ``class_id``.
    """
    context = texts.sparkSession.sparkContext
    order = context.broadcast(_common_shingles(texts, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words in text_blocks(batch.column(1)):
                elements, offsets = _ordered_sets(words, size, *order.value)
                n, (parity, parity_starts) = np.diff(offsets), _parities(elements, offsets)
                kept = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
                starts = np.concatenate(([0], np.cumsum(kept)))
                prefix = elements[np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], kept)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(_set_ids(elements, offsets)), pa.array(n),
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(prefix)),
                     pa.ListArray.from_arrays(pa.array(parity_starts, pa.int32()), pa.array(parity))],
                    names=["text_key", "set_id", "n_shingles", "prefix", "parity"])

    signed = saved(texts.select("text_key", "text").mapInArrow(sign, "text_key bigint, set_id bigint, n_shingles bigint, prefix array<bigint>, parity array<bigint>"))
    bitmaps = signed.groupBy("set_id").agg(F.min("n_shingles").alias("n_shingles"), F.min("parity").alias("parity"))
    met = (signed.select("set_id", F.explode("prefix").alias("element")).groupBy("element")
           .agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).where("lo != hi").select("element"))
    met = saved(met)
    shared = context.broadcast(_picked(met.select(F.col("element").alias("text_key"))))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries of lists with more than one set; the few that pass the bitmap by chance find no list."""
        for batch in batches:
            prefix = batch.column(2)
            element = prefix.flatten().to_numpy()
            sizes = np.diff(prefix.offsets.to_numpy())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(element)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            low = element & (_PICKED - 1)
            here = np.flatnonzero((shared.value[low >> 6] >> (low & 63)) & 1)
            own = pa.array(owner[here])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(at[here]), pa.array(element[here])], names=["set_id", "n", "at", "element"])

    entries = signed.select("set_id", "n_shingles", "prefix").mapInArrow(meet, "set_id bigint, n bigint, at bigint, element bigint")
    # copies go before the entries meet by element, so that a long list can still be split between tasks
    entries = saved(entries.distinct().join(met, "element"))
    lists = entries.groupBy("element").agg(F.min(F.struct("at", "n", "set_id")).alias("p"))
    entries = saved(entries.join(lists.select("element", F.col("p.set_id").alias("pivot"), F.col("p.n").alias("pivot_n"), F.col("p.at").alias("pivot_at")), "element"))

    def can_reach(n1: str, at1: str, n2: str, at2: str) -> Column:
        """Whether the sizes, and the places of their first common shingle, allow the threshold."""
        return F.expr(f"(100 + {percent}) * least({n1} - {at1}, {n2} - {at2}) >= {percent} * ({n1} + {n2})")

    def measured(pairs: DataFrame) -> DataFrame:
        """``pairs`` (a, b) that can be linked, with their distance from the whole sets."""
        side = lambda name: bitmaps.select(F.col("set_id").alias(name), F.struct("n_shingles", "parity").alias(f"{name}_set"))
        shorter = "least(size(a_set.parity), size(b_set.parity))"
        differ = F.expr(f"aggregate(zip_with({_folded('a_set.parity', shorter)}, {_folded('b_set.parity', shorter)}, (p, q) -> bit_count(p ^ q)), 0, (total, n) -> total + n)")
        possible = (100 + percent) * differ <= (100 - percent) * (F.col("a_set.n_shingles") + F.col("b_set.n_shingles"))
        pairs = saved(pairs.join(side("a"), "a").join(side("b"), "b").where(possible).select("a", "b"))
        used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        keys = signed.select("set_id", "text_key").join(used, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
        wanted = context.broadcast(_picked(keys))

        def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                low = batch.column(0).to_numpy() & (_PICKED - 1)
                here = np.flatnonzero((wanted.value[low >> 6] >> (low & 63)) & 1)
                for _, _, words in text_blocks(batch.column(1).take(pa.array(here))):
                    elements, offsets = _ordered_sets(words, size, *order.value)
                    yield pa.RecordBatch.from_arrays([pa.array(_set_ids(elements, offsets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(elements.view(np.int64)))], names=["set_id", "elements"])

        sets = texts.select("text_key", "text").mapInArrow(expand, "set_id bigint, elements array<bigint>").dropDuplicates(["set_id"])
        joined = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("elements").alias("x")), "a")
                  .join(sets.select(F.col("set_id").alias("b"), F.col("elements").alias("y")), "b"))
        shared = joined.select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("both"), (F.size("x") + F.size("y")).cast("long").alias("all"))
        return saved(shared.select("a", "b", F.expr(f"100 * both >= {percent} * (all - both)").alias("linked"), (1 - F.col("both") / (F.col("all") - F.col("both"))).alias("distance")))

    stars = entries.where("set_id != pivot").where(can_reach("n", "at", "pivot_n", "pivot_at")).select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct()
    near = measured(stars)
    groups = saved(connected_components(near.where("linked").select("a", "b"))).withColumnRenamed("node", "set_id")
    known = entries.join(near.withColumnsRenamed({"a": "set_id", "b": "pivot"}), ["set_id", "pivot"], "left").select(
        "element", "set_id", "n", "at", F.expr("set_id = pivot").alias("is_pivot"), F.expr("set_id = pivot or coalesce(linked, false)").alias("linked"),
        F.expr("if(set_id = pivot, 0.0, distance)").alias("distance")).join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    # an entry that cannot even meet an equally long set has no partner left from here on
    useful = known.where(can_reach("n", "at", "n", "at") | F.expr(f"(100 + {percent}) * (n - at) >= {percent} * (n + n * {percent} / 100)")).where("not is_pivot")
    far = useful.where("not linked").alias("x")
    margin = 1 - percent / 100 + 1e-9
    rest = (far.join(useful.alias("y"), F.expr("x.element = y.element and x.root != y.root and (y.linked or x.set_id < y.set_id)")
                     & can_reach("x.n", "x.at", "y.n", "y.at") & F.expr(f"coalesce(abs(x.distance - y.distance), 0.0) <= {margin}"))
            .select(F.expr("least(x.set_id, y.set_id)").alias("a"), F.expr("greatest(x.set_id, y.set_id)").alias("b")).distinct())
    links = near.where("linked").select("a", "b").unionByName(measured(rest).where("linked").select("a", "b"))
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    return signed.drop("prefix", "parity").join(roots, "set_id", "left").select(
        "text_key", "set_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("class_id"))


def group_similar_texts(docs: DataFrame, size: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for each row: the smallest key among the texts that links reach; its own key for texts without words."""
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key"), F.col(text).alias("text"))
    classes = saved(similar_text_classes(rows, size, percent).distinct())
    keyed = rows.select("key", "text_key").join(classes, "text_key")
    first = keyed.where("class_id is not null").groupBy("class_id").agg(F.min("key").alias("component_id"))
    return keyed.join(first, "class_id", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return group_similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 90)


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of similar texts: the one with the smallest key.

    Texts without words are similar to nothing and stay. Rows equal in key and text count as one document.
    """
    text_key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(key).alias("key"), text_key.alias("text_key"), F.col(text).alias("text"))
    classes = saved(similar_text_classes(rows, size, percent).select("text_key", "class_id").distinct())
    keyed = rows.select("key", "text_key").join(classes, "text_key")
    first = keyed.where("class_id is not null").groupBy("class_id").agg(F.min(F.struct(F.col("key").isNull(), "key", "text_key")).alias("k")).select("k.key", "k.text_key")
    stay = first.unionByName(keyed.where("class_id is null").select("key", "text_key")).distinct().alias("s")
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(key).alias("key"), text_key.alias("text_key")).alias("d")
    joined = own.join(stay, F.col("d.key").eqNullSafe(F.col("s.key")) & (F.col("d.text_key") == F.col("s.text_key")), "left_semi")
    return joined.dropDuplicates(["key", "text_key"]).select("doc.*")
