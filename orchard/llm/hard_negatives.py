"""Hard negatives: rows of another label that score almost as high as an anchor's best rows of its own label.

Scores are integer inner products, so they are exact and tie in a defined order. Every row stores its
angles to a few reference directions. By the triangle inequality, two rows' angle lies between the
difference and the sum of their angles to any reference; its cosine times both lengths bounds their score.
Rows are kept in order of their nearest reference, in cells, and an anchor is scored only against cells
whose bounds overlap the window of scores that matters to it.

Anchors meet all rows in blocks of bounded size on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.tables import saved

REFERENCES = 16
#: Rows that share one set of bounds.
CELL_ROWS = 256
#: Most rows and anchors that one task holds at once.
BLOCK_ROWS, BLOCK_ANCHORS = 50_000, 50_000
#: Anchors scored in one product.
ANCHORS_AT_ONCE = 256
#: Exceeds the rounding error of a stored angle.
SLACK = 1e-5
#: Rows longer than this after scaling could have scores beyond 63 bits.
MAX_LENGTH = 2.0**31

_ROW = "id bigint, label bigint, q array<int>, length double, angles array<float>, near int"


def _matrix(column: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    values = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(n, len(values) // n if n else 0)


def _with_angles(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (id, label, q) with their lengths, angles to the references and nearest reference. The references are a few of the rows, chosen by hash."""
    chosen = rows.where("exists(q, x -> x != 0)").orderBy(F.xxhash64("id"), "id").select("q").limit(REFERENCES).collect()
    axes = np.array([r.q for r in chosen] or np.zeros((1, width)), float)
    axes /= np.maximum(np.linalg.norm(axes, axis=1, keepdims=True), 1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            q = _matrix(batch.column("q"), n).astype(float)
            length = np.linalg.norm(q, axis=1)
            angles = np.arccos(np.clip(q @ axes.T / np.maximum(length, 1)[:, None], -1, 1))
            flat = pa.array(angles.astype(np.float32).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * angles.shape[1]), flat)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "label", "q")), pa.array(length), lists, pa.array(angles.argmin(1).astype(np.int32))],
                                             names=["id", "label", "q", "length", "angles", "near"])

    return rows.select("id", "label", "q").mapInArrow(measure, _ROW)


class _Rows:
    """Rows of a block as arrays, in the order in which they form cells."""

    def __init__(self, table: pa.Table, by_label: bool):
        n = table.num_rows
        label, near, angles = table["label"].to_numpy(), table["near"].to_numpy(), _matrix(table["angles"], n)
        order = np.lexsort((angles[np.arange(n), near], near, label if by_label else np.zeros(n)))
        self.id, self.label, self.length, self.angles = table["id"].to_numpy()[order], label[order], table["length"].to_numpy()[order], angles[order]
        self.q = _matrix(table["q"], n)[order]

    def part(self, which) -> _Rows:
        out = object.__new__(_Rows)
        for name, values in vars(self).items():
            setattr(out, name, values[which])
        return out


def score_bounds(rows: _Rows, anchors: _Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first row of each cell, lower, upper): bounds of every anchor's score with any row of each cell."""
    cells = np.arange(0, len(rows.id), CELL_ROWS)
    least, most = np.zeros((len(anchors.id), len(cells))), np.full((len(anchors.id), len(cells)), np.pi)
    for k in range(rows.angles.shape[1]):
        low, high = np.minimum.reduceat(rows.angles[:, k], cells).astype(float), np.maximum.reduceat(rows.angles[:, k], cells).astype(float)
        own = anchors.angles[:, k].astype(float)[:, None]
        np.maximum(least, np.maximum(low - own, own - high) - SLACK, out=least)
        np.minimum(most, np.minimum(own + high, 2 * np.pi - own - low) + SLACK, out=most)
    short, long = np.minimum.reduceat(rows.length, cells), np.maximum.reduceat(rows.length, cells)
    nearest, farthest = np.cos(least), np.cos(np.clip(most, 0, np.pi))
    upper = anchors.length[:, None] * nearest * np.where(nearest > 0, long, short)
    lower = anchors.length[:, None] * farthest * np.where(farthest > 0, short, long)
    room = 1 + 1e-9 * anchors.length[:, None] * long
    return cells, lower - room, upper + room


def _number_type(rows: _Rows, anchors: _Rows) -> type:
    """The fastest number type that holds every partial sum of a product exactly; no sum exceeds the product of the lengths."""
    largest = rows.length.max(initial=0) * anchors.length.max(initial=0)
    return np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64


def _scores(rows: _Rows, anchors: _Rows, cells: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Exact scores of the wanted (anchor, cell) pairs; others have the smallest value of their type."""
    kind = _number_type(rows, anchors)
    a, q = anchors.q.astype(kind), rows.q.astype(kind)
    out = np.full((len(a), len(q)), np.iinfo(np.int64).min if kind is np.int64 else -np.inf, kind)
    if wanted.all():
        return np.matmul(a, q.T, out=out)
    for c, start in enumerate(cells):
        which = np.flatnonzero(wanted[:, c])
        if len(which):
            out[which, start : start + CELL_ROWS] = a[which] @ q[start : start + CELL_ROWS].T
    return out


def _positives(rows: _Rows, anchors: _Rows, count: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, row, score) of the ``count`` best other rows of each anchor's label within this block."""
    for label in np.intersect1d(rows.label, anchors.label):
        own, all_asked = rows.part(rows.label == label), anchors.part(anchors.label == label)
        for first in range(0, len(all_asked.id), ANCHORS_AT_ONCE):
            asked = all_asked.part(slice(first, first + ANCHORS_AT_ONCE))
            cells, lower, upper = score_bounds(own, asked)
            # cells with the highest lower bounds that hold count + 1 rows (one may be the anchor) prove that lower scores can't count
            order = np.argsort(-lower, axis=1)
            sizes = np.minimum(CELL_ROWS, len(own.id) - cells)
            enough = np.minimum((np.cumsum(sizes[order], axis=1) <= count).sum(1), len(cells) - 1)
            proven = np.take_along_axis(lower, order[np.arange(len(order)), enough][:, None], 1)
            proven = proven if len(own.id) > count else np.full_like(proven, -np.inf)
            scores = _scores(own, asked, cells, upper >= proven)
            for anchor, row in zip(asked.id, scores, strict=True):
                limit = np.partition(row, -count - 1)[-count - 1] if len(row) > count else row.min()
                at = np.flatnonzero((row >= limit) & (own.id != anchor))
                at = at[row[at] > -2.0**63]
                for i in at[np.lexsort((own.id[at], -row[at]))[:count]]:
                    yield anchor, own.id[i], int(row[i])


def _negatives(rows: _Rows, anchors: _Rows, positives: dict[int, np.ndarray], count: int, percent: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, place of the positive, row, score) of the best rows of other labels within each positive's window, within this block."""
    for first in range(0, len(anchors.id), ANCHORS_AT_ONCE):
        asked = anchors.part(slice(first, first + ANCHORS_AT_ONCE))
        lowest = np.array([min(-(-percent * int(p) // 100) for p in positives[a]) for a in asked.id])
        highest = np.array([max(positives[a]) for a in asked.id])
        cells, lower, upper = score_bounds(rows, asked)
        scores = _scores(rows, asked, cells, (upper >= lowest[:, None]) & (lower <= highest[:, None]))
        for anchor, label, row, low, high in zip(asked.id, asked.label, scores, lowest, highest, strict=True):
            at = np.flatnonzero((row >= low) & (row <= high) & (rows.label != label))
            falling = -row[at].astype(np.int64)
            order = np.lexsort((rows.id[at], falling))
            at, falling = at[order], falling[order]
            for place, p in enumerate(positives[anchor]):
                start = np.searchsorted(falling, -p)
                for i, s in zip(at[start : start + count], -falling[start : start + count], strict=True):
                    if 100 * int(s) >= percent * int(p):
                        yield anchor, place, rows.id[i], int(s)


def _meet(rows: DataFrame, anchors: DataFrame, blocks: int, find, schema: str) -> DataFrame:
    """``find`` applied to every pair of a block of rows and a block of anchors."""
    parts = anchors.count() // BLOCK_ANCHORS + 1
    anchors = anchors.toDF(*anchors.columns)  # they come from the same table as the rows
    dealt = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    copies = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    tasks, keys = blocks * parts, ("block", "part")
    return copies.repartition(tasks, *keys).groupBy(*keys).cogroup(dealt.repartition(tasks, *keys).groupBy(*keys)).applyInArrow(find, schema)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table({name: pa.array(np.array(c, np.int64)) for name, c in zip(names, columns, strict=True)})


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        scale: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): the hardest negatives of each anchor and positive.

    Components are scaled and rounded down; a score is the inner product. An anchor's positives are its
    best ``positives`` other rows of the same label. The negatives of a positive are the best ``negatives``
    rows of other labels that score from ``percent`` of the positive's score up to that score. Equal
    scores go by the smaller key.

    Rows with a null key, label, vector or component, or one that is not finite, take no part, nor do
    rows longer than ``MAX_LENGTH`` after scaling. Shorter vectors count as padded with zeros. Of rows
    with equal keys, one takes part: that of the smallest label, then vector.
    """
    usable = F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > MAX_LENGTH / scale))
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), F.col(label).isNull().alias("unknown"),
                          F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(usable & F.col("id").isNotNull() & ~F.col("unknown"))
    rows = rows.select("id", F.struct("label", F.transform("v", lambda x: F.floor(x * scale)).alias("q"), "anchor").alias("r")).groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*")
    rows = saved(rows.where(F.aggregate("q", F.lit(0.0), lambda s, x: s + x.cast("double") * x) < MAX_LENGTH**2))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("q")), F.lit(0))).first()
    padded = rows.withColumn("q", F.concat("q", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("q"))).cast("array<int>"))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(n // BLOCK_ROWS, min(2 * cores, n // (8 * CELL_ROWS))) + 1
    placed = _with_angles(padded, width).withColumn("nearness", F.get("angles", F.col("near"))).repartitionByRange(blocks, "near", "nearness", "id")
    placed = saved(placed.drop("nearness").withColumn("block", F.spark_partition_id()))
    anchors = placed.drop("block").join(rows.where("anchor").select("id"), "id", "left_semi")

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _positives(_Rows(left, True), _Rows(right, True), positives) if left.num_rows and right.num_rows else ()
        return _table(list(found), ["id", "positive_id", "positive_score"])

    found = _meet(placed, anchors, blocks, best, "id bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = saved(found.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < positives))
    asked = anchors.join(chosen.groupBy("id").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("positives")), "id")

    def hard(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _table([], ["id", "place", "negative_id", "negative_score"])
        windows = {i: np.array(p) for i, p in zip(right["id"].to_pylist(), right["positives"].to_pylist(), strict=True)}
        return _table(list(_negatives(_Rows(left, False), _Rows(right, False), windows, negatives, percent)), ["id", "place", "negative_id", "negative_score"])

    found = _meet(placed, asked, blocks, hard, "id bigint, place bigint, negative_id bigint, negative_score bigint")
    order = Window.partitionBy("id", "place").orderBy(F.desc("negative_score"), "negative_id")
    hardest = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return hardest.join(chosen, ["id", "place"]).select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
