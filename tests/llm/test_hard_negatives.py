"""Hard negatives against brute force, and the score bounds that skip cells of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orchard.llm import hard_negatives
from orchard.llm.hard_negatives import mine_hard_negatives, score_bounds

SCHEMA = "vec_id bigint, embedding array<double>, label int, score int, place int"


def brute_force(rows: list, scale: int = 256) -> set:
    usable = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            usable[key] = ([int(np.floor(x * scale)) for x in vector], label)
    out = set()
    for a, (q, label) in usable.items():
        if a % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(q, v)), key, other) for key, (v, other) in usable.items() if key != a)  # the shorter vector ends the sum
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            window = [r for r in ranked if r[2] != label and -80 * p <= -100 * r[0] <= -100 * p][:5]
            out |= {(a, positive, i + 1, key, -p, -s) for i, (s, key, _) in enumerate(window)}
    return out


def clustered(seed: int, n: int) -> list:
    """Rows around a few centres, a third of them the same vector, with odd rows among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.2).tolist() if i % 3 else centres[0].tolist(), int(rng.integers(4)), 1, 2) for i in range(n)]
    nan, inf = float("nan"), float("inf")
    return [*rows, (n, None, 1, 1, 1), (n + 1, [nan] * 8, 1, 1, 1), (n + 2, [inf] * 8, 1, 1, 1), (n + 3, [None] * 8, 1, 1, 1), (n + 4, [1.0] * 8, None, 1, 1),
            (None, [1.0] * 8, 1, 1, 1), (990, [0.0] * 8, 1, 1, 1), (1000, [1.5, 2.0], 1, 1, 1), (1010, [], 2, 1, 1)]


@pytest.mark.parametrize("factor", [1, 300, 1_000_000])
def test_equal_brute_force(spark, factor, monkeypatch):
    """The factors reach the three number types that hold the scores exactly."""
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 16)
    rows = [(k, v and [x and x * factor for x in v], *rest) for k, v, *rest in clustered(factor, 400)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_repeated_keys_and_empty_table(spark):
    rows = clustered(5, 60)
    once = {tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()}
    twice = {tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows + rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()}
    assert once == twice
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_bounds_hold_every_score_and_skip_far_cells(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 32))
    q = np.floor((centres[np.arange(4096) % 8] + rng.normal(size=(4096, 32)) * 0.05) * 256)
    axes = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    length = np.linalg.norm(q, axis=1)
    angles = np.arccos(np.clip(q @ axes.T / length[:, None], -1, 1)).astype(np.float32)
    table = pa.table({"id": np.arange(4096), "label": np.zeros(4096, int), "near": angles.argmin(1), "length": length, "angles": angles.tolist(), "q": q.astype(int).tolist()})
    rows = hard_negatives._Rows(table, False)
    anchors = rows.part(np.arange(0, 4096, 100))
    cells, lower, upper = score_bounds(rows, anchors)
    scores = anchors.q @ rows.q.T
    assert (np.minimum.reduceat(scores, cells, axis=1) >= lower).all() and (np.maximum.reduceat(scores, cells, axis=1) <= upper).all()
    assert (upper < 0.8 * scores.max(1)[:, None]).mean() > 0.7
