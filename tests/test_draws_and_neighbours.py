"""Drawing from stored interval tables, and word neighbours at scale, on data made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.ml.feature import Word2Vec
from pyspark.sql import functions as F

from orchard.functions.columns import keyed_uniform
from orchard.operators import text as tx
from orchard.operators import vectors


def test_every_weight_has_its_share_of_the_uniforms(spark):
    """One draw for each unit of weight: every item must come up exactly as often as it weighs."""
    weights = {("a", "x"): 1, ("a", "y"): 9, ("a", "z"): 90, ("b", "x"): 7, ("c", "é"): 1, ("c", "ß"): 1}
    rows = spark.createDataFrame([(*k, n) for k, n in weights.items()], "ctx string, token string, n bigint")
    totals = Counter()
    for (ctx, _), n in weights.items():
        totals[ctx] += n
    draws = [(i, ctx, (j + 0.5) / total) for i, (ctx, total, j) in enumerate((c, t, j) for c, t in totals.items() for j in range(t))]
    asked = spark.createDataFrame([*draws, (-1, "none", 0.5)], "id bigint, ctx string, u double")
    made = tx.cumulative_intervals(rows, ["ctx"], "token", "n")
    for intervals in (made, made.store(part_rows=2)):
        for n_draws in (len(draws), tx.MAX_SENT_DRAWS + 1):
            drawn = Counter((r.ctx, r.token) for r in tx.draw_from(asked, intervals, "u", "id", n_draws).collect())
            assert drawn == {**weights, ("none", None): 1}


def test_a_step_reads_only_the_parts_it_needs(spark):
    rows = spark.range(5000).selectExpr("id % 500 as ctx", "cast(id as string) as token", "1L as n")
    stored = tx.cumulative_intervals(rows, ["ctx"], "token", "n").store(part_rows=100)
    draws = spark.createDataFrame([(0, 17, 0.5), (1, 17, 0.9)], "id bigint, ctx bigint, u double")
    assert stored.parts > 40 and stored.holding(draws).items.select("_part").distinct().count() == 1
    assert {int(r.token) % 500 for r in tx.draw_from(draws, stored, "u", "id", 2).collect()} == {17}


def test_huge_weights(spark):
    """Weights near the end of the 53-bit range neither overflow nor leave items out of reach."""
    rows = spark.createDataFrame([(f"t{i}", 2**49) for i in range(8)], "token string, n bigint")
    draws = spark.range(400).select("id", keyed_uniform(5, F.col("id")).alias("u"))
    drawn = Counter(r.token for r in tx.draw_from(draws, tx.cumulative_intervals(rows, [], "token", "n"), "u", "id", 400).collect())
    assert sum(drawn.values()) == 400 and len(drawn) == 8 and None not in drawn


def test_uniforms_are_finer_than_32_bits(spark):
    u = np.array([r.u for r in spark.range(200).select(keyed_uniform(1, F.col("id")).alias("u")).collect()])
    assert (u * 2.0**32 % 1 > 0).mean() > 0.95 and u.min() >= 0 and u.max() < 1


def test_equal_neighbours_go_by_code_point(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_WORDS", 8)
    words = [f"w{i:02d}" for i in range(19)] + ["é"]
    rows = spark.createDataFrame([(w, [0.3, 0.1, 0.7]) for w in reversed(words)], "word string, vector array<double>")
    for order in (rows, rows.orderBy("word"), rows.repartition(5)):
        found = {r.word: [] for r in order.collect()}
        for r in vectors.nearest_words(order, 3).orderBy("rank").collect():
            found[r.word].append(r.neighbour)
        assert found["w00"] == ["w01", "w02", "w03"] and found["w02"] == ["w00", "w01", "w03"] and found["é"] == ["w00", "w01", "w02"]


def test_more_text_trains_in_more_tasks(spark, monkeypatch):
    """Words of one topic stand together; after training in several tasks they are still closer than words of two topics."""
    asked = []
    monkeypatch.setattr(vectors, "TASK_WORDS", 8000)
    monkeypatch.setattr(vectors, "Word2Vec", lambda **kw: asked.append(kw["numPartitions"]) or Word2Vec(**kw))
    rng = np.random.default_rng(2)
    sentences = [[f"{'ab'[i % 2]}{k}" for k in rng.integers(0, 12, 12)] for i in range(2400)]
    rows = spark.createDataFrame([(s,) for s in sentences], "words array<string>")
    found = {r.word: np.array(r.vector) for r in vectors.word2vec_vectors(rows, "words", 16, 5, 1).collect()}
    vectors.word2vec_vectors(rows.limit(100), "words", 16, 5, 1)
    assert asked == [4, 1]
    cosine = lambda x, y: found[x] @ found[y] / np.linalg.norm(found[x]) / np.linalg.norm(found[y])
    same = np.mean([cosine(f"a{i}", f"a{j}") for i in range(12) for j in range(i)])
    other = np.mean([cosine(f"a{i}", f"b{j}") for i in range(12) for j in range(12)])
    assert same > other + 0.2


def test_few_queries_meet_every_word_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_WORDS", 4)
    words = spark.range(40).selectExpr("cast(id as string) as word", "array(1.0D, cast(id as double)) as vector")
    queries = words.where("word in ('3', '7')").select("word")
    assert vectors.paired_blocks(words, queries).where("not is_query").count() == 40
    found = vectors.nearest_words(words, 2, queries).orderBy("word", "rank").collect()
    assert [(r.word, r.neighbour) for r in found] == [("3", "4"), ("3", "5"), ("7", "8"), ("7", "6")]
