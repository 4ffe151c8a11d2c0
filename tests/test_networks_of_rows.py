"""Descendants, product centrality and image networks on small tables with answers worked out by hand or by loops."""

from __future__ import annotations

import numpy as np
import pytest

from orchard.plans.family import descendants, family_descendants
from orchard.plans.images import apply_network, load_network, save_network
from orchard.plans.relation_rank import product_relation_rank, rank_nodes


def test_descendants_end_on_cycles_and_take_the_shortest_way(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("c", "a"), ("c", "d"), ("e", "e")], "p1 string, p2 string")
    found = {(r.ancestor, r.name): r.generation for r in descendants(edges).collect()}
    assert found == {("a", "b"): 1, ("a", "c"): 1, ("a", "d"): 2, ("b", "c"): 1, ("b", "a"): 2, ("b", "d"): 2,
                     ("c", "a"): 1, ("c", "d"): 1, ("c", "b"): 2}


def test_descendants_of_a_family_with_repeats(spark, tmp_path):
    people = [("ann", True, "F"), ("ann", True, "F"), ("bob", None, "M"), ("cyd", True, "F"), ("dan", False, "M")]
    spark.createDataFrame(people, "name string, living boolean, sex string").write.parquet(f"{tmp_path}/people.parquet")
    edges = [("ann", "bob"), ("ann", "bob"), ("bob", "cyd"), ("bob", "stranger")]
    spark.createDataFrame(edges, "p1 string, p2 string").write.parquet(f"{tmp_path}/parent_child.parquet")
    assert sorted(map(tuple, family_descendants(spark, str(tmp_path)).collect())) == [
        ("ann", 3, 1, 2), ("bob", 2, 1, 1), ("cyd", 0, 0, 0), ("dan", 0, 0, 0)]


def test_ranks_solve_the_linear_system(spark):
    pairs = [(0, 1), (0, 2), (1, 2), (3, 2), (2, 0), (5, 2)]  # 4 is alone
    n = 6
    step = np.full((n, n), 1 / n)
    for a in {a for a, _ in pairs}:
        targets = [b for x, b in pairs if x == a]
        step[:, a] = 0
        step[targets, a] = 1 / len(targets)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    rows = rank_nodes(spark.range(n), spark.createDataFrame(pairs, "source bigint, target bigint")).orderBy("id").collect()
    assert [r.score for r in rows] == pytest.approx(exact, rel=1e-3)
    assert (rows[2].links_in, rows[2].links_out, rows[4].links_in, rows[4].links_out) == (4, 1, 0, 0)


def test_links_to_unknown_nodes_do_not_count(spark):
    links = spark.createDataFrame([("a", "b"), ("a", "x"), ("y", "b")], "source string, target string")
    rows = rank_nodes(spark.createDataFrame([("a",), ("b",)], "id string"), links).orderBy("id").collect()
    assert [(r.id, r.links_in, r.links_out) for r in rows] == [("a", 0, 1), ("b", 1, 0)]


def test_product_ranks_sum_to_one(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = product_relation_rank(spark, folder).collect()
        assert sum(r.score for r in rows) == pytest.approx(1) and min(r.score for r in rows) >= 0.15 / len(rows) * (1 - 1e-9)
        assert len({r.asin for r in rows}) == len(rows)
        assert sum(r.links_in for r in rows) == sum(r.links_out for r in rows) > 0


def test_saved_network_equals_plain_loops(spark, tmp_path):
    draw = np.random.default_rng(1)
    kernel, dense = draw.normal(size=(3, 3, 2, 4)), draw.normal(size=(2 * 2 * 4, 1)) / 9
    image = draw.random((7, 7, 2))
    save_network(spark, [kernel, dense], f"{tmp_path}/net")
    maps = np.array([[[max(0.0, sum(image[r + i, c + j, k] * kernel[i, j, k, o] for i in range(3) for j in range(3) for k in range(2)))
                       for o in range(4)] for c in range(5)] for r in range(5)])
    pooled = [maps[2 * r : 2 * r + 2, 2 * c : 2 * c + 2, o].max() for r in range(2) for c in range(2) for o in range(4)]
    expected = 1 / (1 + np.exp(-np.dot(pooled, dense[:, 0])))
    assert apply_network(load_network(spark, f"{tmp_path}/net"), image[None])[0] == pytest.approx(expected)
