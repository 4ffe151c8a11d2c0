import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators.profile import exact_quantiles, prefix_sum
from orchard.operators.relational import hot_keys, salted_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    # made-up skewed facts: key 'hot' holds most rows, some keys have no dimension row
    facts = [("hot", i) for i in range(300)] + [(f"k{i % 7}", i) for i in range(40)] + [(None, 1), ("gone", 2)]
    fact = spark.createDataFrame(facts, "key string, v long")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"D{i}") for i in range(5)], "key string, d string")
    assert [r.key for r in hot_keys(fact, ["key"], min_rows=20).collect()] == ["hot"]
    got = salted_join(fact, dim, ["key"], how=how, salts=8, min_hot_rows=20).select("key", "v", "d")
    want = fact.join(dim, "key", how).select("key", "v", "d")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_exact_quantiles_with_ties_and_groups(spark):
    rng = np.random.RandomState(3)
    rows = [("a", float(v)) for v in rng.randint(0, 5, 101)] + [("b", float(v)) for v in rng.randn(37)] + [("c", 7.0)]
    df = spark.createDataFrame(rows + [("a", None)], "g string, v double")
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g])
        for p in [0.0, 0.25, 0.5, 0.9, 1.0]:
            assert abs(got[(g, p)] - np.percentile(vals, p * 100)) < 1e-9


def test_prefix_sum_per_group(spark):
    rows = [(g, i, i % 4) for g in ("x", "y") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, k long, w long")
    got = {(r.g, r.k): r.cum_before for r in prefix_sum(df, ["g"], "k", "w", partitions=5).collect()}
    for g in ("x", "y"):
        acc = 0
        for i in range(50):
            assert got[(g, i)] == acc
            acc += i % 4
