"""Ranks, quantiles and normal scores of columns that hold mostly one value."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators import profile, relational
from orchard.operators.features import quantile_normal_long
from orchard.operators.profile import describe, exact_quantiles, prefix_sum, rank_within


@pytest.fixture
def shuffles_as_planned(spark):
    """No merging of small partitions and no broadcasts, so that small data are dealt like large data."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture(scope="module")
def idle(spark):
    """20,000 rows, 95 % of them 0."""
    return spark.range(20_000).selectExpr("id", "if(id % 20 = 0, id % 700 - 100, 0) * 1.0D as x")


def test_quantiles_sort_value_counts(spark, idle, monkeypatch):
    sorted_rows = []

    def watched(df, *args, **kwargs):
        sorted_rows.append(df.count())
        return prefix_sum(df, *args, **kwargs)

    monkeypatch.setattr(profile, "prefix_sum", watched)
    values = np.array([r.x for r in idle.collect()])
    row = describe(idle, ["x"]).first()
    assert [row.q25, row.q50, row.q75, row.min, row.max] == [*np.percentile(values, [25, 50, 75]), values.min(), values.max()]
    assert sorted_rows == [len(set(values))]


def test_scores_of_a_common_value_stay_spread(spark, idle, shuffles_as_planned, monkeypatch):
    monkeypatch.setattr(relational.salted_join, "__defaults__", ("inner", None, 1000, 1000, None))
    scores = quantile_normal_long(idle, idle.where("id % 2 = 0"), "id", ["x"])
    dealt = [r["count"] for r in scores.where("value = 0").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(dealt) > 18_000 and max(dealt) < 9_000
    train = np.array([r.x for r in idle.where("id % 2 = 0").collect()])
    for r in scores.where("id % 997 = 0 or id % 1400 = 60").collect():
        share = ((train < r.value).sum() + (train == r.value).sum() / 2) / len(train)
        assert abs(r.z - NormalDist().inv_cdf(min(max(share, 1e-7), 1 - 1e-7))) < 1e-6


def test_groups_with_null_and_many_groups(spark):
    rows = spark.range(5000).selectExpr("if(id % 500 = 0, null, id % 500) as g", "id * 1.0D as v")
    found = {r.g: r.quantile for r in exact_quantiles(rows, ["g"], "v", [0.5]).collect()}
    assert len(found) == 500 and found[None] == 2250.0 and found[7] == 2257.0


def test_ranks_go_on_across_partitions(spark):
    rows = rank_within(spark.range(1000).selectExpr("id % 2 as g", "1000 - id as v"), ["g"], "v", partitions=7).collect()
    for g in (0, 1):
        assert [r.pos for r in sorted((r for r in rows if r.g == g), key=lambda r: r.v)] == list(range(500))
