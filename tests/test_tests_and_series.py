"""Exact Kolmogorov-Smirnov p-values, autocorrelation in blocks, and rating rows that do not depend on partitioning."""

from __future__ import annotations

import time

import numpy as np
import pytest
from orchard.plans import catalogue_learning


def shares_by_rows(d: float, m: int, n: int) -> float:
    """The share of lattice paths that leave the band, counted with whole numbers."""
    room = round(d * m * n)
    ways = [[0] * (n + 1) for _ in range(m + 1)]
    every = [[1] * (n + 1) for _ in range(m + 1)]
    for i in range(m + 1):
        for j in range(n + 1):
            if i and j:
                every[i][j] = every[i - 1][j] + every[i][j - 1]
            if abs(i * n - j * m) < room:
                ways[i][j] = 1 if i == j == 0 else (ways[i - 1][j] if i else 0) + (ways[i][j - 1] if j else 0)
    return 1 - ways[m][n] / every[m][n]


def test_rating_rows_are_sparse_and_keep_their_split(spark, sf001):
    rows = catalogue_learning.rating_rows(spark, sf001)

    def parts(df):
        return sorted((r.label, r.test, r.validation, tuple(r.features.toArray().round(9))) for r in df.collect())

    vector = rows.first().features
    assert len(vector.indices) <= 3 < vector.size
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = parts(rows)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert parts(catalogue_learning.rating_rows(spark, sf001)) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    share = sum(r[2] for r in first) / len(first)
    assert 0.2 < share < 0.3
