"""Plan checks: SQL-stated jobs stay JVM-side and prune what they read."""

import pytest

from orchard.plans import catalogue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(catalogue.product_rating_stats(spark, sf0001))
    review_scans = [line for line in plan.splitlines() if "reviews.parquet" in line and "ReadSchema" in line]
    assert review_scans and all("helpful" not in s and "reviewTime" not in s for s in review_scans)
