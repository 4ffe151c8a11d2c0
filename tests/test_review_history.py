import datetime

import pytest

from orchard.plans import review_history
from tests.oracle import check

DAY = 86_400


@pytest.mark.parametrize("name", ["late_review_audit", "reviewer_cohort_retention", "review_history_features"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    check(getattr(review_history, name)(spark, root), getattr(review_history, f"{name.upper()}_SQL"), root)


def test_late_lines_are_found_across_chunks(spark, tmp_path):
    rows = [(1, "a", 100 * DAY), (2, "a", 70 * DAY), (3, "a", 70 * DAY - 1), (200_000, "a", 40 * DAY), (4, "b", 5 * DAY), (5, "b", 9 * DAY)]
    spark.createDataFrame(rows, "line_id bigint, file_name string, unixReviewTime bigint").write.parquet(str(tmp_path / "review_arrivals.parquet"))
    found = sorted(tuple(r) for r in review_history.late_review_audit(spark, str(tmp_path)).collect())
    assert found == [("a", datetime.date(1970, 2, 1), 1, 4, 2), ("a", datetime.date(1970, 3, 1), 1, 4, 2), ("b", None, 0, 2, 0)]


def test_reviews_are_dealt_by_reviewer_only_once(spark, sf0001):
    plan = review_history.review_history_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(reviewerID") == plan.count("FileScan") == 2  # both scans are one shuffle when run
