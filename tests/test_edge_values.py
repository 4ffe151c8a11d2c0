"""Values at the edge of what votes and counts can be; all rows are made up for the tests."""

import pytest

from orchard.functions.columns import vote_pair
from orchard.plans.catalogue import validate_reviews


def test_vote_pairs_take_blanks_around_the_comma_only(spark):
    rows = spark.createDataFrame([("[1, 2]",), ("[1,2]",), ("[1 , 2]",), ("[ 1, 2]",), ("[1, 2 ]",), (None,)], "v string")
    h, t = vote_pair("v")
    assert [tuple(r) for r in rows.select(h, t).collect()] == [(1, 2)] * 3 + [(None, None)] * 3


def test_a_total_beyond_an_integer_is_quarantined(spark):
    rows = spark.createDataFrame([("r", "a", "[1, 99999999999]", 5.0, "01 2, 2010", 1)], "reviewerID string, asin string, helpful string, overall double, reviewTime string, unixReviewTime long")
    assert validate_reviews(rows).first().reason == "helpful"
