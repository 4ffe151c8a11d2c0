import pytest

from orchard.plans import catalogue as cat
from tests.oracle import check

SQL_CHECKED = [
    "product_rating_stats", "rating_report", "category_report", "sales_rank_entries", "related_id_entries",
    "also_viewed_price_per_product", "related_report", "dangling_review_products", "dangling_related_refs",
    "catalogue_null_profile", "catalogue_quality_audit", "reviewer_report", "category_year_ratings",
    "helpful_vote_share_by_category", "reviewer_category_breadth",
    "reviews_typed_load",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    df = getattr(cat, name)(spark, root)
    check(df, getattr(cat, f"{name.upper()}_SQL"), root)


def test_price_quantiles_within_rank_bound(spark, sf001):
    from pyspark.sql import functions as F
    from orchard.functions.columns import top_category

    out = cat.price_quantiles_approx(spark, sf001).collect()
    prices = (cat.load_products(spark, sf001)
              .select(top_category("categories").alias("category"), "price")
              .where(F.col("price").isNotNull()).collect())
    groups = {}
    for r in prices:
        groups.setdefault(r.category, []).append(r.price)
    assert {r.category for r in out} == set(groups)
    for r in out:
        vals = sorted(groups[r.category])
        n = len(vals)
        assert r.n == n and r.value in vals
        lo = sum(v < r.value for v in vals)
        hi = sum(v <= r.value for v in vals)
        target = r.p * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_imputation_report_fills(spark, sf001):
    row = cat.imputation_report(spark, sf001).collect()[0]
    assert row.numNulls_meanImputedPrice == 0 and row.numNulls_medianImputedPrice == 0
    assert row.count_total == cat.load_products(spark, sf001).count()


def test_typed_load_partitions_input(spark, sf001):
    from pyspark.sql import functions as F

    checked = cat.validate_reviews(cat.load_reviews(spark, sf001))
    total = cat.load_reviews(spark, sf001).count()
    good = checked.where(F.col("reason").isNull()).count()
    bad = checked.where(F.col("reason").isNotNull()).count()
    assert good + bad == total
    assert cat.reviews_typed_load(spark, sf001).count() == good


def test_related_literal_parse_round_trip(spark):
    df = spark.createDataFrame(
        [("a", "{'also_viewed': ['0001', '0001'], 'also_bought': []}"), ("b", "None"), ("c", "{}")],
        "asin string, lit string",
    )
    rows = {r.asin: r.related_parsed for r in cat.parse_related_literal(df, "lit").collect()}
    assert rows["a"] == {"also_viewed": ["0001", "0001"], "also_bought": []}
    assert list(rows["a"].keys()) == ["also_viewed", "also_bought"]
    assert rows["b"] is None and rows["c"] == {}


def test_typed_load_rerun_does_not_duplicate(spark, sf0001, tmp_path):
    out = str(tmp_path / "load")
    first = cat.reviews_typed_load(spark, sf0001, out=out).count()
    second = cat.reviews_typed_load(spark, sf0001, out=out).count()
    quarantine = spark.read.parquet(f"{out}/quarantine").count()
    assert first == second and first + quarantine == cat.load_reviews(spark, sf0001).count()


def test_report_keeps_null_fields(spark, tmp_path):
    import glob
    import json

    from orchard.sources.files import save_report

    df = spark.createDataFrame([(1, None)], "count_total long, variance_x double")
    save_report(df, str(tmp_path / "r.json"))
    text = "".join(open(p).read() for p in glob.glob(str(tmp_path / "r.json" / "part-*")))
    assert json.loads(text.strip()) == {"count_total": 1, "variance_x": None}
