"""Jobs over the product catalogue (nested columns) and its reviews.

Products carry nested columns (category paths, a sales-rank map, a map of
related-id lists); reviews are large and skewed (one product holds about a
tenth of them). Reviews are always aggregated per key before they meet the
catalogue, and joins on a possibly hot product key go through
``salted_join``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import (
    is_missing,
    list_under,
    text_or_placeholder,
    top_category,
    vote_pair,
    year_after_comma,
)
from orchard.operators.profile import describe, null_profile, pearson, summary_row
from orchard.operators.relational import anti_join, distinct_by, salted_join
from orchard.session import output_dir
from orchard.sources.files import save_report
from orchard.sources.tables import read_table

REPORT_QUANTILES = (0.25, 0.5, 0.75)


def load_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with repeated rows (exact copies, equal in asin) counted once."""
    return distinct_by(read_table(spark, root, "products"), ["asin"])


def load_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def _report(spark: SparkSession, df: DataFrame, job: str, root: str) -> DataFrame:
    return save_report(df, os.path.join(output_dir(spark, job, root), "report.json"))


# ---------------------------------------------------------------- ratings


def rating_stats(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean and count of non-null ratings per product; NULL for both without reviews.

    Reviews are aggregated per asin first (map-side partial aggregation
    absorbs the hot product), then joined one row per key.
    """
    stats = (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.avg("overall").alias("meanRating"), F.count("overall").alias("countRating"))
    )
    return products.select("asin").join(stats, "asin", "left").select(
        "asin", "meanRating", F.col("countRating").cast("bigint").alias("countRating")
    )


def product_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every product with the mean and count of its non-null review ratings."""
    return rating_stats(load_products(spark, root), load_reviews(spark, root))


def rating_report(spark: SparkSession, root: str) -> DataFrame:
    """One summary row of per-product mean rating and rating count; saved as JSON."""
    stats = product_rating_stats(spark, root)
    return _report(spark, summary_row(stats, ["meanRating", "countRating"]), "rating_report", root)


# ---------------------------------------------------------------- categories


def category_entries(products: DataFrame) -> DataFrame:
    """Top category plus one row per sales-rank entry (one NULL row when there is none)."""
    return products.select(
        top_category("categories").alias("category"),
        F.explode_outer("salesRank").alias("bestSalesCategory", "bestSalesRank"),
    )


def category_report(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and variance of sales ranks, nulls and distincts of both category columns."""
    rows = category_entries(load_products(spark, root))
    summary = rows.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.countDistinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.countDistinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )
    return _report(spark, summary, "category_report", root)


def sales_rank_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per (product, sales-rank entry); a product without ranks keeps one NULL row."""
    return load_products(spark, root).select(
        "asin", F.explode_outer("salesRank").alias("rank_category", "rank")
    )


# ---------------------------------------------------------------- related lists


def related_id_entries(spark: SparkSession, root: str) -> DataFrame:
    """One edge row per listed id: (asin, relation, position, related_asin)."""
    entries = load_products(spark, root).select("asin", F.explode_outer("related").alias("relation", "ids"))
    return entries.select(
        "asin", "relation", F.posexplode_outer("ids").alias("position", "related_asin")
    )


def related_list_prices(products: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """Per product: mean price of the listed products, list length and known entries.

    Entries are joined to the catalogue by a salted join because many lists
    name the same hot product.
    """
    lists = products.select("asin", list_under("related", relation).alias("ids"))
    entries = lists.select(F.col("asin").alias("owner"), F.explode("ids").alias("asin"))
    prices = products.select("asin", "price", F.lit(1).alias("known"))
    joined = salted_join(entries, prices, ["asin"], how="left", salt_by=["owner", "asin"])
    per_owner = joined.groupBy("owner").agg(
        F.avg("price").alias("meanPrice"), F.sum("known").alias("known_ids")
    )
    return lists.join(per_owner, lists["asin"] == per_owner["owner"], "left").select(
        lists["asin"],
        F.col("meanPrice").alias("meanPriceAlsoViewed"),
        F.array_size("ids").alias("countAlsoViewed"),
        F.when(F.col("ids").isNotNull(), F.coalesce(F.col("known_ids"), F.lit(0))).cast("int").alias("known_ids"),
    )


def also_viewed_price_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and length of each product's also-viewed list."""
    return related_list_prices(load_products(spark, root))


def related_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary row of also-viewed mean price and list length over all products; saved as JSON."""
    per = also_viewed_price_per_product(spark, root)
    return _report(spark, summary_row(per, ["meanPriceAlsoViewed", "countAlsoViewed"]), "related_report", root)


def parse_related_literal(df: DataFrame, col: str, out: str = "related_parsed") -> DataFrame:
    """Parse related lists exported as single-quoted literal text into a typed map.

    ``{'also_viewed': ['0001', ...], ...}`` becomes ``map<string,array<string>>``
    with key and list order kept; ``None`` (or anything unparsable) is NULL.
    Ids stay text, so leading zeros survive.
    """
    schema = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
    parsed = F.from_json(F.col(col), schema, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return df.withColumn(out, F.when(F.trim(F.col(col)) != F.lit("None"), parsed))


# ---------------------------------------------------------------- integrity


def dangling_review_products(spark: SparkSession, root: str) -> DataFrame:
    """Review product codes with no product row, with how many reviews use each."""
    counts = (
        load_reviews(spark, root)
        .where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    return anti_join(counts, load_products(spark, root), "asin", "asin")


def dangling_related_refs(spark: SparkSession, root: str) -> DataFrame:
    """Ids named under any related key that have no product row, per relation."""
    products = load_products(spark, root)
    named = products.select("asin", F.explode("related").alias("relation", "ids")).select(
        "asin", "relation", F.explode("ids").alias("missing_id")
    ).where(F.col("missing_id").isNotNull())
    counts = named.groupBy("relation", "missing_id").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("asin").alias("referrers")
    )
    return anti_join(counts, products, "missing_id", "asin").select("relation", "missing_id", "mentions", "referrers")


# ---------------------------------------------------------------- profiling


def catalogue_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing count, percent and flag per column of reviews and products (all rows)."""
    reviews = null_profile(load_reviews(spark, root), "reviews")
    products = null_profile(read_table(spark, root, "products"), "products")
    return reviews.unionByName(products)


def catalogue_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Seven data-quality answers as (check, item, value) rows, saved as one JSON report."""
    reviews = load_reviews(spark, root)
    products = load_products(spark, root)

    def pct(df: DataFrame, check: str) -> DataFrame:
        prof = null_profile(df)
        return prof.select(F.lit(check).alias("check"), F.col("column_name").alias("item"),
                           F.col("percent").cast("double").alias("value"))

    rated = reviews.where(F.col("asin").isNotNull()).select("asin", "overall")
    joined = salted_join(rated, products.select("asin", "price"), ["asin"], "inner", salt_by=["asin", "overall"])
    corr = joined.agg(F.bround(pearson("price", "overall"), 2).alias("value")).select(
        F.lit("price_rating_corr").alias("check"), F.lit("pearson").alias("item"), "value"
    )
    price = products.select(F.nanvl("price", F.lit(None).cast("double")).alias("price"))
    stats = describe(price, ["price"], with_nulls=False)
    price_stats = stats.select(
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("item"), F.col(c).cast("double").alias("value"))
            for k, c in [("mean", "mean"), ("std", "std"), ("min", "min"), ("max", "max"), ("50%", "q50")]
        ])).alias("s")
    ).select(F.lit("price_stats").alias("check"), "s.item", "s.value")
    cats = (
        products.select(top_category("categories").alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("top_category_count").alias("check"), "item", "value")
    )
    dangling_reviews = dangling_review_products(spark, root).limit(1).agg(
        F.count(F.lit(1)).cast("double").alias("value")
    ).select(F.lit("dangling_review_asin").alias("check"), F.lit("flag").alias("item"), "value")
    dangling_related = dangling_related_refs(spark, root).limit(1).agg(
        F.count(F.lit(1)).cast("double").alias("value")
    ).select(F.lit("dangling_related_id").alias("check"), F.lit("flag").alias("item"), "value")
    answers = (
        pct(reviews, "review_null_pct")
        .unionByName(pct(products, "product_null_pct"))
        .unionByName(corr)
        .unionByName(price_stats)
        .unionByName(cats)
        .unionByName(dangling_reviews)
        .unionByName(dangling_related)
    )
    return _report(spark, answers, "catalogue_quality_audit", root)


def price_quantiles_approx(spark: SparkSession, root: str, probs=(0.01, 0.25, 0.5, 0.75, 0.99),
                           relative_error: float = 0.01) -> DataFrame:
    """Approximate price quantiles per top category (rank error at most relative_error * n).

    ``percentile_approx`` is a mergeable sketch, so a large category is
    summarised by partial aggregates rather than gathered in one task.
    """
    accuracy = int(round(1.0 / relative_error))
    priced = load_products(spark, root).select(
        top_category("categories").alias("category"), F.nanvl("price", F.lit(None).cast("double")).alias("price")
    ).where(F.col("price").isNotNull())
    per = priced.groupBy("category").agg(
        F.percentile_approx("price", F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("qs"),
        F.count(F.lit(1)).alias("n"),
    )
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return per.select("category", F.posexplode("qs").alias("i", "value"), "n").select(
        "category", probs_col[F.col("i")].alias("p"), "value", F.col("n").cast("bigint").alias("n")
    )


def imputation_report(spark: SparkSession, root: str, relative_error: float = 0.01) -> DataFrame:
    """Mean- and approximate-median-filled prices and 'unknown'-filled titles, summarised; saved as JSON."""
    products = load_products(spark, root).select(
        F.col("price").cast("float").cast("double").alias("price"), "title"
    )
    accuracy = int(round(1.0 / relative_error))
    present = F.when(~is_missing("price", "double"), F.col("price"))
    fills = products.agg(
        F.avg(present).alias("m"), F.percentile_approx(present, F.lit(0.5), accuracy).alias("d")
    )
    filled = products.crossJoin(F.broadcast(fills)).select(
        F.when(is_missing("price", "double"), F.col("m")).otherwise(F.col("price")).alias("meanImputedPrice"),
        F.when(is_missing("price", "double"), F.col("d")).otherwise(F.col("price")).alias("medianImputedPrice"),
        text_or_placeholder("title").alias("unknownImputedTitle"),
    )
    aggs = [F.count(F.lit(1)).alias("count_total")]
    for m in ("meanImputedPrice", "medianImputedPrice"):
        aggs += [F.avg(m).alias(f"mean_{m}"), F.var_samp(m).alias(f"variance_{m}"),
                 F.count_if(is_missing(m, "double")).alias(f"numNulls_{m}")]
    aggs.append(F.count_if(F.col("unknownImputedTitle") == "unknown").alias("numUnknowns_unknownImputedTitle"))
    return _report(spark, filled.agg(*aggs), "imputation_report", root)


# ---------------------------------------------------------------- reviewers


REVIEWER_MEASURES = ["number_products_rated", "avg_ratings", "reviewing_since", "helpful_votes", "total_votes"]


def reviewer_measures(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rated products, mean rating, first year, helpful and total votes."""
    h, t = vote_pair("helpful")
    rows = reviews.select("reviewerID", "asin", "overall", year_after_comma("reviewTime").alias("year"),
                          h.alias("h"), t.alias("t"))
    return rows.groupBy("reviewerID").agg(
        F.count("asin").alias("number_products_rated"),
        F.avg("overall").alias("avg_ratings"),
        F.min("year").alias("reviewing_since"),
        F.sum("h").alias("helpful_votes"),
        F.sum("t").alias("total_votes"),
    )


def reviewer_report(spark: SparkSession, root: str) -> DataFrame:
    """Describe the five per-reviewer measures, rounded half-even to 2 places; saved as JSON."""
    per = reviewer_measures(load_reviews(spark, root))
    desc = describe(per, REVIEWER_MEASURES, with_nulls=False)
    stats = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
             ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max")]
    long = desc.select(
        "column_name",
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(c).cast("double").alias("v"))
                            for s, c in stats])).alias("s"),
    ).select("column_name", "s.statistic", "s.v")
    wide = long.groupBy("statistic").pivot("column_name", REVIEWER_MEASURES).agg(F.first("v"))
    order = F.create_map(*[x for i, (s, _) in enumerate(stats) for x in (F.lit(s), F.lit(i))])
    out = wide.select("statistic", *[F.bround(F.col(m), 2).alias(m) for m in REVIEWER_MEASURES]).orderBy(
        order[F.col("statistic")]
    )
    return _report(spark, out, "reviewer_report", root)


def category_year_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating, review count and reviewer count per top category and review year.

    Reviews are pre-aggregated to (asin, year, reviewer) before the salted
    join to the catalogue, so repeats and hot products shrink early.
    """
    cats = load_products(spark, root).select("asin", top_category("categories").alias("category"))
    reviews = load_reviews(spark, root).select(
        "asin", "reviewerID", "overall", year_after_comma("reviewTime").alias("year")
    ).where(F.col("asin").isNotNull() & F.col("year").isNotNull())
    pre = reviews.groupBy("asin", "year", "reviewerID").agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("s")
    )
    joined = salted_join(pre, cats, ["asin"], "inner", salt_by=["asin", "year", "reviewerID"])
    return joined.groupBy("category", "year").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.sum("rated").cast("bigint").alias("rated"),
        F.try_divide(F.sum("s"), F.sum("rated")).alias("mean_rating"),
        F.countDistinct("reviewerID").alias("reviewers"),
    )


def helpful_vote_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Helpful and total votes per top category and review year, and their share.

    Votes come from parsed '[h, t]' pairs (unparsable pairs are skipped);
    reviews are summed per (asin, year) before the salted join to the
    catalogue. Reviews of unknown products are left out; a NULL category is
    its own group.
    """
    cats = load_products(spark, root).select("asin", top_category("categories").alias("category"))
    h, t = vote_pair("helpful")
    votes = load_reviews(spark, root).select(
        "asin", year_after_comma("reviewTime").alias("year"), h.alias("h"), t.alias("t")
    ).where(F.col("asin").isNotNull() & F.col("year").isNotNull() & F.col("h").isNotNull())
    pre = votes.groupBy("asin", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("h").alias("h"), F.sum("t").alias("t"))
    joined = salted_join(pre, cats, ["asin"], "inner", salt_by=["asin", "year"])
    out = joined.groupBy("category", "year").agg(
        F.sum("n").cast("bigint").alias("voted_reviews"), F.sum("h").cast("bigint").alias("helpful_votes"),
        F.sum("t").cast("bigint").alias("total_votes"))
    return out.withColumn("helpful_share", F.try_divide(F.col("helpful_votes"), F.col("total_votes")).cast("double"))


def reviewer_category_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: reviews of known products, distinct top categories, and the top category's share.

    Reviews are counted per (reviewer, asin) before the salted join to the
    catalogue, then per (reviewer, category); a NULL category counts as one
    category of its own. The share is the largest per-category count over
    the reviewer's reviews of known products.
    """
    cats = load_products(spark, root).select("asin", top_category("categories").alias("category"))
    pre = load_reviews(spark, root).where(F.col("asin").isNotNull()).groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("n"))
    joined = salted_join(pre, cats, ["asin"], "inner", salt_by=["reviewerID", "asin"])
    per_cat = joined.groupBy("reviewerID", "category").agg(F.sum("n").alias("n"))
    return per_cat.groupBy("reviewerID").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count(F.lit(1)).cast("bigint").alias("categories"),
        (F.max("n") / F.sum("n")).alias("top_category_share"),
    )


# ---------------------------------------------------------------- typed load


REVIEW_DATE_FORMAT = "MM d, yyyy"


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Typed columns plus ``reason``: the first failed check (asin, helpful, reviewTime, overall) or NULL."""
    h, t = vote_pair("helpful")
    typed = reviews.select(
        "reviewerID", "asin", "overall", "unixReviewTime", "reviewTime",
        h.alias("helpful_votes"), t.alias("total_votes"),
        F.try_to_date("reviewTime", REVIEW_DATE_FORMAT).alias("review_date"),
    )
    reason = (
        F.when(F.col("asin").isNull(), F.lit("asin"))
        .when(F.col("helpful_votes").isNull() | F.col("total_votes").isNull() | (F.col("helpful_votes") > F.col("total_votes")), F.lit("helpful"))
        .when(F.col("review_date").isNull(), F.lit("reviewTime"))
        .when(F.col("overall").isNotNull() & (F.isnan("overall") | (F.col("overall") < 1) | (F.col("overall") > 5)),
              F.lit("overall"))
    )
    return typed.withColumn("reason", reason).withColumn("review_year", F.year("review_date"))


def reviews_typed_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, validated reviews written partitioned by year; failing rows go to a quarantine.

    Both tables are written with overwrite, so a rerun after a stop replaces
    partial output instead of duplicating it. Returns the written table.
    """
    out = out or output_dir(spark, "reviews_typed_load", root)
    checked = validate_reviews(load_reviews(spark, root))
    cols = ["reviewerID", "asin", "overall", "helpful_votes", "total_votes", "review_date", "review_year",
            "unixReviewTime"]
    valid_path, quarantine_path = os.path.join(out, "reviews"), os.path.join(out, "quarantine")
    (checked.where(F.col("reason").isNull()).select(*cols)
     .write.mode("overwrite").partitionBy("review_year").parquet(valid_path))
    (checked.where(F.col("reason").isNotNull())
     .select("reviewerID", "asin", "overall", "reviewTime", "unixReviewTime", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    written = spark.read.parquet(valid_path)
    return written.select(*[F.col(c) for c in cols[:6]], F.col("review_year").cast("int"), "unixReviewTime")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named like the tables; each states what the
# job of the same name returns, and the tests compare the two.

_DISTINCT_PRODUCTS = "p AS (SELECT DISTINCT ON (asin) * FROM products)"

PRODUCT_RATING_STATS_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
s AS (SELECT asin, avg(overall) AS meanRating, count(overall) AS countRating
      FROM reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT p.asin, s.meanRating, CAST(s.countRating AS BIGINT) AS countRating FROM p LEFT JOIN s USING (asin)
"""

RATING_REPORT_SQL = f"""
WITH r AS ({PRODUCT_RATING_STATS_SQL})
SELECT CAST(count(*) AS BIGINT) AS count_total,
       avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
       CAST(count(*) FILTER (WHERE meanRating IS NULL) AS BIGINT) AS numNulls_meanRating,
       avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
       CAST(count(*) FILTER (WHERE countRating IS NULL) AS BIGINT) AS numNulls_countRating
FROM r
"""

_CATEGORY = "nullif(categories[1][1], '')"

CATEGORY_REPORT_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
e AS (
  SELECT {_CATEGORY} AS category, k AS bestSalesCategory, salesRank[k] AS bestSalesRank
  FROM p, unnest(CASE WHEN salesRank IS NULL OR cardinality(salesRank) = 0 THEN [NULL]
                      ELSE map_keys(salesRank) END) AS t(k)
)
SELECT CAST(count(*) AS BIGINT) AS count_total,
       avg(bestSalesRank) AS mean_bestSalesRank, var_samp(bestSalesRank) AS variance_bestSalesRank,
       CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS numNulls_category,
       CAST(count(DISTINCT category) AS BIGINT) AS countDistinct_category,
       CAST(count(*) FILTER (WHERE bestSalesCategory IS NULL) AS BIGINT) AS numNulls_bestSalesCategory,
       CAST(count(DISTINCT bestSalesCategory) AS BIGINT) AS countDistinct_bestSalesCategory
FROM e
"""

SALES_RANK_ENTRIES_SQL = f"""
WITH {_DISTINCT_PRODUCTS}
SELECT asin, k AS rank_category, CAST(salesRank[k] AS INTEGER) AS rank
FROM p, unnest(CASE WHEN salesRank IS NULL OR cardinality(salesRank) = 0 THEN [NULL]
                    ELSE map_keys(salesRank) END) AS t(k)
"""

RELATED_ID_ENTRIES_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
r AS (
  SELECT asin, k AS relation, related[k] AS ids
  FROM p, unnest(CASE WHEN related IS NULL OR cardinality(related) = 0 THEN [NULL]
                      ELSE map_keys(related) END) AS t(k)
)
SELECT asin, relation,
       CASE WHEN len(ids) > 0 THEN CAST(i - 1 AS INTEGER) END AS position,
       CASE WHEN len(ids) > 0 THEN ids[i] END AS related_asin
FROM r, unnest(CASE WHEN len(ids) > 0 THEN range(1, len(ids) + 1) ELSE [NULL] END) AS u(i)
"""

ALSO_VIEWED_PRICE_PER_PRODUCT_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
l AS (SELECT asin, related['also_viewed'] AS ids FROM p),
e AS (SELECT l.asin AS owner, unnest(ids) AS id FROM l),
j AS (SELECT e.owner, p.price, p.asin IS NOT NULL AS known FROM e LEFT JOIN p ON e.id = p.asin),
g AS (SELECT owner, avg(price) AS m, sum(CAST(known AS INTEGER)) AS k FROM j GROUP BY owner)
SELECT l.asin, g.m AS meanPriceAlsoViewed, CAST(len(l.ids) AS INTEGER) AS countAlsoViewed,
       CAST(CASE WHEN l.ids IS NOT NULL THEN coalesce(g.k, 0) END AS INTEGER) AS known_ids
FROM l LEFT JOIN g ON l.asin = g.owner
"""

RELATED_REPORT_SQL = f"""
WITH r AS ({ALSO_VIEWED_PRICE_PER_PRODUCT_SQL})
SELECT CAST(count(*) AS BIGINT) AS count_total,
       avg(meanPriceAlsoViewed) AS mean_meanPriceAlsoViewed,
       var_samp(meanPriceAlsoViewed) AS variance_meanPriceAlsoViewed,
       CAST(count(*) FILTER (WHERE meanPriceAlsoViewed IS NULL) AS BIGINT) AS numNulls_meanPriceAlsoViewed,
       avg(countAlsoViewed) AS mean_countAlsoViewed, var_samp(countAlsoViewed) AS variance_countAlsoViewed,
       CAST(count(*) FILTER (WHERE countAlsoViewed IS NULL) AS BIGINT) AS numNulls_countAlsoViewed
FROM r
"""

DANGLING_REVIEW_PRODUCTS_SQL = """
SELECT asin, CAST(count(*) AS BIGINT) AS review_count FROM reviews
WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM products)
GROUP BY asin
"""

DANGLING_RELATED_REFS_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
r AS (SELECT asin, k AS relation, unnest(related[k]) AS id
      FROM p, unnest(map_keys(related)) AS t(k) WHERE related IS NOT NULL)
SELECT relation, id AS missing_id, CAST(count(*) AS BIGINT) AS mentions,
       CAST(count(DISTINCT asin) AS BIGINT) AS referrers
FROM r WHERE id IS NOT NULL AND id NOT IN (SELECT asin FROM products)
GROUP BY relation, id
"""


def _null_pct_sql(table: str, columns: list[tuple[str, bool]], source: str) -> str:
    parts = []
    for c, floating in columns:
        miss = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if floating else "")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {miss}) AS BIGINT) AS missing, "
            f"round_even(100.0 * count(*) FILTER (WHERE {miss}) / count(*), 2) AS percent, "
            f"count(*) FILTER (WHERE {miss}) > 0 AS any_missing FROM {source}"
        )
    return "\nUNION ALL ".join(parts)


_REVIEW_COLUMNS = [("reviewerID", False), ("asin", False), ("helpful", False), ("overall", True),
                   ("reviewTime", False), ("unixReviewTime", False)]
_PRODUCT_COLUMNS = [("asin", False), ("title", False), ("price", True), ("categories", False),
                    ("salesRank", False), ("related", False)]

CATALOGUE_NULL_PROFILE_SQL = (
    _null_pct_sql("reviews", _REVIEW_COLUMNS, "reviews")
    + "\nUNION ALL "
    + _null_pct_sql("products", _PRODUCT_COLUMNS, "products")
)

CATALOGUE_QUALITY_AUDIT_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
np AS ({_null_pct_sql("reviews", _REVIEW_COLUMNS, "reviews")}
       UNION ALL {_null_pct_sql("products", _PRODUCT_COLUMNS, "p")})
SELECT CASE table_name WHEN 'reviews' THEN 'review_null_pct' ELSE 'product_null_pct' END AS "check",
       column_name AS item, CAST(percent AS DOUBLE) AS value FROM np
UNION ALL
SELECT 'price_rating_corr', 'pearson', round_even(corr(p.price, r.overall), 2)
FROM reviews r JOIN p ON r.asin = p.asin WHERE p.price IS NOT NULL AND r.overall IS NOT NULL
UNION ALL SELECT 'price_stats', 'mean', avg(price) FROM p
UNION ALL SELECT 'price_stats', 'std', stddev_samp(price) FROM p
UNION ALL SELECT 'price_stats', 'min', min(price) FROM p
UNION ALL SELECT 'price_stats', 'max', max(price) FROM p
UNION ALL SELECT 'price_stats', '50%', quantile_cont(price, 0.5) FROM p
UNION ALL
SELECT 'top_category_count', {_CATEGORY}, CAST(count(*) AS DOUBLE) FROM p
WHERE {_CATEGORY} IS NOT NULL GROUP BY {_CATEGORY}
UNION ALL
SELECT 'dangling_review_asin', 'flag',
       CAST(EXISTS (SELECT 1 FROM reviews WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM products)) AS DOUBLE)
UNION ALL
SELECT 'dangling_related_id', 'flag', CAST(EXISTS (
  SELECT 1 FROM (SELECT unnest(flatten(map_values(related))) AS id FROM p WHERE related IS NOT NULL)
  WHERE id IS NOT NULL AND id NOT IN (SELECT asin FROM products)) AS DOUBLE)
"""

_REVIEWER_MEASURES_SQL = """
m AS (
  SELECT reviewerID,
         count(asin) AS number_products_rated,
         avg(overall) AS avg_ratings,
         min(TRY_CAST(split_part(reviewTime, ', ', 2) AS INTEGER)) AS reviewing_since,
         sum(CASE WHEN regexp_full_match(helpful, '\\[\\s*(\\d+)\\s*,\\s*(\\d+)\\s*\\]')
                  THEN TRY_CAST(regexp_extract(helpful, '(\\d+)\\s*,', 1) AS INTEGER) END) AS helpful_votes,
         sum(CASE WHEN regexp_full_match(helpful, '\\[\\s*(\\d+)\\s*,\\s*(\\d+)\\s*\\]')
                  THEN TRY_CAST(regexp_extract(helpful, ',\\s*(\\d+)', 1) AS INTEGER) END) AS total_votes
  FROM reviews GROUP BY reviewerID
)"""


def _describe_sql(cols: list[str]) -> str:
    stats = [("count", "count({c})"), ("mean", "avg({c})"), ("std", "stddev_samp({c})"), ("min", "min({c})"),
             ("25%", "quantile_cont({c}, 0.25)"), ("50%", "quantile_cont({c}, 0.5)"),
             ("75%", "quantile_cont({c}, 0.75)"), ("max", "max({c})")]
    return "\nUNION ALL ".join(
        f"SELECT '{s}' AS statistic, "
        + ", ".join(f"round_even(CAST({e.format(c=c)} AS DOUBLE), 2) AS {c}" for c in cols)
        + " FROM m"
        for s, e in stats
    )


REVIEWER_REPORT_SQL = f"""
WITH {_REVIEWER_MEASURES_SQL}
{_describe_sql(REVIEWER_MEASURES)}
"""

CATEGORY_YEAR_RATINGS_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
r AS (SELECT asin, reviewerID, overall, TRY_CAST(split_part(reviewTime, ', ', 2) AS INTEGER) AS year
      FROM reviews WHERE asin IS NOT NULL)
SELECT {_CATEGORY} AS category, r.year, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(overall) AS BIGINT) AS rated, avg(overall) AS mean_rating,
       CAST(count(DISTINCT reviewerID) AS BIGINT) AS reviewers
FROM r JOIN p USING (asin) WHERE r.year IS NOT NULL
GROUP BY 1, 2
"""

REVIEWS_TYPED_LOAD_SQL = """
WITH t AS (
  SELECT reviewerID, asin, overall, unixReviewTime,
         CASE WHEN regexp_full_match(helpful, '\\[\\s*(\\d+)\\s*,\\s*(\\d+)\\s*\\]')
              THEN TRY_CAST(regexp_extract(helpful, '(\\d+)\\s*,', 1) AS INTEGER) END AS h,
         CASE WHEN regexp_full_match(helpful, '\\[\\s*(\\d+)\\s*,\\s*(\\d+)\\s*\\]')
              THEN TRY_CAST(regexp_extract(helpful, ',\\s*(\\d+)', 1) AS INTEGER) END AS t,
         CASE WHEN regexp_full_match(reviewTime, '\\d{2} \\d{1,2}, \\d{4}')
              THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END AS d
  FROM reviews
)
SELECT reviewerID, asin, overall, h AS helpful_votes, t AS total_votes, d AS review_date,
       CAST(year(d) AS INTEGER) AS review_year, unixReviewTime
FROM t
WHERE asin IS NOT NULL AND h IS NOT NULL AND t IS NOT NULL AND h <= t AND d IS NOT NULL
  AND (overall IS NULL OR (NOT isnan(overall) AND overall BETWEEN 1 AND 5))
"""

HELPFUL_VOTE_SHARE_BY_CATEGORY_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
v AS (SELECT asin, TRY_CAST(split_part(reviewTime, ', ', 2) AS INTEGER) AS year,
             TRY_CAST(regexp_extract(helpful, '^\\[\\s*(\\d+)\\s*,\\s*(\\d+)\\s*\\]$', 1) AS INTEGER) AS h,
             TRY_CAST(regexp_extract(helpful, '^\\[\\s*(\\d+)\\s*,\\s*(\\d+)\\s*\\]$', 2) AS INTEGER) AS t
      FROM reviews WHERE asin IS NOT NULL)
SELECT {_CATEGORY} AS category, v.year, CAST(count(*) AS BIGINT) AS voted_reviews,
       CAST(sum(h) AS BIGINT) AS helpful_votes, CAST(sum(t) AS BIGINT) AS total_votes,
       CAST(sum(h) AS DOUBLE) / nullif(sum(t), 0) AS helpful_share
FROM v JOIN p USING (asin) WHERE v.year IS NOT NULL AND h IS NOT NULL AND t IS NOT NULL
GROUP BY 1, 2
"""

REVIEWER_CATEGORY_BREADTH_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
c AS (SELECT r.reviewerID, {_CATEGORY} AS category, count(*) AS n
      FROM reviews r JOIN p USING (asin) WHERE r.asin IS NOT NULL GROUP BY 1, 2)
SELECT reviewerID, CAST(sum(n) AS BIGINT) AS reviews, CAST(count(*) AS BIGINT) AS categories,
       max(n) / sum(n) AS top_category_share
FROM c GROUP BY reviewerID
"""
