"""Jobs over the order in which reviews were written and delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.columns import year_after_comma
from orchard.operators.checkpoints import early_stopping
from orchard.sources.tables import read_table

#: A review this many seconds behind one already delivered is late.
LATE_AFTER = 30 * 86_400
#: Lines are ordered within chunks of 2^16 line numbers, so that a long file is shared by many tasks.
_CHUNK_BITS = 16


def late_review_audit(spark: SparkSession, root: str) -> DataFrame:
    """Late reviews per delivery file and month of writing; a file without any has one row without a month.

    The newest time before a line is that of the file's earlier chunks, one value each, or of earlier
    lines in its own chunk.
    """
    lines = read_table(spark, root, "review_arrivals").select(
        "file_name", "line_id", F.shiftright("line_id", _CHUNK_BITS).alias("chunk"), F.col("unixReviewTime").alias("t"))
    chunks = lines.groupBy("file_name", "chunk").agg(F.max("t").alias("newest"))
    earlier_chunks = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("file_name", "chunk", F.max("newest").over(earlier_chunks).alias("before"))
    earlier_lines = Window.partitionBy("file_name", "chunk").orderBy("line_id").rangeBetween(Window.unboundedPreceding, -1)
    behind = F.greatest(F.col("before"), F.max("t").over(earlier_lines)) - F.col("t")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("t") / 86_400).cast("int"))
    marked = lines.join(chunks, ["file_name", "chunk"]).select("file_name", F.when(behind > LATE_AFTER, F.trunc(day, "month")).alias("month"))

    months = marked.groupBy("file_name", "month").agg(F.count(F.lit(1)).alias("n"))
    late = F.when(F.col("month").isNotNull(), F.col("n")).otherwise(0)
    file = Window.partitionBy("file_name")
    return months.select(
        "file_name", "month", late.alias("late_reviews"), F.sum("n").over(file).alias("file_reviews"), F.sum(late).over(file).alias("file_late"),
    ).where("month is not null or file_late = 0")


def early_stopping_replay(spark: SparkSession, root: str) -> DataFrame:
    """Where a watch on each product's monthly number of reviews would have stopped, to compare stopping rules on real curves.

    A product is a run and its months with reviews are the epochs. The watch begins at the fifth and ends
    after three months in a row without a new high, counted with a margin of 0 and of 1 review.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unixReviewTime") / 86_400).cast("int"))
    months = (read_table(spark, root, "reviews").where("asin is not null").groupBy(F.col("asin").alias("run"), F.trunc(day, "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    epochs = months.withColumn("epoch", F.row_number().over(Window.partitionBy("run").orderBy("month")))
    return early_stopping(epochs, ["run"], "epoch", "reviews", patience=3, min_deltas=(0, 1), start_epoch=5)


def _product_history(reviews: DataFrame) -> DataFrame:
    """(asin, unixReviewTime, p_n, product_mean) for every moment at which a product has reviews: what lies before it.

    Reviews of one moment are summed first, so the window of a hot product holds at most one row for each day.
    """
    moments = reviews.where("asin is not null").groupBy("asin", "unixReviewTime").agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("n_rated"), F.sum("overall").alias("sum"))
    before = Window.partitionBy("asin").orderBy("unixReviewTime").rowsBetween(Window.unboundedPreceding, -1)
    return moments.select("asin", "unixReviewTime", F.sum("n").over(before).alias("p_n"),
                          F.try_divide(F.sum("sum").over(before), F.sum("n_rated").over(before)).alias("product_mean"))


def review_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct review with the number and mean of the ratings that its product and its reviewer had before it.

    Training features that don't look ahead: reviews of the same moment do not see each other.
    """
    # dealt by reviewer once: finding repeats and looking back over a reviewer's own reviews both need no further shuffle
    reviews = read_table(spark, root, "reviews").repartition("reviewerID").distinct()
    before = Window.partitionBy("reviewerID").orderBy("unixReviewTime").rangeBetween(Window.unboundedPreceding, -1)
    dated = F.col("unixReviewTime").isNotNull()
    rows = reviews.select(
        "reviewerID", "asin", "unixReviewTime", "overall", F.when(dated, F.count(F.lit(1)).over(before)).otherwise(0).alias("reviewer_reviews"),
        F.when(dated, F.avg("overall").over(before)).alias("reviewer_mean"), F.max("unixReviewTime").over(before).alias("last"))
    # one day of one product is a small key, so this join has no hot one
    joined = rows.join(_product_history(reviews), ["asin", "unixReviewTime"], "left")
    return joined.select(
        "reviewerID", "asin", "unixReviewTime", "overall", F.coalesce("p_n", F.lit(0)).alias("product_reviews"), "product_mean",
        "reviewer_reviews", "reviewer_mean", F.floor((F.col("unixReviewTime") - F.col("last")) / 86_400).cast("int").alias("days_since_last"))


def reviewer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the reviewers who began in one year that still review in each later year, years without any included."""
    reviews = read_table(spark, root, "reviews").select("reviewerID", year_after_comma("reviewTime").alias("year")).where("year is not null")
    years = reviews.groupBy("reviewerID", "year").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("year").over(Window.partitionBy("reviewerID"))
    activity = years.withColumn("cohort_year", first).groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("n").alias("reviews"))
    # from here on there is one row per pair of years
    cohorts = activity.groupBy("cohort_year").agg(
        F.max(F.when(F.col("years_since") == 0, F.col("active"))).alias("cohort_size"), F.max(F.col("cohort_year") + F.col("years_since")).alias("last"))
    latest = F.max("last").over(Window.partitionBy(F.lit(0)))
    grid = cohorts.withColumn("latest", latest).select("cohort_year", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("cohort_year"))).alias("years_since"))
    active = F.coalesce("active", F.lit(0))
    return grid.join(activity, ["cohort_year", "years_since"], "left").select(
        "cohort_year", "years_since", "cohort_size", active.alias("active"), (active / F.col("cohort_size")).alias("retention"), F.coalesce("reviews", F.lit(0)).alias("reviews"))


LATE_REVIEW_AUDIT_SQL = """
WITH l AS (
  SELECT file_name, unixReviewTime AS t, max(unixReviewTime) OVER (
    PARTITION BY file_name ORDER BY line_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM review_arrivals
),
f AS (SELECT file_name, count(*) AS file_reviews, count(*) FILTER (newest - t > 2592000) AS file_late FROM l GROUP BY file_name),
m AS (
  SELECT file_name, CAST(date_trunc('month', make_timestamp(t * 1000000)) AS DATE) AS month, count(*) AS n
  FROM l WHERE newest - t > 2592000 GROUP BY ALL
)
SELECT file_name, month, coalesce(n, 0) AS late_reviews, file_reviews, file_late FROM f LEFT JOIN m USING (file_name)
"""

REVIEWER_COHORT_RETENTION_SQL = """
WITH y AS (SELECT reviewerID, TRY_CAST(split_part(reviewTime, ', ', 2) AS INTEGER) AS year FROM reviews),
r AS (SELECT reviewerID, year, min(year) OVER (PARTITION BY reviewerID) AS cohort_year FROM y WHERE year IS NOT NULL),
c AS (SELECT cohort_year, count(DISTINCT reviewerID) AS cohort_size FROM r GROUP BY cohort_year),
g AS (SELECT *, unnest(range(0, (SELECT max(year) FROM r) - cohort_year + 1)) AS years_since FROM c)
SELECT g.cohort_year, CAST(g.years_since AS INTEGER) AS years_since, g.cohort_size, count(DISTINCT reviewerID) AS active,
       count(DISTINCT reviewerID) / g.cohort_size AS retention, count(reviewerID) AS reviews
FROM g LEFT JOIN r ON r.cohort_year = g.cohort_year AND r.year = g.cohort_year + g.years_since
GROUP BY g.cohort_year, g.years_since, g.cohort_size
"""

REVIEW_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT reviewerID, asin, unixReviewTime, overall,
       CASE WHEN asin IS NULL THEN 0 ELSE count(*) OVER p END AS product_reviews, CASE WHEN asin IS NOT NULL THEN avg(overall) OVER p END AS product_mean,
       count(*) OVER v AS reviewer_reviews, avg(overall) OVER v AS reviewer_mean,
       CAST((unixReviewTime - max(unixReviewTime) OVER v) // 86400 AS INTEGER) AS days_since_last
FROM r
WINDOW p AS (PARTITION BY asin ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       v AS (PARTITION BY reviewerID ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
