"""Kindergarten-readiness panel: cleaning, profiles and statistical tests.

The panel stacks twelve yearly files (one row per organisation, year,
student group, measure and value). ``cleaned_panel`` keeps the state-wide
rows for all students and race groups in four domains; every other job
starts from it. Tests run per stratum in one job, and anything pairwise is
built from per-level summaries (years, student groups), never from rows.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.columns import normal_quantile, normal_two_sided_p
from orchard.operators.profile import corr_long, describe, rank_within
from orchard.operators.relational import ordered_pairs
from orchard.operators.stats import (
    autocorrelation,
    chi_square_test,
    design_columns,
    false_discovery_adjusted,
    ks_two_sample,
    nested_f_test,
    ols_fit,
    ols_table,
    sorted_levels,
    two_proportion_z,
)
from orchard.session import output_dir
from orchard.sources.files import read_deliveries, read_delimited, write_delimited
from orchard.sources.tables import SCHEMAS, read_table

# Rows kept by the cleaning step: state-wide organisations, the all-students
# and race-group breakdowns, and the four developmental domains studied.
KEPT_LEVEL = "State"
KEPT_GROUP_TYPES = ["All", "FederalRaceEthnicity"]
KEPT_DOMAINS = ["Cognitive", "Math", "Literacy", "SocialEmotional"]
DROPPED_COLUMNS = ["OrganizationId", "OrganizationName", "CountyName"]
ALL_STUDENTS = "All Students"
FLAG_MEASURES = ["CognitiveReadinessFlag", "LiteracyReadinessFlag", "MathReadinessFlag",
                 "SocialEmotionalReadinessFlag"]
FIRST_YEAR = 2011

# Development-level value to readiness rank; any other value ranks 5.
# Age bands are used from 2015-16 on, colour bands before.
LEVEL_RANKS = {
    "0-2 year olds": 1, "orange": 1,
    "2-year olds": 2, "Yellow": 2,
    "3-year olds": 3, "Green": 3,
    "4-year olds": 4, "Blue": 4,
}
OTHER_LEVEL_RANK = 5

NUMERIC = ["Numerator", "Denominator", "Percent", "Suppress"]
GROUP_MEAN_DIMENSIONS = ["schoolyear", "StudentGroup", "Domain", "Measure", "MeasureValue", "DevelopmentLevel"]


def clean_panel(raw: DataFrame) -> DataFrame:
    """Keep state-wide rows for all students and race groups in four domains; drop org columns; dedupe."""
    kept = raw.where(
        (F.col("OrganizationLevel") == KEPT_LEVEL)
        & F.col("StudentGroupType").isin(KEPT_GROUP_TYPES)
        & F.col("Domain").isin(KEPT_DOMAINS)
    )
    return kept.drop(*DROPPED_COLUMNS).distinct()


def cleaned_panel(spark: SparkSession, root: str) -> DataFrame:
    return clean_panel(read_table(spark, root, "readiness"))


def num_year(col: str = "schoolyear"):
    """Starting year of a 'yyyy-yy' school year minus 2011."""
    return (F.substring(F.col(col), 1, 4).try_cast("int") - F.lit(FIRST_YEAR)).cast("int")


def flag_rows(panel: DataFrame) -> DataFrame:
    """Rows of a readiness-flag measure whose value is 'Y'."""
    return panel.where(F.col("Measure").endswith("ReadinessFlag") & (F.col("MeasureValue") == "Y"))


# ---------------------------------------------------------------- ingest and codes


def save_panel(panel: DataFrame, out: str) -> DataFrame:
    """Write the cleaned panel as headered CSV and return the written table."""
    path = os.path.join(out, "panel_csv")
    write_delimited(panel, path)
    schema = SCHEMAS["readiness"].__class__([f for f in SCHEMAS["readiness"].fields if f.name not in DROPPED_COLUMNS])
    return read_delimited(panel.sparkSession, path, schema)


def ingest_yearly_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read the yearly CSV files under ``path``, clean and stack them, and save the panel with each row's origin file."""
    raw = read_deliveries(spark, path, SCHEMAS["readiness"])
    return save_panel(clean_panel(raw), out or output_dir(spark, "yearly_files_panel", path))


def readiness_panel_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the rows of the stacked table, write them as headered CSV, and return the written table."""
    return save_panel(cleaned_panel(spark, root), out or output_dir(spark, "readiness_panel_ingest", root))


def ordinal_lookup(col: str, mapping: dict[str, int], default: int):
    """Many-to-one, case-sensitive value-to-rank lookup with a default."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(col)), F.lit(default))


def readiness_year_codes(spark: SparkSession, root: str) -> DataFrame:
    """School years coded as years since 2011 and by order of appearance; level values ranked."""
    panel = cleaned_panel(spark, root)
    years = panel.select("schoolyear").distinct()
    years = years.select(
        F.lit("year").alias("kind"), F.col("schoolyear").alias("value"), num_year().alias("code"),
        (F.dense_rank().over(Window.orderBy("schoolyear")) - 1).cast("int").alias("first_seen"),
    )
    levels = panel.where(F.col("Measure").endswith("DevelopmentLevel") & F.col("MeasureValue").isNotNull())
    levels = levels.select("MeasureValue").distinct().select(
        F.lit("level").alias("kind"), F.col("MeasureValue").alias("value"),
        ordinal_lookup("MeasureValue", LEVEL_RANKS, OTHER_LEVEL_RANK).cast("int").alias("code"),
        F.lit(None).cast("int").alias("first_seen"),
    )
    return years.unionByName(levels)


def readiness_level_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of all students at, and at or below, each development level per year and domain, with their mean level."""
    levels = cleaned_panel(spark, root).where(
        (F.col("StudentGroup") == ALL_STUDENTS) & F.col("Measure").endswith("DevelopmentLevel") & F.col("MeasureValue").isNotNull())
    rank = ordinal_lookup("MeasureValue", LEVEL_RANKS, OTHER_LEVEL_RANK).cast("int")
    counts = levels.groupBy("schoolyear", "Domain", rank.alias("level_rank")).agg(F.coalesce(F.sum("Numerator"), F.lit(0)).alias("children"))
    year_domain = Window.partitionBy("schoolyear", "Domain")
    total = F.sum("children").over(year_domain)
    return counts.select(
        "schoolyear", "Domain", "level_rank", "children", F.try_divide("children", total).alias("share"),
        F.try_divide(F.sum("children").over(year_domain.orderBy("level_rank")), total).alias("share_at_or_below"),
        F.try_divide(F.sum(F.col("level_rank") * F.col("children")).over(year_domain), total).alias("mean_rank"),
    )


# ---------------------------------------------------------------- profiles


def readiness_group_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean Percent per level of each of six dimensions in turn, in one pass."""
    panel = cleaned_panel(spark, root)
    long = panel.select(
        "Percent",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level"))
                            for d in GROUP_MEAN_DIMENSIONS])).alias("s"),
    ).select("s.dimension", "s.level", "Percent").where(F.col("level").isNotNull())
    return long.groupBy("dimension", "level").agg(
        F.avg("Percent").alias("mean_percent"), F.count(F.lit(1)).alias("rows")
    )


def readiness_describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles, max and nulls of the panel's numeric columns."""
    return describe(cleaned_panel(spark, root), NUMERIC)


def readiness_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values (NULL included) of every text column of the raw panel, with row counts."""
    raw = read_table(spark, root, "readiness")
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    long = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                            for c in text_cols])).alias("s")
    ).select("s.column_name", "s.value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def readiness_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r and n for every ordered pair of Numerator, Denominator and Percent."""
    return corr_long(cleaned_panel(spark, root), ["Numerator", "Denominator", "Percent"])


def readiness_trend_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean ready percent per group type, flag measure and year with a 95% normal band."""
    rows = flag_rows(cleaned_panel(spark, root)).where(F.col("Percent").isNotNull())
    g = rows.groupBy("StudentGroupType", "Measure", "schoolyear").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Percent").alias("mean"), F.stddev_samp("Percent").alias("s")
    )
    half = F.lit(1.959964) * F.col("s") / F.sqrt(F.col("n"))
    return g.select(
        "StudentGroupType", "Measure", "schoolyear", num_year().alias("num_year"),
        F.col("n").cast("bigint").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("mean") - half).alias("lo"),
        F.when(F.col("n") >= 2, F.col("mean") + half).alias("hi"),
    )


def density_histogram(df: DataFrame, by: list[str], value: str, bins: int = 20) -> DataFrame:
    """Equal-width density histogram per group; last bin closed; empty bins included."""
    stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("a"), F.max(value).alias("b"))
    stats = stats.withColumn("w", F.when(F.col("b") > F.col("a"), (F.col("b") - F.col("a")) / bins).otherwise(1.0))
    binned = df.join(stats, by).select(
        *by, F.least(F.floor((F.col(value) - F.col("a")) / F.col("w")) + 1, F.lit(bins)).cast("int").alias("bin")
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*by, "n", "a", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(
        *by, "bin",
        (F.col("a") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
        (F.col("a") + F.col("bin") * F.col("w")).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
    )


def _percent_samples(spark: SparkSession, root: str) -> DataFrame:
    return flag_rows(cleaned_panel(spark, root)).where(F.col("Percent").isNotNull()).select(
        "Measure", "StudentGroup", "Percent"
    )


def readiness_density_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Density histograms of ready percent per flag measure and student group."""
    return density_histogram(_percent_samples(spark, root), ["Measure", "StudentGroup"], "Percent", bins)


def kernel_density(df: DataFrame, by: list[str], value: str, points: int = 200) -> DataFrame:
    """Gaussian KDE per group on an evenly spaced grid, bandwidth s * n^(-1/5).

    Each value contributes to every grid point of its group (points per
    value is fixed), and partial aggregation sums contributions per point.
    """
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("s"), F.min(value).alias("a"), F.max(value).alias("b")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    stats = stats.withColumn("lo", F.col("a") - 3 * F.col("h")).withColumn(
        "step", (F.col("b") - F.col("a") + 6 * F.col("h")) / (points - 1)
    )
    contrib = df.join(stats, by).select(
        *by, "n", "h", "lo", "step", F.col(value).alias("_v"),
        F.posexplode(F.array_repeat(F.lit(0), points)).alias("i", "_z"),
    )
    x = F.col("lo") + F.col("i") * F.col("step")
    u = (x - F.col("_v")) / F.col("h")
    contrib = contrib.select(*by, "n", "h", "lo", "step", "i", F.exp(-u * u / 2).alias("_k"))
    summed = contrib.groupBy(*by, "i", "n", "h", "lo", "step").agg(F.sum("_k").alias("_s"))
    return summed.select(
        *by, F.col("i").cast("int").alias("i"), (F.col("lo") + F.col("i") * F.col("step")).alias("x"),
        (F.col("_s") / (F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5))).alias("density"), "h",
    )


def readiness_kernel_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel densities of ready percent per flag measure and student group."""
    return kernel_density(_percent_samples(spark, root), ["Measure", "StudentGroup"], "Percent", points)


# ---------------------------------------------------------------- tests


def _all_students_flags(spark: SparkSession, root: str) -> DataFrame:
    return flag_rows(cleaned_panel(spark, root)).where(F.col("StudentGroup") == ALL_STUDENTS)


def readiness_contingency_table(spark: SparkSession, root: str) -> DataFrame:
    """Ready-children counts by year (rows) and flag measure (columns); empty cells are 0."""
    rows = _all_students_flags(spark, root)
    wide = rows.groupBy("schoolyear").pivot("Measure", FLAG_MEASURES).agg(F.sum("Numerator"))
    return wide.select("schoolyear", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in FLAG_MEASURES])


def readiness_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of independence of ready counts between year and flag measure."""
    return chi_square_test(_all_students_flags(spark, root), "schoolyear", "Measure", "Numerator")


def _year_pair_tests(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    panel = cleaned_panel(spark, root)
    rows = flag_rows(panel).where((F.col("StudentGroup") == ALL_STUDENTS) & F.col("Numerator").isNotNull())
    per_year = rows.groupBy("Measure", "schoolyear").agg(F.sum("Numerator").alias("x"), F.sum("Denominator").alias("n"))
    measures = panel.where(F.col("Measure").endswith("ReadinessFlag")).select("Measure").distinct()
    years = panel.select("schoolyear").distinct()
    grid = measures.crossJoin(years)
    return per_year, grid


def _z_pairs(per_year: DataFrame, grid: DataFrame, mode: str) -> DataFrame:
    pairs = ordered_pairs(grid, "schoolyear", mode, by=["Measure"]).withColumnRenamed(
        "schoolyear_a", "year_a").withColumnRenamed("schoolyear_b", "year_b")
    a = per_year.select("Measure", F.col("schoolyear").alias("year_a"), F.col("x").alias("xa"), F.col("n").alias("na"))
    b = per_year.select("Measure", F.col("schoolyear").alias("year_b"), F.col("x").alias("xb"), F.col("n").alias("nb"))
    j = pairs.join(a, ["Measure", "year_a"], "left").join(b, ["Measure", "year_b"], "left")
    z, p = two_proportion_z(F.col("xa").cast("double"), F.col("na").cast("double"),
                            F.col("xb").cast("double"), F.col("nb").cast("double"))
    return j.select("Measure", "year_a", "year_b", z.alias("z"), p.alias("p"), "na")


def readiness_pairwise_ztests(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Two-proportion z tests between every pair of years per flag measure, Bonferroni-flagged."""
    per_year, grid = _year_pair_tests(spark, root)
    tests = _z_pairs(per_year, grid, "lt")
    m = F.count("p").over(Window.partitionBy("Measure"))
    return tests.select(
        "Measure", "year_a", "year_b", "z", "p", m.cast("int").alias("m"),
        F.when(F.col("p").isNotNull(), F.col("p") < F.lit(alpha) / m).alias("significant"),
    )


def readiness_gap_screen(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Organisations and student groups whose readiness rate differs from the state's, allowing for the many comparisons.

    Every group is compared with the rate of all children of the state in the same year and measure.
    """
    rows = read_table(spark, root, "readiness").distinct().where(
        F.col("Measure").endswith("ReadinessFlag") & (F.col("MeasureValue") == "Y") & F.col("Numerator").isNotNull())
    is_state = F.coalesce((F.col("OrganizationLevel") == "State") & (F.col("StudentGroupType") == "All"), F.lit(False))
    year = ["schoolyear", "Measure"]
    state = rows.where(is_state).groupBy(*year).agg(F.try_divide(F.sum("Numerator"), F.sum("Denominator")).alias("rate"))
    group = [*year, "OrganizationId", "StudentGroupType", "StudentGroup"]
    groups = rows.where(~is_state).groupBy(*group).agg(F.sum("Numerator").alias("ready"), F.sum("Denominator").alias("children")).where("children > 0")
    gap = F.col("ready") / F.col("children") - F.col("rate")
    # one row for each year and measure
    compared = groups.join(F.broadcast(state), year, "left").withColumn("gap", gap)
    tests = compared.withColumn("z", F.try_divide("gap", F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("children")))).withColumn("p", normal_two_sided_p(F.col("z")))
    return false_discovery_adjusted(tests, year, "p").select(
        *group, "ready", "children", "gap", "z", "adjusted_p", (F.col("adjusted_p") < alpha).alias("differs"))


def readiness_z_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise year z and p as a full square per flag measure (z antisymmetric, p symmetric)."""
    per_year, grid = _year_pair_tests(spark, root)
    tests = _z_pairs(per_year, grid, "all")
    same = F.col("year_a") == F.col("year_b")
    return tests.select(
        "Measure", "year_a", "year_b",
        F.when(same, F.when(F.col("na").isNotNull(), F.lit(0.0))).otherwise(F.col("z")).alias("z"),
        F.when(same, F.when(F.col("na").isNotNull(), F.lit(1.0))).otherwise(F.col("p")).alias("p"),
    )


def readiness_pairwise_ks(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample KS tests of ready percent between every ordered pair of student groups per measure."""
    return ks_two_sample(_percent_samples(spark, root), ["Measure"], "StudentGroup", "Percent")


# ---------------------------------------------------------------- regression


def ols_rows(spark: SparkSession, root: str) -> DataFrame:
    """Race-group rows of flag measures with value 'Y' and a ready percent, plus num_year."""
    rows = flag_rows(cleaned_panel(spark, root)).where(
        (F.col("StudentGroup") != ALL_STUDENTS) & F.col("Percent").isNotNull()
    )
    return rows.withColumn("num_year", num_year())


def _fit(spark: SparkSession, rows: DataFrame, with_year: bool):
    levels = {"StudentGroup": sorted_levels(rows, "StudentGroup")}
    terms, design = design_columns(levels, ["num_year"] if with_year else [])
    return ols_fit(rows, "Percent", terms, design)


def readiness_ols(spark: SparkSession, root: str) -> DataFrame:
    """Percent on student-group indicators and num_year: coefficient table and fit statistics."""
    rows = ols_rows(spark, root).cache()
    try:
        table = ols_table(spark, _fit(spark, rows, True))
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        table,
        "term string, estimate double, std_error double, t double, p double, ci_low double, ci_high double, "
        "n bigint, r2 double, adj_r2 double, f_stat double, f_p double, aic double, bic double",
    )


def readiness_nested_anova(spark: SparkSession, root: str) -> DataFrame:
    """F test of adding num_year to the student-group model of ready percent."""
    rows = ols_rows(spark, root).cache()
    try:
        res = nested_f_test(spark, _fit(spark, rows, False), _fit(spark, rows, True))
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        pd.DataFrame([res]),
        "rss_small double, rss_big double, df_small bigint, df_big bigint, df_diff bigint, F double, p double",
    )


RESIDUAL_ORDER = ["schoolyear", "Measure", "StudentGroup", "Percent", "Numerator", "Denominator"]


def readiness_residual_diagnostics(spark: SparkSession, root: str, lags: int = 20) -> DataFrame:
    """Residual series, normal QQ points with their line, and autocorrelation to lag 20."""
    rows = ols_rows(spark, root)
    fit = _fit(spark, rows, True)
    resid = rows.select(
        *RESIDUAL_ORDER, fit.fitted().alias("fitted"), (F.col("Percent") - fit.fitted()).alias("resid")
    )
    ordered = rank_within(resid.withColumn("_g", F.lit(0)), ["_g"], RESIDUAL_ORDER)
    ordered = ordered.withColumn("i", F.col("pos") + 1)
    series = ordered.select(F.lit("series").alias("kind"), "i", F.col("fitted").alias("x"), F.col("resid").alias("y"))
    n = resid.agg(F.count(F.lit(1)).alias("n"))
    by_size = rank_within(resid.withColumn("_g", F.lit(0)), ["_g"], "resid").crossJoin(F.broadcast(n))
    qq = by_size.select(
        F.lit("qq").alias("kind"), (F.col("pos") + 1).alias("i"),
        normal_quantile((F.col("pos") + 1) / (F.col("n") + 1)).alias("x"), F.col("resid").alias("y"),
    )
    line = qq.agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("icpt"))
    qq_line = line.select(F.explode(F.array(
        F.struct(F.lit(0).cast("bigint").alias("i"), F.col("slope").alias("y")),
        F.struct(F.lit(1).cast("bigint").alias("i"), F.col("icpt").alias("y")),
    )).alias("s")).select(F.lit("qq_line").alias("kind"), "s.i", F.lit(None).cast("double").alias("x"), "s.y")
    acf = autocorrelation(ordered.select("i", "resid"), "i", "resid", lags).select(
        F.lit("acf").alias("kind"), F.col("lag").cast("bigint").alias("i"), F.lit(None).cast("double").alias("x"),
        F.col("r").alias("y"),
    )
    return series.unionByName(qq).unionByName(qq_line).unionByName(acf)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``readiness``; each states what the job
# of the same name returns, and the tests compare the two.

CLEANED_PANEL_SQL = """
SELECT DISTINCT schoolyear, file_name, OrganizationLevel, StudentGroupType, StudentGroup, Domain, Measure,
       MeasureValue, DevelopmentLevel, Numerator, Denominator, Percent, Suppress
FROM readiness
WHERE OrganizationLevel = 'State' AND StudentGroupType IN ('All', 'FederalRaceEthnicity')
  AND Domain IN ('Cognitive', 'Math', 'Literacy', 'SocialEmotional')
"""

_CP = f"cp AS ({CLEANED_PANEL_SQL})"
_FLAGS = "fr AS (SELECT * FROM cp WHERE suffix(Measure, 'ReadinessFlag') AND MeasureValue = 'Y')"

READINESS_PANEL_INGEST_SQL = CLEANED_PANEL_SQL

READINESS_YEAR_CODES_SQL = f"""
WITH {_CP}
SELECT 'year' AS kind, schoolyear AS value, CAST(CAST(substr(schoolyear, 1, 4) AS INTEGER) - 2011 AS INTEGER) AS code,
       CAST(dense_rank() OVER (ORDER BY schoolyear) - 1 AS INTEGER) AS first_seen
FROM (SELECT DISTINCT schoolyear FROM cp)
UNION ALL
SELECT 'level', MeasureValue,
       CAST(CASE MeasureValue WHEN '0-2 year olds' THEN 1 WHEN 'orange' THEN 1 WHEN '2-year olds' THEN 2
            WHEN 'Yellow' THEN 2 WHEN '3-year olds' THEN 3 WHEN 'Green' THEN 3 WHEN '4-year olds' THEN 4
            WHEN 'Blue' THEN 4 ELSE 5 END AS INTEGER), CAST(NULL AS INTEGER)
FROM (SELECT DISTINCT MeasureValue FROM cp WHERE suffix(Measure, 'DevelopmentLevel') AND MeasureValue IS NOT NULL)
"""

READINESS_LEVEL_SHARES_SQL = f"""
WITH {_CP},
ranked AS (
  SELECT schoolyear, Domain, Numerator,
         CASE WHEN MeasureValue IN ('0-2 year olds', 'orange') THEN 1 WHEN MeasureValue IN ('2-year olds', 'Yellow') THEN 2
              WHEN MeasureValue IN ('3-year olds', 'Green') THEN 3 WHEN MeasureValue IN ('4-year olds', 'Blue') THEN 4 ELSE 5 END AS level_rank
  FROM cp WHERE StudentGroup = 'All Students' AND suffix(Measure, 'DevelopmentLevel') AND MeasureValue IS NOT NULL
),
c AS (SELECT schoolyear, Domain, level_rank, coalesce(sum(Numerator), 0) AS children FROM ranked GROUP BY ALL)
SELECT a.schoolyear, a.Domain, a.level_rank, CAST(a.children AS BIGINT) AS children, a.children / nullif(sum(b.children), 0) AS share,
       sum(b.children) FILTER (b.level_rank <= a.level_rank) / nullif(sum(b.children), 0) AS share_at_or_below,
       sum(b.level_rank * b.children) / nullif(sum(b.children), 0) AS mean_rank
FROM c a JOIN c b ON a.schoolyear = b.schoolyear AND a.Domain = b.Domain
GROUP BY a.schoolyear, a.Domain, a.level_rank, a.children
"""

READINESS_GROUP_MEANS_SQL = f"""
WITH {_CP}
""" + "\nUNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS level, avg(Percent) AS mean_percent, "
    f"CAST(count(*) AS BIGINT) AS rows FROM cp WHERE {d} IS NOT NULL GROUP BY {d}"
    for d in GROUP_MEAN_DIMENSIONS
)

READINESS_DESCRIBE_SQL = f"""
WITH {_CP}
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM cp"
    for c in NUMERIC
)

_TEXT_COLUMNS = ["schoolyear", "file_name", "OrganizationLevel", "OrganizationName", "CountyName",
                 "StudentGroupType", "StudentGroup", "Domain", "Measure", "MeasureValue", "DevelopmentLevel"]

READINESS_DISTINCT_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM readiness GROUP BY {c}"
    for c in _TEXT_COLUMNS
)

READINESS_CORR_MATRIX_SQL = f"""
WITH {_CP}
""" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 THEN "
    f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END END AS r, "
    f"CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n FROM cp"
    for a in ["Numerator", "Denominator", "Percent"] for b in ["Numerator", "Denominator", "Percent"]
)

READINESS_TREND_SERIES_SQL = f"""
WITH {_CP}, {_FLAGS},
g AS (SELECT StudentGroupType, Measure, schoolyear, count(*) AS n, avg(Percent) AS mean, stddev_samp(Percent) AS s
      FROM fr WHERE Percent IS NOT NULL GROUP BY ALL)
SELECT StudentGroupType, Measure, schoolyear, CAST(CAST(substr(schoolyear, 1, 4) AS INTEGER) - 2011 AS INTEGER) AS num_year,
       CAST(n AS BIGINT) AS n, mean,
       CASE WHEN n >= 2 THEN mean - 1.959964 * s / sqrt(n) END AS lo,
       CASE WHEN n >= 2 THEN mean + 1.959964 * s / sqrt(n) END AS hi
FROM g
"""

READINESS_DENSITY_HISTOGRAM_SQL = f"""
WITH {_CP}, {_FLAGS},
v AS (SELECT Measure, StudentGroup, Percent FROM fr WHERE Percent IS NOT NULL),
s AS (SELECT Measure, StudentGroup, count(*) AS n, min(Percent) AS a, max(Percent) AS b,
             CASE WHEN max(Percent) > min(Percent) THEN (max(Percent) - min(Percent)) / 20 ELSE 1.0 END AS w
      FROM v GROUP BY ALL),
c AS (SELECT v.Measure, v.StudentGroup, least(CAST(floor((Percent - a) / w) AS BIGINT) + 1, 20) AS bin, count(*) AS cnt
      FROM v JOIN s USING (Measure, StudentGroup) GROUP BY ALL),
g AS (SELECT Measure, StudentGroup, n, a, w, bin FROM s, range(1, 21) AS r(bin))
SELECT g.Measure, g.StudentGroup, CAST(g.bin AS INTEGER) AS bin, a + (g.bin - 1) * w AS lo, a + g.bin * w AS hi,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count, coalesce(cnt, 0) / (n * w) AS density
FROM g LEFT JOIN c ON g.Measure = c.Measure AND g.StudentGroup = c.StudentGroup AND g.bin = c.bin
"""

READINESS_KERNEL_DENSITY_SQL = f"""
WITH {_CP}, {_FLAGS},
v AS (SELECT Measure, StudentGroup, Percent FROM fr WHERE Percent IS NOT NULL),
s AS (SELECT Measure, StudentGroup, count(*) AS n, stddev_samp(Percent) * pow(count(*), -0.2) AS h,
             min(Percent) AS a, max(Percent) AS b FROM v GROUP BY ALL
      HAVING count(*) >= 2 AND stddev_samp(Percent) > 0),
g AS (SELECT Measure, StudentGroup, n, h, i, (a - 3 * h) + i * ((b - a + 6 * h) / 199) AS x
      FROM s, range(0, 200) AS r(i))
SELECT g.Measure, g.StudentGroup, CAST(i AS INTEGER) AS i, x,
       sum(exp(-((x - Percent) / h) * ((x - Percent) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density, h
FROM g JOIN v ON g.Measure = v.Measure AND g.StudentGroup = v.StudentGroup
GROUP BY g.Measure, g.StudentGroup, i, x, n, h
"""

READINESS_CONTINGENCY_TABLE_SQL = f"""
WITH {_CP}, {_FLAGS}
SELECT schoolyear,
""" + ",\n".join(
    f"CAST(coalesce(sum(Numerator) FILTER (WHERE Measure = '{m}'), 0) AS BIGINT) AS {m}" for m in FLAG_MEASURES
) + """
FROM fr WHERE StudentGroup = 'All Students' GROUP BY schoolyear
"""
