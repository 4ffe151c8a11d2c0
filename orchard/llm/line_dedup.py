"""Removal of boilerplate lines: the same line on many different sites.

A HyperLogLog sketch of the sites of every line is merged by aggregation, so a line that a third of
all documents share costs no more than any other. Lines whose estimate lies near the threshold get an
exact count of distinct sites before anything is removed.

A document that is copied to many sites spreads its lines as well, but then they are nearly all that any text
with them holds. Boilerplate is a small part of most texts that it stands in. Only such lines go, and they go
from every text, however much of it they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A line is boilerplate from this many distinct sites on.
MIN_SITES = 10
#: Shorter lines ("Yes.", "Page 2") recur by chance and stay.
MIN_CHARS = 20
#: Boilerplate stands in texts that on average consist of spread lines up to this share of their characters.
MAX_SHARE = 0.5
#: 32 registers, 4 longs for each line; relative standard error 0.18.
SKETCH_ERROR = 0.2


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def spread_lines(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS) -> DataFrame:
    """(line): 64-bit keys of the lines that stand on at least ``min_sites`` distinct sites.

    Rows without a site or text count for no site. Outer blanks of a line do not matter.
    """
    lines = docs.select(F.col(site).alias("site"), F.explode(_lines(F.col(text))).alias("l")).where(F.length(F.trim("l")) >= min_chars)
    lines = lines.select("site", _line_key(F.col("l")).alias("line"))
    estimates = lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites")).where(F.col("sites") >= min_sites / 2)
    near = F.col("sites") <= 2 * min_sites
    # a line's rows are reduced to its sites before they meet
    exact = (lines.distinct().join(estimates.where(near).select("line"), "line", "left_semi")
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return estimates.where(~near).select("line").unionByName(exact)


def remove_spread_lines(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES,
                        min_chars: int = MIN_CHARS, max_share: float = MAX_SHARE) -> DataFrame:
    """``docs`` with cross-site boilerplate lines taken out of ``text``; all rows and columns stay.

    Null texts stay null, and a text without such lines is unchanged to the byte. A line is judged by all
    different texts that hold it: where spread lines make up more than ``max_share`` of them on average, it
    belongs to a document with copies and stays, for document-level deduplication.
    """
    spread = spread_lines(docs, text, site, min_sites, min_chars)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(F.col(text)).alias("text_key"))
    long = F.filter(_lines(F.col(text)), lambda l: F.length(F.trim(l)) >= min_chars)
    parts = F.array_distinct(F.transform(long, lambda l: F.struct(_line_key(l).alias("line"), F.length(F.trim(l)).alias("size"))))
    held = docs.select(F.xxhash64(F.col(text)).alias("text_key"), F.length(text).alias("chars"), F.explode(parts).alias("part")).select("text_key", "chars", "part.*")
    texts = held.join(spread, "line").groupBy("text_key").agg(F.collect_set(F.struct("line", "size")).alias("parts"), F.max("chars").alias("chars"))
    share = F.aggregate("parts", F.lit(0), lambda total, p: total + p["size"]) / F.col("chars")
    found = texts.select("text_key", share.alias("share"), F.explode("parts.line").alias("line"))
    boilerplate = found.groupBy("line").agg(F.avg("share").alias("share")).where(F.col("share") <= max_share).select("line")
    marked = found.join(boilerplate, "line").groupBy("text_key").agg(F.collect_set("line").alias("spread"))
    joined = keyed.join(marked, "text_key", "left")
    body = F.col(f"doc.`{text}`")
    kept = F.array_join(F.filter(_lines(body), lambda l: (F.length(F.trim(l)) < min_chars) | ~F.array_contains("spread", _line_key(l))), "\n")
    cleaned = F.when(F.col("spread").isNull(), body).otherwise(kept)
    return joined.select(*[(cleaned if c == text else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def cross_site_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the boilerplate lines that many sources share."""
    return remove_spread_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
