"""From raw documents to a training corpus: five stages, each written as Parquet before the next reads it.

A stage takes (spark, docs, data folder) and decides on whole documents or lines; all but the last
return the columns of ``documents``. A stopped run loses at most the stage that it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.decontamination import mark_leaks
from orchard.llm.line_dedup import remove_spread_lines
from orchard.llm.mixing import mix_sources
from orchard.llm.quality import score_quality, trusted_documents
from orchard.llm.similar_texts import keep_one_of_each_group
from orchard.session import output_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    return score_quality(docs, trusted_documents(spark, sf_dir)).where("keep").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share; ``n_chars`` follows the text."""
    return remove_spread_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each_group(docs, 5, 80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return mark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("size(leaks) = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions to train on, with the pass and block in which each is read."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made from the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_dir(spark, f"corpus-{name.replace(' ', '-')}", sf_dir)
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
