"""Intermediate tables of a job, written once and read by column."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint_dir

#: Keys sent whole to every executor, at most about 100 MB there.
MAX_SENT_KEYS = 4_000_000

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared checkpoint folder, and read from there.

    Like a checkpoint this ends the lineage and survives lost executors, but ``df`` is computed only
    once, later steps read only the columns they use, and its shuffle files go as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid4().hex}"
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key``, a number, is in ``keys``. Up to ``MAX_SENT_KEYS`` keys travel to wide rows, beyond that both are shuffled."""
    found = keys.select(key).dropna().distinct()
    few = found.limit(MAX_SENT_KEYS + 1).count() <= MAX_SENT_KEYS
    return rows.join(F.broadcast(found) if few else found, key, "left_semi")
