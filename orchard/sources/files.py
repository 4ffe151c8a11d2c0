"""File sinks and sources: JSON reports, delimited text, whole-text corpora."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.session import is_dir, list_names


def save_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small result (a report of one or a few rows) as JSON, NULL fields kept.

    The rows are computed once: the report is collected (it is bounded by
    construction, one row per statistic), written, and returned as a local
    DataFrame with the same schema, so callers do not recompute the job.
    """
    spark = df.sparkSession
    rows = df.collect()
    local = spark.createDataFrame(rows, df.schema)
    local.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return local


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write with a header; fields holding the separator, quotes or newlines are quoted.

    NULL is an empty unquoted field and the empty string a quoted one, so both
    read back as they were. Leading and trailing spaces are kept.
    """
    (
        df.write.mode(mode)
        .partitionBy(*partition_by)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a headered delimited file by a declared schema (the inverse of ``write_delimited``)."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _deliveries(spark: SparkSession, path: str) -> list[str]:
    return [name for name in sorted(list_names(spark, path)) if name[0] not in "._"]


def _delivery(in_folder: bool) -> Column:
    """Name of the delivered file that a row comes from.

    A delivery may be one file or a folder of parts, as Spark writes it; of a folder named column=value,
    the value is the name.
    """
    def decoded(col: Column) -> Column:
        return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))

    name = decoded(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2 if in_folder else -1))
    return F.when(name.contains("="), decoded(F.substring_index(name, "=", -1))).otherwise(name) if in_folder else name


def read_deliveries(spark: SparkSession, path: str, schema: T.StructType, file_column: str = "file_name",
                    renamed: dict[str, str] | None = None) -> DataFrame:
    """All rows of the headered CSV files under ``path``, by one declared schema, with the name of each row's file.

    Files may order their columns differently, lack some (NULL) or have others (left out); ``renamed`` maps
    names that some files use to those of the schema. Files with the same header are read together. A value
    that does not fit its declared type stops the job.
    """
    fields = {f.name: f for f in schema.fields if f.name != file_column}
    layouts: dict[tuple, list[str]] = {}
    for name in _deliveries(spark, path):
        header = spark.read.option("header", "true").option("escape", '"').csv(f"{path}/{name}").columns
        if header:
            layouts.setdefault((is_dir(spark, f"{path}/{name}"), *header), []).append(f"{path}/{name}")
    rows = spark.createDataFrame([], schema)
    for (in_folder, *header), files in layouts.items():
        names = [(renamed or {}).get(h, h) for h in header]
        layout = T.StructType([T.StructField(n, fields[n].dataType if n in fields else T.StringType()) for n in names])
        read = read_delimited(spark, files, layout).withColumn(file_column, _delivery(in_folder))
        rows = rows.unionByName(read.select(*[f.name for f in schema.fields if f.name in read.columns]), allowMissingColumns=True)
    return rows


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per text file under ``path``: (file_name, text) with CRLF turned into LF."""
    rows = spark.createDataFrame([], "file_name string, text string")
    for in_folder in (False, True):
        files = [f"{path}/{n}" for n in _deliveries(spark, path) if is_dir(spark, f"{path}/{n}") == in_folder]
        if files:
            raw = spark.read.text(files, wholetext=True)
            rows = rows.unionByName(raw.select(_delivery(in_folder).alias("file_name"), F.regexp_replace("value", "\r\n", "\n").alias("text")))
    return rows


def convert_delimiter(spark: SparkSession, src: str, dst: str, schema: T.StructType, sep_in: str = ",",
                      sep_out: str = "\t") -> None:
    """Re-write a headered delimited file with another separator, quote-aware and value-preserving."""
    write_delimited(read_delimited(spark, src, schema, sep_in), dst, sep_out)
