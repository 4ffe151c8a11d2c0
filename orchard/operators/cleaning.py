"""Small table-level operators: renames, coding, shape, unions, splits, first rows.

Each is a thin composition of native DataFrame operations meant to be used
with ``DataFrame.transform``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.columns import keyed_uniform

_NAME_JUNK = re.compile(r"[\s()/]")


def clean_column_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Apply explicit renames, then strip spaces, '(', ')' and '/' from every name.

    Raises when two columns would end up with the same name.
    """
    renames = renames or {}
    new = [_NAME_JUNK.sub("", renames.get(c, c)) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide after cleaning: {new}")
    return df.toDF(*new)


def first_seen_index(df: DataFrame, col: str, order_by: str, out: str | None = None) -> DataFrame:
    """Zero-based code of each value in order of its first appearance by ``order_by``.

    The dictionary has one row per distinct value (a categorical's levels), so
    numbering it with an unpartitioned window touches only that small table.
    """
    out = out or f"{col}_code"
    first = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(order_by).alias("_first"))
    codes = first.select(col, (F.row_number().over(Window.orderBy("_first", col)) - 1).cast("int").alias(out))
    return df.join(F.broadcast(codes), col, "left")


def table_shape(df: DataFrame, predicate=None) -> DataFrame:
    """One row: rows, columns and (optionally) rows matching ``predicate``."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns")]
    if predicate is not None:
        aggs.append(F.count_if(predicate).alias("matching"))
    return df.agg(*aggs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns absent from a part become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def train_test_split(df: DataFrame, key: str, test_fraction: float, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Unstratified split by the keyed uniform of each row's key: reproducible under any partitioning."""
    u = keyed_uniform(seed, F.col(key))
    return df.where(u >= test_fraction), df.where(u < test_fraction)


def first_rows(df: DataFrame, order_by: Sequence[str], by: Sequence[str] = (), n: int = 1) -> DataFrame:
    """First n rows overall (a top-n), or the first n rows of each group of ``by``."""
    if not by:
        return df.orderBy(*order_by).limit(n)
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
