"""Joins and set operations that stay safe when one key holds much of the data.

Hot keys (one product with a tenth of all reviews, one id named by many
lists) would put a large share of a join into one task. ``salted_join``
finds the hot keys with a pre-aggregated count, spreads their fact rows over
sub-keys, more of them the hotter the key, and replicates only the matching
dimension rows. The list
of hot keys is capped, so its broadcast has a fixed bound; keys past the
cap simply join unsalted, which is still exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "_orchard_salt"
_HOT = "_orchard_hot"


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int, max_keys: int = 1000) -> DataFrame:
    """(keys, count): keys with at least ``min_rows`` rows, at most ``max_keys`` of them (largest first)."""
    return (
        df.where(F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .count()
        .where(F.col("count") >= min_rows)
        .orderBy(F.desc("count"), *keys)
        .limit(max_keys)
    )


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int | None = None,
    min_hot_rows: int = 200_000,
    max_hot_keys: int = 1000,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join a large, possibly skewed ``fact`` to ``dim`` on ``on``.

    ``how`` is ``inner`` or ``left`` (fact rows kept). Fact rows of a hot key
    go to one of ``salts`` sub-keys (by default as many as leave about
    ``min_hot_rows`` rows in each) chosen by a hash of ``salt_by`` columns (all
    fact columns by default), so retried tasks choose the same one.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    on = list(on)
    found = hot_keys(fact, on, min_hot_rows, max_hot_keys)
    split = F.lit(salts) if salts else F.ceil(F.col("count") / min_hot_rows) + 1
    hot = F.broadcast(found.select(*on, split.cast("int").alias(_HOT)))
    salt_cols = list(salt_by) if salt_by else [c for c in fact.columns]
    fact_s = fact.join(hot, on, "left").withColumn(
        _SALT,
        F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.col(_HOT)).cast("int"), F.lit(0)),
    ).drop(_HOT)
    dim_s = dim.join(hot, on, "left").withColumn(
        _SALT,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_HOT) - 1, F.lit(0)))),
    ).drop(_HOT)
    return fact_s.join(dim_s, on + [_SALT], how).drop(_SALT)


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key equals no key of ``right`` (NULL keys kept by the caller's choice)."""
    r = right.select(F.col(right_key).alias("_orchard_k")).distinct()
    return left.join(r, F.col(left_key) == F.col("_orchard_k"), "left_anti")


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows equal in ``keys`` are exact copies.

    Cheaper than a whole-row distinct, and works with map columns, which
    Spark cannot compare.
    """
    return df.dropDuplicates(list(keys))


def ordered_pairs(groups: DataFrame, col: str, mode: str = "all", by: Sequence[str] = ()) -> DataFrame:
    """Pairs of distinct values of ``col`` (per ``by`` stratum).

    ``mode='all'`` gives every ordered pair including self pairs,
    ``mode='lt'`` each unordered pair once (a < b). Callers pass the distinct
    levels of a bounded grouping column (years, student groups), never rows.
    """
    by = list(by)
    a = groups.select(*by, F.col(col).alias(f"{col}_a")).distinct()
    b = groups.select(*by, F.col(col).alias(f"{col}_b")).distinct()
    cond: Column | None = None
    for k in by:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    if mode == "lt":
        lt = F.col(f"{col}_a") < F.col(f"{col}_b")
        cond = lt if cond is None else cond & lt
    elif mode != "all":
        raise ValueError("mode is 'all' or 'lt'")
    if cond is None:
        joined = a.crossJoin(b)
    else:
        joined = a.join(b, cond, "inner")
    return joined.select(*[a[k] for k in by], f"{col}_a", f"{col}_b")
