"""Feature engineering: encodings, scalers, quantile-normal scores, folds and oversampling.

Scalers are fitted on training rows only, as one aggregate, and applied to
all rows through a broadcast one-row table of statistics. Level discovery
for one-hot and dummy columns is an eager, bounded step (one entry per
level), since the output schema depends on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.columns import keyed_hash_order, keyed_uniform, normal_quantile
from orchard.operators.profile import prefix_sum, rank_within
from orchard.operators.relational import salted_join

MAX_LEVELS = 10_000


def levels_of(df: DataFrame, col: str, numeric: bool = False) -> list:
    """Distinct non-null values of a column, sorted (numerically or by code point)."""
    vals = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().limit(MAX_LEVELS + 1).collect()]
    if len(vals) > MAX_LEVELS:
        raise ValueError(f"{col} has more than {MAX_LEVELS} levels; not a categorical column")
    if numeric:
        return sorted(vals)
    return sorted(vals, key=lambda s: [ord(ch) for ch in str(s)])


def label_encode(df: DataFrame, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """0..k-1 in the sort order of each column's own type (so team 10 follows 9)."""
    out = df
    for c in cols:
        codes = df.select(c).where(F.col(c).isNotNull()).distinct().select(
            c, (F.dense_rank().over(Window.orderBy(c)) - 1).cast("int").alias(f"{c}{suffix}")
        )
        out = out.join(F.broadcast(codes), c, "left")
    return out


def indicator_columns(df: DataFrame, cols: Sequence[str], numeric: Sequence[str] = (),
                      sep: str = "_") -> list[Column]:
    """One 0.0/1.0 column per (attribute, level), attribute by attribute, levels sorted."""
    out = []
    for c in cols:
        for v in levels_of(df, c, numeric=c in numeric):
            out.append(F.col(c).eqNullSafe(F.lit(v)).cast("double").alias(f"{c}{sep}{v}"))
    return out


def frequency_index(df: DataFrame, col: str) -> DataFrame:
    """(value, rows, idx): most frequent first, ties by code point order of the value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.col(col))
    return counts.select(col, "rows", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def fit_moments(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and population std of each column over ``train``."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    return train.agg(*aggs)


def standardize_long(df: DataFrame, train: DataFrame, key: str, cols: Sequence[str],
                     name: str = "attribute") -> DataFrame:
    """(key, name, z) with z = (x - m) / s from training moments, 0 when s = 0."""
    stats = F.broadcast(fit_moments(train, cols))
    joined = df.select(key, *cols).crossJoin(stats)
    zs = [F.struct(F.lit(c).alias(name),
                   F.when(F.col(f"{c}__s") > 0, (F.col(c) - F.col(f"{c}__m")) / F.col(f"{c}__s"))
                   .otherwise(F.lit(0.0)).alias("z")) for c in cols]
    return joined.select(key, F.explode(F.array(*zs)).alias("_s")).select(key, f"_s.{name}", "_s.z")


def standardize_wide(df: DataFrame, train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by its training-standardised value (0 when the training std is 0)."""
    stats = F.broadcast(fit_moments(train, cols))
    joined = df.crossJoin(stats)
    others = [c for c in df.columns if c not in cols]
    return joined.select(*others, *[
        F.when(F.col(f"{c}__s") > 0, (F.col(c) - F.col(f"{c}__m")) / F.col(f"{c}__s")).otherwise(F.lit(0.0)).alias(c)
        for c in cols
    ])


def minmax_long(df: DataFrame, train: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """(key, column_name, scaled) with (x - lo) / (hi - lo) from training rows; 0 when hi = lo."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    stats = F.broadcast(train.agg(*aggs))
    joined = df.select(key, *cols).crossJoin(stats)
    vals = [F.struct(F.lit(c).alias("column_name"),
                     F.when(F.col(f"{c}__hi") > F.col(f"{c}__lo"),
                            (F.col(c) - F.col(f"{c}__lo")) / (F.col(f"{c}__hi") - F.col(f"{c}__lo")))
                     .otherwise(F.lit(0.0)).alias("scaled")) for c in cols]
    return joined.select(key, F.explode(F.array(*vals)).alias("_s")).select(key, "_s.column_name", "_s.scaled")


def quantile_normal_long(df: DataFrame, train: DataFrame, key: str, cols: Sequence[str],
                         clip: float = 1e-7) -> DataFrame:
    """(key, attribute, value, z): z = normal quantile of the training mid-rank CDF at x.

    F(x) = (training values below x + half those equal to x) / training rows,
    computed exactly. Scores belong to values, not rows: distinct values are
    ranked with their training counts and the scores joined back to the rows,
    those of a very common value spread over several tasks.
    """
    def values(rows: DataFrame, *keep: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("value")) for c in cols])
        return rows.select(*keep, F.explode(pairs).alias("_s")).select(*keep, "_s.attribute", "_s.value")

    long = values(df, key)
    counts = values(train).withColumn("_w", F.lit(1)).unionByName(long.select("attribute", "value").withColumn("_w", F.lit(0)))
    levels = counts.where(F.col("value").isNotNull()).groupBy("attribute", "value").agg(F.sum("_w").alias("_w"))
    ranked = prefix_sum(levels, ["attribute"], "value", "_w")
    sizes = ranked.groupBy("attribute").agg(F.sum("_w").alias("_n"))  # one row for each of ``cols``
    p = F.least(F.greatest((F.col("cum_before") + F.col("_w") * 0.5) / F.col("_n"), F.lit(clip)), F.lit(1.0 - clip))
    scores = ranked.join(F.broadcast(sizes), "attribute").select("attribute", "value", normal_quantile(p).alias("z"))
    known = salted_join(long.where(F.col("value").isNotNull()), scores, ["attribute", "value"])
    nulls = long.where(F.col("value").isNull()).withColumn("z", F.lit(None).cast("double"))
    return known.select(key, "attribute", "value", "z").unionByName(nulls)


def kfold_assign(df: DataFrame, key: str, k: int = 10, repeats: int = 1, seed: int = 0) -> DataFrame:
    """(key, repeat, fold): per repeat, rows in keyed-random order dealt round-robin into k folds.

    Fold sizes differ by at most one; the same seed gives the same folds
    regardless of partitioning.
    """
    out = None
    for r in range(repeats):
        shuffled = df.select(key).withColumn("_u", keyed_hash_order(f"{seed}:{r}", F.col(key)))
        ranked = rank_within(shuffled.withColumn("_g", F.lit(0)), ["_g"], ["_u", key])
        part = ranked.select(key, F.lit(r).cast("int").alias("repeat"), (F.col("pos") % k).cast("int").alias("fold"))
        out = part if out is None else out.unionByName(part)
    return out


def random_oversample(train: DataFrame, key: str, label: str, seed: int = 0) -> DataFrame:
    """Every training row with copy 0, plus draws with replacement that fill smaller classes.

    Rows of each class get a dense index (distributed rank); draw j of class c
    picks index floor(u * n_c) with the keyed uniform of (seed, c, j), and
    is numbered copy j + 1.
    """
    spark = train.sparkSession
    sizes = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    largest = max(sizes.values())
    indexed = rank_within(train.select(key, label), [label], key)
    out = train.select(key, label, F.lit(0).alias("copy"))
    for cls, n in sorted(sizes.items()):
        need = largest - n
        if need <= 0:
            continue
        draws = spark.range(0, need).select(
            F.lit(cls).alias(label), (F.col("id") + 1).cast("int").alias("copy"),
            F.floor(keyed_uniform(f"{seed}:{cls}", F.col("id")) * n).cast("long").alias("pos"),
        )
        picked = draws.join(indexed, [label, "pos"]).select(key, label, "copy")
        out = out.unionByName(picked)
    return out
