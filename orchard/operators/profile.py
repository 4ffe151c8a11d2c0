"""Profiling: summaries, null profiles, exact and approximate quantiles, correlation.

Every summary is one aggregate over one scan. Exact quantiles never gather a
column into one task: equal values are counted first, the (value, count) pairs
are range-partitioned, and a small table of offsets turns each partition's own
running sums into ranks over all rows (``prefix_sum``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import is_missing
from orchard.operators.relational import salted_join
from orchard.session import cut_lineage

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` to (name, value) as doubles, NaN turned into NULL."""
    ids: list[str] = []
    casted = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    return casted.unpivot(ids, list(cols), name, value)


def rank_within(df: DataFrame, group: Sequence[str], order: str | Sequence[str],
                partitions: int | None = None) -> DataFrame:
    """Add ``pos``: the zero-based rank of each row by ``order`` (one or more columns) inside its ``group``.

    ``order`` should tell rows apart: rows equal in it meet in one partition and receive consecutive ranks
    in an arbitrary order.
    """
    return prefix_sum(df.withColumn("_one", F.lit(1).cast("long")), group, order, "_one", partitions).withColumnRenamed("cum_before", "pos").drop("_one")


def exact_quantiles(
    long_df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float]
) -> DataFrame:
    """Quantiles with linear interpolation at zero-based position q * (n - 1).

    ``long_df`` holds (group..., value); NULL values are skipped. Returns one
    row per group and probability: (group..., p, quantile). Equal values are
    counted where they lie; only (value, count) pairs are sorted, so a column
    that is mostly one value costs no more than any other.
    """
    counted = long_df.where(F.col(value).isNotNull()).groupBy(F.struct(*group).alias("_k"), F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_sum(counted, ["_k"], "_v", "_n")
    rows = salted_join(ranked, ranked.groupBy("_k").agg(F.sum("_n").alias("_total")), ["_k"])
    wanted = F.transform(F.array(*[F.lit(float(p)) for p in probs]), lambda p: F.struct(p.alias("p"), (p * (F.col("_total") - 1)).alias("at")))

    def holds(position: Column) -> Column:
        return (position >= F.col("cum_before")) & (position < F.col("cum_before") + F.col("_n"))

    hits = rows.withColumn("_w", F.explode(F.filter(wanted, lambda w: holds(F.floor(w["at"])) | holds(F.ceil(w["at"])))))
    below, above = F.max(F.when(holds(F.floor("_w.at")), F.col("_v"))), F.max(F.when(holds(F.ceil("_w.at")), F.col("_v")))
    at = F.max("_w.at")
    found = hits.groupBy("_k", F.col("_w.p").alias("p")).agg((below + (at - F.floor(at)) * (above - below)).alias("quantile"))
    return found.select("_k.*", "p", "quantile")


def describe(df: DataFrame, cols: Sequence[str], name: str = "column_name", with_nulls: bool = True) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75 (interpolated), max and nulls per column.

    One aggregate pass for the moments and one distributed rank for the
    quartiles; the result has one row per column.
    """
    long = long_values(df, cols, name, "value")
    moments = long.groupBy(name).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )
    q = exact_quantiles(long, [name], "value", [0.25, 0.5, 0.75])
    wide = q.groupBy(name).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(a) for p, a in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]
    )
    out = moments.join(wide, name, "left").select(
        name, "count", "mean", "std", "min", "q25", "q50", "q75", "max", "nulls"
    )
    if not with_nulls:
        out = out.drop("nulls")
    order = {c: i for i, c in enumerate(cols)}
    key = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    return out.orderBy(key[F.col(name)])


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: missing count (NaN counts for floating columns), percent to 2 places, flag."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(F.col(f"`{c}`"), types[c])).alias(c) for c in df.columns
    ]
    wide = df.agg(*aggs)
    long = wide.unpivot(["_rows"], list(df.columns), "column_name", "missing")
    out = long.select(
        *([F.lit(table_name).alias("table_name")] if table_name is not None else []),
        "column_name",
        F.col("missing").cast("bigint").alias("missing"),
        F.bround(F.try_divide(F.col("missing") * 100.0, F.col("_rows")), 2).alias("percent"),
        (F.col("missing") > 0).alias("any_missing"),
    )
    return out


def pearson(x: str, y: str):
    """Pearson r over rows where both are present; NULL when undefined (constant or n < 2)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xx = F.when(both, F.col(x).cast("double"))
    yy = F.when(both, F.col(y).cast("double"))
    return F.try_divide(F.regr_sxy(yy, xx), F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx)))


def corr_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """r and n for every ordered pair of ``cols`` (self pairs included), in one aggregate."""
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 pearson(a, b).alias("r"), F.count_if(both).alias("n")).alias(f"{a}|{b}"))
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[F.col(f"`{a}|{b}`") for a in cols for b in cols])).alias("s")).select(
        F.col("s.col_a").alias("col_a"), F.col("s.col_b").alias("col_b"),
        F.when(F.col("s.n") >= 2, F.col("s.r")).alias("r"), F.col("s.n").cast("bigint").alias("n"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-missing value, most frequent first (ties by value)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().orderBy(F.desc("count"), col)


def summary_row(df: DataFrame, measures: Sequence[str], total_name: str = "count_total") -> DataFrame:
    """One row: row count, then mean_, variance_ (sample) and numNulls_ of each measure."""
    aggs = [F.count(F.lit(1)).alias(total_name)]
    for m in measures:
        aggs += [
            F.avg(m).alias(f"mean_{m}"),
            F.var_samp(m).alias(f"variance_{m}"),
            F.count_if(F.col(m).isNull()).alias(f"numNulls_{m}"),
        ]
    return df.agg(*aggs)


def prefix_sum(df: DataFrame, group: Sequence[str], order: str | Sequence[str], value: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``cum_before``: the sum of ``value`` over rows earlier by ``order`` inside ``group``.

    Distributed: rows are range-partitioned by (group, order), each partition
    keeps its own running sums, and a group that spans partitions adds the
    totals of its earlier ones. There are fewer such offsets than partitions.
    The partitioned rows are checkpointed once, so this step is eager.
    """
    group = list(group)
    order = [order] if isinstance(order, str) else list(order)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Materialised once: a second run of the range shuffle could sample other bounds.
    ranged = cut_lineage(df.repartitionByRange(n_parts, *group, *order).withColumn("_pid", F.spark_partition_id()))
    earlier = (Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(*earlier)), F.lit(0)))
    totals = ranged.groupBy(F.struct(*group).alias("_key"), F.col("_pid").alias("_opid")).agg(F.sum(value).alias("_tot"))
    offsets = totals.withColumn("_off", F.sum("_tot").over(Window.partitionBy("_key").orderBy("_opid").rowsBetween(*earlier))).where("_off is not null")
    joined = local.join(F.broadcast(offsets.drop("_tot")), (F.col("_pid") == F.col("_opid")) & (F.struct(*group) == F.col("_key")), "left")
    return joined.select(*df.columns, (F.coalesce("_off", F.lit(0)) + F.col("_local")).alias("cum_before"))
