"""Temperature mixing of sources, realised as whole passes and block permutations.

Source shares p become weights p^a / sum p^a. The exponent a starts at the sources' own mix (1) and is
lowered by bisection until the mix has the wanted entropy, but never so far that a source repeats more
than ``max_repeats`` times as often as the least repeated one, which is read once. Every document is
thus kept. A source read r times gives floor(r) whole passes and, of one more pass, the first blocks
of a permutation until the token budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.session import cut_lineage

#: Share of the largest possible entropy (all sources equal) to aim for.
TARGET_ENTROPY = 0.98
#: Most passes over any source.
MAX_REPEATS = 2.0
#: A source is permuted as 2^10 blocks of 2^10 parts each, so the budget is met to a millionth of the source.
_BLOCK_BITS = 10
SEED = 17
#: The plan, one row for each source, is sent to every task up to this many sources.
MAX_SENT_SOURCES = 500_000


def _tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def exponent(shares: DataFrame, target_entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS) -> float:
    """Exponent in [0, 1] for sources with positive column ``share``; each step is one small aggregation over the sources."""
    n, low, high = shares.agg(F.count("*"), F.min("share"), F.max("share")).first()
    if n < 2 or low == high:
        return 1.0
    floor = max(0.0, 1 - math.log(max_repeats) / math.log(high / low))

    def entropies(exponents: list[float]) -> list[float]:
        w = [F.pow("share", F.lit(a)) for a in exponents]
        sums = shares.agg(*[F.sum(x).alias(f"s{i}") for i, x in enumerate(w)], *[F.sum(x * F.log(x)).alias(f"l{i}") for i, x in enumerate(w)]).first()
        return [math.log(sums[f"s{i}"]) - sums[f"l{i}"] / sums[f"s{i}"] for i in range(len(w))]

    lo, hi, goal = floor, 1.0, target_entropy * math.log(n)
    for _ in range(3):  # 15 exponents at a time: each round does four bisections
        grid = [lo + (hi - lo) * k / 16 for k in range(17)]
        reached = [a for a, h in zip(grid, entropies(grid), strict=True) if h >= goal]
        if not reached:
            return lo
        lo = max(reached)
        hi = min(lo + (hi - grid[0]) / 16, 1.0)
    return lo


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                target_entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` with repeats as the mix asks, plus ``mix_pass``, the how-manieth read of the document (from 0), and ``mix_block``.

    ``mix_block`` is the place at which to read the row, from 0 to 2^20, in one order for all sources. The
    reads of every source are spread over the whole order, so each stretch of it has the mixed proportions.
    Rows without a source form one source of their own. Texts without words are read once.
    Columns of ``docs`` that already have one of the two names are replaced.
    """
    docs = docs.drop("mix_pass", "mix_block")
    place = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 64 - 2 * _BLOCK_BITS).cast("int")
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("s")  # never null, so it can be joined
    rows = docs.select(name, place.alias("place"), _tokens(F.col(text)).alias("tokens"))
    places = cut_lineage(rows.groupBy("s", "place").agg(F.sum("tokens").alias("tokens")).withColumn("block", F.shiftright("place", _BLOCK_BITS)))
    totals = places.groupBy("s").agg(F.sum("tokens").alias("total")).where("total > 0")
    overall = totals.agg(F.sum("total")).first()[0] or 1
    shares = cut_lineage(totals.withColumn("share", F.col("total") / overall))
    a = exponent(shares, target_entropy, max_repeats)
    largest = shares.agg(F.max("share")).first()[0] or 1.0
    reads = shares.withColumn("reads", F.pow(F.col("share") / largest, F.lit(a - 1)))
    passes = F.floor(F.col("reads") + 1e-6).cast("int")
    part = reads.select("s", passes.alias("passes"), (F.greatest(F.col("reads") - passes - 1e-6, F.lit(0.0)) * F.col("total")).alias("budget"))

    running = F.sum("tokens").over(Window.partitionBy("s").orderBy("block")) - F.col("tokens")
    blocks = places.groupBy("s", "block").agg(F.sum("tokens").alias("tokens")).withColumn("before", running)
    cut = blocks.join(part, "s").where("before < budget").groupBy("s").agg(F.max("block").alias("block"), F.max("before").alias("before"), F.max("budget").alias("budget"))
    running = F.sum("tokens").over(Window.partitionBy("s").orderBy("place")) - F.col("tokens")
    last = places.join(cut, ["s", "block"]).withColumn("run", F.col("before") + running).where("run < budget").groupBy("s").agg(F.max("place").alias("last"))
    plan = cut_lineage(part.join(last, "s", "left").select("s", "passes", F.coalesce("last", F.lit(-1)).alias("last")))

    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), place.alias("place"), name)
    # texts are not shuffled by source, since one source may hold much of them
    joined = placed.join(F.broadcast(plan) if plan.count() <= MAX_SENT_SOURCES else plan, "s", "left")
    times = F.greatest(F.coalesce(F.col("passes") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0), F.lit(1)), F.lit(1))
    out = joined.select("doc", "place", "passes", "last", F.explode(F.sequence(F.lit(0), times - 1)).alias("mix_pass"))
    places = 1 << 2 * _BLOCK_BITS
    reads = F.greatest(F.coalesce(F.col("passes") + (F.col("last") + 1) / places, F.lit(1.0)), F.lit(1.0))
    order = F.floor((F.col("mix_pass") * places + F.col("place")) / reads).cast("int")
    return out.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns], "mix_pass", order.alias("mix_block"))


def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, with at most two passes over any source."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
