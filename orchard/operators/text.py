"""Text: body extraction, paragraph tokenization, n-grams and n-gram language models.

A token is a maximal run of letters, digits (any script) and underscore, or
one other non-space character. Paragraphs are wrapped in START (U+0002) and
STOP (U+0003). All of it is native regular-expression and array functions;
models are group-by counts, and scoring is an equi-join on the gram.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.profile import prefix_sum
from orchard.operators.relational import salted_join
from orchard.session import written

START = "\u0002"
STOP = "\u0003"
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}_]+|\S"
BODY_PATTERN = r"(?ms)^\*\*\* START[^\n]*\n(.*?)^\*\*\* END"
PARAGRAPH_BREAK = r"\n{2,}"

#: Rows in one part of a stored interval table.
PART_ROWS = 1_000_000
#: More draws than this are shuffled to the intervals instead of sent to every task.
MAX_SENT_DRAWS = 1_000_000
_PART = "_part"


def normalize_line_ends(col: Column) -> Column:
    return F.regexp_replace(col, "\r\n", "\n")


def extract_body(text: Column) -> Column:
    """Text after the first '*** START' line and before the next line beginning '*** END'; else NULL."""
    return F.when(text.rlike(BODY_PATTERN), F.regexp_extract(text, BODY_PATTERN, 1))


def strip_space(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def paragraphs(body: Column) -> Column:
    """The stripped body split at runs of two or more newlines (an empty body is one empty paragraph)."""
    return F.split(strip_space(body), PARAGRAPH_BREAK)


def wrap_tokens(paragraph: Column) -> Column:
    """START, the paragraph's tokens, STOP."""
    return F.concat(
        F.array(F.lit(START)), F.regexp_extract_all(paragraph, F.lit(TOKEN_PATTERN), F.lit(0)), F.array(F.lit(STOP))
    )


def tokenize(body: Column) -> Column:
    """One token list per body: every paragraph wrapped in START and STOP, concatenated."""
    return F.flatten(F.transform(paragraphs(body), wrap_tokens))


def windows(tokens: Column, n: int) -> Column:
    """All sliding windows of n tokens, without padding (empty when there are fewer than n)."""
    starts = F.sequence(F.lit(0), F.size(tokens) - n)
    return F.when(F.size(tokens) >= n, F.transform(starts, lambda i: F.slice(tokens, i + 1, n))).otherwise(
        F.array().cast("array<array<string>>")
    )


def ngram_rows(docs: DataFrame, tokens: str, n: int, key: str = "doc_id") -> DataFrame:
    """(key, pos, ngram) for every window of n tokens of each document."""
    return docs.select(key, F.posexplode(windows(F.col(tokens), n)).alias("pos", "ngram")).select(
        key, F.col("pos").cast("bigint").alias("pos"), "ngram"
    )


def unigram_counts(docs: DataFrame, tokens: str) -> DataFrame:
    """(token, count) over all token lists; partial aggregation absorbs frequent tokens."""
    return docs.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def uniform_model(counts: DataFrame) -> DataFrame:
    """Each distinct token gets 1 / vocabulary size."""
    v = counts.agg(F.count(F.lit(1)).alias("_v"))
    return counts.crossJoin(F.broadcast(v)).select("token", (F.lit(1.0) / F.col("_v")).alias("prob"))


def unigram_model(counts: DataFrame) -> DataFrame:
    """count / total occurrences per token."""
    total = counts.agg(F.sum("count").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        "token", F.col("count").cast("bigint").alias("count"), (F.col("count") / F.col("_t")).alias("prob")
    )


def ngram_counts(docs: DataFrame, tokens: str, n: int) -> DataFrame:
    """(order, ngram, n1gram, count) for orders 2..n; windows never cross documents."""
    if n < 2:
        raise ValueError("an n-gram model needs n >= 2")
    parts = []
    for order in range(2, n + 1):
        grams = docs.select(F.explode(windows(F.col(tokens), order)).alias("ngram"))
        parts.append(grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(order).alias("order"), "ngram", F.slice("ngram", 1, order - 1).alias("n1gram"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ngram_model(counts: DataFrame) -> DataFrame:
    """prob = count / (windows of the same order sharing the first order-1 tokens)."""
    from pyspark.sql import Window

    w = Window.partitionBy("order", "n1gram")
    return counts.select(
        F.col("order").cast("int").alias("order"), "ngram", "n1gram",
        (F.col("count") / F.sum("count").over(w)).alias("prob"),
    )


def score_sequences(seqs: DataFrame, keys: list[str], grams: Column, model: DataFrame,
                    gram_col: str, extra_model_keys: list[str] = ()) -> DataFrame:
    """Sum log probabilities of each sequence's grams; count grams the model lacks.

    ``grams`` is an array column of the lookup keys (one per position). The
    join to the model is salted, since a few grams (START, common words)
    occur everywhere. Returns keys..., n_tokens, log_prob, unseen, prob.
    """
    exploded = seqs.select(*keys, F.posexplode(grams).alias("_pos", gram_col))
    joined = salted_join(exploded, model, [gram_col], how="left", salt_by=[*keys, "_pos"])
    agg = joined.groupBy(*keys, *extra_model_keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_tokens"),
        F.count_if(F.col("prob").isNull()).cast("int").alias("unseen"),
        F.sum(F.log(F.col("prob"))).alias("_lp"),
    )
    return agg.select(
        *keys, *extra_model_keys, "n_tokens",
        F.when(F.col("unseen") == 0, F.col("_lp")).alias("log_prob"), "unseen",
        F.when(F.col("unseen") == 0, F.exp(F.col("_lp"))).otherwise(F.lit(0.0)).alias("prob"),
    )


@dataclass(frozen=True)
class Intervals:
    """What to draw from: for every group, the intervals of [0, total) that its items hold.

    ``items`` repeats an interval for every bucket it overlaps: a group has about as many buckets as items,
    so a draw meets one or two intervals. ``totals`` has one row for each group. Both may be stored by
    group (``store``), so that a draw reads only the parts that hold its groups.
    """

    group: list[str]
    item: str
    items: DataFrame
    totals: DataFrame
    parts: int = 1

    def store(self, part_rows: int = PART_ROWS) -> Intervals:
        """The same tables written in parts of about ``part_rows`` rows; all rows of a group share a part."""
        parts = self.items.count() // part_rows + 1
        part = F.pmod(F.xxhash64(*self.group), F.lit(parts)).cast("int").alias(_PART)
        items, totals = (written(t.select("*", part).repartition(parts, _PART), _PART) for t in (self.items, self.totals))
        return replace(self, items=items, totals=totals, parts=parts)

    def holding(self, draws: DataFrame) -> Intervals:
        """Only the parts that hold groups of ``draws``."""
        if self.parts == 1:
            return self
        part = F.pmod(F.xxhash64(*self.group), F.lit(self.parts)).cast("int")
        wanted = F.col(_PART).isin([r[0] for r in draws.select(part).distinct().collect()])
        return replace(self, items=self.items.where(wanted), totals=self.totals.where(wanted))


def cumulative_intervals(weights: DataFrame, group: list[str], item: str, weight: str) -> Intervals:
    """Intervals as wide as each item's whole-number ``weight``, in order of the items.

    Prefix sums are distributed (range partitions plus offsets), so a large
    vocabulary is never funnelled through one task.
    """
    cum = prefix_sum(weights, group, item, weight)
    totals = cum.groupBy(*group).agg(F.sum(weight).alias("_total"), F.count(F.lit(1)).alias("_n"))
    totals = totals.select(*group, "_total", F.ceil(F.col("_total") / F.col("_n")).alias("_width"))
    joined = cum.join(totals, group) if group else cum.crossJoin(F.broadcast(totals))
    lo, hi = F.col("cum_before"), F.col("cum_before") + F.col(weight)
    buckets = F.explode(F.sequence(F.expr("cum_before div _width"), F.expr(f"(cum_before + `{weight}` - 1) div _width")))
    return Intervals(group, item, joined.select(*group, item, lo.alias("_lo"), hi.alias("_hi"), buckets.alias("_bucket")), totals)


def draw_from(draws: DataFrame, intervals: Intervals, u: str, key: str, n_draws: int) -> DataFrame:
    """Pick, for each draw (unique ``key``) with uniform ``u``, the item whose interval holds floor(u * total).

    Up to ``MAX_SENT_DRAWS`` draws are broadcast, so the interval table is
    only scanned; more are shuffled to it. Draws whose group has no intervals
    keep a NULL item. ``draws`` is read more than once, so callers that draw
    repeatedly should give it a short lineage.
    """
    def sent(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n_draws <= MAX_SENT_DRAWS else df

    group, found = intervals.group, intervals.holding(draws) if intervals.group else intervals
    d = found.totals.join(sent(draws), group) if group else draws.crossJoin(F.broadcast(found.totals))
    d = d.withColumn("_r", F.floor(F.col(u) * F.col("_total"))).withColumn("_bucket", F.expr("_r div _width")).drop(_PART)
    picked = found.items.drop(_PART).join(sent(d), [*group, "_bucket"]).where("_r >= _lo and _r < _hi").select(*draws.columns, intervals.item)
    missing = draws.join(picked.select(key), key, "left_anti").withColumn(intervals.item, F.lit(None).cast("string"))
    return picked.unionByName(missing)
