"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs.

Every paragraph (line) becomes a vector of ``EXACT + LIKENESS`` lanes and a document's fingerprint
is the sum of its paragraphs' vectors, each lane modulo a power of two. Sums do not depend on order,
so a document can be fingerprinted in any order or in parts, and a paragraph is inserted or deleted
by adding or subtracting its vector (``combine``).

* The first 4 lanes (modulo 2^32) hold uniform hashes of whole paragraphs: equal multisets of
  paragraphs have equal lanes, and others agree with odds of 2^-128.
* The other 60 lanes (modulo 2^15) hold +1 or -1 for every run of three words of the
  paragraph. A run starts at every word, so an inserted word changes only the runs that hold it. The
  cosine of the lanes estimates how much of two documents is the same (standard error 1/8).

All of it is column expressions: no row meets another, so nothing is shuffled. Null and empty texts
have the all-zero fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT, LIKENESS = 4, 60
#: Four counters modulo 2^14 share one long. A bit between them takes each carry and is cleared after every addition, so sums are exact for texts of any length.
_ONES = sum(1 << (15 * k) for k in range(4))
_ROOM = 0x3FFF * _ONES

_LINES = "filter(split(coalesce({text}, ''), '\\n'), l -> l != '')"
#: A hash for the run of three words from each word of a paragraph on; the last two runs are shorter. Only the first word is consumed.
_RUNS = "flatten(transform({paragraphs}, p -> transform(regexp_extract_all(p, '(?=((?:[^ ]++ *+){{1,3}}))[^ ]++', 1), r -> xxhash64(rtrim(r)))))"
# A column named inside a lambda can be computed anew for every element, so long arrays only stand as arguments.
_EXACT = ", ".join(f"""aggregate({{paragraphs}}, 0L, (total, p) -> (total + (shiftrightunsigned({h}, {s}) & 4294967295L)) & 4294967295L)"""
                   for h in ("xxhash64(p)", "xxhash64(p, 1)") for s in (0, 32))
_COUNTS = ", ".join(f"aggregate({{runs}}, 0L, (total, v) -> (total + (shiftrightunsigned(v, {s}) & {_ONES}L)) & {_ROOM}L)" for s in range(15))
_SIGNS = """flatten(transform(array({counts}), c -> transform(array(0, 15, 30, 45), s ->
    ((shiftrightunsigned(c, s) & 16383L) * 2 - {n}) & 32767L)))"""


def add_fingerprints(docs: DataFrame, text: str, lanes: str) -> DataFrame:
    """``docs`` with the column ``lanes`` (array of longs): the fingerprint of column ``text``."""
    names = {x: f"`{lanes}_{x}`" for x in ("paragraphs", "runs", "n")} | {"text": f"`{text}`"}
    rows = docs
    for column, made in (("paragraphs", _LINES), ("runs", _RUNS), ("n", "size({runs})")):
        rows = rows.withColumn(f"{lanes}_{column}", F.expr(made.format(**names)))
    signs = _SIGNS.format(counts=_COUNTS.format(**names), **names)
    rows = rows.withColumn(lanes, F.expr(f"concat(array({_EXACT.format(**names)}), {signs})"))
    return rows.drop(*(f"{lanes}_{x}" for x in ("paragraphs", "runs", "n")))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Lanes of both documents together, or with ``sign=-1`` of ``a`` without the paragraphs of ``b``."""
    room = lambda i: F.when(i < EXACT, F.lit(0xFFFFFFFF).cast("long")).otherwise(F.lit(0x7FFF).cast("long"))
    return F.transform(F.zip_with(a, b, lambda x, y: x + sign * y), lambda v, i: v.bitwiseAND(room(i)))


def to_hex(lanes: Column) -> Column:
    """The lanes as one string of hexadecimal digits, 8 for an exact lane and 4 for a likeness lane."""
    return F.lower(F.array_join(F.transform(lanes, lambda v, i: F.lpad(F.hex(v), F.when(i < EXACT, 8).otherwise(4), F.lit("0"))), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of content in common, 0 to 1; exactly 1 for equal fingerprints."""
    def signed(lanes: Column) -> Column:
        return F.transform(F.slice(lanes, EXACT + 1, LIKENESS), lambda v: (v - F.when(v >= 0x4000, 0x8000).otherwise(0)).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    norm = F.sqrt(dot(signed(a), signed(a)) * dot(signed(b), signed(b)))
    cosine = F.when(norm > 0, dot(signed(a), signed(b)) / norm).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))
