"""Spelling variants against brute force, on words made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orchard.llm.spelling import group_spellings, letter_runs


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts: Counter) -> set:
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= 6 and n >= 5}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best is not None and words[best] >= 5 * words[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def counts() -> Counter:
    long = "abcdefghij" * 3000
    return Counter({"letter": 700, "leter": 9, "leteer": 30, "lettter": 6, "letters": 140, "lettes": 28, "lttes": 5, "lettez": 5, "better": 140, "bitter": 140, "batter": 3500,
                    "ünïque": 5, "ünique": 25, "unique": 25, "aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "rarely": 4, "short": 99, "": 9, None: 7,
                    long: 5, long[:-1]: 30, long + "k": 5, "x" * 47: 5, "x" * 48: 25, "x" * 49: 5, "𝒳yzzyx": 5, "𝒴yzzyx": 5, "apart-word": 5})


@pytest.mark.parametrize("filter_bytes", [64_000_000, 8])
def test_groups_equal_brute_force(spark, counts, filter_bytes):
    """With 8 bytes for all filters nearly every edit passes them, and the join must remove the rest."""
    counts = counts if filter_bytes > 8 else Counter({w: n for w, n in counts.items() if len(w or "") < 60})
    rows = spark.createDataFrame([(w, 1) for w in counts.elements()], "w string, n int")
    found = {tuple(r) for r in group_spellings(rows, "w", filter_bytes=filter_bytes).collect()}
    assert found == brute_force(counts)


def test_no_frequent_words(spark):
    assert group_spellings(spark.createDataFrame([("seldom",), (None,)], "word string")).count() == 0


def test_runs_of_letters(spark):
    rows = spark.createDataFrame([("It's ÉTÉ, naïve×2 ŒUVRE",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(letter_runs(F.col("text"))).collect()] == [["it", "s", "ÉtÉ", "naïve×", "uvre"], [], []]
