"""Fingerprints of texts with more word runs than one counter can hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from orchard.llm.fingerprints import add_fingerprints, combine


def test_parts_of_a_book_add_up_to_the_book(spark):
    first = "\n".join(f"the same words again and again {i % 50}" for i in range(7000))
    second = "\n".join(f"other words and yet the same words {i % 70}" for i in range(7000))
    rows = spark.createDataFrame([(f"{first}\n{second}", first, second)], "book string, first string, second string")
    for c in rows.columns:
        rows = add_fingerprints(rows, c, f"fp_{c}")
    book, a, b = (F.col(f"fp_{c}") for c in ("book", "first", "second"))
    r = rows.select((book == combine(a, b)).alias("added"), (a == combine(book, b, -1)).alias("taken")).first()
    assert r.added and r.taken
