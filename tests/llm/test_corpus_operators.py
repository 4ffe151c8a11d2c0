"""Corpus operators on small tables made up for these tests, against brute force or planted cases."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.llm import tables
from orchard.llm.decontamination import mark_leaks
from orchard.llm.fingerprints import add_fingerprints, combine, likeness
from orchard.llm.line_dedup import remove_spread_lines
from orchard.llm.log_bilinear import score_texts
from orchard.llm.mixing import mix_sources
from orchard.llm.similar_texts import group_similar_texts, keep_one_of_each_group
from orchard.llm.toxicity import score_toxicity
from orchard.llm.url_filters import active_listings, listing_intervals
from orchard.llm.warc import assemble_captures, read_warc, write_captures

WORDS = [f"w{i:03d}" for i in range(400)]
DOCS = "doc_id bigint, text string, lang string, source string"


def text(seed: int, n: int = 60) -> str:
    return " ".join(WORDS[(seed * 131 + i * i * 7 + i * seed) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i), "en", f"s{i % 4}") for i in range(40)]
    rows += [(100, text(3), "en", "s1"), (101, text(3) + " extra", "de", None), (102, None, None, "s1"), (103, "", "en", "s2"), (104, "one", "en", "s2"), (105, text(9, 30_000), "en", "s0")]
    return spark.createDataFrame(rows, DOCS)


def components(rows: list, size: int, percent: int) -> dict:
    sets = {}
    for key, body in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (body or "").lower())
        sets[key] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(sets[k]), root[k]) for k in sets}


def test_similar_texts_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_texts(docs, 3, 90).collect()}
    assert found == components(rows, 3, 90)


def test_one_of_each_group_stays(docs):
    kept = {r.doc_id for r in keep_one_of_each_group(docs.unionByName(docs)).collect()}
    assert 3 in kept and not kept & {100, 101}
    assert {102, 103, 104, 105} <= kept
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = spark.createDataFrame([("a b c d e f\ng h i", "g h i\na b c d e f", "a b c d e f", "g h i", "x y z")], "t string, turned string, first string, rest string, other string")
    for c in rows.columns:
        rows = add_fingerprints(rows, c, f"fp_{c}")
    r = rows.select(F.expr("fp_t = fp_turned").alias("same"), (F.col("fp_t") == combine(F.col("fp_first"), F.col("fp_rest"))).alias("sum"),
                    (F.col("fp_first") == combine(F.col("fp_t"), F.col("fp_rest"), -1)).alias("less"), F.expr("fp_t = fp_other").alias("other"),
                    likeness(F.col("fp_t"), F.col("fp_first")).alias("near")).first()
    assert (r.same, r.sum, r.less, r.other) == (True, True, True, False)
    assert 0.5 < r.near < 1


def test_one_inserted_word_leaves_a_long_line_alike(spark):
    lines = [" ".join(np.random.default_rng(i).choice(WORDS, 300)) for i in range(9)]
    rows = spark.createDataFrame([(a, f"new {a}", b) for a, b in zip(lines, lines[1:], strict=False)], "t string, longer string, other string")
    for c in rows.columns:
        rows = add_fingerprints(rows, c, f"fp_{c}")
    found = rows.select(likeness(F.col("fp_t"), F.col("fp_longer")).alias("near"), likeness(F.col("fp_t"), F.col("fp_other")).alias("far")).collect()
    assert min(r.near for r in found) > 0.9 and max(r.far for r in found) < 0.6


def test_lists_apply_as_of_the_fetch(spark):
    changes = spark.createDataFrame(
        [("spam", "Bad.example", "2023-01-10", True), ("spam", "bad.example", "2023-02-10", False), ("spam", "bad.example", "2023-02-10", False), ("ads", None, "2023-01-01", True)],
        "list_name string, domain string, changed_at string, listed boolean")
    pages = spark.createDataFrame([(1, "http://www.bad.example/x", "2023-01-09"), (2, "http://www.bad.example/x", "2023-01-10"), (3, "http://BAD.example", "2023-02-10"),
                                   (4, "http://notbad.example", "2023-01-15"), (5, "no url", "2023-01-15"), (6, None, None)], "page_id int, url string, fetched_at string")
    found = {r.page_id: r.blocked for r in active_listings(pages, listing_intervals(changes), ["page_id"]).collect()}
    assert found == {1: False, 2: True, 3: False, 4: False, 5: False, 6: False}


def test_boilerplate_goes_and_copies_stay(spark):
    line = "All pages of this site carry this very line."
    rows = [(i, f"{text(i)}\n{line}", "en", f"s{i}") for i in range(12)] + [(i, text(99), "en", f"s{i}") for i in range(20, 32)] + [(50, None, "en", None)]
    found = {r.doc_id: r.text for r in remove_spread_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i] == text(i) for i in range(12)) and all(found[i] == text(99) for i in range(20, 32)) and found[50] is None


def test_archive_round_trip(spark, tmp_path):
    large = "WARC/1.1\r\n\r\n" + "é" * 600
    rows = [(1, "http://a.example", large), (2, "http://b.example", large), (3, None, None), (4, "http://c.example", "small"), (5, "http://d.example", "small")]
    write_captures(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "a"), "page_id", "url", "html", F.lit("2023-01-01").cast("timestamp"))
    found = assemble_captures(read_warc(spark, str(tmp_path / "a"))).collect()
    by_key = {int(re.search(rb"\d+", bytes(r.metadata.payload))[0]): r for r in found}
    assert {k: r.response.record_type for k, r in by_key.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert bytes(by_key[2].response.payload).decode() == large
    assert by_key[1].response.refers_to == by_key[2].response.record_id
    assert by_key[1].response.payload_digest == hashlib.sha1(large.encode()).hexdigest() and by_key[1].response.payload_bytes == len(large.encode())


def test_test_items_are_found_in_long_texts(spark, docs):
    item = "which of these strange words opens the northern gate. the answer is the seventh copper key"
    planted = spark.createDataFrame([(200, f"{text(5, 500)} {item.upper()} {text(6, 500)}", "en", "s0")], DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, "a wholly different question about rivers and lakes. the answer is water")], "item_id bigint, text string")
    found = {r.doc_id: [h.item for h in r.leaks] for r in mark_leaks(docs.unionByName(planted), items).collect()}
    assert found.pop(200) == [7] and not any(found.values())


def test_mix_keeps_all_and_repeats_small_sources(spark):
    rows = [(i, "a b c d", "en", "big" if i < 900 else "small") for i in range(1000)] + [(2000, None, None, None)]
    found = mix_sources(spark.createDataFrame(rows, DOCS)).groupBy("source").agg(F.countDistinct("doc_id").alias("docs"), F.count("*").alias("n")).collect()
    assert {r.source: (r.docs, r.n) for r in found} == {"big": (900, 900), "small": (100, 200), None: (1, 1)}


def test_rows_are_chosen_by_few_and_by_many_keys(spark, monkeypatch):
    rows, keys = spark.range(10).withColumnRenamed("id", "k"), spark.createDataFrame([(2,), (2,), (7,), (None,), (99,)], "k bigint")
    for most in (10, 1):
        monkeypatch.setattr(tables, "MAX_SENT_KEYS", most)
        assert sorted(r.k for r in tables.rows_with_keys(rows, keys, "k").collect()) == [2, 7]


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    pairs = spark.createDataFrame([(i, " ".join(f"{a} then{a}" for a in text(i, 100).replace("w", "x").split()), "en", "s") for i in range(300)], DOCS)
    r = score_texts(pairs, F.col("doc_id") < 250).where("doc_id >= 250").agg(F.sum("score").alias("s"), F.sum("base_score").alias("b"), F.max("score").alias("m")).first()
    assert r.b < r.s < 0 and r.m < 0


def test_disguised_insults_are_read_as_plain_ones(spark):
    spellings = ["", " grumbler", " gr.umbl.er", " grummmbler", " g r u m b l e r"]  # made up, with disguised spellings
    rows = [(i, text(i * 37 % 200) + (f" {spellings[1]}" if i % 3 == 0 else ""), "en", "s") for i in range(300)]
    rows += [(1000 + k, text(777) + word, "en", "s") for k, word in enumerate(spellings)] + [(1010, None, None, None)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5000, None)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, DOCS), labels).where("doc_id >= 1000").collect()}
    assert found[1001] > 0.5 > found[1000] and found[1010] < 0.5
    assert min(found[1002], found[1003], found[1004]) > 0.5


def test_insults_of_symbols_single_letters_and_few_letters_are_read(spark):
    # made up for this test: harmless sentences, some with an insult, and disguised spellings of the insults
    plain = "the old garden lies behind a small house and many people walk along the river to see it in the early morning light".split()
    insults = ["an idiot", "such trash", "a moron", "an oaf"]
    spellings = ["", "1d10t", "7r45h", "m 0 r 0 n", "a m o r o n", "oaf", "(oaf)", "0af"]
    body = lambda i: " ".join(np.random.default_rng(i).choice(plain, 30))
    rows = [(i, body(i) + (f" {insults[i // 2 % 4]}" if i % 2 else ""), "en", "s") for i in range(400)]
    rows += [(1000 + k, f"{body(1000)} {word}", "en", "s") for k, word in enumerate(spellings)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, DOCS), labels).where("doc_id >= 1000").collect()}
    scores = {word: found[1000 + k] for k, word in enumerate(spellings)}
    assert scores.pop("") < 0.5 < min(scores.values()), scores
