import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orchard.operators import text as tx
from orchard.plans import books as bk
from tests.oracle import check

SQL_CHECKED = ["book_bodies", "book_tokens", "book_ngrams", "uniform_token_model", "unigram_token_model",
               "book_language_models", "paragraph_unigram_scores", "paragraph_ngram_scores"]

S, E = tx.START, tx.STOP


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    check(getattr(bk, name)(spark, root), getattr(bk, f"{name.upper()}_SQL"), root)


def _docs(spark, token_lists):
    return spark.createDataFrame([(i, t) for i, t in enumerate(token_lists)], "doc_id long, tokens array<string>")


def test_tokenizer_keeps_case_accents_and_paragraphs(spark):
    df = spark.createDataFrame([("Café, ok\n\nx_1!",), ("  \n",), ("a\n  \nb",)], "body string")
    rows = [r.t for r in df.select(tx.tokenize(F.col("body")).alias("t")).collect()]
    assert rows[0] == [S, "Café", ",", "ok", E, S, "x_1", "!", E]
    assert rows[1] == [S, E]
    assert rows[2] == [S, "a", "b", E]


def test_body_markers(spark):
    text = "head\n*** START OF X ***\nline one\n*** inner ***\nline two\n*** END OF X ***\nfoot\n*** END again"
    df = spark.createDataFrame([(text,), ("no markers here",)], "t string")
    rows = [r.b for r in df.select(tx.extract_body(F.col("t")).alias("b")).collect()]
    assert rows[0] == "line one\n*** inner ***\nline two\n" and rows[1] is None


def test_uniform_and_unigram_golden(spark):
    docs = _docs(spark, ["one one two three one two four".split()])
    counts = tx.unigram_counts(docs, "tokens")
    uni = {r.token: r.prob for r in tx.uniform_model(counts).collect()}
    assert uni == {t: 0.25 for t in ["one", "two", "three", "four"]}
    p = {r.token: r.prob for r in tx.unigram_model(counts).collect()}
    assert math.isclose(p["one"], 3 / 7) and math.isclose(p["one"] * p["two"], 6 / 49)


def test_ngram_model_golden(spark):
    docs = _docs(spark, [[S, "one", "two", "three", "one", "four", E]])
    rows = tx.ngram_model(tx.ngram_counts(docs, "tokens", 2)).collect()
    assert len(rows) == 6 and min(r.prob for r in rows) == 0.5
    grams = tx.ngram_rows(docs, "tokens", 2).orderBy("pos").collect()
    assert grams[0].ngram == [S, "one"] and grams[2].ngram == ["two", "three"]


def test_trigram_scoring_golden(spark):
    docs = _docs(spark, [[S, "one", "two", "one", "three", "one", "two", E]])
    model = tx.ngram_model(tx.ngram_counts(docs, "tokens", 2)).select(F.col("ngram").alias("gram"), "prob")
    seqs = spark.createDataFrame([(0, ["two", "one", "three"]), (1, ["one", "two", "five"])], "id long, seq array<string>")
    # bigram chain rule: P(two) P(one | two) P(three | one)
    grams = F.transform(F.col("seq"), lambda t, i: F.slice(F.col("seq"), F.greatest(F.lit(1), i), F.least(i + 1, F.lit(2))))
    uni = tx.unigram_model(tx.unigram_counts(docs, "tokens")).select(F.array("token").alias("gram"), "prob")
    out = {r.id: r for r in tx.score_sequences(seqs, ["id"], grams, uni.unionByName(model), "gram").collect()}
    p_two = 2 / 8
    assert math.isclose(out[0].prob, p_two * (1 / 2) * (1 / 3))
    assert out[1].prob == 0.0 and out[1].log_prob is None and out[1].unseen == 1


def test_unigram_sampling_shares(spark, sf001):
    model = {r.token: r.prob for r in bk.unigram_token_model(spark, sf001).collect()}
    rows = bk.unigram_token_sampling(spark, sf001, samples=1000, m=20, seed=7).collect()
    assert len(rows) == 1000 and all(r.n_tokens == 20 for r in rows)
    drawn = Counter(t for r in rows for t in r.text.split(" "))
    total = 20000
    assert set(drawn) <= set(model)
    for tok, p in model.items():
        share = drawn.get(tok, 0) / total
        assert abs(share - p) <= 5 * math.sqrt(p * (1 - p) / total) + 0.001
    again = bk.unigram_token_sampling(spark, sf001, samples=1000, m=20, seed=7).collect()
    assert sorted(rows) == sorted(again)


def test_generation_follows_model(spark, sf001):
    rows = bk.ngram_text_generation(spark, sf001, samples=200, m=12, seed=3).collect()
    model = {(r.order, tuple(r.ngram)) for r in bk.shelf_ngram_model(spark, sf001).collect()}
    assert len(rows) == 200
    for r in rows:
        assert r.tokens[0] == S and r.n_tokens == 13
        for i in range(1, len(r.tokens)):
            ctx = tuple(r.tokens[max(0, i - 2):i])
            gram = ctx + (r.tokens[i],)
            has_ctx = any(o == len(gram) and g[:-1] == ctx for o, g in model)
            assert (len(gram), gram) in model or (r.tokens[i] == E and not has_ctx)


def test_word_neighbours_laws(spark, sf001):
    vec = bk.book_word_vectors(spark, sf001)
    words = {r.word: r["count"] for r in vec.collect()}
    counts = Counter(w for r in bk.word_sentences(spark, sf001).collect() for w in r.words)
    assert words == {w: c for w, c in counts.items() if c >= 100}
    rows = bk.book_word_neighbours(spark, sf001).collect()
    per = {}
    for r in rows:
        per.setdefault(r.word, []).append(r)
        assert r.neighbour != r.word and -1 <= r.similarity <= 1
    for w, lst in per.items():
        lst.sort(key=lambda r: r.rank)
        assert len(lst) == min(10, len(words) - 1)
        assert all(a.similarity >= b.similarity for a, b in zip(lst, lst[1:]))


def test_blocked_neighbours_match_brute_force(spark, monkeypatch):
    import numpy as np

    from orchard.operators import vectors as vc

    rng = np.random.RandomState(0)
    words = [f"w{i:03d}" for i in range(60)]
    vecs = rng.randn(60, 4)
    vecs[5] = vecs[4]  # a made-up tie between two candidates
    df = spark.createDataFrame([(w, v.tolist()) for w, v in zip(words, vecs)], "word string, vector array<double>")
    monkeypatch.setattr(vc, "BLOCK_WORDS", 16)
    got = {(r.word, r.rank): (r.neighbour, r.similarity) for r in vc.nearest_words(df, 5).collect()}
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = unit @ unit.T
    for i, w in enumerate(words):
        order = sorted((j for j in range(60) if j != i), key=lambda j: (-round(sims[i, j], 12), words[j]))[:5]
        for r, j in enumerate(order, start=1):
            assert got[(w, r)][0] == words[j] or abs(got[(w, r)][1] - sims[i, j]) < 1e-12
            assert abs(got[(w, r)][1] - sims[i, j]) < 1e-9
