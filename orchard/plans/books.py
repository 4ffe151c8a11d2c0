"""Book shelf: bodies, tokens, n-grams, language models, scoring, sampling and word vectors.

Raw book files arrive as whole texts with CRLF line ends. Every job here
runs over all books and whole texts; models are fitted over the shelf.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import keyed_uniform
from orchard.operators import text as tx
from orchard.operators.relational import salted_join
from orchard.operators.vectors import nearest_words, word2vec_vectors
from orchard.session import cut_lineage, output_dir
from orchard.sources.files import read_text_files
from orchard.sources.tables import read_table

NGRAM_ORDER = 3


def book_bodies(spark: SparkSession, root: str) -> DataFrame:
    """One row per book: LF line ends, the body between its markers (NULL without them)."""
    return cut_bodies(read_table(spark, root, "books"))


def cut_bodies(books: DataFrame) -> DataFrame:
    """The same for any table of raw texts (doc_id, file_name, text)."""
    text = tx.normalize_line_ends(F.col("text"))
    body = tx.extract_body(text)
    return books.select(
        "doc_id", "file_name", body.isNotNull().alias("has_markers"), body.alias("body"),
        F.char_length(body).cast("bigint").alias("body_chars"),
    )


def book_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One token list per book with a body: paragraphs wrapped in START and STOP."""
    bodies = book_bodies(spark, root).where(F.col("body").isNotNull())
    return bodies.select(
        "doc_id", tx.tokenize(F.col("body")).alias("tokens"),
        F.size(tx.paragraphs(F.col("body"))).cast("int").alias("paragraphs"),
    ).select("doc_id", "tokens", F.size("tokens").cast("bigint").alias("n_tokens"), "paragraphs")


def paragraph_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per (doc_id, paragraph): START, the paragraph's tokens, STOP."""
    bodies = book_bodies(spark, root).where(F.col("body").isNotNull())
    return bodies.select("doc_id", F.posexplode(tx.paragraphs(F.col("body"))).alias("paragraph", "_text")).select(
        "doc_id", F.col("paragraph").cast("int").alias("paragraph"), tx.wrap_tokens(F.col("_text")).alias("tokens")
    )


def book_ngrams(spark: SparkSession, root: str, n: int = NGRAM_ORDER) -> DataFrame:
    """Every sliding window of n tokens of each book, with its start position."""
    return tx.ngram_rows(book_tokens(spark, root), "tokens", n)


def uniform_token_model(spark: SparkSession, root: str) -> DataFrame:
    """1 / vocabulary size for every distinct token of the shelf."""
    return tx.uniform_model(tx.unigram_counts(book_tokens(spark, root), "tokens"))


def unigram_token_model(spark: SparkSession, root: str) -> DataFrame:
    """Each token's count and share of all token occurrences on the shelf."""
    return tx.unigram_model(tx.unigram_counts(book_tokens(spark, root), "tokens"))


def shelf_ngram_model(spark: SparkSession, root: str, n: int = NGRAM_ORDER) -> DataFrame:
    """The n-gram model of all orders 2..n over every book's token list."""
    return tx.ngram_model(tx.ngram_counts(book_tokens(spark, root), "tokens", n))


def book_language_models(spark: SparkSession, root: str, n: int = NGRAM_ORDER, out: str | None = None) -> DataFrame:
    """Fit uniform, unigram and n-gram models over the shelf and write them with the bodies."""
    return fit_language_models(read_table(spark, root, "books"), out or output_dir(spark, "book_language_models", root), n)


def language_models_of_files(spark: SparkSession, path: str, n: int = NGRAM_ORDER, out: str | None = None) -> DataFrame:
    """The same for the raw text files under ``path``, each named by its file."""
    books = read_text_files(spark, path).select(F.col("file_name").alias("doc_id"), "file_name", "text")
    return fit_language_models(books, out or output_dir(spark, "file_language_models", path), n)


def fit_language_models(books: DataFrame, out: str, n: int = NGRAM_ORDER) -> DataFrame:
    """Write the bodies of ``books`` and their uniform, unigram and n-gram models to ``out``.

    Books without markers are recorded in their own table. Returns the
    written n-gram model.
    """
    spark = books.sparkSession
    cut_bodies(books).write.mode("overwrite").parquet(os.path.join(out, "bodies"))
    written = spark.read.parquet(os.path.join(out, "bodies"))
    written.where(~F.col("has_markers")).select("doc_id", "file_name").write.mode("overwrite").parquet(
        os.path.join(out, "no_markers"))
    with_body = written.where(F.col("body").isNotNull())
    tokens = with_body.select("doc_id", tx.tokenize(F.col("body")).alias("tokens"))
    counts = tx.unigram_counts(tokens, "tokens")
    tx.uniform_model(counts).write.mode("overwrite").parquet(os.path.join(out, "uniform"))
    tx.unigram_model(counts).write.mode("overwrite").parquet(os.path.join(out, "unigram"))
    tx.ngram_model(tx.ngram_counts(tokens, "tokens", n)).write.mode("overwrite").parquet(os.path.join(out, "ngram"))
    return spark.read.parquet(os.path.join(out, "ngram")).select("order", "ngram", "n1gram", "prob")


def paragraph_unigram_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every paragraph under the shelf's uniform and unigram models."""
    counts = tx.unigram_counts(book_tokens(spark, root), "tokens")
    models = tx.uniform_model(counts).select(F.lit("uniform").alias("model"), "token", "prob").unionByName(
        tx.unigram_model(counts).select(F.lit("unigram").alias("model"), "token", "prob"))
    paras = paragraph_tokens(spark, root)
    exploded = paras.select("doc_id", "paragraph", F.posexplode("tokens").alias("_pos", "token"))
    per_model = exploded.crossJoin(F.broadcast(spark.createDataFrame([("uniform",), ("unigram",)], "model string")))
    # START, STOP and punctuation occur everywhere: salt those tokens' rows
    joined = salted_join(per_model, models, ["model", "token"], how="left",
                         salt_by=["doc_id", "paragraph", "_pos", "model"])
    agg = joined.groupBy("doc_id", "paragraph", "model").agg(
        F.count(F.lit(1)).cast("int").alias("n_tokens"),
        F.count_if(F.col("prob").isNull()).cast("int").alias("unseen"),
        F.sum(F.log("prob")).alias("_lp"),
    )
    return agg.select(
        "doc_id", "paragraph", "model", "n_tokens",
        F.when(F.col("unseen") == 0, F.col("_lp")).alias("log_prob"), "unseen",
        F.when(F.col("unseen") == 0, F.exp("_lp")).otherwise(F.lit(0.0)).alias("prob"),
    )


def all_orders_model(spark: SparkSession, root: str, n: int = NGRAM_ORDER) -> DataFrame:
    """(gram, prob) for order 1 (unigram) and orders 2..n, keyed by the whole gram."""
    tokens = book_tokens(spark, root)
    uni = tx.unigram_model(tx.unigram_counts(tokens, "tokens")).select(
        F.array("token").alias("gram"), "prob")
    ngram = tx.ngram_model(tx.ngram_counts(tokens, "tokens", n)).select(F.col("ngram").alias("gram"), "prob")
    return uni.unionByName(ngram)


def paragraph_ngram_scores(spark: SparkSession, root: str, n: int = NGRAM_ORDER) -> DataFrame:
    """Chain-rule probability of every paragraph: token i uses order min(i, n); no back-off."""
    model = all_orders_model(spark, root, n)
    paras = paragraph_tokens(spark, root)
    grams = F.transform(
        F.col("tokens"),
        lambda t, i: F.slice(F.col("tokens"), F.greatest(F.lit(1), i + 2 - n), F.least(i + 1, F.lit(n))),
    )
    return tx.score_sequences(paras, ["doc_id", "paragraph"], grams, model, "gram").select(
        "doc_id", "paragraph", "n_tokens", "log_prob", "unseen", "prob"
    )


def unigram_token_sampling(spark: SparkSession, root: str, samples: int = 1000, m: int = 20,
                           seed: int = 0) -> DataFrame:
    """``samples`` texts of m tokens drawn with replacement from the unigram model.

    Draw j takes the keyed uniform of (seed, j); the token whose cumulative
    count interval holds it is found by a bucketed equi-join.
    """
    counts = tx.unigram_counts(book_tokens(spark, root), "tokens")
    intervals = tx.cumulative_intervals(counts, [], "token", "count")
    draws = spark.range(0, samples * m).select(
        "id", (F.col("id") / m).cast("long").alias("sample_id"), (F.col("id") % m).alias("pos"),
        keyed_uniform(seed, F.col("id")).alias("u"),
    )
    picked = tx.draw_from(draws, intervals, "u", "id", samples * m)
    return picked.groupBy("sample_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda s: s["token"]),
                     " ").alias("text"),
        F.count(F.lit(1)).cast("int").alias("n_tokens"),
    )


def ngram_text_generation(spark: SparkSession, root: str, samples: int = 1000, m: int = 30,
                          seed: int = 0, n: int = NGRAM_ORDER) -> DataFrame:
    """Generate texts from the shelf's n-gram model, all samples advancing together.

    Step i draws from P(. | last min(i, n-1) tokens) of the matching order; a
    context the model lacks emits STOP. What follows each context is stored by
    context, so a step reads only the parts that hold its samples' contexts.
    The sample state (one short row per sample) is checkpointed after every
    step, so each step plans against a fixed input.
    """
    counts = tx.ngram_counts(book_tokens(spark, root), "tokens", n)
    nexts = counts.select("order", F.col("n1gram").alias("ctx"), F.element_at("ngram", -1).alias("token"), "count")
    intervals = tx.cumulative_intervals(nexts, ["order", "ctx"], "token", "count").store()
    state = spark.range(0, samples).select(F.col("id").alias("sample_id"), F.array(F.lit(tx.START)).alias("tokens"))
    for i in range(1, m + 1):
        ctx_len = min(i, n - 1)
        draws = state.select(
            "sample_id", "tokens", F.lit(ctx_len + 1).alias("order"),
            F.slice("tokens", -ctx_len, ctx_len).alias("ctx"),
            keyed_uniform(seed, F.col("sample_id") * F.lit(1_000_003) + F.lit(i)).alias("u"),
        )
        picked = tx.draw_from(draws, intervals, "u", "sample_id", samples)
        state = cut_lineage(picked.select(
            "sample_id", F.concat("tokens", F.array(F.coalesce("token", F.lit(tx.STOP)))).alias("tokens")))
    return state.select("sample_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


WORD_VECTOR_SIZE = 16
WORD_MIN_COUNT = 100
WORD_SEED = 102


def word_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Each paragraph's tokens, lower-cased, without START and STOP."""
    paras = paragraph_tokens(spark, root)
    return paras.select(F.transform(F.slice("tokens", 2, F.size("tokens") - 2), lambda t: F.lower(t)).alias("words"))


def book_word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """16-dimensional vectors for every word seen at least 100 times, with its exact count."""
    return word2vec_vectors(word_sentences(spark, root), "words", WORD_VECTOR_SIZE, WORD_MIN_COUNT, WORD_SEED)


def book_word_neighbours(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every learned word, its k nearest words by cosine similarity."""
    vectors = book_word_vectors(spark, root)
    return nearest_words(vectors, k)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``books``; each states what the job of
# the same name returns, and the tests compare the two.

_BODY_RE = r"(?ms)^\*\*\* START[^\n]*\n(.*?)^\*\*\* END"
_TOKEN_RE = r"[\p{L}\p{N}_]+|\S"

_BODIES_CTE = f"""
nb AS (SELECT doc_id, file_name, replace(text, chr(13) || chr(10), chr(10)) AS t FROM books),
bodies AS (SELECT doc_id, file_name,
                  CASE WHEN regexp_matches(t, '{_BODY_RE}') THEN regexp_extract(t, '{_BODY_RE}', 1) END AS body
           FROM nb),
paras AS (SELECT doc_id, string_split_regex(regexp_replace(body, '^\\s+|\\s+$', '', 'g'), '\\n{{2,}}') AS ps
          FROM bodies WHERE body IS NOT NULL),
bt AS (SELECT doc_id, flatten(list_transform(ps, lambda x: list_concat([chr(2)], regexp_extract_all(x, '{_TOKEN_RE}'),
                                                                  [chr(3)]))) AS tokens,
              len(ps) AS paragraphs FROM paras)"""

BOOK_BODIES_SQL = f"""
WITH {_BODIES_CTE}
SELECT doc_id, file_name, body IS NOT NULL AS has_markers, body, CAST(length(body) AS BIGINT) AS body_chars
FROM bodies
"""

BOOK_TOKENS_SQL = f"""
WITH {_BODIES_CTE}
SELECT doc_id, tokens, CAST(len(tokens) AS BIGINT) AS n_tokens, CAST(paragraphs AS INTEGER) AS paragraphs FROM bt
"""

BOOK_NGRAMS_SQL = f"""
WITH {_BODIES_CTE}
SELECT doc_id, CAST(i AS BIGINT) AS pos, tokens[i + 1:i + 3] AS ngram FROM bt, range(0, len(tokens) - 2) AS r(i)
"""

UNIFORM_TOKEN_MODEL_SQL = f"""
WITH {_BODIES_CTE},
v AS (SELECT DISTINCT unnest(tokens) AS token FROM bt)
SELECT token, 1.0 / count(*) OVER () AS prob FROM v
"""

UNIGRAM_TOKEN_MODEL_SQL = f"""
WITH {_BODIES_CTE},
c AS (SELECT token, count(*) AS cnt FROM (SELECT unnest(tokens) AS token FROM bt) GROUP BY token)
SELECT token, CAST(cnt AS BIGINT) AS count, cnt / sum(cnt) OVER () AS prob FROM c
"""

_NGRAM_COUNTS_CTE = """
w AS (SELECT 2 AS ord, tokens[i + 1:i + 2] AS ngram FROM bt, range(0, len(tokens) - 1) AS r(i)
      UNION ALL
      SELECT 3 AS ord, tokens[i + 1:i + 3] AS ngram FROM bt, range(0, len(tokens) - 2) AS r(i)),
c AS (SELECT ord, ngram, ngram[1:ord - 1] AS n1gram, count(*) AS cnt FROM w GROUP BY ord, ngram)"""

BOOK_LANGUAGE_MODELS_SQL = f"""
WITH {_BODIES_CTE}, {_NGRAM_COUNTS_CTE}
SELECT CAST(ord AS INTEGER) AS "order", ngram, n1gram, cnt / sum(cnt) OVER (PARTITION BY ord, n1gram) AS prob FROM c
"""

_PARAGRAPHS_CTE = """
pt AS (SELECT doc_id, CAST(generate_subscripts(ps, 1) - 1 AS INTEGER) AS paragraph, unnest(ps) AS ptext FROM paras),
seqs AS (SELECT doc_id, paragraph,
                list_concat([chr(2)], regexp_extract_all(ptext, '[\\p{L}\\p{N}_]+|\\S'), [chr(3)]) AS seq FROM pt)"""

PARAGRAPH_UNIGRAM_SCORES_SQL = f"""
WITH {_BODIES_CTE}, {_PARAGRAPHS_CTE},
c AS (SELECT token, count(*) AS cnt FROM (SELECT unnest(tokens) AS token FROM bt) GROUP BY token),
m AS (SELECT 'uniform' AS model, token, 1.0 / count(*) OVER () AS prob FROM c
      UNION ALL SELECT 'unigram', token, cnt / sum(cnt) OVER () FROM c),
x AS (SELECT doc_id, paragraph, unnest(seq) AS token FROM seqs),
j AS (SELECT x.doc_id, x.paragraph, mm.model, m.prob
      FROM x CROSS JOIN (SELECT 'uniform' AS model UNION ALL SELECT 'unigram') mm
      LEFT JOIN m ON m.model = mm.model AND m.token = x.token)
SELECT doc_id, paragraph, model, CAST(count(*) AS INTEGER) AS n_tokens,
       CASE WHEN count(*) FILTER (WHERE prob IS NULL) = 0 THEN sum(ln(prob)) END AS log_prob,
       CAST(count(*) FILTER (WHERE prob IS NULL) AS INTEGER) AS unseen,
       CASE WHEN count(*) FILTER (WHERE prob IS NULL) = 0 THEN exp(sum(ln(prob))) ELSE 0.0 END AS prob
FROM j GROUP BY doc_id, paragraph, model
"""

PARAGRAPH_NGRAM_SCORES_SQL = f"""
WITH {_BODIES_CTE}, {_PARAGRAPHS_CTE}, {_NGRAM_COUNTS_CTE},
u AS (SELECT token, count(*) AS cnt FROM (SELECT unnest(tokens) AS token FROM bt) GROUP BY token),
m AS (SELECT [token] AS gram, cnt / sum(cnt) OVER () AS prob FROM u
      UNION ALL SELECT ngram, cnt / sum(cnt) OVER (PARTITION BY ord, n1gram) FROM c),
g AS (SELECT doc_id, paragraph, seq[greatest(1, i - 2):i] AS gram FROM seqs, range(1, len(seq) + 1) AS r(i)),
j AS (SELECT g.doc_id, g.paragraph, m.prob FROM g LEFT JOIN m ON g.gram = m.gram)
SELECT doc_id, paragraph, CAST(count(*) AS INTEGER) AS n_tokens,
       CASE WHEN count(*) FILTER (WHERE prob IS NULL) = 0 THEN sum(ln(prob)) END AS log_prob,
       CAST(count(*) FILTER (WHERE prob IS NULL) AS INTEGER) AS unseen,
       CASE WHEN count(*) FILTER (WHERE prob IS NULL) = 0 THEN exp(sum(ln(prob))) ELSE 0.0 END AS prob
FROM j GROUP BY doc_id, paragraph
"""
