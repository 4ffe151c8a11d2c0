"""Word vectors: MLlib Word2Vec training and exact cosine nearest neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Words per block in the blocked neighbour search: each task compares two
# blocks, so it holds at most 2 x BLOCK_WORDS vectors.
BLOCK_WORDS = 2048
# Running words that one Word2Vec task trains on.
TASK_WORDS = 100_000


def word2vec_vectors(sentences: DataFrame, col: str, size: int, min_count: int, seed: int,
                     partitions: int | None = None, passes: int = 1) -> DataFrame:
    """Fit MLlib Word2Vec; return (word, count, vector array) for every vocabulary word.

    Counts are exact token counts from a group-by, joined to the learned
    vectors. Tasks train apart and are averaged after each pass. Without
    ``partitions``, each task trains on about ``TASK_WORDS`` words, and more tasks
    make more passes.
    """
    if partitions is None:
        partitions = int(sentences.agg(F.coalesce(F.sum(F.size(col)), F.lit(0))).first()[0]) // TASK_WORDS + 1
        passes = max(passes, partitions.bit_length())
    w2v = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol=col, outputCol="_vec",
                   numPartitions=partitions, maxIter=passes)
    model = w2v.fit(sentences)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    counts = sentences.select(F.explode(col).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return vectors.join(counts, "word").select("word", F.col("count").cast("bigint").alias("count"), "vector")


def paired_blocks(vectors: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """Query words and candidates, each copied to every pair of blocks (qb, cb) in which it is compared."""
    unit = vectors.select("word", F.col("vector").cast("array<double>").alias("vector"))
    qwords = unit if queries is None else unit.join(queries.select("word").distinct(), "word", "left_semi")
    blocks = max(1, -(-vectors.count() // BLOCK_WORDS))
    query_blocks = blocks if queries is None else max(1, -(-qwords.count() // BLOCK_WORDS))
    block = lambda n: F.pmod(F.xxhash64("word"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    as_query = qwords.select(block(query_blocks).alias("qb"), every(blocks).alias("cb"), F.lit(True).alias("is_query"), "word", "vector")
    as_cand = unit.select(every(query_blocks).alias("qb"), block(blocks).alias("cb"), F.lit(False).alias("is_query"), "word", "vector")
    return as_query.unionByName(as_cand)


def nearest_words(vectors: DataFrame, k: int, queries: DataFrame | None = None) -> DataFrame:
    """For each query word (all words by default): its k most cosine-similar other words.

    Exact and fully distributed: words are hashed into blocks of about
    BLOCK_WORDS, every (query block, candidate block) pair is one group
    scored as a dense matrix product inside a task, each group keeps only the
    top k per query word, and a final window keeps the overall top k. Query
    words have blocks of their own, so a few of them meet every other word
    once. No vector passes through the Spark driver. Ties go to the neighbour
    first in code-point order.
    """
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["is_query"]]
        c = pdf[~pdf["is_query"]].sort_values("word", kind="stable")  # by code point
        if q.empty or c.empty:
            return pd.DataFrame({"word": [], "neighbour": [], "similarity": []})
        qm = np.stack(q["vector"].to_numpy())
        cm = np.stack(c["vector"].to_numpy())
        qm = qm / np.where(np.linalg.norm(qm, axis=1, keepdims=True) == 0, 1.0, np.linalg.norm(qm, axis=1, keepdims=True))
        cm = cm / np.where(np.linalg.norm(cm, axis=1, keepdims=True) == 0, 1.0, np.linalg.norm(cm, axis=1, keepdims=True))
        sims = np.clip(np.round(qm @ cm.T, 12), -1.0, 1.0)  # equal vectors tie whatever the order of the sums
        cwords = c["word"].to_numpy()
        qwords_ = q["word"].to_numpy()
        sims[qwords_[:, None] == cwords[None, :]] = -np.inf
        take = min(k, len(cwords))
        out_w, out_n, out_s = [], [], []
        for w, row in zip(qwords_, sims, strict=True):
            level = np.partition(row, len(row) - take)[len(row) - take]
            near = np.flatnonzero((row >= level) & np.isfinite(row))  # all that equal the last one, in code-point order
            for j in near[np.argsort(-row[near], kind="stable")[:k]]:
                out_w.append(w)
                out_n.append(cwords[j])
                out_s.append(float(row[j]))
        return pd.DataFrame({"word": out_w, "neighbour": out_n, "similarity": out_s})

    partial = paired_blocks(vectors, queries).groupBy("qb", "cb").applyInPandas(
        score, "word string, neighbour string, similarity double")
    w = Window.partitionBy("word").orderBy(F.desc("similarity"), "neighbour")
    return partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "word", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")
