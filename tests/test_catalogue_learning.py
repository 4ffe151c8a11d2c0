import math

import numpy as np
from pyspark.sql import functions as F

from orchard.functions.columns import top_category
from orchard.plans import catalogue_learning as cl
from orchard.plans.catalogue import load_products


def test_title_embedding_report(spark, sf001):
    row = cl.title_embedding_report(spark, sf001).collect()[0]
    tokens = [t for r in cl.title_tokens(load_products(spark, sf001)).collect() for t in r.words]
    from collections import Counter

    counts = Counter(tokens)
    vocab = {w for w, c in counts.items() if c >= 100}
    assert row.count_total == load_products(spark, sf001).count() and row.size_vocabulary == len(vocab)
    for lst in (row.word_0_synonyms, row.word_1_synonyms, row.word_2_synonyms):
        assert len(lst) <= 10
        assert all(s.word in vocab and -1 <= s.similarity <= 1 for s in lst)
        assert all(a.similarity >= b.similarity for a, b in zip(lst, lst[1:]))


def test_category_encoding_report(spark, sf001):
    row = cl.category_encoding_report(spark, sf001).collect()[0]
    cats = [r.c for r in load_products(spark, sf001).select(top_category("categories").alias("c")).collect()
            if r.c is not None]
    from collections import Counter

    counts = sorted(Counter(cats).items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))
    shares = [c / len(cats) for _, c in counts]
    assert row.count_total == len(cats)
    assert np.allclose(row.meanVector_categoryOneHot, shares)
    # element j of the projected mean is |mean one-hot . v_j| for unit eigenvectors of the sample covariance
    x = np.zeros((len(cats), len(counts)))
    index = {k: i for i, (k, _) in enumerate(counts)}
    for n, c in enumerate(cats):
        x[n, index[c]] = 1.0
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(-vals)[: min(15, len(counts))]
    want = np.abs(np.asarray(shares) @ vecs[:, order])
    got = np.abs(np.asarray(row.meanVector_categoryPCA))
    distinct = np.r_[True, np.abs(np.diff(vals[order])) > 1e-9] & np.r_[np.abs(np.diff(vals[order])) > 1e-9, True]
    assert np.allclose(got[distinct], want[distinct], atol=1e-6)


def test_rating_trees_beat_mean(spark, sf001):
    rows = cl.rating_rows(spark, sf001)
    train = rows.where(~F.col("test"))
    test = rows.where(F.col("test"))
    mean = train.agg(F.avg("label")).first()[0]
    base = math.sqrt(test.agg(F.avg((F.col("label") - mean) ** 2)).first()[0])
    assert cl.rating_tree_regression(spark, sf001).first().test_rmse <= base
    tuned = cl.rating_tree_depth_tuning(spark, sf001).first()
    valid = [tuned.valid_rmse_depth_5, tuned.valid_rmse_depth_7, tuned.valid_rmse_depth_9, tuned.valid_rmse_depth_12]
    assert tuned.best_depth == [5, 7, 9, 12][int(np.argmin(valid))]
    assert tuned.test_rmse <= base
