"""Learning jobs over the catalogue: title word vectors, category encodings and rating trees.

Each builds its rows with DataFrame operations, trains an MLlib estimator,
and reports a single row (saved as a JSON report).
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PCA, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import keyed_uniform, list_under, text_or_placeholder, top_category
from orchard.operators.features import frequency_index
from orchard.operators.relational import salted_join
from orchard.operators.vectors import nearest_words, word2vec_vectors
from orchard.plans.catalogue import load_products, load_reviews
from orchard.session import output_dir
from orchard.sources.files import save_report

TITLE_VECTOR_SIZE = 16
TITLE_MIN_COUNT = 100
TITLE_SEED = 102
TITLE_PARTITIONS = 4
PCA_COMPONENTS = 15
TREE_DEPTH = 5
TUNED_DEPTHS = [5, 7, 9, 12]
TEST_SHARE = 0.25
VALIDATION_SHARE = 0.25

_SYN = T.ArrayType(T.StructType([T.StructField("word", T.StringType()), T.StructField("similarity", T.DoubleType())]))


def _report(spark: SparkSession, df: DataFrame, job: str, root: str) -> DataFrame:
    return save_report(df, os.path.join(output_dir(spark, job, root), "report.json"))


# ---------------------------------------------------------------- titles


def title_tokens(products: DataFrame) -> DataFrame:
    """Titles with NULL and '' as 'unknown', lower-cased and split on single spaces (empty tokens kept)."""
    return products.select(F.split(F.lower(text_or_placeholder("title")), " ").alias("words"))


def title_embedding_report(spark: SparkSession, root: str, words: list[str] | None = None, k: int = 10) -> DataFrame:
    """Vocabulary size of 16-dimensional title word vectors and the k nearest words of three query words."""
    products = load_products(spark, root)
    sentences = title_tokens(products).cache()
    try:
        counts = sentences.select(F.explode("words").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("c"))
        vocab_size = counts.where(F.col("c") >= TITLE_MIN_COUNT).count()
        if words is None:
            top = counts.where(F.col("w") != "").orderBy(F.desc("c"), "w").limit(3).collect()
            words = [r.w for r in top]
        synonyms: dict[str, list] = {w: [] for w in words}
        if vocab_size > 0:
            vectors = word2vec_vectors(sentences, "words", TITLE_VECTOR_SIZE, TITLE_MIN_COUNT, TITLE_SEED,
                                       TITLE_PARTITIONS)
            queries = spark.createDataFrame([(w,) for w in words], "word string")
            for r in nearest_words(vectors, k, queries).orderBy("word", "rank").collect():
                synonyms[r.word].append((r.neighbour, float(r.similarity)))
        total = products.count()
    finally:
        sentences.unpersist()
    schema = T.StructType([T.StructField("count_total", T.LongType()), T.StructField("size_vocabulary", T.LongType())]
                          + [T.StructField(f"word_{i}_synonyms", _SYN) for i in range(3)])
    lists = [synonyms.get(words[i], []) if i < len(words) else [] for i in range(3)]
    row = spark.createDataFrame([(total, vocab_size, *lists)], schema)
    return _report(spark, row, "title_embedding_report", root)


# ---------------------------------------------------------------- categories


def category_encoding_report(spark: SparkSession, root: str, components: int = PCA_COMPONENTS) -> DataFrame:
    """Frequency-indexed top categories, one-hot encoded and projected on principal components; mean vectors."""
    cats = load_products(spark, root).select(top_category("categories").alias("category")).where(
        F.col("category").isNotNull())
    index = frequency_index(cats, "category")
    levels = index.count()
    rows = cats.join(F.broadcast(index.select("category", F.col("idx").cast("double").alias("idx"))), "category")
    k = min(components, levels)
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["idx"], outputCols=["onehot"], dropLast=False),
        PCA(k=k, inputCol="onehot", outputCol="pca"),
    ])
    model = pipeline.fit(rows)
    out = model.transform(rows).agg(
        F.count(F.lit(1)).alias("count_total"),
        Summarizer.mean(F.col("onehot")).alias("m1"),
        Summarizer.mean(F.col("pca")).alias("m2"),
    ).select("count_total", vector_to_array("m1").alias("meanVector_categoryOneHot"),
             vector_to_array("m2").alias("meanVector_categoryPCA"))
    return _report(spark, out, "category_encoding_report", root)


# ---------------------------------------------------------------- rating trees


def rating_rows(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """One row per rated review of a known product: features, label, a reviewer-level test flag and a validation flag.

    Features: price (missing prices take the mean price), also-viewed list
    length (0 when absent) and the one-hot top category (all zeros when
    missing), in a sparse vector. Test reviewers and validation reviews are
    keyed-random quarters, so they do not depend on how the rows are dealt.
    """
    products = load_products(spark, root)
    mean_price = products.agg(F.avg("price").alias("_mp"))
    index = frequency_index(products.select(top_category("categories").alias("category")), "category")
    levels = index.count()
    feats = products.select(
        "asin", "price", F.coalesce(F.array_size(list_under("related", "also_viewed")), F.lit(0)).alias("n_viewed"),
        top_category("categories").alias("category"),
    ).crossJoin(F.broadcast(mean_price)).join(index.select("category", F.col("idx").cast("double")), "category", "left")
    feats = feats.select("asin", F.coalesce("price", "_mp").cast("double").alias("price"), "n_viewed", F.coalesce("idx", F.lit(float(levels))).alias("idx"))
    reviews = load_reviews(spark, root).where(F.col("overall").isNotNull() & F.col("asin").isNotNull()).select(
        "asin", "reviewerID", "overall")
    joined = salted_join(reviews, feats, ["asin"], "inner", salt_by=["asin", "reviewerID", "overall"])
    inputs = ["price", "n_viewed"]
    if levels:  # an index past the last category gives all zeros
        encoder = OneHotEncoder(inputCol="idx", outputCol="onehot", handleInvalid="keep", dropLast=True)
        joined, inputs = encoder.fit(index.select(F.col("idx").cast("double"))).transform(joined), [*inputs, "onehot"]
    review = F.concat_ws("|", "reviewerID", "asin", F.col("overall").cast("string"))
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(joined).select(
        "features", F.col("overall").alias("label"),
        (keyed_uniform(seed, F.col("reviewerID")) < TEST_SHARE).alias("test"),
        (keyed_uniform(f"{seed}:validation", review) < VALIDATION_SHARE).alias("validation"),
    )


def _rmse(pred: DataFrame) -> float:
    return RegressionEvaluator(metricName="rmse", labelCol="label", predictionCol="prediction").evaluate(pred)


def rating_tree_regression(spark: SparkSession, root: str, seed: int = 0, depth: int = TREE_DEPTH) -> DataFrame:
    """Depth-5 regression tree of review rating on product features; RMSE on held-out reviewers."""
    rows = rating_rows(spark, root, seed).cache()
    try:
        train, test = rows.where(~F.col("test")), rows.where(F.col("test"))
        model = DecisionTreeRegressor(maxDepth=depth, seed=seed).fit(train)
        rmse = _rmse(model.transform(test))
    finally:
        rows.unpersist()
    return _report(spark, spark.createDataFrame([(float(rmse),)], "test_rmse double"), "rating_tree_regression", root)


def rating_tree_depth_tuning(spark: SparkSession, root: str, seed: int = 0, depths=TUNED_DEPTHS) -> DataFrame:
    """Depth chosen by validation RMSE on a 75/25 split of training rows, refit on all training rows."""
    rows = rating_rows(spark, root, seed).cache()
    try:
        train, test = rows.where(~F.col("test")), rows.where(F.col("test"))
        fitted, checked = train.where(~F.col("validation")), train.where(F.col("validation"))
        valid = [_rmse(DecisionTreeRegressor(maxDepth=d, seed=seed).fit(fitted).transform(checked)) for d in depths]
        best = list(depths)[min(range(len(valid)), key=lambda i: (valid[i], i))]
        rmse = _rmse(DecisionTreeRegressor(maxDepth=best, seed=seed).fit(train).transform(test))
    finally:
        rows.unpersist()
    row = [(float(rmse), *[float(v) for v in valid], int(best))]
    schema = "test_rmse double, " + ", ".join(f"valid_rmse_depth_{d} double" for d in depths) + ", best_depth int"
    return _report(spark, spark.createDataFrame(row, schema), "rating_tree_depth_tuning", root)
