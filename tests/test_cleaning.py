import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators import cleaning as cl


def test_clean_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Unnamed (a)` int, `x/y` int")
    assert cl.clean_column_names(df).columns == ["Unnameda", "xy"]
    assert cl.clean_column_names(df, {"x/y": "ratio"}).columns == ["Unnameda", "ratio"]
    with pytest.raises(ValueError):
        cl.clean_column_names(spark.createDataFrame([(1, 2)], "`a b` int, ab int"))


def test_first_seen_index(spark):
    df = spark.createDataFrame([(0, "b"), (1, "a"), (2, "b"), (3, None), (4, "c")], "t int, v string")
    got = {r.v: r.v_code for r in cl.first_seen_index(df, "v", "t").collect()}
    assert got == {"b": 0, "a": 1, "c": 2, None: None}


def test_shape_union_split_first_rows(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "id long, g int")
    shape = cl.table_shape(df, F.col("g") == 0).first()
    assert (shape.rows, shape.columns, shape.matching) == (30, 2, 10)
    u = cl.union_by_name([df.select("id"), df.select("g")])
    assert u.count() == 60 and set(u.columns) == {"id", "g"}
    train, test = cl.train_test_split(df, "id", 0.25, seed=1)
    ids = [r.id for r in train.collect()] + [r.id for r in test.collect()]
    assert sorted(ids) == list(range(30))
    firsts = cl.first_rows(df, ["id"], by=["g"]).collect()
    assert sorted(r.id for r in firsts) == [0, 1, 2]


def test_score_images_with_supplied_model(spark, sf0001):
    from orchard.plans import images as im

    def make_predict():
        # a fixed linear scorer made up for the test
        return lambda x: x.mean(axis=1)

    rows = im.score_images(im.image_pixels_normalized(spark, sf0001), make_predict).collect()
    for r in rows:
        assert abs(r.probability - float(np.mean(r.pixels))) < 1e-5
