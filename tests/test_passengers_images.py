import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.plans import images as im
from orchard.plans import passengers as ps
from orchard.sources.tables import SCHEMAS
from tests.oracle import check


@pytest.mark.parametrize("name", ["passenger_standardized", "passenger_rule_evaluation"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    check(getattr(ps, name)(spark, root), getattr(ps, f"{name.upper()}_SQL"), root)


def test_prediction_sample(spark, sf001):
    rows = ps.passenger_prediction_sample(spark, sf001, n=20, seed=4).collect()
    assert len(rows) == 20 and len({r.passenger_id for r in rows}) == 20
    assert all(r.passenger_id % 5 == 0 and r.predicted == int(r.q >= 0.5) for r in rows)
    assert sorted(rows) == sorted(ps.passenger_prediction_sample(spark, sf001, n=20, seed=4).collect())
    assert len(ps.passenger_prediction_sample(spark, sf001, n=10_000).collect()) == \
        ps.passengers(spark, sf001).where(ps.is_test()).count()


def test_dense_classifier_report_and_resume(spark, sf001, tmp_path):
    out = str(tmp_path / "net")
    rows = ps.passenger_dense_classifier(spark, sf001, out=out).collect()
    kinds = {}
    for r in rows:
        kinds.setdefault(r.kind, []).append(r)
    test = ps.passengers(spark, sf001).where(ps.is_test())
    majority = max(test.where("survived = 1").count(), test.where("survived = 0").count()) / test.count()
    assert kinds["test"][0].accuracy > majority
    assert sum(r.support for r in kinds["test_class"]) == test.count()
    epochs = [r.i for r in kinds["epoch"]]
    assert epochs == list(range(1, len(epochs) + 1)) and len(epochs) <= 10
    again = ps.passenger_dense_classifier(spark, sf001, out=out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_pixels_decode(spark, sf0001):
    rows = im.image_pixels_normalized(spark, sf0001).collect()
    raw = {r.image_id: r for r in im.read_table(spark, sf0001, "images").collect()}
    for r in rows:
        src = raw[r.image_id]
        want = np.frombuffer(src.pixels, dtype=np.uint8).astype(np.float32) / np.float32(255.0)
        assert r.n_values == src.height * src.width * src.channels == len(r.pixels)
        assert np.allclose(np.asarray(r.pixels, dtype=np.float32), want)
        k = (1 * src.width + 2) * src.channels + 1
        assert math.isclose(r.pixels[k], src.pixels[k] / 255.0, rel_tol=1e-6)


def test_pixels_skip_malformed(spark):
    # made-up images: one with a truncated byte string
    df = spark.createDataFrame([(1, "train", 0, 1, 2, 1, bytes([0, 255])), (2, "test", 1, 1, 2, 1, bytes([7]))],
                               "image_id long, split string, label int, height int, width int, channels int, pixels binary")
    ok = df.where(F.octet_length("pixels") == F.col("height") * F.col("width") * F.col("channels"))
    got = ok.select("image_id", im.bytes_to_unit_floats("pixels").alias("p")).collect()
    assert [(r.image_id, list(r.p)) for r in got] == [(1, [0.0, 1.0])]


def test_image_classifier_saves_and_reports(spark, sf0001, tmp_path):
    rows = im.image_dense_classifier(spark, sf0001, max_epochs=5, out=str(tmp_path / "img")).collect()
    assert {r.split for r in rows} <= {"train", "test"}
    imgs = im.image_pixels_normalized(spark, sf0001)
    for split in {r.split for r in rows}:
        assert sum(r.support for r in rows if r.split == split) == imgs.where(F.col("split") == split).count()


def test_pixels_are_decoded_a_few_images_at_a_time(spark, monkeypatch):
    raw = [bytes(range(i, i + n)) for i, n in enumerate((10, 0, 200, 10, 30))]
    images = spark.createDataFrame(list(enumerate(raw)), "image_id int, pixels binary").coalesce(1)
    monkeypatch.setattr(im, "TASK_VALUES", 40)
    rows = im.with_unit_floats(images).collect()
    assert [r.image_id for r in rows] == list(range(5))
    for r in rows:
        assert r.pixels == [float(np.float32(b) / np.float32(255)) for b in raw[r.image_id]]


def test_training_images_are_spread_over_tasks(spark, tmp_path, monkeypatch):
    draw = np.random.default_rng(0)
    rows = [(i, "test" if i % 5 == 0 else "train", i % 2, 4, 4, 3, draw.bytes(48)) for i in range(40)]
    spark.createDataFrame(rows, SCHEMAS["images"]).write.parquet(str(tmp_path / "images.parquet"))
    fit, tasks = im.nets.fit, []
    monkeypatch.setattr(im, "TASK_VALUES", 10 * 48)
    monkeypatch.setattr(im.nets, "fit", lambda data, *args, **options: tasks.append(data.rdd.getNumPartitions()) or fit(data, *args, **options))
    report = im.image_dense_classifier(spark, str(tmp_path), max_epochs=1, out=str(tmp_path / "out")).collect()
    assert tasks[0] > 1 and sum(r.support for r in report) == 40
