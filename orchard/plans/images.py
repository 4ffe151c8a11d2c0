"""Cat / not-cat images: pixel decoding and a dense classifier with early stopping."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from orchard.functions.columns import keyed_uniform
from orchard.operators import nets
from orchard.operators.checkpoints import ModelStore, must_stop
from orchard.session import output_dir
from orchard.sources.tables import read_table

HIDDEN = [128, 64, 32, 16]
VALIDATION_SHARE = 0.2
#: Pixel values that a task decodes, or trains on, at a time.
TASK_VALUES = 8_000_000


@pandas_udf(T.ArrayType(T.FloatType()))
def bytes_to_unit_floats(raw: pd.Series) -> pd.Series:
    """Unsigned bytes as float32 values b / 255, in stored order (Arrow batches, vectorised)."""
    return raw.map(lambda b: (np.frombuffer(b, dtype=np.uint8).astype(np.float32) / np.float32(255.0)))


def with_unit_floats(images: DataFrame, pixels: str = "pixels") -> DataFrame:
    """``images`` with the bytes of ``pixels`` (never null) as ``bytes_to_unit_floats`` gives them.

    A few images are decoded at a time, because floats take four times the room of the bytes.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(pixels)
            raw = batch.column(at).cast(pa.large_binary())
            starts = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
            first = 0
            while first < len(raw):
                end = max(first + 1, int(np.searchsorted(starts, starts[first] + TASK_VALUES, "right")) - 1)
                values = np.frombuffer(raw.buffers()[2], np.uint8, starts[end] - starts[first], starts[first]) if starts[end] > starts[first] else np.empty(0, np.uint8)
                floats = pa.ListArray.from_arrays(pa.array(starts[first : end + 1] - starts[first], pa.int32()), pa.array(values.astype(np.float32) / np.float32(255)))
                columns = batch.slice(first, end - first).columns
                columns[at] = floats
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
                first = end

    return images.mapInArrow(decode, images.withColumn(pixels, F.lit(None).cast("array<float>")).schema)


def image_pixels_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Pixel bytes decoded to [0, 1] floats (row-major, channels last); malformed images left out."""
    images = read_table(spark, root, "images")
    ok = images.where(F.octet_length("pixels") == F.col("height") * F.col("width") * F.col("channels"))
    return with_unit_floats(ok.select("image_id", "split", "label", F.octet_length("pixels").cast("int").alias("n_values"), "pixels"))


def image_dense_classifier(spark: SparkSession, root: str, seed: int = 0, max_epochs: int = 100,
                           patience: int = 3, lr: float = 0.001, out: str | None = None) -> DataFrame:
    """12288-128-64-32-16-1 network; early stopping on validation loss, best weights kept and saved.

    The report scores the model reloaded from its saved weights, so a later
    reload scores the same.
    """
    out = out or output_dir(spark, "image_dense_classifier", root)
    px = image_pixels_normalized(spark, root)
    width = px.select("n_values").first()[0]
    per_task = max(1, TASK_VALUES // max(width, 1))
    table = nets.training_partitions(px.select(
        "image_id", F.col("pixels").cast("array<double>").alias("x"), F.array(F.col("label").cast("double")).alias("y"),
        F.when(F.col("split") == "test", F.lit("test"))
        .when(keyed_uniform(seed, F.col("image_id")) < VALIDATION_SHARE, F.lit("val")).otherwise(F.lit("train"))
        .alias("role"), "split", "label",
    ), per_task).cache()
    # inputs are centred on the training mean image inside the network
    mean_img = (table.where(F.col("role") == "train").select(F.posexplode("x").alias("i", "v"))
                .groupBy("i").agg(F.avg("v").alias("m")).orderBy("i").collect())
    shift = [float(r.m) for r in mean_img]
    # tanh hidden units and a small step generalise from a few dozen images
    spec = nets.NetSpec([width, *HIDDEN, 1], hidden="tanh", output="sigmoid", loss="bce", lr=lr, batch=8, seed=seed,
                        x_shift=shift, x_scale=[1.0] * width)
    train = nets.training_partitions(table.where(F.col("role") == "train"), per_task).cache()
    val = table.where(F.col("role") == "val")
    has_val = val.limit(1).count() > 0
    store = ModelStore(spark, os.path.join(out, "models"), {**spec.__dict__, "max_epochs": max_epochs, "patience": patience}, table)
    losses: list[float] = []

    def on_epoch(epoch, res, params):
        if has_val:
            loss = nets.evaluate(val, {0: spec}, params)[(0, "all")]["loss"]
        else:
            loss = res[0]["loss"]
        losses.append(loss)
        stop, improved = must_stop(spark, losses, patience, lower_is_better=True)
        if improved or len(losses) == 1:
            store.save(spec, params[0], {"epoch": epoch + 1, "val_loss": loss})
        return stop

    try:
        nets.fit(train, {0: spec}, max_epochs, on_epoch=on_epoch)
        _, best, _ = store.load()
        pred = nets.predict(table, spec, best, ["image_id", "split", "label"])
        pred = pred.withColumn("predicted", (F.element_at("prob", 1) >= 0.5).cast("int"))
        rep = pred.groupBy("split").agg(
            *[F.count_if((F.col("predicted") == c) & (F.col("label") == c)).alias(f"tp{c}") for c in (0, 1)],
            *[F.count_if(F.col("predicted") == c).alias(f"np{c}") for c in (0, 1)],
            *[F.count_if(F.col("label") == c).alias(f"sup{c}") for c in (0, 1)],
            F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc"),
        ).collect()
    finally:
        train.unpersist()
        table.unpersist()
    rows = []
    for r in rep:
        for c in (0, 1):
            rows.append((r.split, c, r[f"tp{c}"] / r[f"np{c}"] if r[f"np{c}"] else 0.0,
                         r[f"tp{c}"] / r[f"sup{c}"] if r[f"sup{c}"] else 0.0, int(r[f"sup{c}"]), float(r.acc)))
    return spark.createDataFrame(rows, "split string, label int, precision double, recall double, support bigint, "
                                       "accuracy double")


def save_network(spark: SparkSession, layers: list[np.ndarray], path: str) -> None:
    """Write a network's weights, one row per layer."""
    rows = [(i, list(w.shape), w.astype("<f8").tobytes()) for i, w in enumerate(layers)]
    spark.createDataFrame(rows, "layer int, shape array<int>, weights binary").coalesce(1).write.mode("overwrite").parquet(path)


def load_network(spark: SparkSession, path: str) -> list[np.ndarray]:
    """The weights that ``save_network`` wrote."""
    return [np.frombuffer(r.weights, "<f8").reshape(r.shape) for r in spark.read.parquet(path).orderBy("layer").collect()]


def apply_network(layers: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Output of a network without biases for images x[n, row, column, channel].

    Layers of four dimensions (kernel row, kernel column, input, output) are convolutions with relu and
    2 x 2 maximum pooling; those of two are dense with relu, the last one with a sigmoid.
    """
    for w in layers:
        if w.ndim == 4:
            windows = np.lib.stride_tricks.sliding_window_view(x, w.shape[:2], axis=(1, 2))
            x = np.maximum(np.tensordot(windows, w, axes=([4, 5, 3], [0, 1, 2])), 0)
            n, rows, columns, channels = x.shape
            x = x[:, : rows // 2 * 2, : columns // 2 * 2].reshape(n, rows // 2, 2, columns // 2, 2, channels).max((2, 4))
        else:
            x = x.reshape(len(x), -1) @ w
            x = np.maximum(x, 0) if w is not layers[-1] else 1 / (1 + np.exp(-x))
    return x[:, 0]


def image_batch_scoring(spark: SparkSession, root: str, model: str, shape: tuple[int, int, int] = (64, 64, 3)) -> DataFrame:
    """Probability and predicted label of every image of ``shape`` under the network saved at ``model``."""
    layers = load_network(spark, model)
    fitting = read_table(spark, root, "images").where(
        (F.col("height") == shape[0]) & (F.col("width") == shape[1]) & (F.col("channels") == shape[2])
        & (F.octet_length("pixels") == int(np.prod(shape))))
    decoded = with_unit_floats(fitting.select("image_id", "split", "label", F.octet_length("pixels").alias("n_values"), "pixels"))
    scored = score_images(decoded, lambda: lambda x: apply_network(layers, x.reshape(-1, *shape).astype(float)))
    return scored.select("image_id", "split", "label", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"))


def score_images(images: DataFrame, make_predict, batch_size: int = 64, out: str = "probability") -> DataFrame:
    """Batch inference with a supplied model over decoded images.

    ``make_predict`` is a zero-argument function returning
    ``predict(batch: np.ndarray[n, values]) -> np.ndarray[n]`` (for example a
    loader of an ONNX session); it runs once per Python worker, and rows
    reach it in Arrow batches of ``batch_size``.
    """
    from pyspark.ml.functions import predict_batch_udf

    def factory():
        predict = make_predict()
        return lambda x: np.asarray(predict(x), dtype=np.float64).reshape(len(x))

    width = images.select(F.max("n_values")).first()[0] or 1
    udf = predict_batch_udf(factory, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[width]])
    return images.withColumn(out, udf(F.col("pixels").cast("array<float>")))
