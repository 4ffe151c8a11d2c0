"""Saved models and early stopping: what a training job keeps while it runs, and when it ends.

A model store keeps the versions of one training run, named by its settings and data, so a job that is
started again continues its own run and never another one's. A version is a small Parquet table that
states how many pieces it has; one that a stop left unfinished lacks some and is passed over.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.nets import CHUNK, NetSpec, flatten, unflatten
from orchard.session import delete_path, list_names

_SCHEMA = "piece int, pieces int, weights binary, spec string, meta string"


def data_digest(data: DataFrame) -> str:
    """A digest of all rows in any order; repeated rows count."""
    row = F.xxhash64(*data.columns)
    return "-".join(str(x) for x in data.agg(F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 24))).first())


class ModelStore:
    """The saved versions of one training run under ``path``.

    ``settings`` is everything that shapes the model, ``data`` its training rows. With either changed, the
    run has a folder of its own. Only versions that this object saved are ever removed, and only after a
    later one is complete.
    """

    def __init__(self, spark: SparkSession, path: str, settings: dict, data: DataFrame):
        name = hashlib.sha256(json.dumps([settings, data_digest(data)], sort_keys=True).encode()).hexdigest()[:20]
        self.spark, self.path, self._made = spark, f"{path}/{name}", []

    def _versions(self) -> list[str]:
        return sorted(n for n in list_names(self.spark, self.path) if n.startswith("v"))

    def save(self, spec: NetSpec, params: list[np.ndarray], meta: dict) -> None:
        """Add a version; it counts once all of it is written."""
        last = self._versions()
        version = f"{self.path}/v{int(last[-1][1:]) + 1 if last else 0:08d}"
        flat = flatten(params)
        parts = [flat[i : i + CHUNK].tobytes() for i in range(0, len(flat), CHUNK)]
        rows = [(i, len(parts), w, None if i else spec.to_json(), None if i else json.dumps(meta)) for i, w in enumerate(parts)]
        self.spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.parquet(version)
        for old in self._made:
            delete_path(self.spark, old)
        self._made = [version]

    def load(self) -> tuple[NetSpec, list[np.ndarray], dict] | None:
        """(spec, weights, meta) of the last complete version, or None."""
        for version in reversed(self._versions()):
            rows = self.spark.read.schema(_SCHEMA).parquet(f"{self.path}/{version}").orderBy("piece").collect()
            if rows and len(rows) == rows[0].pieces:
                spec = NetSpec(**json.loads(rows[0].spec))
                return spec, unflatten(spec, np.concatenate([np.frombuffer(r.weights) for r in rows])), json.loads(rows[0].meta)
        return None


def early_stopping(history: DataFrame, run: Sequence[str], epoch: str, value: str, patience: int,
                   min_deltas: Sequence[float] = (0,), start_epoch: int = 1, lower_is_better: bool = False) -> DataFrame:
    """(run..., min_delta, epochs, best_epoch, best_value, stop_epoch) for every run and ``min_delta``.

    ``history`` has one row for each epoch of each run. From ``start_epoch`` on, an epoch is the best so far
    if its value beats the best by more than ``min_delta``; the run stops at the ``patience``-th epoch in a
    row that is not, and later epochs play no part. Missing values never improve. ``stop_epoch`` is null if
    patience never runs out, ``best_epoch`` and ``best_value`` are null if no epoch was watched.
    """
    kind = history.schema[value].dataType.simpleString()
    known = F.nanvl(F.col(value), F.lit(None)).cast(kind) if kind in ("double", "float") else F.col(value)
    runs = history.groupBy(*run).agg(F.array_sort(F.collect_list(F.struct(F.col(epoch).alias("epoch"), known.alias("value")))).alias("_seen"))
    runs = runs.withColumn("min_delta", F.explode(F.array(*[F.lit(d) for d in min_deltas])))
    better = "x.value < s.best - min_delta" if lower_is_better else "x.value > s.best + min_delta"
    state = "named_struct('epoch', {}, 'best', {}, 'waited', {}, 'stop', {})"
    step = f"""CASE WHEN s.stop IS NOT NULL OR x.epoch < {start_epoch} THEN s
        WHEN x.value IS NOT NULL AND (s.best IS NULL OR {better}) THEN {state.format("int(x.epoch)", "x.value", "0", "int(null)")}
        ELSE {state.format("s.epoch", "s.best", "s.waited + 1", f"if(s.waited + 1 >= {patience}, int(x.epoch), int(null))")} END"""
    first = state.format("int(null)", f"cast(null AS {kind})", "0", "int(null)")
    found = runs.withColumn("_end", F.expr(f"aggregate(_seen, {first}, (s, x) -> {step})"))
    return found.select(*run, "min_delta", F.size("_seen").alias("epochs"), F.col("_end.epoch").alias("best_epoch"),
                        F.col("_end.best").alias("best_value"), F.col("_end.stop").alias("stop_epoch"))


def must_stop(spark: SparkSession, values: list[float], patience: int, lower_is_better: bool = False) -> tuple[bool, bool]:
    """(stop, improved) after the last of a run's values so far."""
    rows = spark.createDataFrame([(0, i + 1, float(v)) for i, v in enumerate(values)], "run int, epoch int, value double")
    end = early_stopping(rows, ["run"], "epoch", "value", patience, lower_is_better=lower_is_better).first()
    return end.stop_epoch is not None, end.best_epoch == len(values)
