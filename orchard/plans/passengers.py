"""Ship passengers: standardised features, a fixed-rule evaluation, a review sample and a survival network.

Test rows are passengers with passenger_id mod 5 = 0; everything fitted
(means, standard deviations, the network) uses the other rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import keyed_uniform
from orchard.operators import nets
from orchard.operators.checkpoints import ModelStore, must_stop
from orchard.operators.metrics import binary_log_loss
from orchard.session import output_dir
from orchard.sources.tables import read_table

KEY = "passenger_id"
LABEL = "survived"
FEATURES = ["pclass", "sex_male", "age", "sib_sp", "parch", "fare", "embarked_c", "embarked_q", "embarked_s",
            "title_mr", "title_mrs", "title_miss", "title_master", "has_cabin"]
TEST_MODULUS = 5
VALIDATION_SHARE = 0.2
# Fixed survival score: women and boys (title master) are likely to survive.
RULE_HIGH, RULE_LOW, CUT = 0.9, 0.2, 0.5


def is_test():
    return F.col(KEY) % TEST_MODULUS == 0


def passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers")


def standardized_wide(df: DataFrame) -> DataFrame:
    """Features with NULLs filled by training means, then standardised by training population stds."""
    train = df.where(~is_test())
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in FEATURES]).first()
    filled = df.select(KEY, LABEL, *[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) for c in FEATURES])
    stds = filled.where(~is_test()).agg(*[F.stddev_pop(c).alias(c) for c in FEATURES]).first()
    return filled.select(KEY, LABEL, *[
        (F.when(F.lit(stds[c] or 0.0) > 0, (F.col(c) - F.lit(means[c])) / F.lit(stds[c] or 1.0))
         .otherwise(F.lit(0.0))).alias(c) for c in FEATURES
    ])


def passenger_standardized(spark: SparkSession, root: str) -> DataFrame:
    """(passenger_id, feature, z) for every passenger and feature, test rows included."""
    wide = standardized_wide(passengers(spark, root))
    return wide.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("z")) for c in FEATURES])).alias("_s")).select(
        KEY, "_s.feature", "_s.z")


def rule_predictions(df: DataFrame) -> DataFrame:
    q = F.when((F.col("sex_male") == 0) | (F.col("title_master") == 1), F.lit(RULE_HIGH)).otherwise(F.lit(RULE_LOW))
    return df.select(KEY, LABEL, q.alias("q")).withColumn("predicted", (F.col("q") >= CUT).cast("int")).withColumn(
        "split", F.when(is_test(), F.lit("test")).otherwise(F.lit("train")))


def _binary_metrics(pred: DataFrame, label: str, predicted: str, prob: str | None) -> DataFrame:
    """(split, metric, item, value) rows for a binary classifier, per split and pooled as 'all'."""
    both = pred.withColumn("split", F.col("split")).unionByName(pred.withColumn("split", F.lit("all")))
    y, p = F.col(label), F.col(predicted)
    aggs = [F.count(F.lit(1)).alias("n")]
    for t in (0, 1):
        for q in (0, 1):
            aggs.append(F.count_if((y == t) & (p == q)).alias(f"c{t}{q}"))
    if prob:
        aggs.append(F.avg(binary_log_loss(y.cast("double"), F.col(prob))).alias("ll"))
    s = both.groupBy("split").agg(*aggs)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    rows = []
    for t in (0, 1):
        for q in (0, 1):
            rows.append(F.struct(F.lit("confusion").alias("metric"), F.lit(f"{t}_{q}").alias("item"),
                                 F.col(f"c{t}{q}").cast("double").alias("value")))
    prec = {c: ratio(F.col(f"c{c}{c}"), F.col(f"c0{c}") + F.col(f"c1{c}")) for c in (0, 1)}
    rec = {c: ratio(F.col(f"c{c}{c}"), F.col(f"c{c}0") + F.col(f"c{c}1")) for c in (0, 1)}
    f1 = {c: ratio(2 * prec[c] * rec[c], prec[c] + rec[c]) for c in (0, 1)}
    sup = {c: (F.col(f"c{c}0") + F.col(f"c{c}1")).cast("double") for c in (0, 1)}
    for name, m in (("precision", prec), ("recall", rec), ("f1", f1)):
        for c in (0, 1):
            rows.append(F.struct(F.lit(name).alias("metric"), F.lit(str(c)).alias("item"), m[c].alias("value")))
        rows.append(F.struct(F.lit(name).alias("metric"), F.lit("macro avg").alias("item"),
                             ((m[0] + m[1]) / 2).alias("value")))
        rows.append(F.struct(F.lit(name).alias("metric"), F.lit("weighted avg").alias("item"),
                             ratio(m[0] * sup[0] + m[1] * sup[1], sup[0] + sup[1]).alias("value")))
    for c in (0, 1):
        rows.append(F.struct(F.lit("support").alias("metric"), F.lit(str(c)).alias("item"), sup[c].alias("value")))
    rows.append(F.struct(F.lit("accuracy").alias("metric"), F.lit("all").alias("item"),
                         ratio(F.col("c00") + F.col("c11"), F.col("n")).alias("value")))
    if prob:
        rows.append(F.struct(F.lit("log_loss").alias("metric"), F.lit("all").alias("item"), F.col("ll").alias("value")))
    return s.select("split", F.explode(F.array(*rows)).alias("_r")).select("split", "_r.metric", "_r.item", "_r.value")


def passenger_rule_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, per-class report, accuracy and log loss of the fixed rule, by split and pooled."""
    return _binary_metrics(rule_predictions(passengers(spark, root)), LABEL, "predicted", "q")


def passenger_prediction_sample(spark: SparkSession, root: str, n: int = 20, seed: int = 0) -> DataFrame:
    """n distinct test passengers drawn without replacement (keyed-random order), with predictions."""
    pred = rule_predictions(passengers(spark, root)).where(F.col("split") == "test")
    return pred.withColumn("_u", keyed_uniform(seed, F.col(KEY))).orderBy("_u", KEY).limit(n).select(
        KEY, LABEL, "q", "predicted")


def passenger_dense_classifier(spark: SparkSession, root: str, seed: int = 0, max_epochs: int = 10,
                               lr: float = 0.05, out: str | None = None) -> DataFrame:
    """14-16-16-1 network with per-epoch history, early stopping on training accuracy and a test report.

    The model is saved after every epoch that improves training accuracy. A
    rerun with the same settings and data resumes from the last saved model
    (or reuses it when training had finished); any other trains its own.
    """
    out = out or output_dir(spark, "passenger_dense_classifier", root)
    wide = standardized_wide(passengers(spark, root))
    table = wide.select(
        KEY, F.array(*[F.col(c) for c in FEATURES]).alias("x"), F.array(F.col(LABEL).cast("double")).alias("y"),
        F.when(is_test(), F.lit("test")).when(keyed_uniform(seed, F.col(KEY)) < VALIDATION_SHARE, F.lit("val"))
        .otherwise(F.lit("train")).alias("split"), F.col(LABEL),
    ).cache()
    spec = nets.NetSpec([len(FEATURES), 16, 16, 1], hidden="relu", output="sigmoid", loss="bce", lr=lr, batch=32,
                        seed=seed)
    train = nets.training_partitions(table.where(F.col("split") == "train")).cache()
    store = ModelStore(spark, os.path.join(out, "models"), {**spec.__dict__, "max_epochs": max_epochs}, table)
    saved = store.load()
    history: list[dict] = []
    params = None
    start = 0
    finished = False
    if saved is not None:
        _, params, meta = saved
        history, start, finished = meta.get("history", []), meta.get("epoch", 0), meta.get("finished", False)
    state = {"params": params, "history": history}

    def on_epoch(epoch, res, new_params):
        r = res[0]
        ev = nets.evaluate(table.where(F.col("split") == "val"), {0: spec}, new_params)
        val = ev.get((0, "all"), dict(loss=float("nan"), accuracy=float("nan")))
        state["history"].append(dict(epoch=epoch + 1, loss=r["loss"], accuracy=r["accuracy"],
                                     val_loss=val["loss"], val_accuracy=val["accuracy"]))
        stop, improved = must_stop(spark, [h["accuracy"] for h in state["history"]], patience=1)
        if improved or state["params"] is None:
            state["params"] = new_params[0]
            store.save(spec, new_params[0], {"epoch": epoch + 1, "history": state["history"]})
        return stop

    try:
        if not finished:
            init = {0: params} if params is not None else None
            nets.fit(train, {0: spec}, max_epochs, params=init, start_epoch=start, on_epoch=on_epoch)
            store.save(spec, state["params"], {"epoch": len(state["history"]), "history": state["history"], "finished": True})
        final = store.load()[1]
        pred = nets.predict(table.where(F.col("split") == "test"), spec, final, [KEY, LABEL])
        pred = pred.select(KEY, LABEL, F.element_at("prob", 1).alias("p"),
                           (F.element_at("prob", 1) >= 0.5).cast("int").alias("predicted")).cache()
        test_row = pred.agg(F.avg(binary_log_loss(F.col(LABEL).cast("double"), F.col("p"))).alias("loss"),
                            F.avg((F.col("predicted") == F.col(LABEL)).cast("double")).alias("acc")).first()
        per = []
        for c in (0, 1):
            r = pred.agg(F.count_if((F.col("predicted") == c) & (F.col(LABEL) == c)).alias("tp"),
                         F.count_if(F.col("predicted") == c).alias("np"), F.count_if(F.col(LABEL) == c).alias("sup")).first()
            per.append(("test_class", c, None, None, None, None, r.tp / r.np if r.np else 0.0,
                        r.tp / r.sup if r.sup else 0.0, int(r.sup)))
        pred.unpersist()
    finally:
        train.unpersist()
        table.unpersist()
    rows = [("epoch", h["epoch"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"], None, None, None)
            for h in state["history"]]
    rows.append(("test", 0, test_row.loss, test_row.acc, None, None, None, None, None))
    rows += per
    return spark.createDataFrame(rows, "kind string, i int, loss double, accuracy double, val_loss double, "
                                       "val_accuracy double, precision double, recall double, support bigint")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``passengers``.

_RULE_CTE = """
p AS (SELECT passenger_id, survived AS y,
             CASE WHEN sex_male = 0 OR title_master = 1 THEN 0.9 ELSE 0.2 END AS q,
             CASE WHEN passenger_id % 5 = 0 THEN 'test' ELSE 'train' END AS split FROM passengers),
b AS (SELECT *, CASE WHEN q >= 0.5 THEN 1 ELSE 0 END AS pr FROM p
      UNION ALL SELECT passenger_id, y, q, 'all', CASE WHEN q >= 0.5 THEN 1 ELSE 0 END FROM p)"""


PASSENGER_RULE_EVALUATION_SQL = f"""
WITH {_RULE_CTE},
c AS (SELECT split, t, q2, count(b.y) FILTER (WHERE b.y = t AND b.pr = q2) AS cnt
      FROM (SELECT DISTINCT split FROM b) s CROSS JOIN (VALUES (0), (1)) tt(t) CROSS JOIN (VALUES (0), (1)) qq(q2)
      LEFT JOIN b USING (split) GROUP BY split, t, q2),
k AS (SELECT split, cls,
             coalesce(sum(cnt) FILTER (WHERE t = cls AND q2 = cls) / nullif(sum(cnt) FILTER (WHERE q2 = cls), 0), 0) AS prec,
             coalesce(sum(cnt) FILTER (WHERE t = cls AND q2 = cls) / nullif(sum(cnt) FILTER (WHERE t = cls), 0), 0) AS rec,
             sum(cnt) FILTER (WHERE t = cls) AS sup
      FROM c CROSS JOIN (VALUES (0), (1)) cc(cls) GROUP BY split, cls),
f AS (SELECT *, coalesce(2 * prec * rec / nullif(prec + rec, 0), 0) AS f1 FROM k)
SELECT split, 'confusion' AS metric, CAST(t AS VARCHAR) || '_' || CAST(q2 AS VARCHAR) AS item, CAST(cnt AS DOUBLE) AS value FROM c
UNION ALL SELECT split, 'precision', CAST(cls AS VARCHAR), prec FROM f
UNION ALL SELECT split, 'recall', CAST(cls AS VARCHAR), rec FROM f
UNION ALL SELECT split, 'f1', CAST(cls AS VARCHAR), f1 FROM f
UNION ALL SELECT split, 'support', CAST(cls AS VARCHAR), CAST(sup AS DOUBLE) FROM f
UNION ALL SELECT split, m.metric, 'macro avg', avg(CASE m.metric WHEN 'precision' THEN prec WHEN 'recall' THEN rec ELSE f1 END)
  FROM f CROSS JOIN (VALUES ('precision'), ('recall'), ('f1')) m(metric) GROUP BY split, m.metric
UNION ALL SELECT split, m.metric, 'weighted avg',
  coalesce(sum(sup * CASE m.metric WHEN 'precision' THEN prec WHEN 'recall' THEN rec ELSE f1 END) / nullif(sum(sup), 0), 0)
  FROM f CROSS JOIN (VALUES ('precision'), ('recall'), ('f1')) m(metric) GROUP BY split, m.metric
UNION ALL SELECT split, 'accuracy', 'all', avg(CASE WHEN y = pr THEN 1.0 ELSE 0.0 END) FROM b GROUP BY split
UNION ALL SELECT split, 'log_loss', 'all',
  avg(-(y * ln(least(greatest(q, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(q, 1e-7), 1 - 1e-7))))
  FROM b GROUP BY split
"""

PASSENGER_STANDARDIZED_SQL = """
WITH m AS (SELECT {means} FROM passengers WHERE passenger_id % 5 <> 0),
f AS (SELECT passenger_id, {filled} FROM passengers, m),
s AS (SELECT {stds} FROM f WHERE passenger_id % 5 <> 0)
""".format(
    means=", ".join(f"avg({c}) AS {c}" for c in FEATURES),
    filled=", ".join(f"coalesce(CAST(passengers.{c} AS DOUBLE), m.{c}) AS {c}" for c in FEATURES),
    stds=", ".join(f"stddev_pop({c}) AS {c}_s, avg({c}) AS {c}_m" for c in FEATURES),
) + "\nUNION ALL ".join(
    f"SELECT passenger_id, '{c}' AS feature, CASE WHEN {c}_s > 0 THEN ({c} - {c}_m) / {c}_s ELSE 0.0 END AS z FROM f, s"
    for c in FEATURES
)
