"""Early stopping on hand-made histories, and saved models that survive stops and keep runs apart."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pytest
from orchard.operators.checkpoints import ModelStore, early_stopping
from orchard.plans import passengers, review_history
from orchard.sources.tables import read_table

NAN = float("nan")


def replay(values, patience, min_delta=0, start=1):
    best = best_epoch = None
    waited = 0
    for epoch, value in enumerate(values, 1):
        if epoch < start:
            continue
        if value is not None and value == value and (best is None or value > best + min_delta):
            best, best_epoch, waited = value, epoch, 0
        else:
            waited += 1
            if waited == patience:
                return best_epoch, best, epoch
    return best_epoch, best, None


@pytest.mark.parametrize("lower", [False, True])
@pytest.mark.parametrize(("patience", "start"), [(1, 1), (2, 1), (2, 3)])
def test_stops_like_a_loop(spark, patience, start, lower):
    runs = {"rises": [1, 2, 3, 4.0], "falls": [4, 3, 2, 1.0], "ties": [2, 2, 2, 2.0], "waves": [1, 5, 4, 6, 5, 5, 9.0], "gaps": [None, 3, NAN, 4, None, NAN, 8.0],
            "small steps": [1, 1.4, 1.8, 2.2, 2.6], "nothing": [None, NAN], "one": [7.0]}
    rows = [(run, i, None if v is None else float(v) * (-1 if lower else 1)) for run, values in runs.items() for i, v in enumerate(values, 1)]
    history = spark.createDataFrame(rows[::-1], "name string, step int, score double")
    found = early_stopping(history, ["name"], "step", "score", patience, (0.0, 0.5), start, lower).collect()
    assert len(found) == 2 * len(runs)
    for r in found:
        epoch, best, stop = replay(runs[r.name], patience, r.min_delta, start)
        assert (r.epochs, r.best_epoch, r.best_value, r.stop_epoch) == (len(runs[r.name]), epoch, -best if lower and best is not None else best, stop), r


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_over_monthly_reviews(spark, request, folder):
    root = request.getfixturevalue(folder)
    months = defaultdict(Counter)
    for r in read_table(spark, root, "reviews").select("asin", "unixReviewTime").where("asin is not null").collect():
        months[r.asin][datetime.datetime.fromtimestamp(r.unixReviewTime, datetime.timezone.utc).strftime("%Y-%m")] += 1
    wanted = set()
    for asin, counts in months.items():
        values = [counts[m] for m in sorted(counts)]
        wanted |= {(asin, d, len(values), *replay(values, 3, d, 5)) for d in (0, 1)}
    assert {tuple(r) for r in review_history.early_stopping_replay(spark, root).collect()} == wanted


def test_another_seed_trains_another_model_and_a_stopped_run_goes_on(spark, sf001, tmp_path, monkeypatch):
    def history(rows):
        return [tuple(r) for r in rows if r.kind == "epoch"]

    first = history(passengers.passenger_dense_classifier(spark, sf001, seed=0, max_epochs=4, out=str(tmp_path / "a")).collect())
    other = history(passengers.passenger_dense_classifier(spark, sf001, seed=1, max_epochs=4, out=str(tmp_path / "a")).collect())
    assert first != other

    save = ModelStore.save

    def save_then_stop(self, *args):
        save(self, *args)
        raise KeyboardInterrupt

    monkeypatch.setattr(ModelStore, "save", save_then_stop)
    with pytest.raises(KeyboardInterrupt):
        passengers.passenger_dense_classifier(spark, sf001, seed=0, max_epochs=4, out=str(tmp_path / "b"))
    monkeypatch.setattr(ModelStore, "save", save)
    resumed = history(passengers.passenger_dense_classifier(spark, sf001, seed=0, max_epochs=4, out=str(tmp_path / "b")).collect())
    assert resumed[0] == first[0] and [r[1] for r in resumed] == list(range(1, len(resumed) + 1))
