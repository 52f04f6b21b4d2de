"""Laws of the fitted models, the leaderboard, the vote and the explanations."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from leaklens.operators import models as ml
from leaklens.operators import requests as rq
from leaklens.operators.distributions import density_band
from leaklens.operators.scoring import ensemble_predict, explain_readings
from leaklens.plans.training import METRICS, cross_validate_models, fit_model, training_rows
from leaklens.session import new_run_path
from leaklens.sources.tables import load_requests, load_tests
from tests.helpers import make_tests


def test_models_beat_the_majority(spark, base_models):
    for row in spark.read.parquet(f"{base_models}/metrics").collect():
        assert row["accuracy"] >= row["majority"] - 0.02, row


def test_importances_sum_to_one(spark, base_models):
    imp = spark.read.parquet(f"{base_models}/importance").groupBy("model").agg(F.sum("importance").alias("s"),
                                                                               F.min("importance").alias("m"))
    for row in imp.collect():
        assert row["s"] == pytest.approx(1.0) and row["m"] >= 0


def test_leaderboard_ranks(spark, base_models):
    board = spark.read.parquet(f"{base_models}/leaderboard").orderBy("rank").collect()
    assert [r["rank"] for r in board] == [1, 2, 3]
    assert [r["is_best"] for r in board] == [True, False, False]
    assert board[0]["accuracy"] >= board[1]["accuracy"] >= board[2]["accuracy"]


def test_vote_and_confidence(spark, sf0001, base_models):
    reqs = rq.valid_requests(load_requests(spark, sf0001))
    got = ensemble_predict(reqs, base_models).toPandas()
    assert got.request_id.is_unique and len(got) == reqs.count()
    votes = sum((got[f"{m}_label"] == "OK").astype(int) for m in ("forest", "boosted", "network"))
    assert (got.votes_ok == votes).all() and (got.n_models == 3).all()
    assert ((got.prediction == "OK") == (votes >= 2)).all()
    assert (got.confidence == votes.where(votes >= 2, 3 - votes) / 3).all()


def test_explanations(spark, sf0001):
    reqs = rq.valid_requests(load_requests(spark, sf0001)).where(F.coalesce(F.col("explain"), F.lit(False)))
    bands = density_band(load_tests(spark, sf0001))
    got = explain_readings(reqs, bands).toPandas()
    b = {r["channel"]: (r["lo"], r["hi"]) for r in bands.collect()}
    want = []
    for r in reqs.collect():
        marks = []
        for n in (1, 2, 3, 4):
            v = r[f"p{n}"]
            if v is None or n not in b:
                continue
            if v < b[n][0]:
                marks.append((r["request_id"], n, "below", b[n][0]))
            elif v > b[n][1]:
                marks.append((r["request_id"], n, "above", b[n][1]))
        want += marks or [(r["request_id"], None, "in_range", None)]
    def key(t):
        return (t[0], -1 if t[1] is None else t[1])

    rows = [(int(x.request_id), None if x.channel != x.channel or x.channel is None else int(x.channel), x.code,
             None if x.bound != x.bound or x.bound is None else float(x.bound)) for x in got.itertuples(index=False)]
    assert sorted(rows, key=key) == sorted(want, key=key)


def test_cross_validation_scores_every_train_row(spark, monkeypatch):
    tests = make_tests(spark, [{"p1": i % 10 / 2, "p2": 1.0, "p3": 1.0, "p4": 1.0, "verdict": "NOK" if i % 10 > 6 else "OK"} for i in range(400)])
    rows, scored, measure = training_rows(tests, "base", fit_rows=100), [], ml.accuracy_of

    def counted(scores):
        scored.extend(r.test_id for r in scores.select("test_id").collect())
        return measure(scores)

    monkeypatch.setattr(ml, "accuracy_of", counted)
    small = replace(rows.preset, forest_trees=3, forest_depth=2)
    ((_, _, k, mean, _),) = cross_validate_models(rows.train, small, ["forest"])
    assert rows.fit.count() < 200 < rows.n_train
    assert len(scored) == len(set(scored)) == rows.n_train
    assert k == small.cv_folds and mean > 0.9


def test_metrics_tell_how_many_rows_were_fitted(spark):
    tests = make_tests(spark, [{"p1": i % 10 / 2, "p2": 1.0, "p3": 1.0, "p4": 1.0, "verdict": "NOK" if i % 10 > 6 else "OK"} for i in range(400)])
    rows = training_rows(tests, "base", fit_rows=100)
    rows.preset = replace(rows.preset, forest_trees=3, forest_depth=2)
    metrics, _ = fit_model(rows, "forest", new_run_path(spark, "fit-test"))
    got = spark.createDataFrame([metrics], METRICS).first()
    assert got.n_train == rows.n_train and got.n_fit == rows.train.where("chosen").count() < 200


def test_tree_models_answer_once_for_rows_between_the_same_split_points(spark):
    rows = [{"p1": i % 50 / 10, "p2": i % 7 / 3, "p3": 1.0, "p4": i % 11 / 5, "verdict": "NOK" if i % 50 + i % 7 > 35 else "OK"} for i in range(600)]
    known = training_rows(make_tests(spark, rows), "base")
    fine = ml.apply_scaling(ml.feature_table(make_tests(spark, [r | {"p1": r["p1"] + i / 6000} for i, r in enumerate(rows)]), ("base",)), known.scaler)
    for model in ("forest", "boosted"):
        fitted = ml.estimator(model, replace(known.preset, forest_trees=5, forest_depth=4, boosted_rounds=4)).fit(known.fit)
        want = fitted.transform(fine).select("test_id", "prediction", ml.top_probability().alias("top_probability")).collect()

        asked = []

        class Counting:
            stages = fitted.stages

            def transform(self, cells):
                asked.append(cells.count())
                return fitted.transform(cells)

        got = ml.predict(Counting(), fine).select("test_id", "prediction", "top_probability").collect()
        assert sorted(got) == sorted(want) and len(got) == 600
        assert sum(asked) < 400


def test_split_cuts_each_label_in_the_order_of_the_hash(spark):
    tests = make_tests(spark, [{"p1": 1.0 + i / 100, "verdict": "NOK" if i % 3 else "OK"} for i in range(101)])
    features = ml.feature_table(tests, ("base",))
    split = ml.stratified_split(features)
    got = {r.test_id: r.split for r in split.collect()}
    hashed = features.select("test_id", "label", F.xxhash64(F.lit(ml.SEED), F.lit(0), F.col("test_id")).alias("h")).collect()
    for label in (0, 1):
        ids = [r.test_id for r in sorted(hashed, key=lambda r: (r.h, r.test_id)) if r.label == label]
        assert [got[i] for i in ids] == ["test"] * (len(ids) // 5) + ["train"] * (len(ids) - len(ids) // 5)
