"""Scoring goes on when there were too few tests to train a model."""

from __future__ import annotations

import datetime as dt

from leaklens.operators.scoring import ensemble_predict, model_backtest
from leaklens.plans import catalog, jobs
from leaklens.session import new_run_path
from tests.helpers import make_tests


def _requests(spark):
    rows = [(i, "ST-01", dt.datetime(2024, 1, 1, i), dt.datetime(2024, 1, 1, i), 0.8, None, 1.8, 2.4, "GECE", True) for i in range(3)]
    return spark.createDataFrame(rows, "request_id bigint, station string, ts timestamp_ntz, received_at timestamp_ntz, "
                                       "p1 double, p2 double, p3 double, p4 double, shift string, explain boolean")


def test_requests_are_kept(spark, tmp_path):
    data = str(tmp_path)
    make_tests(spark, [{"p1": 1.0}] * 10).write.parquet(f"{data}/leak_tests.parquet")
    _requests(spark).coalesce(1).write.parquet(f"{data}/score_requests.parquet")
    for rows in (catalog.ensemble_predict(spark, data).collect(), catalog.stream_scoring(spark, data).collect(), catalog.recent_predictions(spark, data).collect()):
        assert sorted(r.request_id for r in rows) == [0, 1, 2]
        assert {(r.prediction, r.confidence) for r in rows} == {(None, None)}
    assert catalog.model_backtest(spark, data).collect() == []


def test_same_columns_with_and_without(spark, base_models):
    requests = _requests(spark)
    assert ensemble_predict(requests, None).dtypes == ensemble_predict(requests, base_models).dtypes


def test_backtest_counts(spark, base_models):
    later = make_tests(spark, [{"p1": 0.8, "p2": 1.3, "p3": 1.8, "p4": 2.4, "verdict": v, "tested_at": dt.datetime(2025, m, 1)}
                               for m, v in [(1, "OK"), (1, "NOK"), (2, "UNKNOWN")]] + [{"tested_at": dt.datetime(2025, 3, 1)}])
    rows = {r.month: r for r in model_backtest(later, base_models).collect()}
    assert {m: (r.n, r.fails) for m, r in rows.items()} == {"2025-01": (2, 1), "2025-02": (1, 1)}
    assert rows["2025-01"].accuracy == 0.5  # equal readings get one prediction


def test_looking_for_copies_leaves_the_current_tests_alone(spark):
    folder, tests = new_run_path(spark, "copies-test"), make_tests(spark, [{"p1": 1.0}] * 3)
    jobs._store(tests, folder, "tests")
    assert jobs.repeated_test_rows(tests.limit(1).union(tests.limit(1)), folder).count() == 1
    assert jobs.current_tests(spark, folder).count() == 3
