"""The shared folder, stored versions, and filters that reach the scan."""

from __future__ import annotations

import json

import pytest

from leaklens.operators.yields import failed_channel_pareto
from leaklens.plans import catalog
from leaklens.session import shared_root
from leaklens.sources import store
from leaklens.sources.tables import load_tests


def test_a_session_without_shared_folder_is_refused(spark):
    class Bare:
        class conf:
            @staticmethod
            def get(key, default):
                return default

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(Bare)


def test_a_version_is_replaced_in_one_step(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    store.write_version(spark.range(3), table)
    store.write_version(spark.range(5), table)
    assert store.read_current(spark, table).count() == 5
    # A job that stops before the pointer moves leaves the stored table as it was.
    with monkeypatch.context() as m:
        m.setattr(store, "_write_text", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.write_version(spark.range(9), table)
    assert store.read_current(spark, table).count() == 5
    assert [p.name for p in tmp_path.joinpath("table").iterdir() if "_CURRENT." in p.name and not p.name.endswith(".crc")] == []


def test_json_records_keep_null_fields(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string").coalesce(1)
    path = store.write_version(df, str(tmp_path / "records"), fmt="json")
    lines = [r.value for r in spark.read.text(path).collect()]
    assert [json.loads(x) for x in lines] == [{"a": 1, "b": None}, {"a": 2, "b": "x"}]


def test_questions_about_failures_filter_in_the_scan(spark, sf0001):
    for df in (failed_channel_pareto(load_tests(spark, sf0001)), catalog.top_failure_reasons(spark, sf0001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(" in plan.split("PushedFilters:")[1].split("]")[0]
