"""Uploads, merges and record loads share one current test table that analyses read."""

from __future__ import annotations

import json

import pytest

from leaklens.operators.ingest import merge_tests
from leaklens.operators.yields import verdict_summary
from leaklens.plans import catalog, jobs
from leaklens.session import new_run_path
from leaklens.sources import store
from tests.helpers import make_tests

CELLS = "workbook string, sheet string, sheet_index int, row_index bigint, col_index int, text string, cell_type string"


def _cells(spark, workbook, verdicts):
    """Cells of a workbook made up for the test: one reading and one verdict a row."""
    rows = [["Değer 1", "Test OK"], *(["0,8", v] for v in verdicts)]
    return spark.createDataFrame([(workbook, "S", 0, i, j, t, "s") for i, r in enumerate(rows) for j, t in enumerate(r)], CELLS)


def _rows(tests):
    return sorted((r.test_id, r.workbook, r.verdict) for r in tests.collect())


def _ids(tests):
    return sorted((r.test_id, r.workbook) for r in tests.collect())


def test_upload_stop_rerun_and_merge(spark, monkeypatch):
    folder = new_run_path(spark, "current-table-test")
    jobs.ingest_workbooks(_cells(spark, "a.xlsx", ["OK", "NOK"]), folder)
    first = [(0, "a.xlsx", "OK"), (1, "a.xlsx", "NOK")]
    assert _rows(jobs.current_tests(spark, folder)) == first

    upload = _cells(spark, "b.xlsx", ["OK"])
    with monkeypatch.context() as m:
        m.setattr(store, "_write_text", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            jobs.merge_upload(jobs.current_tests(spark, folder), upload, folder)
    assert _rows(jobs.current_tests(spark, folder)) == first

    for _ in range(2):
        jobs.merge_upload(jobs.current_tests(spark, folder), upload, folder)
        assert _rows(jobs.current_tests(spark, folder)) == [*first, (2, "b.xlsx", "OK")]
    assert verdict_summary(jobs.current_tests(spark, folder)).first().ok == 2


def test_merge_filters_the_stored_tests_where_they_are(spark):
    stored = make_tests(spark, [{"workbook": w} for w in ("a.xlsx", None, "b.xlsx", "b.xlsx")])
    none = make_tests(spark, [{}]).where("test_id < 0")
    assert _ids(merge_tests(stored, none)) == [(0, "a.xlsx"), (1, None), (2, "b.xlsx"), (3, "b.xlsx")]
    merged = merge_tests(stored, make_tests(spark, [{"workbook": "b.xlsx"}, {"workbook": None}]))
    assert _ids(merged) == [(0, "a.xlsx"), (1, None), (2, "b.xlsx"), (3, None)]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_upload_log_looks_for_copies_of_stored_tests_once(spark, sf0001, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    tests = catalog.load_tests(spark, sf0001)
    monkeypatch.setattr(catalog, "load_tests", lambda *_: tests.mapInArrow(counted, tests.schema))
    assert catalog.upload_log(spark, sf0001).count() > 0
    assert read.value == tests.count()


def test_upload_reply(spark):
    folder = new_run_path(spark, "upload-reply-test")
    row = jobs.upload_summary(_cells(spark, "a.xlsx", ["OK", "OK", "NOK", "belki"]), folder).first()
    assert (row.total, row.ok, row.nok, row.unknown, row.sheets) == (4, 2, 1, 1, 1)
    assert (row.yield_decided, row.yield_all, row.best_channel, row.worst_channel) == (pytest.approx(200 / 3), 50.0, 1, 1)
    assert jobs.current_tests(spark, folder).count() == 4


def test_record_load_reply(spark):
    records = [{"test_result": "OK", "channel_1": 0.8}, {"test_result": "NOK", "channel_1": 0.8, "nok_channels": [2]}, {}]
    exports = spark.createDataFrame([(1, json.dumps({"data": records}))], "export_id bigint, body string")
    folder = new_run_path(spark, "record-reply-test")
    got = {r.channel: (r.ok, r.nok, r.total) for r in jobs.record_channel_yield(exports, folder).collect()}
    assert got == {1: (2, 0, 2), 2: (1, 1, 2), 3: (2, 0, 2), 4: (2, 0, 2)}
    assert jobs.current_tests(spark, folder).count() == 3


def test_jobs_over_one_data_folder_share_the_table(spark, sf0001):
    merged = catalog.tests_merge(spark, sf0001)
    assert jobs.current_tests(spark, catalog.stored_tables(spark, sf0001)).count() == merged.count()
    assert catalog.stored_tables(spark, sf0001 + "/") == catalog.stored_tables(spark, sf0001)
