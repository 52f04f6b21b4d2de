"""Workbook files, rejected cells, exported history and what is measured on later data."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from leaklens.operators.bands import band_backtest
from leaklens.operators.rejects import upload_rejects
from leaklens.operators.scoring import history_scoring
from leaklens.plans.jobs import upload_refresh
from leaklens.session import new_run_path
from leaklens.sources.records import record_history
from leaklens.sources.store import read_current
from leaklens.streaming.monitor import monitor_stations, station_hours
from leaklens.streaming.scoring import REQUEST_SCHEMA
from leaklens.streaming.uploads import SUMMARY_SCHEMA, upload_log
from tests.helpers import counted, make_tests

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
FILES = "file_id bigint, path string, content binary"
CELLS = "workbook string, sheet string, sheet_index int, row_index bigint, col_index int, text string, cell_type string"


def _workbook(rows: list[str]) -> bytes:
    """A workbook made up for the test: one sheet with the given rows of cell XML, a date format and a unit format."""
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                           '<sheets><sheet name="Sayfa1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet7.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd\\.mm\\.yyyy"/>'
                         '<numFmt numFmtId="171" formatCode="[Red]0.00\\ &quot;mbar&quot;"/></numFmts><cellXfs>'
                         '<xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}><si><r><t>O</t></r><r><t>K</t></r></si></sst>",
        "xl/worksheets/sheet7.xml": f"<worksheet {MAIN}><sheetData>{''.join(f'<row>{r}</row>' for r in rows)}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def _text(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


HEADER = _text("A1", "Sıra No") + _text("B1", "Değer 1") + _text("C1", "Test OK") + _text("D1", "Tarih")
PASSED = '<c r="A2"><v>1</v></c><c r="B2" s="2"><v>0.81000000000000005</v></c><c r="C2" t="s"><v>0</v></c><c r="D2" s="1"><v>45292</v></c>'
FAILED = '<c r="A3"><v>2</v></c><c r="B3" t="e"><v>#N/A</v></c><c r="C3" t="str"><f>X1</f><v>NOK</v></c><c r="D3" s="1"/>'


def test_refresh_replaces_a_workbook_once(spark):
    stored = make_tests(spark, [{"workbook": "a.xlsx", "verdict": "NOK", "p1": 1.0, "failed_channels": [1]}, {"workbook": "kept.xlsx", "p1": 0.8}])
    files = spark.createDataFrame([(1, "a.xlsx", _workbook([HEADER, PASSED, FAILED])), (2, "kept.xlsx", b"cut")], FILES)
    folder = new_run_path(spark, "refresh-test")
    tests, read = counted(stored)
    got = {(r.section, r.key, r.metric): (r.before, r.after) for r in upload_refresh(files, tests, folder).collect()}
    assert read.value == 2  # each stored test once, for the merge and all figures
    assert got["verdict_summary", "", "total"] == (2.0, 3.0)
    assert got["verdict_summary", "", "yield_all"] == (50.0, 100 * 2 / 3)
    assert got["channel_yield", "1", "ok"] == (1.0, 2.0)
    merged = read_current(spark, f"{folder}/tests")
    assert sorted((r.test_id, r.workbook, r.verdict) for r in merged.collect()) == \
        [(1, "kept.xlsx", "OK"), (2, "a.xlsx", "OK"), (3, "a.xlsx", "NOK")]
    again = upload_refresh(files, merged, new_run_path(spark, "refresh-test"))
    assert again.where("NOT before <=> after").count() == 0


def test_log_reads_the_stored_tests_once(spark, tmp_path):
    spark.createDataFrame([(1, "a.xlsx", True, 3, 2, 1, 1)], SUMMARY_SCHEMA).write.parquet(f"{tmp_path}/files/batch=0")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    columns = "workbook string, verdict string"
    first = spark.createDataFrame([("a.xlsx", "OK"), ("b.xlsx", "NOK")], columns).mapInArrow(counted, columns)
    row = upload_log(spark, str(tmp_path), first).first()
    assert (row.tests, row.replaced, row.total, row.ok, row.nok) == (2, 1, 3, 1, 2)
    assert read.value == 2


def test_rejected_cells(spark):
    header = ["Değer 1", "Tarih", "Test OK", "Bimal OK", "Açıklama"]
    rows = [["0,8", "01.02.2024", "OK", "NOK", "x"], ["yok", "31.02.2024", "belki", "?", "-"], ["9", "", " ", "", "y"]]
    cells = [("w.xlsx", "S", 0, i, j, t, "s") for i, row in enumerate([header, *rows]) for j, t in enumerate(row)]
    got = {(r.row_index, r.field, r.text, r.reason) for r in upload_rejects(spark.createDataFrame(cells, CELLS)).collect()}
    assert got == {(2, "p1", "yok", "bad_reading"), (2, "tested_at", "31.02.2024", "bad_date"), (2, "verdict", "belki", "unknown_verdict"),
                   (2, "audit_verdict", "?", "unknown_verdict"), (3, "p1", "9", "implausible_reading")}


def test_exported_history(spark):
    first = '{"sira_no": 5, "tarih": "02.01.2023", "channel_1": 0, "channel_1_min": "0,7", "vardiya": "", "nok_channels": [3]}'
    moved = '{"nok_channels":[3],"tarih":"02.01.2023", "channel_1":0, "channel_1_min":"0,7", "vardiya":"", "sira_no":5}'
    other = json.dumps({"original_data": '{"test_result": "OK", "channel_2": 1.5}'})
    broken = json.dumps({"original_data": '{"test_res', "sira_no": 9})
    day = dt.datetime(2024, 1, 1)
    exports = spark.createDataFrame([
        (2, day, '{"data": [%s, {}, %s]}' % (moved, other)),
        (1, day + dt.timedelta(days=1), '{"data": [%s, %s, %s]}' % (first, json.dumps({"original_data": "{}"}), broken)),
    ], "export_id bigint, exported_at timestamp_ntz, body string")
    got = {(r.export_id, r.position): r for r in record_history(exports).collect()}
    assert set(got) == {(2, 0), (2, 2), (1, 2)}
    row = got[2, 0]
    assert (row.serial_no, row.row_index, row.p1, row.p1_lo, row.p1_hi, row.p2) == (5, None, 0.7, 0.7, None, None)
    assert (row.tested_at, row.shift, row.verdict, row.failed_channels) == (dt.datetime(2023, 1, 2), None, "UNKNOWN", [3])
    assert (got[2, 2].verdict, got[2, 2].p2, got[1, 2].serial_no) == ("OK", 1.5, 9)


def test_bands_on_later_tests(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    past = [{"p1": 1.0 + 0.01 * (i % 5), "tested_at": old} for i in range(20)]
    later = [{"p1": 1.02, "tested_at": new}, {"p1": 1.02, "tested_at": new, "verdict": "NOK"}, {"p1": 2.9, "tested_at": new},
             {"p1": None, "tested_at": new}, {"p1": 1.02, "tested_at": None}]
    tests, read = counted(make_tests(spark, past + later))
    got = {r.method: r for r in band_backtest(tests, new).collect()}
    assert read.value == 25  # each test once, for all methods
    assert set(got) == {"max_yield", "multi_objective", "robust", "adaptive", "adaptive_weighted"}
    for method in ("adaptive", "adaptive_weighted", "robust"):
        assert (got[method].past_success, got[method].future_n, got[method].future_success) == (1.0, 2, 0.5)
        assert got[method].coverage == 2 / 3
    values, weights = [1.0 + 0.01 * (i % 5) for i in range(20)], [0.5 + 0.5 * i / 19 for i in range(20)]
    mean = sum(v * w for v, w in zip(values, weights)) / sum(weights)
    var = sum(w * (v - mean) ** 2 for v, w in zip(values, weights)) / sum(weights)
    center = mean + 0.01 / (0.01 + var + 1e-6) * (sum(values[-6:]) / 6 - mean)
    assert abs((got["adaptive_weighted"].lo + got["adaptive_weighted"].hi) / 2 - center) < 1e-9


def test_history_without_models(spark):
    rows = history_scoring(make_tests(spark, [{"p1": 1.0}, {"p1": 99.0}]), None).collect()
    assert [(r.prediction, r.confidence, r.suspected_escape) for r in rows] == [(None, None, False)] * 2


def test_history_with_models(spark, base_models):
    tests = make_tests(spark, [{"p1": 0.8}, {"p1": 0.8}, {"p1": float("nan")}, {"p1": 11.0}, {"p1": None, "verdict": "NOK"}])
    got = {r.test_id: r for r in history_scoring(tests, base_models).collect()}
    assert (got[0].prediction, got[0].confidence) == (got[1].prediction, got[1].confidence)
    assert got[0].confidence > 0.5 and got[0].suspected_escape == (got[0].prediction == "NOK")
    assert got[2].prediction is None and got[3].confidence is None and got[4].prediction in ("OK", "NOK")


def test_station_hours_survive_a_restart(spark):
    hour = dt.datetime(2024, 3, 31, 2)
    source, out = new_run_path(spark, "requests"), new_run_path(spark, "monitor")
    bands = spark.createDataFrame([(1, 0.5, 1.0), (2, 1.0, 2.0)], "channel int, lo double, hi double")

    def send(*rows):
        full = [(i, "st", hour + dt.timedelta(minutes=m), hour, p1, p2, None, 1.0, "GECE", False) for i, m, p1, p2 in rows]
        spark.createDataFrame(full, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        monitor_stations(spark, source, bands, out).awaitTermination()

    send((1, 5, 0.4, 1.5), (2, 59, 1.0, None), (3, 7, 11.0, 1.5))
    send((1, 5, 0.4, 1.5), (4, 30, 1.1, None), (5, 60, 0.7, None))
    got = {(r.hour, r.channel): (r.n, r.below, r.above, r.out_pct) for r in station_hours(spark, out).collect()}
    assert got == {(hour, 1): (3, 1, 1, 200 / 3), (hour, 2): (1, 0, 0, 0.0), (hour + dt.timedelta(hours=1), 1): (1, 0, 0, 0.0)}
