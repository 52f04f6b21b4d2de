"""Exported records, the table store, and workbook cells on hand-made inputs."""

from __future__ import annotations

import json
import tempfile

from leaklens.operators import ingest as ing
from leaklens.sources.records import record_ingest
from leaklens.sources.store import read_current, write_version


def test_record_rules(spark):
    # Made-up export records covering the fallbacks.
    records = [
        {"sira_no": 5, "test_result": "OK", "channel_1": 0, "channel_1_min": 0.7, "channel_1_max": 0.8,
         "nok_channels": [3, 4], "deger_2": "0,812"},
        {"original_data": json.dumps({"sira_no": 9, "sheet_name": "bimal değerleri", "channel_3": "1.5",
                                      "nok_channels": "1, 2,x"}), "sira_no": 1},
        {"original_data": "{\"sira_no\": 9, \"cut", "sira_no": 2, "test_result": "NOK"},
        {},
    ]
    body = json.dumps({"data": records})
    exports = spark.createDataFrame([(0, "a.json", body)], "export_id bigint, path string, body string")
    rows = {r["position"]: r for r in record_ingest(exports).collect()}
    r0, r1, r2, r3 = rows[0], rows[1], rows[2], rows[3]
    assert (r0["serial_no"], r0["p1"], r0["p1_lo"], r0["p1_hi"], r0["p2"]) == (5, 0.7, 0.7, 0.8, 0.812)
    assert list(r0["failed_channels"]) == [3, 4]
    assert (r1["serial_no"], r1["sheet"], r1["p3"], list(r1["failed_channels"])) == (9, "bimal değerleri", 1.5, [1, 2])
    assert (r1["verdict"], r1["shift"], r1["audit_verdict"]) == ("UNKNOWN", "", "")
    assert (r2["serial_no"], r2["verdict"]) == (2, "NOK")
    assert (r3["serial_no"], r3["row_index"], r3["sheet"], r3["sheet_index"], r3["p4"]) == (3, 3, "Sayfa1", 0, 0.0)


def test_store_keeps_last_committed_version(spark):
    folder = tempfile.mkdtemp(prefix="leaklens-store-")
    write_version(spark.range(3), f"{folder}/t")
    write_version(spark.range(5), f"{folder}/t")
    assert read_current(spark, f"{folder}/t").count() == 5


CELLS_SCHEMA = "workbook string, sheet string, sheet_index int, row_index bigint, col_index int, text string, cell_type string"


def _cells(spark, sheets):
    rows = []
    for (wb, sheet, idx), grid in sheets.items():
        for r, line in enumerate(grid):
            for c, text in line.items():
                rows.append((wb, sheet, idx, r, c, text, "s"))
    return spark.createDataFrame(rows, CELLS_SCHEMA)


def test_headers_rows_and_markers(spark):
    # Made-up workbook cells: two sheets with different headers.
    header_a = {0: "Sıra No", 1: "Tarih", 2: "Değer", 3: "Value 3", 4: "Değer", 5: "TEST OK / NOK", 6: "Test OK 2",
                7: "Açıklama", 12: "BİMAL OK/NOK"}
    sheets = {
        ("w1.xlsx", "Sayfa1", 0): [header_a,
                                   {0: "1", 1: "03.04.2024", 2: "0,812", 3: "750-790", 4: "1250", 5: "tamam", 10: "3, 4"},
                                   {0: "2", 1: "31.02.2024", 2: "x", 5: "Fail", 6: "2", 10: "1 2", 12: "hata"},
                                   {9: "  "}],
        ("w1.xlsx", "bimal değerleri", 1): [{0: "SIRA NO", 1: "Tarih", 2: "Değer 1", 3: "Test Ok-Nok"},
                                            {0: "1", 2: "0.8", 3: "OK", 10: "NOK - tekrar"},
                                            {0: "2", 2: "0.9", 3: "NOK", 17: "2"}],
    }
    cells = _cells(spark, sheets)
    m = {(r["sheet"], r["col_index"]): r["field"] for r in ing.header_mapping(cells).collect()}
    # 'Değer' with no digit takes one more than the reading columns to its left;
    # the later of two columns reaching p3 stays unlabelled.
    assert (m[("Sayfa1", 2)], m[("Sayfa1", 3)], m[("Sayfa1", 4)]) == ("p1", "p3", "unlabelled")
    assert m[("Sayfa1", 0)] == "serial_no" and m[("Sayfa1", 5)] == "verdict" and m[("Sayfa1", 6)] == "verdict_extra"
    assert m[("Sayfa1", 12)] == "audit_verdict" and m[("Sayfa1", 7)] == "note"
    tests = {(r["sheet"], r["row_index"]): r for r in ing.workbook_tests(cells).collect()}
    assert len(tests) == 4  # the row holding only a blank cell is dropped
    a = tests[("Sayfa1", 1)]
    assert (a["test_id"], a["serial_no"], a["verdict"], list(a["failed_channels"])) == (0, 1, "OK", [3, 4])
    assert a["tested_at"].isoformat() == "2024-04-03T00:00:00"
    b = tests[("Sayfa1", 2)]
    assert (b["tested_at"], b["verdict"], b["audit_verdict"], list(b["failed_channels"])) == (None, "NOK", "NOK", [1, 2])
    c = tests[("bimal değerleri", 1)]
    d = tests[("bimal değerleri", 2)]
    assert (c["audit_verdict"], d["audit_verdict"]) == ("NOK", "OK")  # column 10 exists on this sheet
    assert list(d["failed_channels"]) == [2]  # column 17 fills an empty list
    assert (c["test_id"], d["test_id"]) == (2, 3)


def test_merge_twice_equals_merge_once(spark):
    sheets = {("new.xlsx", "Sayfa1", 0): [{0: "Sıra No", 1: "Değer 1", 2: "Test OK"}, {0: "1", 1: "0.8", 2: "OK"}]}
    cells = _cells(spark, sheets)
    stored = ing.workbook_tests(_cells(spark, {("old.xlsx", "Sayfa1", 0): [{0: "Sıra No", 1: "Test OK"}, {0: "1", 1: "OK"},
                                                                          {0: "2", 1: "NOK"}]}))
    once = ing.merge_tests(stored, ing.workbook_tests(cells))
    twice = ing.merge_tests(once, ing.workbook_tests(cells))
    assert sorted(once.select("test_id", "workbook").collect()) == sorted(twice.select("test_id", "workbook").collect())
    assert sorted(r["test_id"] for r in once.collect()) == [0, 1, 2]
