"""Versions and overlaps of uploads, against plain comparisons, and the log of a stream of uploads."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F

from leaklens.operators.uploads import CONTENT, upload_changes, upload_overlap
from leaklens.plans import jobs
from leaklens.session import new_run_path
from leaklens.sources.tables import load_tests, read_table


@pytest.fixture(scope="module")
def uploads(spark, data_root):
    return jobs.read_uploads(read_table(spark, f"{data_root}/sf0.1", "workbook_files"), new_run_path(spark, "uploads-test"))


def _by_file(tests):
    out = {}
    for r in tests.collect():
        out.setdefault(r.file_id, {})[r.sheet, r.row_index] = r.asDict()
    return out


def test_changes_between_versions(uploads):
    scanned, tests = uploads
    files, order = _by_file(tests), [c for c in tests.columns if c not in ("file_id", "test_id", "sheet", "sheet_index", "row_index")]
    versions, want = {}, []
    for r in sorted(scanned.where("sheet IS NULL AND readable").collect(), key=lambda r: r.file_id):
        new, old = files.get(r.file_id, {}), versions.get(r.workbook)
        versions[r.workbook] = new
        for key in sorted(new.keys() | old.keys()) if old is not None else ():
            if key not in old or key not in new:
                want.append((r.file_id, r.workbook, *key, "added" if key in new else "removed", []))
            elif fields := [c for c in order if new[key][c] != old[key][c]]:
                want.append((r.file_id, r.workbook, *key, "changed", fields))
    got = sorted(tuple(r) for r in upload_changes(scanned, tests).collect())
    assert got == sorted(want) and got


def test_every_kind_of_change(spark):
    # Made-up versions of one workbook; the third is equal to the second, the last is empty.
    scanned = spark.createDataFrame([(i, "a.xlsx", None, True) for i in (1, 2, 3, 9)], "file_id bigint, workbook string, sheet string, readable boolean")
    rows = [(1, "S", 1, 0, "x", [1]), (1, "S", 2, 1, None, []), (2, "S", 1, 5, None, [1, 2]), (2, "S", 3, 1, None, []), (3, "S", 1, 0, None, [1, 2]), (3, "S", 3, 9, None, [])]
    tests = spark.createDataFrame(rows, "file_id bigint, sheet string, row_index bigint, test_id bigint, note string, failed_channels array<int>")
    got = sorted(tuple(r) for r in upload_changes(scanned, tests).collect())
    path = "a.xlsx"
    assert got == [(2, path, "S", 1, "changed", ["note", "failed_channels"]), (2, path, "S", 2, "removed", []), (2, path, "S", 3, "added", []),
                   (9, path, "S", 1, "removed", []), (9, path, "S", 3, "removed", [])]


def _overlaps(tests):
    sets = {}
    for r in tests.collect():
        if any(r[f"p{n}"] is not None for n in range(1, 5)):
            sets.setdefault(r.file_id, set()).add(tuple(r[c] for c in CONTENT))
    return {(max(a, b), min(a, b)): len(sets[a] & sets[b]) / min(len(sets[a]), len(sets[b])) for a, b in itertools.combinations(sets, 2)}


def test_overlaps(uploads):
    _, tests = uploads
    want = {k: v for k, v in _overlaps(tests).items() if v >= 0.5}
    assert {(r.file_id, r.earlier_id): r.share for r in upload_overlap(tests).collect()} == want and want


def test_overlaps_of_large_files_stay_within_their_error(spark):
    # Made-up files of very different size that share a known part of their tests.
    parts = {1: (0, 3000), 2: (600, 9000), 3: (1950, 60_000), 4: (2999, 5000)}
    rows = [spark.range(a, b).select(F.lit(i).cast("long").alias("file_id"), F.col("id").alias("serial_no")) for i, (a, b) in parts.items()]
    tests = rows[0].union(rows[1]).union(rows[2]).union(rows[3]).withColumns(
        {c: F.lit(1.0 if c == "p1" else None).cast("double" if c[0] == "p" else "string") for c in CONTENT[1:]})
    got = {(r.file_id, r.earlier_id): r.share for r in upload_overlap(tests, stand_ins=500).collect()}
    assert set(got) == {(2, 1), (3, 2), (4, 2), (4, 3)}
    assert got[2, 1] == pytest.approx(0.8, abs=0.06) and got[3, 2] == pytest.approx(7050 / 8400, abs=0.06) and got[4, 3] == 1.0
