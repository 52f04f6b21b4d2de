"""Quantiles from daily summaries stay within their stated error of the exact ranks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from leaklens.operators.summaries import QUANTILES, daily_summaries, period_quantiles
from leaklens.sources.tables import load_tests
from tests.helpers import make_tests


def _readings(tests, audit):
    found = defaultdict(list)
    for r in tests.select("tested_at", "sheet", "p1", "p2", "p3", "p4").collect():
        for n in range(1, 5):
            if r[f"p{n}"] is not None and r.tested_at is not None:
                for period in (f"{r.tested_at:%Y-%m}", f"{r.tested_at:%Y}", "all"):
                    for sheets in ["all", "audit"] if r.sheet == audit else ["all"]:
                        found[period, sheets, n].append(r[f"p{n}"])
    return found


def _check(tests, audit):
    want = _readings(tests, audit)
    got = {(r.period, r.sheets, r.channel): r for r in period_quantiles(daily_summaries(tests)).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        row = got[key]
        assert row.n == len(values)
        for name, p in QUANTILES.items():
            assert sum(v < row[name] for v in values) / len(values) <= p + 0.01
            assert sum(v <= row[name] for v in values) / len(values) >= p - 0.01


def test_stored_tests(spark, sf001):
    _check(load_tests(spark, sf001), "bimal değerleri")


def test_odd_tests(spark):
    # The only audited test has no time, so the audit sheet exists but has no readings.
    rows = [{"p1": 1.0, "tested_at": dt.datetime(2024, 2, 29)}, {"p1": None}, {"p1": 2.0, "tested_at": None, "sheet": "bimal değerleri"}]
    _check(make_tests(spark, rows), "bimal değerleri")
    _check(make_tests(spark, rows[:2]), "Sayfa1")
    assert period_quantiles(daily_summaries(make_tests(spark, []))).collect() == []
