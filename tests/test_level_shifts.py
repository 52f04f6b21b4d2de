"""Level shifts, against the running sum worked out reading by reading."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from leaklens.operators import level_shifts as ls
from leaklens.operators.level_shifts import level_shifts
from leaklens.sources.tables import load_tests
from tests.helpers import make_tests


def _expected(tests):
    out = {}
    rows = [r for r in tests.collect() if r.verdict == "OK"]
    for n in range(1, 5):
        values = [r[f"p{n}"] for r in rows if r[f"p{n}"] is not None]
        if len(values) < 3:
            continue
        low, median, high = np.percentile(values, [25, 50, 75])
        own = sorted((r.tested_at, r.test_id, r[f"p{n}"]) for r in rows if r[f"p{n}"] is not None and r.tested_at)
        for direction, sign in (("up", 1), ("down", -1)) if high > low else ():
            total, run = 0.0, []
            for at, test, value in [*own, (None, None, -sign * 1e9)]:
                z = max(-3.0, min(3.0, 1.349 * (value - median) / (high - low)))
                total = max(0.0, total + sign * z - 0.5)
                if total > 0:
                    run.append((at, test, value, total))
                if (total == 0 or at is None) and run:
                    signal = [r[0] for r in run if r[3] > 8]
                    if signal:
                        out[n, direction, run[0][1]] = (run[0][0], signal[0], run[-1][0], len(run), pytest.approx(np.mean([r[2] for r in run])))
                    run = []
    return out


def _found(tests):
    return {(r.channel, r.direction, r.first_id): (r.started_at, r.signal_at, r.ended_at, r.n, r.level) for r in level_shifts(tests).collect()}


@pytest.mark.parametrize("partitions", ["1", "7", "60"])
def test_planted_shifts(spark, partitions):
    draw, start = random.Random(1), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        shift = 0.3 if 100 <= i < 400 else 0.0  # a shift long enough to cross many borders
        rows.append({"p1": round(draw.gauss(1 + shift, 0.05), 3), "p2": round(draw.gauss(2, 0.05), 3), "p3": 1.0,
                     "p4": None, "verdict": draw.choice(["OK", "OK", "NOK"]),
                     "tested_at": draw.choice([None, *[start + dt.timedelta(hours=i // 3)] * 20])})
    tests = make_tests(spark, rows).cache()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = _found(tests)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == _expected(tests)
    assert any(n > 100 for *_, n, _ in got.values())


def test_ranges_grow_in_number_not_in_size(spark, monkeypatch):
    draw, parts, carried = random.Random(2), set(), ls.carried_sums

    def seen(ends):
        parts.update(e.part for e in ends)
        return carried(ends)

    monkeypatch.setattr(ls, "carried_sums", seen)
    monkeypatch.setattr(ls, "RANGE_ROWS", 100, raising=False)
    tests = make_tests(spark, [{"p1": round(draw.gauss(1 + (1000 < i < 1200), 0.05), 3)} for i in range(3000)]).cache()
    assert _found(tests) == _expected(tests)
    assert len(parts) >= 25


def test_stored_tests(spark, sf001):
    tests = load_tests(spark, sf001)
    assert _found(tests) == _expected(tests)
    assert _found(make_tests(spark, [])) == {}
