"""Sessions and final rates are the same however the requests are cut into batches, and equal a plain count."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leaklens.streaming import final_rates as fr
from leaklens.streaming import sessions as ss
from leaklens.streaming.scoring import REQUEST_SCHEMA

START = dt.datetime(2024, 5, 1)
HOUR = dt.timedelta(hours=1)


def _requests(seed):
    """Made-up requests in order of arrival: late ones, copies, invalid ones, and pauses of exactly an hour."""
    draw = random.Random(seed)
    rows, now = [], START
    for i in range(400):
        now += dt.timedelta(minutes=draw.choice([1, 5, 15, 60, 61, 200]))
        late = draw.choice([0, 0, 0, 0, 30, 60, 300, 361, 2000])
        p1 = draw.choice([0.5, 1.5, 2.5, None, 99.0 if i % 7 == 0 else 1.0])
        rows.append((i, draw.choice(["A", "A", "A", "B", "c "]), now - dt.timedelta(minutes=late), now, p1, 1.0, None, 2.0, None, None))
        if i % 20 == 19:
            rows.append(rows[-10])
    return rows


def _run(spark, tmp_path, rows, cuts, start):
    """Feed the rows in pieces, with a restart of the stream before each."""
    source = tmp_path / f"source-{len(cuts)}"
    source.mkdir()
    for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        folder = str(tmp_path / f"feed-{len(cuts)}-{k}")
        spark.createDataFrame(rows[a:b], REQUEST_SCHEMA).coalesce(1).write.parquet(folder)
        (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, name), source / f"part-{k}.parquet")
        start(str(source), str(tmp_path / f"out-{len(cuts)}")).awaitTermination()
    return str(tmp_path / f"out-{len(cuts)}")


def _valid(row):
    return all(p is None or 0 <= p <= 10 for p in row[4:8])


def _sessions(rows):
    out = []
    for station in {r[1] for r in rows}:
        own = sorted({r[0]: r for r in rows if r[1] == station}.values(), key=lambda r: r[2])
        for k, r in enumerate(own):
            if not k or r[2] - own[k - 1][2] > HOUR:
                out.append([station, r[2], r[2], 0, 0])
            out[-1][2:] = [r[2], out[-1][3] + 1, out[-1][4] + (not _valid(r))]
    return sorted(map(tuple, out))


@pytest.mark.parametrize("cuts", [[], [50, 51, 300]])
def test_sessions(spark, tmp_path, cuts):
    rows = _requests(1)
    random.Random(2).shuffle(rows)  # any order of arrival
    out = _run(spark, tmp_path, rows, cuts, lambda source, out: ss.watch_sessions(spark, source, out))
    got = ss.station_sessions(spark, out)
    assert sorted(map(tuple, got.select("station", "started_at", "ended_at", "requests", "invalid").collect())) == _sessions(rows)


def _rates(rows, lo, hi):
    """(windows, ids of late requests), request by request."""
    latest, windows, late, seen = {}, defaultdict(lambda: [0, 0]), set(), set()
    for r in rows:
        if r[0] in seen or not _valid(r):
            continue
        seen.add(r[0])
        before, latest[r[1]] = latest.get(r[1]), max(latest.get(r[1], r[2]), r[2])
        if before and r[2] < before - 6 * HOUR:
            late.add(r[0])
            continue
        quarter = r[2] - dt.timedelta(minutes=r[2].minute % 15)
        for k in range(4):
            window = windows[r[1], quarter - k * dt.timedelta(minutes=15)]
            window[0] += 1
            window[1] += r[4] is not None and not lo <= r[4] <= hi
    return sorted((*k, *v) for k, v in windows.items()), late


@pytest.mark.parametrize("cuts", [[], [50, 51, 300]])
def test_final_rates(spark, tmp_path, cuts):
    rows = _requests(3)
    bands = spark.createDataFrame([(1, 1.0, 2.0)], "channel int, lo double, hi double")
    out = _run(spark, tmp_path, rows, cuts, lambda source, out: fr.watch_rates(spark, source, bands, out))
    windows, late = _rates(rows, 1.0, 2.0)
    got = fr.final_rates(spark, out, ended=True).select("station", "window_start", "n", "outside").collect()
    assert sorted(map(tuple, got)) == windows
    assert {r.request_id for r in fr.late_requests(spark, out).collect()} == late and late
    # What is reported before the end never changes later.
    closed = {tuple(r) for r in fr.final_rates(spark, out).select("station", "window_start", "n", "outside").collect()}
    assert 0 < len(closed) < len(windows) and closed <= set(windows)
    assert fr.final_rates(spark, out).where(F.abs(F.col("outside_pct") - 100 * F.col("outside") / F.col("n")) > 1e-9).count() == 0
