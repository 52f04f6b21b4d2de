"""The latest earlier match, against a plain search, with one key spread over many ranges."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from leaklens.operators.lookback import latest_before

SCHEMA = "id bigint, unit string, at timestamp_ntz, note string"


def _rows(draw, n, first):
    """Made-up events: a unit with most rows, equal times, and missing units and times."""
    start = dt.datetime(2024, 1, 1)
    return [(first + i, draw.choice(["hot"] * 8 + ["a", "b", "c", None]),
             draw.choice([None, *[start + dt.timedelta(hours=draw.randrange(200))] * 9]), f"n{i}") for i in range(n)]


@pytest.mark.parametrize("partitions", ["1", "16"])
def test_equals_plain_search(spark, partitions):
    draw = random.Random(5)
    events, earlier = _rows(draw, 200, 0), _rows(draw, 60, 1000)
    want = {}
    for i, unit, at, _ in events:
        match = [(t, k) for k, u, t, _ in earlier if u == unit and u is not None and t is not None and at is not None and t <= at]
        want[i] = max(match)[1] if match else None
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for known in (earlier, []):
            frames = [spark.createDataFrame(rows, SCHEMA) for rows in (events, known)]
            got = latest_before(*frames, ["unit"], "at", "id").collect()
            assert {r.id: r.match and r.match.id for r in got} == (want if known else dict.fromkeys(want))
            assert len(got) == len(events)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
