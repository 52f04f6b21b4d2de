"""Level shifts: when a channel's passing readings moved to another level, and for how long.

Every reading adds its distance from the usual level to a running sum, less an allowance;
the sum never falls below 0, so it only grows while readings stay on one side.  Where it
passes a limit, the level has shifted.

The sum runs over all readings of a channel in order of time, but no task sees them all.
Readings are cut into ranges of time.  A first pass sums up each range by itself, from
which the sum at every border follows (a range either forgets what it starts with or adds
to it); a second pass finds the shifts of each range, given what it starts with, and shifts
that cross a border are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaklens.operators.distributions import pass_baseline
from leaklens.operators.ordered import default_buckets
from leaklens.operators.readings import channel_readings
from leaklens.session import shared_root

#: Normal deviations that are always allowed, beyond which a reading counts no more, and whose sum makes a shift.
ALLOWANCE, LIMIT, ALARM = 0.5, 3.0, 8.0
#: Readings in a range, about: a task holds one range in memory.
RANGE_ROWS = 500_000
DIRECTIONS = {"up": 1.0, "down": -1.0}
ENDS = "part int, channel int, direction string, total double, least double, alone double, first_id bigint"
PIECES = ("channel int, direction string, first_id bigint, started_at timestamp_ntz, signal_at timestamp_ntz, "
          "ended_at timestamp_ntz, n bigint, level_sum double")


def _sums(steps: np.ndarray, start: float) -> np.ndarray:
    """The running sum that never falls below 0, step by step."""
    out, value = np.empty(len(steps)), start
    for i, step in enumerate(steps.tolist()):
        value = value + step
        if value < 0.0:
            value = 0.0
        out[i] = value
    return out


def _by_part(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, str, pd.DataFrame, np.ndarray]]:
    """The readings of each channel of a range with their steps, for both directions."""
    rows = list(batches)
    if rows:
        for (part, channel), own in pd.concat(rows, ignore_index=True).groupby(["part", "channel"], sort=False):
            for direction, sign in DIRECTIONS.items():
                yield int(part), int(channel), direction, own, sign * own["z"].to_numpy() - ALLOWANCE


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What a range does to the sum it starts with."""
    for part, channel, direction, own, steps in _by_part(batches):
        sums = _sums(steps, 0.0)
        rest = np.flatnonzero(sums == 0.0)  # the run that is open at the end began behind the last of them
        begin = rest[-1] + 1 if len(rest) else 0
        first = int(own["test_id"].iloc[begin]) if begin < len(own) else -1
        yield pd.DataFrame([(part, channel, direction, steps.sum(), min(0.0, np.cumsum(steps).min()), sums[-1], first)],
                           columns=["part", "channel", "direction", "total", "least", "alone", "first_id"])


def carried_sums(ends: list) -> dict[tuple[int, int, str], tuple[float, int]]:
    """(sum, first test of the run it belongs to) at the start of every range."""
    out, now = {}, {}
    for e in sorted(ends, key=lambda e: e.part):
        start, first = now.get((e.channel, e.direction), (0.0, -1))
        out[e.part, e.channel, e.direction] = start, first
        if start + e.least > 0.0:  # the sum never came down to 0 on the way
            now[e.channel, e.direction] = start + e.total, first
        else:
            now[e.channel, e.direction] = e.alone, e.first_id
    return out


def _runs(batches: Iterator[pd.DataFrame], carried: dict) -> Iterator[pd.DataFrame]:
    """The runs of a range that raise an alarm, and the pieces of runs that cross its borders."""
    for part, channel, direction, own, steps in _by_part(batches):
        start, inherited = carried[part, channel, direction]
        sums = _sums(steps, start)
        above = np.r_[False, sums > 0.0, False]
        ids, at, value = own["test_id"].to_numpy(), own["tested_at"].to_numpy(), own["value"].to_numpy()
        out = []
        for a, b in zip(np.flatnonzero(above[1:] & ~above[:-1]), np.flatnonzero(above[:-1] & ~above[1:]), strict=True):
            signals = np.flatnonzero(sums[a:b] > ALARM)
            crosses = (a == 0 and start > 0.0) or b == len(sums)
            if len(signals) or crosses:
                first = inherited if a == 0 and start > 0.0 else ids[a]
                out.append((channel, direction, first, at[a], at[a + signals[0]] if len(signals) else None, at[b - 1], b - a, value[a:b].sum()))
        if out:
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield frame.astype({"signal_at": "datetime64[us]"})


def level_shifts(tests: DataFrame) -> DataFrame:
    """Every stretch of passing readings that left its channel's usual level, upwards or downwards.

    Distances are measured from the median of the passing baseline, in units of its
    interquartile range.  Channels without such a baseline have no rows.
    """
    usual = pass_baseline(tests).where("basis = 'ok' AND iqr > 0").select("channel", "median", "iqr")
    passed = tests.where("verdict = 'OK' AND tested_at IS NOT NULL")
    readings = channel_readings(passed, carry=("test_id", "tested_at"), fields=("value",), present_only=True)
    z = F.lit(1.349) * (F.col("value") - F.col("median")) / F.col("iqr")
    rows = readings.join(F.broadcast(usual), "channel").select(  # one row per channel
        F.col("channel").cast("int").alias("channel"), "tested_at", "test_id", "value",
        F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), z)).alias("z"))
    order = ["channel", "tested_at", "test_id"]
    # The borders are drawn from a sample: both passes must see the same ones.
    shared_root(tests.sparkSession)
    ranges = max(default_buckets(tests), -(-rows.count() // RANGE_ROWS))
    ranged = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    carried = carried_sums(ranged.mapInPandas(_ends, ENDS).collect())  # a few numbers for every range
    pieces = ranged.mapInPandas(lambda batches: _runs(batches, carried), PIECES)
    shifts = pieces.groupBy("channel", "direction", "first_id").agg(
        F.min("started_at").alias("started_at"), F.min("signal_at").alias("signal_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n").alias("n"), (F.sum("level_sum") / F.sum("n")).alias("level"))
    return shifts.where("signal_at IS NOT NULL")
