"""One row per test and channel, and the per-channel verdict rules.

The stored table keeps four channel column groups (``p1``..``p4``).  Every
analysis that loops over channels runs instead on the long form built here:
an ``inline`` of a four-element array, a narrow map-only step that adds no
shuffle.  Only the channel fields a caller asks for are built, so the Parquet
scan keeps reading just those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens import CHANNELS

# Physically plausible pressure readings, in bar (both ends included).
PLAUSIBLE_MIN = 0.0
PLAUSIBLE_MAX = 3.5

_SUFFIX = {"value": "", "lo": "_lo", "hi": "_hi", "is_range": "_is_range"}
TEST_FIELDS = ("test_id", "sheet", "shift", "tested_at", "verdict", "audit_verdict", "failed_channels")


def channel_readings(
    tests: DataFrame,
    carry: Sequence[str] = TEST_FIELDS,
    fields: Sequence[str] = ("value", "lo", "hi", "is_range"),
    present_only: bool = False,
) -> DataFrame:
    """Unpivot ``p1..p4`` into ``(channel, value[, lo, hi, is_range])`` rows.

    ``carry`` are test columns copied onto every row; ``present_only`` drops
    rows whose reading is null.
    """
    structs = [
        F.struct(F.lit(n).alias("channel"), *[F.col(f"p{n}{_SUFFIX[f]}").alias(f) for f in fields])
        for n in CHANNELS
    ]
    out = tests.select(*carry, F.inline(F.array(*structs)))
    if present_only:
        out = out.where(F.col("value").isNotNull())
    return out


def listed_failed(channel: Column | str = "channel", failed: Column | str = "failed_channels") -> Column:
    ch = F.col(channel) if isinstance(channel, str) else channel
    fl = F.col(failed) if isinstance(failed, str) else failed
    return F.coalesce(F.array_contains(fl, ch), F.lit(False))


def channel_verdict_expr() -> Column:
    """A listed channel fails whatever the verdict; otherwise a decided test passes it."""
    return (
        F.when(listed_failed(), F.lit("NOK"))
        .when(F.col("verdict").isin("OK", "NOK"), F.lit("OK"))
        .otherwise(F.lit("UNKNOWN"))
    )


def plausible_expr(value: str = "value") -> Column:
    return F.col(value).between(F.lit(PLAUSIBLE_MIN), F.lit(PLAUSIBLE_MAX))


def attributed_readings(tests: DataFrame, carry: Sequence[str] = ("test_id", "verdict", "failed_channels"),
                        fields: Sequence[str] = ("value",)) -> DataFrame:
    """Non-null readings with ``channel_verdict`` and a ``plausible`` flag."""
    return (
        channel_readings(tests, carry=carry, fields=fields, present_only=True)
        .withColumn("channel_verdict", channel_verdict_expr())
        .withColumn("plausible", plausible_expr())
    )


def channel_attribution(tests: DataFrame) -> DataFrame:
    """Every measured channel of every test with its own verdict."""
    return attributed_readings(tests).select("test_id", "channel", "value", "verdict", "channel_verdict")


def plausibility_screen(tests: DataFrame, samples: int = 10) -> DataFrame:
    """Implausible readings per channel: count, extremes and the first examples.

    The first examples come from a ``row_number`` filter that Spark turns into
    a per-partition group limit before the shuffle, so only ``samples`` rows
    per channel and partition move.
    """
    readings = channel_readings(tests, carry=("test_id",), fields=("value",), present_only=True)
    bad = readings.where(~plausible_expr())
    summary = readings.groupBy("channel").agg(
        F.count_if(~plausible_expr()).alias("n"),
        F.min(F.when(~plausible_expr(), F.col("value"))).alias("min_value"),
        F.max(F.when(~plausible_expr(), F.col("value"))).alias("max_value"),
    )
    first = (
        bad.withColumn("rn", F.row_number().over(Window.partitionBy("channel").orderBy("test_id")))
        .where(F.col("rn") <= samples)
        .groupBy("channel")
        .agg(F.array_sort(F.collect_list("test_id")).alias("sample_ids"))
    )
    return (
        summary.join(first, "channel", "left")
        .select(
            F.col("channel").cast("int"),
            F.col("n").cast("bigint"),
            "min_value",
            "max_value",
            F.coalesce(F.col("sample_ids"), F.array().cast("array<bigint>")).alias("sample_ids"),
        )
    )
