"""Yield and pressure-profile aggregations.

Every figure here is a grouped aggregate with a map-side partial step, so a
task ships at most one small buffer per group key however many tests it
reads; grouping keys are channel (four values), sheet and shift.  Exact
quantiles use ``percentile``, whose buffer holds one counter per distinct
reading -- bounded by the three-decimal resolution of the gauges, not by
the row count.  ``approx_channel_quantiles`` is the variant for continuous
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.functions.stats import clamp, pct
from leaklens.operators.readings import (
    attributed_readings,
    channel_readings,
    plausible_expr,
)


def _count(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def _whole_days(first: F.Column, last: F.Column) -> F.Column:
    return F.floor(F.timestamp_diff("SECOND", first, last) / F.lit(86400.0)).cast("bigint")


def verdict_summary(tests: DataFrame) -> DataFrame:
    """Counts of line verdicts over all tests and the two yield rates."""
    v = F.col("verdict")
    return tests.agg(
        F.count(F.lit(1)).alias("total"),
        _count(v == "OK").alias("ok"),
        _count(v == "NOK").alias("nok"),
        _count(v == "UNKNOWN").alias("unknown"),
        F.count_distinct("sheet").alias("sheets"),
    ).select(
        "total", "ok", "nok", "unknown", "sheets",
        pct(F.col("ok"), F.col("ok") + F.col("nok")).alias("yield_decided"),
        pct(F.col("ok"), F.col("total")).alias("yield_all"),
    )


def dataset_statistics(tests: DataFrame) -> DataFrame:
    """Counts by verdict, shift, sheet and channel, and the covered date range.

    One scan with grouping sets: (verdict), (shift), (sheet) and the grand
    total, which also carries the channel counts and the date range.
    """
    aggs = tests.groupingSets(
        [["verdict"], ["shift"], ["sheet"], []], "verdict", "shift", "sheet"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("tested_at").alias("n_dated"),
        F.min("tested_at").alias("first_test"),
        F.max("tested_at").alias("last_test"),
        *[F.count(f"p{n}").alias(f"n_p{n}") for n in CHANNELS],
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits follow (verdict, shift, sheet): 0b011 -> verdict set, etc.
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_days = F.lit(None).cast("bigint")
    by_key = aggs.select(
        F.when(F.col("gid") == 3, "verdict").when(F.col("gid") == 5, "shift").when(F.col("gid") == 6, "sheet")
        .alias("dimension"),
        F.when(F.col("gid") == 3, F.col("verdict")).when(F.col("gid") == 5, F.col("shift"))
        .when(F.col("gid") == 6, F.col("sheet")).alias("key"),
        "n", null_ts.alias("first_test"), null_ts.alias("last_test"), null_days.alias("days"),
    ).where(F.col("dimension").isNotNull() & F.col("key").isNotNull())
    total = aggs.where(F.col("gid") == 7)
    channels = total.select(
        F.inline(F.array(*[
            F.struct(F.lit(str(n)).alias("key"), F.col(f"n_p{n}").alias("n")) for n in CHANNELS
        ]))
    ).where(F.col("n") > 0).select(
        F.lit("channel").alias("dimension"), "key", "n",
        null_ts.alias("first_test"), null_ts.alias("last_test"), null_days.alias("days"),
    )
    dates = total.select(
        F.lit("dates").alias("dimension"), F.lit(None).cast("string").alias("key"),
        F.col("n_dated").alias("n"), "first_test", "last_test",
        _whole_days(F.col("first_test"), F.col("last_test")).alias("days"),
    )
    return by_key.unionByName(channels).unionByName(dates).select(
        "dimension", "key", F.col("n").cast("bigint"), "first_test", "last_test", "days"
    )


def _yield_aggs():
    cv = F.col("channel_verdict")
    ok_p = plausible_expr()
    return [
        F.count(F.lit(1)).alias("total"),
        _count(ok_p & (cv == "OK")).alias("ok"),
        _count(ok_p & (cv == "NOK")).alias("nok"),
        _count(ok_p & (cv == "UNKNOWN")).alias("unknown"),
        _count(~ok_p).alias("implausible"),
    ]


def channel_yield(tests: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-channel OK/NOK/UNKNOWN counts under channel attribution.

    ``total`` counts every non-null reading; the verdict counts take only
    plausible readings, and the percentages divide by ``total``.
    """
    readings = attributed_readings(tests, carry=("test_id", "verdict", "failed_channels", *by))
    out = readings.groupBy(*by, "channel").agg(*_yield_aggs())
    return out.select(
        *by, F.col("channel").cast("int"), "total", "ok", "nok", "unknown", "implausible",
        pct(F.col("ok"), F.col("total")).alias("ok_pct"),
        pct(F.col("nok"), F.col("total")).alias("nok_pct"),
        pct(F.col("unknown"), F.col("total")).alias("unknown_pct"),
    )


def strict_channel_yield(readings: DataFrame) -> DataFrame:
    """Strict rule on ``(channel, value, verdict, failed_channels)`` rows.

    A non-empty failed list decides every channel (listed fails, unlisted
    passes); with an empty list the test verdict applies to all channels and
    UNKNOWN is not counted.
    """
    listed = F.size("failed_channels") > 0
    hit = F.coalesce(F.array_contains("failed_channels", F.col("channel")), F.lit(False))
    v = F.col("verdict")
    is_ok = F.when(listed, ~hit).otherwise(v == "OK")
    is_nok = F.when(listed, hit).otherwise(v == "NOK")
    agg = readings.where(F.col("value").isNotNull()).groupBy("channel").agg(
        _count(is_ok).alias("ok"), _count(is_nok).alias("nok")
    )
    return agg.select(
        F.col("channel").cast("int"), "ok", "nok", (F.col("ok") + F.col("nok")).alias("total")
    ).where(F.col("total") > 0).select(
        "channel", "ok", "nok", "total",
        pct(F.col("ok"), F.col("total")).alias("ok_pct"),
        pct(F.col("nok"), F.col("total")).alias("nok_pct"),
    )


def channel_yield_strict(tests: DataFrame) -> DataFrame:
    return strict_channel_yield(
        channel_readings(tests, carry=("verdict", "failed_channels"), fields=("value",), present_only=True)
    )


def channel_ranking(yields: DataFrame) -> DataFrame:
    """Best and worst channel by ``ok_pct``; ties go to the lowest channel.

    Runs on the four-row yield table, so the unpartitioned window is tiny.
    """
    best = Window.orderBy(F.col("ok_pct").desc_nulls_last(), "channel")
    worst = Window.orderBy(F.col("ok_pct").asc_nulls_last(), "channel")
    return yields.select(
        "channel", "ok_pct",
        (F.row_number().over(best) == 1).alias("is_best"),
        (F.row_number().over(worst) == 1).alias("is_worst"),
    )


def channel_verdict_stats(tests: DataFrame) -> DataFrame:
    """Plausible readings per channel and channel verdict, plus raw interval extremes."""
    r = attributed_readings(tests, fields=("value", "lo", "hi"))
    pv = F.when(plausible_expr(), F.col("value"))
    agg = r.groupBy("channel", "channel_verdict").agg(
        F.count(pv).alias("n"),
        F.avg(pv).alias("mean"),
        F.stddev_samp(pv).alias("sd"),
        F.min(pv).alias("min"),
        F.max(pv).alias("max"),
        F.percentile(pv, F.array(*[F.lit(x) for x in (0.5, 0.25, 0.75, 0.025, 0.975)])).alias("q"),
        F.min("lo").alias("lo_min"),
        F.max("hi").alias("hi_max"),
    )
    ch = Window.partitionBy("channel")
    is_ok = F.col("channel_verdict") == "OK"
    return agg.select(
        F.col("channel").cast("int"), "channel_verdict", F.col("n").cast("bigint"), "mean",
        F.col("q")[0].alias("median"), "sd", "min", "max",
        F.col("q")[1].alias("q25"), F.col("q")[2].alias("q75"),
        F.when(is_ok, F.col("q")[2] - F.col("q")[1]).alias("iqr"),
        F.when(is_ok, F.col("q")[3]).alias("band_lo"),
        F.when(is_ok, F.col("q")[4]).alias("band_hi"),
        F.min("lo_min").over(ch).alias("min_lo"),
        F.max("hi_max").over(ch).alias("max_hi"),
    ).where(F.col("n") > 0)


def channel_fail_deviation(tests: DataFrame) -> DataFrame:
    """Mean plausible NOK reading minus mean plausible OK reading, per channel."""
    r = attributed_readings(tests).where(plausible_expr())
    cv = F.col("channel_verdict")
    agg = r.groupBy("channel").agg(
        F.avg(F.when(cv == "OK", F.col("value"))).alias("ok_mean"),
        F.avg(F.when(cv == "NOK", F.col("value"))).alias("nok_mean"),
    ).where(F.col("ok_mean").isNotNull() & F.col("nok_mean").isNotNull())
    dev = F.col("nok_mean") - F.col("ok_mean")
    return agg.select(
        F.col("channel").cast("int"), "ok_mean", "nok_mean", dev.alias("deviation"),
        F.when(F.col("ok_mean") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * dev / F.col("ok_mean"))
        .alias("deviation_pct"),
    )


def channel_interval_profile(tests: DataFrame) -> DataFrame:
    """Recorded interval extremes, width and bounds by test verdict per channel."""
    r = channel_readings(tests, carry=("verdict",), fields=("value", "lo", "hi")).where(
        F.col("value").isNotNull() & F.col("lo").isNotNull() & F.col("hi").isNotNull()
    )
    ok = F.col("verdict") == "OK"
    nok = F.col("verdict") == "NOK"
    return r.groupBy("channel").agg(
        F.min("lo").alias("min_lo"),
        F.max("hi").alias("max_hi"),
        F.avg(F.col("hi") - F.col("lo")).alias("mean_width"),
        F.avg(F.when(ok, F.col("lo"))).alias("ok_mean_lo"),
        F.avg(F.when(ok, F.col("hi"))).alias("ok_mean_hi"),
        F.avg(F.when(nok, F.col("lo"))).alias("nok_mean_lo"),
        F.avg(F.when(nok, F.col("hi"))).alias("nok_mean_hi"),
        F.percentile(F.when(ok, F.col("lo")), F.lit(0.25)).alias("typical_lo"),
        F.percentile(F.when(ok, F.col("hi")), F.lit(0.75)).alias("typical_hi"),
    ).withColumn("channel", F.col("channel").cast("int"))


def pressure_envelope(tests: DataFrame) -> DataFrame:
    """Envelope of the recorded bounds per channel, overall, by verdict and for OK tests."""
    r = channel_readings(tests, carry=("verdict",), fields=("lo", "hi")).where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull()
    )
    ok = F.col("verdict") == "OK"
    nok = F.col("verdict") == "NOK"
    return r.groupBy("channel").agg(
        F.min("lo").alias("min_lo"),
        F.max("hi").alias("max_hi"),
        F.percentile("lo", F.lit(0.25)).alias("q25_lo"),
        F.percentile("hi", F.lit(0.75)).alias("q75_hi"),
        F.avg("lo").alias("mean_lo"),
        F.stddev_samp("lo").alias("sd_lo"),
        F.avg("hi").alias("mean_hi"),
        F.stddev_samp("hi").alias("sd_hi"),
        F.avg(F.when(ok, F.col("lo"))).alias("ok_mean_lo"),
        F.avg(F.when(ok, F.col("hi"))).alias("ok_mean_hi"),
        F.avg(F.when(nok, F.col("lo"))).alias("nok_mean_lo"),
        F.avg(F.when(nok, F.col("hi"))).alias("nok_mean_hi"),
        F.percentile(F.when(ok, F.col("lo")), F.lit(0.05)).alias("ok_band_lo"),
        F.percentile(F.when(ok, F.col("hi")), F.lit(0.95)).alias("ok_band_hi"),
    ).withColumn("channel", F.col("channel").cast("int"))


def sheet_yield(tests: DataFrame) -> DataFrame:
    """Verdict counts, both yield rates and covered dates per sheet name."""
    v = F.col("verdict")
    agg = tests.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("total"),
        _count(v == "OK").alias("ok"),
        _count(v == "NOK").alias("nok"),
        _count(v == "UNKNOWN").alias("unknown"),
        F.min("tested_at").alias("first_test"),
        F.max("tested_at").alias("last_test"),
    )
    return agg.select(
        "sheet", "total", "ok", "nok", "unknown",
        pct(F.col("ok"), F.col("ok") + F.col("nok")).alias("yield_decided"),
        pct(F.col("ok"), F.col("total")).alias("yield_all"),
        "first_test", "last_test",
        _whole_days(F.col("first_test"), F.col("last_test")).alias("days"),
    )


def sheet_channel_profile(tests: DataFrame) -> DataFrame:
    """Channel yield and passing-reading statistics within each sheet."""
    r = attributed_readings(tests, carry=("test_id", "verdict", "failed_channels", "sheet"))
    ok_v = F.when(plausible_expr() & (F.col("channel_verdict") == "OK"), F.col("value"))
    agg = r.groupBy("sheet", "channel").agg(*_yield_aggs(), F.avg(ok_v).alias("ok_mean"),
                                            F.stddev_samp(ok_v).alias("ok_sd"))
    return agg.select(
        "sheet", F.col("channel").cast("int"), "total", "ok", "nok", "unknown", "implausible",
        pct(F.col("ok"), F.col("total")).alias("ok_pct"), "ok_mean", "ok_sd",
    )


def shift_yield(tests: DataFrame) -> DataFrame:
    """Tests, OK, NOK and decided yield per sheet and shift (as typed)."""
    v = F.col("verdict")
    agg = tests.where(F.col("shift").isNotNull()).groupBy("sheet", "shift").agg(
        F.count(F.lit(1)).alias("n"), _count(v == "OK").alias("ok"), _count(v == "NOK").alias("nok")
    )
    return agg.select("sheet", "shift", "n", "ok", "nok",
                      pct(F.col("ok"), F.col("ok") + F.col("nok")).alias("yield_decided"))


def _mentions(n: int) -> F.Column:
    return F.size(F.filter("failed_channels", lambda x: x == F.lit(n)))


def sheet_failed_channels(tests: DataFrame) -> DataFrame:
    """Mentions of channels 1-4 among NOK tests per sheet, zero-filled.

    Each test contributes four counters; one aggregate by sheet sums them, so
    every sheet gets all four channels without a spine join.
    """
    nok = F.col("verdict") == "NOK"
    agg = tests.groupBy("sheet").agg(
        *[F.sum(F.when(nok, _mentions(n)).otherwise(F.lit(0))).cast("bigint").alias(f"m{n}") for n in CHANNELS]
    )
    return agg.select(
        "sheet",
        F.inline(F.array(*[F.struct(F.lit(n).alias("channel"), F.col(f"m{n}").alias("mentions")) for n in CHANNELS])),
    )


def failed_channel_pareto(tests: DataFrame) -> DataFrame:
    """Every channel number listed on NOK tests, ranked, with the total."""
    counts = (
        tests.where(F.col("verdict") == "NOK")
        .select(F.explode("failed_channels").alias("channel"))
        .groupBy("channel").agg(F.count(F.lit(1)).alias("mentions"))
    )
    # The result has one row per distinct channel number: a handful of rows.
    all_rows = Window.partitionBy(F.lit(1))
    top = Window.partitionBy(F.lit(1)).orderBy(F.col("mentions").desc(), "channel")
    return counts.select(
        F.col("channel").cast("int"), "mentions",
        F.sum("mentions").over(all_rows).cast("bigint").alias("total_mentions"),
        (F.row_number().over(top) == 1).alias("is_top"),
    )


def sheet_comparison(tests: DataFrame) -> DataFrame:
    """Sheet verdict counts beside unscreened reading statistics per channel."""
    r = channel_readings(tests, carry=("sheet", "verdict"), fields=("value",))
    v = F.col("verdict")
    agg = r.groupBy("sheet", "channel").agg(
        F.count(F.lit(1)).alias("tests"),
        _count(v == "OK").alias("ok"),
        _count(v == "NOK").alias("nok"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return agg.where(F.col("n") > 0).select(
        "sheet", F.col("channel").cast("int"), "tests", "ok", "nok",
        pct(F.col("ok"), F.col("ok") + F.col("nok")).alias("yield_decided"),
        "n", "mean", "sd", "min", "max",
    )


def channel_moments(tests: DataFrame) -> DataFrame:
    """Moments and spread figures per channel that seed the band search."""
    return moments_of(channel_readings(tests, carry=(), fields=("value",), present_only=True))


def moments_of(readings: DataFrame) -> DataFrame:
    """``channel_moments`` over non-null ``(channel, value)`` readings."""
    r = readings
    agg = r.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd_raw"),
        F.var_pop("value").alias("m2"),
        F.skewness("value").alias("skew_raw"),
        F.kurtosis("value").alias("kurt_raw"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    )
    sd = F.when(F.col("n") < 2, F.lit(0.1)).otherwise(F.col("sd_raw"))
    w0 = clamp(sd * F.lit(0.75), 0.05, 0.2)
    varies = F.col("m2") > 0
    return agg.select(
        F.col("channel").cast("int"), "n", "mean", sd.alias("sd"), "min", "max",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"),
        F.when(varies, F.col("skew_raw")).alias("skewness"),
        F.when(varies, F.col("kurt_raw")).alias("kurtosis"),
        (sd / (F.col("mean") + F.lit(1e-6))).alias("cv"),
        w0.alias("w0"),
        (F.lit(0.3) * w0).alias("spread"),
    )


def approx_channel_quantiles(tests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per sheet and channel (Greenwald-Khanna sketches).

    Each returned value is an actual reading whose rank is within n/accuracy
    of the exact one; the sketch merges map-side, so memory per group stays
    bounded even for continuous readings.
    """
    r = channel_readings(tests, carry=("sheet",), fields=("value",), present_only=True)
    probs = (0.05, 0.25, 0.5, 0.75, 0.95)
    agg = r.groupBy("sheet", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("q"),
    )
    return agg.select(
        "sheet", F.col("channel").cast("int"), "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("q05", "q25", "q50", "q75", "q95"))],
    )
