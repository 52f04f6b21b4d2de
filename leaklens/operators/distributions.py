"""Distributions and ordered analytics per channel.

These split on the *test* verdict and apply no plausibility screen.
Order-dependent figures (trend, drift, Shapiro-Wilk ranks) get their
positions from ``ordered.positioned``; density estimates aggregate to counts
per distinct reading first, so their cost follows the gauge resolution
rather than the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.functions.stats import normal_quantile, pearson, polynomial, with_upper_tail
from leaklens.operators.ordered import default_buckets as default_parallelism
from leaklens.operators.ordered import positioned
from leaklens.operators.readings import attributed_readings, channel_readings, plausible_expr



def _quartiles():
    return F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))


def pass_baseline(tests: DataFrame, min_n: int = 3) -> DataFrame:
    """Statistics of OK readings per channel, falling back to all readings.

    Both candidate baselines are aggregated in one pass; the OK one is used
    when it has ``min_n`` readings.
    """
    r = channel_readings(tests, carry=("verdict",), fields=("value", "is_range"))
    ok = F.col("verdict") == "OK"
    v = F.col("value")
    okv = F.when(ok, v)
    agg = r.groupBy("channel").agg(
        F.count(okv).alias("n_ok"), F.avg(okv).alias("mean_ok"), F.stddev_pop(okv).alias("sd_ok"),
        F.min(okv).alias("min_ok"), F.max(okv).alias("max_ok"), F.percentile(okv, _quartiles()).alias("q_ok"),
        F.count(v).alias("n_all"), F.avg(v).alias("mean_all"), F.stddev_pop(v).alias("sd_all"),
        F.min(v).alias("min_all"), F.max(v).alias("max_all"), F.percentile(v, _quartiles()).alias("q_all"),
        F.count_if(ok).alias("ok_tests"),
        F.count_if(ok & F.coalesce(F.col("is_range"), F.lit(False))).alias("ok_ranges"),
    )
    use_ok = F.col("n_ok") >= min_n

    def pick(name: str):
        return F.when(use_ok, F.col(f"{name}_ok")).otherwise(F.col(f"{name}_all"))

    q = pick("q")
    return agg.where(use_ok | (F.col("n_all") >= min_n)).select(
        F.col("channel").cast("int"),
        F.when(use_ok, F.lit("ok")).otherwise(F.lit("all")).alias("basis"),
        pick("n").cast("bigint").alias("n"), pick("mean").alias("mean"), pick("sd").alias("sd_pop"),
        pick("min").alias("min"), pick("max").alias("max"),
        q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"), (q[2] - q[0]).alias("iqr"),
        F.try_divide(F.col("ok_ranges").cast("double"), F.col("ok_tests").cast("double")).alias("range_share"),
    )


def density_band(tests: DataFrame, grid: int = 1000) -> DataFrame:
    """Gaussian KDE of OK readings on an even grid: mode, half-peak band, peak.

    Readings collapse to ``(channel, value, count)``; the grid (``grid`` points
    per channel, built from the per-channel extremes) is joined on channel and
    each grid point sums ``count * kernel`` over the distinct readings.
    """
    ok = channel_readings(tests, carry=("verdict",), fields=("value",), present_only=True).where(
        F.col("verdict") == "OK"
    )
    counts = ok.groupBy("channel", "value").agg(F.count(F.lit(1)).alias("c"))
    stats = counts.groupBy("channel").agg(
        F.sum("c").alias("n"),
        F.min("value").alias("lo_v"),
        F.max("value").alias("hi_v"),
        # sample deviation from weighted moments of the distinct values
        F.sum(F.col("c") * F.col("value")).alias("s1"),
        F.sum(F.col("c") * F.col("value") * F.col("value")).alias("s2"),
    )
    exact_sd = ok.groupBy("channel").agg(F.stddev_samp("value").alias("sd"))
    stats = stats.join(exact_sd, "channel").where((F.col("n") >= 3) & (F.col("sd") > 0)).select(
        "channel", "n", "lo_v", "hi_v", "sd",
        (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
    )
    points = stats.select(
        "channel", "n", "h",
        F.posexplode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k", "_k"),
        "lo_v", "hi_v",
    ).select(
        "channel", "n", "h", "k",
        (F.col("lo_v") + F.col("k") * (F.col("hi_v") - F.col("lo_v")) / F.lit(float(grid - 1))).alias("x"),
    )
    # ``points`` has grid rows per channel: a fixed, small size.
    dens = (
        counts.join(F.broadcast(points), "channel")
        .groupBy("channel", "k", "x", "n", "h")
        .agg(F.sum(F.col("c") * F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (F.lit(2.0) * F.col("h") * F.col("h"))))
             .alias("s"))
        .select("channel", "k", "x", "n",
                (F.col("s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("f"))
    )
    peak = dens.groupBy("channel").agg(F.max("f").alias("peak"))
    marked = dens.join(peak, "channel")
    return marked.groupBy("channel", "n", "peak").agg(
        F.min_by("x", F.when(F.col("f") == F.col("peak"), F.col("k"))).alias("mode"),
        F.min_by("x", F.when(F.col("f") > F.col("peak") / 2, F.col("k"))).alias("lo"),
        F.max_by("x", F.when(F.col("f") > F.col("peak") / 2, F.col("k"))).alias("hi"),
    ).select(F.col("channel").cast("int"), F.col("n").cast("bigint"), "mode", "lo", "hi", "peak")


def credible_interval(tests: DataFrame) -> DataFrame:
    """Interval for the OK mean and the OK/NOK separation per channel."""
    r = channel_readings(tests, carry=("verdict",), fields=("value",), present_only=True)
    ok = F.when(F.col("verdict") == "OK", F.col("value"))
    nok = F.when(F.col("verdict") == "NOK", F.col("value"))
    agg = r.groupBy("channel").agg(
        F.count(ok).alias("n_ok"), F.count(nok).alias("n_nok"),
        F.avg(ok).alias("mean_ok"), F.stddev_pop(ok).alias("sd_ok"),
        F.avg(nok).alias("mean_nok_raw"), F.stddev_pop(nok).alias("sd_nok"),
    ).where(F.col("n_ok") >= 3)
    s_ok = F.col("sd_ok") + F.lit(1e-6)
    s_nok = F.col("sd_nok") + F.lit(1e-6)
    half = F.lit(1.96) * s_ok / F.sqrt(F.col("n_ok").cast("double"))
    has_nok = F.col("n_nok") >= 1
    return agg.select(
        F.col("channel").cast("int"), "n_ok", "n_nok", "mean_ok",
        (F.col("mean_ok") - half).alias("ci_lo"), (F.col("mean_ok") + half).alias("ci_hi"),
        F.when(has_nok, F.col("mean_nok_raw")).alias("mean_nok"),
        F.when(has_nok, F.abs(F.col("mean_ok") - F.col("mean_nok_raw")) / (s_ok + s_nok)).alias("separation"),
    )


# Royston (1995) polynomial coefficients for the Shapiro-Wilk weights and p-value.
_SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SW_C3 = (0.544, -0.39978, 0.025054, -6.714e-4)
_SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
_SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SW_C6 = (-0.4803, -0.082676, 0.0030302)
_SW_G = (-2.273, 0.459)


def normality_test(tests: DataFrame, calibrated_max: int = 5000, chunk: int = 1 << 20) -> DataFrame:
    """Shapiro-Wilk W and Royston's p-value for OK readings per channel.

    Readings reduce to counts per distinct value; exact rank ranges come
    from weighted positions over those values.  Each range is cut into
    pieces of at most ``chunk`` ranks and spread over tasks before the ranks
    are expanded, so a reading repeated millions of times is not expanded in
    one task.  The expected normal order statistics and weights are column
    expressions of (rank, n); the statistic is one aggregation over the ranks.
    """
    ok = channel_readings(tests, carry=("verdict",), fields=("value",), present_only=True).where(
        F.col("verdict") == "OK"
    )
    counts = ok.groupBy("channel", "value").agg(F.count(F.lit(1)).alias("c"))
    per_channel = counts.groupBy("channel").agg(
        F.sum("c").alias("n"),
        (F.sum(F.col("c") * F.col("value")) / F.sum("c")).alias("mean"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"),
    ).where((F.col("n") >= 4) & (F.col("vmax") > F.col("vmin")))
    placed = positioned(counts, "channel", [F.col("value")], weight="c")
    pieces = placed.select(
        "channel", "value", "pos", "c",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("c") - 1) / F.lit(chunk)))).alias("piece"),
    ).select(
        "channel", "value", (F.col("pos") + F.col("piece") * F.lit(chunk)).alias("start"),
        F.least(F.lit(chunk), F.col("c") - F.col("piece") * F.lit(chunk)).alias("len"),
    ).repartition(default_parallelism(tests))
    ranked = pieces.select(
        "channel", "value", F.explode(F.sequence(F.col("start") + 1, F.col("start") + F.col("len"))).alias("r")
    )
    n_ = F.col("n").cast("double")
    half = F.floor(F.col("n") / 2)
    # mirror index j (1..n/2) of each rank; 0 for the middle rank of odd n
    j = F.when(F.col("r") <= half, F.col("r")).when(F.col("r") > F.col("n") - half, F.col("n") + 1 - F.col("r")) \
        .otherwise(F.lit(0))

    def m_of(idx):
        return normal_quantile((idx.cast("double") - F.lit(0.375)) / (n_ + F.lit(0.25)))

    # The two ranks at each end have weights of their own (one at each end of five readings or fewer); all
    # others weigh in proportion to their expected normal order statistic, so one pass gives every sum.
    own = F.when(F.col("n") > 5, 2).otherwise(1)
    signed = F.when(F.col("r") <= half, F.col("m")).otherwise(-F.col("m"))

    def end(rank):
        return F.max(F.when(F.col("r") == rank, F.col("value")))

    sums = (
        ranked.join(F.broadcast(per_channel), "channel")
        .withColumn("j", j)
        .withColumn("m", F.when(F.col("j") > 0, m_of(F.col("j"))))
        .groupBy("channel", "n")
        .agg(
            F.sum(F.pow(F.col("m"), 2)).alias("summ2"),
            F.sum(F.pow(F.col("value") - F.col("mean"), 2)).alias("ss"),
            F.coalesce(F.sum(F.when(F.col("j") > own, signed * F.col("value"))), F.lit(0.0)).alias("inner"),
            (end(F.col("n")) - end(F.lit(1))).alias("outer1"), (end(F.col("n") - 1) - end(F.lit(2))).alias("outer2"),
        )
        .withColumn("m1", m_of(F.lit(1))).withColumn("m2", m_of(F.lit(2))).withColumn("rsn", F.lit(1.0) / F.sqrt(n_))
    )
    root = F.sqrt(F.col("summ2"))
    sums = sums.withColumn("a1", polynomial(_SW_C1, F.col("rsn")) - F.col("m1") / root) \
        .withColumn("a2", -F.col("m2") / root + polynomial(_SW_C2, F.col("rsn")))
    m1, m2, a1, a2 = F.col("m1"), F.col("m2"), F.col("a1"), F.col("a2")
    fac = F.when(
        F.col("n") > 5,
        F.sqrt((F.col("summ2") - 2 * m1 * m1 - 2 * m2 * m2) / (F.lit(1.0) - 2 * a1 * a1 - 2 * a2 * a2)),
    ).otherwise(F.sqrt((F.col("summ2") - 2 * m1 * m1) / (F.lit(1.0) - 2 * a1 * a1)))
    ax = a1 * F.col("outer1") + F.when(F.col("n") > 5, a2 * F.col("outer2")).otherwise(F.lit(0.0)) + F.col("inner") / fac
    out = sums.select("channel", "n", F.least(F.pow(ax, 2) / F.col("ss"), F.lit(1.0)).alias("w"))
    ln_n = F.log(n_)
    small = F.col("n") <= 11
    staged = out.withColumn("_y", F.log(F.lit(1.0) - F.col("w"))).withColumn("_gamma", polynomial(_SW_G, n_))
    staged = staged.withColumns({
        "_mu": F.when(small, polynomial(_SW_C3, n_)).otherwise(polynomial(_SW_C5, ln_n)),
        "_sigma": F.when(small, F.exp(polynomial(_SW_C4, n_))).otherwise(F.exp(polynomial(_SW_C6, ln_n))),
        "_y2": F.when(small, -F.log(F.col("_gamma") - F.col("_y"))).otherwise(F.col("_y")),
    }).withColumn("_z", (F.col("_y2") - F.col("_mu")) / F.col("_sigma"))
    staged = with_upper_tail(staged, "_z", "_tail")
    p = F.when(F.col("w") >= 1.0, F.lit(1.0)).when(small & (F.col("_y") >= F.col("_gamma")), F.lit(1e-99)) \
        .otherwise(F.col("_tail"))
    return staged.select(
        F.col("channel").cast("int"), F.col("n").cast("bigint"), "w", p.alias("p"),
        (p > 0.05).alias("is_normal"), (F.col("n") > calibrated_max).alias("large_n"),
    )


def _sequence_fit(tests: DataFrame, order: list) -> DataFrame:
    """Per channel, in this order of its readings: ``n``, the slope over the position, and the ``volatility`` of the steps.

    Readings are ranked within ranges of the order.  Each range reduces to a few sums, from
    which the figures of the whole sequence follow, so no ranked row is kept or joined.
    """
    readings = channel_readings(tests, carry=("test_id", "tested_at"), fields=("value",), present_only=True)
    ranged = readings.repartitionByRange("channel", *order).withColumn("_range", F.spark_partition_id())
    own = Window.partitionBy("_range", "channel").orderBy(*order)
    placed = ranged.withColumn("at", (F.row_number().over(own) - 1).cast("double")).withColumn("step", F.col("value") - F.lag("value").over(own))
    sums = placed.groupBy("channel", "_range").agg(
        F.count(F.lit(1)).alias("c"), F.avg("value").alias("mean"), F.covar_pop("at", "value").alias("covar"),
        F.min_by("value", "at").alias("first"), F.max_by("value", "at").alias("last"),
        F.coalesce(F.sum(F.col("step") * F.col("step")), F.lit(0.0)).alias("step2"),
    )
    # one row per channel and range
    before = Window.partitionBy("channel").orderBy("_range")
    whole = Window.partitionBy("channel")
    n = F.sum("c").over(whole)
    sums = sums.select(
        "*", n.alias("n"), (F.sum(F.col("c") * F.col("mean")).over(whole) / n).alias("overall"),
        (F.sum("c").over(before) - F.col("c")).alias("start"), (F.col("first") - F.lag("last").over(before)).alias("border"),
        F.first("first").over(before).alias("begin"),
    )
    middle = F.col("start") + (F.col("c") - 1) / 2 - (F.col("n") - 1) / 2
    size = F.col("n").cast("double")
    fit = sums.groupBy("channel", "n").agg(
        F.sum(F.col("c") * (F.col("covar") + middle * (F.col("mean") - F.col("overall")))).alias("covar"),
        F.sum(F.col("step2") + F.coalesce(F.col("border") * F.col("border"), F.lit(0.0))).alias("step2"),
        (F.max_by("last", "start") - F.first("begin")).alias("moved"),
    )
    steps = F.nullif(size - 1, F.lit(0.0))
    variance = F.col("step2") / steps - F.pow(F.col("moved") / steps, 2)
    return fit.select(
        "channel", "n", F.try_divide(F.col("covar") * 12, size * (size * size - 1)).alias("slope_raw"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("volatility"))


def channel_trend(tests: DataFrame) -> DataFrame:
    """Least-squares slope over test time (null dates last) and step volatility."""
    order = [F.col("tested_at").isNull(), F.col("tested_at"), F.col("test_id")]
    fit = _sequence_fit(tests, order).where(F.col("n") > 10)
    return fit.select(
        F.col("channel").cast("int"), "n", F.col("slope_raw").alias("slope"),
        F.when(F.col("slope_raw") > 0, "increasing").otherwise("decreasing").alias("trend"),
        "volatility",
    )


def channel_drift(tests: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Slope of readings in load order; stable below ``threshold`` bar per test."""
    fit = _sequence_fit(tests, [F.col("test_id")])
    slope = F.when(F.col("n") > 10, F.col("slope_raw"))
    drift = (
        F.when((F.col("n") <= 10) | (F.abs(slope) < threshold), "stable")
        .when(slope > 0, "increasing").otherwise("decreasing")
    )
    return fit.select(F.col("channel").cast("int"), "n", slope.alias("slope"), drift.alias("drift"))


def channel_correlation(tests: DataFrame) -> DataFrame:
    """Pearson matrix of the channels, pairwise-complete and with nulls as 0.

    One aggregate computes all ten channel pairs under both policies.
    """
    pairs = [(a, b) for a in CHANNELS for b in CHANNELS if a <= b]
    aggs = []
    for a, b in pairs:
        pa, pb = F.col(f"p{a}"), F.col(f"p{b}")
        za, zb = F.coalesce(pa, F.lit(0.0)), F.coalesce(pb, F.lit(0.0))
        aggs += [
            F.count_if(pa.isNotNull() & pb.isNotNull()).alias(f"n_pairwise_{a}{b}"),
            pearson(pa, pb).alias(f"r_pairwise_{a}{b}"),
            F.count(F.lit(1)).alias(f"n_zero_{a}{b}"),
            pearson(za, zb).alias(f"r_zero_{a}{b}"),
        ]
    agg = tests.agg(*aggs)
    rows = []
    for mode in ("pairwise", "zero"):
        for a in CHANNELS:
            for b in CHANNELS:
                lo, hi = min(a, b), max(a, b)
                n = F.col(f"n_{mode}_{lo}{hi}")
                r = F.when(n >= 2, F.col(f"r_{mode}_{lo}{hi}"))
                rows.append(F.struct(F.lit(mode).alias("mode"), F.lit(a).alias("a"), F.lit(b).alias("b"),
                                     n.cast("bigint").alias("n"), r.alias("r")))
    return agg.select(F.inline(F.array(*rows)))


def channel_health(tests: DataFrame) -> DataFrame:
    """Health score and risk level from the passing baseline's size and spread."""
    present = channel_readings(tests, carry=(), fields=("value",), present_only=True) \
        .groupBy("channel").agg(F.count(F.lit(1)).alias("_n"))
    base = pass_baseline(tests).select("channel", "n", "sd_pop")
    j = present.select(F.col("channel").cast("int").alias("channel")).join(base, "channel", "left")
    score = F.lit(50.0) * F.least(F.col("n") / F.lit(100.0), F.lit(1.0)) + F.lit(50.0) / (F.lit(1.0) + F.col("sd_pop"))
    return j.select(
        "channel", "n", "sd_pop", score.alias("score"),
        F.when(F.col("n").isNull(), "unknown").when(score > 80, "low").when(score > 60, "medium")
        .otherwise("high").alias("risk"),
    )


def baseline_anomalies(tests: DataFrame, k: int = 10, min_baseline: int = 10) -> DataFrame:
    """Plausible readings more than 3 sd from the channel's plausible OK baseline, top k by z."""
    return _baseline_z(tests, min_baseline).transform(lambda z: _top_z(z, k))


def _baseline_z(tests: DataFrame, min_baseline: int) -> DataFrame:
    r = attributed_readings(tests).where(plausible_expr())
    okv = F.when(F.col("channel_verdict") == "OK", F.col("value"))
    stats = r.groupBy("channel").agg(
        F.count(okv).alias("bn"), F.avg(okv).alias("bm"), F.stddev_samp(okv).alias("bsd")
    ).where(F.col("bn") > min_baseline)
    z = F.when(F.col("bsd") == 0, F.lit(0.0)).otherwise(F.abs(F.col("value") - F.col("bm")) / F.col("bsd"))
    # ``stats`` has one row per channel.
    return r.join(F.broadcast(stats), "channel").select(
        "channel", "test_id", "value", z.alias("z"), "verdict"
    ).where(F.col("z") > 3)


def _top_z(z: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("channel").orderBy(F.col("z").desc(), F.col("test_id"))
    return z.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("channel").cast("int"), F.col("rank").cast("int"), "test_id", "value", "z", "verdict"
    )


def channel_scorecard(tests: DataFrame) -> DataFrame:
    """Score, grade and flags per channel from yield and passing-reading stability."""
    from leaklens.operators.yields import channel_yield

    y = channel_yield(tests).select("channel", "ok_pct", "nok_pct")
    r = attributed_readings(tests).where(plausible_expr() & (F.col("channel_verdict") == "OK"))
    st = r.groupBy("channel").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")) \
        .withColumn("channel", F.col("channel").cast("int"))
    an = _baseline_z(tests, 10).groupBy(F.col("channel").cast("int").alias("channel")) \
        .agg(F.count(F.lit(1)).alias("anomalies"))
    j = y.join(st, "channel", "left").join(an, "channel", "left")
    stability = F.when((F.col("mean") > 0) & F.col("sd").isNotNull(),
                       F.lit(1.0) / (F.lit(1.0) + F.col("sd") / F.col("mean"))).otherwise(F.lit(1.0))
    score = F.lit(0.7) * F.col("ok_pct") + F.lit(30.0) * stability
    return j.select(
        "channel", "ok_pct", "nok_pct", stability.alias("stability"), score.alias("score"),
        F.when(score > 80, "excellent").when(score > 60, "stable").otherwise("critical").alias("grade"),
        (F.col("nok_pct") > 20).alias("high_failure"),
        (F.coalesce(F.col("anomalies"), F.lit(0)) > 5).alias("many_anomalies"),
    )
