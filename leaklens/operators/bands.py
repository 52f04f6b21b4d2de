"""Pressure-band selection as one data job.

A band of a channel is ``[max(0, c - w/2), min(3, c + w/2)]`` for a center
``c`` and width ``w``.  Instead of re-scanning the tests for every candidate,
readings are reduced once to ``(channel, value, count, ok_count)`` -- a table
bounded by the gauge resolution -- and a grid of candidate bands (a fixed
number per channel) is broadcast and range-joined against it, so every
candidate is scored in the same pass.  The methods then pick per channel.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.functions.stats import clamp
from leaklens.operators.agreement import outcome_expr, outcome_filter, verdict_r2
from leaklens.operators.distributions import channel_correlation, channel_drift, density_band, pass_baseline
from leaklens.operators.ordered import positioned
from leaklens.operators.readings import channel_readings
from leaklens.operators.yields import moments_of
from leaklens.session import shared_root
from leaklens.sources.store import written_once

BAND_MAX = 3.0
CENTER_STEPS = 200
WIDTH_STEPS = 10
METHODS = ("max_yield", "multi_objective", "robust", "adaptive")
BAND_COLUMNS = ("method", "channel", "center", "lo", "hi", "width", "success", "n", "stability",
                "ci_lo", "ci_hi", "width_limit")


def band_readings(tests: DataFrame) -> DataFrame:
    """Non-null readings with the test fields band scoring needs."""
    return channel_readings(
        tests, carry=("test_id", "verdict", "audit_verdict", "failed_channels"), fields=("value",),
        present_only=True,
    ).withColumn("channel", F.col("channel").cast("int"))


def value_counts(readings: DataFrame) -> DataFrame:
    """Readings per channel and distinct value, and how many of them passed."""
    return readings.groupBy("channel", "value").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("verdict") == "OK").alias("c_ok")
    )


def band_edges(center: Column, width: Column) -> tuple[Column, Column]:
    half = width / F.lit(2.0)
    return F.greatest(F.lit(0.0), center - half), F.least(F.lit(BAND_MAX), center + half)


def score_bands(counts: DataFrame, bands: DataFrame, keys: list[str], slack: float = 0.0) -> DataFrame:
    """Add ``n``, ``ok`` and ``success`` (ok / n, 0 when empty) to each band.

    Readings up to ``slack`` beyond a bound count as inside.

    ``bands`` (channel, *keys, lo, hi) is a candidate grid of fixed size per
    channel and is broadcast; the range condition runs inside the broadcast
    hash join on channel.
    """
    vc = counts.select(F.col("channel").alias("_ch"), F.col("value").alias("_v"), "c", "c_ok")
    b = bands.select("channel", *keys, "lo", "hi")
    hit = vc.join(
        F.broadcast(b), (vc["_ch"] == b["channel"]) & vc["_v"].between(b["lo"] - slack, b["hi"] + slack)
    ).groupBy("channel", *keys).agg(F.sum("c").alias("_n"), F.sum("c_ok").alias("_ok"))
    out = bands.join(hit, ["channel", *keys], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    ok = F.coalesce(F.col("_ok"), F.lit(0)).cast("bigint")
    return out.withColumn("n", n).withColumn("ok", ok).drop("_n", "_ok").withColumn(
        "success", F.when(F.col("n") > 0, F.col("ok") / F.col("n")).otherwise(F.lit(0.0))
    )


def _centers(moments: DataFrame) -> DataFrame:
    a = F.greatest(F.lit(0.0), F.col("min"))
    b = F.least(F.lit(BAND_MAX), F.col("max"))
    steps = F.when(b >= a, F.lit(CENTER_STEPS)).otherwise(F.lit(0))
    return moments.select(
        "channel", "w0", "cv", a.alias("a"), b.alias("b"),
        F.explode(F.sequence(F.lit(0), steps)).alias("i"),
    ).select(
        "channel", "w0", "cv", F.col("i").cast("int"),
        (F.col("a") + F.col("i") * (F.col("b") - F.col("a")) / F.lit(float(CENTER_STEPS))).alias("center"),
    )


def _widths(frame: DataFrame, width_of) -> DataFrame:
    return frame.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(WIDTH_STEPS)))) \
        .withColumn("j", F.col("j").cast("int")).withColumn("width", width_of(F.col("j")))


def _grid(moments: DataFrame, width_of) -> DataFrame:
    g = _widths(_centers(moments), width_of)
    lo, hi = band_edges(F.col("center"), F.col("width"))
    return g.withColumn("lo", lo).withColumn("hi", hi)


def _yield_width(j: Column) -> Column:
    return j * F.lit(1.6) * F.col("w0") / F.lit(float(WIDTH_STEPS))


def band_success(tests: DataFrame) -> DataFrame:
    """Every candidate band of every channel with its share of passing readings."""
    readings = band_readings(tests)
    grid = _grid(moments_of(readings).select("channel", "min", "max", "w0", "cv"), _yield_width)
    scored = score_bands(value_counts(readings), grid, ["i", "j"])
    return scored.select("channel", "i", "j", "center", "width", "lo", "hi", "n", "ok", "success")


def _best(frame: DataFrame, *order: Column) -> DataFrame:
    # ``frame`` holds the fixed candidate grid: a few thousand rows per channel.
    w = Window.partitionBy("channel").orderBy(*order)
    return frame.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


def _in_band_sd(readings: DataFrame, bands: DataFrame) -> DataFrame:
    b = bands.select(F.col("channel").alias("_ch"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    # one band per channel is broadcast
    j = readings.join(F.broadcast(b), (readings["channel"] == b["_ch"]) & readings["value"].between(b["_lo"], b["_hi"]))
    return j.groupBy("channel").agg(F.stddev_samp("value").alias("s_in"))


def max_yield_band(tests: DataFrame, slack: float = 0.0) -> DataFrame:
    """Per channel the candidate with the highest success (ties: more readings, narrower, lower)."""
    readings = band_readings(tests)
    moments = moments_of(readings).select("channel", "min", "max", "w0", "cv")
    scored = score_bands(value_counts(readings), _grid(moments, _yield_width), ["i", "j"], slack).where(F.col("n") >= 1)
    best = _best(scored, F.col("success").desc(), F.col("n").desc(), F.col("width"), F.col("center"))
    sd = _in_band_sd(readings, best)
    out = best.join(sd, "channel", "left")
    s = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.coalesce(F.col("s_in"), F.lit(0.0)))
    half = F.lit(2.0) * s / F.sqrt(F.col("n").cast("double"))
    return out.select(
        F.lit("max_yield").alias("method"), "channel", "center", "lo", "hi", "width", "success", "n",
        (F.lit(1.0) / (F.lit(1.0) + F.col("cv"))).alias("stability"),
        clamp(F.col("center") - half, 0.0, BAND_MAX).alias("ci_lo"),
        clamp(F.col("center") + half, 0.0, BAND_MAX).alias("ci_hi"),
        (F.lit(1.3) * F.col("w0")).alias("width_limit"),
    )


def _compatibility(tests: DataFrame, readings: DataFrame, centers: DataFrame) -> DataFrame:
    """Audit compatibility score of each (channel, i, center)."""
    o = outcome_expr()
    flags = readings.select(
        "channel", "value",
        (F.col("audit_verdict") == "OK").alias("aok"),
        (o == "false_reject").alias("fr"),
        (F.col("audit_verdict") == "NOK").alias("anok"),
    ).groupBy("channel", "value").agg(
        F.bool_or(F.coalesce(F.col("aok"), F.lit(False))).alias("aok"),
        F.bool_or(F.coalesce(F.col("fr"), F.lit(False))).alias("fr"),
        F.bool_or(F.coalesce(F.col("anok"), F.lit(False))).alias("anok"),
    )
    c = centers.select(F.col("channel").alias("_ch"), "i", "center")
    # ``centers`` has at most 201 rows per channel; the distances to them are
    # aggregated to the nearest reading of each set.
    pairs = flags.join(F.broadcast(c), flags["channel"] == c["_ch"])
    dist = F.abs(F.col("value") - F.col("center"))
    d = pairs.groupBy("channel", "i", "center").agg(
        F.min(F.when(F.col("aok"), dist)).alias("d_aok"),
        F.min(F.when(F.col("fr"), dist)).alias("d_fr"),
        F.min(F.when(F.col("anok"), dist)).alias("d_anok"),
    )
    listing = tests.agg(
        F.count(F.lit(1)).alias("_tests"),
        *[F.count_if(F.coalesce(F.array_contains("failed_channels", F.lit(n)), F.lit(False))).alias(f"_l{n}")
          for n in CHANNELS],
    )
    share = listing.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("channel"), (F.col(f"_l{n}") / F.col("_tests")).alias("listed_share"))
        for n in CHANNELS
    ])))
    has_audit = tests.where(F.col("audit_verdict").isNotNull()).select(F.lit(1)).exists()
    d = d.join(share, "channel", "left")
    terms = F.array_compact(F.array(
        F.lit(1.5) * F.exp(F.lit(-0.3) * F.col("d_aok")),
        F.exp(F.lit(-0.5) * F.col("d_fr")),
        F.when(F.col("d_fr") < 0.1, F.lit(1.2)),
        F.lit(1.0) - F.exp(F.lit(-2.0) * F.col("d_anok")),
        F.lit(1.0) - F.col("listed_share"),
    ))
    mean_terms = F.when(F.size(terms) > 0,
                        F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) / F.size(terms)).otherwise(F.lit(0.5))
    no_audit = F.when(F.col("d_aok").isNotNull(), F.exp(-F.col("d_aok"))).otherwise(F.lit(0.5))
    return d.select("channel", "i", "center", F.when(has_audit, mean_terms).otherwise(no_audit).alias("score"))


def audit_compatibility(tests: DataFrame) -> DataFrame:
    """Compatibility of each candidate center with the audit verdicts."""
    readings = band_readings(tests)
    centers = _centers(moments_of(readings).select("channel", "min", "max", "w0", "cv"))
    return _compatibility(tests, readings, centers).select("channel", "i", "center", "score")


def _recentred(counts: DataFrame, chosen: DataFrame, slack: float) -> DataFrame:
    """Clip a chosen band to [0, 3] and score the clipped width centred again."""
    lo, hi = band_edges(F.col("center"), F.col("raw_width"))
    clipped = chosen.withColumn("_lo", lo).withColumn("_hi", hi).withColumn("width", F.col("_hi") - F.col("_lo"))
    lo2, hi2 = band_edges(F.col("center"), F.col("width"))
    again = clipped.withColumn("lo", lo2).withColumn("hi", hi2)
    scored = score_bands(counts, again.drop("_lo", "_hi"), [], slack)
    # Reported bounds are the first clipping of the chosen band.
    return scored.join(clipped.select("channel", "_lo", "_hi"), "channel") \
        .withColumn("lo", F.col("_lo")).withColumn("hi", F.col("_hi")).drop("_lo", "_hi")


def multi_objective_band(tests: DataFrame, slack: float = 0.0) -> DataFrame:
    """Per channel the band maximising 0.4 compatibility + 0.35 success + 0.25 narrowness."""
    readings = band_readings(tests)
    counts = value_counts(readings)
    moments = moments_of(readings).select("channel", "min", "max", "w0", "cv")
    centers = _centers(moments)
    compat = _compatibility(tests, readings, centers).select("channel", "i", "score")
    u = F.greatest(F.lit(0.05), F.least(F.lit(0.3), F.lit(1.3) * F.col("w0")))
    grid = _widths(centers, lambda j: F.lit(0.05) + j * (u - F.lit(0.05)) / F.lit(float(WIDTH_STEPS)))
    lo, hi = band_edges(F.col("center"), F.col("width"))
    grid = grid.withColumn("lo", lo).withColumn("hi", hi)
    scored = score_bands(counts, grid, ["i", "j"], slack).join(compat, ["channel", "i"])
    objective = (F.lit(0.4) * F.col("score") + F.lit(0.35) * F.col("success")
                 + F.lit(0.25) * (F.lit(1.0) - F.col("width") / (F.col("w0") + F.lit(1e-6))))
    best = _best(scored.withColumn("objective", objective),
                 F.col("objective").desc(), F.col("n").desc(), F.col("width"), F.col("center"))
    chosen = best.select("channel", "center", F.col("width").alias("raw_width"), "w0", "cv", "objective")
    out = _recentred(counts, chosen, slack)
    return out.select(
        F.lit("multi_objective").alias("method"), "channel", "center", "lo", "hi", "width", "success", "n",
        (F.lit(1.0) / (F.lit(1.0) + F.col("cv"))).alias("stability"),
        (F.col("center") - F.lit(0.1)).alias("ci_lo"), (F.col("center") + F.lit(0.1)).alias("ci_hi"),
        (F.lit(1.3) * F.col("w0")).alias("width_limit"), "objective",
    )


def robust_band(tests: DataFrame, slack: float = 0.0) -> DataFrame:
    """Band from a 10% trimmed mean, half the IQR, winsorised stability and the MAD."""
    readings = band_readings(tests)
    counts = value_counts(readings)
    moments = moments_of(readings).select("channel", "n", "cv", "q25", "median", "q75")
    # exact item positions of each distinct value: [pos, pos + c)
    placed = positioned(counts, "channel", [F.col("value")], weight="c").join(moments.select("channel", "n"), "channel")
    g = F.floor(F.col("n") * F.lit(0.1))
    g5 = F.floor(F.col("n") * F.lit(0.05))
    kept = F.greatest(F.lit(0), F.least(F.col("pos") + F.col("c"), F.col("n") - g) - F.greatest(F.col("pos"), g))

    def holds(k):
        return (F.col("pos") <= k) & (k < F.col("pos") + F.col("c"))

    trim = placed.groupBy("channel").agg(
        F.sum(F.col("value") * kept).alias("_sum_kept"),
        F.sum(kept).alias("_n_kept"),
        F.max(F.when(holds(g5), F.col("value"))).alias("w_lo"),
        F.max(F.when(holds(F.col("n") - F.lit(1) - g5), F.col("value"))).alias("w_hi"),
    )
    stats = moments.join(trim, "channel")
    wins = readings.join(F.broadcast(stats.select("channel", "w_lo", "w_hi", "median")), "channel")
    wv = F.least(F.greatest(F.col("value"), F.col("w_lo")), F.col("w_hi"))
    spread = wins.groupBy("channel").agg(
        F.stddev_pop(wv).alias("w_sd"), F.avg(wv).alias("w_mean"),
        F.percentile(F.abs(F.col("value") - F.col("median")), F.lit(0.5)).alias("mad"),
    )
    s = stats.join(spread, "channel")
    cv = F.when(F.col("n") > 10, F.col("w_sd") / (F.col("w_mean") + F.lit(1e-6))).otherwise(F.col("cv"))
    chosen = s.select(
        "channel", (F.col("_sum_kept") / F.col("_n_kept")).alias("center"),
        clamp(F.lit(0.5) * (F.col("q75") - F.col("q25")), 0.05, 0.3).alias("raw_width"),
        (F.lit(1.0) / (F.lit(1.0) + cv)).alias("stability"), "q25", "q75",
        (F.lit(2.0) * F.col("mad")).alias("width_limit"),
    )
    out = _recentred(counts, chosen, slack)
    return out.select(
        F.lit("robust").alias("method"), "channel", "center", "lo", "hi", "width", "success", "n", "stability",
        F.col("q25").alias("ci_lo"), F.col("q75").alias("ci_hi"), "width_limit",
    )


def _rising_moments(placed: DataFrame, overall: DataFrame) -> DataFrame:
    """Mean and deviation per channel with weights that rise evenly from 0.5 (first reading) to 1 (last)."""
    rows = placed.join(F.broadcast(overall), "channel")
    weight = F.lit(0.5) + F.lit(0.5) * F.col("pos") / F.greatest(F.col("n") - 1, F.lit(1))
    off = F.col("value") - F.col("m")
    sums = rows.groupBy("channel", "n", "m").agg(
        F.sum(weight).alias("w"), F.sum(weight * off).alias("w1"), F.sum(weight * off * off).alias("w2"))
    shift = F.col("w1") / F.col("w")
    variance = F.greatest(F.lit(0.0), F.col("w2") / F.col("w") - shift * shift)
    return sums.select("channel", "n", (F.col("m") + shift).alias("m"), F.sqrt(variance).alias("s"))


def placed_readings(tests: DataFrame) -> DataFrame:
    """Every non-null reading with its position ``pos`` within its channel, in load order."""
    return positioned(band_readings(tests).select("channel", "test_id", "value"), "channel", [F.col("test_id")])


def adaptive_band(tests: DataFrame, slack: float = 0.0, recent_share: float = 0.3, weighted: bool = False,
                  placed: DataFrame | None = None) -> DataFrame:
    """Band centred on the mean pulled toward the most recent readings (load order).

    With ``weighted`` later readings also weigh more in the mean and deviation.  ``placed`` are the
    ``placed_readings`` of the tests, where the caller has them already.
    """
    readings = band_readings(tests)
    counts = value_counts(readings)
    overall = readings.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.stddev_pop("value").alias("s")
    )
    placed = placed if placed is not None else placed_readings(tests)
    if weighted:
        overall = _rising_moments(placed, overall)
    tail = placed.join(F.broadcast(overall.select("channel", "n")), "channel").where(
        F.col("pos") >= F.col("n") - F.floor(F.col("n") * F.lit(recent_share))
    ).groupBy("channel").agg(F.avg("value").alias("r_mean"), F.stddev_samp("value").alias("r_sd"))
    s = overall.join(tail, "channel", "left")
    gain = F.lit(0.01) / (F.lit(0.01) + F.col("s") * F.col("s") + F.lit(1e-6))
    center = F.when(F.col("r_mean").isNull(), F.col("m")).otherwise(F.col("m") + gain * (F.col("r_mean") - F.col("m")))
    width = F.when(F.col("r_sd").isNull(), F.lit(0.05)).otherwise(clamp(F.lit(1.5) * F.col("r_sd"), 0.05, 0.25))
    chosen = s.select(
        F.col("channel").cast("int"), center.alias("center"), width.alias("raw_width"),
        # A mean of 0 leaves no relative spread: the limit of the quotient is 0.
        F.when(F.col("m") == 0, 0.0).otherwise(F.lit(1.0) / (F.lit(1.0) + F.col("s") / F.nullif("m", F.lit(0.0)))).alias("stability"), "s",
    )
    out = _recentred(counts, chosen, slack)
    return out.select(
        F.lit("adaptive_weighted" if weighted else "adaptive").alias("method"), "channel", "center", "lo", "hi", "width", "success", "n", "stability",
        (F.col("center") - F.col("s")).alias("ci_lo"), (F.col("center") + F.col("s")).alias("ci_hi"),
        (F.lit(2.0) * F.col("s")).alias("width_limit"),
    )


BAND_METHODS = {
    "max_yield": max_yield_band,
    "multi_objective": multi_objective_band,
    "robust": robust_band,
    "adaptive": adaptive_band,
}


def select_bands(tests: DataFrame, method: str = "max_yield") -> DataFrame:
    if method not in BAND_METHODS:
        raise ValueError(f"unknown band method: {method!r}; choose one of {sorted(BAND_METHODS)}")
    return BAND_METHODS[method](tests).select(*BAND_COLUMNS)


def band_backtest(tests: DataFrame, cutoff: dt.datetime, slack: float = 1e-9) -> DataFrame:
    """Bands that every method chooses from the tests before ``cutoff``, measured on the tests since.

    ``future_success`` is the share of passed tests among later readings inside a band,
    ``coverage`` the share of later readings that lie inside.
    """
    since = F.col("tested_at") >= F.lit(cutoff).cast("timestamp_ntz")
    # Every method reads the tests several times: what they need of them is written down first.
    tests = written_once(tests.select("test_id", "tested_at", "verdict", "audit_verdict", "failed_channels", *[f"p{n}" for n in CHANNELS]), "backtest_tests")
    past, future = tests.where(~since), value_counts(band_readings(tests.where(since)))
    columns = ("method", "channel", "lo", "hi", F.col("success").alias("past_success"))
    adaptive = partial(adaptive_band, placed=placed_readings(past))
    methods = BAND_METHODS | {"adaptive": adaptive, "adaptive_weighted": partial(adaptive, weighted=True)}
    bands = reduce(DataFrame.unionByName, [method(past, slack).select(*columns) for method in methods.values()])
    # A handful of rows, each the end of a long plan that is used twice below.
    shared_root(tests.sparkSession)
    scored = score_bands(future, bands.checkpoint(), ["method"], slack)
    later = future.groupBy("channel").agg(F.sum("c").alias("later"))
    return scored.join(later, "channel", "left").select(
        "method", F.col("channel").cast("int"), "lo", "hi", "past_success", F.col("n").alias("future_n"),
        F.when(F.col("n") > 0, F.col("success")).alias("future_success"), (F.col("n") / F.col("later")).alias("coverage"),
    )


def target_setpoints(tests: DataFrame) -> DataFrame:
    """Target set-point per channel: the passing density mode kept inside the observed range."""
    agg = tests.agg(*[
        x for n in CHANNELS for x in (
            F.avg(f"p{n}").alias(f"mean{n}"), F.min(f"p{n}").alias(f"min{n}"), F.max(f"p{n}").alias(f"max{n}"))
    ])
    spine = agg.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("channel"), F.col(f"mean{n}").alias("current"),
                 F.col(f"min{n}").alias("vmin"), F.col(f"max{n}").alias("vmax")) for n in CHANNELS
    ])))
    j = spine.join(density_band(tests).select("channel", "mode"), "channel", "left") \
        .join(pass_baseline(tests).select("channel", "median"), "channel", "left")
    optimal = F.coalesce(F.col("mode"), F.col("median"), F.lit(0.5))
    lo = F.when(F.col("vmin").isNull(), F.lit(0.0)).otherwise(F.lit(0.9) * F.col("vmin"))
    hi = F.when(F.col("vmax").isNull(), F.lit(BAND_MAX)).otherwise(F.lit(1.1) * F.col("vmax"))
    target = F.least(F.greatest(optimal, lo), hi)
    return j.select(
        F.col("channel").cast("int"), "current", optimal.alias("optimal"), target.alias("target"),
        (-F.abs(target - optimal)).alias("fitness"),
    )


def band_sensitivity(tests: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Success change for center +/- 0.1 and width +/- 0.05, and channel co-variation."""
    bands = bands if bands is not None else max_yield_band(tests)
    counts = value_counts(band_readings(tests))
    c, w = F.col("center"), F.col("width")
    variants = bands.select("channel", F.inline(F.array(
        F.struct(F.lit("c_up").alias("v"), (c + 0.1).alias("vc"), w.alias("vw")),
        F.struct(F.lit("c_dn").alias("v"), (c - 0.1).alias("vc"), w.alias("vw")),
        F.struct(F.lit("w_up").alias("v"), c.alias("vc"), (w + 0.05).alias("vw")),
        F.struct(F.lit("w_dn").alias("v"), c.alias("vc"), F.greatest(F.lit(0.0), w - 0.05).alias("vw")),
    )))
    lo, hi = band_edges(F.col("vc"), F.col("vw"))
    scored = score_bands(counts, variants.withColumn("lo", lo).withColumn("hi", hi), ["v"])
    piv = scored.groupBy("channel").pivot("v", ["c_up", "c_dn", "w_up", "w_dn"]).agg(F.first("success"))
    corr = channel_correlation(tests).where(F.col("mode") == "zero")
    cpiv = corr.groupBy(F.col("a").alias("channel")).pivot("b", list(CHANNELS)).agg(F.first("r"))
    j = piv.join(cpiv, "channel", "left")
    return j.select(
        F.col("channel").cast("int"),
        F.least(F.lit(1.0), F.abs(F.col("c_up") - F.col("c_dn")) / F.lit(2.0)).alias("center_sens"),
        F.least(F.lit(1.0), F.abs(F.col("w_up") - F.col("w_dn")) / F.lit(1.0)).alias("width_sens"),
        *[F.when(F.col("channel") != n, F.abs(F.col(str(n)))).alias(f"corr_{n}") for n in CHANNELS],
    )


def band_risk_summary(tests: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Mean success, stability and risk per band method, with the audit r squared."""
    if bands is None:
        bands = None
        for m in METHODS:
            part = select_bands(tests, m)
            bands = part if bands is None else bands.unionByName(part)
    r2 = verdict_r2(tests).select("r2").scalar()
    risk_term = (F.lit(0.4) * (F.lit(1.0) - F.col("success")) + F.lit(0.4) * (F.lit(1.0) - F.col("stability"))
                 + F.lit(0.2) / (F.lit(1.0) + F.col("ci_hi") - F.col("ci_lo")))
    agg = bands.groupBy("method").agg(
        F.count(F.lit(1)).alias("bands"), F.avg("success").alias("mean_success"),
        F.avg("stability").alias("mean_stability"), F.avg(risk_term).alias("risk"),
    )
    spark = tests.sparkSession
    spine = spark.createDataFrame([(m,) for m in METHODS], "method string")
    j = spine.join(agg, "method", "left")
    return j.select(
        "method", F.coalesce(F.col("bands"), F.lit(0)).cast("bigint").alias("bands"),
        "mean_success", "mean_stability", r2.alias("r2"), F.coalesce(F.col("risk"), F.lit(0.5)).alias("risk"),
    )


def band_recommendations(tests: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Coded advice per channel and overall from the bands and the audit agreement."""
    bands = bands if bands is not None else max_yield_band(tests)
    per_channel = bands.select("channel", F.inline(F.array_compact(F.array(
        F.struct(F.lit("band").alias("code"), F.col("center").alias("value")),
        F.when(F.col("success") < 0.7, F.struct(F.lit("low_success").alias("code"), F.col("success").alias("value"))),
        F.when(F.col("stability") < 0.6,
               F.struct(F.lit("low_stability").alias("code"), F.col("stability").alias("value"))),
        F.when(F.col("width") > F.col("width_limit"),
               F.struct(F.lit("too_wide").alias("code"), F.col("width").alias("value"))),
    )))).withColumn("level", F.lit(None).cast("string"))
    has_audit = tests.where(F.col("audit_verdict").isNotNull()).select(F.lit(1)).exists()
    figures = bands.sparkSession.range(1).select(
        has_audit.alias("has_audit"),
        verdict_r2(tests).select(F.col("r2")).scalar().alias("r2"),
        bands.agg(F.avg("success")).scalar().alias("ms"),
    )
    r2, ms, audited = F.col("r2"), F.col("ms"), F.col("has_audit")
    no_level = F.lit(None).cast("string").alias("level")
    overall = figures.select(F.inline(F.array_compact(F.array(
        F.when(audited & (r2 < 0.5), F.struct(F.lit("low_audit_r2").alias("code"), r2.alias("value"), no_level)),
        F.when(audited & (r2 > 0.8), F.struct(F.lit("high_audit_r2").alias("code"), r2.alias("value"), no_level)),
        F.when(ms.isNotNull(), F.struct(
            F.lit("success_level").alias("code"), ms.alias("value"),
            F.when(ms > 0.85, "high").when(ms > 0.7, "medium").otherwise("low").alias("level"))),
    )))).select(F.lit(None).cast("int").alias("channel"), "code", "value", "level")
    return per_channel.select("channel", "code", "value", "level").unionByName(overall)


def iqr_outliers(tests: DataFrame) -> DataFrame:
    """Readings strictly outside their channel's 1.5 IQR fences."""
    r = channel_readings(tests, carry=("test_id",), fields=("value",), present_only=True)
    q = r.groupBy("channel").agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    iqr = F.col("q")[1] - F.col("q")[0]
    fences = q.select("channel", (F.col("q")[0] - F.lit(1.5) * iqr).alias("lower"),
                      (F.col("q")[1] + F.lit(1.5) * iqr).alias("upper"))
    # one row per channel
    return r.join(F.broadcast(fences), "channel").where(
        (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    ).select(F.col("channel").cast("int"), "test_id", "value", "lower", "upper")


def band_optimization(tests: DataFrame, method: str = "max_yield", flags: dict | None = None,
                      output: str | None = None) -> DataFrame:
    """The pressure-range job: validate, filter by outcome, select bands, assess.

    With ``output`` the bands, their risk summary, recommendations and
    sensitivity, and the drift and IQR outliers of the unfiltered tests are
    written below that folder as Parquet; the bands are returned either way.
    """
    if method not in BAND_METHODS:
        raise ValueError(f"unknown band method: {method!r}; choose one of {sorted(BAND_METHODS)}")
    kept = outcome_filter(tests, flags).drop("outcome")
    bands = select_bands(kept, method)
    if output is not None:
        out = output.rstrip("/")
        bands.write.mode("overwrite").parquet(f"{out}/bands")
        stored = tests.sparkSession.read.parquet(f"{out}/bands")
        band_risk_summary(kept, stored).write.mode("overwrite").parquet(f"{out}/risk_summary")
        band_recommendations(kept, stored).write.mode("overwrite").parquet(f"{out}/recommendations")
        band_sensitivity(kept, stored).write.mode("overwrite").parquet(f"{out}/sensitivity")
        channel_drift(tests).write.mode("overwrite").parquet(f"{out}/drift")
        iqr_outliers(tests).write.mode("overwrite").parquet(f"{out}/iqr_outliers")
        return stored
    return bands
