"""Report bundles: several analyses computed together into one long table.

A bundle has one row per (section, key, metric): numeric figures go to
``value`` and text figures to ``text``, so unlike results stack into one
exportable table.  Each section is a small aggregate of the stored tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from leaklens.operators import agreement as ag
from leaklens.operators import anomalies as an
from leaklens.operators import bands as bd
from leaklens.operators import distributions as dist
from leaklens.operators import notes as nt
from leaklens.operators import readings as rd
from leaklens.operators import yields as yl

REPORT_SCHEMA = "section string, key string, metric string, value double, text string"


def to_long(df: DataFrame, section: str, keys: list[str]) -> DataFrame:
    """Stack every non-key column of ``df`` into (metric, value, text) rows."""
    key: Column = F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("-")) for k in keys]) \
        if keys else F.lit(None).cast("string")
    entries = []
    for f in df.schema.fields:
        if f.name in keys:
            continue
        if isinstance(f.dataType, BooleanType):
            value, text = F.col(f.name).cast("double"), F.lit(None).cast("string")
        elif isinstance(f.dataType, NumericType):
            value, text = F.col(f.name).cast("double"), F.lit(None).cast("string")
        elif isinstance(f.dataType, StringType):
            value, text = F.lit(None).cast("double"), F.col(f.name)
        else:
            value, text = F.lit(None).cast("double"), F.to_json(F.struct(F.col(f.name).alias("v"))).cast("string")
        entries.append(F.struct(F.lit(f.name).alias("metric"), value.alias("value"), text.alias("text")))
    return df.select(F.lit(section).alias("section"), key.alias("key"), F.inline(F.array(*entries)))


def bundle(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def channel_report(tests: DataFrame) -> DataFrame:
    y = yl.channel_yield(tests)
    return bundle([
        to_long(y, "yield", ["channel"]),
        to_long(yl.channel_ranking(y), "ranking", ["channel"]),
        to_long(yl.channel_verdict_stats(tests), "verdict_stats", ["channel", "channel_verdict"]),
        to_long(yl.channel_fail_deviation(tests), "fail_deviation", ["channel"]),
        to_long(yl.channel_interval_profile(tests), "intervals", ["channel"]),
        to_long(rd.plausibility_screen(tests), "plausibility", ["channel"]),
        to_long(dist.baseline_anomalies(tests), "baseline_anomalies", ["channel", "rank"]),
    ])


def sheet_report(tests: DataFrame) -> DataFrame:
    return bundle([
        to_long(yl.sheet_yield(tests), "sheet_yield", ["sheet"]),
        to_long(yl.sheet_channel_profile(tests), "channel_profile", ["sheet", "channel"]),
        to_long(yl.shift_yield(tests), "shift_yield", ["sheet", "shift"]),
        to_long(yl.sheet_failed_channels(tests), "failed_channels", ["sheet", "channel"]),
    ])


def audit_report(tests: DataFrame) -> DataFrame:
    return bundle([
        to_long(ag.agreement_rates(tests), "rates", []),
        to_long(ag.agreement_crosstab(tests), "crosstab", ["verdict", "audit_verdict"]),
        to_long(ag.agreement_drilldown(tests), "drilldown", ["outcome", "rank"]),
        to_long(ag.audit_failed_channels(tests), "failed_channels", ["channel"]),
        to_long(nt.top_failure_reasons(tests), "failure_reasons", ["rank"]),
        to_long(nt.failure_categories(tests), "failure_categories", ["category"]),
        to_long(ag.agreement_findings(tests), "findings", ["code"]),
    ])


def pattern_discovery(tests: DataFrame) -> DataFrame:
    return bundle([
        to_long(dist.pass_baseline(tests), "baseline", ["channel"]),
        to_long(dist.density_band(tests), "density_band", ["channel"]),
        to_long(dist.credible_interval(tests), "credible_interval", ["channel"]),
        to_long(dist.normality_test(tests), "normality", ["channel"]),
        to_long(dist.channel_trend(tests), "trend", ["channel"]),
        to_long(dist.channel_correlation(tests), "correlation", ["mode", "a", "b"]),
        to_long(nt.defect_terms(tests), "defect_terms", ["rank"]),
        to_long(nt.defect_cluster_summary(tests), "defect_clusters", ["cluster"]),
        to_long(yl.failed_channel_pareto(tests), "failed_channel_pareto", ["channel"]),
        to_long(an.anomaly_vote(tests).agg(
            F.count(F.lit(1)).alias("tests"), F.count_if("z_flag").alias("zscore"),
            F.count_if("iso_flag").alias("isolation"), F.count_if("dbscan_flag").alias("dbscan"),
            F.count_if("flag").alias("flagged"),
            F.try_divide(F.count_if("flag").cast("double"), F.count(F.lit(1)).cast("double")).alias("ratio"),
        ), "anomaly_vote", []),
    ])


def quality_report(tests: DataFrame, model_board: DataFrame | None = None,
                   anomaly_ratio_limit: float = 0.15) -> DataFrame:
    """Baselines, density bands, normality, anomalies, model scores and set-points, with advice codes.

    Advice: the most-failed channel; an anomaly ratio above the limit; a
    best model accuracy below 0.85 (weak) or above 0.95 (strong).
    """
    votes = an.anomaly_vote(tests).agg(
        F.try_divide(F.count_if("flag").cast("double"), F.count(F.lit(1)).cast("double")).alias("ratio"))
    pareto = yl.failed_channel_pareto(tests).where("is_top")
    advice = [
        pareto.select(F.lit("advice").alias("section"), F.col("channel").cast("string").alias("key"),
                      F.lit("most_failed_channel").alias("metric"), F.col("mentions").cast("double").alias("value"),
                      F.lit("check_channel").alias("text")),
        votes.where(F.col("ratio") > anomaly_ratio_limit).select(
            F.lit("advice").alias("section"), F.lit(None).cast("string").alias("key"),
            F.lit("anomaly_ratio").alias("metric"), F.col("ratio").alias("value"),
            F.lit("high_anomaly_ratio").alias("text")),
    ]
    parts = [
        to_long(dist.pass_baseline(tests), "baseline", ["channel"]),
        to_long(dist.density_band(tests), "density_band", ["channel"]),
        to_long(dist.normality_test(tests), "normality", ["channel"]),
        to_long(votes, "anomalies", []),
        to_long(bd.target_setpoints(tests), "setpoints", ["channel"]),
        *advice,
    ]
    if model_board is not None:
        parts.append(to_long(model_board, "models", ["preset", "model"]))
        best = model_board.where("is_best")
        parts.append(best.select(
            F.lit("advice").alias("section"), F.col("preset").alias("key"), F.lit("best_accuracy").alias("metric"),
            F.col("accuracy").alias("value"),
            F.when(F.col("accuracy") < 0.85, "weak_models").when(F.col("accuracy") > 0.95, "strong_models")
            .otherwise("adequate_models").alias("text")))
    return bundle(parts)
