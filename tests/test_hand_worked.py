"""Advice, risks, set-points, scaling, votes, export and reports on small tables worked out by hand."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from leaklens.operators import bands as bd
from leaklens.operators import models as ml
from leaklens.plans.reports import channel_report, quality_report
from leaklens.session import new_run_path
from leaklens.sources.export import export_tests
from leaklens.sources.store import current_path
from tests.helpers import make_tests

BANDS = (
    "method string, channel int, center double, lo double, hi double, width double, success double, n bigint, "
    "stability double, ci_lo double, ci_hi double, width_limit double"
)


@pytest.fixture(scope="module")
def bands(spark):
    rows = [("max_yield", 1, 0.9, 0.8, 1.0, 0.2, 0.5, 10, 0.5, 0.5, 1.5, 0.1), ("max_yield", 2, 1.2, 1.1, 1.3, 0.2, 1.0, 10, 1.0, 1.2, 1.2, 0.3)]
    return spark.createDataFrame(rows, BANDS)


@pytest.fixture(scope="module")
def audited(spark):
    return make_tests(spark, [{"sheet": "bimal değerleri", "verdict": v, "audit_verdict": v} for v in ["OK", "NOK", "OK"] * 4])


def test_advice(bands, audited):
    got = {(r.channel, r.code): (r.value, r.level) for r in bd.band_recommendations(audited, bands).collect()}
    assert got.pop((None, "high_audit_r2"))[0] == pytest.approx(1)
    assert got == {
        (1, "band"): (0.9, None), (1, "low_success"): (0.5, None), (1, "low_stability"): (0.5, None), (1, "too_wide"): (0.2, None),
        (2, "band"): (1.2, None), (None, "success_level"): (0.75, "medium"),
    }


def test_advice_without_audit(spark, bands):
    codes = {r.code for r in bd.band_recommendations(make_tests(spark, [{}]), bands).where("channel is null").collect()}
    assert codes == {"success_level"}


def test_risk_of_each_method(bands, audited):
    got = {r.method: (r.bands, r.mean_success, r.mean_stability, r.risk) for r in bd.band_risk_summary(audited, bands).collect()}
    assert got.pop("max_yield") == (2, 0.75, 0.75, pytest.approx((0.2 + 0.2 + 0.1 + 0.2) / 2))
    assert got == dict.fromkeys(("multi_objective", "robust", "adaptive"), (0, None, None, 0.5))


def test_sensitivity_of_a_band(spark, bands):
    tests = make_tests(spark, [{"p1": p, "p2": 2 * p, "verdict": v} for p, v in ((0.78, "OK"), (0.8, "OK"), (1.0, "NOK"), (1.02, "NOK"))])
    narrow = bands.where("channel = 1").withColumn("width", bands.width / 2)
    row = bd.band_sensitivity(tests, narrow).first()
    assert (row.center_sens, row.width_sens) == (0.5, 0.0)
    assert (row.corr_1, row.corr_2, row.corr_3) == (None, pytest.approx(1), None)


def test_setpoints_stay_in_the_observed_range(spark):
    tests = make_tests(spark, [{"p1": 1.0, "verdict": "NOK"}] * 2)
    got = {r.channel: tuple(r)[1:] for r in bd.target_setpoints(tests).collect()}
    assert got[1] == (1.0, 0.5, pytest.approx(0.9), pytest.approx(-0.4))
    assert got[2] == got[3] == got[4] == (None, 0.5, 0.5, 0.0)


def test_scaling_learns_from_train_rows_only(spark):
    draw = np.random.default_rng(1)
    tests = make_tests(spark, [{f"p{n}": float(draw.normal(1, 0.1)) for n in range(1, 5)} for _ in range(40)])
    split = ml.feature_table(tests).selectExpr("*", "if(test_id % 4 = 0, 'test', 'train') split")
    rows, scaled = split.toPandas(), ml.scale_features(split).toPandas()
    for preset in ("base", "large"):
        x = rows[rows.preset == preset].set_index("test_id").sort_index()
        train = x[x.split == "train"].p1
        low, mid, high = np.percentile(train, [25, 50, 75])
        want = (x.p1 - mid) / (high - low) if preset == "base" else (x.p1 - train.mean()) / train.std(ddof=0)
        got = scaled[scaled.preset == preset].set_index("test_id").sort_index()
        assert len(got) == 40 and np.allclose(got.s1, want) and (got.s_night == 0).all()


def test_export_keeps_every_field(spark):
    folder = new_run_path(spark, "export-test")
    tests = make_tests(spark, [{"p1": float("nan"), "p2": 0.8, "tested_at": None, "failed_channels": [2]}, {"p1": float("-inf")}])
    got = {r.test_id: r for r in export_tests(tests, folder).collect()}
    assert (got[0].deger_1_parsed, got[0].deger_2_parsed, got[0].tarih, got[0].nok_channels) == (None, 0.8, None, [2])
    assert (got[1].deger_1_parsed, got[1].tarih) == (None, "2024-01-01T01:00:00")
    records = [json.loads(r.value) for r in spark.read.text(current_path(spark, f"{folder}/json")).collect()]
    assert sorted(records, key=lambda r: r["test_id"]) == [got[i].asDict() for i in (0, 1)]


def test_export_prepares_every_test_once(spark):
    prepared = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            prepared.add(rows.num_rows)
            yield rows

    tests = make_tests(spark, [{"p1": 0.8}, {"p1": 0.5}, {"p1": 0.6}])
    assert export_tests(tests.mapInArrow(count, tests.schema), new_run_path(spark, "export-test")).count() == 3
    assert prepared.value == 3


def test_channel_report_holds_the_yield(spark):
    tests = make_tests(spark, [{"p1": 0.8}, {"p1": 0.8}, {"p1": 0.5, "verdict": "NOK", "failed_channels": [1]}])
    got = {(r.section, r.key, r.metric): r.value for r in channel_report(tests).collect()}
    assert (got["yield", "1", "ok"], got["yield", "1", "nok"], got["yield", "1", "ok_pct"]) == (2, 1, pytest.approx(200 / 3))
    assert {s for s, _, _ in got} >= {"yield", "ranking", "verdict_stats", "fail_deviation", "intervals", "plausibility"}


def test_multi_objective_band_is_the_best_of_all_candidates(spark):
    # Audited readings: the audit passes those around 1.0 and fails those around 1.4; one false reject, one listed channel.
    rows = [(0.95, "OK", "OK"), (1.0, "OK", "OK"), (1.02, "OK", None), (1.05, "NOK", "OK"), (1.1, "OK", "OK"),
            (1.2, "NOK", None), (1.4, "NOK", "NOK"), (1.45, "OK", "NOK")]
    tests = make_tests(spark, [{"p1": p, "verdict": v, "audit_verdict": a, "failed_channels": [1] if p == 1.4 else []} for p, v, a in rows])
    values = [p for p, _, _ in rows]
    mean = sum(values) / 8
    sd = (sum((p - mean) ** 2 for p in values) / 7) ** 0.5
    w0 = min(0.2, max(0.05, 0.75 * sd))
    widest = max(0.05, min(0.3, 1.3 * w0))

    def objective(center, width):
        def near(chosen):
            return min(abs(p - center) for p in chosen)

        rejected = near([1.05])
        terms = [1.5 * math.exp(-0.3 * near([0.95, 1.0, 1.05, 1.1])), math.exp(-0.5 * rejected), *([1.2] if rejected < 0.1 else []),
                 1 - math.exp(-2 * near([1.4, 1.45])), 1 - 1 / 8]
        inside = [v == "OK" for p, v, _ in rows if center - width / 2 <= p <= center + width / 2]
        success = sum(inside) / len(inside) if inside else 0.0
        return 0.4 * sum(terms) / len(terms) + 0.35 * success + 0.25 * (1 - width / (w0 + 1e-6))

    best = max((objective(c, w), -w, -c) for c in (0.95 + i * 0.5 / 200 for i in range(201)) for w in (0.05 + j * (widest - 0.05) / 10 for j in range(11)))
    (band,) = bd.multi_objective_band(tests).collect()
    assert band.objective == pytest.approx(best[0], rel=1e-9)
    assert objective(band.center, band.width) == pytest.approx(best[0], rel=1e-9)
    assert band.width == pytest.approx(-best[1]) and band.success == 1.0


@pytest.mark.parametrize(("accuracy", "code"), [(0.8, "weak_models"), (0.9, "adequate_models"), (0.99, "strong_models")])
def test_quality_report_advice(spark, accuracy, code):
    rows = [{"p1": 1.0 + i % 7 / 100, "p2": 1.3, "verdict": "NOK" if i % 5 == 0 else "OK", "failed_channels": [2] if i % 5 == 0 else []} for i in range(40)]
    board = spark.createDataFrame([("base", "forest", accuracy, 1, True), ("base", "network", 0.5, 2, False)],
                                  "preset string, model string, accuracy double, rank int, is_best boolean")
    report = quality_report(make_tests(spark, rows), board, anomaly_ratio_limit=-1.0).where("section = 'advice'").collect()
    advice = {r.text: (r.key, r.value) for r in report}
    assert advice["check_channel"] == ("2", 8.0) and advice[code] == ("base", accuracy)
    assert set(advice) == {"check_channel", "high_anomaly_ratio", code}
