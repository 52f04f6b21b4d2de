"""Hand-worked cases for the verdict rules, size guards and thresholds."""

from __future__ import annotations

import pytest

from leaklens.operators import agreement as ag
from leaklens.operators import distributions as dist
from leaklens.operators import readings as rd
from leaklens.operators import yields as yl
from tests.helpers import make_tests


def test_attribution_rules(spark):
    t = make_tests(spark, [
        {"verdict": "NOK", "failed_channels": [], "p1": 1.0, "p2": 1.0},
        {"verdict": "UNKNOWN", "failed_channels": [2], "p1": 1.0, "p2": 1.0},
        {"verdict": "OK", "failed_channels": [5, 2, 2], "p1": 1.0, "p2": 1.0},
    ])
    got = {(r["test_id"], r["channel"]): r["channel_verdict"] for r in rd.channel_attribution(t).collect()}
    assert got == {(0, 1): "OK", (0, 2): "OK", (1, 1): "UNKNOWN", (1, 2): "NOK", (2, 1): "OK", (2, 2): "NOK"}
    strict = {r["channel"]: (r["ok"], r["nok"]) for r in yl.channel_yield_strict(t).collect()}
    # test 0: empty list, NOK -> both NOK; test 1: list [2] -> ch1 OK, ch2 NOK; test 2: ch1 OK, ch2 NOK
    assert strict == {1: (2, 1), 2: (0, 3)}


def test_plausibility_bounds(spark):
    t = make_tests(spark, [{"p1": 0.0}, {"p1": 3.5}, {"p1": 3.501}])
    row = rd.plausibility_screen(t).collect()[0]
    assert (row["n"], row["min_value"], list(row["sample_ids"])) == (1, 3.501, [2])


def test_yield_rates(spark):
    t = make_tests(spark, [{"verdict": v, "p1": 1.0} for v in ["OK"] * 6 + ["NOK"] * 2 + ["UNKNOWN"] * 2])
    row = yl.verdict_summary(t).collect()[0]
    assert row["yield_decided"] == pytest.approx(75.0) and row["yield_all"] == pytest.approx(60.0)


def test_no_audit_sheet_uses_default_sheet(spark):
    t = make_tests(spark, [{"sheet": "Sayfa1", "verdict": "OK", "audit_verdict": "NOK"},
                           {"sheet": "Other", "verdict": "OK", "audit_verdict": "OK"}])
    row = ag.agreement_rates(t).collect()[0]
    assert (row["paired"], row["escape"]) == (1, 1)


def test_constant_channel_has_no_density_band_or_anomalies(spark):
    t = make_tests(spark, [{"p1": 1.0} for _ in range(20)])
    assert dist.density_band(t).count() == 0
    assert dist.baseline_anomalies(t).count() == 0


def test_trend_and_drift_size_guard(spark):
    ten = make_tests(spark, [{"p1": 1.0 + 0.01 * i} for i in range(10)])
    assert dist.channel_trend(ten).count() == 0
    assert dist.channel_drift(ten).collect()[0]["drift"] == "stable"
    eleven = make_tests(spark, [{"p1": 1.0 + 0.01 * i} for i in range(11)])
    assert dist.channel_trend(eleven).collect()[0]["trend"] == "increasing"
    d = dist.channel_drift(eleven).collect()[0]
    assert d["drift"] == "increasing" and d["slope"] == pytest.approx(0.01)


def test_verdict_r2_needs_ten_rows(spark):
    nine = make_tests(spark, [{"verdict": "OK" if i % 2 else "NOK", "audit_verdict": "OK" if i % 2 else "NOK"} for i in range(9)])
    assert ag.verdict_r2(nine).collect()[0]["r2"] == 0.0
    ten = make_tests(spark, [{"verdict": "OK" if i % 2 else "NOK", "audit_verdict": "OK" if i % 2 else "NOK"} for i in range(10)])
    assert ag.verdict_r2(ten).collect()[0]["r2"] == pytest.approx(1.0)


def test_outcome_filter_flags(spark):
    t = make_tests(spark, [{"verdict": "OK", "audit_verdict": "OK"}, {"verdict": "OK", "audit_verdict": "NOK"},
                           {"verdict": "UNKNOWN", "audit_verdict": "OK"}])
    assert ag.outcome_filter(t, {"escape": False}).count() == 1
    assert ag.outcome_filter(t, {}).count() == 3
    assert ag.outcome_filter(t, {k: False for k in ag.OUTCOMES}).count() == 3
    with pytest.raises(ValueError):
        ag.outcome_filter(t, {"nope": True})
    with pytest.raises(TypeError):
        ag.outcome_filter(t, {"escape": "yes"})


def test_serial_join_counts_every_pair(spark):
    # two line rows and two audit rows share one serial: four pairs
    t = make_tests(spark, [
        {"sheet": "bimal değerleri", "serial_no": 7, "verdict": "OK", "audit_verdict": "OK"},
        {"sheet": "bimal değerleri", "serial_no": 7, "verdict": "NOK", "audit_verdict": "NOK"},
        {"sheet": "Sayfa1", "serial_no": 8, "verdict": "OK"},
    ])
    row = ag.serial_join_correlation(t).collect()[0]
    assert (row["matches"], row["line_ok"], row["audit_ok"]) == (4, 2, 2)
    assert row["r"] == pytest.approx(0.0)
