"""Shapiro-Wilk against a direct implementation of Royston's published algorithm."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest

from leaklens.operators.distributions import channel_drift, channel_trend, normality_test
from tests.helpers import make_tests

_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)


def _poly(c, x):
    return sum(ci * x ** k for k, ci in enumerate(c))


def shapiro_w(x):
    x = np.sort(np.asarray(x, float))
    n, nn2 = len(x), len(x) // 2
    m = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, nn2 + 1)])
    summ2 = 2 * np.sum(m ** 2)
    ss, rsn = np.sqrt(summ2), 1 / np.sqrt(n)
    a = np.zeros(nn2 + 1)
    a1 = _poly(_C1, rsn) - m[0] / ss
    if n > 5:
        a2 = -m[1] / ss + _poly(_C2, rsn)
        fac = np.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
        a[1], a[2], a[3:] = a1, a2, -m[2:] / fac
    else:
        fac = np.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
        a[1], a[2:] = a1, -m[1:] / fac
    coef = np.zeros(n)
    for j in range(1, nn2 + 1):
        coef[j - 1], coef[n - j] = -a[j], a[j]
    return (coef @ x) ** 2 / np.sum((x - x.mean()) ** 2)


@pytest.mark.parametrize("n", [5, 7, 40, 301])
def test_shapiro_wilk_statistic(spark, n):
    rng = np.random.default_rng(n)
    vals = np.round(rng.normal(1.0, 0.05, n), 3)
    t = make_tests(spark, [{"p1": float(v), "verdict": "OK"} for v in vals] + [{"p1": 9.0, "verdict": "NOK"}])
    row = normality_test(t, chunk=3).collect()[0]
    assert row["n"] == n
    assert row["w"] == pytest.approx(shapiro_w(vals), rel=1e-8)
    assert row["is_normal"] == (row["p"] > 0.05)


@pytest.mark.parametrize("partitions", ["1", "9"])
def test_slopes_across_ranges(spark, partitions):
    values = np.round(np.random.default_rng(3).normal(1.0, 0.05, 200), 3).tolist()
    tests = make_tests(spark, [{"p1": v, "p2": v if i == 7 else None} for i, v in enumerate(values)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        (trend,), drift = channel_trend(tests).collect(), {r.channel: r for r in channel_drift(tests).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    slope = np.polyfit(np.arange(200), values, 1)[0]
    assert trend.slope == pytest.approx(slope, rel=1e-9) and drift[1].slope == pytest.approx(slope, rel=1e-9)
    assert trend.volatility == pytest.approx(np.diff(values).std(), rel=1e-9)
    assert (drift[2].n, drift[2].slope, drift[2].drift) == (1, None, "stable")
