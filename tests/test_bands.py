"""Band methods against direct NumPy computations on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from leaklens.operators import bands as bd
from tests.helpers import make_tests


def _success(values, verdicts, center, width):
    lo, hi = max(0.0, center - width / 2), min(3.0, center + width / 2)
    inside = (values >= lo) & (values <= hi)
    n = int(inside.sum())
    return n, (float((verdicts[inside] == "OK").sum()) / n if n else 0.0), lo, hi


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(1.0, 0.08, 60), 3)
    vals[:3] = [1.0, 1.0, 2.9]
    verdicts = np.where(rng.random(60) < 0.8, "OK", np.where(rng.random(60) < 0.5, "NOK", "UNKNOWN"))
    t = make_tests(spark, [{"p1": float(v), "verdict": str(d)} for v, d in zip(vals, verdicts)])
    return t, vals, verdicts


def test_robust_band(sample):
    t, vals, verdicts = sample
    row = bd.robust_band(t).collect()[0]
    x = np.sort(vals)
    n = len(x)
    g = int(0.1 * n)
    center = x[g:n - g].mean()
    q25, q75 = np.percentile(x, [25, 75])
    w = min(max(0.5 * (q75 - q25), 0.05), 0.3)
    g5 = int(0.05 * n)
    wins = np.clip(x, x[g5], x[n - 1 - g5])
    cv = wins.std() / (wins.mean() + 1e-6)
    lo, hi = max(0, center - w / 2), min(3, center + w / 2)
    nn, succ, _, _ = _success(vals, verdicts, center, hi - lo)
    med = np.median(x)
    assert row["center"] == pytest.approx(center, rel=1e-12)
    assert row["width"] == pytest.approx(hi - lo, rel=1e-12)
    assert row["stability"] == pytest.approx(1 / (1 + cv), rel=1e-9)
    assert (row["n"], row["success"]) == (nn, pytest.approx(succ))
    assert row["width_limit"] == pytest.approx(2 * np.median(np.abs(x - med)), rel=1e-12)
    assert (row["ci_lo"], row["ci_hi"]) == (pytest.approx(q25), pytest.approx(q75))


def test_adaptive_band(sample):
    t, vals, verdicts = sample
    row = bd.adaptive_band(t).collect()[0]
    n = len(vals)
    m, s = vals.mean(), vals.std()
    recent = vals[n - int(0.3 * n):]
    g = 0.01 / (0.01 + s * s + 1e-6)
    center = m + g * (recent.mean() - m)
    w = min(max(1.5 * recent.std(ddof=1), 0.05), 0.25)
    lo, hi = max(0, center - w / 2), min(3, center + w / 2)
    nn, succ, _, _ = _success(vals, verdicts, center, hi - lo)
    assert row["center"] == pytest.approx(center, rel=1e-12)
    assert row["width"] == pytest.approx(hi - lo, rel=1e-12)
    assert (row["n"], row["success"]) == (nn, pytest.approx(succ))
    assert row["stability"] == pytest.approx(1 / (1 + s / m), rel=1e-9)


def test_max_yield_band_is_best_candidate(sample):
    t, vals, verdicts = sample
    grid = bd.band_success(t).toPandas()
    grid = grid[grid.n >= 1].sort_values(["success", "n", "width", "center"], ascending=[False, False, True, True])
    best = grid.iloc[0]
    row = bd.max_yield_band(t).collect()[0]
    assert (row["center"], row["width"], row["n"]) == (best.center, best.width, best.n)


def test_empty_band_scores_zero(spark, sample):
    t, _, _ = sample
    grid = bd.band_success(t).toPandas()
    assert (grid[grid.n == 0].success == 0).all()
    assert len(grid) == 201 * 11
