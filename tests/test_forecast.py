import datetime
import math

import numpy as np
import pandas as pd
import pytest

from quantlane.operators import forecast as S
from quantlane.plans.sarima import accuracy_measures


def _planted(rng, n=504, drift=0.006, theta=-0.4, stheta=0.3, sigma=0.07):
    e = rng.normal(scale=sigma, size=n + 13)
    w = np.array([drift + e[t] + theta * e[t - 1] + stheta * e[t - 12] + theta * stheta * e[t - 13] for t in range(13, n + 13)])
    return np.log(1000.0) + np.concatenate([[0.0], np.cumsum(w)])


def fits(spark, series, ahead=0):
    """Fit each of ``series``, given as (month numbers, log values), in order."""
    rows = [(i, [int(v) for v in t], [float(v) for v in y]) for i, (t, y) in enumerate(series)]
    df = spark.createDataFrame(rows, "i int, t array<int>, y array<double>").repartition(8)
    return S.fit_seasonal(df, ahead).orderBy("i").collect()


def test_recovers_planted_parameters_on_average(spark):
    rng = np.random.default_rng(0)
    found = fits(spark, [(range(len(y)), y) for y in (_planted(rng) for _ in range(8))])
    assert all(f.status == "ok" for f in found)
    assert np.mean([f.ma1 for f in found]) == pytest.approx(-0.4, abs=0.06)
    assert np.mean([f.sma1 for f in found]) == pytest.approx(0.3, abs=0.06)
    assert np.mean([f.fit.drift for f in found]) == pytest.approx(0.006, abs=0.002)
    assert math.sqrt(np.mean([f.fit.sigma2 for f in found])) == pytest.approx(0.07, abs=0.01)


def test_one_step_bounds_cover_about_95_percent(spark):
    rng = np.random.default_rng(1)
    series = [_planted(rng, n=200) for _ in range(6)]
    found = fits(spark, [(range(t), y[:t]) for y in series for t in range(160, 200)], ahead=1)
    actual = [math.exp(y[t]) for y in series for t in range(160, 200)]
    hits = sum(f.fit.ahead[0].lower <= a <= f.fit.ahead[0].upper for f, a in zip(found, actual))
    assert 0.88 <= hits / len(actual) <= 0.995


def test_missing_months_leave_estimates_and_forecasts_close(spark):
    y = _planted(np.random.default_rng(2), n=300)
    t = np.delete(np.arange(len(y)), [40, 41, 100, 177, 290])
    whole, gaps = fits(spark, [(range(len(y)), y), (t, y[t])], ahead=12)
    for name in ["ma1", "sma1"]:
        assert gaps[name] == pytest.approx(whole[name], abs=0.05)
    for name in ["drift", "sigma2"]:
        assert gaps.fit[name] == pytest.approx(whole.fit[name], abs=0.05)
    for a, b in zip(whole.fit.ahead, gaps.fit.ahead):
        assert tuple(b) == pytest.approx(tuple(a), rel=0.05)


def test_no_pair_near_the_best_is_more_likely(spark):
    y = _planted(np.random.default_rng(4), n=70, stheta=0.9)
    best = fits(spark, [(range(len(y)), y)])[0]
    a, b = (g.ravel() for g in np.meshgrid(np.linspace(-1, 1, 201), np.linspace(-1, 1, 201)))
    assert best.fit.loglik >= S.likelihood(np.arange(len(y)), y, a, b)["loglik"].max()


def test_refits_share_the_months_that_they_begin_with(monkeypatch):
    """One pass over the longest row serves all rows that begin like it, with the result that each has on its own."""
    y, passes = _planted(np.random.default_rng(6), n=60), []
    t = np.delete(np.arange(len(y)), [30, 31])
    rows = [(t[:n], y[t][:n]) for n in (40, 59, 50)] + [(t, y[t] + 1.0), (None, None)]
    a, b = np.array([-0.4, 0.2]), np.array([0.3, -0.9])
    whole = S.change_covariance
    expected = [None if m is None else S.likelihood(m, v, a, b)["loglik"] for m, v in rows]
    monkeypatch.setattr(S, "change_covariance", lambda *args: passes.append(1) or whole(*args))
    found = S._logliks.func(*[pd.Series(c, dtype=object) for c in zip(*rows)], pd.Series([a] * 5), pd.Series([b] * 5))
    assert len(passes) == 2 and found[4] is None
    for got, want in zip(found[:4], expected):
        assert got == pytest.approx(want, rel=1e-12)


def test_likelihood_and_forecast_match_the_normal_density():
    """The known months' joint normal density, written out from the errors' weights."""
    rng = np.random.default_rng(3)
    t = np.delete(np.arange(40), [5, 20, 21])
    z = _planted(rng, n=40)[t]
    a, b, h = -0.5, 0.4, 15
    weights = np.zeros((40 + h, 40 + h + 13))  # levels as sums of errors
    for i in range(1, 40 + h):
        weights[i] = weights[i - 1]
        for lag, w in [(0, 1.0), (1, a), (12, b), (13, a * b)]:
            weights[i, i + 13 - lag] += w
    cov = weights @ weights.T
    rows = t[1:]
    got = S._details.func(*[pd.Series([v]) for v in (t, z, a, b, h)]).iloc[0]
    off = z[1:] - z[0] - got["drift"] * rows
    s = got["sigma2"] * cov[np.ix_(rows, rows)]
    density = -0.5 * (off @ np.linalg.solve(s, off) + np.linalg.slogdet(2 * math.pi * s)[1])
    assert got["loglik"] == pytest.approx(density)
    ahead = np.arange(40, 40 + h)
    weight = np.linalg.solve(cov[np.ix_(rows, rows)], cov[np.ix_(rows, ahead)])
    expected = z[0] + got["drift"] * ahead + off @ weight
    spread = np.sqrt(got["sigma2"] * np.diagonal(cov[np.ix_(ahead, ahead)] - cov[np.ix_(ahead, rows)] @ weight))
    found = np.log([[f["mean"], f["upper"]] for f in got["ahead"]])
    assert found[:, 0] == pytest.approx(expected)
    assert found[:, 1] - found[:, 0] == pytest.approx(S.Z95 * spread)


def test_short_and_constant_series_report_status(spark):
    short, flat, unknown = fits(spark, [(range(9), np.log(np.arange(1, 10.0))), (range(60), np.zeros(60)), (range(60), [math.nan] * 60)], 2)
    assert short.status == unknown.status == "too short or not finite" and short.fit.ahead is None and short.ma1 is None
    assert flat.status == "zero variance" and [f.mean for f in flat.fit.ahead] == [1.0, 1.0]


def test_accuracy_measures_match_months_by_number(spark):
    actual = {t: 100.0 + 7 * (t % 12) + t for t in range(30) if t != 14}
    fitted = {t: v - (-1) ** t * 2 - 0.5 for t, v in actual.items()}
    rows = [("s", t, actual[t], fitted[t]) for t in actual]
    got = accuracy_measures(spark.createDataFrame(rows, "series_id string, t int, exports double, fitted double")).first()
    e = {t: actual[t] - fitted[t] for t in actual}
    mean = np.mean(list(e.values()))
    assert got.me == pytest.approx(mean) and got.mae == pytest.approx(np.mean(np.abs(list(e.values()))))
    assert got.rmse == pytest.approx(math.sqrt(np.mean(np.square(list(e.values())))))
    assert got.mpe == pytest.approx(np.mean([100 * e[t] / actual[t] for t in e]))
    assert got.mase == pytest.approx(got.mae / np.mean([abs(actual[t] - actual[t - 12]) for t in e if t - 12 in e]))
    pairs = sum((e[t] - mean) * (e[t - 1] - mean) for t in e if t - 1 in e)
    assert got.acf1 == pytest.approx(pairs / sum((v - mean) ** 2 for v in e.values()))
