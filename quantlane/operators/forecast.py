"""Seasonal ARIMA on many series at once: (0,1,1)(0,0,1)[12] with drift on log values.

The changes of the log values are w_t = c + e_t + a e_{t-1} + b e_{t-12} + a b e_{t-13}. For any a and
b their covariance is known, so the exact likelihood of the known months, given the first, needs no
start values and no filled gaps: over a missing month, the known change is the sum of two. Drift and
variance follow in closed form.

That leaves a search over a and b in [-1, 1], which runs in Spark's columns: each row carries one series,
gets a grid of coefficients, keeps the best pair and narrows the grid around it. Only the likelihoods of a
grid are computed in Python, for all its pairs together. A row is one fit, so the refits of a back-test
are rows like any others. The errors up to a month do not depend on later months, so rows that begin with the
same months share them if they are in one batch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlane.session import cut_lineage

PERIOD = 12
WIDTH = PERIOD + 2  # changes further apart are independent
Z95 = 1.959964  # two-sided 95% normal quantile
# Steps from the middle of a grid to its edge. The likelihood often has a narrow, almost level ridge, so the
# grids only find its foot, and steps along its slopes lead to the top.
HALF, GRIDS, CLIMBS = 8, 2, 5
# A pair and its eight neighbours, in steps.
NEAR = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
# Coefficient pairs, or rows, that are computed together; this bounds the memory of a task.
TOGETHER = 512


def change_covariance(t: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Covariance of the changes between the months ``t`` for unit error variance, as
    [change, how many changes back, coefficient pair]."""
    ma = np.zeros((WIDTH, len(a)))
    ma[0], ma[1], ma[PERIOD], ma[PERIOD + 1] = 1.0, a, b, a * b
    n = len(t) - 1
    # Variance of the change over h months, from the autocovariances of the monthly changes.
    longest = int(max((t[min(i + WIDTH, n)] - t[i] for i in range(n)), default=1))
    auto = np.zeros((max(longest, WIDTH), len(a)))
    auto[:WIDTH] = [(ma[: WIDTH - k] * ma[k:]).sum(0) for k in range(WIDTH)]
    over = np.concatenate([np.zeros((1, len(a))), np.cumsum(2 * np.cumsum(auto, 0) - auto[0], 0)])

    found = np.zeros((n, WIDTH, len(a)))
    for back in range(min(WIDTH, n)):
        i = np.arange(back, n)
        j = i - back
        found[back:, back] = (over[t[i + 1] - t[j]] + over[abs(t[i] - t[j + 1])] - over[t[i + 1] - t[j + 1]] - over[t[i] - t[j]]) / 2
    return found


def cholesky(factor: np.ndarray) -> np.ndarray:
    """Turn covariances of changes into their Cholesky factor, in place."""
    for i, row in enumerate(factor):
        for back in range(min(i, WIDTH - 1), 0, -1):
            other = factor[i - back]
            row[back] = (row[back] - (row[back + 1:] * other[1: WIDTH - back]).sum(0)) / other[0]
        row[0] = np.sqrt(row[0] - (row[1:] ** 2).sum(0))
    return factor


def whiten(factor: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Independent errors behind ``x``, for each coefficient pair."""
    errors = np.zeros((WIDTH - 1 + len(x), factor.shape[2]))  # with nothing before the first
    for i, row in enumerate(factor[: len(x)]):
        errors[i + WIDTH - 1] = (x[i] - (row[1:] * errors[i: i + WIDTH - 1][::-1]).sum(0)) / row[0]
    return errors[WIDTH - 1:]


def whitened(factor: np.ndarray, t: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Independent errors behind the changes of ``y`` and behind their lengths, and the logarithms of their scales."""
    return whiten(factor, np.diff(y)), whiten(factor, np.diff(t).astype(float)), np.log(factor[: len(y) - 1, 0])


def likelihood(t: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, errors: tuple | None = None) -> dict[str, np.ndarray]:
    """The log-likelihood of each pair at its best drift and variance, and what it is made of. ``errors`` are those
    of ``whitened``, if known; they may go on after the last month."""
    change, span, n = np.diff(y), np.diff(t).astype(float), len(y) - 1
    moves, spans, scales = (e[:n] for e in errors or whitened(cholesky(change_covariance(t, a, b)), t, y))
    drift = (moves * spans).sum(0) / (spans ** 2).sum(0)
    errors = moves - drift * spans
    variance = (errors ** 2).sum(0) / n
    slope = change.sum() / span.sum()
    if np.abs(change - slope * span).max() <= 1e-12 * max(1.0, np.abs(y).max()):
        # Any pair explains a straight line; the likelihood is made to prefer none.
        loglik, variance = -(a ** 2 + b ** 2), 0 * variance
    else:
        loglik = -0.5 * n * (np.log(2 * math.pi * variance) + 1) - scales.sum(0)
    return {"loglik": loglik, "drift": drift, "sigma2": variance, "errors": errors, "se": np.sqrt(variance / (spans ** 2).sum(0))}


NUMBERS = T.ArrayType(T.DoubleType())


def shared_starts(t: pd.Series, y: pd.Series) -> list[list[int]]:
    """Places of the rows, grouped so that each begins like the first of its group, which is the longest."""
    groups: dict[tuple, list[list[int]]] = {}
    for i in sorted((i for i, months in enumerate(t) if months is not None), key=lambda i: -len(t.iloc[i])):
        months, values = t.iloc[i], y.iloc[i]
        alike = groups.setdefault((months[0], values[0], values[1]), [])
        for group in alike:
            if np.array_equal(t.iloc[group[0]][: len(months)], months) and np.array_equal(y.iloc[group[0]][: len(months)], values):
                group.append(i)
                break
        else:
            alike.append([i])
    return [group for alike in groups.values() for group in alike]


@F.pandas_udf(NUMBERS)
def _logliks(t: pd.Series, y: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    found = [None] * len(t)
    for group in shared_starts(t, y):
        months, values = t.iloc[group[0]], y.iloc[group[0]]
        grids: dict[tuple, list[int]] = {}
        for i in group:
            grids.setdefault((a.iloc[i].tobytes(), b.iloc[i].tobytes()), []).append(i)
        waiting = list(grids.values())
        while waiting:
            some = [waiting.pop()]
            while waiting and sum(len(a.iloc[rows[0]]) for rows in [*some, waiting[-1]]) <= TOGETHER:
                some.append(waiting.pop())
            one, two = (np.concatenate([c.iloc[rows[0]] for rows in some]) for c in (a, b))
            errors, start = whitened(cholesky(change_covariance(months, one, two)), months, values), 0
            for rows in some:
                own = slice(start, start := start + len(a.iloc[rows[0]]))
                for i in rows:
                    found[i] = likelihood(t.iloc[i], y.iloc[i], one[own], two[own], tuple(e[:, own] for e in errors))["loglik"]
    return pd.Series(found, dtype=object)


_logliks = _logliks.asNondeterministic()  # or the optimizer would copy the calls into each use

BOUNDS = T.StructType([T.StructField(c, T.DoubleType()) for c in ("mean", "lower", "upper")])
DETAILS = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in ("drift", "se_drift", "sigma2", "loglik")]
    + [T.StructField(c, NUMBERS) for c in ("white", "resid")] + [T.StructField("ahead", T.ArrayType(BOUNDS))]
)


@F.pandas_udf(DETAILS)
def _details(t: pd.Series, y: pd.Series, a: pd.Series, b: pd.Series, ahead: pd.Series) -> pd.DataFrame:
    """One series at its best pair: errors of each known month after the first, and forecasts."""
    rows, fitted = [[None] * 7 for _ in t], [i for i, months in enumerate(t) if months is not None]
    for start in range(0, len(fitted), TOGETHER // 8):
        some = fitted[start: start + TOGETHER // 8]
        fits = [(t.iloc[i], y.iloc[i], a.iloc[i], b.iloc[i], int(ahead.iloc[i])) for i in some]
        for i, fit, (factor, errors) in zip(some, fits, _errors_of(fits)):
            rows[i] = _detail(*fit, factor, errors)
    return pd.DataFrame(rows, columns=DETAILS.names)


def _errors_of(fits: list[tuple]) -> list[tuple[np.ndarray, tuple]]:
    """For each fit (months, values, coefficients, months ahead) the factor of its changes, those ahead included, and
    its errors as from ``whitened``."""
    longest = max(len(t) - 1 + steps for t, _, _, _, steps in fits)
    factor, change, span = np.zeros((longest, WIDTH, len(fits))), np.zeros((longest, len(fits))), np.zeros((longest, len(fits)))
    factor[:, 0] = 1.0
    for k, (t, y, one, two, steps) in enumerate(fits):
        n, months = len(t) - 1, np.concatenate([t, t[-1] + np.arange(1, steps + 1)])
        factor[: n + steps, :, k] = change_covariance(months, np.array([one]), np.array([two]))[..., 0]
        change[:n, k], span[:n, k] = np.diff(y), np.diff(t)
    cholesky(factor)
    moves, spans, scales = whiten(factor, change), whiten(factor, span), np.log(factor[:, 0])
    return [(factor[..., k], tuple(e[:, k: k + 1] for e in (moves, spans, scales))) for k in range(len(fits))]


def _detail(months: np.ndarray, values: np.ndarray, one: float, two: float, steps: int, factor: np.ndarray, errors: tuple) -> list:
    fit = likelihood(months, values, np.array([one]), np.array([two]), errors)
    n, white = len(values) - 1, fit["errors"][:, 0]
    known = np.concatenate([np.zeros(WIDTH), white, np.zeros(steps)])  # future errors are expected to be 0
    level, own, found = values[-1], np.zeros(steps), []
    for i in range(steps):
        row = factor[n + i]
        level += fit["drift"][0] + row[1:] @ known[n + i + 1: n + i + WIDTH][::-1]
        # What each future error up to this month adds to the level.
        near = min(i + 1, WIDTH)
        own[i + 1 - near: i + 1] += row[:near][::-1]
        half = Z95 * math.sqrt(fit["sigma2"][0] * (own ** 2).sum())
        found.append({c: math.exp(level + k * half) for k, c in zip((0, -1, 1), BOUNDS.names)})
    return [fit["drift"][0], fit["se"][0], fit["sigma2"][0], fit["loglik"][0], white, white * factor[:n, 0], found]


def _grid(u: Column, v: Column, step: float) -> Column:
    side = 2 * HALF + 1
    return F.transform(F.sequence(F.lit(0), F.lit(side * side - 1)), lambda i: F.struct(
        (u + (F.floor(i / side) - HALF) * step).alias("u"), (v + (i % side - HALF) * step).alias("v")
    ))


def _slopes(found: str, h: float) -> dict[str, Column]:
    """Slopes and curvatures of minus the log-likelihood, from its values ``found`` for ``NEAR`` with steps ``h``."""
    at = {m: -F.get(found, F.lit(i)) for i, m in enumerate(NEAR)}
    slopes = {
        "_a": (at[1, 0] - at[-1, 0]) / (2 * h), "_b": (at[0, 1] - at[0, -1]) / (2 * h),
        "_aa": (at[1, 0] - 2 * at[0, 0] + at[-1, 0]) / h ** 2, "_bb": (at[0, 1] - 2 * at[0, 0] + at[0, -1]) / h ** 2,
        "_ab": (at[1, 1] - at[1, -1] - at[-1, 1] + at[-1, -1]) / (4 * h ** 2),
    }
    return slopes | {"_size": slopes["_aa"] * slopes["_bb"] - slopes["_ab"] * slopes["_ab"]}


def fit_seasonal(series: DataFrame, ahead: Column | int = 0) -> DataFrame:
    """Fit every row of ``series``: its months' numbers ``t`` (ascending, gaps allowed) and log values ``y``.

    Adds ``status``, coefficients ``ma1`` and ``sma1``, and ``fit`` with drift, variance, likelihood, the
    errors of each month after the first (``white`` independent, ``resid`` on the log scale) and the forecasts
    of ``ahead`` months after the last. A series of fewer than 24 months, or with an unknown value, isn't
    fitted: it has a status and nulls. A straight line has a drift and no variance.
    """
    usable = (F.size("t") >= 2 * PERIOD) & ~F.exists("y", lambda v: v.isNull() | F.isnan(v))
    rows = series.withColumns({"_t": F.when(usable, F.col("t")), "_y": F.col("y"), "_u": F.lit(0.0), "_v": F.lit(0.0)})
    # Angles, so that the coefficients stay within [-1, 1]. No pair of the grid lies on the edge, where the
    # likelihood is level.
    step = math.pi / (2 * HALF + 1)
    for _ in range(GRIDS):
        rows = rows.withColumn("_grid", _grid(F.col("_u"), F.col("_v"), step))
        pairs = F.transform("_grid", lambda p: F.sin(p["u"])), F.transform("_grid", lambda p: F.sin(p["v"]))
        rows = rows.withColumn("_found", _logliks("_t", "_y", *pairs))
        best = F.array_max(F.zip_with("_found", "_grid", lambda x, p: F.struct(x.alias("x"), p["u"].alias("u"), p["v"].alias("v"))))
        rows = rows.withColumn("_best", best).withColumns({"_u": F.col("_best.u"), "_v": F.col("_best.v")})
        step *= 2 / HALF
        # Written after every call, as each call in a task keeps a Python process of its own.
        rows = cut_lineage(rows.drop("_grid", "_found", "_best"))

    slopes = _slopes("_found", 1e-3)
    peak = (F.col("_size") > 0) & (F.col("_aa") > 0)
    moves = {
        "_u": F.when(peak, F.expr("(_b * _ab - _a * _bb) / _size")).otherwise(F.expr("try_divide(-_a, abs(_aa))")),
        "_v": F.when(peak, F.expr("(_a * _ab - _b * _aa) / _size")).otherwise(F.expr("try_divide(-_b, abs(_bb))")),
    }
    for _ in range(CLIMBS):
        pairs = (F.array(*[F.sin(F.col(c) + 1e-3 * m[k]) for m in NEAR]) for k, c in enumerate(["_u", "_v"]))
        rows = rows.withColumn("_found", _logliks("_t", "_y", *pairs)).withColumns(slopes)
        rows = rows.withColumns({c: F.col(c) + F.greatest(F.lit(-0.2), F.least(F.lit(0.2), F.coalesce(m, F.lit(0.0)))) for c, m in moves.items()})
        rows = cut_lineage(rows.drop("_found", *slopes))
    rows = rows.withColumns({"ma1": F.when(usable, F.sin("_u")), "sma1": F.when(usable, F.sin("_v"))})
    steps = F.lit(ahead) if isinstance(ahead, int) else ahead
    rows = rows.withColumn("fit", _details("_t", "_y", "ma1", "sma1", steps.cast("int")))
    status = F.when(~usable, "too short or not finite").when(F.col("fit.sigma2") == 0, "zero variance").otherwise("ok")
    return rows.withColumn("status", status).drop("_t", "_y", "_u", "_v")


def coefficient_errors(fits: DataFrame, h: float = 1e-3) -> DataFrame:
    """Add ``se_ma1`` and ``se_sma1``, from the curvature of the likelihood around the best pair; null at the
    edge of the range and for series without a fit."""
    inside = (F.col("status") == "ok") & (F.greatest(F.abs("ma1"), F.abs("sma1")) <= 1 - 2 * h)
    pairs = (F.array(*[F.col(c) + h * m[k] for m in NEAR]) for k, c in enumerate(["ma1", "sma1"]))
    near = fits.withColumn("_found", _logliks(F.when(inside, F.col("t")), "y", *pairs)).withColumns(_slopes("_found", h))
    top = (F.col("_size") > 0) & (F.col("_aa") > 0)
    errors = {"se_ma1": F.when(top, F.sqrt(F.expr("_bb / _size"))), "se_sma1": F.when(top, F.sqrt(F.expr("_aa / _size")))}
    return near.withColumns(errors).drop("_found", *_slopes("_found", h))
