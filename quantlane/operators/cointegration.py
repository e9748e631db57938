"""Multivariate series: monthly alignment, unit-root tests with a trend, VAR lag choice,
Johansen rank tests and error-correction models, for many systems at once.

Spark builds the aligned monthly table, the differences and the lag columns; each system's
small matrix problems are then solved on executors with ``applyInPandas``. A group is one
system's monthly rows, bounded by the calendar (12 a year), however many systems there are.
Formulas follow Dickey and Fuller (1979) and Johansen (1991).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VARIABLES = ["fx_rate", "cpi_home", "cpi_foreign", "rate_home", "rate_foreign"]
SHIFTED = ["cpi_home", "cpi_foreign"]

# Dickey-Fuller critical values for the regression with constant and trend (Fuller 1976,
# table 8.5.2), negated: rows are sample sizes 25, 50, 100, 250, 500 and 100000, columns are
# the lower-tail probabilities 0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99.
DF_TREND_SIZES = [25, 50, 100, 250, 500, 100000]
DF_TREND_PROBS = [0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99]
DF_TREND_TABLE = [
    [4.38, 3.95, 3.60, 3.24, 1.14, 0.80, 0.50, 0.15],
    [4.15, 3.80, 3.50, 3.18, 1.19, 0.87, 0.58, 0.24],
    [4.04, 3.73, 3.45, 3.15, 1.22, 0.90, 0.62, 0.28],
    [3.99, 3.69, 3.43, 3.13, 1.23, 0.92, 0.64, 0.31],
    [3.98, 3.68, 3.42, 3.13, 1.24, 0.93, 0.65, 0.32],
    [3.96, 3.66, 3.41, 3.12, 1.25, 0.94, 0.66, 0.33],
]

# Critical values of the cointegration rank tests with a restricted constant (Osterwald-Lenum 1992),
# by test and significance level in percent, for 1 to 5 remaining variables.
RANK_CRITICAL_VALUES = {
    ("eigen", 10): [7.52, 13.75, 19.77, 25.56, 31.66],
    ("eigen", 5): [9.24, 15.67, 22.00, 28.14, 34.40],
    ("eigen", 1): [12.97, 20.20, 26.81, 33.24, 39.79],
    ("trace", 10): [7.52, 17.85, 32.00, 49.65, 71.86],
    ("trace", 5): [9.24, 19.96, 34.91, 53.12, 76.07],
    ("trace", 1): [12.97, 24.60, 41.07, 60.16, 84.45],
}


# -- Spark side --------------------------------------------------------------------------------

def monthly_system(
    long: DataFrame,
    codes: Sequence[str] = VARIABLES,
    shifted: Sequence[str] = SHIFTED,
    start: str = "1999-12-31",
) -> DataFrame:
    """Align mixed-frequency indicators per system, lag some one index row, average by month.

    The index is the union of the codes' dates per system; the shifted codes take the previous
    index date's value; each month keeps the mean of each variable's non-null values and its
    last index date; months with any null mean are dropped.
    """
    rows = long.dropDuplicates().filter(F.col("date") >= F.lit(start).cast("date")).filter(F.col("code").isin(list(codes)))
    wide = rows.groupBy("system_id", "date").agg(
        *[F.max(F.when(F.col("code") == c, F.col("value"))).alias(c) for c in codes]
    )
    w = Window.partitionBy("system_id").orderBy("date")
    wide = wide.withColumns({c: F.lag(c).over(w) for c in shifted})
    monthly = wide.groupBy("system_id", F.trunc("date", "month").alias("month")).agg(
        F.max("date").alias("month_end"), *[F.avg(c).alias(c) for c in codes]
    )
    complete = F.lit(True)
    for c in codes:
        complete = complete & F.col(c).isNotNull()
    return monthly.filter(complete).select("system_id", "month_end", *codes)


def monthly_differences(system: DataFrame, codes: Sequence[str] = VARIABLES) -> DataFrame:
    """Month-to-previous-row differences; the first month and incomplete rows are dropped."""
    w = Window.partitionBy("system_id").orderBy("month_end")
    d = system.select("system_id", "month_end", *[(F.col(c) - F.lag(c).over(w)).alias(c) for c in codes])
    ok = F.lit(True)
    for c in codes:
        ok = ok & F.col(c).isNotNull()
    return d.filter(ok)


def correlation_matrix(diffs: DataFrame, codes: Sequence[str] = VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair per system; null below two rows or for a zero
    deviation; 1 on the diagonal. One aggregate of pairwise moments."""
    aggs = [F.count("month_end").alias("_n")]
    for i, a in enumerate(codes):
        for b in codes[i + 1:]:
            aggs.append(F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))).alias(f"{a}|{b}"))
    m = diffs.groupBy("system_id").agg(*aggs)
    entries = []
    for a in codes:
        for b in codes:
            if a == b:
                v = F.lit(1.0)
            else:
                name = f"{a}|{b}" if codes.index(a) < codes.index(b) else f"{b}|{a}"
                v = F.when(F.col("_n") >= 2, F.col(f"`{name}`"))
            entries.append(F.struct(F.lit(a).alias("var_1"), F.lit(b).alias("var_2"), v.cast("double").alias("corr")))
    return m.select("system_id", F.explode(F.array(*entries)).alias("e")).select("system_id", "e.var_1", "e.var_2", "e.corr")


def long_variables(system: DataFrame, codes: Sequence[str] = VARIABLES) -> DataFrame:
    """Unpivot the monthly system to (system_id, variable, month_end, y)."""
    return system.unpivot(["system_id", "month_end"], list(codes), "variable", "y")


# -- per-group numeric kernels (run on executors) ----------------------------------------------

def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid


def df_trend_pvalue(stat: float, n: int) -> float:
    """Interpolate the trend-case Dickey-Fuller table at sample size n, then at the statistic."""
    table = -np.asarray(DF_TREND_TABLE)
    at_n = [np.interp(n, DF_TREND_SIZES, table[:, j]) for j in range(table.shape[1])]
    return float(np.interp(stat, at_n, DF_TREND_PROBS))


def adf_trend(y: np.ndarray, lags: int = 12, min_rows: int = 30) -> tuple[float | None, float | None]:
    """t-ratio of y_{t-1} in d_t ~ 1 + t + y_{t-1} + d_{t-1..lags}, and its table p-value."""
    y = np.asarray(y, dtype=float)
    if len(y) < min_rows:
        return None, None
    d = np.diff(y)
    n = len(d)
    rows = []
    target = []
    for t in range(lags, n):
        rows.append([1.0, t + 1.0, y[t]] + [d[t - j] for j in range(1, lags + 1)])
        target.append(d[t])
    X, z = np.asarray(rows), np.asarray(target)
    if X.shape[0] <= X.shape[1]:
        return None, None
    beta, resid = _ols(X, z)
    dof = X.shape[0] - X.shape[1]
    s2 = resid @ resid / dof
    try:
        cov = s2 * np.linalg.inv(X.T @ X)
    except np.linalg.LinAlgError:
        return None, None
    se = np.sqrt(cov[2, 2])
    if not np.isfinite(se) or se == 0:
        return None, None
    stat = float(beta[2] / se)
    return stat, df_trend_pvalue(stat, n)


def var_criteria(data: np.ndarray, max_lag: int = 12) -> list[tuple[int, float, float, float, float]]:
    """(lag, aic, hq, sc, fpe) of VARs with a constant on a common sample (rows max_lag+1..T0)."""
    x = np.asarray(data, dtype=float)
    t0, k = x.shape
    T = t0 - max_lag
    out = []
    if T <= 0:
        return out
    for p in range(1, max_lag + 1):
        Y = x[max_lag:]
        X = np.column_stack([np.ones(T)] + [x[max_lag - j: t0 - j] for j in range(1, p + 1)])
        if X.shape[0] <= X.shape[1]:
            out.append((p, None, None, None, None))
            continue
        B, *_ = np.linalg.lstsq(X, Y, rcond=None)
        E = Y - X @ B
        S = E.T @ E / T
        det = float(np.linalg.det(S))
        m = p * k
        q = p * k * k + k
        if det <= 0:
            out.append((p, None, None, None, None))
            continue
        ld = np.log(det)
        aic = ld + 2.0 * q / T
        hq = ld + 2.0 * np.log(np.log(T)) * q / T
        sc = ld + np.log(T) * q / T
        fpe = ((T + m + 1) / (T - m - 1)) ** k * det
        out.append((p, aic, hq, sc, fpe))
    return out


def _residualize(Y: np.ndarray, Z: np.ndarray | None) -> np.ndarray:
    if Z is None or Z.shape[1] == 0:
        return Y
    B, *_ = np.linalg.lstsq(Z, Y, rcond=None)
    return Y - Z @ B


def johansen(levels: np.ndarray, lags: int = 2, restricted_constant: bool = True):
    """Johansen reduced-rank regression in long-run form.

    ``lags`` is the VAR order in levels (``lags - 1`` lagged differences). With a restricted
    constant the constant enters the cointegration space; otherwise it is unrestricted. Returns
    eigenvalues (descending), eigenvectors (columns, first entry scaled to 1), loadings for each
    vector, the number of rows used, and the residual products.
    """
    y = np.asarray(levels, dtype=float)
    n, k = y.shape
    dy = np.diff(y, axis=0)
    T = n - lags
    if T <= k + lags:
        return None
    Z0 = dy[lags - 1:]
    short = [dy[lags - 1 - j: n - 1 - j] for j in range(1, lags)]
    level = y[0: n - lags]  # y_{t-lags}
    if restricted_constant:
        Zk = np.column_stack([level, np.ones(T)])
        Z1 = np.column_stack(short) if short else None
    else:
        Zk = level
        Z1 = np.column_stack(short + [np.ones(T)]) if short else np.ones((T, 1))
    R0 = _residualize(Z0, Z1)
    Rk = _residualize(Zk, Z1)
    S00 = R0.T @ R0 / T
    S0k = R0.T @ Rk / T
    Skk = Rk.T @ Rk / T
    # Solve |lambda Skk - Sk0 S00^-1 S0k| = 0 through a Cholesky factor of Skk.
    L = np.linalg.cholesky(Skk)
    Linv = np.linalg.inv(L)
    M = Linv @ S0k.T @ np.linalg.solve(S00, S0k) @ Linv.T
    vals, vecs = np.linalg.eigh((M + M.T) / 2)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, 1.0 - 1e-12)
    V = Linv.T @ vecs[:, order]
    V = V / V[0, :]
    alpha = S0k @ V @ np.linalg.inv(V.T @ Skk @ V)
    return {"eig": vals[:k], "vectors": V[:, :k], "alpha": alpha[:, :k], "T": T, "S00": S00, "S0k": S0k, "Skk": Skk}


def rank_statistics(eig: np.ndarray, T: int) -> list[tuple[int, float, float]]:
    """(r, max-eigenvalue statistic, trace statistic) for r = 0..k-1."""
    terms = -T * np.log(1.0 - np.asarray(eig))
    return [(r, float(terms[r]), float(terms[r:].sum())) for r in range(len(terms))]


def vecm(levels: np.ndarray, lags: int = 2, rank: int = 1):
    """ML error-correction model with ``lags`` lagged differences, rank ``rank`` and an
    unrestricted constant; beta's first entry is 1. Returns beta, alpha, gamma (k x k*lags),
    constant, fitted differences and the row offset of the first fitted row."""
    y = np.asarray(levels, dtype=float)
    n, k = y.shape
    dy = np.diff(y, axis=0)
    T = n - 1 - lags
    if T <= k * lags + rank + 2:
        return None
    Z0 = dy[lags:]
    short = [dy[lags - j: n - 1 - j] for j in range(1, lags + 1)]
    Z1 = np.column_stack(short + [np.ones(T)])
    Zk = y[lags: n - 1]  # y_{t-1}
    R0 = _residualize(Z0, Z1)
    Rk = _residualize(Zk, Z1)
    S00, S0k, Skk = R0.T @ R0 / T, R0.T @ Rk / T, Rk.T @ Rk / T
    L = np.linalg.cholesky(Skk)
    Linv = np.linalg.inv(L)
    M = Linv @ S0k.T @ np.linalg.solve(S00, S0k) @ Linv.T
    vals, vecs = np.linalg.eigh((M + M.T) / 2)
    order = np.argsort(vals)[::-1]
    beta = (Linv.T @ vecs[:, order])[:, :rank]
    beta = beta / beta[0, :]
    ect = Zk @ beta
    X = np.column_stack([ect, Z1])
    B, *_ = np.linalg.lstsq(X, Z0, rcond=None)
    fitted = X @ B
    resid = Z0 - fitted
    alpha = B[:rank].T
    gamma = B[rank: rank + k * lags].T
    const = B[-1]
    sigma = resid.T @ resid / T
    sign, logdet = np.linalg.slogdet(sigma)
    loglik = -0.5 * T * (k * np.log(2 * np.pi) + logdet + k)
    n_par = B.size + rank * (k - 1)
    return {
        "beta": beta[:, 0], "alpha": alpha[:, 0], "gamma": gamma, "const": const, "fitted": fitted,
        "start": lags + 1, "T": T, "loglik": float(loglik), "aic": float(-2 * loglik + 2 * n_par),
        "eig": np.clip(vals[order], 0, 1)[:k],
    }


def next_level(levels: np.ndarray) -> float | None:
    """The first variable one row after ``levels``, by an error-correction model with two lagged
    differences and one relation; None where the model isn't unique."""
    d = np.diff(levels, axis=0)
    short = np.column_stack([np.ones(len(d) - 1), d[1:], d[:-1]])  # what is known when each next row comes
    target, before = d[2:], levels[2:-1]
    known = np.column_stack([short[:-1, 1:], before])
    moves = known - known.mean(axis=0)
    size = np.linalg.norm(moves, axis=0)
    if not (size > 1e-10 * np.linalg.norm(known, axis=0)).all() or np.linalg.matrix_rank(moves / size) < len(size):
        return None
    # The relation whose remainder goes best with that of the changes: the first canonical variate.
    q, r = np.linalg.qr(_residualize(before, short[:-1]))
    changes, _ = np.linalg.qr(_residualize(target, short[:-1]))
    relation = np.linalg.solve(r, np.linalg.svd(q.T @ changes)[0][:, 0])
    fit, *_ = np.linalg.lstsq(np.column_stack([short[:-1], before @ relation]), target[:, 0], rcond=None)
    return float(levels[-1, 0] + np.append(short[-1], levels[-1] @ relation) @ fit)
