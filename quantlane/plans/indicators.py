"""Macro-indicator systems: alignment, differences, correlations, unit roots, lag choice,
Johansen rank tests and the error-correction model, per system.

Each job reads ``indicator_values`` from a data folder. Matrix work runs per system in
``applyInPandas`` over the system's monthly rows only (never the raw daily rows).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlane.operators import cointegration as C
from quantlane.operators.series import log_difference
from quantlane.session import cut_lineage, work_dir
from quantlane.sources.tables import read_table

V = C.VARIABLES


def _system(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.monthly_system(read_table(spark, data_dir, "indicator_values"))


def indicator_monthly_system(spark: SparkSession, data_dir: str) -> DataFrame:
    return _system(spark, data_dir)


def log_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "indicator_values").dropDuplicates()
    w = Window.partitionBy("system_id", "code").orderBy("date")
    out = rows.withColumn("diff", F.col("value") - F.lag("value").over(w))
    out = log_difference(out, ["system_id", "code"], "date", "value", "log_diff")
    return out.select("system_id", "code", "date", "diff", "log_diff")


def differenced_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix of every system; one with a single month has no differences and null entries."""
    system = _system(spark, data_dir)
    differences = C.monthly_differences(system)
    return C.correlation_matrix(system.select("system_id").distinct().join(differences, "system_id", "left"))


def adf_trend_test(spark: SparkSession, data_dir: str, lags: int = 12) -> DataFrame:
    return trend_tests(_system(spark, data_dir), lags)


def trend_tests(system: DataFrame, lags: int = 12) -> DataFrame:
    """Unit-root test with a trend for every variable of every aligned system."""
    long = C.long_variables(system)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end")
        stat, p = C.adf_trend(pdf["y"].to_numpy(), lags=lags)
        return pd.DataFrame(
            {"system_id": [pdf["system_id"].iloc[0]], "variable": [pdf["variable"].iloc[0]], "stat": [stat], "p_value": [p]}
        )

    return long.groupBy("system_id", "variable").applyInPandas(
        run, "system_id bigint, variable string, stat double, p_value double"
    )


def var_lag_selection(spark: SparkSession, data_dir: str, max_lag: int = 12) -> DataFrame:
    return lag_criteria(_system(spark, data_dir), max_lag)


def lag_criteria(system: DataFrame, max_lag: int = 12) -> DataFrame:
    """Information criteria of each lag for every aligned system, with the best of each marked."""
    diffs = C.monthly_differences(system)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end")
        rows = C.var_criteria(pdf[V].to_numpy(), max_lag)
        out = pd.DataFrame(rows, columns=["lag", "aic", "hq", "sc", "fpe"])
        out.insert(0, "system_id", pdf["system_id"].iloc[0])
        for c in ["aic", "hq", "sc", "fpe"]:
            vals = pd.to_numeric(out[c], errors="coerce")
            best = vals.idxmin() if vals.notna().any() else None
            out[f"best_{c}"] = [i == best for i in out.index]
        return out

    schema = (
        "system_id bigint, lag int, aic double, hq double, sc double, fpe double, "
        "best_aic boolean, best_hq boolean, best_sc boolean, best_fpe boolean"
    )
    return diffs.groupBy("system_id").applyInPandas(run, schema)


def johansen_rank_tests(spark: SparkSession, data_dir: str, lags: int = 2) -> DataFrame:
    return rank_tests(_system(spark, data_dir), lags)


def rank_tests(system: DataFrame, lags: int = 2) -> DataFrame:
    """Per system and rank r = 0..4: eigenvalue, max-eigenvalue and trace statistics, the r-th
    eigenvector (first entry 1; the last entry is the restricted constant) and its loadings."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end")
        sid = pdf["system_id"].iloc[0]
        try:
            res = C.johansen(pdf[V].to_numpy(), lags=lags, restricted_constant=True)
        except np.linalg.LinAlgError:
            res = None
        if res is None:
            return pd.DataFrame({"system_id": [sid], "rank": [None], "n_obs": [len(pdf)], "eigenvalue": [None],
                                 "max_eigen_stat": [None], "trace_stat": [None], "eigenvector": [None], "loadings": [None]})
        stats = C.rank_statistics(res["eig"], res["T"])
        return pd.DataFrame(
            {
                "system_id": sid,
                "rank": [r for r, _, _ in stats],
                "n_obs": res["T"],
                "eigenvalue": [float(e) for e in res["eig"]],
                "max_eigen_stat": [m for _, m, _ in stats],
                "trace_stat": [t for _, _, t in stats],
                "eigenvector": [list(map(float, res["vectors"][:, r])) for r in range(len(stats))],
                "loadings": [list(map(float, res["alpha"][:, r])) for r in range(len(stats))],
            }
        )

    schema = (
        "system_id bigint, rank int, n_obs int, eigenvalue double, max_eigen_stat double, trace_stat double, "
        "eigenvector array<double>, loadings array<double>"
    )
    return system.groupBy("system_id").applyInPandas(run, schema)


def decide_ranks(statistics: DataFrame) -> DataFrame:
    """Per system, test and significance level: the smallest rank whose statistic does not exceed its
    critical value, or the number of variables when all do."""
    variables = len(V)
    cases = F.explode(F.array(*[
        F.struct(F.lit(test).alias("test"), F.lit(level).alias("level"), F.array(*map(F.lit, reversed(values))).alias("critical"))
        for (test, level), values in C.RANK_CRITICAL_VALUES.items()
    ]))
    rows = statistics.select("*", cases.alias("case")).select("*", "case.*")
    statistic = F.when(F.col("test") == "eigen", F.col("max_eigen_stat")).otherwise(F.col("trace_stat"))
    kept = F.min(F.when(statistic <= F.get("critical", "rank"), F.col("rank")))
    return rows.groupBy("system_id", "test", "level").agg(F.coalesce(kept, F.lit(variables)).alias("found"), F.count(statistic).alias("n"))


def cointegration_rank(spark: SparkSession, data_dir: str, min_months: int = 30) -> DataFrame:
    """How many cointegrating relations each system has, by two tests at three significance levels.

    Null for a system with fewer than ``min_months`` aligned months or with a constant variable."""
    months = _system(spark, data_dir).groupBy("system_id").agg(
        F.count(F.lit(1)).alias("months"), *[(F.min(v) < F.max(v)).alias(f"{v}_moves") for v in V]
    )
    testable = months.filter(F.col("months") >= min_months).filter(" AND ".join(f"{v}_moves" for v in V)).select("system_id")
    found = decide_ranks(johansen_rank_tests(spark, data_dir).join(testable, "system_id", "left_semi")).filter("n > 0")
    cases = F.explode(F.array(*[F.struct(F.lit(t).alias("test"), F.lit(p).alias("level")) for t, p in C.RANK_CRITICAL_VALUES]))
    systems = read_table(spark, data_dir, "indicator_values", ["system_id"]).distinct()
    every = systems.select("system_id", cases.alias("case")).select("system_id", "case.*")
    return every.join(found, ["system_id", "test", "level"], "left").select("system_id", "test", "level", F.col("found").alias("rank"))


def _vecm_rows(system: DataFrame, lags: int, rank: int, fitted: bool) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end").reset_index(drop=True)
        sid = pdf["system_id"].iloc[0]
        try:
            res = C.vecm(pdf[V].to_numpy(), lags=lags, rank=rank)
        except np.linalg.LinAlgError:
            res = None
        if fitted:
            if res is None:
                return pd.DataFrame(columns=["system_id", "month_end", "actual_diff", "fitted_diff", "actual_level", "fitted_level"])
            start = res["start"]
            lv = pdf["fx_rate"].to_numpy()
            fd = res["fitted"][:, 0]
            idx = np.arange(start, start + len(fd))
            return pd.DataFrame(
                {
                    "system_id": sid,
                    "month_end": pdf["month_end"].iloc[idx].to_numpy(),
                    "actual_diff": lv[idx] - lv[idx - 1],
                    "fitted_diff": fd,
                    "actual_level": lv[idx],
                    "fitted_level": lv[idx - 1] + fd,
                }
            )
        if res is None:
            return pd.DataFrame({"system_id": [sid], "n_obs": [None], "beta": [None], "alpha": [None], "gamma": [None],
                                 "constant": [None], "loglik": [None], "aic": [None]})
        return pd.DataFrame(
            {
                "system_id": [sid],
                "n_obs": [res["T"]],
                "beta": [list(map(float, res["beta"]))],
                "alpha": [list(map(float, res["alpha"]))],
                "gamma": [[list(map(float, row)) for row in res["gamma"]]],
                "constant": [list(map(float, res["const"]))],
                "loglik": [res["loglik"]],
                "aic": [res["aic"]],
            }
        )

    if fitted:
        schema = "system_id bigint, month_end date, actual_diff double, fitted_diff double, actual_level double, fitted_level double"
    else:
        schema = (
            "system_id bigint, n_obs int, beta array<double>, alpha array<double>, gamma array<array<double>>, "
            "constant array<double>, loglik double, aic double"
        )
    return system.groupBy("system_id").applyInPandas(run, schema)


def vecm_fit(spark: SparkSession, data_dir: str, lags: int = 2, rank: int = 1) -> DataFrame:
    """Per system: cointegrating vector (fx_rate first, scaled to 1), loadings, short-run
    coefficients (one row per equation, lag-1 block then lag-2 block), constants, likelihood."""
    return _vecm_rows(_system(spark, data_dir), lags, rank, fitted=False)


def vecm_fitted_values(spark: SparkSession, data_dir: str, lags: int = 2, rank: int = 1) -> DataFrame:
    """Per system and month: the exchange rate's actual and fitted difference and level (the
    fitted level is the previous actual level plus the fitted difference)."""
    return _vecm_rows(_system(spark, data_dir), lags, rank, fitted=True)


def cointegration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per system: months aligned, unit-root p-values per variable, the lag each criterion
    picks, Johansen trace statistics by rank, and the error-correction model: its cointegrating vector,
    its loadings, and the exchange rate's actual and fitted level in every month.

    The table is read and aligned once, for all of them.
    """
    system = cut_lineage(_system(spark, data_dir))
    months = system.groupBy("system_id").agg(F.count(F.lit(1)).alias("n_months"))
    adf = trend_tests(system).groupBy("system_id").agg(
        F.map_from_entries(F.collect_list(F.struct("variable", "p_value"))).alias("adf_p_values")
    )
    lags = lag_criteria(system).groupBy("system_id").agg(
        *[F.max(F.when(F.col(f"best_{c}"), F.col("lag"))).alias(f"lag_{c}") for c in ("aic", "hq", "sc", "fpe")]
    )
    jo = rank_tests(system).groupBy("system_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "trace_stat"))).alias("_t")
    ).select("system_id", F.col("_t.trace_stat").alias("trace_stats"))
    fit = _vecm_rows(system, 2, 1, fitted=False).select("system_id", F.col("beta").alias("vecm_beta"), F.col("alpha").alias("vecm_alpha"))
    # A system has twelve months a year, so its fitted values make a short array.
    fitted = _vecm_rows(system, 2, 1, fitted=True).groupBy("system_id").agg(
        F.array_sort(F.collect_list(F.struct("month_end", "actual_level", "fitted_level"))).alias("fx_fitted")
    )
    out = months
    for part in [adf, lags, jo, fit, fitted]:
        out = out.join(part, on="system_id", how="left")
    return out


def rate_forecasts(system: DataFrame, first: int = 60) -> DataFrame:
    """Forecast each month's exchange rate after a system's ``first`` months, from the months before it."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end").reset_index(drop=True)
        levels = pdf[V].to_numpy()
        origins = range(first, len(pdf))
        rates = pdf["fx_rate"].to_numpy()
        return pd.DataFrame({
            "system_id": pdf["system_id"].iloc[first:], "month_end": pdf["month_end"].iloc[first:], "actual": rates[first:],
            "forecast": [C.next_level(levels[:m]) for m in origins], "no_change": rates[first - 1:-1] if len(origins) else [],
        })

    schema = "system_id bigint, month_end date, actual double, forecast double, no_change double"
    return system.groupBy("system_id").applyInPandas(run, schema)


def fx_forecast_backtest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Next month's exchange rate by the error-correction model, beside assuming no change. Both methods'
    root mean squared errors per system are written as ``errors`` below ``folder``, which must be new."""
    found = cut_lineage(rate_forecasts(_system(spark, data_dir)))
    squared = {c: F.when(F.col("forecast").isNotNull(), F.pow(F.col("actual") - F.col(c), 2)) for c in ("forecast", "no_change")}
    errors = found.groupBy("system_id").agg(*[F.sqrt(F.avg(e)).alias(f"{c}_rmse") for c, e in squared.items()])
    errors.write.parquet(f"{folder or work_dir(spark, 'indicators')}/errors")
    return found
