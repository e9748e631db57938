"""Seasonal model jobs on monthly exports: fit, forecast, residual checks, training accuracy, a
rolling-origin back-test and scores on the 2018 holdout, both beside the naive forecast.

Training rows are the loaded months before 2018; missing months stay unknown. A series' months are few,
so they travel as one row of arrays, and so does every refit of a back-test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlane.operators.diagnostics import forecast_accuracy, ljung_box
from quantlane.operators.forecast import PERIOD, Z95, coefficient_errors, fit_seasonal
from quantlane.plans.exports import monthly_exports, training_months
from quantlane.session import cut_lineage, work_dir


def series_rows(months: DataFrame) -> DataFrame:
    """One row for each series, with its ``months`` in order: number ``t``, ``month`` and ``exports``.

    The rows are few but take long to fit, so they are dealt out to a few tasks for each core. The fits of one series stay
    together, as they share most of the work.
    """
    rows = months.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("t", "month", "exports"))).alias("months"))
    return rows.repartition(3 * rows.sparkSession.sparkContext.defaultParallelism)


def _fitted(rows: DataFrame, ahead: Column | int = 0, *dropped: str) -> DataFrame:
    """Fit the seasonal model to the ``months`` of every row, and leave out the ``dropped`` columns."""
    arrays = {"t": F.col("months.t"), "y": F.transform("months", lambda m: F.ln(m.exports))}
    return cut_lineage(fit_seasonal(rows.withColumns(arrays).drop(*dropped), ahead))


def _training_fits(spark: SparkSession, data_dir: str, ahead: int = 0) -> DataFrame:
    return _fitted(series_rows(training_months(spark, data_dir)), ahead)


def sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, standard errors and criteria of every series; nulls and a status without a fit."""
    fits = coefficient_errors(_training_fits(spark, data_dir))
    n, loglik, k = F.size("t") - 1, F.col("fit.loglik"), 4
    aic = -2 * loglik + 2 * k
    found = {
        "n_obs": n, "drift": F.col("fit.drift"), "ma1": F.col("ma1"), "sma1": F.col("sma1"), "se_drift": F.col("fit.se_drift"),
        "se_ma1": F.col("se_ma1"), "se_sma1": F.col("se_sma1"), "sigma2": F.col("fit.sigma2"), "loglik": loglik, "aic": aic,
        "aicc": aic + 2 * k * (k + 1) / F.greatest(n - k - 1, F.lit(1)), "bic": -2 * loglik + k * F.ln(n),
    }
    return fits.select("series_id", "status", *[F.when(F.col("status") == "ok", c).alias(name) for name, c in found.items()])


def sarima_forecast(spark: SparkSession, data_dir: str, h: int = 12) -> DataFrame:
    """Forecasts for horizons 1..h after the last training month, with 95% bounds."""
    fits = _training_fits(spark, data_dir, h).filter("status = 'ok'")
    steps = fits.select("series_id", F.try_element_at("months.month", F.lit(-1)).alias("last"), F.posexplode("fit.ahead").alias("i", "f"))
    return steps.select("series_id", (F.col("i") + 1).alias("h"), F.add_months("last", F.col("i") + 1).alias("month"), "f.*")


def _residuals(fits: DataFrame) -> DataFrame:
    """Each month after the first of the fitted series, with its error on the log scale and the fitted value."""
    months = F.arrays_zip(F.slice("months", 2, F.size("months") - 1).alias("m"), F.col("fit.resid").alias("residual"), F.col("fit.white").alias("white"))
    rows = fits.filter("status = 'ok'").select("series_id", "ma1", "sma1", F.explode(months).alias("e"))
    rows = rows.select("series_id", "ma1", "sma1", "e.m.*", "e.residual", "e.white")
    return rows.withColumn("fitted", F.exp(F.ln("exports") - F.col("residual")))


def sarima_residual_check(spark: SparkSession, data_dir: str, lag: int = 24) -> DataFrame:
    """Per series and month: one-step fitted value and log residual, with the series' Ljung-Box
    test of residuals (lag 24, two fitted MA terms), invertibility and largest inverse root."""
    rows = _residuals(_training_fits(spark, data_dir))
    tests = ljung_box(rows, "series_id", "month", "white", lag, dof=lag - 2)
    tests = tests.select("series_id", F.col("q_stat").alias("lb_stat"), F.col("p_value").alias("lb_p_value"))
    # The yearly term has as many roots as months, all of the same size.
    largest = F.greatest(F.abs("ma1"), F.pow(F.abs("sma1"), 1 / PERIOD))
    return rows.join(tests, "series_id", "left").select(
        "series_id", "month", "fitted", "residual", "lb_stat", "lb_p_value",
        (largest < 1).alias("invertible"), largest.alias("max_inverse_root"),
    )


def accuracy_measures(rows: DataFrame) -> DataFrame:
    """ME, RMSE, MAE, MPE, MAPE, seasonal MASE and lag-1 error autocorrelation of ``exports`` against ``fitted``.

    Months a year or a month apart are matched by their number ``t``, so a gap pairs no other months.
    """
    by_month, series = Window.partitionBy("series_id").orderBy("t"), Window.partitionBy("series_id")
    error = F.col("exports") - F.col("fitted")
    rows = rows.withColumn("error", error).withColumns({
        "off": F.col("error") - F.avg("error").over(series),
        "year_ago": F.max("exports").over(by_month.rangeBetween(-PERIOD, -PERIOD)),
    })
    rows = rows.withColumn("before", F.max("off").over(by_month.rangeBetween(-1, -1)))
    share = 100 * F.try_divide("error", "exports")
    return rows.groupBy("series_id").agg(
        F.avg("error").alias("me"), F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"), F.avg(F.abs("error")).alias("mae"),
        F.avg(share).alias("mpe"), F.avg(F.abs(share)).alias("mape"),
        F.try_divide(F.avg(F.abs("error")), F.avg(F.abs(F.col("exports") - F.col("year_ago")))).alias("mase"),
        F.try_divide(F.coalesce(F.sum(F.col("off") * F.col("before")), F.lit(0.0)), F.sum(F.pow("off", 2))).alias("acf1"),
    )


def training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample accuracy of the fitted model on the original scale; nulls for a series without a fit."""
    fits = _training_fits(spark, data_dir)
    return fits.select("series_id").join(accuracy_measures(_residuals(fits)), "series_id", "left")


def backtest_forecasts(spark: SparkSession, data_dir: str, n_targets: int = 60) -> DataFrame:
    """For each of the last ``n_targets`` training months, the forecast of the model refitted on all
    earlier months (an expanding window) and the naive forecast, from the month present before it."""
    rows = series_rows(training_months(spark, data_dir)).withColumn("n", F.size("months"))
    first = F.greatest(F.col("n") - n_targets, F.lit(2 * PERIOD))
    origins = rows.filter(F.col("n") > first).withColumn("i", F.explode(F.sequence(first, F.col("n") - 1)))
    origins = origins.select("series_id", F.get("months", "i").alias("target"), F.slice("months", F.lit(1), F.col("i")).alias("months"))
    last = F.col("last")
    # A refit carries only the numbers and values of its months.
    fits = _fitted(origins.withColumn("last", F.try_element_at("months", F.lit(-1))), F.col("target.t") - last["t"], "months")
    ahead = F.when(F.col("status") == "ok", F.try_element_at("fit.ahead", F.lit(-1)))
    return fits.select(
        "series_id", "target.month", F.col("target.exports").alias("actual"), ahead["mean"].alias("sarima"),
        ahead["lower"].alias("lower"), ahead["upper"].alias("upper"), last["exports"].alias("naive"),
    )


def export_forecast_backtest(spark: SparkSession, data_dir: str, n_targets: int = 60) -> DataFrame:
    """Per series and model ('sarima', 'naive'): matched targets, SSE, SST, RMSE, R-squared. Both
    models are scored on the months for which the seasonal model has a forecast."""
    fc = backtest_forecasts(spark, data_dir, n_targets).filter(F.col("sarima").isNotNull())
    return forecast_accuracy(fc.unpivot(["series_id", "actual"], ["sarima", "naive"], "model", "forecast"), ["series_id", "model"])


def holdout_forecasts(months: DataFrame, year: int = 2018, rolling_since: int = 2013) -> DataFrame:
    """Forecasts of each month present in ``year``, by plan and method, with 95% bounds.

    Plan 'year' forecasts every month from those before the year, plan 'rolling' each month from all
    earlier ones since January of ``rolling_since``. A method that cannot forecast gives nulls.
    """
    start, since = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(rolling_since), F.lit(1), F.lit(1))
    rows = series_rows(months).withColumn("wanted", F.filter("months", lambda m: F.year(m.month) == year)).filter(F.size("wanted") > 0)
    whole = rows.select("series_id", F.lit("year").alias("plan"), "wanted", F.filter("months", lambda m: m.month < start).alias("months"))
    each = rows.withColumn("target", F.explode("wanted")).select(
        "series_id", F.lit("rolling").alias("plan"), F.array("target").alias("wanted"),
        F.filter("months", lambda m: (m.month >= since) & (m.month < F.col("target.month"))).alias("months"),
    )
    last = F.try_element_at("months", F.lit(-1))
    fits = _fitted(whole.unionByName(each), F.try_element_at("wanted", F.lit(-1))["t"] - last["t"])

    # The naive forecast is the last value, with bounds from the changes between the months present.
    values, n = F.col("months.exports"), F.size("months")
    squares = F.zip_with(F.slice(values, 2, F.greatest(n - 1, F.lit(0))), F.slice(values, F.lit(1), F.greatest(n - 1, F.lit(0))), lambda b, a: F.pow(b - a, 2))
    spread = F.try_divide(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x), n - 1)
    targets = fits.select("series_id", "plan", "fit", last.alias("last"), F.when(n > 1, spread).alias("spread"), F.explode("wanted").alias("w"))
    step = F.col("w.t") - F.col("last.t")
    half, level = Z95 * F.sqrt(step * F.col("spread")), F.col("last.exports")
    seasonal = F.get("fit.ahead", step - 1)
    methods = F.array(
        F.struct(F.lit("seasonal").alias("method"), *[seasonal[c].alias(c) for c in ("mean", "lower", "upper")]),
        F.struct(F.lit("naive").alias("method"), level.alias("mean"), (level - half).alias("lower"), (level + half).alias("upper")),
    )
    found = targets.select("series_id", "plan", F.col("w.month").alias("month"), F.col("w.exports").alias("actual"), F.explode(methods).alias("f"))
    return found.select("series_id", "plan", "f.method", "month", "actual", F.col("f.mean").alias("forecast"), "f.lower", "f.upper")


def seasonal_holdout_scores(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Accuracy of the seasonal model and the naive forecast on 2018, a year ahead and month by month.

    The monthly forecasts with their bounds are written below ``folder`` (by default a new folder
    below the session's checkpoint folder). A key that lacks a forecast has no errors.
    """
    path = f"{folder or work_dir(spark, 'seasonal-holdout')}/forecasts"
    holdout_forecasts(monthly_exports(spark, data_dir)).write.mode("overwrite").parquet(path)
    return forecast_accuracy(spark.read.parquet(path), ["series_id", "plan", "method"], whole=True)
