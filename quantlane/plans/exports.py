"""Monthly export series: loading, diagnostics, the naive baseline and its accuracy.

Each job reads ``export_months`` (raw ``Mon-YY`` periods) from a data folder and works on all
series at once. Diagnostics run on the months present in order; the Ljung-Box test uses log
changes between consecutive calendar months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlane.operators import diagnostics as D
from quantlane.operators.regular import MonthlyLoad, load_monthly
from quantlane.operators.series import ordered
from quantlane.session import cut_lineage, work_dir
from quantlane.sources.tables import read_table

KEY = "series_id"
HOLDOUT_START = "2018-01-01"


def load_exports(spark: SparkSession, data_dir: str) -> MonthlyLoad:
    raw = read_table(spark, data_dir, "export_months")
    return load_monthly(raw, key=KEY, period="period", value="exports")


def monthly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exports(spark, data_dir).series


def log_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_exports(spark, data_dir).withColumn("y", F.ln("exports"))


def training_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_exports(spark, data_dir).filter(F.col("month") < F.lit(HOLDOUT_START).cast("date"))


def holdout_months(spark: SparkSession, data_dir: str) -> DataFrame:
    m = monthly_exports(spark, data_dir)
    return m.filter((F.col("month") >= F.lit(HOLDOUT_START).cast("date")) & (F.col("month") < F.lit("2019-01-01").cast("date")))


def consecutive_log_changes(series: DataFrame) -> DataFrame:
    """ln(x_t) - ln(x_{t-1}) where month t directly follows month t-1 (a gap drops it)."""
    w = ordered(KEY, "month")
    prev_t, prev_x = F.lag("t").over(w), F.lag("exports").over(w)
    d = series.withColumn("x", F.when(F.col("t") - prev_t == 1, F.ln("exports") - F.ln(prev_x)))
    return d.filter(F.col("x").isNotNull()).select(KEY, "month", "x")


# -- registered jobs -------------------------------------------------------------------------

def export_series_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Dated regular series. Below ``folder``, which must be new, ``quarantine`` gets the rows that can't
    be used, with the reason, and ``gaps`` each month that a series lacks."""
    base, loaded = folder or work_dir(spark, "exports"), load_exports(spark, data_dir)
    loaded.quarantine.write.parquet(f"{base}/quarantine")
    loaded.gaps.write.parquet(f"{base}/gaps")
    return loaded.series.select(KEY, "month", "t", "exports")


def autocorrelations(spark: SparkSession, data_dir: str, max_lag: int = 36) -> DataFrame:
    return D.autocorrelations(monthly_exports(spark, data_dir), KEY, "month", "exports", max_lag)


def ljung_box_test(spark: SparkSession, data_dir: str, lag: int = 24) -> DataFrame:
    """One row for each series; one without two consecutive months has no changes and no test."""
    months = monthly_exports(spark, data_dir)
    tested = D.ljung_box(consecutive_log_changes(months), KEY, "month", "x", lag=lag)
    return months.select(KEY).distinct().join(tested, KEY, "left").fillna({"n": 0})


def adf_unit_root(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.adf_no_constant(log_exports(spark, data_dir), KEY, "month", "y")


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpss_trend(log_exports(spark, data_dir), KEY, "month", "y")


def naive_forecast(spark: SparkSession, data_dir: str, h: int = 12) -> DataFrame:
    return D.naive_forecast(training_months(spark, data_dir), KEY, "month", "exports", h=h)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = naive_forecast(spark, data_dir).select(KEY, "month", F.col("mean").alias("forecast"))
    actual = holdout_months(spark, data_dir).select(KEY, "month", F.col("exports").alias("actual"))
    return D.forecast_accuracy(fc.join(actual, on=[KEY, "month"], how="inner"), KEY)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = monthly_exports(spark, data_dir)
    m = m.withColumn("month_of_year", F.month("month")).withColumn("year", F.year("month"))
    w = Window.partitionBy(KEY, "month_of_year")
    return m.select(
        KEY,
        F.col("year").cast("int").alias("year"),
        F.col("month_of_year").cast("int").alias("month_of_year"),
        "exports",
        F.avg("exports").over(w).alias("month_mean"),
    )


def _months_away(value: str, first: int, last: int, found=F.max):
    """``found`` of ``value`` over the series' months from ``first`` to ``last`` after a row's own."""
    return found(value).over(ordered(KEY, "t").rangeBetween(first, last))


def regression_forecasts(series: DataFrame, min_rows: int = 24) -> DataFrame:
    """A forecast of each month by a regression of monthly growth on the growth one and twelve months
    earlier, fitted on all earlier months, with 95% bounds.

    The fit of every month follows from running means and covariances, so no month is fitted anew.
    """
    rows = series.withColumn("x", F.ln("exports"))
    rows = rows.withColumn("last", _months_away("x", -1, -1)).withColumn("w", F.col("x") - F.col("last"))
    rows = rows.withColumns({"w1": _months_away("w", -1, -1), "w12": _months_away("w", -12, -12)})
    whole = F.col("w").isNotNull() & F.col("w1").isNotNull() & F.col("w12").isNotNull()
    rows = rows.withColumns({name: F.when(whole, F.col(c)) for name, c in [("y", "w"), ("p", "w1"), ("q", "w12")]})
    before = ordered(KEY, "t").rowsBetween(Window.unboundedPreceding, -1)
    moments = {f"m{c}": F.avg(c).over(before) for c in "ypq"}
    moments |= {a + b: F.covar_pop(a, b).over(before) for a, b in ["pp", "qq", "pq", "yp", "yq", "yy"]}
    rows = rows.withColumns(moments | {"n": F.count("y").over(before)})
    size = F.expr("pp * qq - pq * pq")
    unique = (F.col("n") >= min_rows) & (size > 1e-12 * F.expr("pp * qq"))
    rows = rows.withColumns({
        "b": F.when(unique, F.try_divide(F.expr("yp * qq - yq * pq"), size)),
        "c": F.when(unique, F.try_divide(F.expr("yq * pp - yp * pq"), size)),
    })
    squares = F.greatest(F.expr("yy - b * yp - c * yq"), F.lit(0.0)) * F.col("n")
    rows = rows.withColumn("s", F.sqrt(F.try_divide(squares, F.col("n") - 3)))
    rows = rows.withColumn("z", F.expr("last + my + b * (w1 - mp) + c * (w12 - mq)"))
    bounds = [F.exp(F.col("z") + k * F.col("s")).alias(name) for name, k in [("forecast", 0.0), ("lower", -1.959964), ("upper", 1.959964)]]
    return rows.select(KEY, "month", F.col("exports").alias("actual"), *bounds)


def export_regression_backtest(spark: SparkSession, data_dir: str, start: str = "2013-01-01", folder: str | None = None) -> DataFrame:
    """Regression forecasts of every month from ``start``. Each series' errors are written as ``accuracy``
    below ``folder``, which must be new."""
    found = cut_lineage(regression_forecasts(monthly_exports(spark, data_dir)).filter(F.col("month") >= F.lit(start).cast("date")))
    D.forecast_accuracy(found, KEY).write.parquet(f"{folder or work_dir(spark, 'exports')}/accuracy")
    return found


def export_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports without their yearly pattern: a centred yearly mean as trend, and for each calendar month
    the mean ratio to it. A series whose pattern lacks a month stays unadjusted (null)."""
    rows = monthly_exports(spark, data_dir)
    ends = _months_away("exports", -6, -6) + _months_away("exports", 6, 6)
    trend = F.when(_months_away("exports", -6, 6, F.count) == 13, (ends / 2 + _months_away("exports", -5, 5, F.sum)) / 12)
    rows = rows.withColumn("trend", trend).withColumn("place", F.month("month"))
    ratio = F.try_divide("exports", "trend")
    factors = rows.groupBy(KEY, "place").agg(F.avg(ratio).alias("factor"))
    series = Window.partitionBy(KEY)
    level = F.when(F.count("factor").over(series) == 12, F.avg("factor").over(series))
    factors = factors.select(KEY, "place", F.try_divide("factor", level).alias("seasonal"))
    return rows.join(factors, [KEY, "place"]).select(
        KEY, "month", "exports", "trend", "seasonal", F.try_divide("exports", "seasonal").alias("adjusted")
    )
