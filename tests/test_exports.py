import math

import numpy as np
import pytest

from quantlane.plans import exports as jobs
from quantlane.plans import exports_sql as sql
from oracle import assert_frames_match

CASES = [
    ("export_series_load", jobs.export_series_load, sql.EXPORT_SERIES_LOAD_SQL, ["series_id", "month"]),
    ("seasonal_profile", jobs.seasonal_profile, sql.SEASONAL_PROFILE_SQL, ["series_id", "year", "month_of_year"]),
    ("export_seasonal_adjustment", jobs.export_seasonal_adjustment, sql.EXPORT_SEASONAL_ADJUSTMENT_SQL, ["series_id", "month"]),
    ("autocorrelations", jobs.autocorrelations, sql.AUTOCORRELATIONS_SQL, ["series_id", "lag"]),
    ("ljung_box_test", jobs.ljung_box_test, sql.LJUNG_BOX_SQL, ["series_id"]),
    ("adf_unit_root", jobs.adf_unit_root, sql.ADF_UNIT_ROOT_SQL, ["series_id"]),
    ("kpss_test", jobs.kpss_test, sql.KPSS_SQL, ["series_id"]),
    ("naive_forecast", jobs.naive_forecast, sql.NAIVE_FORECAST_SQL, ["series_id", "h"]),
    ("forecast_accuracy", jobs.forecast_accuracy, sql.FORECAST_ACCURACY_SQL, ["series_id"]),
]


@pytest.mark.parametrize("name,job,query,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_job_matches_sql(spark, data_root, folder, name, job, query, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), query, d, keys, rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regression_backtest_equals_a_new_fit_every_month(spark, data_root, folder, tmp_path):
    months = jobs.export_series_load(spark, f"{data_root}/{folder}").toPandas()
    got = jobs.export_regression_backtest(spark, f"{data_root}/{folder}", folder=str(tmp_path / "out")).toPandas()
    assert len(got) == (months["month"].astype(str) >= "2013").sum()
    for key, rows in months.groupby("series_id"):
        x = {r.t: math.log(r.exports) for r in rows.itertuples() if r.exports > 0}
        w = {t: x[t] - x[t - 1] for t in x if t - 1 in x}
        number = dict(zip(rows["month"], rows["t"]))
        for r in got[got["series_id"] == key].itertuples():
            m = number[r.month]
            fit = [t for t in w if t < m and t - 1 in w and t - 12 in w]
            if len(fit) < 24 or not {m - 1, m - 12} <= w.keys():
                assert math.isnan(r.forecast)
                continue
            a = np.array([[1, w[t - 1], w[t - 12]] for t in fit])
            y = np.array([w[t] for t in fit])
            beta = np.linalg.lstsq(a, y, rcond=None)[0]
            s = math.sqrt(((y - a @ beta) ** 2).sum() / (len(fit) - 3))
            z = x[m - 1] + beta @ [1, w[m - 1], w[m - 12]]
            assert (r.forecast, r.lower, r.upper) == pytest.approx(tuple(math.exp(z + k * s) for k in (0, -1.959964, 1.959964)), rel=1e-8)
    assert spark.read.parquet(str(tmp_path / "out" / "accuracy")).filter("rmse > 0").count() > 0
