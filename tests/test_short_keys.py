"""Series and systems too short for a test still get their rows."""

import datetime as dt

from quantlane.plans import exports, indicators


def test_a_series_of_one_month_has_a_row(spark, tmp_path):
    rows = [("short", "Jan-76", 5.0)] + [("long", f"{m}-76", 5.0 + i) for i, m in enumerate(["Jan", "Feb", "Mar"])]
    spark.createDataFrame(rows, "series_id string, period string, exports double").write.parquet(str(tmp_path / "export_months.parquet"))
    found = {r.series_id: (r.n, r.q_stat, r.p_value) for r in exports.ljung_box_test(spark, str(tmp_path)).collect()}
    assert found == {"short": (0, None, None), "long": (2, None, None)}


def test_a_system_of_one_month_has_a_matrix(spark, tmp_path):
    codes = ["fx_rate", "cpi_home", "cpi_foreign", "rate_home", "rate_foreign"]
    days = [dt.date(2000, 1, d) for d in range(1, 32)]
    rows = [(1, c, d, 1.0 + d.day) for c in codes for d in days]
    spark.createDataFrame(rows, "system_id bigint, code string, date date, value double").write.parquet(str(tmp_path / "indicator_values.parquet"))
    found = indicators.differenced_correlation(spark, str(tmp_path)).collect()
    assert len(found) == 25 and all(r["corr"] is None for r in found if r.var_1 != r.var_2)
