"""Small exact cases worked out by hand from the definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantlane.functions import day_key, parse_month, weekday
from quantlane.operators import pairs as P
from quantlane.operators.performance import equity_curve, performance_measures
from quantlane.operators.series import bands, forward_fill, returns, rolling_ols


def _series(spark, values, col="v"):
    rows = [("s", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"k string, t int, {col} double")


def test_parse_month_two_digit_years(spark):
    df = spark.createDataFrame([("Jan-76",), ("Dec-99",), ("Jan-00",), (" jan-68 ",), ("Foo-12",), ("Jan-7",)], "p string")
    got = [r[0] for r in df.select(parse_month("p")).collect()]
    assert got == [dt.date(1976, 1, 1), dt.date(1999, 12, 1), dt.date(2000, 1, 1), dt.date(2068, 1, 1), None, None]


def test_day_key_and_weekday_are_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 23, 30),)], "ts timestamp")
    r = df.select(day_key("ts").alias("k"), weekday("ts").alias("w")).first()
    assert r.k == dt.datetime(2024, 1, 5, 22, 0)
    assert r.w == 4  # a Friday


def test_forward_fill_and_returns(spark):
    df = _series(spark, [None, 10.0, None, 12.0])
    out = returns(forward_fill(df, "k", "t", ["v"]), "k", "t", "v_filled").orderBy("t").collect()
    assert [r.v_filled for r in out] == [None, 10.0, 10.0, 12.0]
    assert [r.ret for r in out][:2] == [None, None]
    assert out[2].ret == 0.0 and out[3].ret == pytest.approx(0.2)


def test_band_signal(spark):
    df = _series(spark, [1.0, 1.0, 1.0, 4.0, 1.0, -5.0])
    out = bands(df, "k", "t", "v", n=3, k=1.0)
    out = out.withColumn("sig", P.band_signal(F.col("v"), F.col("lower"), F.col("upper"))).orderBy("t")
    assert [r.sig for r in out.collect()] == [None, None, 0, -1, 0, 1]


def test_rolling_ols_and_residual_z(spark):
    rows = [("p", i + 1, x, y) for i, (x, y) in enumerate(zip([1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 5.0, 9.0]))]
    df = spark.createDataFrame(rows, "k string, t int, x double, y double")
    last = rolling_ols(df, "k", "t", "y", "x", n=4).orderBy("t").collect()[-1]
    assert last.slope == pytest.approx(2.2)
    assert last.intercept == pytest.approx(-0.5)
    assert last.resid == pytest.approx(0.7)
    assert last.resid_z == pytest.approx(0.903696, abs=1e-6)


def test_spread_sign_and_residual_signal(spark):
    rows = [(1, dt.date(2020, 1, i + 1), y, x, 0.0, 0.0) for i, (x, y) in enumerate(zip([1.0, 2.0, 3.0, 4.0], [2.0, 4.0, 5.0, 9.0]))]
    p = spark.createDataFrame(rows, "pair_id bigint, date date, p1 double, p2 double, r1 double, r2 double")
    s = P.spread_z_strategy(p, n=4).orderBy("date").collect()[-1]
    assert s.spread == pytest.approx(9 - 2.2 * 4 - 0.5)  # -0.3: the intercept is added
    z = spark.createDataFrame([(0.903696,), (0.3,), (1.0,), (-2.0,)], "z double")
    sig = [r[0] for r in z.select(P.residual_z_signal(F.col("z"))).collect()]
    assert sig == [1, 0, None, 1]  # 0.5 <= z < 1 goes long; z == 1 holds


def test_equity_curve_and_measures(spark):
    rows = [("a", i + 1, r) for i, r in enumerate([-0.1, 0.2, -0.25, 0.1])]
    df = spark.createDataFrame(rows, "k string, t int, ret double")
    curve = equity_curve(df, "k", "t", "ret").orderBy("t").collect()
    assert [round(r.wealth, 6) for r in curve] == [0.9, 1.08, 0.81, 0.891]
    assert [round(r.drawdown, 6) for r in curve] == [-0.1, 0.0, -0.25, -0.175]
    m = performance_measures(df, "k", "t", "ret", scale=12).first()
    assert m.cumulative == pytest.approx(-0.109)
    assert m.annualised == pytest.approx(-0.292652, abs=1e-6)
    assert m.max_drawdown == pytest.approx(0.25)
    assert m.sharpe == pytest.approx(-0.062017, abs=1e-6)
