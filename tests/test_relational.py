import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantlane.operators import relational as R
from quantlane.operators import udf as U


def test_parameter_grid_order_and_size(spark):
    axes = {"a": [1, 0.8, 0.2], "b": [31, 64], "c": [0.1, 0.2]}
    g = R.parameter_grid(axes, spark).orderBy("trial_id").collect()
    assert len(g) == 12
    assert [(r.a, r.b, r.c) for r in g[:4]] == [(1.0, 31.0, 0.1), (0.8, 31.0, 0.1), (0.2, 31.0, 0.1), (1.0, 64.0, 0.1)]


def test_thin_ranked_and_best_trial(spark):
    rows = [(i, float((i * 37) % 200) if i != 5 else None) for i in range(1, 201)]
    trials = spark.createDataFrame(rows, "trial_id long, loss double")
    thin = [r["rank"] for r in R.thin_ranked(trials).orderBy("rank").collect()]
    assert thin == list(range(1, 150, 3))
    best = R.best_trial(trials).first()
    assert best.loss == min(r[1] for r in rows if r[1] is not None)


def test_fill_next_id_and_missing(spark):
    df = spark.createDataFrame([(1, 2.0), (None, float("nan")), (5, None), (None, 1.0)], "id int, v double")
    filled = sorted(r.id for r in R.fill_next_id(df, "id").collect())
    assert filled == [1, 5, 6, 6]
    assert R.missing_rows(df).count() == 3
    assert R.drop_incomplete(df).count() == 1


def test_splits_and_seasonal_table(spark):
    df = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(1, 101)], "id long, cls string")
    s = R.ordered_split(df, ["id"], 0.8)
    assert {r.id for r in s.filter("set = 'train'").collect()} == set(range(1, 81))
    flag = R.stratified_split(df, "id", "cls", 0.8).groupBy("cls").agg(F.sum(F.col("in_sample").cast("int")).alias("n")).collect()
    assert {r.cls: r.n for r in flag} == {"a": 60, "b": 20}
    m = spark.createDataFrame([("s", dt.date(2000, k, 1), float(k)) for k in range(1, 13)], "k string, month date, v double")
    row = R.seasonal_table(m, ["k"], "month", "v").first()
    assert row.m1 == 1.0 and row.m12 == 12.0 and row.year == 2000


def test_user_function_helpers(spark):
    df = spark.createDataFrame([("x", i, float(i)) for i in range(1, 6)], "k string, t int, v double")
    doubled = U.map_values(df, "v", lambda s: s * 2, "double", "v2").orderBy("t").collect()
    assert [r.v2 for r in doubled] == [2.0, 4.0, 6.0, 8.0, 10.0]
    roll = U.rolling_apply(df, ["k"], "t", "v", 3, lambda s: float(s.max() - s.min()), "range").orderBy("t").collect()
    assert [r.range for r in roll] == [None, None, 2.0, 2.0, 2.0]
    text = spark.createDataFrame([(1, "a-b c")], "id int, text string")
    toks = [r.token for r in U.tokenize_with(text, "id", "text", lambda t: t.replace("-", " ").split()).collect()]
    assert toks == ["a", "b", "c"]
