import datetime as dt

import pytest
from pyspark.sql import functions as F
from quantlane.sources.stored import read_days
from quantlane.sources.tables import SCHEMAS
from quantlane.streaming import feeds as S


def _news_row(t, name, rel, neg, pos, words, sid):
    # Made-up news rows for the test.
    return (t, t, t, sid, "headline", 3, 1, "P", 10, 10, ["X.N"], name, rel, 0, neg, 0.5, pos, words, 0)


def _days():
    base = dt.datetime(2020, 3, 2, 9, 0)
    days = []
    for d in range(5):
        day = base + dt.timedelta(days=d)
        rows = [
            _news_row(day, "Alpha", 1.0, 0.2, 0.5, 10, f"a{d}"),
            _news_row(day + dt.timedelta(hours=14), "Alpha", 3.0, 0.8, 0.1, 30, f"b{d}"),  # after 22:00
            _news_row(day, "Beta", 0.0, 0.4, 0.4, 5, f"c{d}"),
            _news_row(day, "Beta", None, 0.4, 0.4, 5, f"d{d}"),
        ]
        if d == 1:
            rows.append(rows[0])  # an exact repeat
        if d == 3:
            rows.append(_news_row(base + dt.timedelta(days=1, hours=2), "Alpha", 0.5, 0.1, 0.9, 7, "late"))
        if d == 4:
            rows.append(_news_row(base - dt.timedelta(days=10), "Alpha", 0.5, 0.1, 0.9, 7, "ten days late"))
        days.append(rows)
    return days


def _bar(day, code, close):
    # Made-up prices for the test.
    return (dt.datetime(2020, 3, day, 22), code, code[:1], 1.0, close, 2.0, *[None] * 9, 1.0)


def test_three_feeds_give_the_batch_result_across_a_stop(spark, tmp_path):
    late = _bar(3, "A.N", 33.0)
    bars = {d: [_bar(d, c, d + 0.5) for c in ("A.N", "B.N") if (d, c) != (3, "A.N")] for d in range(2, 8)}
    bars[5] += [late, _bar(5, "NEW.N", 7.0), _bar(5, "NEW.N", 7.0)]
    bars[7].append((dt.datetime(2020, 2, 3, 22), *late[1:]))  # before the days to be scored
    news = {d: [_news_row(dt.datetime(2020, 3, d, 9), "A", 1.0, 0.2, d / 10, 10, f"a{d}")] for d in range(2, 8)}
    news[6].append(_news_row(dt.datetime(2020, 3, 4, 23), "B", 1.0, 0.2, 0.9, 10, "late"))
    template = {d: [(dt.datetime(2020, 3, d, 22), c, 0.0) for c in ("A.N", "B.N", "GONE.N")] for d in range(2, 8)}
    template[7] += template.pop(6)  # the template of a day comes after its bars
    feeds = dict(zip(S.SCORING_FEEDS, [template, bars, news]))
    paths = {t: str(tmp_path / t / "day=*") for t in feeds}

    def score(rows):
        return rows.withColumn("prediction", F.col("close") + F.coalesce("sentimentPositive", F.lit(0)) + 100 * F.col("asset_index"))

    def deliver(days):
        for table, by_day in feeds.items():
            for d in days & by_day.keys():
                spark.createDataFrame(by_day[d], SCHEMAS[table]).coalesce(1).write.parquet(str(tmp_path / table / f"day={d}"))
        S.stream_scoring(spark, paths, "2020-03-01 00:00:00", f"{tmp_path}/codes", score, f"{tmp_path}/out", f"{tmp_path}/state", 1)

    deliver({2, 3, 4})
    early = {(r.time.day, r.assetCode): r.confidenceValue for r in S.read_predictions(spark, f"{tmp_path}/out").collect()}
    assert len(early) == 9 and early[3, "A.N"] is None
    deliver({5, 6, 7})
    tables = [spark.createDataFrame([r for rows in feeds[t].values() for r in rows], SCHEMAS[t]) for t in S.SCORING_FEEDS]
    want = S.score_days(*tables, S.read_dictionary(spark, f"{tmp_path}/codes"), score).collect()
    got = S.read_predictions(spark, f"{tmp_path}/out").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str) and len(got) == 18
    assert sum(r.confidenceValue is None for r in got) == 6
    one_day = read_days(spark, f"{tmp_path}/state/market_bars", {dt.date(2020, 3, 3)}, SCHEMAS["market_bars"])
    assert one_day.count() == 2 and all("day=2020-03-03" in f for f in one_day.inputFiles())


def test_dictionary_never_renumbers(spark, tmp_path):
    dictionary = str(tmp_path / "dict")
    t0 = dt.datetime(2020, 1, 1, 22)
    b1 = spark.createDataFrame([(t0, "B.N"), (t0, "A.N"), (t0 + dt.timedelta(days=1), "C.N")], "time timestamp, assetCode string")
    S.extend_dictionary(b1, dictionary, 0)
    b2 = spark.createDataFrame([(t0 + dt.timedelta(days=2), "A.N"), (t0 + dt.timedelta(days=2), "0.N"), (t0, None)], "time timestamp, assetCode string")
    S.extend_dictionary(b2, dictionary, 1)
    S.extend_dictionary(b2, dictionary, 1)  # a replayed batch changes nothing
    got = {r.assetCode: r.code_index for r in S.read_dictionary(spark, dictionary).collect()}
    assert got == {"A.N": 0, "B.N": 1, "C.N": 2, "0.N": 3}
