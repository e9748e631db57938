"""Deliveries of market bars, split and ordered at random, merge into the same tables."""

import datetime as dt
import random

from quantlane.plans.market import MARKET_COLUMNS, market_bars_upsert
from quantlane.sources.tables import SCHEMAS


def bar(day, code, close):
    # Made-up prices for the test.
    time = None if day is None else dt.datetime(2020, 3, day, 22)
    return (time, code, "Name", 1.0, close, 2.0, *[None] * 9, 1.0)


ROWS = [bar(d, c, float(d)) for d in range(2, 8) for c in ["A.N", "B.N", " A.N"]]
ROWS += [bar(3, "A.N", 99.0), bar(3, "A.N", None)]  # three versions of one asset-day
ROWS += [bar(9, "C.N", 1.0), bar(9, "C.N", 2.0)]  # a day that holds nothing else
ROWS += [bar(4, None, 1.0), bar(4, "", 1.0), bar(None, "A.N", 1.0)]


def tables(spark, folder):
    return [
        sorted((tuple(r) for r in spark.read.parquet(f"{folder}/{name}").select(*MARKET_COLUMNS).collect()), key=str)
        for name in ("bars", "conflicts", "rejected")
    ]


def test_any_order_and_split_gives_the_same_tables(spark, tmp_path):
    rng, found = random.Random(4), []
    for n, parts in enumerate([1, 4, 5]):
        rows = ROWS + rng.sample(ROWS, 6)
        rng.shuffle(rows)
        deliveries = [rows[i::parts] for i in range(parts)]
        deliveries.append(deliveries[0])
        for i, delivery in enumerate(deliveries):
            feed = str(tmp_path / f"{n}-{i}")
            spark.createDataFrame(delivery, SCHEMAS["market_bars"]).write.parquet(f"{feed}/market_bars.parquet")
            returned = market_bars_upsert(spark, feed, str(tmp_path / f"tables-{n}"))
        found.append(tables(spark, tmp_path / f"tables-{n}"))
        assert returned.count() == len(found[-1][0])
    bars, conflicts, rejected = found[0]
    assert found[1] == found[0] and found[2] == found[0]
    assert len(conflicts) == 5 and len(rejected) == 3 and len(bars) == 17


def test_other_days_are_left_alone(spark, tmp_path):
    folder = tmp_path / "tables"
    for i, rows in enumerate([ROWS[:6], [bar(3, "D.N", 5.0)]]):
        spark.createDataFrame(rows, SCHEMAS["market_bars"]).write.parquet(str(tmp_path / f"{i}" / "market_bars.parquet"))
        market_bars_upsert(spark, str(tmp_path / f"{i}"), str(folder))
        files = {p.name: p.stat().st_mtime_ns for p in (folder / "bars" / "day=2020-03-02").glob("*.parquet")}
        before = files if i == 0 else before
    assert files == before and files
