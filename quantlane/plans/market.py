"""Market-bar and news jobs: training features, cross sections, news ingest, bar upserts,
template matching, session assignment and year extracts.

Each job reads ``market_bars``, ``news_items`` and ``prediction_template`` from a data folder.
Day keys and calendar fields are computed in UTC whatever the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlane.functions.columns import day_key, utc_date
from quantlane.operators import market as M
from quantlane.session import cut_lineage, work_dir
from quantlane.sources.stored import merge_days, read_stored, replace_days
from quantlane.sources.tables import SCHEMAS, column_names, read_table

MARKET_COLUMNS = column_names("market_bars")
FEATURE_COLUMNS = MARKET_COLUMNS + M.SENTIMENT_COLUMNS + ["dayofweek", "month", "open_above_close", "asset_index"]


def features(market: DataFrame, news: DataFrame) -> DataFrame:
    return M.bar_features(market, news).select(*FEATURE_COLUMNS)


def market_news_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One training row for each bar, also stored by trading day as ``features`` below ``folder``. A run
    into the same folder replaces the days it computes."""
    found = cut_lineage(features(read_table(spark, data_dir, "market_bars"), read_table(spark, data_dir, "news_items")))
    base = folder or work_dir(spark, "market-features")
    replace_days(found.withColumn("day", utc_date("time")), f"{base}/features")
    return found


def market_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    # Exact repeats are whole-row copies, so dropping them needs every column.
    bars = read_table(spark, data_dir, "market_bars").dropDuplicates().select("time", "assetCode", "close", "volume")
    return bars.groupBy("time").agg(
        F.count_distinct("assetCode").cast("bigint").alias("n_assets"),
        F.avg("close").alias("mean_close"),
        F.avg("volume").alias("mean_volume"),
    )


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How assets move around good and bad news: mean return from ten bars before to ten after."""
    return M.event_returns(read_table(spark, data_dir, "market_bars"), read_table(spark, data_dir, "news_items"))


def news_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge a delivery of news into the tables below ``folder``, and return the clean one.

    ``news`` holds every distinct valid row with its day key, ``quarantine`` the others with the reason.
    """
    base, columns = folder or work_dir(spark, "news"), SCHEMAS["news_items"]

    def place(rows: DataFrame) -> DataFrame:
        named = rows.withColumns({"reason": M.news_fault(), "day_key": day_key("time")})
        return named.withColumn("table", F.when(F.col("reason").isNull(), "news").otherwise("quarantine"))

    tables = {"quarantine": f"{columns}, reason string", "news": f"{columns}, day_key timestamp"}
    merge_days(read_table(spark, data_dir, "news_items"), base, tables, place)
    return read_stored(spark, f"{base}/news", tables["news"])


def market_bars_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge a delivery of bars into the tables below ``folder``, and return the bar table.

    ``bars`` holds each asset-day once. An asset-day whose rows differ goes to ``conflicts`` with all of
    them, and stays there. ``rejected`` has the rows without a time or an asset code.
    """
    base, columns = folder or work_dir(spark, "bars"), SCHEMAS["market_bars"]

    def place(rows: DataFrame) -> DataFrame:
        versions = F.count(F.lit(1)).over(Window.partitionBy("time", "assetCode"))
        unkeyed = F.col("time").isNull() | F.coalesce(F.col("assetCode") == "", F.lit(True))
        return rows.withColumn("table", F.when(unkeyed, "rejected").when(versions > 1, "conflicts").otherwise("bars"))

    merge_days(read_table(spark, data_dir, "market_bars"), base, dict.fromkeys(["rejected", "conflicts", "bars"], columns), place)
    return read_stored(spark, f"{base}/bars", columns)


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each asset moved on each story: its last close before the news against the first after."""
    news = read_table(spark, data_dir, "news_items", ["sourceId", "time", "assetCodes"])
    stories = news.select("sourceId", "time", F.explode("assetCodes").alias("assetCode")).filter("assetCode IS NOT NULL").distinct()
    found = M.nearest_bars(stories, read_table(spark, data_dir, "market_bars", ["time", "assetCode", "close"]))
    return found.select(
        "sourceId", "time", "assetCode", "before_time", "close_before", "after_time", "close_after",
        (F.try_divide("close_after", "close_before") - 1).alias("move"),
    )


def market_return_check(spark: SparkSession, data_dir: str, tolerance: float = 0.001) -> DataFrame:
    """The returns that follow from each bar's prices, and how many delivered ones differ from them."""
    bars = read_table(spark, data_dir, "market_bars").dropDuplicates()
    asset = Window.partitionBy("assetCode").orderBy("time")
    expected = {
        f"{price}_{k}": F.try_divide(price, F.lag(price, k).over(asset)) - 1 for k in (1, 10) for price in ("close", "open")
    }
    delivered = {f"{p}_{k}": f"returns{p.title()}PrevRaw{k}" for p in ("close", "open") for k in (1, 10)}
    differs = [F.coalesce(F.abs(F.col(d) - F.col(e)) > tolerance, F.lit(False)).cast("int") for e, d in delivered.items()]
    found = bars.withColumns(expected).withColumn("mismatches", sum(differs[1:], differs[0]))
    return found.select("time", "assetCode", "close_1", "open_1", "close_10", "open_10", "mismatches")


def prediction_template_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    template = read_table(spark, data_dir, "prediction_template")
    market = read_table(spark, data_dir, "market_bars", ["time", "assetCode"])
    return M.template_match(template, market)


def news_session_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    news = read_table(spark, data_dir, "news_items").dropDuplicates()
    sessions = read_table(spark, data_dir, "market_bars", ["time"]).distinct()
    out = M.assign_sessions(news, sessions)
    return out.select("sourceId", "time", "assetName", day_key("time").alias("same_day_key"), "session")


def news_year_extract(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    news = read_table(spark, data_dir, "news_items", ["time", "sourceId", "headline", "assetName", "relevance"])
    start = calendar.timegm(dt.date(year, 1, 1).timetuple())
    end = calendar.timegm(dt.date(year + 1, 1, 1).timetuple())
    return M.time_range(news, "time", start, end)
