"""Streaming jobs: daily news sentiment, the append-only asset dictionary, and daily scoring
of the prediction template with the stored news model.

Each job reads its tables as file streams from the data folder and returns the sink read back. Give
``folder`` a lasting place for checkpoints, dictionary and output, and the next run goes on where
this one ended; without it, a run takes a new folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.operators.market import code_dictionary
from quantlane.plans import models as MD
from quantlane.session import work_dir
from quantlane.sources.stored import path_exists
from quantlane.sources.tables import read_table
from quantlane.streaming import feeds as S


def feed_glob(data_dir: str, table: str) -> str:
    """A stream source path for a table stored as one Parquet file (file sources need a glob
    or folder; a folder of daily files works the same way)."""
    return f"{data_dir.rstrip('/')}/{table}.parq[u]et"


def streaming_daily_sentiment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    base = folder or work_dir(spark, "daily-sentiment")
    S.stream_daily_sentiment(spark, feed_glob(data_dir, "news_items"), f"{base}/table", f"{base}/checkpoint", ended=True)
    return S.read_daily_sentiment(spark, f"{base}/table")


def asset_code_dictionary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    base = folder or work_dir(spark, "asset-dictionary")
    paths = {t: feed_glob(data_dir, t) for t in ["market_bars", "prediction_template"]}
    S.stream_asset_dictionary(spark, paths, f"{base}/dictionary", f"{base}/checkpoint")
    return S.read_dictionary(spark, f"{base}/dictionary")


def _prepare_scoring(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Store the news model, and number the assets of its training days as the dictionary's first
    batch, unless an earlier run did."""
    if not path_exists(spark, f"{folder}/dictionary/_SUCCESS"):
        bars = read_table(spark, data_dir, "market_bars").filter(F.col("time") < F.lit(MD.HOLDOUT_START).cast("timestamp"))
        first_seen = bars.groupBy("assetCode").agg(F.min("time").alias("first_seen"))
        code_dictionary(bars).join(first_seen, "assetCode").select(
            "assetCode", F.col("asset_index").alias("code_index"), "first_seen", F.lit(0).alias("batch")
        ).write.mode("overwrite").partitionBy("batch").parquet(f"{folder}/dictionary")
    if not path_exists(spark, f"{folder}/model/scale/_SUCCESS"):
        MD.news_return_model(spark, data_dir, f"{folder}/model")


def daily_confidence_scoring(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    base = folder or work_dir(spark, "daily-scoring")
    _prepare_scoring(spark, data_dir, base)
    model = MD.load_news_model(spark, f"{base}/model")

    def score(features: DataFrame) -> DataFrame:
        return MD.news_predictions(MD.news_frame(features, labelled=False), *model)

    # Earlier days belong to the training of the model.
    paths = {t: feed_glob(data_dir, t) for t in S.SCORING_FEEDS}
    S.stream_scoring(spark, paths, MD.HOLDOUT_START, f"{base}/dictionary", score, f"{base}/predictions", f"{base}/checkpoint")
    return S.read_predictions(spark, f"{base}/predictions")


def predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-partitioned prediction files of the daily scoring, read back."""
    return daily_confidence_scoring(spark, data_dir)
