import pytest

from quantlane.plans import market as jobs
from quantlane.plans import market_sql as sql
from oracle import assert_frames_match

CASES = [
    ("market_news_features", jobs.market_news_features, sql.MARKET_NEWS_FEATURES_SQL, ["time", "assetCode"]),
    ("market_cross_section", jobs.market_cross_section, sql.MARKET_CROSS_SECTION_SQL, ["time"]),
    ("news_event_study", jobs.news_event_study, sql.NEWS_EVENT_STUDY_SQL, ["tone", "offset"]),
    ("market_bars_upsert", jobs.market_bars_upsert, sql.MARKET_BARS_UPSERT_SQL, ["time", "assetCode"]),
    ("news_price_reaction", jobs.news_price_reaction, sql.NEWS_PRICE_REACTION_SQL, ["sourceId", "time", "assetCode"]),
    ("market_return_check", jobs.market_return_check, sql.MARKET_RETURN_CHECK_SQL, ["time", "assetCode"]),
    ("prediction_template_fill", jobs.prediction_template_fill, sql.PREDICTION_TEMPLATE_FILL_SQL, ["time", "assetCode"]),
    ("news_session_assignment", jobs.news_session_assignment, sql.NEWS_SESSION_ASSIGNMENT_SQL, ["sourceId", "time", "assetName", "session"]),
    ("news_year_extract", jobs.news_year_extract, sql.NEWS_YEAR_EXTRACT_SQL, ["time", "sourceId", "assetName", "headline"]),
]


@pytest.mark.parametrize("name,job,query,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_market_job_matches_sql(spark, data_root, folder, name, job, query, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), query, d, keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_news_ingest_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = jobs.news_ingest(spark, d).drop("assetCodes")
    query = "SELECT * EXCLUDE (assetCodes) FROM (" + sql.NEWS_INGEST_SQL + ")"
    assert_frames_match(got, query, d, ["time", "sourceId", "assetName", "headline", "relevance", "sentimentNegative"])


def test_news_delivered_again_adds_nothing(spark, data_root, tmp_path):
    news = spark.read.parquet(f"{data_root}/odd/news_items.parquet")
    few = news.filter("time < '2010-04-01' OR time IS NULL OR relevance IS NULL OR trim(assetName) = ''")
    few.write.parquet(str(tmp_path / "news_items.parquet"))
    d, folder = str(tmp_path), str(tmp_path / "news")
    once = jobs.news_ingest(spark, d, folder).count()
    faults = spark.read.parquet(f"{folder}/quarantine")
    held_back = faults.count()
    assert held_back and faults.filter("reason IS NULL").isEmpty()
    assert jobs.news_ingest(spark, d, folder).count() == once
    assert spark.read.parquet(f"{folder}/quarantine").count() == held_back


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_sentiment_and_dictionary_match_sql(spark, data_root, folder):
    from quantlane.plans import streams

    d = f"{data_root}/{folder}"
    got = streams.streaming_daily_sentiment(spark, d)
    assert_frames_match(got, sql.STREAMING_DAILY_SENTIMENT_SQL, d, ["day_key", "assetName"])
    assert_frames_match(streams.asset_code_dictionary(spark, d), sql.ASSET_CODE_DICTIONARY_SQL, d, ["assetCode"])
