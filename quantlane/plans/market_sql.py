"""Reference SQL (DuckDB dialect) for the market and news jobs, over views named like the
tables. Calendar values are derived from epoch seconds so they are UTC in any session zone."""

_DAY_KEY = "to_timestamp(floor(epoch({t}) / 86400) * 86400 + 79200)"
_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch({t}) / 86400) AS INTEGER))"

_MARKET_COLUMNS = (
    "time, assetCode, assetName, volume, close, open, returnsClosePrevRaw1, returnsOpenPrevRaw1, "
    "returnsClosePrevMktres1, returnsOpenPrevMktres1, returnsClosePrevRaw10, returnsOpenPrevRaw10, "
    "returnsClosePrevMktres10, returnsOpenPrevMktres10, returnsOpenNextMktres10, universe"
)


def _wmean(c: str) -> str:
    ok = f"relevance IS NOT NULL AND {c} IS NOT NULL"
    return (
        f"CASE WHEN sum(CASE WHEN {ok} THEN relevance END) <> 0 THEN "
        f"sum(CASE WHEN {ok} THEN relevance * {c} END) / sum(CASE WHEN {ok} THEN relevance END) END AS {c}"
    )


MARKET_NEWS_FEATURES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM market_bars),
k AS (SELECT *, {_DAY_KEY.format(t='time')} AS dk FROM (SELECT DISTINCT * FROM news_items)),
s AS (
  SELECT dk, assetName, {_wmean('sentimentNegative')}, {_wmean('sentimentPositive')},
         {_wmean('sentimentWordCount')}
  FROM k GROUP BY dk, assetName
),
d AS (SELECT assetCode, row_number() OVER (ORDER BY assetCode) - 1 AS asset_index FROM (SELECT DISTINCT assetCode FROM m))
SELECT m.time, m.assetCode, m.assetName, volume, close, open, returnsClosePrevRaw1, returnsOpenPrevRaw1,
       returnsClosePrevMktres1, returnsOpenPrevMktres1, returnsClosePrevRaw10, returnsOpenPrevRaw10,
       returnsClosePrevMktres10, returnsOpenPrevMktres10, returnsOpenNextMktres10, universe,
       s.sentimentNegative, s.sentimentPositive, s.sentimentWordCount :: DOUBLE AS sentimentWordCount,
       ((CAST(floor(epoch(m.time) / 86400) AS BIGINT) + 3) % 7) :: INTEGER AS dayofweek,
       month({_UTC_DATE.format(t='m.time')}) :: INTEGER AS month,
       coalesce(m.open > m.close, false) AS open_above_close,
       d.asset_index :: BIGINT AS asset_index
FROM m LEFT JOIN s ON s.dk = m.time AND s.assetName = m.assetName LEFT JOIN d ON d.assetCode = m.assetCode
"""

MARKET_CROSS_SECTION_SQL = """
SELECT time, count(DISTINCT assetCode) :: BIGINT AS n_assets, avg(close) AS mean_close, avg(volume) AS mean_volume
FROM (SELECT DISTINCT * FROM market_bars) GROUP BY time
"""

NEWS_INGEST_SQL = f"""
SELECT DISTINCT *, {_DAY_KEY.format(t='time')} AS day_key
FROM news_items
WHERE time IS NOT NULL AND assetName IS NOT NULL AND trim(assetName, ' \t\n\r') <> ''
  AND relevance BETWEEN 0 AND 1 AND sentimentNegative BETWEEN 0 AND 1
  AND sentimentNeutral BETWEEN 0 AND 1 AND sentimentPositive BETWEEN 0 AND 1
"""

MARKET_BARS_UPSERT_SQL = f"""
WITH d AS (
  SELECT DISTINCT * FROM market_bars WHERE time IS NOT NULL AND assetCode IS NOT NULL AND assetCode <> ''
),
c AS (SELECT *, count(*) OVER (PARTITION BY time, assetCode) AS n FROM d)
SELECT {_MARKET_COLUMNS} FROM c WHERE n = 1
"""

PREDICTION_TEMPLATE_FILL_SQL = """
WITH r AS (SELECT DISTINCT time, assetCode, true AS requested FROM prediction_template),
b AS (
  SELECT DISTINCT time, assetCode, true AS has_bar FROM market_bars
  WHERE time IN (SELECT DISTINCT time FROM prediction_template)
)
SELECT time, assetCode, coalesce(requested, false) AS requested, coalesce(has_bar, false) AS has_bar
FROM r FULL JOIN b USING (time, assetCode)
"""

NEWS_SESSION_ASSIGNMENT_SQL = f"""
WITH n AS (SELECT DISTINCT * FROM news_items),
s AS (SELECT DISTINCT time AS session FROM market_bars)
SELECT n.sourceId, n.time, n.assetName, {_DAY_KEY.format(t='n.time')} AS same_day_key,
       (SELECT min(session) FROM s WHERE s.session > n.time) AS session
FROM n
"""

NEWS_YEAR_EXTRACT_SQL = """
SELECT time, sourceId, headline, assetName, relevance FROM news_items
WHERE epoch(time) >= 1451606400 AND epoch(time) < 1483228800
"""

STREAMING_DAILY_SENTIMENT_SQL = f"""
WITH k AS (SELECT *, {_DAY_KEY.format(t='time')} AS day_key FROM (SELECT DISTINCT * FROM news_items) WHERE time IS NOT NULL)
SELECT day_key, assetName, count(*) :: BIGINT AS n_items, {_wmean('sentimentNegative')}, {_wmean('sentimentPositive')},
       {_wmean('sentimentWordCount')}
FROM k GROUP BY day_key, assetName
"""

ASSET_CODE_DICTIONARY_SQL = """
WITH u AS (SELECT time, assetCode FROM market_bars UNION ALL SELECT time, assetCode FROM prediction_template),
f AS (SELECT assetCode, min(time) AS first_seen FROM u WHERE assetCode IS NOT NULL GROUP BY assetCode)
SELECT assetCode, (row_number() OVER (ORDER BY floor(epoch(first_seen) / 86400), assetCode) - 1) :: BIGINT AS code_index,
       first_seen
FROM f
"""

NEWS_EVENT_STUDY_SQL = f"""
WITH b AS (SELECT *, row_number() OVER (PARTITION BY assetCode ORDER BY time) AS i FROM (SELECT DISTINCT * FROM market_bars)),
f AS ({MARKET_NEWS_FEATURES_SQL}),
e AS (
  SELECT f.assetCode, b.i, CASE WHEN sentimentPositive - sentimentNegative > 1e-9 THEN 1
                                WHEN sentimentNegative - sentimentPositive > 1e-9 THEN -1 ELSE 0 END AS tone
  FROM f JOIN b ON b.assetCode = f.assetCode AND b.time = f.time
  WHERE sentimentPositive IS NOT NULL AND sentimentNegative IS NOT NULL
)
SELECT e.tone :: INTEGER AS tone, (b.i - e.i) :: INTEGER AS "offset", count(*) AS n, avg(b.returnsClosePrevMktres1) AS mean_return
FROM e JOIN b ON b.assetCode = e.assetCode AND b.i BETWEEN e.i - 10 AND e.i + 10
WHERE b.returnsClosePrevMktres1 IS NOT NULL GROUP BY 1, 2
"""

NEWS_PRICE_REACTION_SQL = """
WITH e AS (SELECT DISTINCT sourceId, time, assetCode FROM (SELECT sourceId, time, unnest(assetCodes) AS assetCode FROM news_items)
           WHERE assetCode IS NOT NULL),
b AS (SELECT DISTINCT assetCode, time, close FROM market_bars),
f AS (
  SELECT e.*, p.time AS before_time, p.close AS close_before, n.time AS after_time, n.close AS close_after
  FROM e ASOF LEFT JOIN b AS p ON e.assetCode = p.assetCode AND e.time >= p.time
         ASOF LEFT JOIN b AS n ON e.assetCode = n.assetCode AND e.time <= n.time
)
SELECT *, close_after / nullif(close_before, 0) - 1 AS move FROM f
"""

MARKET_RETURN_CHECK_SQL = """
WITH r AS (
  SELECT *, close / nullif(lag(close, 1) OVER w, 0) - 1 AS close_1, open / nullif(lag(open, 1) OVER w, 0) - 1 AS open_1,
         close / nullif(lag(close, 10) OVER w, 0) - 1 AS close_10, open / nullif(lag(open, 10) OVER w, 0) - 1 AS open_10
  FROM (SELECT DISTINCT * FROM market_bars) WINDOW w AS (PARTITION BY assetCode ORDER BY time)
)
SELECT time, assetCode, close_1, open_1, close_10, open_10,
       (CASE WHEN abs(returnsClosePrevRaw1 - close_1) > 0.001 THEN 1 ELSE 0 END
        + CASE WHEN abs(returnsOpenPrevRaw1 - open_1) > 0.001 THEN 1 ELSE 0 END
        + CASE WHEN abs(returnsClosePrevRaw10 - close_10) > 0.001 THEN 1 ELSE 0 END
        + CASE WHEN abs(returnsOpenPrevRaw10 - open_10) > 0.001 THEN 1 ELSE 0 END) :: INTEGER AS mismatches
FROM r
"""
