"""Reference SQL (DuckDB dialect) for the pair-trading jobs, used as an independent check.

Each constant states in plain SQL what one job returns, over views named like the tables
(``daily_bars``, ``symbol_pairs``). The CTEs below are the shared steps: unique bars, filled
prices, returns on each symbol's own dates, and the two legs on common dates.
"""

_FILLED = """
b AS (SELECT DISTINCT * FROM daily_bars),
f AS (
  SELECT symbol, date, adjusted,
         last_value(adjusted IGNORE NULLS) OVER (
           PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
         ) AS adjusted_filled
  FROM b
)"""

_RETURNS = _FILLED + """,
fl AS (SELECT *, lag(adjusted_filled) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM f),
r AS (
  SELECT symbol, date, adjusted_filled AS price,
         CASE WHEN adjusted_filled IS NULL OR prev IS NULL OR prev = 0 THEN NULL
              ELSE adjusted_filled / prev - 1 END AS ret
  FROM fl
)"""

_ALIGNED = _RETURNS + """,
a AS (
  SELECT p.pair_id, x.date, x.price AS p1, y.price AS p2, x.ret AS r1, y.ret AS r2
  FROM symbol_pairs p
  JOIN r x ON x.symbol = p.symbol_1
  JOIN r y ON y.symbol = p.symbol_2 AND y.date = x.date
)"""

BARS_GAP_FILL_SQL = "WITH " + _FILLED + """
SELECT symbol, date, adjusted, adjusted_filled, adjusted IS NULL AS was_missing FROM f
"""

DAILY_RETURNS_SQL = "WITH " + _RETURNS + """
SELECT symbol, date, ret FROM r
"""

ROLLING_BANDS_SQL = "WITH " + _FILLED + """,
m AS (
  SELECT symbol, date, adjusted_filled AS v,
         count(adjusted_filled) OVER w AS cnt,
         avg(adjusted_filled) OVER w AS mu,
         stddev_samp(adjusted_filled) OVER w AS sd
  FROM f
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
g AS (
  SELECT symbol, date, v,
         CASE WHEN cnt = 14 THEN mu END AS mean,
         CASE WHEN cnt = 14 THEN sd END AS sd
  FROM m
)
SELECT symbol, date, mean, sd, mean + sd AS upper, mean - sd AS lower,
       CASE WHEN sd <> 0 THEN (v - mean) / sd END AS zscore
FROM g
"""

PAIR_ALIGNMENT_SQL = "WITH " + _ALIGNED + """
SELECT pair_id, date, p1, p2, r1, r2 FROM a
"""

ROLLING_PAIR_CORRELATION_SQL = "WITH " + _ALIGNED + """,
m AS (
  SELECT pair_id, date,
         regr_count(r1, r2) OVER w AS cnt,
         regr_sxy(r1, r2) OVER w AS sxy,
         regr_sxx(r1, r2) OVER w AS sxx,
         regr_syy(r1, r2) OVER w AS syy
  FROM a
  WINDOW w AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
)
SELECT pair_id, date,
       CASE WHEN cnt = 100 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr
FROM m
"""

_FIT_14 = """
  regr_count({y}, {x}) OVER w AS cnt,
  regr_sxx({y}, {x}) OVER w AS sxx,
  regr_sxy({y}, {x}) OVER w AS sxy,
  regr_syy({y}, {x}) OVER w AS syy,
  regr_avgx({y}, {x}) OVER w AS mx,
  regr_avgy({y}, {x}) OVER w AS my
"""

ROLLING_PAIR_REGRESSION_SQL = "WITH " + _ALIGNED + """,
m AS (
  SELECT pair_id, date, p1, p2, """ + _FIT_14.format(y="p1", x="p2") + """
  FROM a
  WINDOW w AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
s AS (
  SELECT *, CASE WHEN cnt = 14 AND sxx > 0 THEN sxy / sxx END AS slope FROM m
),
t AS (
  SELECT *, my - slope * mx AS intercept,
         sqrt(greatest(syy - sxy * sxy / sxx, 0) / 13) AS rsd
  FROM s
)
SELECT pair_id, date, slope, intercept,
       CASE WHEN slope IS NOT NULL THEN p1 - intercept - slope * p2 END AS resid,
       CASE WHEN slope IS NOT NULL AND rsd > 0 THEN (p1 - intercept - slope * p2) / rsd END AS resid_z
FROM t
"""

FIRST_TRADING_DAY_SQL = "WITH " + _ALIGNED + """,
d AS (SELECT pair_id, date, lag(date) OVER (PARTITION BY pair_id ORDER BY date) AS prev FROM a)
SELECT p.pair_id, p.trade_start, min(d.date) AS first_date, arg_min(d.prev, d.date) AS prev_date
FROM symbol_pairs p LEFT JOIN d ON d.pair_id = p.pair_id AND d.date >= p.trade_start
GROUP BY p.pair_id, p.trade_start
"""


def _ratio_strategy(ratio_expr: str, source: str) -> str:
    return f"""
q AS (SELECT *, {ratio_expr} AS ratio FROM {source}),
m AS (
  SELECT *, count(ratio) OVER w AS cnt, avg(ratio) OVER w AS mu, stddev_samp(ratio) OVER w AS sd
  FROM q
  WINDOW w AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
s AS (
  SELECT *,
         CASE WHEN cnt < 14 OR ratio IS NULL THEN NULL
              WHEN ratio > mu + sd THEN -1
              WHEN ratio < mu - sd THEN 1
              ELSE 0 END :: INTEGER AS signal
  FROM m
),
o AS (
  SELECT pair_id, date, ratio, signal,
         lag(signal) OVER (PARTITION BY pair_id ORDER BY date) AS position, r1, r2
  FROM s
),
rs AS (SELECT pair_id, date, ratio, signal, position, position * (r1 - ratio * r2) AS strat_ret FROM o)"""


_RATIO = _ALIGNED + "," + _ratio_strategy(
    "CASE WHEN p2 IS NULL OR p2 = 0 THEN NULL ELSE p1 / p2 END", "a"
)

RATIO_BAND_STRATEGY_SQL = "WITH " + _RATIO + """
SELECT pair_id, date, ratio, signal, position, strat_ret FROM rs
"""

SPREAD_Z_STRATEGY_SQL = "WITH " + _ALIGNED + """,
m AS (
  SELECT pair_id, date, p1, p2, r1, r2, """ + _FIT_14.format(y="p1", x="p2") + """
  FROM a
  WINDOW w AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
s AS (SELECT *, CASE WHEN cnt = 14 AND sxx > 0 THEN sxy / sxx END AS slope FROM m),
t AS (SELECT *, p1 - slope * p2 + (my - slope * mx) AS spread FROM s),
z AS (
  SELECT *, count(spread) OVER w2 AS zc, avg(spread) OVER w2 AS zm, stddev_samp(spread) OVER w2 AS zs
  FROM t
  WINDOW w2 AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
zz AS (SELECT *, CASE WHEN zc = 14 AND zs <> 0 THEN (spread - zm) / zs END AS z FROM z),
sg AS (
  SELECT *, CASE WHEN z IS NULL THEN NULL WHEN z > 1.5 THEN -1 WHEN z < -1.5 THEN 1 ELSE 0 END :: INTEGER AS signal
  FROM zz
),
o AS (SELECT *, lag(signal) OVER (PARTITION BY pair_id ORDER BY date) AS position FROM sg)
SELECT pair_id, date, slope, spread, z, signal, position, position * (r1 - r2) AS strat_ret FROM o
"""

RESIDUAL_Z_STRATEGY_SQL = "WITH " + _ALIGNED + """,
a2 AS (SELECT * FROM a WHERE r1 IS NOT NULL AND r2 IS NOT NULL),
m AS (
  SELECT pair_id, date, r1, r2, """ + _FIT_14.format(y="r1", x="r2") + """
  FROM a2
  WINDOW w AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
s AS (SELECT *, CASE WHEN cnt = 14 AND sxx > 0 THEN sxy / sxx END AS slope FROM m),
t AS (
  SELECT *, my - slope * mx AS intercept, sqrt(greatest(syy - sxy * sxy / sxx, 0) / 13) AS rsd FROM s
),
z AS (
  SELECT *, CASE WHEN slope IS NOT NULL AND rsd > 0 THEN (r1 - intercept - slope * r2) / rsd END AS z FROM t
),
raw AS (
  SELECT *, CASE WHEN z IS NULL THEN NULL
                 WHEN abs(z) < 0.5 THEN 0
                 WHEN z > 1 THEN -1
                 WHEN z < 1 THEN 1
                 ELSE 99 END AS rs
  FROM z
),
h AS (
  SELECT *, last_value(CASE WHEN rs <> 99 THEN rs END IGNORE NULLS) OVER (
             PARTITION BY pair_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
  FROM raw
),
sg AS (SELECT *, (CASE WHEN rs = 99 THEN coalesce(carried, 0) ELSE rs END) :: INTEGER AS signal FROM h),
o AS (
  SELECT *, lag(signal) OVER (PARTITION BY pair_id ORDER BY date) AS ps,
            lag(slope) OVER (PARTITION BY pair_id ORDER BY date) AS pb
  FROM sg
)
SELECT pair_id, date, slope, z, signal, ps * (r1 - pb * r2) AS strat_ret FROM o
"""

_FORMATION = """
fr AS (
  SELECT a.pair_id, count(*) AS n_obs, regr_sxx(p1, p2) AS sxx, regr_sxy(p1, p2) AS sxy,
         avg(p1) AS my, avg(p2) AS mx
  FROM a JOIN symbol_pairs p ON p.pair_id = a.pair_id
  WHERE a.date >= p.formation_start AND a.date < p.formation_end AND p1 IS NOT NULL AND p2 IS NOT NULL
  GROUP BY a.pair_id
),
fit AS (
  SELECT p.pair_id, coalesce(fr.n_obs, 0) :: BIGINT AS n_obs,
         CASE WHEN fr.n_obs >= 2 AND fr.sxx > 0 THEN fr.sxy / fr.sxx END AS slope,
         fr.my, fr.mx
  FROM symbol_pairs p LEFT JOIN fr ON fr.pair_id = p.pair_id
),
fit2 AS (SELECT pair_id, n_obs, slope, my - slope * mx AS intercept FROM fit)"""

FORMATION_REGRESSION_SQL = "WITH " + _ALIGNED + "," + _FORMATION + """
SELECT pair_id, n_obs, slope, intercept FROM fit2
"""

ADJUSTED_RATIO_STRATEGY_SQL = "WITH " + _ALIGNED + "," + _FORMATION + """,
aa AS (SELECT a.*, fit2.intercept AS icpt FROM a LEFT JOIN fit2 ON fit2.pair_id = a.pair_id),""" + _ratio_strategy(
    "CASE WHEN p2 IS NULL OR p2 = 0 THEN NULL ELSE (p1 - icpt) / p2 END", "aa"
) + """
SELECT rs.pair_id, rs.date, ratio, signal, position, strat_ret
FROM rs JOIN symbol_pairs p ON p.pair_id = rs.pair_id
WHERE rs.date >= p.trade_start
"""

_CURVE = """,
ec AS (
  SELECT pair_id, date, strat_ret AS ret,
         coalesce(product(1 + strat_ret) OVER run, 1.0) AS wealth
  FROM rs
  WINDOW run AS (PARTITION BY pair_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ed AS (
  SELECT *, wealth / greatest(1.0, max(wealth) OVER (
              PARTITION BY pair_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown
  FROM ec
)"""

EQUITY_CURVE_SQL = "WITH " + _RATIO + _CURVE + """
SELECT pair_id, date, ret, wealth, drawdown FROM ed
"""

PERFORMANCE_MEASURES_SQL = "WITH " + _RATIO + _CURVE + """,
pm AS (
  SELECT pair_id, count(ret) AS n, product(1 + ret) AS w,
         min(CASE WHEN ret IS NOT NULL THEN drawdown END) AS mdd,
         avg(ret) AS mu, stddev_samp(ret) AS sd
  FROM ed GROUP BY pair_id
)
SELECT p.pair_id, coalesce(pm.n, 0) :: BIGINT AS n_returns,
       CASE WHEN pm.n > 0 THEN pm.w - 1 END AS cumulative,
       CASE WHEN pm.n > 0 AND pm.w >= 0 THEN pow(pm.w, 252.0 / pm.n) - 1 END AS annualised,
       CASE WHEN pm.n > 0 THEN 0.0 - least(pm.mdd, 0.0) END AS max_drawdown,
       CASE WHEN pm.n >= 2 AND pm.sd <> 0 THEN pm.mu / pm.sd END AS sharpe
FROM symbol_pairs p LEFT JOIN pm ON pm.pair_id = p.pair_id
"""

SERIES_PROFILE_SQL = """
WITH l AS (
  SELECT symbol, 'open' AS column_name, open :: DOUBLE AS v FROM daily_bars
  UNION ALL SELECT symbol, 'high', high :: DOUBLE FROM daily_bars
  UNION ALL SELECT symbol, 'low', low :: DOUBLE FROM daily_bars
  UNION ALL SELECT symbol, 'close', close :: DOUBLE FROM daily_bars
  UNION ALL SELECT symbol, 'volume', volume :: DOUBLE FROM daily_bars
  UNION ALL SELECT symbol, 'adjusted', adjusted :: DOUBLE FROM daily_bars
)
SELECT symbol, column_name, count(*) :: BIGINT AS n_rows,
       count(*) FILTER (WHERE v IS NULL) :: BIGINT AS n_missing, max(v) AS max, avg(v) AS mean
FROM l GROUP BY symbol, column_name
"""
