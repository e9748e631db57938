"""Reference SQL (DuckDB dialect) for the monthly export jobs, over a view ``export_months``.

The shared CTEs parse ``Mon-YY`` periods (69-99 are 19xx), collapse exact repeats, drop
months with conflicting values and number each month from the series' first month.
Divisions are guarded with CASE, since DuckDB returns infinity on division by zero.
"""

_LOADED = """
p AS (SELECT series_id, exports, lower(trim(period, ' \t\n\r')) AS s FROM export_months),
q AS (
  SELECT series_id, exports,
         CASE WHEN regexp_full_match(s, '[a-z]{3}-[0-9]{2}')
              THEN coalesce(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                          substr(s, 1, 3)), 0) END AS mon,
         CASE WHEN regexp_full_match(s, '[a-z]{3}-[0-9]{2}') THEN CAST(substr(s, 5, 2) AS INTEGER) END AS yy
  FROM p
),
g AS (
  SELECT series_id, make_date(CASE WHEN yy >= 69 THEN 1900 + yy ELSE 2000 + yy END, mon, 1) AS month, exports
  FROM q WHERE mon > 0 AND exports IS NOT NULL
),
mm AS (
  SELECT series_id, month, count(DISTINCT exports) AS nv, min(exports) AS exports FROM g GROUP BY series_id, month
),
c AS (SELECT series_id, month, exports FROM mm WHERE nv = 1),
fm AS (SELECT series_id, min(month) AS first_month FROM c GROUP BY series_id),
loaded AS (
  SELECT c.series_id, c.month, (date_diff('month', fm.first_month, c.month) + 1) :: INTEGER AS t, c.exports
  FROM c JOIN fm ON fm.series_id = c.series_id
)"""

EXPORT_SERIES_LOAD_SQL = "WITH " + _LOADED + """
SELECT series_id, month, t, exports FROM loaded
"""

SEASONAL_PROFILE_SQL = "WITH " + _LOADED + """
SELECT series_id, year(month) :: INTEGER AS year, month(month) :: INTEGER AS month_of_year, exports,
       avg(exports) OVER (PARTITION BY series_id, month(month)) AS month_mean
FROM loaded
"""


def _acf(source: str, value: str, max_lag: int) -> str:
    """CTEs x (positions), st (n, mean, sum of squares) and acf (series_id, k, acf)."""
    return f"""
x AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY month) AS pos, {value} AS v FROM {source}),
st AS (SELECT series_id, count(*) AS n, avg(v) AS mu FROM x GROUP BY series_id),
xc AS (SELECT x.series_id, pos, v - mu AS c FROM x JOIN st ON st.series_id = x.series_id),
ss AS (SELECT series_id, sum(c * c) AS den FROM xc GROUP BY series_id),
lags AS (SELECT range AS k FROM range(1, {max_lag + 1})),
num AS (
  SELECT a.series_id, lags.k, sum(a.c * b.c) AS s
  FROM xc a JOIN lags ON TRUE JOIN xc b ON b.series_id = a.series_id AND b.pos = a.pos + lags.k
  GROUP BY a.series_id, lags.k
),
acf AS (
  SELECT num.series_id, num.k, CASE WHEN ss.den > 0 THEN num.s / ss.den END AS acf, st.n
  FROM num JOIN ss ON ss.series_id = num.series_id JOIN st ON st.series_id = num.series_id
)"""


AUTOCORRELATIONS_SQL = "WITH RECURSIVE " + _LOADED + "," + _acf("loaded", "exports", 36) + """,
rl AS (SELECT series_id, list(acf ORDER BY k) AS r FROM acf GROUP BY series_id),
dl AS (
  SELECT series_id, 1 AS k, [r[1]] AS phi, r FROM rl
  UNION ALL
  SELECT series_id, k1, list_append(list_transform(range(1, k1), lambda j: phi[j] - pkk * phi[k1 - j]), pkk), r
  FROM (
    SELECT series_id, k + 1 AS k1, phi, r,
           CASE WHEN 1 - list_sum(list_transform(range(1, k + 1), lambda j: phi[j] * r[j])) <> 0 THEN
             (r[k + 1] - list_sum(list_transform(range(1, k + 1), lambda j: phi[j] * r[k + 1 - j])))
             / (1 - list_sum(list_transform(range(1, k + 1), lambda j: phi[j] * r[j]))) END AS pkk
    FROM dl WHERE k < len(r)
  )
)
SELECT acf.series_id, acf.k :: INTEGER AS lag, acf.acf, dl.phi[dl.k] AS pacf, 1.96 / sqrt(acf.n) AS band
FROM acf JOIN dl ON dl.series_id = acf.series_id AND dl.k = acf.k
"""

LJUNG_BOX_SQL = "WITH " + _LOADED + """,
lc AS (
  SELECT series_id, month,
         CASE WHEN t - lag(t) OVER (PARTITION BY series_id ORDER BY month) = 1
              THEN ln(exports) - ln(lag(exports) OVER (PARTITION BY series_id ORDER BY month)) END AS xv
  FROM loaded
),
lx AS (SELECT series_id, month, xv FROM lc WHERE xv IS NOT NULL),""" + _acf("lx", "xv", 24) + """,
qs AS (
  SELECT st.series_id, st.n,
         CASE WHEN st.n > 25 AND count(acf.acf) = 24 THEN st.n * (st.n + 2) * sum(acf.acf * acf.acf / (st.n - acf.k)) END AS q
  FROM st LEFT JOIN acf ON acf.series_id = st.series_id
  GROUP BY st.series_id, st.n
)
SELECT series_id, n :: BIGINT AS n, q AS q_stat,
       CASE WHEN q IS NULL THEN NULL WHEN q <= 0 THEN 1.0 ELSE
         least(1.0, (SELECT sum(exp(-q / 2 + i * ln(q / 2) - lgamma(i + 1))) FROM range(0, 12) r(i))) END AS p_value
FROM qs
"""

ADF_UNIT_ROOT_SQL = "WITH " + _LOADED + """,
y AS (
  SELECT series_id, row_number() OVER w AS pos, ln(exports) AS yv, lag(ln(exports)) OVER w AS y1 FROM loaded
  WINDOW w AS (PARTITION BY series_id ORDER BY month)
),
d AS (SELECT *, yv - y1 AS dv FROM y),
d1 AS (SELECT *, lag(dv) OVER (PARTITION BY series_id ORDER BY pos) AS dl FROM d),
s AS (
  SELECT series_id, count(*) AS n,
         sum(CASE WHEN pos >= 3 THEN y1 * y1 END) AS a11, sum(CASE WHEN pos >= 3 THEN y1 * dl END) AS a12,
         sum(CASE WHEN pos >= 3 THEN dl * dl END) AS a22, sum(CASE WHEN pos >= 3 THEN dv * y1 END) AS b1,
         sum(CASE WHEN pos >= 3 THEN dv * dl END) AS b2, sum(CASE WHEN pos >= 3 THEN dv * dv END) AS dd
  FROM d1 GROUP BY series_id
),
e AS (
  SELECT *, n - 2 AS tt, a11 * a22 - a12 * a12 AS det,
         CASE WHEN a11 > 0 THEN b1 / a11 END AS rho0, CASE WHEN a11 > 0 THEN dd - b1 * b1 / a11 END AS ssr0
  FROM s
),
f AS (
  SELECT *, CASE WHEN det <> 0 THEN (a22 * b1 - a12 * b2) / det END AS rho1,
            CASE WHEN det <> 0 THEN (a11 * b2 - a12 * b1) / det END AS g1
  FROM e
),
h AS (SELECT *, dd - rho1 * b1 - g1 * b2 AS ssr1 FROM f),
k AS (
  SELECT *, n >= 10 AND a11 > 0 AS ok,
         CASE WHEN ssr0 > 0 THEN tt * ln(ssr0 / tt) + ln(tt) END AS bic0,
         CASE WHEN ssr1 > 0 THEN tt * ln(ssr1 / tt) + 2 * ln(tt) END AS bic1
  FROM h
),
u AS (SELECT *, ok AND det > 0 AND ssr1 > 0 AND (ssr0 <= 0 OR bic1 < bic0) AS use1 FROM k)
SELECT series_id,
       (CASE WHEN use1 THEN 1 WHEN ok THEN 0 END) :: INTEGER AS lag,
       CASE WHEN use1 THEN rho1 / sqrt((ssr1 / (tt - 2)) * a22 / det)
            WHEN ok AND ssr0 > 0 THEN rho0 / sqrt((ssr0 / (tt - 1)) / a11) END AS tau
FROM u
"""

KPSS_SQL = "WITH " + _LOADED + """,
y AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY month) AS pos, ln(exports) AS yv FROM loaded),
fit AS (
  SELECT series_id, count(*) AS n, regr_slope(yv, pos) AS b, regr_intercept(yv, pos) AS a,
         floor(4 * pow(count(*) / 100.0, 0.25)) :: INTEGER AS l
  FROM y GROUP BY series_id
),
e AS (
  SELECT y.series_id, y.pos, yv - a - b * pos AS ev, fit.n, fit.l FROM y JOIN fit ON fit.series_id = y.series_id
),
ps AS (SELECT *, sum(ev) OVER (PARTITION BY series_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sv FROM e),
base AS (SELECT series_id, any_value(n) AS n, any_value(l) AS l, sum(ev * ev) AS ee, sum(sv * sv) AS sss FROM ps GROUP BY series_id),
cov AS (
  SELECT a.series_id, sum((1 - r.s / (a.l + 1.0)) * a.ev * b.ev) AS g
  FROM e a JOIN range(1, 64) r(s) ON r.s <= a.l JOIN e b ON b.series_id = a.series_id AND b.pos = a.pos - r.s
  GROUP BY a.series_id
),
z AS (SELECT base.*, (ee + 2 * coalesce(cov.g, 0)) / n AS s2 FROM base LEFT JOIN cov ON cov.series_id = base.series_id)
SELECT series_id, l :: INTEGER AS lag, CASE WHEN n >= 10 AND s2 > 0 THEN sss / (n * n * s2) END AS stat FROM z
"""

_NAIVE = """,
tr AS (SELECT * FROM loaded WHERE month < DATE '2018-01-01'),
trd AS (SELECT *, exports - lag(exports) OVER (PARTITION BY series_id ORDER BY month) AS dv FROM tr),
lastv AS (
  SELECT series_id, count(*) AS cnt, arg_max(exports, month) AS mean, max(month) AS last_month, avg(dv * dv) AS msd
  FROM trd GROUP BY series_id HAVING count(*) >= 2
),
nf AS (
  SELECT series_id, h.h :: INTEGER AS h, (last_month + h.h * INTERVAL 1 MONTH) :: DATE AS month, mean,
         1.959964 * sqrt(h.h * msd) AS half
  FROM lastv JOIN range(1, 13) h(h) ON TRUE
)"""

NAIVE_FORECAST_SQL = "WITH " + _LOADED + _NAIVE + """
SELECT series_id, h, month, mean, mean - half AS lower, mean + half AS upper FROM nf
"""

FORECAST_ACCURACY_SQL = "WITH " + _LOADED + _NAIVE + """,
pr AS (
  SELECT nf.series_id, l.exports AS actual, nf.mean AS forecast
  FROM nf JOIN loaded l ON l.series_id = nf.series_id AND l.month = nf.month
  WHERE l.month >= DATE '2018-01-01' AND l.month < DATE '2019-01-01'
),
pm AS (SELECT *, avg(actual) OVER (PARTITION BY series_id) AS m FROM pr),
ag AS (
  SELECT series_id, count(*) AS n, sum((actual - forecast) * (actual - forecast)) AS sse,
         sum((actual - m) * (actual - m)) AS sst
  FROM pm GROUP BY series_id
)
SELECT series_id, n :: BIGINT AS n, sse, sst, sqrt(sse / n) AS rmse,
       CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r_squared
FROM ag
"""

EXPORT_SEASONAL_ADJUSTMENT_SQL = f"""
WITH m AS ({EXPORT_SERIES_LOAD_SQL}),
t AS (
  SELECT m.series_id, m.month, any_value(m.exports) AS exports,
         CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(n.t - m.t) = 6 THEN n.exports / 2 ELSE n.exports END) / 12 END AS trend
  FROM m JOIN m AS n ON n.series_id = m.series_id AND n.t BETWEEN m.t - 6 AND m.t + 6 GROUP BY m.series_id, m.month
),
f AS (SELECT series_id, month(month) AS place, avg(exports / nullif(trend, 0)) AS factor FROM t GROUP BY ALL),
g AS (SELECT series_id, CASE WHEN count(factor) = 12 THEN avg(factor) END AS level FROM f GROUP BY series_id)
SELECT series_id, month, exports, trend, factor / nullif(level, 0) AS seasonal,
       exports / nullif(factor / nullif(level, 0), 0) AS adjusted
FROM t JOIN f USING (series_id) JOIN g USING (series_id) WHERE place = month(month)
"""
