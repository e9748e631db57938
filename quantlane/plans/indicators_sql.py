"""Reference SQL (DuckDB dialect) for the indicator jobs SQL can state, over a view
``indicator_values``: monthly alignment, log differences and the differenced correlations."""

_CODES = ["fx_rate", "cpi_home", "cpi_foreign", "rate_home", "rate_foreign"]

_MONTHLY = """
r AS (
  SELECT DISTINCT * FROM indicator_values
  WHERE date >= DATE '1999-12-31' AND code IN ('fx_rate', 'cpi_home', 'cpi_foreign', 'rate_home', 'rate_foreign')
),
w AS (
  SELECT system_id, date, """ + ", ".join(f"max(CASE WHEN code = '{c}' THEN value END) AS {c}" for c in _CODES) + """
  FROM r GROUP BY system_id, date
),
s AS (
  SELECT system_id, date, fx_rate, lag(cpi_home) OVER o AS cpi_home, lag(cpi_foreign) OVER o AS cpi_foreign,
         rate_home, rate_foreign
  FROM w WINDOW o AS (PARTITION BY system_id ORDER BY date)
),
m AS (
  SELECT system_id, date_trunc('month', date) AS mo, max(date) AS month_end, """ + ", ".join(f"avg({c}) AS {c}" for c in _CODES) + """
  FROM s GROUP BY system_id, mo
),
monthly AS (
  SELECT system_id, month_end, """ + ", ".join(_CODES) + """ FROM m
  WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _CODES) + """
)"""

INDICATOR_MONTHLY_SYSTEM_SQL = "WITH " + _MONTHLY + """
SELECT * FROM monthly
"""

LOG_DIFFERENCES_SQL = """
WITH r AS (SELECT DISTINCT * FROM indicator_values),
l AS (SELECT *, lag(value) OVER (PARTITION BY system_id, code ORDER BY date) AS pv FROM r)
SELECT system_id, code, date, value - pv AS diff,
       CASE WHEN value > 0 AND pv > 0 THEN ln(value) - ln(pv) END AS log_diff
FROM l
"""

_PAIRS = []
for _a in _CODES:
    for _b in _CODES:
        if _a == _b:
            _PAIRS.append(f"SELECT system_id, '{_a}' AS var_1, '{_b}' AS var_2, 1.0 :: DOUBLE AS corr FROM d GROUP BY system_id")
        else:
            _PAIRS.append(
                f"SELECT system_id, '{_a}' AS var_1, '{_b}' AS var_2, "
                f"CASE WHEN count(*) >= 2 AND regr_sxx({_a}, {_b}) > 0 AND regr_syy({_a}, {_b}) > 0 "
                f"THEN regr_sxy({_a}, {_b}) / sqrt(regr_sxx({_a}, {_b}) * regr_syy({_a}, {_b})) END AS corr "
                f"FROM d GROUP BY system_id"
            )

DIFFERENCED_CORRELATION_SQL = "WITH " + _MONTHLY + """,
dd AS (
  SELECT system_id, month_end, """ + ", ".join(f"{c} - lag({c}) OVER (PARTITION BY system_id ORDER BY month_end) AS {c}" for c in _CODES) + """
  FROM monthly
),
d AS (SELECT * FROM dd WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _CODES) + """)
""" + "\nUNION ALL\n".join(_PAIRS) + "\n"
