"""Compare a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "market_bars", "news_items", "prediction_template", "job_adverts", "daily_bars",
    "symbol_pairs", "indicator_values", "export_months",
]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    df = con.execute(sql).fetchdf()
    con.close()
    return df


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            vals = [v for v in s if v is not None and not (isinstance(v, float) and math.isnan(v))]
            if vals and hasattr(vals[0], "year") and not isinstance(vals[0], str):
                out[c] = pd.to_datetime(s)
    return out


def assert_frames_match(spark_df, sql: str, data_dir: str, keys: list[str], rtol: float = 1e-7, atol: float = 1e-9):
    got = _norm(spark_df.toPandas())
    want = _norm(duckdb_frame(sql, data_dir))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            g = pd.to_numeric(g, errors="coerce").astype(float)
            w = pd.to_numeric(w, errors="coerce").astype(float)
            both_null = g.isna() & w.isna()
            close = (g - w).abs() <= atol + rtol * w.abs()
            bad = ~(both_null | close)
            assert not bad.any(), f"column {c}: {pd.DataFrame({'spark': g[bad], 'sql': w[bad]}).head()}"
        else:
            gv = [None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is None else v for v in g]
            wv = [None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is None else v for v in w]
            gv = [int(v) if hasattr(v, "item") and not isinstance(v, str) and str(type(v)).find("int") >= 0 else v for v in gv]
            wv = [int(v) if hasattr(v, "item") and not isinstance(v, str) and str(type(v)).find("int") >= 0 else v for v in wv]
            mism = [(i, a, b) for i, (a, b) in enumerate(zip(gv, wv)) if a != b]
            assert not mism, f"column {c}: {mism[:5]}"
