import itertools

import numpy as np
import pandas as pd
import pytest

from quantlane.operators.pairs import screen_pairs
from quantlane.plans import pairs as jobs
from quantlane.plans import pairs_sql as sql
from oracle import assert_frames_match

CASES = [
    ("bars_gap_fill", jobs.bars_gap_fill, sql.BARS_GAP_FILL_SQL, ["symbol", "date"]),
    ("daily_returns", jobs.daily_returns, sql.DAILY_RETURNS_SQL, ["symbol", "date"]),
    ("rolling_bands", jobs.rolling_bands, sql.ROLLING_BANDS_SQL, ["symbol", "date"]),
    ("pair_alignment", jobs.pair_alignment, sql.PAIR_ALIGNMENT_SQL, ["pair_id", "date"]),
    ("rolling_pair_correlation", jobs.rolling_pair_correlation, sql.ROLLING_PAIR_CORRELATION_SQL, ["pair_id", "date"]),
    ("rolling_pair_regression", jobs.rolling_pair_regression, sql.ROLLING_PAIR_REGRESSION_SQL, ["pair_id", "date"]),
    ("first_trading_day_on_or_after", jobs.first_trading_day_on_or_after, sql.FIRST_TRADING_DAY_SQL, ["pair_id"]),
    ("ratio_band_strategy", jobs.ratio_band_strategy, sql.RATIO_BAND_STRATEGY_SQL, ["pair_id", "date"]),
    ("spread_z_strategy", jobs.spread_z_strategy, sql.SPREAD_Z_STRATEGY_SQL, ["pair_id", "date"]),
    ("residual_z_strategy", jobs.residual_z_strategy, sql.RESIDUAL_Z_STRATEGY_SQL, ["pair_id", "date"]),
    ("formation_regression", jobs.formation_regression, sql.FORMATION_REGRESSION_SQL, ["pair_id"]),
    ("adjusted_ratio_strategy", jobs.adjusted_ratio_strategy, sql.ADJUSTED_RATIO_STRATEGY_SQL, ["pair_id", "date"]),
    ("equity_curve", jobs.equity_curve_job, sql.EQUITY_CURVE_SQL, ["pair_id", "date"]),
    ("performance_measures", jobs.performance_measures_job, sql.PERFORMANCE_MEASURES_SQL, ["pair_id"]),
    ("series_profile", jobs.series_profile, sql.SERIES_PROFILE_SQL, ["symbol", "column_name"]),
]


@pytest.mark.parametrize("name,job,query,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_job_matches_sql(spark, data_root, folder, name, job, query, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), query, d, keys, rtol=1e-6, atol=1e-9)


def test_every_two_symbols_are_screened_once_however_they_are_dealt(spark):
    """Random walks with gaps, one that follows another, one constant and one without a price."""
    rng = np.random.default_rng(5)
    days = pd.date_range("2013-12-20", "2015-01-10")
    wide = pd.DataFrame({f"s{i:02d}": 50 + rng.normal(size=len(days)).cumsum() for i in range(9)}, index=days)
    wide["follows"] = 2 * wide["s03"] + rng.normal(size=len(days))
    wide = wide.mask(rng.random(wide.shape) < 0.1).assign(constant=7.0, unpriced=np.nan)
    rows = [(s, d.date(), None if np.isnan(v) else float(v)) for s in wide for d, v in wide[s].items()]
    prices = spark.createDataFrame(rows, "symbol string, date date, price double")
    year = wide["2014-01-01":"2014-12-31"]
    for block in (3, 200):
        found = {(r.symbol_1, r.symbol_2): r for r in screen_pairs(prices, "2014-01-01", "2015-01-01", block=block).collect()}
        assert sorted(found) == list(itertools.combinations(sorted(wide), 2))
        for (a, b), r in found.items():
            both = year[[a, b]].dropna()
            assert r.n == len(both)
            if {a, b} & {"constant", "unpriced"}:
                assert r.slope is None and r.stat is None
                continue
            slope, intercept = np.polyfit(both[b], both[a], 1)
            e = (both[a] - intercept - slope * both[b]).to_numpy()
            (rho,), (rss,), *_ = np.linalg.lstsq(e[:-1, None], np.diff(e), rcond=None)
            assert r.slope == pytest.approx(slope)
            assert r.stat == pytest.approx(rho / np.sqrt(rss / (len(e) - 2) / (e[:-1] ** 2).sum()))
        assert min((r.stat, k) for k, r in found.items() if r.stat is not None)[1] == ("follows", "s03")
