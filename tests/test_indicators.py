import numpy as np
import pytest

from quantlane.operators import cointegration as C
from quantlane.plans import indicators as jobs
from quantlane.plans import indicators_sql as sql
from oracle import assert_frames_match

CASES = [
    ("indicator_monthly_system", jobs.indicator_monthly_system, sql.INDICATOR_MONTHLY_SYSTEM_SQL, ["system_id", "month_end"]),
    ("log_differences", jobs.log_differences, sql.LOG_DIFFERENCES_SQL, ["system_id", "code", "date"]),
    ("differenced_correlation", jobs.differenced_correlation, sql.DIFFERENCED_CORRELATION_SQL, ["system_id", "var_1", "var_2"]),
]


@pytest.mark.parametrize("name,job,query,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_indicator_job_matches_sql(spark, data_root, folder, name, job, query, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), query, d, keys)


def test_adf_trend_separates_random_walks_from_stationary_series():
    rng = np.random.default_rng(3)
    walk_p, ar_p = [], []
    for _ in range(20):
        e = rng.normal(size=300)
        walk_p.append(C.adf_trend(np.cumsum(e), lags=2)[1])
        ar = np.zeros(300)
        for t in range(1, 300):
            ar[t] = 0.5 * ar[t - 1] + e[t]
        ar_p.append(C.adf_trend(ar, lags=2)[1])
    assert np.median(walk_p) > 0.1 and np.median(ar_p) <= 0.01


def test_df_table_interpolation_at_corners():
    assert C.df_trend_pvalue(-5.0, 100) == pytest.approx(0.01)
    assert C.df_trend_pvalue(-3.45, 100) == pytest.approx(0.05)
    assert C.df_trend_pvalue(1.0, 100) == pytest.approx(0.99)


def _planted_system(rng, n=400):
    x = np.cumsum(rng.normal(size=n))
    y = 2 * x + rng.normal(scale=0.5, size=n)
    return np.column_stack([y, x])


def test_johansen_finds_one_relation_near_planted_vector():
    rng = np.random.default_rng(11)
    vecs, stats = [], []
    for _ in range(20):
        res = C.johansen(_planted_system(rng), lags=2, restricted_constant=True)
        vecs.append(res["vectors"][1, 0])
        s = C.rank_statistics(res["eig"], res["T"])
        stats.append((s[0][2], s[1][2]))
    assert np.median(vecs) == pytest.approx(-2.0, abs=0.05)
    # Trace for r = 0 is far above r = 1 when one relation exists.
    assert np.median([a for a, _ in stats]) > 5 * np.median([b for _, b in stats])


def test_vecm_recovers_planted_vector_and_fits():
    rng = np.random.default_rng(5)
    res = C.vecm(_planted_system(rng), lags=2, rank=1)
    assert res["beta"][0] == 1.0
    assert res["beta"][1] == pytest.approx(-2.0, abs=0.05)
    assert res["alpha"][0] < 0


def test_var_criteria_pick_true_order():
    rng = np.random.default_rng(2)
    n, k = 400, 2
    x = np.zeros((n, k))
    A1 = np.array([[0.5, 0.1], [0.0, 0.4]])
    A2 = np.array([[-0.3, 0.0], [0.1, -0.25]])
    for t in range(2, n):
        x[t] = A1 @ x[t - 1] + A2 @ x[t - 2] + rng.normal(size=k)
    rows = C.var_criteria(x, 6)
    best_sc = min(rows, key=lambda r: r[3])[0]
    assert best_sc == 2


def test_rank_is_the_first_one_that_is_not_rejected(spark):
    statistics = {1: [50.0, 27.0, 3.0, 2.0, 1.0], 2: [9e9] * 5, 3: [1.0] * 5}
    rows = [(s, r, v, sum(values[r:])) for s, values in statistics.items() for r, v in enumerate(values)]
    table = spark.createDataFrame(rows, "system_id bigint, rank int, max_eigen_stat double, trace_stat double")
    found = {(r.system_id, r.test, r.level): r.found for r in jobs.decide_ranks(table).collect()}
    assert [found[1, "eigen", level] for level in (10, 5, 1)] == [2, 1, 1]
    assert [found[1, "trace", level] for level in (10, 5, 1)] == [1, 1, 0]
    assert {v for (s, *_), v in found.items() if s == 2} == {5} and {v for (s, *_), v in found.items() if s == 3} == {0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_system_has_a_rank_row_for_each_test_and_level(spark, data_root, folder):
    rows = jobs.cointegration_rank(spark, f"{data_root}/{folder}").collect()
    systems = {r.system_id for r in spark.read.parquet(f"{data_root}/{folder}/indicator_values.parquet").collect()}
    assert len(rows) == 6 * len(systems) == len({r[:3] for r in rows})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_forecasts_use_the_model_of_all_months_before(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    found = jobs.fx_forecast_backtest(spark, d, str(tmp_path / "out")).toPandas()
    systems = jobs.indicator_monthly_system(spark, d).toPandas().sort_values("month_end")
    assert len(found) == sum(max(0, n - 60) for n in systems.groupby("system_id").size())
    for r in found.iloc[::40].itertuples():
        rows = systems[(systems["system_id"] == r.system_id) & (systems["month_end"] < r.month_end)]
        x = rows[C.VARIABLES].to_numpy()
        m = C.vecm(x, lags=2, rank=1)
        short = np.concatenate([x[-1] - x[-2], x[-2] - x[-3]])
        change = m["alpha"][0] * (m["beta"] @ x[-1]) + m["gamma"][0] @ short + m["const"][0]
        assert r.forecast == pytest.approx(x[-1, 0] + change, rel=1e-6) and r.no_change == x[-1, 0]
    errors = spark.read.parquet(str(tmp_path / "out" / "errors"))
    assert errors.filter("forecast_rmse > 0 AND no_change_rmse > 0").count() == found["system_id"].nunique()


def test_a_constant_variable_gives_no_forecast():
    x = np.cumsum(np.random.default_rng(2).normal(size=(80, 5)), axis=0)
    assert C.next_level(x) is not None
    x[:, 3] = 0.1
    assert C.next_level(x) is None


def test_the_report_equals_its_separate_parts(spark, sf001):
    report = {r.system_id: r for r in jobs.cointegration_report(spark, sf001).collect()}
    assert report
    for r in jobs.adf_trend_test(spark, sf001).collect():
        assert report[r.system_id].adf_p_values[r.variable] == r.p_value
    for r in jobs.var_lag_selection(spark, sf001).filter("best_aic").collect():
        assert report[r.system_id].lag_aic == r.lag
    for r in jobs.johansen_rank_tests(spark, sf001).collect():
        assert report[r.system_id].trace_stats[r["rank"]] == r.trace_stat
    for r in jobs.vecm_fit(spark, sf001).collect():
        assert report[r.system_id].vecm_beta == r.beta
    fitted = {(r.system_id, r.month_end): r.fitted_level for r in jobs.vecm_fitted_values(spark, sf001).collect()}
    assert fitted == {(k, f.month_end): f.fitted_level for k, r in report.items() for f in r.fx_fitted}
