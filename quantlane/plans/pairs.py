"""Pair-trading jobs over daily bars: cleaning, returns, rolling statistics, four strategies
and their performance report.

Each job reads ``daily_bars`` and ``symbol_pairs`` from a data folder. Prices are the
dividend-adjusted closes with gaps carried forward; returns are taken on each symbol's own dates
before the legs are aligned on their common dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.operators import pairs as P
from quantlane.operators.performance import equity_curve, performance_measures
from quantlane.operators.ranking import global_rank
from quantlane.operators.series import bands, first_per_key, forward_fill, returns, rolling_corr, rolling_ols
from quantlane.session import work_dir
from quantlane.sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "volume", "adjusted"]


# -- building blocks over DataFrames ---------------------------------------------------------

def unique_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date): exact repeats collapse; differing rows keep the first by value.

    Rows are hash-partitioned by symbol once; the repeat removal, the per-key choice and every
    later per-symbol window reuse that partitioning (a symbol holds one row per trading day).
    """
    return first_per_key(
        bars.repartition("symbol").dropDuplicates(),
        ["symbol", "date"],
        [F.col(c).asc_nulls_last() for c in PRICE_COLUMNS],
    )


def filled_bars(bars: DataFrame) -> DataFrame:
    """Adjusted prices with gaps carried forward per symbol, and a flag on filled rows."""
    out = forward_fill(unique_bars(bars), "symbol", "date", ["adjusted"])
    return out.select(
        "symbol", "date", "adjusted", "adjusted_filled",
        F.col("adjusted").isNull().alias("was_missing"),
    )


def missing_price_rows(bars: DataFrame) -> DataFrame:
    """Side output: bar rows with any null price column."""
    cond = F.lit(False)
    for c in PRICE_COLUMNS:
        cond = cond | F.col(c).isNull()
    return unique_bars(bars).filter(cond)


def symbol_returns(bars: DataFrame) -> DataFrame:
    """Gap-filled price and its simple return against the previous date present."""
    filled = filled_bars(bars)
    return returns(filled, "symbol", "date", "adjusted_filled").select(
        "symbol", "date", F.col("adjusted_filled").alias("price"), "ret"
    )


def aligned(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    return P.align_pairs(symbol_returns(bars), pairs).select(
        "pair_id", "date", "p1", "p2", "r1", "r2"
    )


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "symbol_pairs")


RATIO_COLUMNS = ["pair_id", "date", "ratio", "signal", "position", "strat_ret"]


def ratio_strategy_rows(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    return P.ratio_band_strategy(aligned(bars, pairs)).select(*RATIO_COLUMNS)


def strategy_returns(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Daily returns of all four strategies, tagged by strategy name."""
    p = aligned(bars, pairs)
    p.cache()
    ratio = P.ratio_band_strategy(p).select("pair_id", "date", "strat_ret")
    spread = P.spread_z_strategy(p).select("pair_id", "date", "strat_ret")
    resid = P.residual_z_strategy(p).select("pair_id", "date", "strat_ret")
    adjusted = P.adjusted_ratio_strategy(p, pairs).select("pair_id", "date", "strat_ret")
    tagged = [
        df.withColumn("strategy", F.lit(name))
        for name, df in [
            ("ratio_band", ratio),
            ("spread_z", spread),
            ("residual_z", resid),
            ("adjusted_ratio", adjusted),
        ]
    ]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


# -- registered jobs -------------------------------------------------------------------------

def bars_gap_fill(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Adjusted prices without gaps. The bars that lack any price are written as ``missing_prices`` below
    ``folder``, which must be new."""
    bars, _ = _inputs(spark, data_dir)
    missing_price_rows(bars).write.parquet(f"{folder or work_dir(spark, 'bars')}/missing_prices")
    return filled_bars(bars)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    bars, _ = _inputs(spark, data_dir)
    return symbol_returns(bars).select("symbol", "date", "ret")


def rolling_bands(spark: SparkSession, data_dir: str, n: int = 14, k: float = 1.0) -> DataFrame:
    bars, _ = _inputs(spark, data_dir)
    out = bands(filled_bars(bars), "symbol", "date", "adjusted_filled", n=n, k=k)
    return out.select("symbol", "date", "mean", "sd", "upper", "lower", "zscore")


def pair_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two symbols, ranked by how strongly their price spread of 2014 returns to its mean."""
    bars, _ = _inputs(spark, data_dir)
    prices = filled_bars(bars).select("symbol", "date", F.col("adjusted_filled").alias("price"))
    found = P.screen_pairs(prices, "2014-01-01", "2015-01-01")
    ranked = global_rank(found, [F.col("stat").isNull(), "stat", "symbol_1", "symbol_2"], out="position")
    return ranked.withColumn("position", F.when(F.col("stat").isNotNull(), F.col("position")))


def pair_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned(*_inputs(spark, data_dir))


def rolling_pair_correlation(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    p = aligned(*_inputs(spark, data_dir))
    return rolling_corr(p, "pair_id", "date", "r1", "r2", n=n).select("pair_id", "date", "corr")


def rolling_pair_regression(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    p = aligned(*_inputs(spark, data_dir))
    out = rolling_ols(p, "pair_id", "date", "p1", "p2", n=n)
    return out.select("pair_id", "date", "slope", "intercept", "resid", "resid_z")


def first_trading_day_on_or_after(spark: SparkSession, data_dir: str) -> DataFrame:
    bars, pairs = _inputs(spark, data_dir)
    return P.first_on_or_after(aligned(bars, pairs), pairs, "trade_start")


def ratio_band_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_strategy_rows(*_inputs(spark, data_dir))


def spread_z_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    out = P.spread_z_strategy(aligned(*_inputs(spark, data_dir)))
    return out.select("pair_id", "date", "slope", "spread", "z", "signal", "position", "strat_ret")


def residual_z_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    out = P.residual_z_strategy(aligned(*_inputs(spark, data_dir)))
    return out.select("pair_id", "date", "slope", "z", "signal", "strat_ret")


def formation_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    bars, pairs = _inputs(spark, data_dir)
    return P.formation_ols(aligned(bars, pairs), pairs)


def adjusted_ratio_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    bars, pairs = _inputs(spark, data_dir)
    return P.adjusted_ratio_strategy(aligned(bars, pairs), pairs).select(*RATIO_COLUMNS)


def equity_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ratio_strategy_rows(*_inputs(spark, data_dir))
    out = equity_curve(rows.withColumnRenamed("strat_ret", "ret"), "pair_id", "date", "ret")
    return out.select("pair_id", "date", "ret", "wealth", "drawdown")


def performance_measures_job(spark: SparkSession, data_dir: str, scale: int = 252) -> DataFrame:
    bars, pairs = _inputs(spark, data_dir)
    rows = ratio_strategy_rows(bars, pairs)
    m = performance_measures(rows, "pair_id", "date", "strat_ret", scale=scale)
    return _all_pairs(pairs, m)


def _all_pairs(pairs: DataFrame, measures: DataFrame) -> DataFrame:
    """Every pair of the pair list, with zero returns where a strategy produced none."""
    out = pairs.select("pair_id").join(measures, on="pair_id", how="left")
    return out.select(
        "pair_id",
        F.coalesce(F.col("n_returns"), F.lit(0)).cast("bigint").alias("n_returns"),
        "cumulative", "annualised", "max_drawdown", "sharpe",
    )


STRATEGIES = ["ratio_band", "spread_z", "residual_z", "adjusted_ratio"]


def pairs_strategy_report(spark: SparkSession, data_dir: str, scale: int = 252) -> DataFrame:
    """Four strategies by four measures for every pair (one row per pair and strategy)."""
    bars, pairs = _inputs(spark, data_dir)
    rets = strategy_returns(bars, pairs)
    m = performance_measures(rets, ["pair_id", "strategy"], "date", "strat_ret", scale=scale)
    base = pairs.select("pair_id", F.explode(F.array(*[F.lit(s) for s in STRATEGIES])).alias("strategy"))
    out = base.join(m, on=["pair_id", "strategy"], how="left")
    return out.select(
        "pair_id", "strategy",
        F.coalesce(F.col("n_returns"), F.lit(0)).cast("bigint").alias("n_returns"),
        "cumulative", "annualised", "max_drawdown", "sharpe",
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and price column: rows, missing values, maximum and null-skipping mean."""
    bars = read_table(spark, data_dir, "daily_bars")
    long = bars.select(
        "symbol",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in PRICE_COLUMNS])
        ).alias("kv"),
    ).select("symbol", "kv.column_name", "kv.v")
    return long.groupBy("symbol", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("v").isNull()).cast("bigint").alias("n_missing"),
        F.max("v").alias("max"),
        F.avg("v").alias("mean"),
    )
