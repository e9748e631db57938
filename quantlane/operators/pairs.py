"""Pair alignment and the four pair-trading signal rules.

A pair table has one row per (pair_id, date) of the two legs' common dates, with prices p1, p2
and returns r1, r2. All windows are partitioned by pair_id, so pairs are independent tasks and
a pair's rows never exceed its calendar span. No orders or fills are simulated and no costs
are charged: a strategy's return is ``position * (r1 - hedge * r2)``.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.operators.series import bands, frame, ordered, rolling_ols, running

PAIR = "pair_id"
DATE = "date"


def align_pairs(legs: DataFrame, pairs: DataFrame, price: str = "price", ret: str = "ret") -> DataFrame:
    """Both legs of every pair side by side on the dates where both symbols have a row.

    ``legs`` is keyed by (symbol, date) with ``price`` and ``ret``; ``pairs`` has pair_id,
    symbol_1 and symbol_2. The pair list is unpivoted to (pair_id, leg, symbol), joined to the
    legs once, and the two legs are folded together by one aggregate per (pair_id, date). That
    aggregate is clustered by pair_id, so the per-pair windows that follow need no new shuffle.
    Presence is counted separately from the values, so a leg row with a null price still makes
    the date common.
    """
    pair_legs = pairs.select(
        PAIR,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("leg"), F.col("symbol_1").alias("symbol")),
                F.struct(F.lit(2).alias("leg"), F.col("symbol_2").alias("symbol")),
            )
        ).alias("l"),
    ).select(PAIR, "l.leg", "l.symbol")
    joined = legs.select("symbol", DATE, F.col(price).alias("_p"), F.col(ret).alias("_r")).join(
        pair_legs, on="symbol", how="inner"
    )
    grouped = joined.repartition(PAIR).groupBy(PAIR, DATE).agg(
        F.count(F.when(F.col("leg") == 1, 1)).alias("_n1"),
        F.count(F.when(F.col("leg") == 2, 1)).alias("_n2"),
        F.max(F.when(F.col("leg") == 1, F.col("_p"))).alias("p1"),
        F.max(F.when(F.col("leg") == 2, F.col("_p"))).alias("p2"),
        F.max(F.when(F.col("leg") == 1, F.col("_r"))).alias("r1"),
        F.max(F.when(F.col("leg") == 2, F.col("_r"))).alias("r2"),
    )
    return grouped.filter((F.col("_n1") > 0) & (F.col("_n2") > 0)).drop("_n1", "_n2")


def price_ratio(p1: Column, p2: Column, intercept: Column | float = 0.0) -> Column:
    """``(p1 - intercept) / p2``; null when p2 is null or 0."""
    return F.try_divide(p1 - intercept, p2)


def band_signal(x: Column, lower: Column, upper: Column) -> Column:
    """-1 strictly above the upper band, +1 strictly below the lower band, else 0; null bands give null."""
    return (
        F.when(upper.isNull() | lower.isNull() | x.isNull(), F.lit(None).cast("int"))
        .when(x > upper, F.lit(-1))
        .when(x < lower, F.lit(1))
        .otherwise(F.lit(0))
    )


def ratio_band_strategy(
    p: DataFrame,
    n: int = 14,
    k: float = 1.0,
    intercept: Column | float = 0.0,
    hedge_lag: int = 0,
) -> DataFrame:
    """Trade the price ratio back to its moving band.

    ratio = (p1 - intercept) / p2; bands over the current and ``n - 1`` previous rows; the
    signal is shorted above the upper band and long below the lower. ``position`` is the
    previous row's signal. The hedge is the same row's ratio by default (known only at the
    close); ``hedge_lag=1`` uses the previous row's ratio instead.
    """
    w = ordered(PAIR, DATE)
    out = p.withColumn("ratio", price_ratio(F.col("p1"), F.col("p2"), intercept))
    out = bands(out, PAIR, DATE, "ratio", n=n, k=k)
    out = out.withColumn("signal", band_signal(F.col("ratio"), F.col("lower"), F.col("upper")))
    hedge = F.col("ratio") if hedge_lag == 0 else F.lag("ratio", hedge_lag).over(w)
    out = out.withColumn("position", F.lag("signal").over(w))
    return out.withColumn("strat_ret", F.col("position") * (F.col("r1") - hedge * F.col("r2")))


def spread_z_strategy(p: DataFrame, n: int = 14, z: float = 1.5, intercept_sign: int = 1) -> DataFrame:
    """Rolling price regression; z-score of the last ``n`` spreads; trade the next row, hedge one.

    Each day's fit ``p1 = a + b p2`` over ``n`` rows gives that day's spread
    ``p1 - b p2 + intercept_sign * a`` (the default sign adds the intercept; -1 gives the
    residual). z is the spread against the mean and sample deviation of the last ``n``
    spreads, each from its own day's fit.
    """
    fit = rolling_ols(p, PAIR, DATE, "p1", "p2", n=n).drop("resid", "resid_z")
    spread = F.col("p1") - F.col("slope") * F.col("p2") + intercept_sign * F.col("intercept")
    out = fit.withColumn("spread", spread)
    wz = frame(PAIR, DATE, n)
    full = F.count("spread").over(wz) == n
    zc = F.when(full, F.try_divide(F.col("spread") - F.avg("spread").over(wz), F.stddev_samp("spread").over(wz)))
    out = out.withColumn("z", zc)
    out = out.withColumn("signal", band_signal(F.col("z"), F.lit(-z), F.lit(z)))
    w = ordered(PAIR, DATE)
    out = out.withColumn("position", F.lag("signal").over(w))
    return out.withColumn("strat_ret", F.col("position") * (F.col("r1") - F.col("r2")))


def residual_z_signal(zc: Column, entry: float = 1.0, exit_: float = 0.5, symmetric: bool = False) -> Column:
    """Signal from a residual z-score, null where z is null; a null marks 'hold previous'.

    Default rule: 0 when |z| < exit; -1 when z > entry; +1 when z < entry; z == entry holds.
    With ``symmetric`` the long branch is z < -entry and |z| between exit and entry holds.
    """
    hold = F.lit(None).cast("int")
    if symmetric:
        return (
            F.when(F.abs(zc) < exit_, F.lit(0))
            .when(zc > entry, F.lit(-1))
            .when(zc < -entry, F.lit(1))
            .otherwise(hold)
        )
    return F.when(F.abs(zc) < exit_, F.lit(0)).when(zc > entry, F.lit(-1)).when(zc < entry, F.lit(1)).otherwise(hold)


def residual_z_strategy(
    p: DataFrame,
    n: int = 14,
    entry: float = 1.0,
    exit_: float = 0.5,
    symmetric: bool = False,
) -> DataFrame:
    """Rolling return regression ``r1 = a + b r2``; trade the last residual's z-score next day.

    Rows with a null return are removed first. The z-score of the last residual against the
    fit's own residuals is the residual over their sample deviation (the residual mean is 0).
    A 'hold' carries the previous signal (0 if there is none). The day's signal and slope
    both apply to the next row.
    """
    rows = p.filter(F.col("r1").isNotNull() & F.col("r2").isNotNull())
    fit = rolling_ols(rows, PAIR, DATE, "r1", "r2", n=n).withColumnRenamed("resid_z", "z")
    raw = residual_z_signal(F.col("z"), entry, exit_, symmetric)
    out = fit.withColumn("_raw", F.when(F.col("z").isNotNull(), F.coalesce(raw, F.lit(99))))
    # 99 marks a hold; carry the last real signal forward over holds.
    carried = F.last(F.when(F.col("_raw") != 99, F.col("_raw")), ignorenulls=True).over(running(PAIR, DATE))
    out = out.withColumn(
        "signal",
        F.when(F.col("_raw") == 99, F.coalesce(carried, F.lit(0))).otherwise(F.col("_raw")).cast("int"),
    )
    w = ordered(PAIR, DATE)
    prev_signal, prev_slope = F.lag("signal").over(w), F.lag("slope").over(w)
    out = out.withColumn("strat_ret", prev_signal * (F.col("r1") - prev_slope * F.col("r2")))
    return out.drop("_raw")


def formation_ols(p: DataFrame, pairs: DataFrame) -> DataFrame:
    """One least-squares fit of p1 on p2 per pair over ``formation_start <= date < formation_end``.

    Every pair of ``pairs`` gets a row; slope and intercept are null with fewer than two rows
    or a constant p2.
    """
    window = pairs.select(PAIR, "formation_start", "formation_end")
    rows = p.join(window, on=PAIR, how="inner").filter(
        (F.col(DATE) >= F.col("formation_start"))
        & (F.col(DATE) < F.col("formation_end"))
        & F.col("p1").isNotNull()
        & F.col("p2").isNotNull()
    )
    fit = rows.groupBy(PAIR).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.regr_sxx("p1", "p2").alias("_sxx"),
        F.regr_sxy("p1", "p2").alias("_sxy"),
        F.avg("p1").alias("_my"),
        F.avg("p2").alias("_mx"),
    )
    ok = (F.col("n_obs") >= 2) & (F.col("_sxx") > 0)
    fit = fit.withColumn("slope", F.when(ok, F.try_divide(F.col("_sxy"), F.col("_sxx"))))
    fit = fit.withColumn("intercept", F.when(ok, F.col("_my") - F.col("slope") * F.col("_mx")))
    out = pairs.select(PAIR).join(fit, on=PAIR, how="left")
    return out.select(
        PAIR,
        F.coalesce(F.col("n_obs"), F.lit(0)).cast("bigint").alias("n_obs"),
        "slope",
        "intercept",
    )


def adjusted_ratio_strategy(p: DataFrame, pairs: DataFrame, n: int = 14, k: float = 1.0) -> DataFrame:
    """The ratio band strategy on ``(p1 - intercept) / p2`` with the formation intercept.

    Bands warm up over all common dates; only dates on or after the trade start are returned.
    """
    fit = formation_ols(p, pairs).select(PAIR, F.col("intercept").alias("_icpt"))
    starts = pairs.select(PAIR, "trade_start")
    rows = p.join(fit, on=PAIR, how="left")
    strat = ratio_band_strategy(rows, n=n, k=k, intercept=F.col("_icpt"))
    out = strat.join(starts, on=PAIR, how="inner").filter(F.col(DATE) >= F.col("trade_start"))
    return out.drop("_icpt", "trade_start")


def first_on_or_after(p: DataFrame, cutoffs: DataFrame, cutoff_col: str = "trade_start") -> DataFrame:
    """Forward as-of lookup per pair: the first common date on or after the cutoff, and the
    common date just before that one. Every cutoff row is returned (nulls when none exists)."""
    dates = p.select(PAIR, DATE).withColumn("_prev", F.lag(DATE).over(ordered(PAIR, DATE)))
    c = cutoffs.select(PAIR, cutoff_col)
    hits = (
        dates.join(c, on=PAIR, how="inner")
        .filter(F.col(DATE) >= F.col(cutoff_col))
        .groupBy(PAIR)
        .agg(F.min_by(F.struct(DATE, "_prev"), F.col(DATE)).alias("_hit"))
    )
    return c.join(hits, on=PAIR, how="left").select(
        PAIR,
        cutoff_col,
        F.col("_hit")[DATE].alias("first_date"),
        F.col("_hit")["_prev"].alias("prev_date"),
    )


def _spread_reversion(p1: np.ndarray, p2: np.ndarray, min_n: int) -> tuple[int, float | None, float | None]:
    """Days with both prices, the slope of p1 on p2, and the t value of the residuals' pull to zero."""
    both = ~(np.isnan(p1) | np.isnan(p2))
    x, y = p2[both], p1[both]
    n = len(x)
    if n < min_n or x.min() == x.max() or y.min() == y.max():
        return n, None, None
    x, y = x - x.mean(), y - y.mean()
    slope = float(x @ y / (x @ x))
    e = y - slope * x
    before, change = e[:-1], np.diff(e)
    total = before @ before
    if total == 0:
        return n, slope, None
    rho = before @ change / total
    rest = change - rho * before
    error = np.sqrt(rest @ rest / (n - 2) / total)
    return n, slope, float(rho / error) if error > 0 else None


def screen_pairs(prices: DataFrame, start: str, end: str, min_n: int = 30, block: int = 200) -> DataFrame:
    """Every two symbols with the strength of their price spread's return to its mean, from ``start`` up to
    ``end``: ``symbol_1, symbol_2, n, slope, stat``.

    ``prices`` has ``symbol``, ``date`` and ``price``. A symbol's prices of the period travel as one short
    list. Symbols are dealt to blocks of about ``block``, and each task compares two blocks, so no
    task grows with the number of symbols and no row is made for a pair and day.
    """
    used = F.col("date").between(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)) & F.col("price").isNotNull()
    day = F.date_diff("date", F.lit(start).cast("date"))
    lists = prices.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.collect_list(F.when(used, day)).alias("days"), F.collect_list(F.when(used, F.col("price"))).alias("prices")
    )
    blocks = lists.count() // block + 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = lists.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")
    length = (date.fromisoformat(end) - date.fromisoformat(start)).days

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("symbol", ignore_index=True)
        table = np.full((len(pdf), length), np.nan)
        for row, days, values in zip(table, pdf["days"], pdf["prices"]):
            row[np.asarray(days, dtype=int)] = values
        names, groups = pdf["symbol"].tolist(), pdf["own"].tolist()
        within = pdf["low"][0] == pdf["high"][0]
        rows = [
            (names[i], names[j], *_spread_reversion(table[i], table[j], min_n))
            for i in range(len(names)) for j in range(i + 1, len(names)) if within or groups[i] != groups[j]
        ]
        return pd.DataFrame(rows, columns=["symbol_1", "symbol_2", "n", "slope", "stat"])

    schema = "symbol_1 string, symbol_2 string, n bigint, slope double, stat double"
    return dealt.groupBy("low", "high").applyInPandas(compare, schema)
