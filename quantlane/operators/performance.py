"""Performance measures of a return series, per key.

Null returns are skipped. Wealth compounds with a running ``product`` (not summed logs, which
would lose returns of -100% and below), and the peak starts at 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.operators.series import _keys, running


def equity_curve(df: DataFrame, keys: Sequence[str] | str, order: str, ret: str = "ret") -> DataFrame:
    """Wealth, running peak and drawdown per row; rows with a null return keep the previous wealth."""
    w = running(keys, order)
    out = df.withColumn("wealth", F.coalesce(F.product(F.lit(1.0) + F.col(ret)).over(w), F.lit(1.0)))
    out = out.withColumn("_peak", F.greatest(F.lit(1.0), F.max("wealth").over(w)))
    return out.withColumn("drawdown", F.try_divide(F.col("wealth"), F.col("_peak")) - 1).drop("_peak")


def performance_measures(
    df: DataFrame,
    keys: Sequence[str] | str,
    order: str,
    ret: str = "ret",
    scale: int = 252,
) -> DataFrame:
    """Cumulative and annualised return, maximum drawdown and (non-annualised) Sharpe ratio.

    Annualised return is null when final wealth is negative; Sharpe is null with fewer than two
    returns or a zero deviation. Keys with no non-null return give nulls and ``n_returns = 0``.
    """
    ks = _keys(keys)
    curve = equity_curve(df, ks, order, ret)
    agg = curve.groupBy(*ks).agg(
        F.count(ret).alias("n_returns"),
        F.product(F.lit(1.0) + F.col(ret)).alias("_wealth"),
        F.min(F.when(F.col(ret).isNotNull(), F.col("drawdown"))).alias("_min_dd"),
        F.avg(ret).alias("_mean"),
        F.stddev_samp(ret).alias("_sd"),
    )
    has = F.col("n_returns") > 0
    wealth = F.col("_wealth")
    return agg.select(
        *ks,
        F.col("n_returns").cast("bigint").alias("n_returns"),
        F.when(has, wealth - 1).alias("cumulative"),
        F.when(has & (wealth >= 0), F.pow(wealth, F.try_divide(F.lit(float(scale)), F.col("n_returns"))) - 1).alias("annualised"),
        F.when(has, F.lit(0.0) - F.least(F.col("_min_dd"), F.lit(0.0))).alias("max_drawdown"),
        F.when(F.col("n_returns") >= 2, F.try_divide(F.col("_mean"), F.col("_sd"))).alias("sharpe"),
    )
