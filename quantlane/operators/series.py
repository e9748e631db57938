"""Ordered operators over many series at once.

A series table has key columns and an order column unique within each key. Windows are always
partitioned by the keys, so each series is sorted once within its own partition and no window
runs unpartitioned. Frames count rows, not days, and end at the current row. A rolling result
is null until its frame holds ``n`` non-null values (Spark would otherwise answer on partial
frames), which is guarded with ``count(x) over w(n) == n``. Standard deviations divide by n-1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[str]


def _keys(keys: Keys | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def ordered(keys: Keys | str, order: str) -> Window:
    return Window.partitionBy(*_keys(keys)).orderBy(order)


def running(keys: Keys | str, order: str) -> Window:
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def frame(keys: Keys | str, order: str, n: int) -> Window:
    """The current row and the ``n - 1`` rows before it."""
    return ordered(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def full_frame(keys: Keys | str) -> Window:
    return Window.partitionBy(*_keys(keys))


def guard(value: Column, x: Column, w: Window, n: int) -> Column:
    """``value`` where the frame holds ``n`` non-null ``x``, else null."""
    return F.when(F.count(x).over(w) == n, value)


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Rows repeated exactly count once."""
    return df.dropDuplicates()


def first_per_key(df: DataFrame, keys: Keys | str, order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key in the given order."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def forward_fill(df: DataFrame, keys: Keys | str, order: str, cols: Sequence[str], suffix: str = "_filled") -> DataFrame:
    """Carry the last non-null value forward within each series."""
    w = running(keys, order)
    return df.withColumns({f"{c}{suffix}": F.last(c, ignorenulls=True).over(w) for c in cols})


def shift(df: DataFrame, keys: Keys | str, order: str, cols: Sequence[str], n: int = 1, suffix: str = "_lag") -> DataFrame:
    """Values ``n`` rows in the past (a positive ``n`` always looks back; negative looks ahead)."""
    w = ordered(keys, order)
    fn = (lambda c: F.lag(c, n).over(w)) if n >= 0 else (lambda c: F.lead(c, -n).over(w))
    return df.withColumns({f"{c}{suffix}": fn(c) for c in cols})


def simple_return(x: Column, prev: Column) -> Column:
    """``x / prev - 1``; null when either is null or ``prev`` is 0."""
    return F.try_divide(x, prev) - 1


def returns(df: DataFrame, keys: Keys | str, order: str, col: str, out: str = "ret") -> DataFrame:
    """Simple returns against the previous row of the same series (first row null)."""
    w = ordered(keys, order)
    return df.withColumn(out, simple_return(F.col(col), F.lag(col).over(w)))


def difference(df: DataFrame, keys: Keys | str, order: str, cols: Sequence[str], suffix: str = "_diff") -> DataFrame:
    """First difference of every column against the previous row."""
    w = ordered(keys, order)
    return df.withColumns({f"{c}{suffix}": F.col(c) - F.lag(c).over(w) for c in cols})


def safe_ln(x: Column) -> Column:
    return F.when(x > 0, F.ln(x))


def log_difference(df: DataFrame, keys: Keys | str, order: str, col: str, out: str = "log_diff") -> DataFrame:
    """``ln(x) - ln(previous x)``; null when either value is null or not positive."""
    w = ordered(keys, order)
    return df.withColumn(out, safe_ln(F.col(col)) - safe_ln(F.lag(col).over(w)))


def rolling_mean(df: DataFrame, keys: Keys | str, order: str, col: str, n: int = 14, out: str = "mean") -> DataFrame:
    w = frame(keys, order, n)
    return df.withColumn(out, guard(F.avg(col).over(w), F.col(col), w, n))


def rolling_std(df: DataFrame, keys: Keys | str, order: str, col: str, n: int = 14, out: str = "sd") -> DataFrame:
    w = frame(keys, order, n)
    return df.withColumn(out, guard(F.stddev_samp(col).over(w), F.col(col), w, n))


def bands(
    df: DataFrame,
    keys: Keys | str,
    order: str,
    col: str,
    n: int = 14,
    k: float = 1.0,
) -> DataFrame:
    """Moving mean, sample deviation, ``mean +/- k sd`` bands and the z-score of the current row.

    The frame is the current row and the ``n - 1`` before it; all are null until it holds ``n``
    non-null values. The z-score is null when the deviation is 0.
    """
    w = frame(keys, order, n)
    x = F.col(col)
    out = df.withColumns(
        {
            "mean": guard(F.avg(x).over(w), x, w, n),
            "sd": guard(F.stddev_samp(x).over(w), x, w, n),
        }
    )
    return out.withColumns(
        {
            "upper": F.col("mean") + k * F.col("sd"),
            "lower": F.col("mean") - k * F.col("sd"),
            "zscore": F.try_divide(x - F.col("mean"), F.col("sd")),
        }
    )


def rolling_corr(df: DataFrame, keys: Keys | str, order: str, y: str, x: str, n: int = 100, out: str = "corr") -> DataFrame:
    """Moving Pearson correlation; null until ``n`` complete pairs or when a deviation is 0."""
    w = frame(keys, order, n)
    yc, xc = F.col(y), F.col(x)
    sxy, sxx, syy = (F.regr_sxy(yc, xc).over(w), F.regr_sxx(yc, xc).over(w), F.regr_syy(yc, xc).over(w))
    corr = F.try_divide(sxy, F.sqrt(sxx * syy))
    return df.withColumn(out, F.when(F.regr_count(yc, xc).over(w) == n, corr))


def rolling_ols(df: DataFrame, keys: Keys | str, order: str, y: str, x: str, n: int = 14) -> DataFrame:
    """Moving least-squares fit ``y = intercept + slope * x`` over the last ``n`` rows.

    Adds slope, intercept, resid (current y minus that fit at the current x) and resid_z, the
    residual over the sample deviation of the same fit's ``n`` residuals. The residual variance
    comes from the frame's moments: ``(Syy - Sxy^2 / Sxx) / (n - 1)``. All are null until ``n``
    complete rows, and when x is constant.
    """
    w = frame(keys, order, n)
    yc, xc = F.col(y), F.col(x)
    full = F.regr_count(yc, xc).over(w) == n
    sxx = F.regr_sxx(yc, xc).over(w)
    sxy = F.regr_sxy(yc, xc).over(w)
    syy = F.regr_syy(yc, xc).over(w)
    mx = F.regr_avgx(yc, xc).over(w)
    my = F.regr_avgy(yc, xc).over(w)
    out = df.withColumns(
        {
            "_sxx": F.when(full, sxx),
            "_sxy": F.when(full, sxy),
            "_syy": F.when(full, syy),
            "_mx": F.when(full, mx),
            "_my": F.when(full, my),
        }
    )
    slope = F.when(F.col("_sxx") > 0, F.try_divide(F.col("_sxy"), F.col("_sxx")))
    out = out.withColumn("slope", slope).withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    resid = yc - F.col("intercept") - F.col("slope") * xc
    ssr = F.greatest(F.col("_syy") - F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx")), F.lit(0.0))
    sd = F.sqrt(ssr / (n - 1))
    out = out.withColumn("resid", F.when(F.col("slope").isNotNull(), resid))
    out = out.withColumn("resid_z", F.when(sd > 0, F.try_divide(F.col("resid"), sd)))
    return out.drop("_sxx", "_sxy", "_syy", "_mx", "_my")


def row_position(df: DataFrame, keys: Keys | str, order: str, out: str = "pos") -> DataFrame:
    """1-based position of each row within its series."""
    return df.withColumn(out, F.row_number().over(ordered(keys, order)))


def head_rows(df: DataFrame, keys: Keys | str, order: str, n: int = 6) -> DataFrame:
    """The first ``n`` rows of each series."""
    return row_position(df, keys, order, "_pos").filter(F.col("_pos") <= n).drop("_pos")


def tail_rows(df: DataFrame, keys: Keys | str, order: str, n: int = 6) -> DataFrame:
    """The last ``n`` rows of each series."""
    w = Window.partitionBy(*_keys(keys)).orderBy(F.col(order).desc())
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n).drop("_pos")


def slice_rows(df: DataFrame, keys: Keys | str, order: str, first: int, last: int | None = None) -> DataFrame:
    """Rows ``first..last`` (1-based, inclusive) of each series, e.g. to skip warm-up rows."""
    pos = row_position(df, keys, order, "_pos")
    cond = F.col("_pos") >= first
    if last is not None:
        cond = cond & (F.col("_pos") <= last)
    return pos.filter(cond).drop("_pos")


def time_slice(df: DataFrame, col: str, start=None, end=None, closed: str = "left") -> DataFrame:
    """Rows with ``col`` in a range; ``closed`` is 'left' ([start, end)), 'both', 'right' or 'neither'.

    The predicate is a plain range on the column, so it reaches the Parquet scan.
    """
    c = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((c >= F.lit(start)) if closed in ("left", "both") else (c > F.lit(start)))
    if end is not None:
        cond = cond & ((c <= F.lit(end)) if closed in ("right", "both") else (c < F.lit(end)))
    return df.filter(cond)


def expanding_splits(history: DataFrame, targets: DataFrame, keys: Keys | str, t: str = "t") -> DataFrame:
    """For each target period, all earlier rows of its series as the training set.

    ``targets`` has the keys and a ``target_t`` column; the result has every history row with
    ``t < target_t`` tagged by its target.
    """
    ks = _keys(keys)
    return targets.join(history, on=ks, how="inner").filter(F.col(t) < F.col("target_t"))
