"""User functions on the Arrow path: per value, per group, per rolling frame, per column and
one-to-many text functions. Each wraps a pandas function so Spark moves data in batches; use
built-in expressions instead whenever one exists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.operators.series import frame


def _as_aggregate(fn: Callable[[pd.Series], float]):
    """Wrap ``fn`` with the Series-to-scalar signature Spark recognises as an aggregate."""

    def aggregate(values: pd.Series) -> float:
        return float(fn(values))

    return aggregate


def map_values(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], return_type: str, out: str) -> DataFrame:
    """Apply a vectorised function to one column, a batch at a time."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(F.col(col)))


def aggregate_groups(df: DataFrame, keys: Sequence[str], col: str, fn: Callable[[pd.Series], float], out: str) -> DataFrame:
    """A custom aggregate per group (a grouped-aggregate pandas UDF; Spark partially sorts and
    groups, then hands each group's column to ``fn``)."""
    udf = F.pandas_udf(_as_aggregate(fn), "double")
    return df.groupBy(*keys).agg(udf(F.col(col)).alias(out))


def rolling_apply(
    df: DataFrame, keys: Sequence[str], order: str, col: str, n: int, fn: Callable[[pd.Series], float], out: str
) -> DataFrame:
    """A custom function over the current row and the ``n - 1`` before it; null until the frame
    holds ``n`` non-null values."""
    udf = F.pandas_udf(_as_aggregate(fn), "double")
    w = frame(keys, order, n)
    return df.withColumn(out, F.when(F.count(col).over(w) == n, udf(F.col(col)).over(w)))


def apply_columns(df: DataFrame, cols: Sequence[str], fn: Callable[[F.Column], F.Column]) -> DataFrame:
    """The same column expression on each listed column."""
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def tokenize_with(df: DataFrame, doc: str, text: str, fn: Callable[[str], list[str]], out: str = "token") -> DataFrame:
    """A pluggable one-to-many text function: ``fn`` maps one text to its tokens, applied per
    Arrow batch, then the token arrays are exploded to rows."""

    def batch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [] if t is None else list(fn(t)))

    udf = F.pandas_udf(batch, "array<string>")
    return df.select(doc, F.explode(udf(F.col(text))).alias(out))
