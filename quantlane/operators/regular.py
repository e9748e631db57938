"""Regular monthly series from raw delivered rows.

Periods are parsed to month starts, bad and conflicting rows are quarantined with a reason,
exact repeats collapse, and each month gets a period number ``t`` counted in calendar months
from the series' first month, so a gap leaves its ``t`` unused instead of shifting later ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.functions.columns import parse_month


@dataclass
class MonthlyLoad:
    series: DataFrame  # series_id, month, t, value
    quarantine: DataFrame  # the raw columns plus reason
    gaps: DataFrame  # series_id, month: months missing between a series' first and last month


def load_monthly(
    raw: DataFrame,
    key: str = "series_id",
    period: str = "period",
    value: str = "value",
) -> MonthlyLoad:
    parsed = raw.withColumn("month", parse_month(period))
    bad = parsed.filter(F.col("month").isNull() | F.col(value).isNull()).withColumn(
        "reason",
        F.when(F.col("month").isNull(), F.lit("unparseable period")).otherwise(F.lit("missing value")),
    )
    good = parsed.filter(F.col("month").isNotNull() & F.col(value).isNotNull())
    per_month = good.groupBy(key, "month").agg(
        F.count_distinct(value).alias("_values"),
        F.first(value).alias(value),
    )
    conflicted = per_month.filter(F.col("_values") > 1).select(key, "month")
    conflict_rows = good.join(conflicted, on=[key, "month"], how="left_semi").withColumn(
        "reason", F.lit("conflicting values for the month")
    )
    clean = per_month.filter(F.col("_values") == 1).drop("_values")
    first = clean.groupBy(key).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    series = clean.join(first, on=key, how="inner").select(
        key,
        "month",
        (F.months_between("month", "_first").cast("int") + 1).alias("t"),
        value,
    )
    expected = first.select(key, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    gaps = expected.join(clean.select(key, "month"), on=[key, "month"], how="left_anti")
    quarantine = bad.unionByName(conflict_rows)
    return MonthlyLoad(series=series, quarantine=quarantine, gaps=gaps)
