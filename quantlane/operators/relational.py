"""Small relational helpers: column selection, missing values, ids, splits, set operations,
seasonal tables, parameter grids and trial ranking.

All are plain DataFrame expressions; none gathers rows on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.functions.columns import seeded_hash
from quantlane.operators.ranking import global_rank, group_sizes


def select_matching(df: DataFrame, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` plus the columns whose name matches the regular expression."""
    import re

    rx = re.compile(pattern)
    cols = list(keep) + [c for c in df.columns if rx.search(c) and c not in keep]
    return df.select(*cols)


def split_features(df: DataFrame, label: str | None, drop: Sequence[str] = ()) -> DataFrame:
    """Drop identifier columns; the label, when present, stays on the row as ``label``."""
    out = df.drop(*drop)
    if label and label in out.columns:
        out = out.withColumnRenamed(label, "label")
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by name (a mapping) or by position (a list of new names)."""
    if isinstance(mapping, Mapping):
        return df.withColumnsRenamed(dict(mapping))
    return df.toDF(*mapping)


def missing_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with a null (or NaN) in any of ``cols`` (all columns by default)."""
    cond = F.lit(False)
    for c in cols or df.columns:
        dtype = df.schema[c].dataType.simpleString()
        isnan = F.isnan(c) if dtype in ("double", "float") else F.lit(False)
        cond = cond | F.col(c).isNull() | isnan
    return df.filter(cond)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any null or NaN (``na.drop`` treats NaN as missing)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def fill_next_id(df: DataFrame, col: str) -> DataFrame:
    """Give every missing id one shared new id, one above the largest present."""
    top = df.agg((F.coalesce(F.max(col), F.lit(0)) + 1).alias("_next"))
    return df.join(F.broadcast(top), how="cross").withColumn(col, F.coalesce(F.col(col), F.col("_next"))).drop("_next")


def members(df: DataFrame, ids: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.join(ids, on=on, how="left_semi")


def complement(df: DataFrame, ids: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.join(ids, on=on, how="left_anti")


def append(a: DataFrame, b: DataFrame) -> DataFrame:
    """History and new rows end to end, duplicates kept."""
    return a.unionByName(b, allowMissingColumns=True)


def key_universe(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct union of known and new keys."""
    return a.select(key).unionByName(b.select(key)).distinct()


def ordered_split(df: DataFrame, order: Sequence[str], share: float = 0.8, out: str = "set") -> DataFrame:
    """First ``floor(share * n)`` rows by ``order`` train, the rest test (global, distributed rank)."""
    ranked = group_sizes(global_rank(df, list(order), out="_r"), None, "_n")
    cut = F.floor(F.col("_n") * F.lit(share) + F.lit(1e-9))
    return ranked.withColumn(out, F.when(F.col("_r") <= cut, "train").otherwise("test")).drop("_r", "_n")


def stratified_split(df: DataFrame, id_col: str, label: str, share: float = 0.8, seed: int = 42, out: str = "in_sample") -> DataFrame:
    """A holdout flag that keeps class shares: ``round(share * m)`` rows of each class are in."""
    keyed = df.withColumn("_h", seeded_hash(seed, id_col))
    ranked = group_sizes(global_rank(keyed, ["_h", id_col], group=label, out="_r"), label, "_m")
    return ranked.withColumn(out, F.col("_r") <= F.bround(F.col("_m") * F.lit(share), 0)).drop("_h", "_r", "_m")


def seasonal_table(df: DataFrame, keys: Sequence[str], month: str, value: str) -> DataFrame:
    """Year-by-month values: one row per key and year, columns m1..m12 (null where absent)."""
    d = df.withColumn("_year", F.year(month)).withColumn("_m", F.month(month))
    return d.groupBy(*keys, F.col("_year").alias("year")).pivot("_m", list(range(1, 13))).agg(F.first(value)).withColumnsRenamed(
        {str(m): f"m{m}" for m in range(1, 13)}
    )


def parameter_grid(axes: Mapping[str, Sequence[float]], spark) -> DataFrame:
    """Every combination of the axes, numbered 1.. with the first axis varying fastest.

    Built by exploding the row numbers and decoding each axis digit, so no cross join is used.
    """
    names = list(axes)
    sizes = [len(axes[n]) for n in names]
    total = 1
    for s in sizes:
        total *= s
    rows = spark.range(total).withColumnRenamed("id", "_i")
    cols, stride = [], 1
    for n, size in zip(names, sizes):
        digit = (F.col("_i") / stride).cast("long") % size
        values = F.array(*[F.lit(float(v)) for v in axes[n]])
        cols.append(F.element_at(values, (digit + 1).cast("int")).alias(n))
        stride *= size
    return rows.select((F.col("_i") + 1).alias("trial_id"), *cols)


def best_trial(trials: DataFrame, loss: str = "loss", trial: str = "trial_id") -> DataFrame:
    """The trial with the lowest non-null loss, first trial on ties."""
    return trials.filter(F.col(loss).isNotNull()).orderBy(F.col(loss), F.col(trial)).limit(1)


def thin_ranked(trials: DataFrame, loss: str = "loss", trial: str = "trial_id", top: int = 150, step: int = 3) -> DataFrame:
    """Ranks 1, 1 + step, ... below ``top`` of the trials ordered by loss (a top-k report)."""
    ranked = global_rank(trials.filter(F.col(loss).isNotNull()), [loss, trial], out="rank")
    return ranked.filter((F.col("rank") <= top) & (F.pmod(F.col("rank") - 1, F.lit(step)) == 0))


def log_loss(df: DataFrame, probs: str, label_index: Column, eps: float = 1e-15) -> DataFrame:
    """Mean negative log probability of the true class (1-based index), clipped to [eps, 1-eps]."""
    p = F.element_at(F.col(probs), label_index)
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return df.agg(F.avg(-F.ln(clipped)).alias("log_loss"))
