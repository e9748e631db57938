"""Global ranks and running totals without an unpartitioned window.

An ``ORDER BY`` window with no ``PARTITION BY`` sends every row through one task. Here rows are
range-partitioned on (group, order) instead, so a hot group is spread over many tasks; each task
numbers its rows locally after sorting, and a small table of per-partition counts, one row per
(partition, group), gives each partition its offset. The result equals
``row_number() over (partition by group order by order)``.

Spark samples the range bounds anew each time it evaluates such a partitioning. The partitioned rows
are therefore written once to the checkpoint folder, so that rows and offsets agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlane.session import cut_lineage


def _cols(cols: Sequence[str | Column] | str | None) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def global_rank(
    df: DataFrame,
    order: Sequence[str | Column] | str,
    group: Sequence[str] | str | None = None,
    out: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """1-based rank of each row by ``order`` within ``group`` (the whole table when no group).

    ``order`` must be unique within a group for the rank to be deterministic.
    """
    order_cols = _cols(order)
    group_cols = [c for c in _cols(group)]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumns({f"__rk_o{i}": (F.col(c) if isinstance(c, str) else c) for i, c in enumerate(order_cols)})
    okeys = [f"__rk_o{i}" for i in range(len(order_cols))]
    ranged = keyed.repartitionByRange(n, *group_cols, *okeys).sortWithinPartitions(*group_cols, *okeys)
    # After the sort, the generated id increases along each partition in sort order.
    ranged = ranged.withColumns({"__rk_pid": F.spark_partition_id(), "__rk_mid": F.monotonically_increasing_id()})
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("__rk_pid", *group_cols).agg(F.count(F.lit(1)).alias("__rk_cnt"), F.min("__rk_mid").alias("__rk_first"))
    before = Window.partitionBy(*group_cols).orderBy("__rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__rk_off", F.coalesce(F.sum("__rk_cnt").over(before), F.lit(0))).drop("__rk_cnt")
    # Groups may be null, so they are matched null-safely.
    offsets = offsets.select(
        F.col("__rk_pid").alias("__rk_opid"), *[F.col(g).alias(f"__rk_g{i}") for i, g in enumerate(group_cols)], "__rk_off", "__rk_first"
    )
    cond = F.col("__rk_pid") == F.col("__rk_opid")
    for i, g in enumerate(group_cols):
        cond = cond & F.col(g).eqNullSafe(F.col(f"__rk_g{i}"))
    joined = ranged.join(offsets, cond, how="inner").drop("__rk_opid")
    ranked = joined.withColumn(out, (F.col("__rk_off") + F.col("__rk_mid") - F.col("__rk_first") + 1).cast("bigint"))
    return ranked.drop("__rk_pid", "__rk_mid", "__rk_off", "__rk_first", *okeys, *[f"__rk_g{i}" for i in range(len(group_cols))])


def group_sizes(df: DataFrame, group: Sequence[str] | str | None, out: str = "group_size") -> DataFrame:
    """Attach the row count of each group (an aggregate joined back, not a window)."""
    gcols = _cols(group)
    if not gcols:
        total = df.agg(F.count(F.lit(1)).alias(out))
        return df.join(F.broadcast(total), how="cross")
    sizes = df.groupBy(*gcols).agg(F.count(F.lit(1)).alias(out))
    sizes = sizes.select(*[F.col(g).alias(f"__rk_s{i}") for i, g in enumerate(gcols)], out)
    cond = None
    for i, g in enumerate(gcols):
        c = F.col(g).eqNullSafe(F.col(f"__rk_s{i}"))
        cond = c if cond is None else cond & c
    return df.join(sizes, cond, how="inner").drop(*[f"__rk_s{i}" for i in range(len(gcols))])


def global_running_sum(
    df: DataFrame,
    order: str,
    value: str,
    out: str = "cum",
    num_partitions: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` in ``order`` over the whole table (``order`` unique).

    Range partitions are summed locally; each adds the totals of the partitions before it, from
    a table with one row per partition.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, order).withColumn("__rk_pid", F.spark_partition_id()))
    local = Window.partitionBy("__rk_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("__rk_local", F.sum(value).over(local))
    totals = ranged.groupBy("__rk_pid").agg(F.sum(value).alias("__rk_tot"))
    before = Window.orderBy("__rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__rk_off", F.coalesce(F.sum("__rk_tot").over(before), F.lit(0))).drop("__rk_tot")
    out_df = ranged.join(F.broadcast(offsets), on="__rk_pid", how="inner")
    return out_df.withColumn(out, F.col("__rk_off") + F.col("__rk_local")).drop("__rk_pid", "__rk_local", "__rk_off")
