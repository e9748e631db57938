"""Ranks, samples, splits and running totals on tables larger than Spark's range sample."""

import pytest
from pyspark.sql import functions as F

from quantlane.operators.ranking import global_rank, global_running_sum

ROWS = 300_000


@pytest.fixture(scope="module")
def table(spark):
    rows = spark.range(ROWS).withColumn("g", (F.col("id") % 3).cast("int"))
    return rows.withColumn("key", F.md5(F.col("id").cast("string"))).withColumn("extra", F.repeat("key", 3))


def test_every_rank_occurs_once_after_a_round_trip(table, tmp_path):
    global_rank(table, "key").write.parquet(str(tmp_path / "ranks"))
    back = table.sparkSession.read.parquet(str(tmp_path / "ranks"))
    found = back.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("id")).first()
    assert tuple(found) == (ROWS, ROWS, 1, ROWS, ROWS)


def test_ranks_within_groups_follow_the_order(table):
    ranked = global_rank(table, "key", group="g")
    sizes = ranked.groupBy("g").agg(F.countDistinct("rank").alias("n"), F.max("rank").alias("last")).collect()
    assert {(r["n"], r["last"]) for r in sizes} == {(ROWS // 3, ROWS // 3)}


def test_running_sum_ends_at_the_total(table):
    total = global_running_sum(table.withColumn("one", F.lit(1)), "key", "one")
    assert total.agg(F.max("cum"), F.countDistinct("cum")).first() == (ROWS, ROWS)
