"""Tables stored by day, into which deliveries are merged.

A merge reads the days that a delivery touches, and no others, and replaces them. What a day holds
depends only on the distinct rows delivered for it, so any order or split of the deliveries gives the
same tables, and a delivery that comes again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.functions.columns import utc_date
from quantlane.session import cut_lineage
from quantlane.sources.files import write_partitioned

NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def days_of(rows: DataFrame) -> set[dt.date | None]:
    """The values of ``day``: as many as there are calendar days at most."""
    return {r.day for r in rows.select("day").distinct().collect()}


def _folder(day: dt.date | None) -> str:
    return f"day={day or NO_DAY}"


def stored_days(spark: SparkSession, path: str, days: set[dt.date | None]) -> set[dt.date | None]:
    """Those of ``days`` that a table has a folder for, from one listing of the table."""
    if not path_exists(spark, path):
        return set()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = {f.getPath().getName() for f in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)}
    return {d for d in days if _folder(d) in found}


def read_days(spark: SparkSession, path: str, days: set[dt.date | None], schema: str) -> DataFrame:
    """Rows of some days of a stored table, with their ``day``. Folders of other days aren't even listed."""
    folders = [f"{path}/{_folder(d)}" for d in stored_days(spark, path, days)]
    if not folders:
        return spark.createDataFrame([], f"{schema}, day date")
    return spark.read.schema(f"{schema}, day date").option("basePath", path).parquet(*folders)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table without its ``day``; empty if no row was ever stored."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, day date").parquet(path).drop("day")


def replace_days(rows: DataFrame, path: str, time: str = "time", within: Sequence[str] = ()) -> None:
    """Store ``rows`` by their ``day``, replacing these days only, or these parts of them: ``within`` names
    the columns that tell a day's parts apart.

    Rows are dealt by ``time``: a large day is written by several tasks, small ones share a task.
    """
    # A fixed number, as Spark would merge small partitions and leave one task to write thousands of files.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(tasks, "day", time).sortWithinPartitions("day", time)
    write_partitioned(dealt, path, ["day", *within])


def merge_days(
    rows: DataFrame,
    folder: str,
    tables: Mapping[str, str],
    place: Callable[[DataFrame], DataFrame],
    time: str = "time",
) -> None:
    """Merge a delivery into the ``tables`` (names with their schemas) below ``folder``.

    ``place`` gets all distinct rows of the touched days, those stored before included, and adds
    ``table``, the name of the one that each row belongs to. It may add further columns that the
    tables' schemas name. Days are UTC dates of ``time``; rows without a time share one folder.

    Tables are written in the order given. A row may leave a later table for an earlier one; after a
    stop between the two it is in both, and the next merge of its day settles that.
    """
    spark = rows.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    every = rows.withColumn("day", utc_date(time))
    days = days_of(every)
    for name in tables:
        every = every.unionByName(read_days(spark, f"{folder}/{name}", days, schema))
    placed = cut_lineage(place(every.dropDuplicates()))
    for name, columns in tables.items():
        path = f"{folder}/{name}"
        before = stored_days(spark, path, days)
        mine = placed.filter(F.col("table") == name).select(*spark.createDataFrame([], columns).columns, "day")
        replace_days(mine, path, time)
        for day in before - days_of(mine):
            # Replacing days leaves those alone for which there is no row any more.
            mine.limit(0).drop("day").write.mode("overwrite").parquet(f"{path}/{_folder(day)}")
