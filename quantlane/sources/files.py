"""Text-file sources and the partitioned sinks.

CSV reads never infer across the whole file set on large inputs unless asked: give a schema.
Sinks overwrite only the partitions they write (dynamic partition overwrite), so rewriting a
day replaces that day and leaves the others as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.functions.columns import parse_month


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """A headed CSV; empty fields and 'NA' are missing. Quoted fields may hold commas.

    Without a schema the types are inferred (one extra pass). ``multi_line`` allows line
    breaks inside quoted fields but prevents splitting a file across tasks, so it is off by
    default.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("nullValue", "NA")
    reader = reader.option("multiLine", multi_line)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def read_month_series(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV files of ``Mon-YY,value`` rows; one series per file.

    The series id is the file name. Returns series_id, period (raw text), month (parsed first
    day, null when it does not parse) and value.
    """
    df = spark.read.schema("period string, value double").option("header", False).csv(path)
    df = df.withColumn("series_id", F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", ""))
    return df.select("series_id", "period", parse_month("period").alias("month"), "value")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .option("header", True)
        .save(path)
    )


def _csv_field(c):
    """Quote a text field that holds a comma, a quote or a line break."""
    return F.when(
        c.rlike('[",\\n]'), F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    ).otherwise(c)


def write_dense_csv(dense: DataFrame, path: str, row_col: str, feature_col: str, value_col: str) -> None:
    """Write a dense (row, feature, value) table as a headed CSV with one column per feature.

    Every row must carry every feature. Columns are the features in code-point order, rows are
    in row order. Each line is assembled by one aggregate per row, so the CSV can be thousands
    of columns wide without a wide DataFrame schema.
    """
    d = dense.select(F.col(row_col).alias("_r"), F.col(feature_col).alias("_f"), F.col(value_col).alias("_v"))
    names = d.select("_f").distinct().agg(F.array_sort(F.collect_list("_f")).alias("fs"))
    header = names.select(
        F.concat_ws(",", F.lit(row_col), F.array_join(F.transform("fs", _csv_field), ",")).alias("line"),
        F.lit(0).alias("_k"),
        F.lit(None).cast(d.schema["_r"].dataType).alias("_r"),
    )
    body = d.groupBy("_r").agg(F.array_sort(F.collect_list(F.struct("_f", "_v"))).alias("cells")).select(
        F.concat_ws(
            ",",
            F.col("_r").cast("string"),
            F.array_join(F.transform("cells", lambda c: c["_v"].cast("string")), ","),
        ).alias("line"),
        F.lit(1).alias("_k"),
        "_r",
    )
    out = header.unionByName(body).orderBy("_k", "_r").select("line")
    out.coalesce(1).write.text(path)
