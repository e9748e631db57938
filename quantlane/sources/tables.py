"""Typed reads of the Parquet tables the jobs consume.

Each table has a declared schema. ``read_table`` checks the file's schema against it on read
(missing columns or changed types fail fast, before any job runs) and returns the declared
columns only, so Parquet column pruning applies to everything downstream.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKET_RETURNS = (
    "returnsClosePrevRaw1 double, returnsOpenPrevRaw1 double, "
    "returnsClosePrevMktres1 double, returnsOpenPrevMktres1 double, "
    "returnsClosePrevRaw10 double, returnsOpenPrevRaw10 double, "
    "returnsClosePrevMktres10 double, returnsOpenPrevMktres10 double, "
    "returnsOpenNextMktres10 double"
)

SCHEMAS: dict[str, str] = {
    "market_bars": (
        "time timestamp, assetCode string, assetName string, volume double, close double, "
        f"open double, {_MARKET_RETURNS}, universe double"
    ),
    "news_items": (
        "time timestamp, sourceTimestamp timestamp, firstCreated timestamp, sourceId string, "
        "headline string, urgency int, takeSequence int, provider string, bodySize int, "
        "wordCount int, assetCodes array<string>, assetName string, relevance double, "
        "sentimentClass int, sentimentNegative double, sentimentNeutral double, "
        "sentimentPositive double, sentimentWordCount int, noveltyCount24H int"
    ),
    "prediction_template": "time timestamp, assetCode string, confidenceValue double",
    "job_adverts": (
        "Id bigint, Title string, FullDescription string, LocationRaw string, "
        "LocationNormalized string, ContractType string, ContractTime string, Company string, "
        "Category string, SalaryRaw string, SalaryNormalized double, SourceName string"
    ),
    "daily_bars": (
        "symbol string, date date, open double, high double, low double, close double, "
        "volume bigint, adjusted double"
    ),
    "symbol_pairs": (
        "pair_id bigint, symbol_1 string, symbol_2 string, formation_start date, "
        "formation_end date, trade_start date"
    ),
    "indicator_values": "system_id bigint, code string, date date, value double",
    "export_months": "series_id string, period string, exports double",
}


def column_names(name: str) -> list[str]:
    """Declared column names of a table, in order (no Spark session needed)."""
    return [field.strip().split(" ", 1)[0] for field in SCHEMAS[name].split(", ")]


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    # Timestamps written without zone information read as TIMESTAMP_NTZ; they are UTC.
    return isinstance(wanted, T.TimestampType) and isinstance(found, T.TimestampNTZType)


def check_schema(df: DataFrame, wanted: T.StructType, name: str = "table") -> DataFrame:
    """Fail when a declared column is missing or typed differently; return declared columns."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))
    cols = []
    for field in wanted.fields:
        c = F.col(field.name)
        if found[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one declared table from ``data_dir`` with a schema check; optionally project."""
    df = check_schema(spark.read.parquet(table_path(data_dir, name)), schema_of(name), name)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_bars(spark: SparkSession, data_dir: str, symbols: Iterable[str] | None = None) -> DataFrame:
    """Daily bars, optionally for some symbols only (the ``isin`` reaches the Parquet scan)."""
    df = read_table(spark, data_dir, "daily_bars")
    if symbols is not None:
        df = df.filter(F.col("symbol").isin(list(symbols)))
    return df


def read_indicators(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str],
    start: str | None = None,
) -> DataFrame:
    """Long indicator rows for some codes from a start date; both filters are pushed down."""
    df = read_table(spark, data_dir, "indicator_values").filter(F.col("code").isin(list(codes)))
    if start is not None:
        df = df.filter(F.col("date") >= F.lit(start).cast("date"))
    return df
