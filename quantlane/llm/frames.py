"""Small helpers shared by the corpus operators: column naming, Arrow maps, ASCII lower case."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """One table of a corpus folder, every row and column of it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def free_name(base: str, taken: Iterable[str]) -> str:
    """``base``, with underscores in front until no taken column has that name."""
    used = {c.lower() for c in taken}
    while base.lower() in used:
        base = f"_{base}"
    return base


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` has a fast path for pure ASCII text and gives the same there; other text goes
    through ``translate``, which leaves accented capitals as they are.
    """
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def map_columns(
    df: DataFrame,
    inputs: Sequence[str],
    added: str,
    make: Callable[[], Callable[..., Sequence]],
) -> DataFrame:
    """Append columns that a Python function computes from others, one Arrow batch at a time.

    ``make`` runs once per task and returns a function from the lists of input values to one
    list (or Arrow array) per added column. ``added`` declares the new columns as DDL; a column
    of ``df`` with the same name is replaced. All other columns pass through untouched.
    """
    new = T._parse_datatype_string(added)
    fresh = {f.name.lower() for f in new.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in fresh]
    schema = T.StructType(kept + new.fields)
    passed = [df.columns.index(f.name) for f in kept]
    read = [df.columns.index(c) for c in inputs]
    kinds = [_arrow_type(f.dataType) for f in new.fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            results = compute(*[batch.column(i).to_pylist() for i in read])
            made = [
                r if isinstance(r, pa.Array) else pa.array(r, type=k) for r, k in zip(results, kinds, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in passed] + made, names=names)

    return df.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    simple = {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
        "string": pa.string(), "binary": pa.binary(),
    }
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind.fields])
    return simple[kind.simpleString()]


def drop_ids(df: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose id is not in ``dropped`` (one column); rows without an id stay."""
    gone = dropped.toDF("__gone").distinct()
    return df.join(gone, df[id_col] == gone["__gone"], "left_anti")
