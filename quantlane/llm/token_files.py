"""Token ids as Parquet list columns, in document order, for selective reads.

Token ids repeat, so their column is dictionary-encoded; ids and counts of documents rise or are
small, so theirs are delta-encoded. Row groups and pages are kept small enough that the page index
lets a reader fetch some documents, or the counts alone, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlane.llm.token_ids import batches_of, encoder

LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}


def write_token_files(
    df: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize whole texts and write them to ``path`` in ascending id order.

    Columns: ``shard`` and ``place`` (a row's file number and its row number there, from 0),
    ``doc_id``, ``n_tokens`` and ``ids``, the ids of the text and ``end_id``. ``tokenizer`` is the
    content of a tokenizer file. Null texts count as empty; rows without an id come first; rows
    that repeat an id stay next to each other. The folder must not exist yet.
    """
    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, place = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in batches_of(texts):
                ids = [x + end for x in encode(texts[a:b])]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                n = b - a
                columns = [
                    pa.array(np.full(n, shard, dtype=np.int32)), pa.array(np.arange(place, place + n)),
                    batch.column(0).slice(a, n), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends), values),
                ]
                place += n
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "place", "doc_id", "n_tokens", "ids"])

    schema = f"shard int, place bigint, doc_id {id_type}, n_tokens bigint, ids array<int>"
    ordered.mapInArrow(run, schema).write.options(**LAYOUT).parquet(path)


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it in file order; the checksum is over the
    ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in files.schema if f.name != "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in zip(ends[:-1], ends[1:])]
            rest = [c for n, c in zip(batch.schema.names, batch.columns) if n != "ids"]
            names = [n for n in batch.schema.names if n != "ids"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(sums, pa.int64())], names=[*names, "ids_crc32"])

    checked = files.mapInArrow(run, f"{kinds}, ids_crc32 bigint")
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row for each file.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    running = checked.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return running.join(first, "shard").select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
