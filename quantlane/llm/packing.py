"""Harmonic packing of tokenized documents into training sequences.

With capacity ``C``, a piece of more than ``C / (k + 1)`` and at most ``C / k`` tokens belongs to
class ``k``, and a sequence of that class takes exactly ``k`` pieces. So a piece's sequence follows
from its number within its class alone: workers number their own pieces, a small table of counts
gives each worker its first number, and no worker waits for another's bins.

Documents may be cut. A document longer than a sequence fills whole sequences first; of the rest,
a piece that fits a class exactly is cut off whenever keeping it whole would waste too much room.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlane.llm.token_ids import batches_of, encoder
from quantlane.session import cut_lineage

CAPACITY = 2048


def cut_lengths(tokens: int, capacity: int = CAPACITY, waste: float = 0.01) -> list[int]:
    """Lengths of the pieces of a document, in order. Each wastes at most ``waste`` of its place."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        place = capacity // k
        piece = rest if place - rest <= waste * place or place - rest <= 1 else capacity // (k + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


def document_pieces(
    df: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut them into pieces.

    ``tokenizer`` is the content of a tokenizer file. Returns ``id_col``, ``start``, ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``per_sequence`` (the class), and
    ``worker`` and ``number``, which count the pieces of a class within a task. A null text
    counts as empty and gives one piece, the end id.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "per_sequence", "worker", "number"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, worker, numbers = encoder(tokenizer).encode, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in batches_of(texts):
                source, out = [], {k: [] for k in names[1:]}
                for row, ids in enumerate(encode(texts[a:b]), a):
                    ids += end
                    start = 0
                    for length in cut_lengths(len(ids) // 4, capacity):
                        k = capacity // length
                        source.append(row)
                        piece = (start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, k, worker, numbers[k])
                        for values, v in zip(out.values(), piece):
                            values.append(v)
                        numbers[k] += 1
                        start += length
                made = [pa.array(v, type=t) for v, t in zip(out.values(), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source, pa.int64())), *made], names=names)

    schema = f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, per_sequence int, worker int, number bigint"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``pieces`` must be materialised (its worker numbers have to stay as they are). All its other
    columns are kept. The last, unfilled sequence of each class is dissolved: those pieces, fewer
    than ``k`` for each class and so bounded by the capacity alone, are packed first-fit.
    """
    by_worker = pieces.groupBy("per_sequence", "worker").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("per_sequence").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("per_sequence")
    first = by_worker.select(
        "per_sequence", "worker",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
        F.floor(F.sum("n").over(whole) / F.col("per_sequence")).alias("full"),
    )
    first = cut_lineage(first)
    # One row for each class: about twice the square root of the capacity.
    before = Window.orderBy("per_sequence").rowsBetween(Window.unboundedPreceding, -1)
    classes = first.select("per_sequence", "full").distinct().select(
        "per_sequence", F.coalesce(F.sum("full").over(before), F.lit(0)).alias("base")
    )
    numbered = pieces.join(first, ["per_sequence", "worker"]).join(F.broadcast(classes), "per_sequence")
    rank = F.col("first") + F.col("number")
    numbered = numbered.withColumns({
        "bin": F.floor(rank / F.col("per_sequence")), "slot": F.pmod(rank, F.col("per_sequence").cast("bigint")),
    })
    kept = [c for c in pieces.columns if c not in ("per_sequence", "worker", "number")]
    filled = numbered.filter("bin < full").select(*kept, (F.col("base") + F.col("bin")).alias("sequence_id"), "slot")

    used = first.select("per_sequence", "full").distinct().agg(F.sum("full").alias("used"))
    open_ = numbered.filter("bin >= full").select("per_sequence", "slot", "length")
    seats = open_.groupBy().applyInPandas(_first_fit(capacity), "per_sequence int, slot bigint, bin_no bigint, seat bigint")
    seats = seats.crossJoin(F.broadcast(used)).select(
        "per_sequence", "slot", (F.col("used") + F.col("bin_no")).alias("sequence_id"), "seat"
    )
    rest = numbered.filter("bin >= full").join(F.broadcast(seats), ["per_sequence", "slot"])
    rest = rest.select(*kept, "sequence_id", F.col("seat").alias("slot"))

    order = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = filled.unionByName(rest)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0))).drop("slot")


def _first_fit(capacity: int):
    def fit(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "per_sequence", "slot"], ascending=[False, True, True])
        room: list[int] = []
        taken: list[int] = []
        bins, seats = [], []
        for length in pieces["length"]:
            at = next((i for i, r in enumerate(room) if r >= length), len(room))
            if at == len(room):
                room.append(capacity)
                taken.append(0)
            bins.append(at)
            seats.append(taken[at])
            room[at] -= length
            taken[at] += 1
        return pieces[["per_sequence", "slot"]].assign(bin_no=bins, seat=seats)

    return fit


def pack_documents(df: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, **columns: str) -> DataFrame:
    """Packed training sequences with their token ids: ``document_pieces``, then ``place_pieces``.

    One row for each piece. An empty table gives an empty result.
    """
    return place_pieces(cut_lineage(document_pieces(df, tokenizer, end_id, capacity=capacity, **columns)), capacity)
