"""Repeated lines across documents, found with two Bloom filters.

Every task notes the lines of its documents in two filters: lines seen once, and lines seen again.
Merged, the second filter holds every line that occurs in several documents and a few that don't.
Only those suspects are shuffled, which settles exactly which lines repeat and who had them first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.llm.frames import free_name, map_columns
from quantlane.session import cut_lineage

WHITE = b" \t\n\x0b\x0c\r"
HASHES = 4
CHUNK = 1 << 16
# One filter takes 8 KB to 64 MB. A larger corpus fills the largest one more, so that more lines
# are shuffled for the exact check; the result is the same.
MIN_BITS, MAX_BITS = 1 << 16, 1 << 29
BYTES_PER_BIT = 16


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What makes two lines equal: stripped of ASCII white space, A-Z lower-cased.

    None when it has fewer than ``min_chars`` code points; such lines never count as repeats.
    """
    key = line.strip(WHITE).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and not key.isascii() and len(key.decode()) < min_chars):
        return None
    return key


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    found = {line_key(x, min_chars) for x in (text or "").encode().split(b"\n")}
    found.discard(None)
    return found


def _spots(keys: list[bytes], bits: int) -> np.ndarray:
    """A row of ``HASHES`` bit positions for each key."""
    h = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return (h[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) & np.uint64(bits - 1)


def _has(filter_: np.ndarray, spots: np.ndarray) -> np.ndarray:
    return ((filter_[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _put(filter_: np.ndarray, spots: np.ndarray) -> None:
    flat = spots.ravel()
    np.bitwise_or.at(filter_, flat >> np.uint64(3), np.uint8(1) << (flat & np.uint64(7)).astype(np.uint8))


def _filter_of_repeats(rows: DataFrame, bits: int, min_chars: int) -> bytes:
    """The merged twice-seen filter over all documents: ``bits / 8`` bytes."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for text in batch.column(1).to_pylist():
                if keys := list(_keys(text, min_chars)):
                    spots = _spots(keys, bits)
                    _put(twice, spots[_has(once, spots)])
                    _put(once, spots)
        for at in range(0, len(once), CHUNK):
            part = once[at : at + CHUNK]
            if part.any():
                yield pa.RecordBatch.from_pydict(
                    {"chunk": pa.array([at], pa.int64()), "once": [part.tobytes()], "twice": [twice[at : at + CHUNK].tobytes()]}
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, a, b in zip(*[c.to_pylist() for c in batch.columns]):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                if at in once:
                    twice[at] |= b | (once[at] & a)
                    once[at] |= a
                else:
                    once[at], twice[at] = a.copy(), b.copy()
        for at, bits_ in twice.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([at], pa.int64()), "twice": [bits_.tobytes()]})

    parts = rows.mapInArrow(note, "chunk bigint, once binary, twice binary").repartition("chunk")
    whole = np.zeros(bits // 8, np.uint8)
    for row in parts.mapInArrow(merge, "chunk bigint, twice binary").collect():
        whole[row["chunk"] : row["chunk"] + len(row["twice"])] = np.frombuffer(row["twice"], np.uint8)
    return whole.tobytes()


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Drop lines that an earlier document has, whole texts at a time.

    A line found in at least two documents stays only in the one with the smallest id, there with
    all its repeats. Returns all rows and columns of ``df`` with the new text, and ``n_lines``
    (before) and ``n_dropped``.

    A null text counts as one empty line and comes back empty. Rows without an id are no document:
    they keep all lines. Rows that share an id are one document.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, 1 << (size // BYTES_PER_BIT).bit_length()))
    repeats = df.sparkSession.sparkContext.broadcast(_filter_of_repeats(rows, bits, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.frombuffer(repeats.value, np.uint8)
        for batch in batches:
            source, found = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                if keys := list(_keys(text, min_chars)):
                    hits = np.flatnonzero(_has(seen, _spots(keys, bits)))
                    source += [i] * len(hits)
                    found += [_digest(keys[k]) for k in hits]
            ids = batch.column(0).take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], names=["id", "line"])

    id_type = rows.schema["id"].dataType.simpleString()
    lines = cut_lineage(rows.mapInArrow(suspects, f"id {id_type}, line binary"))
    owners = lines.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    # Written out, so that the join shuffles both sides itself and can split a common line.
    owners = cut_lineage(owners)
    gone, of = free_name("gone", df.columns), free_name("gone_from", df.columns)
    later = lines.join(owners, "line").filter("id > first").groupBy(F.col("id").alias(of))
    later = later.agg(F.collect_set("line").alias(gone))

    def make():
        def clean(texts: list[str | None], gone: list[list[bytes] | None]):
            out: tuple[list, list, list] = ([], [], [])
            for text, lost in zip(texts, gone):
                text = text or ""
                n = text.count("\n") + 1
                kept = text
                if lost:
                    lost = set(lost)
                    left = [x for x in text.encode().split(b"\n") if (k := line_key(x, min_chars)) is None or _digest(k) not in lost]
                    kept, dropped = b"\n".join(left).decode(), n - len(left)
                else:
                    dropped = 0
                for values, v in zip(out, (kept, n, dropped)):
                    values.append(v)
            return out

        return clean

    joined = df.join(later, df[id_col] == later[of], "left").drop(of)
    cleaned = map_columns(joined, [text_col, gone], f"`{text_col}` string, n_lines bigint, n_dropped bigint", make)
    order = [c for c in df.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(*order, "n_lines", "n_dropped")


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()
