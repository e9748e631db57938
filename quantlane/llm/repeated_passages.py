"""Passages that occur more than once in a corpus, exact to the byte.

Every window of ``width`` bytes is tied to an anchor: the position with the smallest hash among its
short byte strings. Equal windows have their anchor at the same place, so only windows around equal
anchors can be equal. Neighbouring windows mostly share an anchor and form a run, and a run that
occurs again as a whole settles all its windows at once. Only runs that share their anchor's
surroundings but differ further out are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlane.llm.bitmaps import bitmap_of, flag
from quantlane.llm.frames import free_name, map_columns
from quantlane.session import cut_lineage, work_dir

GRAM = 32
PLACE_BITS = 28  # an anchor's place is kept in the low bits beside its hash; texts may have 256 MB
# Odd bases of the two polynomial hashes modulo 2^64.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class _Powers:
    """Powers of a base and of its inverse, grown to the longest text seen."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size, b, np.uint64))])
                for b in (self.base, self.inverse)
            )


_POWERS = [_Powers(b) for b in BASES]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class PassageHashes:
    """Hashes of any byte ranges of one text, from running sums."""

    def __init__(self, data: bytes):
        self.size = len(data)
        values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self._sums = []
        for powers in _POWERS:
            powers.upto(self.size + 1)
            self._sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers.up[: self.size])]))

    def ranges(self, start: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
        sums = self._sums[which]
        return _mix((sums[end] - sums[start]) * _POWERS[which].down[start] + (end - start).astype(np.uint64))


def window_runs(hashes: PassageHashes, width: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts: first, last, the hash of what all of them share, that of all they cover.

    An anchor's windows are split where they reach further to its left than to its right, so that
    those of one run share about half a window.
    """
    n, grams = hashes.size, width - GRAM + 1
    if n < width:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    at = np.arange(n - GRAM + 1)
    order = (hashes.ranges(at, at + GRAM, 0) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | at.astype(np.uint64)
    blocks = np.full(-(-len(order) // grams) * grams, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(order)] = order
    blocks = blocks.reshape(-1, grams)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n - width + 1)
    least = np.minimum(after[starts], before[starts + grams - 1])
    anchor = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)

    reach = (width - GRAM) // 2
    left = anchor - starts >= reach
    change = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(left) != 0)) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change - 1, [len(starts) - 1]])
    a, side = anchor[first], left[first]
    near = hashes.ranges(np.where(side, a - reach, a), np.where(side, a + GRAM, a + width - reach + 1), 0)
    return first, last, near ^ side.astype(np.uint64), hashes.ranges(first, last + width, 1) ^ (a - first).astype(np.uint64)


def _runs(rows: DataFrame, width: int) -> DataFrame:
    """All runs of all texts: ``row``, ``first``, ``last``, ``near`` and ``span``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_runs(PassageHashes((t or "").encode()), width) for t in batch.column(1).to_pylist()]
            if not found:
                continue
            source = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [pa.array(np.concatenate([f[i] for f in found]).view(np.int64)) for i in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source)), *columns], names=["row", "first", "last", "near", "span"]
            )

    return rows.mapInArrow(find, "row bigint, first bigint, last bigint, near bigint, span bigint")


def _repeated_windows(rows: DataFrame, open_runs: DataFrame, width: int) -> DataFrame:
    """For each span of ``open_runs``: which of its windows (from 0) another span has as well."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column(0), batch.column(1)):
                hashes = PassageHashes(text.as_py().encode())
                runs = runs.as_py()
                size = np.array([r["last"] - r["first"] + 1 for r in runs])
                first = np.repeat([r["first"] for r in runs], size)
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.array([r["span"] for r in runs], np.int64), size)),
                        pa.array(step.astype(np.int32)),
                        pa.array(hashes.ranges(first + step, first + step + width, 1).view(np.int64)),
                    ],
                    names=["span", "step", "window"],
                )

    # One example of each span is enough, since equal spans have equal windows.
    example = open_runs.groupBy("near", "span").agg(F.min(F.struct("row", "first", "last")).alias("r"))
    wanted = example.groupBy(F.col("r.row").alias("row")).agg(
        F.collect_list(F.struct("r.first", "r.last", "span")).alias("runs")
    )
    wanted = cut_lineage(wanted)
    texts = flag(rows, bitmap_of(wanted, F.col("row")), "__wanted", F.col("row")).filter("__wanted")
    windows = texts.join(wanted, "row").select("text", "runs").mapInArrow(spread, "span bigint, step int, window bigint")
    shared = F.min("span").over(Window.partitionBy("window")) != F.max("span").over(Window.partitionBy("window"))
    hits = windows.withColumn("shared", shared).filter("shared")
    return hits.groupBy("span").agg(F.collect_set("step").alias("steps"))


def drop_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes; strings don't cross texts, may overlap, and are judged on the input. All
    occurrences go, the first one too. Returns all rows and columns of ``df`` with ``kept`` (the
    remaining bytes, joined), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (removed runs).

    A null text counts as empty. Ids may be null or repeat. ``width`` must be more than 64.
    """
    row = free_name("row_key", df.columns)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = df.withColumn(row, F.xxhash64(F.col(id_col), text))
    rows = keyed.select(F.col(row).alias("row"), text.alias("text"))

    # Written as Parquet, which takes half the room of a checkpoint.
    path = work_dir(df.sparkSession, "window-runs")
    _runs(rows, width).write.parquet(path)
    runs = df.sparkSession.read.parquet(path)
    groups = runs.groupBy("near").agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("a"), F.max("span").alias("b"))
    groups = cut_lineage(groups.filter("n > 1").select("near", (F.col("a") == F.col("b")).alias("same")))
    shared = flag(runs, bitmap_of(groups, F.col("near")), "__shared", F.col("near")).filter("__shared").drop("__shared")
    candidates = cut_lineage(shared.join(groups, "near"))

    open_runs = candidates.filter("not same")
    copies = open_runs.groupBy("span").agg((F.count(F.lit(1)) > 1).alias("copied"))
    steps = _repeated_windows(rows, open_runs, width)
    verdicts = cut_lineage(copies.join(steps, "span", "left").filter("copied or steps is not null"))
    whole = F.array(F.struct("first", (F.col("last") + width).alias("end")))
    some = F.transform("steps", lambda s: F.struct((F.col("first") + s).alias("first"), (F.col("first") + s + width).alias("end")))
    covered = candidates.filter("same").select("row", whole.alias("parts")).unionByName(
        open_runs.join(verdicts, "span").select("row", F.when(F.col("copied"), whole).otherwise(some).alias("parts"))
    )
    parts = free_name("parts", df.columns)
    covered = covered.groupBy(F.col("row").alias("__row")).agg(F.flatten(F.collect_list("parts")).alias(parts))

    def make():
        def cut(texts: list[str | None], parts: list[list[dict] | None]):
            out: tuple[list, list, list, list] = ([], [], [], [])
            for text, found in zip(texts, parts):
                data = (text or "").encode()
                kept, at, spans = [], 0, 0
                end = -1
                for first, last in sorted((p["first"], p["end"]) for p in found or []):
                    if first > end:
                        kept.append(data[at:first])
                        spans += 1
                    end = max(end, last)
                    at = end
                left = b"".join([*kept, data[at:]])
                for values, v in zip(out, (left, len(data), len(data) - len(left), spans)):
                    values.append(v)
            return out

        return cut

    # Texts without a repeat are left where they are; only the others meet their parts in a join.
    covered = cut_lineage(covered)
    met = free_name("met", df.columns)
    keyed = flag(keyed, bitmap_of(covered, F.col("__row")), met, F.col(row))
    kind = covered.schema[parts].dataType
    clean = keyed.filter(~F.col(met)).withColumn(parts, F.lit(None).cast(kind))
    joined = keyed.filter(met).join(covered, F.col(row) == F.col("__row"), "left").drop("__row")
    both = joined.unionByName(clean).drop(row, met)
    added = "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return map_columns(both, [text_col, parts], added, make).drop(parts)
