"""Benchmark passages in documents, found by exact pieces and verified by edit distance.

An item that occurs with at most ``e`` edits keeps at least one of its ``e + 1`` pieces intact. All
pieces of all items are searched at once; where one occurs, the text around it is compared with
the whole item by Myers' bit-parallel algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.llm.frames import drop_ids

# Edits allowed for each hundred characters of an item.
EDITS_PER_HUNDRED = 5
# Shorter items have to occur as whole words and without edits, or they would be found everywhere.
MIN_EDITED_CHARS = 25
# Items searched in one pass over the documents; a larger benchmark takes several passes.
CHARS_PER_PASS = 4_000_000

_WORDS = re.compile(r"\w+")


def normalize(text: str | None) -> str:
    """Lower-cased words joined by single spaces: case, signs and layout don't count as edits."""
    return " ".join(_WORDS.findall((text or "").lower()))


def edit_distance_within(pattern: str, text: str, most: int) -> int | None:
    """Fewest edits that turn ``pattern`` into some part of ``text``; None above ``most``."""
    if pattern in text:
        return 0
    where: dict[str, int] = {}
    for i, ch in enumerate(pattern):
        where[ch] = where.get(ch, 0) | (1 << i)
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = score
    for ch in text:
        eq = where.get(ch, 0)
        flat = eq | down
        carry = (((eq & up) + up) ^ up) | eq
        plus = down | (full & ~(carry | up))
        minus = up & carry
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
            best = min(best, score)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up = minus | (full & ~(flat | plus))
        down = plus & flat
    return best if best <= most else None


class ItemSearch:
    """Searches texts for a block of benchmark items, given as normalized text."""

    def __init__(self, items: list[str]):
        self._items, self._edits = [], []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, item in enumerate(items):
            short = len(item) < MIN_EDITED_CHARS
            self._edits.append(0 if short else len(item) * EDITS_PER_HUNDRED // 100)
            item = f" {item} " if short else item
            self._items.append(item)
            n = self._edits[k] + 1
            cuts = [len(item) * i // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(item[a:b], []).append((k, a))
        self._automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self._automaton.add_word(piece, (len(piece), uses))
        if pieces:
            self._automaton.make_automaton()
        self._empty = not pieces

    def find(self, text: str) -> dict[int, int]:
        """Items found in a normalized text, each with its smallest distance."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        if self._empty:
            return found
        text = f" {text} "
        for end, (length, uses) in self._automaton.iter(text):
            for k, at in uses:
                start = end + 1 - length - at
                if found.get(k) == 0 or (k, start) in tried:
                    continue
                tried.add((k, start))
                item, e = self._items[k], self._edits[k]
                near = text[max(0, start - e) : max(0, start + len(item) + e)]
                distance = edit_distance_within(item, near, e)
                if distance is not None:
                    found[k] = min(distance, found.get(k, distance))
        return found


def benchmark_matches(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains: ids and ``distance``.

    Whole texts are searched. ``distance`` counts edited characters after normalization, at most 5
    for each hundred of the item, and none if that has fewer than 25. Such a short item is found where
    it stands as whole words. Items without a word are in no document, and null texts contain nothing. Repeated rows of either table give repeated pairs only once.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("words")).distinct()
    item_type = items.schema["item"].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, distance int"

    def search(block: list[tuple]) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, texts = zip(*shared.value)
            finder = ItemSearch(list(texts))
            for batch in batches:
                source, found, distances = [], [], []
                for i, text in enumerate(batch.column(1)):
                    for k, distance in finder.find(normalize(text.as_py())).items():
                        source.append(i), found.append(names[k]), distances.append(distance)
                ids = batch.column(0).take(pa.array(source, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(found, kind), pa.array(distances, pa.int32())], names=["id", "item", "distance"]
                )

        return rows.mapInArrow(run, schema)

    kind = pa.string() if item_type == "string" else pa.int32() if item_type == "int" else pa.int64()
    parts, block, size = [], [], 0
    for item in items.toLocalIterator():
        text = normalize(item["words"])
        if not text:
            continue
        block.append((item["item"], text))
        size += len(text)
        if size >= CHARS_PER_PASS:
            parts.append(search(block))
            block, size = [], 0
    if block:
        parts.append(search(block))
    if not parts:
        found = df.sparkSession.createDataFrame([], schema)
    else:
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
    pairs = found.groupBy("id", "item").agg(F.min("distance").alias("distance"))
    return pairs.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "distance")


def without_benchmark(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The rows of ``df`` whose document contains no benchmark item; same columns."""
    return drop_ids(df, benchmark_matches(df, benchmark, id_col, **columns).select(id_col), id_col)
