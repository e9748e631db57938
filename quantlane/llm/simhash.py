"""Near duplicates by SimHash and multi-index hashing.

Two 64-bit fingerprints that differ in at most ``r`` bits differ in at most ``r // 2`` bits in
one of their halves. Each fingerprint is filed under both halves; a lookup tries the few values
within that distance of its own half, and a match counts when the full distance is small enough.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.llm.components import connected_components
from quantlane.llm.fingerprints import fingerprint
from quantlane.llm.frames import drop_ids, map_columns
from quantlane.session import cut_lineage

HALF = 32


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id_col`` and ``bits``, the 64-bit fingerprint of each text (zero when it has no word)."""

    def make():
        return lambda texts: [[fingerprint(t, words) for t in texts]]

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_columns(rows, ["text"], "bits bigint", make).select(F.col("id").alias(id_col), "bits")


def _masks(radius: int) -> list[int]:
    """All 32-bit values with at most ``radius`` bits set."""
    return [sum(1 << i for i in chosen) for r in range(radius + 1) for chosen in combinations(range(HALF), r)]


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes whose ``bits`` differ in 1 to ``max_bits`` places.

    ``distinct`` has one row for each fingerprint: ``node`` and ``bits``. A pair can occur twice.
    """
    low = F.col("bits").bitwiseAND(F.lit((1 << HALF) - 1))
    halves = F.array(
        F.struct(F.lit(0).alias("half"), low.alias("value")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("bits", HALF).alias("value")),
    )
    filed = distinct.select("node", "bits", F.explode(halves).alias("h")).select("node", "bits", "h.half", "h.value")

    # Of two values that differ, only the one with a 0 at the lowest differing bit has to look.
    masks = F.array(*[F.lit(m).cast("bigint") for m in _masks(max_bits // 2)])
    tries = F.filter(masks, lambda m: F.col("value").bitwiseAND(m.bitwiseAND(-m)) == 0)
    probes = filed.select(
        F.col("node").alias("a"),
        F.col("bits").alias("bits_a"),
        "half",
        F.explode(F.transform(tries, lambda m: F.col("value").bitwiseXOR(m))).alias("value"),
    )
    found = probes.join(filed, ["half", "value"])
    distance = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits")))
    return found.filter(distance.between(1, max_bits)).select("a", F.col("node").alias("b"))


def near_duplicate_groups(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row for each row of ``df``: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is
    the smallest id reachable over links, the row's own included. Equal fingerprints are joined
    first, so a group of copies counts once in the search whatever its size.

    Null and empty texts have fingerprint zero and link with each other. Rows without an id take
    the component of their fingerprint, null if no row has an id there.
    """
    marked = cut_lineage(fingerprints(df, id_col, text_col, words))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min(id_col).alias("node")))
    groups = connected_components(close_fingerprints(distinct.filter("node is not null"), max_bits))
    labels = distinct.join(groups, "node", "left").select(
        F.col("bits").alias("class"), F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(labels, F.col("bits") == F.col("class")).select(
        id_col, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``df`` with the smallest id of their near-duplicate group; same columns."""
    groups = near_duplicate_groups(df, id_col, text_col, **options)
    return drop_ids(df, groups.filter(F.col(id_col) != F.col("component_id")).select(id_col), id_col)
