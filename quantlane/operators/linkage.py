"""Fuzzy entity resolution: Jaro-Winkler pairs of distinct names and one-hop canonical ids.

All pairs are found without comparing every name with every other. A common beginning of ``k`` characters
(4 at most) lifts a Jaro similarity ``J`` to ``J + 0.1 k (1 - J)``. So names that begin alike for exactly
``k`` characters need ``J >= (t - 0.1 k) / (1 - 0.1 k)``: the less they share there, the more elsewhere.
As ``J <= (c / |a| + c / |b| + 1) / 3`` for ``c`` characters in common, each name ``x`` of such a pair has
``c >= (3 J - 2) |x|``.

A name therefore gets keys for every ``k``: its first ``k`` characters, with each combination of a few
of its rarest other characters. As many of these are combined, and so many are taken, that two names with
enough characters in common must share a key. Only names that share one are compared.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jaro_winkler(a: str, b: str, prefix_weight: float = 0.1, max_prefix: int = 4, boost_above: float = 0.7) -> float:
    """Jaro-Winkler similarity on code points (case-sensitive); 0 when either is empty.

    The common-prefix boost applies when the Jaro similarity exceeds ``boost_above``.
    """
    if a == b:
        return 1.0 if a else 0.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    matched_b = [False] * lb
    a_matches = []
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not matched_b[j] and b[j] == ch:
                matched_b[j] = True
                a_matches.append(ch)
                break
    m = len(a_matches)
    if m == 0:
        return 0.0
    b_matches = [b[j] for j in range(lb) if matched_b[j]]
    transpositions = sum(1 for x, y in zip(a_matches, b_matches) if x != y) // 2
    jaro = (m / la + m / lb + (m - transpositions) / m) / 3.0
    if jaro <= boost_above:
        return jaro
    prefix = 0
    for x, y in zip(a[:max_prefix], b[:max_prefix]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * prefix_weight * (1.0 - jaro)


@F.pandas_udf(T.DoubleType())
def jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([jaro_winkler(x, y) for x, y in zip(a, b)], dtype="float64")


# How many rare characters a key holds, by the length of the common beginning. The shorter that is, the
# more names share it, and the more characters are needed to tell them apart.
COMBINED = (3, 2, 2, 1, 1)


def name_keys(name: str, shares: dict[str, float], threshold: float = 0.92, prefix_weight: float = 0.1) -> set[str]:
    """Keys of a name, one of which it shares with every name that is similar enough.

    ``shares`` has the share of names that hold a character; any numbers give the same pairs.
    """
    keys = set()
    for k, combined in enumerate(COMBINED):
        if len(name) < k:
            break
        least = max(3 * (threshold - prefix_weight * k) / (1 - prefix_weight * k) - 2, 0)
        # Common characters needed in all, and by the shortest partner, beside the common beginning.
        need = math.ceil(least * len(name) - 1e-9)
        partner = math.ceil(least * need - 1e-9) - k
        if partner < combined:
            keys.add(f"{k}{name[:k]}")
        if need - k >= combined:
            seen: Counter[str] = Counter()
            tokens = []
            for c in name[k:]:
                seen[c] += 1
                tokens.append((shares.get(c, 0.0) ** seen[c], c, seen[c]))
            rarest = sorted(tokens)[: len(name) - need + combined]
            keys |= {f"{k}{name[:k]} " + "".join(f"{c}{n}" for _, c, n in some) for some in combinations(rarest, combined)}
    return keys


def candidate_pairs(names: DataFrame, threshold: float = 0.92, prefix_weight: float = 0.1) -> DataFrame:
    """Pairs (``id_1`` < ``id_2``) of names that share a key and differ in length no more than similar ones can."""
    holders = names.select(F.explode(F.array_distinct(F.split("name", ""))).alias("c")).groupBy("c").count().collect()
    total = max(names.count(), 1)
    shares = {r.c: r["count"] / total for r in holders}

    @F.pandas_udf("array<string>")
    def keys(column: pd.Series) -> pd.Series:
        return column.map(lambda name: list(name_keys(name, shares, threshold, prefix_weight)))

    keyed = names.select("id", F.length("name").alias("len"), F.explode(keys("name")).alias("key"))
    boost = prefix_weight * (len(COMBINED) - 1)
    ratio = max(3 * (threshold - boost) / (1 - boost) - 2, 0)
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.least("a.len", "b.len") >= ratio * F.greatest("a.len", "b.len") - 1e-9
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & near)
    return met.select(F.col("a.id").alias("id_1"), F.col("b.id").alias("id_2")).distinct()


def similar_pairs(names: DataFrame, threshold: float = 0.92, prefix_weight: float = 0.1) -> DataFrame:
    """Every unordered pair of distinct names with Jaro-Winkler >= threshold, as
    (id_1, id_2, name_1, name_2, score) with id_1 < id_2. Empty names never link."""
    n = names.select("id", "name").filter(F.length("name") > 0)
    named = candidate_pairs(n, threshold, prefix_weight).join(
        n.select(F.col("id").alias("id_1"), F.col("name").alias("name_1")), on="id_1"
    ).join(n.select(F.col("id").alias("id_2"), F.col("name").alias("name_2")), on="id_2")
    scored = named.withColumn("score", jaro_winkler_udf("name_1", "name_2"))
    # Scores are rounded before the threshold so 0.92 computed as 0.9199999... still links.
    return scored.filter(F.round("score", 12) >= threshold).select("id_1", "id_2", "name_1", "name_2", "score")


def canonical_ids(names: DataFrame, pairs: DataFrame, id_col: str = "id") -> DataFrame:
    """Each name takes the smallest id linked to it directly from below, else its own (one hop)."""
    lowest = pairs.groupBy(F.col("id_2").alias(id_col)).agg(F.min("id_1").alias("_link"))
    return names.join(lowest, on=id_col, how="left").withColumn(
        "company_id", F.coalesce(F.col("_link"), F.col(id_col))
    ).drop("_link")
