"""Connected components of a large edge list, by alternating star contractions.

Each round rewires every node to the smallest node it can see, first among its larger
neighbours, then among its smaller ones. The rounds needed grow with the logarithm of the
component size, and no component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.session import cut_lineage


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "low")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``edges`` has two columns of node numbers, in any order and with repeats. Edges with a null
    end and loops are ignored, so a node that has no others is absent from the result.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    stars = cut_lineage(stars)
    seen = _checksum(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("m"))
        large = both.join(least, "node").filter("low > node").select(F.col("low").alias("node"), F.col("m").alias("low"))
        # A node's own minimum also has to reach it, or it would lose its last edge.
        large = large.unionByName(least.filter("m < node").select("node", F.col("m").alias("low"))).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(least, "node").filter("low > m").select(F.col("low").alias("node"), F.col("m").alias("low"))
        small = small.unionByName(least.select("node", F.col("m").alias("low"))).distinct()
        stars = cut_lineage(small)
        now = _checksum(stars)
        if now == seen:
            break
        seen = now
    smallest = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).unionByName(smallest)
