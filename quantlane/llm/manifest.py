"""A Merkle tree over a dataset: one hash for all documents, and a proof for each of them.

Documents hang below their source, sources below the root. At every level a run of ``fanout``
neighbours gets one parent. The run's digests are spread into one column a slot by conditional
aggregates: all columns together hash to the parent, and all but a node's own are its siblings.

The tree is climbed one level at a time, each a sixteenth of the level below, so no source is ever
gathered in one place. Digests are lowercase hexadecimal SHA-256, and parents hash their children's text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.operators.ranking import global_rank
from quantlane.session import cut_lineage


def record_digest(fields: Sequence[str | Column]) -> Column:
    """Digest of one record: ``-`` for each null field, else its length in bytes, ``:`` and its value."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings at every level."""
    return F.aggregate(path, leaf, lambda digest, run: F.sha2(F.concat(run.left, digest, run.right), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, level by level and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda run: F.concat(run.left, run.right)), "")


def _climb(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Every level above ``nodes``, up to the one where each tree has a single node.

    ``nodes`` has ``tree``, ``pos`` (from 0 in each tree), ``width`` (nodes of that tree) and ``node``,
    a struct that begins with ``digest``. A tree that is down to one node keeps it as it is.
    """
    levels = []
    widest = nodes.agg(F.max("width")).first()[0] or 1
    while not levels or widest > 1:
        slots = [F.max(F.when(F.col("pos") % fanout == k, F.col("node"))).alias(f"slot{k}") for k in range(fanout)]
        runs = nodes.groupBy("tree", F.floor(F.col("pos") / fanout).alias("pos"), "width").agg(*slots)
        together = F.concat(*[F.coalesce(F.col(f"slot{k}.digest"), F.lit("")) for k in range(fanout)])
        digest = F.when(F.col("width") > 1, F.sha2(together, 256)).otherwise(F.col("slot0.digest"))
        levels.append(cut_lineage(runs.withColumn("digest", digest)))
        nodes = levels[-1].select("tree", "pos", F.ceil(F.col("width") / fanout).alias("width"), F.struct("digest").alias("node"))
        widest = -(-widest // fanout)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``node`` of every leaf with its ``path`` to the end of the path that ``tops`` has for its tree.

    ``tops`` has ``tree``, ``pos`` (0), ``path`` and columns that all leaves of the tree get.
    """
    below = tops
    for level in reversed(levels):
        more = [c for c in below.columns if c not in ("tree", "pos", "path", "node")]
        above = below.select(F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), "path", *more)
        runs = level.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("pos") == F.col("_pos")))
        digests = [F.coalesce(F.col(f"slot{k}.digest"), F.lit("")) for k in range(fanout)]
        children = F.array(*[
            F.struct(
                (F.col("pos") * fanout + k).alias("pos"),
                F.col(f"slot{k}").alias("node"),
                F.concat(F.lit(""), *digests[:k]).alias("left"),
                F.concat(F.lit(""), *digests[k + 1:]).alias("right"),
            )
            for k in range(fanout)
        ])
        each = runs.select("tree", "width", "path", *more, F.explode(children).alias("c")).filter("c.node is not null")
        own = F.when(F.col("width") > 1, F.array(F.struct("c.left", "c.right"))).otherwise(F.array())
        below = each.select("tree", "c.pos", "c.node", F.concat(own, "path").alias("path"), *more)
    return below


def dataset_manifest(
    docs: DataFrame,
    fields: Sequence[str],
    group: str = "source",
    order: str = "doc_id",
    carry: Sequence[str] = (),
    fanout: int = 16,
) -> DataFrame:
    """``order``, ``carry``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row of ``docs``.

    ``leaf`` is the digest of ``fields``, ``subroot`` that of the row's group and ``root`` that of
    the whole dataset. ``path`` lists, from the leaf to the root, the digests to its left and to its
    right; :func:`fold` gets the root back from it. ``carry`` names further columns to keep.

    Rows without a group form a group of their own, which comes first. Rows without an ``order``
    value come first in their group. Rows that share the value are ordered by digest, so copies of a
    row each have a leaf and a path, and the root doesn't depend on how the rows are stored. A group
    of one row has that leaf as its subroot. An empty table gives no rows. Other columns are ignored.
    """
    node = F.struct(record_digest(fields).alias("digest"), F.col(order).alias("order"), *[F.col(c).alias(f"carry{i}") for i, c in enumerate(carry)])
    leaves = cut_lineage(docs.select(F.col(group).alias("tree"), node.alias("node")))
    leaves = _placed(leaves, [F.col("node.order"), F.col("node.digest")], "tree")
    levels = _climb(leaves, fanout)
    subroots = levels[-1].select(F.lit(0).alias("tree"), F.struct("digest", F.col("tree").alias("name")).alias("node"))
    subroots = _placed(subroots, [F.col("node.name")])
    upper = _climb(subroots, fanout)
    first = F.lit(0).cast("bigint").alias("pos")
    end = F.array().cast("array<struct<left:string,right:string>>").alias("path")
    tops = _descend(upper, upper[-1].select("tree", first, end, F.col("digest").alias("root")), fanout)
    tops = tops.select(F.col("node.name").alias("tree"), first, "path", F.col("node.digest").alias("subroot"), "root")
    found = _descend(levels, tops, fanout)
    return found.select(
        F.col("node.order").alias(order), *[F.col(f"node.carry{i}").alias(c) for i, c in enumerate(carry)],
        F.col("node.digest").alias("leaf"), "subroot", "root", "path",
    )


def _placed(nodes: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """Number the nodes of each tree from 0 in ``order``, and attach how many it has."""
    ranked = global_rank(nodes, order, group, out="pos").withColumn("pos", F.col("pos") - 1)
    widths = ranked.groupBy(F.col("tree").alias("_tree")).agg((F.max("pos") + 1).alias("width"))
    return ranked.join(widths, F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", "pos", "width", "node")
