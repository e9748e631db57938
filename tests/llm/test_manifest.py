"""Roots and proofs of a dataset against a tree built in plain Python."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from quantlane.llm.manifest import dataset_manifest, fold, siblings

FIELDS = ["doc_id", "source", "text"]


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests, fanout):
    """Root of a list of digests, and each one's siblings from the lowest level up."""
    paths, spots = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + fanout] for i in range(0, len(digests), fanout)]
        for path, spot in zip(paths, spots):
            run, own = runs[spot // fanout], spot % fanout
            path.append("".join(run[:own] + run[own + 1 :]))
        digests, spots = [h("".join(r)) for r in runs], [s // fanout for s in spots]
    return digests[0], paths


def plain_manifest(rows, fanout):
    order = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), leaf(r)))
    groups = [list(g) for _, g in groupby(order, key=lambda r: r[1])]
    lower = [tree([leaf(r) for r in g], fanout) for g in groups]
    root, upper = tree([subroot for subroot, _ in lower], fanout)
    return sorted(
        (leaf(row), subroot, root, "".join(path + above))
        for g, (subroot, paths), above in zip(groups, lower, upper) for row, path in zip(g, paths)
    )


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, f"s{i % 3}", f"text {i}") for i in range(60)]
    rows += [(100, "alone", None), (101, None, "é" * 500_000), (102, None, ""), (103, "É", "x"), (104, "Z", "x"), (None, "s1", "no id")]
    rows += [(7, "s1", "other text"), (8, "s2", "text 8")]  # an id with two texts, and a repeated row
    rows += [(200 + i, f"source {i}", "one each") for i in range(12)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id bigint, source string, text string, leaf string")
    for fanout in (4, 16):
        found = dataset_manifest(docs.repartition(5), FIELDS, fanout=fanout)
        found = found.withColumn("siblings", siblings(F.col("path"))).withColumn("again", fold(F.col("leaf"), F.col("path"))).collect()
        assert all(r.again == r.root for r in found)
        assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in found) == plain_manifest(rows, fanout)


def test_a_changed_document_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "Text") for i in range(20)], "doc_id bigint, source string, text string")
    found = dataset_manifest(docs, FIELDS).withColumn("again", fold(F.sha2(F.lit("changed"), 256), F.col("path")))
    assert found.filter("again = root").isEmpty()


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "s", "t")], "doc_id bigint, source string, text string")
    row = dataset_manifest(one, FIELDS).first()
    assert row.leaf == row.subroot == row.root == leaf((1, "s", "t")) and row.path == []
    assert dataset_manifest(one.limit(0), FIELDS).isEmpty()
