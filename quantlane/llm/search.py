"""Ranked full-text search: the documents that match each query best, scored in whole numbers.

A term's weight grows with its rarity, and a document's value for a term with how often it occurs
there, less in long documents. The score is the sum of weight times value over the query's terms. That
is an inner product, so each block of documents becomes a ball tree (``ball_tree``) that finds the
highest ones without scoring every document. The results of all blocks are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlane.llm.ball_tree import BallTree, Best
from quantlane.llm.frames import map_columns
from quantlane.session import cut_lineage

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z is lower-cased.
# In UTF-8 every byte of those other characters is 128 or more, so whole texts are split as bytes.
BREAKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
FOUND = "query bigint, name bigint, doc bigint, score bigint"
BLOCK_DOCS = 4096
BLOCK_TERMS = 50_000


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order, repeats included."""
    return (text or "").encode().translate(BREAKS).split()


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", query_id: str = "item_id") -> DataFrame:
    """The ``k`` best documents of each query: ``query_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Only documents with a score above 0 are listed, so a query may have fewer rows, or none. Equal
    scores are ranked by ascending ``doc_id``, null last. Null and empty texts have no terms: such a
    document is never found, and such a query finds nothing. Repeated rows count and rank one by one,
    in ``docs`` and in ``queries`` alike. Columns other than the ids and ``text`` are ignored.

    Queries are taken in blocks of at most ``BLOCK_TERMS`` terms, or one query, and each block searches
    all documents; so what is sent to the executors has a bound.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc"), "text")
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in _query_blocks(queries.select(F.col(query_id).cast("bigint"), "text")):
        found = found.unionByName(_search_block(texts, block, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("name").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, int | None, Counter]]]:
    """Number, id and term counts of the queries, in blocks."""
    block, size = [], 0
    for number, (name, text) in enumerate(queries.toLocalIterator()):
        counts = Counter(terms_of(text))
        if block and size + len(counts) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((number, name, counts))
        size += len(counts)
    if block:
        yield block


def _search_block(texts: DataFrame, queries: list[tuple[int, int | None, Counter]], k: int) -> DataFrame:
    """The best ``k`` documents of every part of ``texts`` for one block of queries."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*[counts for _, _, counts in queries])))}

    def start():
        def count(batch):
            lengths, terms, counts = [], [], []
            for text in batch:
                words = terms_of(text)
                known = Counter(w for w in words if w in vocabulary)
                lengths.append(len(words))
                terms.append([vocabulary[w] for w in known])
                counts.append(list(known.values()))
            return lengths, terms, counts
        return count

    # Only the terms of the queries matter for a score, so vectors hold no others.
    vectors = map_columns(texts, ["text"], "length bigint, terms array<int>, counts array<bigint>", start)
    vectors = cut_lineage(vectors.drop("text"))
    n_docs, n_terms = vectors.filter("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))]

    wanted = []
    for number, name, counts in queries:
        terms = np.array(sorted(vocabulary[t] for t in counts), np.int64)
        repeats = {vocabulary[t]: c for t, c in counts.items()}
        wanted.append((number, name, terms, np.array([rarity[t] * repeats[t] for t in terms], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in wanted]
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_DOCS):
                docs, terms, values = batch.slice(first, BLOCK_DOCS).columns
                starts = terms.offsets.to_numpy().astype(np.int64)
                tree = BallTree(docs.to_pylist(), starts - starts[0], terms.flatten().to_numpy(), values.flatten().to_numpy())
                for (_, _, ids, weights), found in zip(wanted, best):
                    tree.search(ids, weights, found)
        rows = [(number, name, doc, score) for (number, name, _, _), b in zip(wanted, best) for score, _, doc in b.heap]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "name", "doc", "score"])

    size = F.expr(f"75 + (25 * length * {n_docs}L) div {max(n_terms, 1)}L")
    value = F.expr("transform(counts, c -> (1000000000 * c) div (1000 * c + 12 * size))").alias("values")
    return vectors.filter(F.size("terms") > 0).withColumn("size", size).select("doc", "terms", value).mapInArrow(search, FOUND)
