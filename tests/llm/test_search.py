"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quantlane.llm import search
from quantlane.llm.ball_tree import BallTree, Best
from quantlane.llm.search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    filled = [c for _, c in held if c]
    n_docs, n_terms = len(filled), sum(sum(c.values()) for c in filled)
    rows = []
    for name, text in queries:
        scored = []
        for i, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_docs // max(n_terms, 1)
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in filled) + 1)))
                score += weight * (1000000000 * counts[t] // (1000 * counts[t] + 12 * m)) if counts[t] else 0
            if score:
                scored.append((-score, i is None, i or 0, i))
        rows += [(name, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [50_000, 80])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    rng = random.Random(3)
    words = ["Der", "der", "É", "é", "x1", "日本", "naïve", *[f"w{i}" for i in range(60)]]
    text = lambda n: rng.choice(" _-\n").join(rng.choices(words, weights=range(len(words), 0, -1), k=n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]  # more ties than results
    docs += [(2000, None), (2001, ""), (2002, " ,;\x7f"), (None, docs[5][1]), (3, docs[3][1]), (2003, "w1 " * 200_000)]
    queries = [(i, text(rng.randint(1, 30))) for i in range(12)]
    queries += [(50, None), (51, "--"), (52, "unknownword"), (53, "w1 w1 w1 É"), (None, "w2 w3"), (54, docs[3][1]), (54, docs[3][1])]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    wanted = spark.createDataFrame([(*q, 0) for q in queries], "item_id bigint, text string, rank int")
    found = [tuple(r) for r in ranked_search(df, wanted, k=20).collect()]
    assert sorted(found, key=str) == plain_search(docs, queries, 20)
    assert ranked_search(df.limit(0), wanted).isEmpty() and ranked_search(df, wanted.limit(0)).isEmpty()


def test_the_tree_leaves_out_documents_that_cannot_win():
    rng = np.random.default_rng(1)
    # Forty groups of alike vectors, each with its own terms.
    terms = np.concatenate([np.arange(20) + 20 * (i % 40) for i in range(4000)])
    tree = BallTree(list(range(4000)), np.arange(0, 80_001, 20), terms, rng.integers(900, 1000, 80_000))
    best = Best(5)
    scored = tree.search(np.arange(40, 60), np.full(20, 7), best)
    assert len(best.heap) == 5 and all(name % 40 == 2 for _, _, name in best.heap)
    assert scored < 1000
