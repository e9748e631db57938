"""Exact copies, near copies, repeated lines and repeated passages against plain Python."""

import random
from collections import Counter

import pytest
import xxhash

from quantlane.llm.components import connected_components
from quantlane.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from quantlane.llm.fingerprints import fingerprint
from quantlane.llm.line_dedup import drop_repeated_lines
from quantlane.llm.repeated_passages import drop_repeated_passages
from quantlane.llm.simhash import close_fingerprints, near_duplicate_groups, without_near_duplicates


def test_exact_copies_keep_the_largest_id(texts, nothing):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(texts).collect()}
    assert found[2] == (5, 2, False) and found[5] == (5, 2, True)
    assert found[1] == (7, 2, False) and found[7] == (7, 2, True)  # null counts as empty
    assert found[4] == (4, 1, True) and found[8] == (8, 1, True)  # É and é differ
    assert len(found) == texts.count()
    kept = without_exact_duplicates(texts.unionByName(texts))
    assert kept.columns == texts.columns and kept.count() == texts.count() - 2
    assert exact_duplicates(nothing).isEmpty()


def plain_fingerprint(text, words=3):
    parts = text.encode().lower().split()
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    votes = [sum(xxhash.xxh64_intdigest(s, 42) >> b & 1 for s in shingles) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * votes[b] > len(shingles))


@pytest.mark.parametrize("text", ["", "one", "one two", "A b c", "a b c d a b c d e", "é\x0bb\xa0c d E f"])
def test_fingerprint_counts_the_votes_of_each_bit(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_links_and_groups_equal_a_search_over_all_pairs(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for b in list(bits):
        for _ in range(4):
            b ^= sum(1 << k for k in rng.sample(range(64), rng.randint(1, 4)))
            bits.add(b)
    signed = [b - (1 << 64) if b >> 63 else b for b in sorted(bits)]
    df = spark.createDataFrame(list(enumerate(signed)), "node bigint, bits bigint")
    want = {
        (i, j) for i, a in enumerate(signed) for j, b in enumerate(signed[:i]) if ((a ^ b) % (1 << 64)).bit_count() <= 3
    }
    links = close_fingerprints(df, 3)
    assert {(max(r), min(r)) for r in links.collect()} == want

    parent = list(range(len(signed)))
    for _ in signed:
        for i, j in want:
            parent[i] = parent[j] = min(parent[i], parent[j])
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert groups == {k: parent[k] for pair in want for k in pair}


def test_near_copies_leave_the_smallest_id(texts, nothing):
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(texts).collect()}
    assert groups[5][1] == groups[2][1] == 2
    assert groups[1] == groups[7] == groups[3] == ("0" * 16, 1)
    kept = {r.doc_id for r in without_near_duplicates(texts).collect()}
    assert {2, 1, None} <= kept and not kept & {5, 3, 7}
    assert near_duplicate_groups(nothing).isEmpty()


def test_a_repeated_line_stays_with_its_first_document(texts, nothing):
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(texts).collect()}
    assert found[2][1:] == (3, 0)
    assert found[5] == ("and rests", 3, 2)  # "and rests" has fewer than ten characters
    assert found[9] == ("Another text\nends here", 3, 1)
    assert found[1] == ("", 1, 0) and found[3] == (" \t\n", 2, 0) and found[None] == ("no id", 1, 0)
    assert drop_repeated_lines(nothing).isEmpty()


def test_passages_equal_a_count_of_all_windows(spark, nothing):
    rng, width = random.Random(8), 70
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(30)) for _ in range(4)]
    docs = [" ".join(rng.choice(shared) if rng.random() < 0.3 else word() for _ in range(40)) for _ in range(30)]
    docs += [docs[0], None, "", "z" * 200, "ab" * 90, shared[0][:69], shared[1]]
    data = [(d or "").encode() for d in docs]
    count = Counter(b[p : p + width] for b in data for p in range(len(b) - width + 1))
    want = []
    for b in data:
        gone = {q for p in range(len(b) - width + 1) if count[b[p : p + width]] > 1 for q in range(p, p + width)}
        spans = sum(q - 1 not in gone for q in gone)
        want.append((bytes(x for q, x in enumerate(b) if q not in gone), len(b), len(gone), spans))
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string").repartition(4)
    found = drop_repeated_passages(df, width=width).orderBy("doc_id").collect()
    assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found] == want
    assert drop_repeated_passages(nothing).isEmpty()
