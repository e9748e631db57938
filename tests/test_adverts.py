import random

import pytest
from pyspark.sql import functions as F

from quantlane.operators import text as X
from quantlane.operators.linkage import candidate_pairs, canonical_ids, jaro_winkler, similar_pairs
from quantlane.plans import adverts as jobs
from quantlane.plans import adverts_sql as sql
from oracle import assert_frames_match

CASES = [
    ("advert_cleaning", jobs.advert_cleaning, sql.ADVERT_CLEANING_SQL, ["Id"]),
    ("company_match_pairs", jobs.company_match_pairs, sql.COMPANY_MATCH_PAIRS_SQL, ["id_1", "id_2"]),
    ("company_resolution", jobs.company_resolution, sql.COMPANY_RESOLUTION_SQL, ["Id"]),
    ("salary_benchmark", jobs.salary_benchmark, sql.SALARY_BENCHMARK_SQL, ["category", "location", "contract_time"]),
    ("advert_split", jobs.advert_split, sql.ADVERT_SPLIT_SQL, ["Id"]),
]


@pytest.mark.parametrize("name,job,query,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_advert_job_matches_sql(spark, data_root, folder, name, job, query, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), query, d, keys)


def test_company_name_normalisation(spark):
    df = spark.createDataFrame([("The Software Ltd.",), ("Acme Recruitment",), ("Northern",), ("Missing",)], "c string")
    got = [r[0] for r in df.select(X.normalize_names("c")).collect()]
    assert got == ["stware", "acme ment", "norrn", "missing"]


def test_one_hop_linking(spark):
    names = spark.createDataFrame([(1, "abcdefgh"), (2, "abcdefgx"), (3, "abcdefyx")], "id bigint, name string")
    pairs = similar_pairs(names)
    got = {(r.id_1, r.id_2): round(r.score, 6) for r in pairs.collect()}
    assert got == {(1, 2): 0.95, (2, 3): 0.95}
    assert jaro_winkler("abcdefgh", "abcdefyx") == pytest.approx(0.9)
    ids = {r.id: r.company_id for r in canonical_ids(names, pairs).collect()}
    assert ids == {1: 1, 2: 1, 3: 2}


def test_pruned_pairs_equal_brute_force(spark):
    import random

    random.seed(7)
    base = ["harbour", "meridian", "northgate", "aldwick", "brightfield"]
    # Made-up company names with small edits, to exercise the candidate filter.
    words = set()
    for b in base:
        for _ in range(12):
            w = list(b)
            for _ in range(random.randint(0, 3)):
                op = random.random()
                i = random.randrange(len(w))
                if op < 0.4:
                    w[i] = random.choice("aeiourst ")
                elif op < 0.7:
                    del w[i]
                else:
                    w.insert(i, random.choice("aeiourst"))
            words.add("".join(w))
    words = sorted(words)
    names = spark.createDataFrame(list(enumerate(words, 1)), "id bigint, name string")
    got = {(r.id_1, r.id_2) for r in similar_pairs(names).collect()}
    want = {
        (i + 1, j + 1)
        for i in range(len(words)) for j in range(i + 1, len(words))
        if words[i] and words[j] and round(jaro_winkler(words[i], words[j]), 12) >= 0.92
    }
    assert want and got == want


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, "a a b"), (2, "b c"), (3, "c"), (4, "d")], "Id int, text string")
    words = X.tokenize(docs, "Id", "text").withColumnRenamed("word", "term")
    counts = X.term_counts(words, "Id")
    vocab = X.vocabulary(counts, "Id")
    got = {(r.Id, r.term): r.value for r in X.tfidf(counts, vocab, 4, "Id").collect()}
    assert got[(1, "a")] == pytest.approx(0.462098, abs=1e-6)
    assert got[(1, "b")] == pytest.approx(0.095894, abs=1e-6)


def test_counting_before_stemming_equals_counting_occurrences(spark):
    docs = spark.createDataFrame(
        [
            (1, "Running runs RUN; the runner ran"),
            (2, "the the the and of"),
            (3, None),
            (4, ""),
            (5, "Engineers engineering engineered, engineer's 3.5 days"),
            (5, "engineers again"),
        ],
        "Id int, text string",
    )
    want = X.term_counts(X.doc_terms(docs, "Id", "text"), "Id")
    got = X.doc_term_counts(docs, "Id", "text")
    assert got.schema["count"].dataType == want.schema["count"].dataType
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() > 0


def test_name_join_equals_brute_force_with_few_candidates(spark):
    rng = random.Random(6)
    parts = ["nor", "th", "con", "sul", "ting", "gra", "ham", "me", "di", "cal", "tech", "no", "é", "x", " ", "ser", "vi", "ces", "a", "b"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(600)]
    for name in made[:150]:  # misspelt copies
        letters = list(name)
        for _ in range(rng.randint(1, 3)):
            i = rng.randrange(len(letters))
            letters[i : i + 1] = rng.choice([[], [letters[i]] * 2, ["q"], [letters[i], "s"]])
            letters = letters or ["z"]
        made.append("".join(letters))
    names = sorted({*made, "", "a", "aa", "ab", "aab", "aaa", "abc", "abcd", "abcde", "abdce", "abced"})
    want = {
        (i, j) for j, b in enumerate(names) for i, a in enumerate(names[:j]) if round(jaro_winkler(a, b), 12) >= 0.92
    }
    df = spark.createDataFrame(list(enumerate(names)), "id bigint, name string")
    assert {(r.id_1, r.id_2) for r in similar_pairs(df).collect()} == want and len(want) > 100
    assert candidate_pairs(df.filter("name != ''")).count() < 0.05 * len(names) ** 2 / 2
