"""Languages, benchmark passages, page text, licences and the pipeline on made-up rows."""

import random
from pathlib import Path

import pyspark
from pyspark.sql import functions as F

import corpus_pipeline
from quantlane.llm.decontaminate import benchmark_matches, edit_distance_within, normalize
from quantlane.llm.language import identify, train
from quantlane.llm.licenses import file_licences
from quantlane.llm.page_text import extract_text, main_text


def test_held_out_languages_are_recognised(spark, sf001, nothing):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.filter(~held_out))
    marked = identify(docs.filter(held_out), model)
    assert marked.filter("lang = lang_pred").count() >= 0.99 * marked.count()
    odd = identify(spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string"), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
    assert identify(docs.limit(1), train(docs.limit(0))).first().lang_pred == "und"


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(300):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        assert edit_distance_within(pattern, text, 99) == plain_distance(pattern, text)


def test_benchmark_items_are_found_with_few_edits(spark):
    item = "the seventh river runs north past eleven silver mills and one quiet orchard before it meets the cold sea"
    docs = [
        (1, f"before {item} after"), (2, item.upper().replace(" ", "\n")), (3, item.replace("silver", "silvr")),
        (4, item[: len(item) // 2]), (5, None), (6, "clean text"),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "text")], "item_id bigint, text string")
    # A short item is found as it stands, and only as whole words.
    assert {tuple(r) for r in benchmark_matches(df, bench).collect()} == {(1, 10, 0), (2, 10, 0), (3, 10, 1), (6, 12, 0)}
    assert benchmark_matches(df, bench.limit(0)).isEmpty()


def test_benchmark_search_equals_comparing_every_item(spark):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcde", k=rng.randint(1, 6))) for _ in range(n))
    items = [text(n) for n in (1, 2, 3, 5, 8, 12, 20, 30)] + ["这是一个很短的问题", "Straße 12?"]
    docs = [None, "", text(300), f"{'x' * 2_000_000} {items[5]}"]
    for item in items * 4:
        letters = list(item)
        for _ in range(rng.randint(0, max(1, len(item) // 12))):
            letters[rng.randrange(len(letters))] = rng.choice(["", "z", "zz"])
        docs.append(f"{text(5)} {''.join(letters)}; {text(5)}")
    want = set()
    for i, doc in enumerate(docs):
        for k, item in enumerate(items):
            p, t = normalize(item), normalize(doc)
            if len(p) < 25 or len(t) > 10_000:
                distance = None if f" {p} " not in f" {t} " else 0
            else:
                distance = plain_distance(p, t)
            if distance is not None and distance <= (len(p) * 5 // 100 if len(p) >= 25 else 0):
                want.add((i, k, distance))
    rows = [(i, d, 1) for i, d in enumerate(docs)] * 2
    df = spark.createDataFrame(rows, "doc_id bigint, text string, item_id int").repartition(3)
    bench = spark.createDataFrame(list(enumerate(items)) * 2, "item_id bigint, text string")
    assert sorted(tuple(r) for r in benchmark_matches(df, bench).collect()) == sorted(want) and len(want) > 15
    assert benchmark_matches(df.limit(0), bench).isEmpty()


def test_every_language_is_learned_whatever_its_copies(spark):
    # Made-up languages: each has its own letters. All but the last consist of copies of one text.
    rows = [(lang, f"{lang}a{lang * 2}e {lang}o {lang}ui") for lang in "bcdfghjk" for _ in range(300)]
    rows += [("z", f"za zee{'i' * i} zo") for i in range(300)]
    model = train(spark.createDataFrame(rows, "lang string, text string"), per_language=20, contexts=90)
    assert model.languages == list("bcdfghjkz")
    asked = spark.createDataFrame([(lang, f"{lang}o {lang}a", 1.0) for lang in model.languages] * 2, "lang string, text string, Score double")
    found = identify(asked, model)
    assert found.filter("lang = lang_pred").count() == 18 and found.columns == ["lang", "text", "lang_pred", "score", "bits_per_byte"]
    assert identify(asked.limit(0), model).isEmpty()


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    part = "<p>" + "Words of a real paragraph &amp; more. " * 4 + "</p>"
    text = ("Words of a real paragraph & more. " * 4).strip()
    page = (
        "<body class='has-sidebar'><div class=header><a href=/>Home</a></div><div id=menu><ul><li><a href=a>A</a></ul></div>"
        f"<div class=post><h1>A  title</h1>{part}<ul><li>first<li>second</ul>{part}</div>"
        f"<div class='sidebar'>{part * 5}</div><div class=comments><p>A reader's view</p></div><footer>c</footer></body>"
    )
    assert main_text(page) == "\n\n".join(["A title", text, "first", "second", text])
    rows = extract_text(spark.createDataFrame([(None,), ("",), ("é &lt;",)], "html string")).collect()
    assert [(r.text, r.n_chars) for r in rows] == [("", 0), ("", 0), ("é <", 3)]


def test_density_and_not_the_tag_decides_what_the_text_is():
    part = "<p>" + "Words of a real paragraph and more. " * 6 + "</p>"
    page = f"<body><article><h2>Teaser</h2><p>Read on</p></article><div id=a><h1>Title</h1>{part * 4}<section class=related-work>{part}</section></div></body>"
    found = main_text(page)
    assert found.startswith("Title") and found.count("Words of") == 30 and "Teaser" not in found
    assert main_text(f"<body><div class=related-posts>{part}</div><div>{part * 3}</div></body>").count("Words of") == 18


def test_pages_without_rows_and_with_clashing_columns(spark):
    pages = spark.createDataFrame([("<p>a", "old", 7), ("<p>a", "old", 7), ("<p>" + "x" * 3_000_000, None, None)], "html string, text string, N_CHARS int")
    found = extract_text(pages)
    assert found.columns == ["html", "text", "n_chars"]
    assert [(r.text[:2], r.n_chars) for r in found.collect()] == [("a", 1), ("a", 1), ("xx", 3_000_000)]
    assert extract_text(pages.limit(0)).isEmpty()


def test_main_text_keeps_all_sections_of_a_page_without_article():
    long, short = "Words of a real paragraph and more. " * 6, "A shorter part with <b>bold</b> and <code>code</code> words."
    for tag in ("section", "div"):
        parts = [f"<{tag}><h2>Part {i}</h2>" + f"<p>{long}<em>Stressed</em> end.</p>" * n + f"</{tag}>" for i, n in enumerate((2, 5, 3))]
        page = f"<body><div><h1>Title</h1>{''.join(parts)}<ul><li><a href=a>Elsewhere</a></ul></div></body>"
        found = main_text(page)
        assert found.count("Stressed end.") == 10 and "Title" in found and "Part 0" in found and "Part 2" in found
        assert "Elsewhere" not in found
    sparse = f"<body><section>{f'<p>{long}</p>' * 5}</section><section><h2>Last</h2><p>{short}</p></section></body>"
    assert main_text(sparse).endswith("Last\n\nA shorter part with bold and code words.")
    beside = f"<body><div>{f'<p>{long}</p>' * 4}</div><p>{long * 3}<b>Bold</b> end.</p></body>"
    assert main_text(beside).endswith("Bold end.")


def test_files_inherit_the_nearest_licence(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "x\nLicensed under the Apache License, Version 2.0."),
        ("a/x.py", "code"), ("a/b/c/y.py", None), ("a/b/z.py", "Licensed under CC BY-NC 4.0."), (None, "Released under the MIT License."),
    ]
    found = file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.licensed_by) for r in found} == {
        "LICENSE": ("MIT", "LICENSE"), "a/b/COPYING": ("Apache-2.0", "a/b/COPYING"), "a/x.py": ("MIT", ""),
        "a/b/c/y.py": ("Apache-2.0", "a/b"), "a/b/z.py": ("CC-BY-NC-4.0", "a/b/z.py"),
    }


def test_licence_files_headers_and_tags_are_recognised(spark):
    folder = Path(pyspark.__file__).parent / "licenses"
    whole = {"bootstrap": "MIT", "jquery": "MIT", "cloudpickle": "BSD-3-Clause", "CC0": "CC0-1.0", "json-formatter": "Apache-2.0"}
    files = [(f"{name}/LICENSE", (folder / f"LICENSE-{name}.txt").read_text()) for name in whole]
    files += [(f"{name}/code.py", "x = 1") for name in whole]
    # Made-up files with the usual headers and names.
    header = (
        "#!/bin/sh\n# Copyright (C) 2020 A. Author\n#\n# This program is free software; you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 "
        "of the License, or\n# (at your option) any later version.\necho hello\n"
    )
    single = {
        header: "GPL-2.0", "// SPDX-License-Identifier: MIT\nint x;": "MIT", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */": "MIT OR Apache-2.0",
        "MIT License": "MIT", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0", "Mozilla Public License Version 2.0": "MPL-2.0",
        "Zope Public License 2.1": None, "A driving license is needed": None,
    }
    files += [(f"single/{i}.c", text) for i, text in enumerate(single)]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    for name, licence in whole.items():
        assert (found[f"{name}/LICENSE"], found[f"{name}/code.py"]) == (licence, licence)
    assert [found[f"single/{i}.c"] for i in range(len(single))] == list(single.values())


def test_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()


def test_documents_without_language_labels_are_kept(spark, texts):
    docs = texts.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {5, 2, 9, 4, 8, 6, None}
