"""Licences of files: what they state matched to templates by TF-IDF, then inherited down folders.

Only DataFrame functions are used. A file's statements are its whole text, its comment blocks,
paragraphs and lines, as far as they mention a licence. Each is compared with full licence texts,
standard headers and short notices by the cosine of their TF-IDF vectors. An SPDX tag is taken as
it stands. Files without a statement take the licence of the nearest folder above them that has a
licence file.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.llm.licence_templates import COMMON_WORDS, templates
from quantlane.session import cut_lineage

MENTIONS = ["licens", "licenc", "spdx", "copying", "redistribut", "permission", "public domain", "gpl", "cc by", "cc-by", "cc0"]
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([\w.()+:-]*\w[\w.()+:]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.()+:-]*\w[\w.()+:]*)*)"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"
LEAST_COSINE = 0.8
# Lines that only name the owner, which differ from file to file.
OWNER = r"(?im)^[^\w\n]*(?:copyright[ \t]*(?:\(c\)|©|<|\[|\d)|\(c\)[ \t]*\d|©|all rights reserved)(?![^\n]*licen[sc]e)[^\n]*$"
# A line of comment right above a line of code.
COMMENT_END = r"(?m)^([ \t]*(?:#|//|/?\*|;|%|--)[^\n]*\n)(?=[ \t]*[\p{L}\p{N}_{(@$<])"
FIRST_COMMENT = r"(?s)^\s*(?:#![^\n]*\n\s*)?(?:/\*|<!--|\"\"\"|''')(.*?)(?:\*/|-->|\"\"\"|''')"
# From the first line that mentions a licence to the last line with words of one.
PASSAGE = r"(?is)((?:licen[sc]e|redistribut|permission).*(?:licen[sc]e|warrant|liab|damage|software)[^\n]*)"


def _terms(text: str) -> F.Column:
    """Words in lower case, without those of any notice; "v2", "GPLv2" and "2.0" have the term 2."""
    plain = F.regexp_replace(F.lower(text), r"(?<=\b|gpl|mpl)v(?=\d)", " ")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " ")
    return F.filter(F.split(F.regexp_replace(plain, r"(?<![\d.])(\d+)\.0(?![\d.])", "$1"), " "), lambda w: (w != "") & ~w.isin(COMMON_WORDS))


def _mentions(text: F.Column) -> F.Column:
    return reduce(or_, [F.lower(text).contains(word) for word in MENTIONS])


def _statements(text: str) -> F.Column:
    """The whole text and its parts, large to small, that mention a licence."""
    bare = F.regexp_replace(text, OWNER, "")
    parts = F.concat(
        F.array(bare, F.regexp_extract(bare, FIRST_COMMENT, 1), F.regexp_extract(bare, PASSAGE, 1)),
        F.split(F.regexp_replace(bare, COMMENT_END, "$1\n"), r"\n\s*\n"),
        F.split(bare, r"\n[^\p{L}\p{N}]*\n"),
        F.split(text, "\n"),
    )
    return F.array_distinct(F.transform(F.filter(parts, _mentions), F.trim))


def match_statements(statements: DataFrame) -> DataFrame:
    """``key``, ``licence``, ``cosine`` and ``size`` for each distinct ``key`` whose ``statement`` fits a template.

    The weight of a term falls with the number of templates that have it, so a statement's licence
    doesn't depend on other files; a term of no template weighs most. ``size`` is the length of the
    template's vector. Of equally close templates, the first identifier in the alphabet is taken.
    """
    spark, texts = statements.sparkSession, templates()
    most = math.log(len(texts) + 1) + 1

    def weigh(texts: DataFrame) -> DataFrame:
        terms = texts.select("key", F.explode(_terms("statement")).alias("term"))
        return terms.groupBy("key", "term").agg((F.log(F.count(F.lit(1))) + 1).alias("tf"))

    # Templates are fixed, so the table about their terms is small by construction.
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "key bigint, licence string, statement string")
    counts = weigh(known)
    idf = counts.groupBy("term").agg((most - F.log(F.count(F.lit(1)) + 1)).alias("idf"))
    vectors = counts.join(idf, "term").withColumn("v", F.col("tf") * F.col("idf"))
    sizes = vectors.groupBy("key").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("size")).join(known.select("key", "licence"), "key")
    fits = vectors.join(sizes, "key").groupBy("term").agg(
        F.first("idf").alias("idf"), F.collect_list(F.struct(F.col("key").alias("template"), "licence", "size", (F.col("v") / F.col("size")).alias("v"))).alias("fits")
    )
    fits = cut_lineage(fits)

    weights = weigh(statements.dropDuplicates(["key"])).join(F.broadcast(fits), "term", "left")
    weights = weights.withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(most)))
    # The statement itself is one more template, without a licence: its product is the squared length.
    itself = F.struct(F.lit(-1).cast("bigint").alias("template"), F.lit(None).cast("string").alias("licence"), F.lit(0.0).alias("size"), F.col("w").alias("v"))
    dots = weights.select("key", "w", F.inline(F.concat(F.array(itself), F.coalesce("fits", F.array().cast(fits.schema["fits"].dataType)))))
    dots = dots.groupBy("key", "template", "licence", "size").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    best = dots.groupBy("key").agg(
        F.sqrt(F.max(F.when(F.col("template") < 0, F.col("dot")))).alias("norm"),
        F.min(F.when(F.col("template") >= 0, F.struct((-F.round("dot", 9)).alias("minus"), "licence", "size"))).alias("best"),
    )
    scored = best.select("key", "best.licence", F.round(-F.col("best.minus") / F.col("norm"), 9).alias("cosine"), "best.size")
    return scored.filter(F.col("cosine") >= LEAST_COSINE)


def file_licences(df: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row for each path: ``path_col``, ``licence``, ``cosine`` and ``licensed_by``.

    ``licensed_by`` is the file itself or the folder that its licence comes from. An SPDX tag counts
    before other statements. Of these, the one that fits the largest template counts, so a full text
    outweighs a name in it; then the closest, then the first licence in the alphabet. Files that find
    no licence have nulls; null texts state none; rows with a null path are left out, and rows that
    repeat a path are one file.
    """
    files = df.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).filter("path is not null")
    naming = files.filter(_mentions(F.col("text"))).withColumn("tag", F.regexp_extract("text", SPDX_TAG, 1))
    stated = naming.filter("tag = ''").select("path", F.explode(_statements("text")).alias("statement"))
    stated = stated.withColumn("key", F.xxhash64("statement"))
    tagged = naming.filter("tag != ''").select(
        "path", F.lit(0.0).alias("minus_size"), F.lit(-1.0).alias("minus"), F.col("tag").alias("licence")
    )
    fits = match_statements(stated.select("key", "statement")).select("key", (-F.col("size")).alias("minus_size"), (-F.col("cosine")).alias("minus"), "licence")
    own = stated.select("path", "key").join(fits, "key").drop("key").unionByName(tagged).groupBy("path").agg(
        F.min(F.struct("minus_size", "minus", "licence")).alias("best")
    )
    own = cut_lineage(own.select("path", F.col("best.licence").alias("licence"), (-F.col("best.minus")).alias("cosine")))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    governing = own.filter(F.col("path").rlike(LICENCE_FILE)).withColumn("folder", folder).groupBy("folder").agg(
        F.min_by(F.struct("licence", "cosine"), "path").alias("given")
    )
    # Folders, not files, look for their ancestors.
    parts = F.split("folder", "/")
    above = files.select(folder.alias("folder")).distinct().select(
        F.col("folder").alias("of"),
        F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("folder"),
    )
    nearest = above.join(governing, "folder").groupBy("of").agg(
        F.max_by(F.struct("folder", "given"), F.length("folder")).alias("from")
    )
    found = files.select("path", folder.alias("of")).distinct().join(own, "path", "left").join(nearest, "of", "left")
    return found.select(
        F.col("path").alias(path_col),
        F.coalesce("licence", "from.given.licence").alias("licence"),
        F.coalesce("cosine", "from.given.cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.folder")).alias("licensed_by"),
    )
