"""Text cleaning and bag-of-words features as joins and aggregates.

Tokens are exploded rows, ``(doc, term)``. Stemming runs once per distinct word, so the Python
helper sees the vocabulary, not the corpus. Vocabulary, document frequencies and TF-IDF are
``groupBy`` aggregates; weights stay as sparse triples ``(doc, feature, value)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlane.functions.columns import trim_ws
from quantlane.functions.stemmer import SNOWBALL_ENGLISH_STOPWORDS, stem_udf

SENTINEL = "Missing"

# Company-name fragments deleted in this order, as plain substrings (not whole words).
COMPANY_DELETIONS = [
    ".", "@", "the", "of", "limited", "ltd", "plc", "llp", "group", "recruit", "recruitment",
    "recruiting", "consulting", "solutions", "solution", "services", "service", "associates",
    "healthcare", "education", "personnel", "resourcing",
]

# A word, following the Unicode word-boundary rules for the common cases: runs of letters,
# marks, digits and underscores; an apostrophe, full stop or colon inside a word joins two
# letters; a full stop, comma, semicolon or apostrophe joins two digits ("30,000", "3.5").
_WORD_CHARS = r"[\p{L}\p{M}\p{N}_]"
WORD_PATTERN = (
    _WORD_CHARS + r"+(?:(?:(?<=[\p{L}\p{M}])['’.:](?=\p{L})|(?<=\p{N})[.,;'’](?=\p{N}))" + _WORD_CHARS + r"+)*"
)


def fill_strings(df: DataFrame, value: str = SENTINEL, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls in string columns (all of them by default) with ``value``; numbers stay null."""
    names = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna(value, subset=list(names))


def normalize_names(col: Column | str, deletions: Sequence[str] = COMPANY_DELETIONS, whole_words: bool = False) -> Column:
    """Lower-case, delete each fragment in order, then trim spaces, tabs and line breaks.

    Each deletion is one left-to-right pass, so text formed by a deletion is only removed by a
    later fragment. ``whole_words`` deletes fragments only between word boundaries.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    for frag in deletions:
        if whole_words:
            import re

            c = F.regexp_replace(c, r"(?<![\p{L}\p{N}])" + re.escape(frag) + r"(?![\p{L}\p{N}])", "")
        else:
            c = F.replace(c, F.lit(frag), F.lit(""))
    return trim_ws(c)


def tokenize(df: DataFrame, doc: str, text: Column | str, out: str = "word") -> DataFrame:
    """Lower-case and split into words; keeps tokens that contain a letter or a digit."""
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    words = df.select(F.col(doc), F.explode(F.regexp_extract_all(t, F.lit(WORD_PATTERN), 0)).alias(out))
    return words.filter(F.col(out).rlike(r"[\p{L}\p{N}]"))


def stem_terms(words: DataFrame, word: str = "word", out: str = "term") -> DataFrame:
    """Replace each word by its Snowball English stem, computed once per distinct word."""
    # Marked non-deterministic so the optimizer evaluates the stemmer once per distinct word
    # instead of copying the call into filters it pushes below the later joins.
    stemmer = stem_udf.asNondeterministic()
    dictionary = words.select(word).distinct().withColumn(out, stemmer(F.col(word)))
    return words.join(dictionary, on=word, how="inner").drop(word)


def remove_stopwords(terms: DataFrame, term: str = "term", stopwords: Sequence[str] = SNOWBALL_ENGLISH_STOPWORDS) -> DataFrame:
    """Drop listed terms (matched after stemming). The list is a small, fixed broadcast."""
    spark = terms.sparkSession
    stop = spark.createDataFrame([(w,) for w in sorted(set(stopwords))], f"{term} string")
    return terms.join(F.broadcast(stop), on=term, how="left_anti")


def doc_terms(df: DataFrame, doc: str, text: Column | str) -> DataFrame:
    """(doc, term) rows: tokenized, stemmed, stop words removed; one row per occurrence."""
    return remove_stopwords(stem_terms(tokenize(df, doc, text)))


def doc_term_counts(df: DataFrame, doc: str, text: Column | str, term: str = "term") -> DataFrame:
    """(doc, term, count): the same counts as ``term_counts(doc_terms(...))``, computed cheaper.

    Words are counted per document before stemming (with map-side partial aggregation), so the
    join with the stem dictionary moves one row per (document, word) instead of one per
    occurrence, and a very common word no longer sends every occurrence to one task. Words
    that share a stem are then added together.
    """
    words = tokenize(df, doc, text)
    per_word = words.groupBy(doc, "word").agg(F.count(F.lit(1)).alias("count"))
    stemmed = remove_stopwords(stem_terms(per_word, out=term), term)
    return stemmed.groupBy(doc, term).agg(F.sum("count").cast("bigint").alias("count"))


def term_counts(terms: DataFrame, doc: str, term: str = "term") -> DataFrame:
    """Occurrences of each term in each document."""
    return terms.groupBy(doc, term).agg(F.count(F.lit(1)).alias("count"))


def vocabulary(counts: DataFrame, doc: str, term: str = "term") -> DataFrame:
    """Per term: total occurrences and number of documents containing it."""
    return counts.groupBy(term).agg(
        F.sum("count").cast("bigint").alias("term_count"),
        F.count(F.lit(1)).cast("bigint").alias("doc_count"),
    )


def prune_vocabulary(
    vocab: DataFrame,
    n_docs: Column | int,
    min_count: int = 10,
    min_share: float = 0.01,
    max_share: float = 0.75,
    max_terms: int = 10000,
    term: str = "term",
) -> DataFrame:
    """Keep terms with enough occurrences and a document share in range; then the most frequent.

    The top-``max_terms`` cut is the feature here, taken with ties broken by term.
    """
    share = F.col("doc_count") / (F.lit(n_docs) if isinstance(n_docs, int) else n_docs)
    kept = vocab.filter((F.col("term_count") >= min_count) & (share >= min_share) & (share <= max_share))
    return kept.orderBy(F.col("term_count").desc(), F.col(term).asc()).limit(max_terms)


def tfidf(counts: DataFrame, vocab: DataFrame, n_docs: Column | int, doc: str, term: str = "term", smooth: str = "plus_one_df") -> DataFrame:
    """Length-normalised counts times IDF over the vocabulary.

    tf = count / total vocabulary-term count of the document; idf is ``ln(N / (df + 1))``
    (``smooth='plus_one_df'``) or ``ln(1 + N / df)`` (``smooth='log1p'``).
    """
    v = vocab.select(term, "doc_count")
    c = counts.join(v, on=term, how="inner")
    total = Window.partitionBy(doc)
    n = F.lit(n_docs).cast("double") if isinstance(n_docs, int) else n_docs.cast("double")
    if smooth == "plus_one_df":
        idf = F.ln(n / (F.col("doc_count") + 1))
    elif smooth == "log1p":
        idf = F.ln(1 + n / F.col("doc_count"))
    else:
        raise ValueError(f"unknown smoothing {smooth}")
    tf = F.col("count") / F.sum("count").over(total)
    return c.select(doc, term, (tf * idf).alias("value"))


def one_hot(df: DataFrame, row: str, factors: Sequence[str], keep_all_first: bool = True) -> DataFrame:
    """Dummy triples (row, feature, 1.0); feature = factor name followed by the level.

    Levels are sorted by code point. The first factor keeps every level; each later factor
    drops its first level (a design matrix without intercept).
    """
    long = df.select(
        row,
        F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])).alias("kv"),
    ).select(row, "kv.factor", "kv.level")
    first_levels = long.groupBy("factor").agg(F.min("level").alias("_first"))
    firsts = [f for f in factors[:1]] if keep_all_first else []
    tagged = long.join(F.broadcast(first_levels), on="factor", how="inner")
    keep = F.col("factor").isin(firsts) | (F.col("level") != F.col("_first"))
    return tagged.filter(keep & F.col("level").isNotNull()).select(
        row, F.concat(F.col("factor"), F.col("level")).alias("feature"), F.lit(1.0).alias("value")
    )


def idf_value(n_docs: int, doc_count: int) -> float:
    """ln(N / (df + 1)) for a single term (used in tests and reports)."""
    return math.log(n_docs / (doc_count + 1))
