"""A corpus from raw documents to packed training sequences, one stage after another.

Each stage takes all documents that the one before kept, and its result is written as Parquet and
read again before the next begins, so a lost executor costs at most one stage. The folder is the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.llm import decontaminate, exact_dedup, jobs, language, simhash
from quantlane.llm.frames import read_corpus
from quantlane.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language: those without a letter, null ones included.

    Without labelled texts to learn from, every text with a letter is kept.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    marked = language.identify(docs.withColumnsRenamed(_aside(docs)), model)
    kept = marked.filter(marked.lang_pred != language.UNKNOWN)
    back = {v: k for k, v in _aside(docs).items()}
    return kept.drop("lang_pred", "score", "bits_per_byte").withColumnsRenamed(back).select(*docs.columns)


def _aside(docs: DataFrame) -> dict[str, str]:
    """New names for input columns that are called like the predictions."""
    return {c: f"in_{c}" for c in docs.columns if c in ("lang_pred", "score", "bits_per_byte")}


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text; A-Z and a-z count as equal."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash: three-word shingles, at most 3 bits."""
    return simhash.without_near_duplicates(docs, words=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontaminate.without_benchmark(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the kept documents in training sequences; one row for each piece."""
    return jobs.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
