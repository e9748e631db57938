"""Corpus jobs: each reads a folder of tables and returns one row for each document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.llm import decontaminate, exact_dedup, language, line_dedup, packing, page_text, simhash, token_files
from quantlane.llm.frames import lower_ascii, read_corpus
from quantlane.llm.repeated_passages import drop_repeated_passages
from quantlane.llm.search import ranked_search
from quantlane.session import cut_lineage, work_dir


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by SimHash of three-word shingles within 3 bits."""
    return simhash.near_duplicate_groups(read_corpus(spark, data_dir), words=3, max_bits=3)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text (the one with the largest id), and the text's SHA-256."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    hashed = docs.withColumn("text_sha256", F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256))
    marked = exact_dedup.exact_duplicates(hashed)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because an earlier one has them, and the rest's SHA-256."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of at most 2,048 tokens."""
    return pack(read_corpus(spark, data_dir))


def pack(docs: DataFrame) -> DataFrame:
    """Pack ``docs``; the pieces are described by a checksum of their ids, not the ids."""
    pieces = packing.document_pieces(docs, tokenizer_definition("byte_bpe_50k.json"), end_id=1)
    pieces = cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.place_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into Parquet token files and describe what was read back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_corpus(spark, data_dir), path, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return token_files.token_spans(spark, path)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    The quarter whose CRC-32 of the id is 2 modulo 4 is held out, to measure accuracy.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.filter(~held_out))
    marked = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return marked.select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, up to 5 edits for each hundred characters."""
    return decontaminate.benchmark_matches(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because they lie in a 400-byte string that occurs again."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    cleaned = drop_repeated_passages(docs, width=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by shared terms and their rarity."""
    return ranked_search(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"), k=20)
