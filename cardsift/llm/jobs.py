"""Corpus jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardsift.llm import (
    main_text, nbest, packing, pii, quality, sentence_spans, simhash, suffixes, token_counts, vector_graph, warc)
from cardsift.sources.workspace import fresh_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    found = quality.judged(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "lang", "source")


def simhash_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest document reachable over near fingerprints."""
    found = simhash.near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_sentence_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with sentences that repeat an earlier passage, where it stood first, and their text without it."""
    return sentence_spans.repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4096 tokens."""
    parts = packing.pieces(spark.read.parquet(f"{tables}/documents.parquet"), _tokenizer("word_bpe_49k.json"))
    return packing.packed(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed patterns' spans, and all spans."""
    found = pii.personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    counts = [F.expr(f"bigint(size(filter(base, x -> x.kind = '{kind}')))").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.written("base"), 256).alias("base_sha256"),
                        pii.written("spans").alias("spans"))


def archived_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to WARC archives and read back from them, in the order of their URLs."""
    archives = fresh_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), archives, "2025-01-01T00:00:00Z")
    return warc.capture_index(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "record_start", "record_length")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    found = main_text.extracted(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def best_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """The four best segmentations of every document: scores, numbers of pieces and digests of the ids."""
    found = nbest.segmented(spark.read.parquet(f"{tables}/documents.parquet"), _tokenizer("piece_bpe_32k.model"))
    return found.select("doc_id", F.expr("transform(segmentations, x -> x.score)").alias("scores"),
                        F.expr("transform(segmentations, x -> bigint(length(x.ids) / 4))").alias("n_pieces"),
                        F.expr("transform(segmentations, x -> crc32(x.ids))").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat passages of others: where these stood before, what was cut and the text that is left."""
    found = suffixes.without_repeats(spark.read.parquet(f"{tables}/documents.parquet"), "inner")
    return found.select("doc_id", "first_docs", "removed", "text")


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding's number of near-duplicates and the smallest vector of its group."""
    return vector_graph.near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size and number of tokens of every document, and whether it is longer than a context of 512 tokens."""
    counts = token_counts.token_counts(spark.read.parquet(f"{tables}/documents.parquet"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
