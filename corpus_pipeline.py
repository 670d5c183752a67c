"""Turns the raw documents of a folder of tables into packed training sequences.

Each stage takes what the one before kept, and returns rows with the columns of
``documents``; the last returns the sequences' pieces. ``run`` writes each stage's
result to the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardsift.llm import packing, pii, quality, simhash, suffixes
from cardsift.llm.common import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rejected = saved(quality.judged(docs).where("not kept").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one of several rows with the same id and text."""
    found = simhash.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("later"), F.count("*").alias("n"))
    found = saved(found.where("later or n > 1"), "duplicates")
    single = docs.join(found, "doc_id", "left_anti").select(docs.columns)
    several = docs.join(found.where("not later"), "doc_id", "left_semi").select(docs.columns)
    return single.union(several.dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents that were nothing else."""
    left = suffixes.without_repeats(docs).where("first_docs is null or text rlike '[^ \\\\t-\\\\r]'")
    return _sized(left.select(docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _sized(pii.redacted(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, with their places in training sequences."""
    return packing.packed(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
