"""Turns raw documents into packed training sequences, one filter at a time.

Every stage takes (spark, docs, data_dir) and works on what the one before it kept. Its
result is written as Parquet and read again, so a lost executor costs one stage at most and
each decision can be inspected afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import exact_dedup, language, packing, queries, simhash, toxicity
from wayfare.session import shared_path
from wayfare.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not."""
    model = queries.fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents without letters, and those in which no language has half of the text."""
    model = queries.fit_language_model(docs)
    found = language.language_of(model, F.col("text"))
    return docs.where(found["share"] >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `data_dir`; returns the packed pieces."""
    folder = shared_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
