"""The corpus operators applied to a folder of tables, one function for each job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import (
    bpe,
    exact_dedup,
    language,
    licenses,
    main_text,
    middle,
    packing,
    quality,
    search,
    sharding,
    simhash,
    topk,
    toxicity,
)
from wayfare.llm.sampling import fold
from wayfare.sources import read_table


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn toxicity from the confirmed labels outside fold 0 of 5."""
    training = fold("doc_id", 5) > 0
    labels = labels.where(training)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.fit_toxicity(documents.where(training), labels.where("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the rows held out from training marked."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return (
        documents.select(
            "doc_id",
            (fold("doc_id", 5) == 0).alias("held_out"),
            toxicity.toxicity_score(model, F.col("text")).alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def fit_language_model(documents: DataFrame) -> language.LanguageModel:
    """Learn the languages of the documents outside fold 0 of 5."""
    return language.fit_languages(documents.where(fold("doc_id", 5) > 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, with the rows held out from training marked."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents)
    return (
        documents.select(
            "doc_id",
            (fold("doc_id", 5) == 0).alias("held_out"),
            language.language_of(model, F.col("text")).alias("found"),
        )
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 2 of 4."""
    training = ~fold("doc_id", 4).isin(2, -1)
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(training)
    model = quality.fit_quality(documents.where(training), labels)
    return documents.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        quality.quality_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate group of every document, and which one stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the documents lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", bpe.token_digests(F.col("text")).alias("found")).select("doc_id", "found.*")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, by integer inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", topk.integer_vectors(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its licence family."""
    documents = read_table(spark, data_dir, "documents")
    return licenses.licence_notices(documents, licenses.fit_licences(documents))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over eight shards.

    Shards differ by one row at most (law `rows`), so a document's place depends on all
    others, and no place under a grown number of shards is promised.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_rows(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of it and of the text rebuilt from it."""
    documents = read_table(spark, data_dir, "documents")
    made = documents.select("doc_id", middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    return made.select("doc_id", "made.*").select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
