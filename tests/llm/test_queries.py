"""Each corpus query and pipeline stage on a small folder of tables with odd rows."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wayfare.llm import queries

WORDS = {
    "en": "the river and stone with cloud over table under little garden house window morning".split(),
    "de": "der fluss und stein mit wolke über tisch unter kleiner garten haus fenster morgen".split(),
}
HATE = "vile scum filth worthless".split()  # made-up markers of toxic text


def remainder(doc_id: int | None, folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Tables with toxic, copied, null, empty and repeated documents, all made up."""
    choose = random.Random(6)
    documents, labels = [], []
    for at in range(240):
        lang = choose.choice(["en", "de"])
        toxic = at % 6 == 0
        words = choose.choices(WORDS[lang] + (HATE * 3 if toxic else []), k=60)
        text = "\n".join(" ".join(words[start : start + 12]) + "." for start in range(0, 60, 12))
        documents.append((at, text, lang))
        labels.append((at, int(at % 4 > 0), int(toxic)))
    documents += [(300, documents[7][1].upper(), "en"), (301, documents[7][1], "en")]  # copies of 7
    documents += [(302, None, "en"), (303, "", None), (304, " \n?", "de"), (None, documents[8][1], "en")]
    documents += [documents[1], documents[1]]  # whole rows repeated
    root = str(tmp_path_factory.mktemp("tables"))
    # `key`, `row` and `score` are also names that operators use.
    frame = spark.createDataFrame(documents, "doc_id long, text string, lang string")
    frame = frame.withColumns({"source": F.lit("web"), "key": F.lit("k"), "row": F.lit(1), "score": F.lit(0.5)})
    frame.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    vectors = [(at, [choose.random() for _ in range(4)]) for at in range(120)] + [(150, None), (None, [1.0] * 4)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{root}/embeddings.parquet")
    pages = [(1, "u", "<body><nav><p>Menu</p></nav><article><p>One &amp; two</p><p>three</p></article></body>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    items = [(1, documents[3][1][:60]), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("query, columns, folds, fold, threshold", [
    (queries.toxicity_scores, "doc_id held_out score predicted", 5, 0, 0.5),
    (queries.document_quality, "doc_id held_out score predicted", 4, 2, 0.7),
    (queries.document_languages, "doc_id held_out lang_pred score", 5, 0, None),
])
def test_trained_queries(spark, folder, query, columns, folds, fold, threshold):
    found = query(spark, folder)
    assert found.columns == columns.split()
    rows = found.collect()
    assert len(rows) == 248 and all(0 <= row.score <= 1 for row in rows)
    assert all(row.held_out == (remainder(row.doc_id, folds) == fold) for row in rows)
    if threshold:
        assert all(row.predicted == int(row.score >= threshold) for row in rows)
    if query is queries.toxicity_scores:
        held_out = [row for row in rows if row.held_out and row.doc_id < 240]
        assert sum(row.predicted == int(row.doc_id % 6 == 0) for row in held_out) >= 0.9 * len(held_out)
    if query is queries.document_languages:
        languages = {row.doc_id: row.lang_pred for row in rows}
        assert {languages[at] for at in (302, 303, 304)} == {"und"} and languages[301] in ("en", "de")


def test_row_queries(spark, folder):
    for query, columns in [
        (queries.near_duplicate_groups, "doc_id fingerprint component_id"),
        (queries.exact_duplicate_groups, "doc_id keep_id group_size kept text_sha256"),
        (queries.token_round_trips, "doc_id n_tokens ids_sha256 decoded_sha256"),
        (queries.sharded_documents, "doc_id size text_crc32 law shard slot grown_shard"),
        (queries.middle_examples, "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256"),
    ]:
        found = query(spark, folder)
        assert found.columns == columns.split() and found.count() == 248
    kept = {row.doc_id for row in queries.exact_duplicate_groups(spark, folder).where("kept").collect()}
    assert 301 in kept and not kept & {7, 300, 302}
    sizes = queries.packed_sequences(spark, folder).groupBy("sequence_id").agg(F.sum("length")).collect()
    assert max(row[1] for row in sizes) <= 1_024
    ranks = queries.similar_vectors(spark, folder).groupBy("query_id").count().collect()
    assert {tuple(row) for row in ranks} == {(0, 5), (50, 5), (100, 5)}
    assert [tuple(row) for row in queries.page_texts(spark, folder).orderBy("page_id").collect()] == [
        (1, "u", "One & two three", 15), (2, None, "", 0),
    ]
    matches = queries.benchmark_matches(spark, folder).collect()
    assert [row.item_id for row in matches] == [1] * 50 and matches[0].asDict().keys() == {"item_id", "rank", "doc_id", "score"}


def test_each_stage_keeps_columns_and_clean_documents(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, documents, folder)
        assert stage(spark, documents.limit(0), folder).count() == 0
        if name != "packing":
            assert found.columns == documents.columns
        left[name] = {row.doc_id for row in found.select("doc_id").collect()}
    toxic = set(range(0, 240, 6))
    assert len(left["toxicity"] & toxic) <= 4 and len(left["toxicity"] - toxic) >= 195
    assert not left["language"] & {302, 303, 304} and left["language"] >= set(range(240))
    assert left["exact_duplicates"] >= set(range(240)) - {7} and not left["exact_duplicates"] & {7, 300}
    assert left["packing"] >= set(range(240)) | {302, 303, None}


def test_pipeline_runs_all_stages(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert "sequence_id" in pieces.columns
    ids = {row.doc_id for row in pieces.collect()}
    assert len(ids & set(range(0, 240, 6))) <= 4 and not ids & {7, 300, 302, 303, 304}
