"""Tokenizing, packing and vector search against the plain way to do each."""

from __future__ import annotations

import os
import types
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm import bpe, packing, topk

TEXTS = [
    None, "", "  \n ", "Hello, World's end!! I'll've 1234", "ΣΑΣ İstanbul ǅ straße ﬁ", "日本語 текст 🙂🙂🙂",
    "a<|endoftext|>b <|startoftext|>", "aaaaaaaaaaaa ababababab abcabcabc lololololol", "été",
    "word " * 30_000, "x" * 5_000, "tab\tand\r\nnew line   end   ",
]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_pair_index_encodes_like_the_library(folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.PairIndexTokenizer(path)
    letters = np.random.default_rng(3).choice(list("aeinorst"), (3_000, 12))
    texts = [*TEXTS, " ".join(map("".join, letters))]
    for text, ids in zip(texts, own.encode_batch(texts)):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids == expected, text
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_single_merges_agree_with_the_index(folder):
    own = bpe.PairIndexTokenizer(os.path.join(folder, "word_bpe_49k.json"))
    words = [b"internationalisation", b"aaaa", b"abababa", b"x"]
    assert own.merge(words) == [own.merge_one(word) for word in words]


def test_packing_keeps_every_token_once(spark, folder):
    documents = spark.createDataFrame(
        [(at, text, "x") for at, text in enumerate(TEXTS)], "doc_id long, text string, length string"
    )
    rows = packing.pack_documents(documents, capacity=64, group_size=200).toPandas()
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = rows[rows.doc_id == doc_id].sort_values("start")
        assert (pieces.doc_tokens == len(ids)).all() and pieces.length.sum() == len(ids)
        for piece in pieces.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence.offset + sequence.length
        assert ends.iloc[-1] <= 64 and sequence.offset.tolist() == [0, *ends.tolist()[:-1]]
    assert packing.pack_documents(documents.limit(0)).count() == 0


def test_first_fit_matches_a_scan():
    sizes = sorted(np.random.default_rng(1).integers(1, 101, 500).tolist(), reverse=True)
    free, expected = [], []
    for size in sizes:
        at = next((at for at, room in enumerate(free) if room >= size), len(free))
        if at == len(free):
            free.append(100)
        free[at] -= size
        expected.append(at)
    assert packing.first_fit(sizes, 100) == expected
    assert packing.first_fit([], 100) == []


@pytest.mark.parametrize("scale", [256, 1 << 28])  # the second needs exact integer products
def test_top_k_matches_brute_force(spark, scale):
    vectors = np.random.default_rng(5).normal(size=(700, 8))
    vectors[100:130] = vectors[7]  # ties
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    odd = [(1_000, None), (1_001, [1.0, None] * 4), (1_050, [float("nan")] * 8), (1_100, [float("inf")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    frame = frame.select("vec_id", topk.integer_vectors(F.col("embedding"), scale).alias("vector"))
    found = topk.top_k(frame, frame.where("vec_id % 50 = 0"), k=5, shard_rows=150).collect()
    whole = np.floor(vectors * scale).astype(np.int64).astype(object)
    expected = []
    for query in range(0, 700, 50):
        scores = sorted((-int(whole[query] @ whole[other]), other) for other in range(700) if other != query)
        expected += [(query, rank + 1, other, -score) for rank, (score, other) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == expected


def test_queries_skip_cells_that_cannot_reach_their_score():
    random = np.random.default_rng(8)
    clusters = random.normal(size=(16, 12)) * 1_000
    vectors = np.concatenate([centre + random.normal(size=(100, 12)) for centre in clusters]).astype(np.int64)
    cells = topk.Cells(list(vectors[::4]), 16)
    cell, distance = cells.nearest(vectors)
    members = [
        types.SimpleNamespace(width=12, cell=at, members=(cell == at).sum(), radius=distance[cell == at].max())
        for at in np.unique(cell)
    ]
    cells.measure(members, 1_000)
    bounds, scores = cells.bounds(vectors), vectors @ vectors.T
    visited = 0
    for at in np.unique(cell):
        assert (bounds[:, at] >= scores[:, cell == at].max(axis=1)).all()
    for query in range(0, len(vectors), 50):
        fifth = np.sort(scores[query, cell == bounds[query].argmax()])[-6]
        visited += (bounds[query] >= fifth).sum()
    assert visited < 3 * len(range(0, len(vectors), 50))


def test_vectors_of_several_lengths_never_meet(spark):
    rows = [(at, [at + 1] * (at % 3)) for at in range(9)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(frame, frame.where("vec_id in (1, 3)"), k=5).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 7, 16), (1, 2, 4, 10), (3, 1, 0, 0), (3, 2, 6, 0)]


def test_top_k_with_few_or_no_candidates(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [1, 1, 1])], "vec_id long, vector array<long>")
    found = topk.top_k(frame, frame).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 11), (1, 1, 0, 11)]
    assert topk.top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_packing_keeps_large_ids_beside_a_null_one(spark, folder):
    documents = spark.createDataFrame([(None, "a"), (2**60 + 1, "b"), (2**60 + 1, "c"), (3, None)], "doc_id long, text string")
    found = packing.pack_documents(documents.coalesce(1), os.path.join(folder, "byte_bpe_50k.json")).collect()
    assert sorted(str(row.doc_id) for row in found) == sorted(map(str, [None, 2**60 + 1, 2**60 + 1, 3]))
    assert packing.pack_documents(documents.limit(0), os.path.join(folder, "byte_bpe_50k.json")).count() == 0
