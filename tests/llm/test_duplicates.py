"""Duplicate search against brute force, with collisions, hot groups and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from wayfare.llm import exact_dedup, simhash
from wayfare.operators.components import connected_components

DOCUMENT = "doc_id long, text string, keep_id string, fp string"  # names that the operators use


def test_exact_duplicates_fold_only_ascii_case(spark):
    texts = ["Éa", "éa", "éA", "ABC", "abc", None, "", "abc", "x" * 1_000_000, "X" * 1_000_000]
    documents = spark.createDataFrame([(at, text, "k", "f") for at, text in enumerate(texts)], DOCUMENT)
    for key_bits in (64, 1):  # one bit makes nearly all texts collide
        rows = exact_dedup.exact_duplicates(documents, capacity=2, max_depth=1, key_bits=key_bits).collect()
        keep = {row.doc_id: (row.keep_id, row.group_size) for row in rows}
        assert keep == {
            0: (0, 1), 1: (2, 2), 2: (2, 2), 3: (7, 3), 4: (7, 3), 7: (7, 3), 5: (6, 2), 6: (6, 2),
            8: (9, 2), 9: (9, 2),
        }
    left = exact_dedup.drop_exact_duplicates(documents.union(documents))
    assert left.columns == documents.columns
    assert sorted(row.doc_id for row in left.collect()) == [0, 2, 6, 7, 9]
    assert exact_dedup.exact_duplicates(documents.limit(0)).count() == 0


def test_directory_splits_until_buckets_fit():
    buckets = exact_dedup.grow_directory({0: 5, 1: 1, 7: 1}, depth=3, capacity=4)
    assert buckets == [(0, 0, 3), (1, 1, 3), (2, 3, 2), (4, 7, 1)]


def test_chains_number_texts_with_one_key(spark):
    documents = spark.createDataFrame([(at, f"text {at}", "", "") for at in range(20)], DOCUMENT)
    index = exact_dedup.build_index(documents, capacity=1, max_depth=2, key_bits=2)
    entries = index.entries.collect()
    for key in {row.key for row in entries}:
        chain = sorted(row.chain for row in entries if row.key == key)
        assert chain == list(range(len(chain)))
    # Colliding texts are told apart by their bytes.
    assert {row.content for row in index.texts.collect()} == {f"text {at}" for at in range(20)}


def test_documents_find_their_entry_through_the_directory(spark):
    choose = random.Random(9)
    documents = spark.createDataFrame([(at, f"Text {choose.randrange(300)}", "", "") for at in range(900)], DOCUMENT)
    expected = {}
    for row in documents.collect():
        expected[row.text.lower()] = max(row.doc_id, expected.get(row.text.lower(), 0))
    index = exact_dedup.build_index(documents, capacity=20, max_depth=6)
    assert len(index.first_cells) > 10 and index.texts is None
    key = index.key(exact_dedup.folded(F.col("text")))
    found = documents.select("text", index.bucket(key).alias("bucket"), key.alias("key")).join(index.entries, ["bucket", "key"])
    assert found.count() == 900 and {row.text.lower(): row.keep_id for row in found.collect()} == expected
    for key_bits in (64, 5):  # with and without collisions
        left = exact_dedup.drop_exact_duplicates(documents, capacity=20, max_depth=6, key_bits=key_bits)
        assert sorted(row.doc_id for row in left.collect()) == sorted(expected.values())


def brute_components(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for a, x in enumerate(prints):
        for b, y in enumerate(prints[:a]):
            if (x ^ y).bit_count() <= radius:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return [group.index(g) for g in group]


def test_fingerprint_links_connect_all_neighbours(spark):
    choose = random.Random(7)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):  # clusters around random centres, chained by single bits
        value = choose.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            value ^= 1 << choose.randrange(64) | 1 << choose.randrange(64)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(value,) for value in signed], "fp long")
    expected = brute_components(prints, 2)
    for tree_size in (4_096, 3):  # small trees force large shards to be split
        links = simhash.fingerprint_links(frame, 2, tree_size)
        found = {row.node: row.component for row in connected_components(links).collect()}
        groups = [found.get(value, value) for value in signed]
        assert [groups.index(group) for group in groups] == expected


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"word{at}" for at in range(2_000))
    texts = [long, long.upper() + " end", None, "", " \n", "one two", "One\ttwo", "something else entirely here"]
    documents = spark.createDataFrame([(at, text, "", "") for at, text in enumerate(texts)], DOCUMENT)
    rows = simhash.near_duplicates(documents).collect()
    assert {row.doc_id: row.component_id for row in rows} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 5: 5, 6: 5, 7: 7}
    assert {row.fingerprint for row in rows if row.doc_id in (2, 3, 4)} == {"0" * 16}
    left = simhash.drop_near_duplicates(documents)
    assert sorted(row.doc_id for row in left.collect()) == [0, 2, 5, 7] and left.columns == documents.columns
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(at, at + 1) for at in range(50)] + [(100, other) for other in range(101, 160)] + [(7, 7), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {row.node: row.component for row in found.collect()} == (
        {at: 0 for at in range(51)} | {at: 100 for at in range(100, 160)}
    )
