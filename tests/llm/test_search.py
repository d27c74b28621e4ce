"""Word search against scoring every document on its own."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from wayfare.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_search(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(plain_words(text))) for doc_id, text in documents]
    holding = Counter(word for _, words in counts for word in words)
    total, length = sum(1 for _, words in counts if words), sum(words.total() for _, words in counts)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id] |= set(plain_words(text))
    rows = []
    for item_id, query in queries.items():
        scores = []
        for doc_id, words in counts:
            slack = 100 - 50 + (50 * words.total() * total) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[word] + 1)))
                * ((1_000_000_000 * words[word]) // (1000 * words[word] + 20 * slack))
                for word in query & words.keys()
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("most_words", [100_000, 12])
def test_ranking_equals_scoring_each_document(spark, most_words):
    choose = random.Random(2)
    vocabulary = [f"w{at}" for at in range(30)] + ["É", "é", "Straße", "日本"]
    texts = [" ".join(choose.choices(vocabulary, range(34, 0, -1), k=choose.randrange(60))) for _ in range(150)]
    documents = [(at, text) for at, text in enumerate(texts)]
    documents += [(200, None), (201, ""), (202, "-- !"), (None, texts[0]), (3, "w1, W1; w2"), (204, texts[4]), (205, texts[4])]
    items = [(at, " ".join(choose.sample(vocabulary, 8))) for at in range(12)]
    items += [(20, None), (21, "..."), (22, "unheard"), (None, "w3 w4"), (5, "w20 w21"), (5, "w20 w21")]
    found = search.search(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(4),
        spark.createDataFrame(items, "item_id long, text string"),
        k=7, most_words=most_words,
    )
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_search(documents, items, 7)))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(documents, items.limit(0)).count() == 0
    assert search.search(documents.limit(0), items).count() == 0


def test_shared_sums_add_up_to_every_query():
    choose = random.Random(4)
    queries = [set(choose.sample(range(20), choose.randrange(15))) for _ in range(40)]
    sums = search.share_sums(queries, 20)
    held = [{term} for term in range(20)]
    for one, other in sums.pairs:
        assert not held[one] & held[other]
        held.append(held[one] | held[other])
    for query, nodes in zip(queries, sums.queries):
        assert sorted(term for node in nodes for term in held[node]) == sorted(query)
    assert len(sums.pairs) + sum(map(len, sums.queries)) < sum(map(len, queries))
