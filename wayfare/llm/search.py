"""Ranked word search for many queries at once, sharing the work that they have in common.

What a word adds to a document's score does not depend on the query, so queries that share
words share partial scores. Sets of words that several queries hold are mined first. Each set
is a node whose partial score is the sum of two smaller ones, down to single words, and every
query is the sum of a few nodes. For a block of documents each node is computed once and then
serves all queries above it.

Documents are read twice: once for the counts of the whole corpus, once to score them. Queries
come in blocks of a bounded number of words, each with its own pair of passes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters A-Z become small, all other ASCII characters but digits and a-z become blanks.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
CELLS = 1 << 21  # partial scores held at once: nodes times documents of a block
FOUND = "item long, doc_id long, score long"


def words(text: str | None) -> list[bytes]:
    """The words of a whole text in UTF-8: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class SharedSums(NamedTuple):
    """How to add partial scores up: node `terms + i` is the sum of the nodes `pairs[i]`."""

    terms: int
    pairs: list[tuple[int, int]]
    queries: list[list[int]]  # the nodes whose sum is the score of each query


def share_sums(queries: list[set[int]], terms: int) -> SharedSums:
    """Mine sets of terms that several of the queries hold.

    Each query is a list with its commonest parts first. Neighbours that stand together in
    two or more queries become one part, over and over, until no pair repeats.
    """
    parts = [list(query) for query in queries]
    pairs: list[tuple[int, int]] = []
    while True:
        held = Counter(part for query in parts for part in query)
        for query in parts:
            query.sort(key=lambda part: (-held[part], part))
        together = Counter(pair for query in parts for pair in zip(query, query[1:]))
        merged: dict[tuple[int, int], int] = {}
        for query in parts:
            at = 0
            while at + 1 < len(query):
                pair = (query[at], query[at + 1])
                # A pair gives way to the next one if that stands in more queries.
                following = together[(query[at + 1], query[at + 2])] if at + 2 < len(query) else 0
                if together[pair] > 1 and together[pair] >= following:
                    query[at : at + 2] = [merged.setdefault(pair, terms + len(pairs) + len(merged))]
                at += 1
        if not merged:
            return SharedSums(terms, pairs, parts)
        pairs.extend(merged)


class Statistics(NamedTuple):
    """Documents with words, their words with repeats, and the score weight of every term."""

    documents: int
    words: int
    weights: np.ndarray


def term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> Statistics:
    """Count the corpus: which documents hold each term of `numbers`, and all words."""
    terms = len(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(terms + 2, np.int64)  # the last two: documents with words, words
        for batch in batches:
            for text in batch.column(0):
                found = words(text.as_py())
                holding[[numbers[word] for word in numbers.keys() & set(found)]] += 1
                holding[terms] += bool(found)
                holding[terms + 1] += len(found)
        term = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(holding[term])], ["term", "documents"])

    counted = documents.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    holding = np.zeros(terms + 2, np.int64)
    for term, number in counted.collect():  # one row for each term of a block of queries
        holding[term] = number
    total, length = int(holding[terms]), int(holding[terms + 1])
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * number + 1))) for number in holding[:terms].tolist()]
    return Statistics(total, length, np.array(weights, np.int64))


class Scorer:
    """Scores blocks of documents for all queries and keeps the best of each query."""

    def __init__(self, numbers: dict[bytes, int], sums: SharedSums, statistics: Statistics, k: int):
        self.numbers, self.sums, self.statistics, self.k = numbers, sums, statistics, k
        self.block = max(1, CELLS // (sums.terms + len(sums.pairs) + 1))
        nothing = np.zeros(0, np.int64)
        self.best = [(nothing, nothing) for _ in sums.queries]  # (scores, doc_ids)

    def partial_scores(self, texts: list[str | None]) -> np.ndarray:
        """One row for each node, one column for each text."""
        total, length, weights = self.statistics
        term, column, times, slack = [], [], [], []
        for at, text in enumerate(texts):
            found = words(text)
            repeats = Counter(map(self.numbers.get, found))
            repeats.pop(None, None)
            term += repeats.keys()
            times += repeats.values()
            column += [at] * len(repeats)
            slack.append(50 + (50 * len(found) * total) // max(length, 1))
        term, column, times = (np.array(values, np.int64) for values in (term, column, times))
        scores = np.zeros((self.sums.terms + len(self.sums.pairs), len(texts)), np.int64)
        slack = np.array(slack, np.int64)
        scores[term, column] = weights[term] * ((1_000_000_000 * times) // (1000 * times + 20 * slack[column]))
        for node, (one, other) in enumerate(self.sums.pairs, self.sums.terms):
            np.add(scores[one], scores[other], out=scores[node])
        return scores

    def add(self, texts: list[str | None], doc_ids: np.ndarray) -> None:
        scores = self.partial_scores(texts)
        for query, nodes in enumerate(self.sums.queries):
            total = scores[nodes].sum(axis=0)
            best, ids = self.best[query]
            least = best[-1] if len(best) == self.k else 1
            good = np.flatnonzero(total >= least)
            if len(good):
                best, ids = np.concatenate([best, total[good]]), np.concatenate([ids, doc_ids[good]])
                order = np.lexsort((ids, -best))[: self.k]
                self.best[query] = best[order], ids[order]


def best_documents(documents: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """The `k` best documents of each task and query: item (place in `queries`), doc_id, score."""
    terms = sorted(set().union(*queries))
    numbers = {word: at for at, word in enumerate(terms)}
    sums = share_sums([{numbers[word] for word in query} for query in queries], len(terms))
    statistics = term_counts(documents, numbers)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(numbers, sums, statistics, k)
        for batch in batches:
            for start in range(0, len(batch), scorer.block):
                part = batch.slice(start, scorer.block)
                scorer.add(part.column(1).to_pylist(), part.column(0).to_numpy())
        sizes = [len(ids) for _, ids in scorer.best]
        scores, ids = (np.concatenate([pair[side] for pair in scorer.best]) for side in (0, 1))
        item = np.repeat(np.arange(len(sizes)), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return named.mapInArrow(score, FOUND)


def query_blocks(items: DataFrame, most_words: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """(item_id, distinct words) of all items, in blocks of about `most_words` words."""
    block, size = [], 0
    for item_id, texts in items.groupBy("item_id").agg(F.collect_list("text")).orderBy("item_id").toLocalIterator():
        found = sorted(set(words(" ".join(texts))))
        if block and size + len(found) > most_words:
            yield block
            block, size = [], 0
        block.append((item_id, found))
        size += len(found)
    if block:
        yield block


def search(documents: DataFrame, items: DataFrame, k: int = 50, most_words: int = 100_000) -> DataFrame:
    """The `k` best documents(doc_id, text) of each of items(item_id, text), by shared words.

    Columns: item_id, rank (from 1), doc_id and score, equal scores by smaller doc_id. A word
    counts more the fewer documents hold it and the oftener it stands in a document, less in
    long ones; how often the item repeats it does not matter. Items or documents without
    words give no rows. Rows that repeat an item_id are one item with all their words.
    Documents without doc_id count in the statistics but are not ranked, and a repeated
    doc_id can take several ranks.
    """
    results = None
    for block in query_blocks(items, most_words):
        found = best_documents(documents, [query for _, query in block], k)
        # First within groups of tasks, so that no task sorts what all tasks found for an item.
        order = [F.desc("score"), "doc_id"]
        near = Window.partitionBy("item", "group").orderBy(*order)
        found = found.withColumn("group", F.spark_partition_id() % 64).withColumn("rank", F.row_number().over(near))
        ranked = found.where(F.col("rank") <= k).drop("group").withColumn(
            "rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))
        )
        ids = F.array(*[F.lit(item_id).cast("long") for item_id, _ in block])
        part = ranked.where(F.col("rank") <= k).select(F.get(ids, F.col("item").cast("int")).alias("item_id"), "rank", "doc_id", "score")
        results = part if results is None else results.union(part)
    if results is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return results
