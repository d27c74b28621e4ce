"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint sums up the shingles of a whole text in 64 bits; similar texts differ in few
of them. Two fingerprints within `radius` bits agree on at least one of `radius + 1` bit
blocks, so each fingerprint enters one shard per block. Every shard holds a BK-tree, whose
children are keyed by their integer Hamming distance to the parent; a search follows only
the edges within the radius. Shards too large for one task are split into trees that meet
each other's members pairwise, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.steps import kept
from wayfare.operators.components import connected_components

BITS = 64
SHINGLE_BATCH = 1 << 18


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a whole text, as an unsigned 64-bit integer; 0 without any word.

    Words are separated by ASCII white space, A-Z count as a-z, shorter texts form one
    shingle. A bit is set if more than half of the shingle hashes (XXH64, seed 42) have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, SHINGLE_BATCH):
        part = words[start : start + SHINGLE_BATCH + size - 1]
        shingles = map(b" ".join, zip(*(part[at:] for at in range(size))))
        digests = b"".join([xxhash.xxh64_digest(shingle, 42) for shingle in shingles])
        ones += bit_counts(np.frombuffer(digests, ">u8").astype(np.uint64))
    return sum(1 << bit for bit in np.flatnonzero(ones * 2 > total).tolist())


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set, counted eight bits at a time."""
    counts = np.zeros((8, 8), dtype=np.int64)
    lanes = np.uint64(0x0101010101010101)
    starts = np.arange(0, len(hashes), 255)  # a lane of eight bits holds 255 at most
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, starts)
        counts[:, shift] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(-1)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed 64-bit integer with the same bits."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([simhash(text, shingle_words) for text in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return compute(text)


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tree_size: int = 4_096
) -> DataFrame:
    """One row per row of documents(doc_id, text): doc_id, fingerprint and component_id.

    component_id is the smallest doc_id reachable through fingerprints that differ in at
    most `radius` bits, the row's own included. Null and empty texts share fingerprint 0.
    Null doc_ids join their group without naming it. Repeated rows stay repeated.
    """
    prints = kept(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    distinct = kept(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct.select("fp"), radius, tree_size))
    named = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    named = kept(named)
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(ids, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Only the document with the smallest doc_id of each near-duplicate group, with all columns.

    Rows that repeat a doc_id count as one document.
    """
    groups = near_duplicates(documents, shingle_words, radius)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id"))
    return documents.join(first, documents["doc_id"].eqNullSafe(first["first_id"]), "left_semi")


def fingerprint_links(fingerprints: DataFrame, radius: int, tree_size: int = 4_096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints(fp) within `radius` bits.

    Within one tree, links are reduced to one per member, which keeps its groups connected.
    """
    blocks = radius + 1
    edges = [BITS * at // blocks for at in range(blocks + 1)]
    shards = F.array(*[
        F.struct(
            F.lit(at).alias("block"),
            F.shiftrightunsigned(F.shiftleft("fp", BITS - high), BITS - high + low).alias("bits"),
        )
        for at, (low, high) in enumerate(zip(edges, edges[1:]))
    ])
    members = fingerprints.select("fp", F.explode(shards).alias("shard")).select("fp", "shard.*")
    sizes = kept(members.groupBy("block", "bits").agg(F.count("*").alias("size")).where("size > 1"))
    trees = F.ceil(F.col("size") / tree_size).cast("int")
    own = F.pmod(F.xxhash64("fp"), trees).cast("int")
    # Member of tree t meets every tree u of its shard in the unit (min(t, u), max(t, u)).
    units = (
        members.join(sizes, ["block", "bits"])
        .select("fp", "block", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), trees - 1)).alias("other"))
        .select("fp", F.xxhash64("block", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    )
    searches = sizes.agg(F.sum(F.col("size") * trees)).first()[0] or 0  # a shard of many trees needs more tasks
    tasks = max(1, searches // (blocks * tree_size))
    return (
        units.withColumn("task", F.pmod("unit", F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(lambda rows: link_units(rows, radius), "a long, b long")
        .distinct()
    )


def link_units(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Search every unit's BK-tree for its own members; one link per connected member."""
    order = np.lexsort((rows["fp"].to_numpy(), rows["unit"].to_numpy()))
    prints = rows["fp"].to_numpy()[order]
    units = rows["unit"].to_numpy()[order]
    roots = np.searchsorted(units, units)
    left, right = search_trees(prints.view(np.uint64), roots, radius)
    group = np.arange(len(prints))
    while True:  # the smallest position reachable, halving the paths each time
        low = np.minimum(group[left], group[right])
        new = group.copy()
        np.minimum.at(new, group[left], low)
        np.minimum.at(new, group[right], low)
        new = new[new]
        if np.array_equal(new, group):
            break
        group = new
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return pd.DataFrame({"a": prints[linked], "b": prints[group[linked]]})


def build_trees(prints: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees below the given roots, as sorted edge keys (parent, distance) and children.

    All members descend one level at a time; the first to reach an unused edge becomes the
    node at its end.
    """
    at, moving = roots.copy(), np.flatnonzero(roots != np.arange(len(prints)))
    keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(moving):
        distance = np.bitwise_count(prints[moving] ^ prints[at[moving]]).astype(np.int64)
        edge, first, member = np.unique(at[moving] * 128 + distance, return_index=True, return_inverse=True)
        keys.append(edge)
        children.append(moving[first])
        at[moving] = moving[first][member]
        placed = np.zeros(len(moving), dtype=bool)
        placed[first] = True
        moving = moving[~placed]
    edges, ends = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(edges)
    return edges[order], ends[order]


def search_trees(
    prints: np.ndarray, roots: np.ndarray, radius: int, block: int = 2_048
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions under one root whose distinct fingerprints lie within the radius."""
    edges, ends = build_trees(prints, roots)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(prints), block):
        query = np.arange(start, min(start + block, len(prints)))
        node = roots[query]
        while len(query):
            distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = (distance <= radius) & (node < query)
            found.append((node[near], query[near]))
            low = np.searchsorted(edges, node * 128 + np.maximum(distance - radius, 0))
            high = np.searchsorted(edges, node * 128 + distance + radius, side="right")
            steps = high - low
            query = np.repeat(query, steps)
            within = np.arange(len(query)) - np.repeat(np.cumsum(steps) - steps, steps)
            node = ends[np.repeat(low, steps) + within]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
