"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.steps import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges(a, b); a component's smallest node names it.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which need a
    logarithmic number of rounds in practice. Every round only joins and combines edges, so
    a node with very many links is never gathered in one task. Nulls and loops are ignored.
    """
    edges = kept(ordered(edges.select("a", "b").where("a <> b")))
    state = measure(edges)
    while state[0]:
        edges = kept(small_star(large_star(edges)))
        last, state = state, measure(edges)
        if state == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def ordered(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node `a` to its smaller node `b`."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def measure(edges: DataFrame) -> tuple[int, int]:
    """Number of links and an order-free checksum, to notice when nothing changes."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
    return row[0], row[1] or 0


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.where("b > a")
        .join(smallest, "a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()
