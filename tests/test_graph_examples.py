"""Follow-graph analytics on small hand-built graphs and dump lines."""

from __future__ import annotations

import pytest

from tests.builders import pairs
from wayfare.operators import graph as ops
from wayfare.sources.social import follow_pairs

# A console dump as a database client prints it; all of it is made up for the test.
DUMP = [
    " follower | followed ",
    "----------+----------",
    "       21 |       34",
    "       34 |       21",
    "       21 |       55",
    "       21 |       34",
    "(4 rows)",
    "",
    " Schema | Name | Owner",
    " public | v7x8 | table",
]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_dump_parse_and_sample_graph(spark):
    edges = ops.graph_edges(follow_pairs(_lines(spark, DUMP)))
    got = sorted(tuple(r) for r in edges.collect())
    assert got == [(7, 8, 1), (21, 34, 2), (21, 55, 1), (34, 21, 1)]


def test_parse_rules(spark):
    lines = ["-12 | 34", "1.5 | 3", "7 |", "5\t6", "1 | 2 | 3", "3000000000 | 4",
             "99999999999999999999 | 1", "0007 | 0008"]
    got = [tuple(r) for r in follow_pairs(_lines(spark, lines)).collect()]
    assert got == [(12, 34), (5, 6), (3000000000, 4), (7, 8)]


def test_weights_and_unweighted_edges(spark):
    p = pairs(spark, (1, 2), (1, 2), (2, 1), (1, 3), (2, 3), (4, 4))
    weighted = sorted(tuple(r) for r in ops.graph_edges(p).collect())
    assert weighted == [(1, 2, 2), (1, 3, 1), (2, 1, 1), (2, 3, 1), (4, 4, 1)]
    assert sum(w for *_, w in weighted) == p.count()
    unweighted = {r["weight"] for r in ops.graph_edges(p, weighted=False).collect()}
    assert unweighted == {1}


def test_most_active_user_tie_goes_to_smallest_id(spark):
    edges = ops.graph_edges(pairs(spark, (2, 1), (2, 3), (1, 2), (1, 3)))
    assert [tuple(r) for r in ops.most_active_user(edges).collect()] == [(1,)]
    assert ops.most_active_user(ops.graph_edges(pairs(spark, (1, 2)).limit(0))).count() == 0


def test_degrees_distribution_and_mutual_pairs(spark):
    edges = ops.graph_edges(pairs(spark, (1, 2), (2, 1), (1, 3), (3, 3), (4, 1)))
    degrees = {r["id"]: (r["out_degree"], r["in_degree"]) for r in ops.user_degrees(edges).collect()}
    assert degrees == {1: (2, 2), 2: (1, 1), 3: (1, 2), 4: (1, 0)}
    dist = dict(ops.out_degree_distribution(edges).collect())
    assert dist == {2: 1, 1: 3}
    assert [tuple(r) for r in ops.mutual_follow_pairs(edges).collect()] == [(1, 2)]


def test_vertices_and_triplets(spark):
    edges = ops.graph_edges(pairs(spark, (1, 10), (10, 1), (1, 11)))
    vertices = ops.graph_vertices(edges)
    assert sorted(tuple(r) for r in vertices.collect()) == [(1, 1), (10, 10), (11, 11)]
    triplets = sorted(tuple(r) for r in ops.graph_triplets(edges, vertices).collect())
    assert triplets == [(1, 1, 10, 10, 1), (1, 1, 11, 11, 1), (10, 10, 1, 1, 1)]


def plain_pagerank(edges: list[tuple[int, int]], tol: float = 0.0001) -> dict[int, float]:
    """The same iteration over a plain edge list."""
    out = {src: [d for s, d in edges if s == src] for src, _ in edges}
    ranks = {node: 0.15 for edge in edges for node in edge}
    deltas = dict(ranks)
    while any(delta > tol for delta in deltas.values()):
        received = dict.fromkeys(ranks, 0.0)
        for src, targets in out.items():
            for dst in targets:
                received[dst] += 0.85 * deltas[src] / len(targets) if deltas[src] > tol else 0.0
        deltas = received
        ranks = {node: rank + deltas[node] for node, rank in ranks.items()}
    return {node: rank * len(ranks) / sum(ranks.values()) for node, rank in ranks.items()}


def test_pagerank_matches_a_plain_loop(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 2), (4, 2), (4, 5), (6, 6), (7, 3)]
    ranks = dict(ops.pagerank(ops.graph_edges(pairs(spark, *edges))).collect())
    assert ranks == pytest.approx(plain_pagerank(edges), rel=1e-9)
    assert [tuple(r) for r in ops.top_ranked(ops.pagerank(ops.graph_edges(pairs(spark, *edges)))).collect()] == [
        (max(ranks, key=ranks.get),)
    ]


def test_pagerank_round_limit_raises(spark):
    edges = ops.graph_edges(pairs(spark, (1, 2), (2, 3), (3, 1)))
    with pytest.raises(ops.PageRankDidNotConverge):
        ops.pagerank(edges, tol=1e-12, max_rounds=3)


def test_pagerank_splitting_hot_sources_gives_the_same_ranks(spark):
    star = [(1, d) for d in range(2, 40)] + [(d, 1) for d in range(2, 40, 3)] + [(5, 7), (7, 5)]
    edges = ops.graph_edges(pairs(spark, *star))
    plain = dict(ops.pagerank(edges).collect())
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # one task holds all edges: no source is split
    try:
        split = dict(ops.pagerank(edges).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert plain.keys() == split.keys()
    assert max(abs(plain[k] - split[k]) for k in plain) < 1e-12
