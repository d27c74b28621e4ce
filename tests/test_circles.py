"""Circles and core levels on random graphs, against plain searches."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.builders import pairs
from wayfare.operators import circles


def reachable(edges: list[tuple[int, int]], start: int) -> set[int]:
    following = defaultdict(set)
    for src, dst in edges:
        following[src].add(dst)
    seen, waiting = {start}, [start]
    while waiting:
        new = following[waiting.pop()] - seen
        seen |= new
        waiting += new
    return seen


def plain_cores(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Take away the users with fewest links, one at a time."""
    links = defaultdict(set)
    for a, b in edges:
        links[a], links[b]
        if a != b:
            links[a].add(b)
            links[b].add(a)
    cores, level = {}, 0
    while links:
        user = min(links, key=lambda user: len(links[user]))
        level = max(level, len(links[user]))
        cores[user] = level
        for other in links.pop(user):
            links[other].discard(user)
    return cores


def random_edges(seed: int, users: int, number: int) -> list[tuple[int, int]]:
    choose = random.Random(seed)
    ids = [choose.getrandbits(62) for _ in range(users)]
    return [(choose.choice(ids), choose.choice(ids)) for _ in range(number)]


@pytest.mark.parametrize("seed, users, number", [(1, 40, 55), (2, 30, 70), (3, 60, 60)])
def test_circles_and_cores_equal_plain_searches(spark, seed, users, number):
    edges = random_edges(seed, users, number)
    edges += edges[:5] + [(7, 7), (100, 101), (101, 102), (102, 103), (103, 100), (103, 110), (110, 111), (111, 110)]
    graph = pairs(spark, *edges)
    found = {row.id: (row.circle_id, row.members) for row in circles.mutual_reach_circles(graph).collect()}
    reach = {user: reachable(edges, user) for user in {user for edge in edges for user in edge}}
    together = {user: {other for other in reach[user] if user in reach[other]} for user in reach}
    assert found == {user: (min(circle), len(circle)) for user, circle in together.items()}
    assert {row.id: row.core for row in circles.user_core_levels(graph).collect()} == plain_cores(edges)


def test_only_users_above_a_fallen_contact_lose_it(spark):
    """A popular user who falls from 90 to 40 stays above most of its contacts."""
    links = spark.createDataFrame([(1, 2, 5), (1, 3, 60), (1, 4, 60), (1, 5, 99)], "id long, contact long, contact_links long")
    fell = spark.createDataFrame([(1, 90, 40)], "id long, was long, now long")
    cores = spark.createDataFrame([(1, 40), (2, 5), (3, 50), (4, 40), (5, 95)], "id long, core long")
    assert [tuple(row) for row in circles.lost_supporters(links, fell, cores).collect()] == [(3, 1)]


def test_graphs_without_links(spark):
    for graph in (pairs(spark, (1, 1)), pairs(spark, (1, 1)).limit(0)):
        ids = [1] if graph.count() else []
        assert [tuple(row) for row in circles.mutual_reach_circles(graph).collect()] == [(user, user, 1) for user in ids]
        assert [tuple(row) for row in circles.user_core_levels(graph).collect()] == [(user, 0) for user in ids]
