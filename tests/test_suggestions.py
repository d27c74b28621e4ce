"""Follow suggestions on random graphs with hubs, against counting for every user."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.builders import pairs
from wayfare.operators.suggestions import follow_suggestions


def plain_suggestions(edges: list[tuple[int, int]], top: int) -> list[tuple[int, int, int, int]]:
    following = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            following[src].add(dst)
    rows = []
    for user in list(following):
        common = Counter(other for friend in following[user] for other in following.get(friend, ()))
        free = [(-n, other) for other, n in common.items() if other != user and other not in following[user]]
        rows += [(user, at, other, -n) for at, (n, other) in enumerate(sorted(free)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("hubs", [1, 4])
def test_suggestions_equal_counting_all_paths(spark, hubs):
    choose = random.Random(hubs)
    users = range(60)
    edges = [(choose.choice(users), choose.choice(users)) for _ in range(150)]
    for hub in (7, 20, 33):  # half of all follow each hub, and each hub follows half of all
        edges += [edge for user in users for edge in ((user, hub), (hub, user)) if choose.random() < 0.5]
    edges += [*edges[:20], (5, 5), (None, 3), (3, None)]
    found = follow_suggestions(pairs(spark, *edges), top=3, hubs=hubs)
    assert sorted(map(tuple, found.collect())) == plain_suggestions(edges, 3)


def test_many_users_can_be_hubs(spark):
    """With 20 users of like popularity, leaving out a dozen would still walk most paths."""
    choose = random.Random(9)
    edges = [(choose.randrange(90), choose.randrange(90)) for _ in range(120)]
    edges += [edge for user in range(90) for hub in range(20) for edge in ((user, hub), (hub, user)) if choose.random() < 0.3]
    found = follow_suggestions(pairs(spark, *edges), top=4, hubs=20)
    assert sorted(map(tuple, found.collect())) == plain_suggestions(edges, 4)


def test_graphs_without_paths_have_no_suggestions(spark):
    assert follow_suggestions(pairs(spark, (1, 2), (2, 1), (3, 3))).count() == 0
    assert follow_suggestions(pairs(spark)).count() == 0
