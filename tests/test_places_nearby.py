"""Gazetteer names in any spelling, and near-duplicates against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

from tests.builders import places
from wayfare.functions.geo import sets_within
from wayfare.functions.text import plain_name
from wayfare.operators import places as ops


def metres(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, point)) for point in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def test_plain_names_ignore_case_accents_and_punctuation():
    assert plain_name(" Láké-Dor.") == plain_name("LAKE  DOR") == "lake dor"
    assert plain_name("Láke") == "lake" and plain_name("--") == plain_name(None) == ""


def test_lookup_lists_each_name_by_population(spark):
    rows = [
        {"geoname_id": 1, "name": "Ábc", "ascii_name": "Abc", "alternate_names": "ABC,Town-X,,", "population": 5},
        {"geoname_id": 2, "name": "abc", "ascii_name": "abc", "population": 9},
        {"geoname_id": 3, "name": "ABC", "ascii_name": "...", "population": 5},
    ]
    found = sorted(tuple(row) for row in ops.place_name_lookup(places(spark, *rows)).collect())
    assert found == [("abc", 1, 2, 9), ("abc", 2, 1, 5), ("abc", 3, 3, 5), ("town x", 1, 1, 5)]


def test_near_duplicates_match_brute_force(spark):
    choose, rows = random.Random(4), []
    for centre in [(10.0, 20.0), (60.0, 179.9995), (60.0, -179.9995), (89.9999, 0.0), (-33.0, -70.0)]:
        for _ in range(25):
            lat = min(90.0, centre[0] + choose.uniform(-0.01, 0.01))
            lon = (centre[1] + choose.uniform(-0.01, 0.01) + 180) % 360 - 180
            rows.append((choose.choice(["Lake Dor", "láke-dor", "Hill"]), lat, lon))
    rows += [("Twin", 1.0, 1.0)] * 3 + [(None, 1.0, 1.0), ("...", 1.0, 1.0), ("Twin", None, None)]
    table = [dict(geoname_id=at, name=n, latitude=lat, longitude=lon) for at, (n, lat, lon) in enumerate(rows)]
    group = list(range(len(rows)))
    for a, (name, *x) in enumerate(rows):
        for b, (other, *y) in enumerate(rows[:a]):
            same = plain_name(name) and plain_name(name) == plain_name(other)
            if same and None not in (*x, *y) and metres(x, y) <= 500:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    sizes = Counter(group)
    kinds = {keep: len({rows[at] for at, g in enumerate(group) if g == keep}) for keep in sizes}
    expected = [(at, keep, sizes[keep]) for at, keep in enumerate(group) if kinds[keep] > 1]
    found = ops.near_duplicate_places(places(spark, *table)).collect()
    assert sorted(tuple(row) for row in found) == expected and expected


def test_crowds_of_points_meet_like_all_their_pairs(spark):
    choose, points = random.Random(8), []
    # About 300 m wide crowds whose nearest points lie up to 700 m apart, some across the date line.
    for at, lon in enumerate([0.0, 0.0074, 0.0151, 0.0229, 0.0302, 179.998, -179.9955, -179.9882]):
        points += [(at, choose.uniform(-0.001, 0.001), lon + choose.uniform(-0.0013, 0.0013)) for _ in range(60)]
    points = [(at, lat, (lon + 180) % 360 - 180) for at, lat, lon in points]
    points += [(9, 90.0, 5.0), (9, 90.0, 70.0), (10, 89.9955, 0.0), (10, 89.9955, 0.00001)]
    expected = {(a, b) for a, *x in points for b, *y in points if metres(x, y) <= 500}
    left = spark.createDataFrame(points, "key int, lat double, lon double")
    found = [tuple(row) for row in sets_within(left, left.toDF("other", "lat2", "lon2"), 500.0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert 11 < len(expected) < 25
