"""Misspelt names against comparing all pairs, and gazetteer updates on small lists."""

from __future__ import annotations

import datetime as dt
import random

from tests.builders import places
from wayfare.operators import gazetteer


def edits_between(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for at, letter in enumerate(one, 1):
        before, row[0] = row[0], at
        for to, wanted in enumerate(other, 1):
            before, row[to] = row[to], min(row[to] + 1, row[to - 1] + 1, before + (letter != wanted))
    return row[-1]


def merged_list(spark, rows):
    schema = "geoname_id long, name string, latitude double, longitude double, feature_code string, country_code string, source string, modified date"
    return spark.createDataFrame(rows, schema)


def test_suggestions_equal_comparing_all_pairs(spark):
    choose = random.Random(11)
    sizes = [1, 2, 3, 5, 8, 21, 22, 23, 24, 25, 26, 27, 28, 41]
    known = {"".join(choose.choices("abcdé ", k=size)).strip() or "x" for size in sizes for _ in range(6)}
    known = sorted({" ".join(name.split()).replace("é", "e") for name in known})
    names = ["zzzzzzz", "a", "Hôtel-"]
    for name in known:
        letters = list(name)
        for _ in range(choose.randrange(1, 4)):
            at = choose.randrange(len(letters) + 1)
            letters[at : at + choose.randrange(2)] = choose.choice(["", "a", "b", "q"])
        names.append("".join(letters))
    population = {name: choose.choice([None, 5, 5, 70]) for name in known}
    gazette = places(spark, *[
        {"geoname_id": at, "name": name, "population": population[name]} for at, name in enumerate(known)
    ])
    rows = [(at, name, None, None, None, None, "s", None) for at, name in enumerate([*names, names[3], None, "..."])]
    found = {row.search_name: row for row in gazetteer.misspelt_place_names(gazette, merged_list(spark, rows)).collect()}
    plain = [" ".join(name.lower().replace("ô", "o").replace("-", " ").split()) for name in names]
    assert found.keys() == set(plain) - set(known) - {""}
    for name, row in found.items():
        near = [
            (edits_between(name, other), population[other] is None, -(population[other] or 0), other, at)
            for at, other in enumerate(known)
        ]
        edits, _, _, suggestion, place = min(near)
        expected = (suggestion, edits, place) if edits <= 2 else (None, None, None)
        assert (row.suggestion, row.edits, row.geoname_id) == expected, name


def test_update_adds_missing_places_once(spark):
    day = dt.date(2020, 1, 1)
    gazette = places(
        spark, {"geoname_id": 1, "name": "Old Town", "latitude": 10.0, "longitude": 179.999},
        {"geoname_id": 2, "name": None}, {"geoname_id": 3, "name": "Mill", "latitude": 1.0, "longitude": 1.0},
    )
    rows = [
        (10, "old-town", 10.0, -179.999, "PPL", "A", "s", day),  # known, across the date line
        (11, "Mill", 2.0, 1.0, "PPL", "A", "s", day), (12, "MILL", 2.001, 1.0, "PPL", "B", "t", dt.date(2021, 1, 1)),
        (13, "Mill", 2.001, 1.0, "PPL", "C", "t", dt.date(2021, 1, 1)),  # one place with 11 and 12
        (14, None, 1.0, 1.0, "PPL", "A", "s", day), (15, "Mill", None, 1.0, "PPL", "A", "s", day), (16, " . ", 1.0, 1.0, None, None, "s", day),
        (17, "Lone", 5.0, 5.0, None, None, "s", day),
    ]
    merged = merged_list(spark, rows)
    updated = gazetteer.updated_gazetteer(gazette, merged)
    assert sorted((row.geoname_id, row.country_code, row.added) for row in updated.collect()) == [
        (1, None, False), (2, None, False), (3, None, False), (12, "B", True), (17, None, True),
    ]
    assert {row.geoname_id for row in gazetteer.unusable_places(merged).collect()} == {14, 15, 16}
    assert gazetteer.updated_gazetteer(updated, merged).where("added").count() == 0
    assert gazetteer.updated_gazetteer(gazette, merged.limit(0)).count() == 3


def test_keys_of_names_are_not_broadcast(spark):
    found = gazetteer.misspelt_place_names(
        places(spark, {"geoname_id": 1, "name": "Springfield"}), merged_list(spark, [(2, "Springfeld", None, None, None, None, None, None)])
    )
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan
    assert [(row.suggestion, row.edits, row.geoname_id) for row in found.collect()] == [("springfield", 1, 1)]
