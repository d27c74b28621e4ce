"""Gazetteer analytics on small hand-built places, including the boundary cases."""

from __future__ import annotations

import math
import random

import pytest

from tests.builders import places
from wayfare.functions.geo import EARTH_RADIUS_M
from wayfare.operators import places as ops


def test_words_keep_case_and_drop_empty_tokens(spark):
    df = places(spark, {"name": "a  A"}, {"name": " a "}, {"name": None}, {"name": "b\tc &"})
    got = {r["word"]: r["count"] for r in ops.place_name_word_counts(df).collect()}
    assert got == {"a": 2, "A": 1, "b\tc": 1, "&": 1}
    ordered = [r["word"] for r in ops.place_name_word_counts(df).collect()]
    assert ordered[0] == "a"


def test_hotel_match_and_radius_boundary(spark):
    df = places(
        spark,
        {"name": "APARTHOTEL", "latitude": 0.08992, "longitude": 0.0},
        {"name": "Motel", "latitude": 0.0, "longitude": 0.0},
        {"name": "Hôtel du Lac", "latitude": 0.0, "longitude": 0.0},
        {"name": "Shotel", "latitude": None, "longitude": 0.0},
    )
    assert ops.hotels_within_radius(df, 0.0, 0.0, 10_000.0).first()[0] == 1
    assert ops.hotels_within_radius(df, 0.0, 0.0, 10_000.0, earth_radius_m=6_372_800).first()[0] == 0


def test_country_elevations_and_average(spark):
    df = places(
        spark,
        {"country_code": "CN", "dem": 10}, {"country_code": "CN", "dem": -9999},
        {"country_code": "cn", "dem": 5}, {"country_code": None, "dem": 1},
    )
    assert sorted(r[0] for r in ops.country_elevations(df, "CN").collect()) == [-9999, 10]
    assert ops.average_elevation(df, "CN").first()[0] == pytest.approx(-4994.5)
    assert ops.average_elevation(df, "XX").first()[0] is None


def test_most_common_country_missing_name_and_ties(spark):
    countries = spark.createDataFrame(
        [("Korea, Republic of", "KR"), ("Old name", "AB"), ("New name", "AB")],
        "Name string, Code string",
    )
    top_quoted = places(spark, *[{"country_code": "KR"}] * 3, {"country_code": "US"}, {"country_code": ""})
    assert ops.most_common_country(top_quoted, countries).first()[0] == "Korea, Republic of"
    top_missing = places(spark, *[{"country_code": "ZZ"}] * 3, {"country_code": "KR"})
    assert ops.most_common_country(top_missing, countries).first()[0] == ""
    tie = places(spark, {"country_code": "KR"}, {"country_code": "AB"})
    assert ops.most_common_country(tie, countries).first()[0] == "New name"
    none = places(spark, {"country_code": None})
    assert ops.most_common_country(none, countries).first()[0] == ""


def test_top_words_per_country_ranks(spark):
    rows = [{"country_code": "X", "name": f"w{i} " * (12 - i)} for i in range(12)]
    rows.append({"country_code": None, "name": "ignored"})
    got = ops.top_words_per_country(places(spark, *rows), 10).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 11))
    assert {r["word"] for r in got} == {f"w{i}" for i in range(10)}


def test_repeated_places(spark):
    df = places(
        spark,
        {"geoname_id": 5, "name": "Inn", "latitude": 1.0, "longitude": 2.0},
        {"geoname_id": 3, "name": "Inn", "latitude": 1.0, "longitude": 2.0},
        {"geoname_id": 4, "name": "inn", "latitude": 1.0, "longitude": 2.0},
        {"geoname_id": 6, "name": None, "latitude": 1.0, "longitude": 2.0},
        {"geoname_id": 7, "name": None, "latitude": 1.0, "longitude": 2.0},
    )
    assert [tuple(r) for r in ops.repeated_places(df).collect()] == [("Inn", 1.0, 2.0, 2, 3)]


def _haversine(lat1, lon1, lat2, lon2, r=EARTH_RADIUS_M):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(a, 1.0)))


def test_radius_join_equals_brute_force_near_date_line_and_poles(spark):
    rng = random.Random(7)
    centres = [("DL1", 10.0, 179.99), ("DL2", -20.0, -179.98), ("NP", 89.95, 12.0),
               ("SP", -89.99, -70.0), ("EQ", 0.0, 0.0), ("NUL", None, 5.0)]
    pts = []
    for _, lat, lon in centres:
        if lat is None:
            continue
        for _ in range(60):
            plat = max(-90.0, min(90.0, lat + rng.uniform(-0.15, 0.15)))
            plon = ((lon + rng.uniform(-1.5, 1.5) + 180.0) % 360.0) - 180.0
            pts.append({"name": "Hotel", "latitude": plat, "longitude": plon})
    pts.append({"name": "Hotel", "latitude": None, "longitude": 0.0})
    pts += [pts[0]] * 3
    airports = spark.createDataFrame(centres, "iata string, lat double, long double")
    got = dict(ops.hotels_near_airports(airports, places(spark, *pts)).collect())
    for code, lat, lon in centres:
        expected = 0 if lat is None else sum(
            1 for p in pts if p["latitude"] is not None
            and _haversine(lat, lon, p["latitude"], p["longitude"]) <= 10_000.0
        )
        assert got[code] == expected, code
    assert any(v > 0 for v in got.values())


def test_place_summary_keeps_null_code_group(spark):
    countries = spark.createDataFrame([("Alpha", "AA"), ("Alpha old", "AA")], "Name string, Code string")
    df = places(
        spark,
        {"country_code": "AA", "name": "Grand HOTEL", "dem": 10},
        {"country_code": "AA", "name": "Farm", "dem": 20},
        {"country_code": None, "name": "Hotelito", "dem": -9999},
    )
    got = sorted((tuple(r) for r in ops.place_summary_by_country(df, countries).collect()), key=str)
    assert got == [("AA", "Alpha", 2, 1, 15.0), (None, None, 1, 1, -9999.0)]
