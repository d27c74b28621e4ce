"""Flight history: replays of the deliveries, stored history in any order, folders read."""

from __future__ import annotations

import datetime as dt
import random

from tests.builders import flights
from wayfare.operators import history
from wayfare.sources import stores


def delivered(hour: int, number: int = 1, **values) -> dict:
    return {"FlightNum": number, "received_at": dt.datetime(2008, 6, 1, hour), **values}


DELIVERIES = [
    delivered(1, ArrDelay=5), delivered(2, ArrDelay=5), delivered(3, ArrDelay=9), delivered(4, ArrDelay=5),
    delivered(5, ArrDelay=None), delivered(5, ArrDelay=7), delivered(5, ArrDelay=6), delivered(1, ArrDelay=5),
    delivered(2, number=2, ArrDelay=1, Month=7), delivered(4, number=2, ArrDelay=1, Month=7),
]


def rows(frame) -> list[tuple]:
    found = [(r.FlightNum, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.ArrDelay) for r in frame.collect()]
    return sorted(found, key=str)


EXPECTED = [(1, 1, 3, 5), (1, 3, 4, 9), (1, 4, 5, 5), (1, 5, None, 7), (2, 2, None, 1)]


def test_versions_open_only_on_changes(spark):
    table = history.versions(history.flight_deliveries(flights(spark, *DELIVERIES)))
    assert rows(table) == EXPECTED
    known = {row.FlightNum: row.ArrDelay for row in history.known_at(table, dt.datetime(2008, 6, 1, 3)).collect()}
    assert known == {1: 9, 2: 1}
    assert history.flight_deliveries(flights(spark, DELIVERIES[0]).limit(0)).count() == 0


def test_history_equals_a_replay_of_the_deliveries(spark, sf0001):
    deliveries = spark.read.parquet(f"{sf0001}/flights.parquet")
    table = history.versions(history.flight_deliveries(deliveries)).cache()
    for moment in (dt.datetime(2006, 9, 1), dt.datetime(2007, 7, 15, 12), dt.datetime(2010, 1, 1)):
        replay = history.versions(history.flight_deliveries(deliveries.where(deliveries.received_at <= moment)))
        replay = replay.where("valid_to is null").drop("valid_from", "valid_to")
        known = history.known_at(table, moment).drop("valid_from", "valid_to")
        assert known.exceptAll(replay).isEmpty() and replay.exceptAll(known).isEmpty()


def test_stored_history_does_not_depend_on_the_order(spark, scratch):
    deliveries = DELIVERIES + DELIVERIES[:2]
    random.Random(1).shuffle(deliveries)
    for at in range(0, len(deliveries), 4):
        stores.add_to_history(flights(spark, *deliveries[at : at + 4]), f"{scratch}/history")
    assert rows(stores.read_history(spark, f"{scratch}/history")) == EXPECTED


def test_readers_open_only_current_folders(spark, scratch):
    for at in range(6):
        stores.upsert_latest_flights(flights(spark, delivered(at, ArrDelay=at), delivered(0, number=2, Month=7)), scratch)
    stores.upsert_latest_flights(flights(spark, delivered(9, ArrDelay=9)), scratch)
    table = stores.read_latest_flights(spark, scratch)
    assert {(row.FlightNum, row.ArrDelay) for row in table.collect()} == {(1, 9), (2, None)}
    folders = {file.rsplit("/", 1)[0].split("/data/")[1] for file in table.inputFiles()}
    assert folders == {"version=7/Year=2008/Month=5", "version=6/Year=2008/Month=7"}
