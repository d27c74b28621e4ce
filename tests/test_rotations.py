"""Journeys, ground stays and late runs on small tables, against plain searches."""

from __future__ import annotations

import datetime as dt
import heapq
import random

from tests.builders import flights
from wayfare.operators import rotations


def plain_arrivals(legs: list[tuple], start: str, change: int) -> dict[str, int]:
    """Earliest arrivals by Dijkstra's algorithm over (origin, dest, departure, arrival)."""
    best, queue = {}, [(0, start)]
    while queue:
        now, airport = heapq.heappop(queue)
        if airport in best:
            continue
        best[airport] = now
        ready = now if airport == start else now + change
        for origin, dest, departure, arrival in legs:
            if origin == airport and departure >= ready and dest not in best:
                heapq.heappush(queue, (arrival, dest))
    return best


def test_earliest_arrivals_equal_a_plain_search(spark):
    choose = random.Random(5)
    airports = [f"A{at}" for at in range(14)]
    leave = dt.datetime(2008, 5, 10, 6)
    rows, legs = [], []
    for number in range(90):
        origin, dest = choose.choices(airports[:12], k=2) if number else ("A12", "A13")
        departure, length = choose.randrange(3 * 1440), choose.randrange(1, 600)
        day, clock = divmod(departure, 1440)
        landing = (clock + length) % 1440
        rows.append({
            "FlightNum": number, "Origin": origin, "Dest": dest, "DayofMonth": 10 + day,
            "CRSDepTime": clock // 60 * 100 + clock % 60, "CRSArrTime": landing // 60 * 100 + landing % 60,
        })
        legs.append((origin, dest, departure - 360, departure - 360 + length))
    rows.append({"FlightNum": 500, "Origin": "A0", "Dest": "A13", "DayofMonth": 31, "Month": 6, "CRSArrTime": 1000})
    table = flights(spark, *rows, *rows[:9])
    found = {row.airport: row for row in rotations.earliest_arrival_by_timetable(table, "A0", leave).collect()}
    expected = plain_arrivals([leg for leg in legs if leg[2] >= 0], "A0", 30)
    assert {airport: row.minutes for airport, row in found.items() if row.minutes is not None} == expected
    assert found["A13"].arrival_date is None and found["A13"].arrival_time is None
    for airport, minutes in expected.items():
        moment = leave + dt.timedelta(minutes=minutes)
        assert (found[airport].arrival_date, found[airport].arrival_time) == (moment.date(), moment.hour * 100 + moment.minute)


def flown(number: int, day: int, leaves: int, lands: int, dest: str, delay: int = 0, **values) -> dict:
    return {
        "FlightNum": number, "TailNum": "N1", "DayofMonth": day, "CRSDepTime": leaves, "CRSArrTime": lands, "Dest": dest,
        "DepDelay": 0, "ArrDelay": delay, **values,
    }


def test_ground_stays_over_midnight(spark):
    table = flights(
        spark,
        flown(1, 10, 2000, 2300, "X"), flown(2, 12, 0, 100, "Y"),  # at X until exactly midnight of the 12th
        flown(3, 11, 900, 1000, "X", TailNum="N2"), flown(4, 12, 0, 200, "Y", TailNum="N2"),
        flown(5, 12, 700, 800, "X", TailNum="N3"), flown(6, 12, 900, 1000, "Y", TailNum="N3"),
        flown(7, 12, 700, 800, "X", TailNum="N4"), flown(8, 12, 800, 1000, "Y", TailNum="N4"),  # leaves at once
    )
    found = {(row.airport, row.date.day): row.peak for row in rotations.aircraft_on_ground_by_day(table).collect()}
    assert found == {("X", 10): 1, ("X", 11): 2, ("X", 12): 1}


def test_late_runs(spark):
    delays = [20, 3, 15, None, 40, 2, 16, 17]
    table = flights(spark, *[flown(at, 10 + at, 900, 1000, "X", delay) for at, delay in enumerate(delays)], flown(9, 10, 900, 1000, "X", 1, TailNum="N2"))
    runs = [tuple(row) for row in rotations.longest_late_run_by_aircraft(table).collect()]
    assert runs == [("N1", 2, dt.date(2008, 5, 12), dt.date(2008, 5, 14))]
