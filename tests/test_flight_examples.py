"""Flight analytics on small hand-built records, including the awkward cases."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from tests.builders import flights
from tests.conftest import assert_same_rows
from wayfare.operators import connections
from wayfare.operators import flights as ops

# Five made-up flights on one day: tail, origin, dest, distance, taxi in, taxi out, departure
# delay, carrier delay, weather delay.
SAMPLE = [
    ("W100", "AAA", "BBB", 400, 6, 12, 10, None, None),
    ("W100", "BBB", "AAA", 400, 4, 20, -2, None, None),
    ("W200", "AAA", "CCC", 900, 8, 16, 30, 5, 10),
    ("W300", "CCC", "BBB", 700, 10, 14, 0, 25, 0),
    ("W400", "BBB", "CCC", 700, 2, 18, -8, None, None),
]


@pytest.fixture(scope="module")
def sample(spark):
    keys = ["TailNum", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "DepDelay",
            "CarrierDelay", "WeatherDelay"]
    return flights(spark, *[dict(zip(keys, r)) for r in SAMPLE])


def test_sample_counts_and_empty_results(spark, sample):
    counts = {r["TailNum"]: r["count"] for r in ops.flights_per_aircraft(sample).collect()}
    assert counts == {"W100": 2, "W200": 1, "W300": 1, "W400": 1}
    assert ops.security_cancellations(sample).count() == 0
    assert [tuple(r) for r in ops.max_weather_delay(sample).collect()] == [(None,)]


def test_sample_taxi_time(spark, sample):
    got = [tuple(r) for r in ops.taxi_time_by_airport(sample).collect()]
    expected = [("BBB", 8.0), ("AAA", 34 / 3), ("CCC", 44 / 3)]
    assert_same_rows(got, expected, ordered=True)


def test_sample_order_statistics_and_fits(spark, sample):
    assert ops.median_distance(sample).first()[0] == 700.0
    assert ops.carrier_delay_p95(sample).first()[0] == pytest.approx(24.0)
    row = ops.delay_regression(sample, min_delay=0).first()
    assert (row["intercept"], row["slope"]) == (pytest.approx(-10 / 7), pytest.approx(5 / 14))
    assert [tuple(r) for r in ops.departure_delay_moving_average(sample).collect()] == [
        ("2008-05-10", 6.0)
    ]


def test_regression_keeps_carriers_without_a_point(spark):
    df = flights(
        spark,
        {"UniqueCarrier": "AA", "DepDelay": 0, "WeatherDelay": 0}, {"UniqueCarrier": "AA", "DepDelay": 10, "WeatherDelay": 5},
        {"UniqueCarrier": "BB", "DepDelay": -3}, {"UniqueCarrier": "CC"},
    )
    got = {r["UniqueCarrier"]: (r["intercept"], r["slope"]) for r in ops.delay_regression_by_carrier(df).collect()}
    assert got == {"AA": (0.0, 0.5), "BB": (None, None), "CC": (None, None)}


def test_only_connecting_flights_count_as_inbound(spark):
    first = {"TailNum": "W1", "FlightNum": 1, "CRSDepTime": 800, "Origin": "AAA", "Dest": "BBB", "ArrDelay": 40}
    onward = {"TailNum": "W1", "FlightNum": 2, "CRSDepTime": 1200, "Origin": "BBB", "Dest": "CCC", "DepDelay": 20, "ArrDelay": 0}
    elsewhere = {"TailNum": "W1", "FlightNum": 3, "CRSDepTime": 1500, "Origin": "DDD", "Dest": "AAA", "DepDelay": 5, "ArrDelay": 0}
    resent = onward | {"DepDelay": 30, "received_at": dt.datetime(2008, 7, 1)}
    got = ops.delay_after_late_inbound(flights(spark, first, first, onward, resent, elsewhere)).collect()
    assert [tuple(r) for r in got] == [("DL", 1, 0, 30.0, None)]


def test_security_cancellations_code_is_exact_and_ordered(spark):
    df = flights(
        spark,
        {"CancellationCode": "D", "FlightNum": 7, "Dest": "AAA"},
        {"CancellationCode": "D", "FlightNum": 7, "Dest": "AAA"},
        {"CancellationCode": "D", "FlightNum": 3, "Dest": "BBB"},
        {"CancellationCode": "A", "FlightNum": 9, "Dest": "CCC"},
        {"CancellationCode": "d", "FlightNum": 9, "Dest": "DDD"},
    )
    assert [tuple(r) for r in ops.security_cancellations(df).collect()] == [(7, "AAA"), (3, "BBB")]


def test_max_weather_delay_month_bound(spark):
    df = flights(
        spark,
        {"Month": 3, "DayofMonth": 31, "WeatherDelay": 40},
        {"Month": 4, "DayofMonth": 1, "WeatherDelay": 90},
        {"Month": 2, "DayofMonth": 30, "WeatherDelay": 35},
    )
    assert ops.max_weather_delay(df).first()[0] == 40


def test_carriers_without_flights_keeps_duplicate_names_and_null_code(spark):
    carriers = spark.createDataFrame(
        [("X", "Same"), ("Y", "Same"), ("Y", "Same"), ("Z", "Flies"), (None, "No code")],
        "Code string, Description string",
    )
    df = flights(spark, {"UniqueCarrier": "Z"})
    got = sorted(r[0] for r in ops.carriers_without_flights(carriers, df).collect())
    assert got == ["No code", "Same", "Same"]


def test_carriers_on_route_destination_switch(spark):
    carriers = spark.createDataFrame([("Q1", "Quick Air")], "Code string, Description string")
    df = flights(
        spark,
        {"UniqueCarrier": "Q1", "Origin": "LAS", "Dest": "JFK"},
        {"UniqueCarrier": "Q1", "Origin": "LAS", "Dest": "SFO"},
        {"UniqueCarrier": "ZZ", "Origin": "LAS", "Dest": "JFK"},
    )
    assert [tuple(r) for r in ops.carriers_on_route(df, carriers).collect()] == [("Quick Air", 1)]
    assert [tuple(r) for r in ops.carriers_from_origin(df, carriers).collect()] == [("Quick Air", 2)]


def test_cancellation_rate_tie_break_and_zero_rate(spark):
    airports = spark.createDataFrame(
        [("AL", "Alpha", "A city"), ("BE", "Beta", "B city"), ("GA", "Gamma", "G city")],
        "iata string, airport string, city string",
    )
    df = flights(
        spark,
        {"Origin": "AL", "Cancelled": 1}, {"Origin": "AL"},
        {"Origin": "BE", "Cancelled": 1}, {"Origin": "BE"},
        {"Origin": "GA"}, {"Origin": "GA"},
        {"Origin": "XX", "Cancelled": 1},
    )
    got = [tuple(r) for r in ops.cancellation_rate_by_airport(df, airports).collect()]
    assert got == [("Beta", "B city", 0.5), ("Alpha", "A city", 0.5)]


def test_taxi_null_minutes_count_in_denominator(spark):
    df = flights(
        spark,
        {"Origin": "A", "Dest": "B", "TaxiIn": 10, "TaxiOut": 20},
        {"Origin": "A", "Dest": "B", "TaxiIn": None, "TaxiOut": None},
    )
    assert_same_rows(ops.taxi_time_by_airport(df).collect(), [("A", 5.0), ("B", 10.0)], ordered=True)


def test_median_odd_count_and_interpolated_percentile(spark):
    df = flights(spark, {"Distance": 1}, {"Distance": 2}, {"Distance": 9}, {"Distance": None})
    assert ops.median_distance(df).first()[0] == 2.0
    delays = flights(spark, {"CarrierDelay": 0}, {"CarrierDelay": 10}, {"CarrierDelay": 20},
                     {"CarrierDelay": None})
    assert ops.carrier_delay_p95(delays).first()[0] == pytest.approx(19.0)


def test_delay_regression_thresholds(spark):
    df = flights(
        spark,
        *[{"DepDelay": d, "WeatherDelay": w} for d, w in [(-1, 99), (0, 4), (1, 2), (1, 4), (2, 5)]],
    )
    row = ops.delay_regression(df, min_delay=0).first()
    assert row["intercept"] == pytest.approx(3.5) and row["slope"] == pytest.approx(0.5)
    row = ops.delay_regression(df, min_delay=1).first()
    assert row["intercept"] == pytest.approx(1.0) and row["slope"] == pytest.approx(2.0)
    one_point = flights(spark, {"DepDelay": 5, "WeatherDelay": 1})
    assert tuple(ops.delay_regression(one_point).first()) == (None, None)


def test_moving_average_spans_gaps_and_ignores_nulls(spark):
    df = flights(
        spark,
        {"Month": 1, "DayofMonth": 1, "DepDelay": 10},
        {"Month": 1, "DayofMonth": 1, "DepDelay": None},
        {"Month": 1, "DayofMonth": 6, "DepDelay": 20},
        {"Month": 1, "DayofMonth": 12, "DepDelay": 60},
        {"Month": 2, "DayofMonth": 30, "DepDelay": 1000},
    )
    got = [tuple(r) for r in ops.departure_delay_moving_average(df).orderBy("date").collect()]
    assert got == [("2008-01-01", 15.0), ("2008-01-06", 15.0), ("2008-01-12", 60.0)]


def test_moving_average_weights_flights_not_days(spark):
    delays = {1: [12], 4: [0, 6], 8: [34], 12: [5]}
    rows = [{"DayofMonth": day, "DepDelay": delay} for day, values in delays.items() for delay in values]
    got = dict(ops.departure_delay_moving_average(flights(spark, *rows)).collect())
    assert got == {"2008-05-01": 6.0, "2008-05-04": 13.0, "2008-05-08": 11.25, "2008-05-12": 19.5}


def test_busiest_aircraft_ties_and_placeholders(spark):
    df = flights(
        spark,
        {"TailNum": "N2"}, {"TailNum": "N2"}, {"TailNum": "N1"}, {"TailNum": "N1"},
        {"TailNum": "000"}, {"TailNum": "000"}, {"TailNum": "000"}, {"TailNum": ""},
        {"TailNum": None, "UniqueCarrier": "AA"},
    )
    assert [tuple(r) for r in ops.busiest_aircraft_per_carrier(df).collect()] == [("DL", "N1", 2)]


def test_cancellation_causes_normalise_codes(spark):
    df = flights(
        spark,
        {"Cancelled": 1, "CancellationCode": "d"}, {"Cancelled": 1, "CancellationCode": " D "},
        {"Cancelled": 1, "CancellationCode": None}, {"Cancelled": 0, "CancellationCode": "D"},
    )
    got = sorted(ops.cancellation_causes_by_carrier(df).collect(), key=lambda r: str(r["code"]))
    assert [tuple(r) for r in got] == [("DL", "D", 2), ("DL", None, 1)]


def test_aircraft_daily_utilization_filters(spark):
    df = flights(
        spark,
        {"TailNum": "N1", "AirTime": 50}, {"TailNum": "N1", "AirTime": None},
        {"TailNum": "N1", "Cancelled": 1, "AirTime": 70},
        {"TailNum": "N1", "Month": 2, "DayofMonth": 30, "AirTime": 10},
        {"TailNum": "0", "AirTime": 5},
    )
    got = [(r["TailNum"], str(r["date"]), r["flights"], r["air_minutes"])
           for r in ops.aircraft_daily_utilization(df).collect()]
    assert got == [("N1", "2008-05-10", 2, 50)]


def test_airport_traffic_counts_both_sides(spark):
    airports = spark.createDataFrame([("AAA", "A field")], "iata string, airport string")
    df = flights(spark, {"Origin": "AAA", "Dest": "BBB", "Cancelled": 1}, {"Origin": "BBB", "Dest": "AAA"})
    got = sorted(tuple(r) for r in ops.airport_traffic(df, airports).collect())
    assert got == [("AAA", "A field", 1, 1, 1), ("BBB", None, 1, 1, 0)]


def test_empty_input_gives_one_null_row(spark):
    empty = flights(spark, {}).limit(0)
    assert tuple(ops.median_distance(empty).first()) == (None,)
    assert tuple(ops.carrier_delay_p95(empty).first()) == (None,)
    assert tuple(ops.max_weather_delay(empty).first()) == (None,)
    assert tuple(ops.delay_regression(empty).first()) == (None, None)
    assert ops.departure_delay_moving_average(empty).count() == 0


def test_delay_after_late_inbound_follows_each_aircraft_day(spark):
    df = flights(
        spark,
        {"TailNum": "N1", "CRSDepTime": 800, "ArrDelay": 30, "DepDelay": 25},
        {"TailNum": "N1", "CRSDepTime": 1200, "ArrDelay": 5, "DepDelay": 20, "Origin": "BBB", "Dest": "CCC"},
        {"TailNum": "N1", "CRSDepTime": 1700, "ArrDelay": 0, "DepDelay": 2, "Origin": "CCC", "Dest": "AAA"},
        {"TailNum": "N1", "CRSDepTime": 900, "DayofMonth": 11, "ArrDelay": 0, "DepDelay": 50},
        {"TailNum": "N2", "CRSDepTime": 1000, "ArrDelay": 99, "DepDelay": 99, "Cancelled": 1},
        {"TailNum": "N2", "CRSDepTime": 1100, "ArrDelay": 1, "DepDelay": 1},
    )
    row = ops.delay_after_late_inbound(df).first()
    assert tuple(row) == ("DL", 1, 1, 20.0, 2.0)


def test_route_distance_check(spark):
    airports = spark.createDataFrame(
        [("AAA", 0.0, 0.0), ("BBB", 0.0, 1.0)], "iata string, lat double, long double"
    )
    df = flights(spark, {"Distance": 69}, {"Distance": 70}, {"Origin": "AAA", "Dest": "ZZZ", "Distance": 5})
    got = {(r["Origin"], r["Dest"]): r for r in ops.route_distance_check(df, airports).collect()}
    known = got[("AAA", "BBB")]
    assert known["flights"] == 2 and known["great_circle_miles"] == pytest.approx(69.09, abs=0.01)
    assert known["gap_miles"] == pytest.approx(abs(70 - known["great_circle_miles"]))
    assert got[("AAA", "ZZZ")]["great_circle_miles"] is None


def test_moving_average_by_origin_keeps_each_origin_apart(spark):
    df = flights(
        spark,
        {"Origin": "AAA", "DayofMonth": 10, "DepDelay": 10},
        {"Origin": "AAA", "DayofMonth": 14, "DepDelay": 20},
        {"Origin": "BBB", "DayofMonth": 12, "DepDelay": 100},
        {"Origin": None, "DayofMonth": 11, "DepDelay": 7},
        {"Origin": "AAA", "DayofMonth": 20, "DepDelay": 40},
    )
    got = {(r["Origin"], r["date"]): r["moving_average"]
           for r in ops.departure_delay_moving_average_by_origin(df).collect()}
    assert got == {
        ("AAA", "2008-05-10"): 15.0, ("AAA", "2008-05-14"): 15.0, ("AAA", "2008-05-20"): 40.0,
        ("BBB", "2008-05-12"): 100.0, (None, "2008-05-11"): 7.0,
    }


def test_missed_connections_count_pairs_once(spark):
    inbound = {"Origin": "AAA", "Dest": "HUB", "CRSDepTime": 2200, "CRSArrTime": 2330, "ArrDelay": 20}
    onward = {"Origin": "HUB", "CRSArrTime": 900, "DayofMonth": 11, "DepDelay": 0}
    df = flights(
        spark,
        inbound,
        inbound,
        {**inbound, "FlightNum": 2, "ArrDelay": None},
        {**onward, "Dest": "BBB", "CRSDepTime": 0},  # 30 minutes: missed
        {**onward, "Dest": "CCC", "CRSDepTime": 19},  # 49 minutes: missed by one
        {**onward, "Dest": "DDD", "CRSDepTime": 20},
        {**onward, "Dest": "EEE", "CRSDepTime": 230},  # 180 minutes
        {**onward, "Dest": "FFF", "CRSDepTime": 231},
        {**onward, "Dest": "AAA", "CRSDepTime": 30},  # back to where the passengers came from
        {**onward, "Dest": "GGG", "CRSDepTime": 60},
        {**onward, "Dest": "HHH", "CRSDepTime": 45, "DepDelay": None},
    )
    got = connections.missed_connections_by_airport(df).collect()
    assert [tuple(row) for row in got] == [("HUB", 4, 2, 0.5)]
    assert connections.missed_connections_by_airport(df.limit(0)).count() == 0


def test_connections_around_a_day_equal_comparing_all_pairs():
    choose = random.Random(5)
    moves = pd.DataFrame([
        (choose.choice("ABC"), choose.choice("ABC"), at := choose.randrange(1440), at + choose.randrange(-20, 200), choose.random() < 0.5)
        for _ in range(400)
    ], columns=["airport", "other", "minute", "actual", "leaves"])
    rows = list(moves.itertuples(index=False))
    pairs = [
        (one.airport, two.actual <= one.actual) for one in rows for two in rows
        if two.leaves and not one.leaves and one.airport == two.airport and one.other != two.other and 0 <= two.minute - one.minute <= 150
    ]
    expected = {(name, sum(a == name for a, _ in pairs), sum(a == name and late for a, late in pairs)) for name in "ABC"}
    assert set(connections.count_connections(moves, 150).itertuples(index=False, name=None)) == expected
