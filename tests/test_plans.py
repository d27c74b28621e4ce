"""Physical plans: filters reach the scan, columns are pruned, no Python or all-pairs steps."""

from __future__ import annotations

import re

from tests.conftest import plan_text
from wayfare.plans import flight_queries as fq
from wayfare.plans import graph_queries as gq
from wayfare.plans import place_queries as pq
from wayfare.plans import record_queries as rq

LAZY_JOBS = [
    fq.flights_per_aircraft, fq.security_cancellations, fq.max_weather_delay,
    fq.carriers_without_flights, fq.carriers_on_route, fq.taxi_time_by_airport,
    fq.median_distance, fq.carrier_delay_p95, fq.cancellation_rate_by_airport,
    fq.carrier_performance_summary, fq.airport_traffic, fq.aircraft_daily_utilization,
    fq.busiest_aircraft_per_carrier, fq.delay_regression, fq.departure_delay_moving_average,
    pq.place_name_word_counts, pq.top_words_per_country, pq.most_common_country,
    pq.hotels_within_radius, pq.hotels_near_airports, pq.place_summary_by_country,
    gq.social_graph_load, gq.user_degrees, gq.mutual_follow_pairs, gq.most_active_user,
    gq.graph_triplets, rq.repeated_flight_records,
]


def test_no_python_or_all_pairs_steps(spark, sf0001):
    for job in LAZY_JOBS:
        plan = plan_text(job(spark, sf0001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan, f"{job.__name__}: {node}"


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_text(fq.max_weather_delay(spark, sf0001))
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(Month,3\)", plan)
    assert re.search(r"ReadSchema: struct<Month:int,DayofMonth:int,WeatherDelay:int>", plan)
    plan = plan_text(fq.carriers_on_route(spark, sf0001))
    assert "EqualTo(Origin,LAS)" in plan and "EqualTo(Dest,JFK)" in plan


def test_taxi_time_scans_flights_once(spark, sf0001):
    plan = plan_text(fq.taxi_time_by_airport(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "inline(array(" in plan


def test_top_one_plans_without_a_global_sort(spark, sf0001):
    plan = plan_text(gq.most_active_user(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_aggregations_combine_before_the_shuffle(spark, sf0001):
    for job in (fq.flights_per_aircraft, fq.taxi_time_by_airport, fq.airport_traffic,
                fq.carrier_delay_p95_by_carrier, pq.place_name_word_counts, gq.user_degrees,
                rq.repeated_flight_records):
        tree = plan_text(job(spark, sf0001)).split("\n\n")[0].splitlines()
        first_exchange = next(i for i, line in enumerate(tree) if "Exchange" in line)
        below = tree[first_exchange + 1:]
        assert any(re.search(r"(Hash|ObjectHash|Sort)Aggregate", line) for line in below), job.__name__


def test_validation_never_shuffles_flights(spark, sf0001):
    from wayfare.operators.quality import annotate_flight_quality
    from wayfare.sources.tables import read_table

    annotated = annotate_flight_quality(
        read_table(spark, sf0001, "flights"),
        read_table(spark, sf0001, "carriers"),
        read_table(spark, sf0001, "airports"),
    )
    plan = plan_text(annotated)
    assert plan.count("BroadcastHashJoin") >= 3
    assert not re.search(r"Exchange hashpartitioning\((UniqueCarrier|Origin|Dest)#\d+, \d+\)", plan)
