"""Every job with a reference SQL statement gives the same rows, names and types."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from wayfare.plans import flight_queries as fq
from wayfare.plans import graph_queries as gq
from wayfare.plans import place_queries as pq
from wayfare.plans import record_queries as rq
from wayfare.schemas import FLIGHT_RECORD_SCHEMA, FLIGHT_TABLE_SCHEMA

_RECORDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_RECORD_SCHEMA.fields)
_TABLE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_TABLE_SCHEMA.fields)

# job, reference SQL, expected columns with Spark types, whether row order is part of the result
CASES = [
    (fq.flights_per_aircraft, fq.FLIGHTS_PER_AIRCRAFT_SQL, "TailNum string, count bigint", False),
    (fq.security_cancellations, fq.SECURITY_CANCELLATIONS_SQL, "FlightNum int, Dest string", True),
    (fq.max_weather_delay, fq.MAX_WEATHER_DELAY_SQL, "max_weather_delay int", True),
    (fq.carriers_without_flights, fq.CARRIERS_WITHOUT_FLIGHTS_SQL, "Description string", False),
    (fq.carriers_on_route, fq.CARRIERS_ON_ROUTE_SQL, "Description string, Num bigint", True),
    (fq.carriers_from_origin, fq.CARRIERS_FROM_ORIGIN_SQL, "Description string, Num bigint", True),
    (fq.taxi_time_by_airport, fq.TAXI_TIME_BY_AIRPORT_SQL, "airport string, taxi double", True),
    (fq.taxi_time_by_airport_month, fq.TAXI_TIME_BY_AIRPORT_MONTH_SQL,
     "Year int, Month int, airport string, taxi double", False),
    (fq.median_distance, fq.MEDIAN_DISTANCE_SQL, "median_distance double", True),
    (fq.carrier_delay_p95, fq.CARRIER_DELAY_P95_SQL, "carrier_delay_p95 double", True),
    (fq.median_distance_by_carrier, fq.MEDIAN_DISTANCE_BY_CARRIER_SQL,
     "UniqueCarrier string, median_distance double", False),
    (fq.carrier_delay_p95_by_carrier, fq.CARRIER_DELAY_P95_BY_CARRIER_SQL,
     "UniqueCarrier string, p95 double", False),
    (fq.cancellation_rate_by_airport, fq.CANCELLATION_RATE_BY_AIRPORT_SQL,
     "airport string, city string, percentage double", True),
    (fq.carrier_performance_summary, fq.CARRIER_PERFORMANCE_SUMMARY_SQL,
     "UniqueCarrier string, description string, flights bigint, cancelled bigint, "
     "cancel_rate double, avg_dep_delay double, avg_arr_delay double", False),
    (fq.monthly_carrier_traffic, fq.MONTHLY_CARRIER_TRAFFIC_SQL,
     "Year int, Month int, UniqueCarrier string, flights bigint, cancelled bigint, diverted bigint", False),
    (fq.cancellation_causes_by_carrier, fq.CANCELLATION_CAUSES_BY_CARRIER_SQL,
     "UniqueCarrier string, code string, cancelled bigint", False),
    (fq.delay_cause_minutes_by_carrier, fq.DELAY_CAUSE_MINUTES_BY_CARRIER_SQL,
     "UniqueCarrier string, delayed_flights bigint, carrier_min bigint, weather_min bigint, "
     "nas_min bigint, security_min bigint, late_aircraft_min bigint", False),
    (fq.route_traffic, fq.ROUTE_TRAFFIC_SQL,
     "Origin string, Dest string, flights bigint, cancelled bigint, avg_distance double, "
     "avg_arr_delay double", False),
    (fq.airport_traffic, fq.AIRPORT_TRAFFIC_SQL,
     "code string, airport string, departures bigint, arrivals bigint, cancelled_departures bigint", False),
    (fq.aircraft_daily_utilization, fq.AIRCRAFT_DAILY_UTILIZATION_SQL,
     "TailNum string, date date, flights bigint, air_minutes bigint", False),
    (fq.busiest_aircraft_per_carrier, fq.BUSIEST_AIRCRAFT_PER_CARRIER_SQL,
     "UniqueCarrier string, TailNum string, flights bigint", False),
    (fq.delay_regression, fq.DELAY_REGRESSION_SQL, "intercept double, slope double", True),
    (fq.delay_regression_positive, fq.DELAY_REGRESSION_POSITIVE_SQL, "intercept double, slope double", True),
    (fq.delay_regression_by_carrier, fq.DELAY_REGRESSION_BY_CARRIER_SQL,
     "UniqueCarrier string, intercept double, slope double", False),
    (fq.departure_delay_moving_average, fq.DEPARTURE_DELAY_MOVING_AVERAGE_SQL,
     "date string, moving_average double", False),
    (fq.departure_delay_moving_average_by_origin, fq.DEPARTURE_DELAY_MOVING_AVERAGE_BY_ORIGIN_SQL,
     "Origin string, date string, moving_average double", False),
    (fq.route_distance_check, fq.ROUTE_DISTANCE_CHECK_SQL,
     "Origin string, Dest string, flights bigint, min_distance int, max_distance int, "
     "great_circle_miles double, gap_miles double", False),
    (fq.delay_after_late_inbound, fq.DELAY_AFTER_LATE_INBOUND_SQL,
     "UniqueCarrier string, after_late bigint, after_on_time bigint, "
     "avg_dep_delay_after_late double, avg_dep_delay_after_on_time double", False),
    (fq.airport_peak_hour, fq.AIRPORT_PEAK_HOUR_SQL,
     "Origin string, date date, start_time int, departures bigint", False),
    (fq.on_time_report, fq.ON_TIME_REPORT_SQL,
     "Year int, Month int, UniqueCarrier string, description string, flights bigint, cancelled bigint, "
     "diverted bigint, late bigint, on_time bigint, on_time_share double, standing bigint", False),
    (fq.missed_connections_by_airport, fq.MISSED_CONNECTIONS_BY_AIRPORT_SQL,
     "airport string, connections bigint, missed bigint, missed_share double", False),
    (fq.origin_destination_delay_matrix, fq.ORIGIN_DESTINATION_DELAY_MATRIX_SQL,
     "Origin string, Dest string, Year int, Month int, arrived bigint, late bigint, late_share double, "
     "low double, high double", False),
    (fq.traffic_report_with_subtotals, fq.TRAFFIC_REPORT_WITH_SUBTOTALS_SQL,
     "UniqueCarrier string, Origin string, Year int, Month int, all_carriers boolean, all_origins boolean, "
     "all_months boolean, flights bigint, cancelled bigint, late bigint, aircraft bigint", False),
    (fq.longest_late_run_by_aircraft, fq.LONGEST_LATE_RUN_BY_AIRCRAFT_SQL,
     "TailNum string, late_flights bigint, first_date date, last_date date", False),
    (fq.aircraft_on_ground_by_day, fq.AIRCRAFT_ON_GROUND_BY_DAY_SQL, "airport string, date date, peak bigint", False),
    (gq.follower_overlap_top_users, gq.FOLLOWER_OVERLAP_TOP_USERS_SQL,
     "a bigint, b bigint, common bigint, share double", False),
    (gq.post_reach_of_top_user, gq.POST_REACH_OF_TOP_USER_SQL, "id bigint, steps int", False),
    (gq.user_clustering, gq.USER_CLUSTERING_SQL,
     "id bigint, contacts bigint, triangles bigint, clustering double", False),
    (gq.follow_suggestions, gq.FOLLOW_SUGGESTIONS_SQL,
     "id bigint, position int, suggestion bigint, common bigint", False),
    (gq.mutual_reach_circles, gq.MUTUAL_REACH_CIRCLES_SQL, "id bigint, circle_id bigint, members bigint", False),
    (pq.airport_nearest_town, pq.AIRPORT_NEAREST_TOWN_SQL,
     "iata string, geoname_id bigint, town string, country_code string, distance_m double", False),
    (pq.project_places, pq.PROJECT_PLACES_SQL, "name string, country_code string, dem int", False),
    (pq.country_elevations, pq.COUNTRY_ELEVATIONS_SQL, "dem int", False),
    (pq.average_elevation, pq.AVERAGE_ELEVATION_SQL, "avg_elevation double", True),
    (pq.place_name_word_counts, pq.PLACE_NAME_WORD_COUNTS_SQL, "word string, count bigint", True),
    (pq.top_words_per_country, pq.TOP_WORDS_PER_COUNTRY_SQL,
     "country_code string, word string, count bigint, rank int", False),
    (pq.most_common_country, pq.MOST_COMMON_COUNTRY_SQL, "country string", True),
    (pq.hotels_within_radius, pq.HOTELS_WITHIN_RADIUS_SQL, "hotel_count bigint", True),
    (pq.hotels_near_airports, pq.HOTELS_NEAR_AIRPORTS_SQL, "iata string, hotel_count bigint", False),
    (pq.place_summary_by_country, pq.PLACE_SUMMARY_BY_COUNTRY_SQL,
     "country_code string, country string, places bigint, hotels bigint, avg_dem double", False),
    (pq.repeated_places, pq.REPEATED_PLACES_SQL,
     "name string, latitude double, longitude double, copies bigint, first_id bigint", False),
    (gq.follow_pairs, gq.FOLLOW_PAIRS_SQL, "src bigint, dst bigint", False),
    (gq.social_graph_load, gq.SOCIAL_GRAPH_LOAD_SQL, "src bigint, dst bigint, weight bigint", False),
    (gq.graph_edges_unweighted, gq.GRAPH_EDGES_UNWEIGHTED_SQL, "src bigint, dst bigint, weight bigint", False),
    (gq.graph_vertices, gq.GRAPH_VERTICES_SQL, "id bigint, attr bigint", False),
    (gq.graph_triplets, gq.GRAPH_TRIPLETS_SQL,
     "src bigint, src_attr bigint, dst bigint, dst_attr bigint, weight bigint", False),
    (gq.user_degrees, gq.USER_DEGREES_SQL, "id bigint, out_degree bigint, in_degree bigint", False),
    (gq.out_degree_distribution, gq.OUT_DEGREE_DISTRIBUTION_SQL, "out_degree bigint, users bigint", False),
    (gq.mutual_follow_pairs, gq.MUTUAL_FOLLOW_PAIRS_SQL, "a bigint, b bigint", False),
    (gq.most_active_user, gq.MOST_ACTIVE_USER_SQL, "id bigint", True),
    (rq.read_flights_parquet, rq.READ_FLIGHTS_PARQUET_SQL, _RECORDS, False),
    (rq.flights_partitioned_store, rq.FLIGHTS_PARTITIONED_STORE_SQL, _TABLE, False),
    (rq.invalid_flight_records, rq.INVALID_FLIGHT_RECORDS_SQL, _TABLE + ", reason string", False),
    (rq.repeated_flight_records, rq.REPEATED_FLIGHT_RECORDS_SQL, _TABLE + ", copies bigint", False),
    (rq.latest_flight_records, rq.LATEST_FLIGHT_RECORDS_SQL, _TABLE, False),
    (rq.flight_record_history, rq.FLIGHT_RECORD_HISTORY_SQL,
     _RECORDS + ", valid_from timestamp_ntz, valid_to timestamp_ntz", False),
    (rq.monthly_delay_as_known, rq.MONTHLY_DELAY_AS_KNOWN_SQL,
     "Year int, Month int, known_on date, flights bigint, arrived bigint, late bigint, late_share double", False),
]


def _schema(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("job, sql, columns, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, job, sql, columns, ordered):
    df = job(spark, sf001)
    assert _schema(df) == columns
    assert_same_rows(df.collect(), duck001.execute(sql).fetchall(), ordered=ordered)


def test_pagerank_matches_recursive_sql(spark, sf0001):
    from tests.conftest import duck_over

    con = duck_over(sf0001)
    ranks = gq.pagerank(spark, sf0001)
    assert _schema(ranks) == "id bigint, rank double"
    expected = {i: r for i, r in con.execute(gq.PAGERANK_SQL).fetchall()}
    got = {r["id"]: r["rank"] for r in ranks.collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
    assert abs(sum(got.values()) - len(got)) < 1e-6
    assert [tuple(r) for r in gq.top_pagerank_user(spark, sf0001).collect()] == con.execute(
        gq.TOP_PAGERANK_USER_SQL
    ).fetchall()
