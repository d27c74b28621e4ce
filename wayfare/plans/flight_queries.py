"""Flight jobs over a data folder holding `flights`, `carriers` and `airports` tables.

Each job takes a SparkSession and the folder, reads only the tables it needs and returns a
lazy DataFrame. Beside each job is a reference query in DuckDB SQL over views of the same
names, stating what the job returns; tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import connections, rotations
from wayfare.operators import flights as ops
from wayfare.plans.record_queries import (
    INVALID_FLIGHT_RECORDS_SQL,
    LATEST_FLIGHT_RECORDS_SQL,
    check_flight_records,
    store_location,
)
from wayfare.schemas import FLIGHT_KEY_COLUMNS, FLIGHT_TABLE_COLUMNS
from wayfare.sources.stores import read_clean_flights
from wayfare.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


# A real calendar date from the three date columns, NULL otherwise.
SQL_FLIGHT_DATE = "try(make_date(Year, Month, DayofMonth))"


def flights_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per tail number, most first."""
    return ops.flights_per_aircraft(_flights(spark, data_dir))


FLIGHTS_PER_AIRCRAFT_SQL = """
SELECT TailNum, count(*) AS count
FROM flights GROUP BY TailNum
ORDER BY count DESC, TailNum ASC NULLS FIRST
"""


def security_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(FlightNum, Dest) pairs cancelled for security reasons, most frequent first."""
    return ops.security_cancellations(_flights(spark, data_dir))


SECURITY_CANCELLATIONS_SQL = """
SELECT FlightNum, Dest FROM (
  SELECT FlightNum, Dest, count(*) AS n FROM flights
  WHERE CancellationCode = 'D' GROUP BY FlightNum, Dest)
ORDER BY n DESC, FlightNum, Dest
"""


def max_weather_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest weather delay in the first quarter of any year."""
    return ops.max_weather_delay(_flights(spark, data_dir))


MAX_WEATHER_DELAY_SQL = """
SELECT max(WeatherDelay) AS max_weather_delay FROM flights
WHERE Month <= 3 AND DayofMonth <= 31
"""


def carriers_without_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers whose code never appears in the flight records."""
    return ops.carriers_without_flights(
        read_table(spark, data_dir, "carriers"), _flights(spark, data_dir)
    )


CARRIERS_WITHOUT_FLIGHTS_SQL = """
SELECT Description FROM (SELECT DISTINCT Code, Description FROM carriers) c
WHERE c.Code IS NULL OR c.Code NOT IN (SELECT UniqueCarrier FROM flights WHERE UniqueCarrier IS NOT NULL)
"""


def carriers_on_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights from LAS to JFK per carrier, with the carrier's name."""
    return ops.carriers_on_route(
        _flights(spark, data_dir), read_table(spark, data_dir, "carriers"), "LAS", "JFK"
    )


CARRIERS_ON_ROUTE_SQL = """
SELECT c.Description, f.Num FROM (
  SELECT UniqueCarrier, count(*) AS Num FROM flights
  WHERE Origin = 'LAS' AND Dest = 'JFK' GROUP BY UniqueCarrier) f
JOIN carriers c ON c.Code = f.UniqueCarrier
ORDER BY f.Num DESC, c.Description ASC
"""


def carriers_from_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights leaving LAS per carrier, any destination, with the carrier's name."""
    return ops.carriers_from_origin(
        _flights(spark, data_dir), read_table(spark, data_dir, "carriers"), "LAS"
    )


CARRIERS_FROM_ORIGIN_SQL = """
SELECT c.Description, f.Num FROM (
  SELECT UniqueCarrier, count(*) AS Num FROM flights
  WHERE Origin = 'LAS' GROUP BY UniqueCarrier) f
JOIN carriers c ON c.Code = f.UniqueCarrier
ORDER BY f.Num DESC, c.Description ASC
"""


def taxi_time_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi minutes per airport, lowest first."""
    return ops.taxi_time_by_airport(_flights(spark, data_dir))


TAXI_TIME_BY_AIRPORT_SQL = """
SELECT airport, avg(coalesce(minutes, 0)) AS taxi FROM (
  SELECT Origin AS airport, TaxiIn AS minutes FROM flights
  UNION ALL SELECT Dest, TaxiOut FROM flights)
GROUP BY airport ORDER BY taxi, airport
"""


def taxi_time_by_airport_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi minutes per airport and calendar month."""
    return ops.taxi_time_by_airport_month(_flights(spark, data_dir))


TAXI_TIME_BY_AIRPORT_MONTH_SQL = """
SELECT Year, Month, airport, avg(coalesce(minutes, 0)) AS taxi FROM (
  SELECT Year, Month, Origin AS airport, TaxiIn AS minutes FROM flights
  UNION ALL SELECT Year, Month, Dest, TaxiOut FROM flights)
GROUP BY Year, Month, airport
"""


def median_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median flight distance."""
    return ops.median_distance(_flights(spark, data_dir))


MEDIAN_DISTANCE_SQL = "SELECT quantile_cont(Distance, 0.5)::DOUBLE AS median_distance FROM flights"


def carrier_delay_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th percentile of carrier-caused delay minutes."""
    return ops.carrier_delay_p95(_flights(spark, data_dir))


CARRIER_DELAY_P95_SQL = (
    "SELECT quantile_cont(CarrierDelay, 0.95)::DOUBLE AS carrier_delay_p95 FROM flights"
)


def median_distance_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median flight distance per carrier."""
    return ops.median_distance_by_carrier(_flights(spark, data_dir))


MEDIAN_DISTANCE_BY_CARRIER_SQL = """
SELECT UniqueCarrier, quantile_cont(Distance, 0.5)::DOUBLE AS median_distance
FROM flights GROUP BY UniqueCarrier
"""


def carrier_delay_p95_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th percentile of carrier-caused delay per carrier."""
    return ops.carrier_delay_p95_by_carrier(_flights(spark, data_dir))


CARRIER_DELAY_P95_BY_CARRIER_SQL = """
SELECT UniqueCarrier, quantile_cont(CarrierDelay, 0.95)::DOUBLE AS p95
FROM flights GROUP BY UniqueCarrier
"""


def cancellation_rate_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled departures per origin airport, highest first."""
    return ops.cancellation_rate_by_airport(
        _flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


CANCELLATION_RATE_BY_AIRPORT_SQL = """
SELECT a.airport, a.city, r.cancelled / r.n AS percentage FROM (
  SELECT Origin, count(*) FILTER (WHERE Cancelled = 1) AS cancelled, count(*) AS n
  FROM flights GROUP BY Origin HAVING count(*) FILTER (WHERE Cancelled = 1) > 0) r
JOIN airports a ON a.iata = r.Origin
ORDER BY percentage DESC, a.airport DESC
"""


def carrier_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: flights, cancellations, share, mean delays, with the name."""
    return ops.carrier_performance_summary(
        _flights(spark, data_dir), read_table(spark, data_dir, "carriers")
    )


CARRIER_PERFORMANCE_SUMMARY_SQL = """
SELECT f.UniqueCarrier, c.description, f.flights, f.cancelled,
       f.cancelled / f.flights AS cancel_rate, f.avg_dep_delay, f.avg_arr_delay
FROM (SELECT UniqueCarrier, count(*) AS flights,
             count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
             avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay
      FROM flights GROUP BY UniqueCarrier) f
LEFT JOIN (SELECT Code, min(Description) AS description FROM carriers GROUP BY Code) c
  ON c.Code = f.UniqueCarrier
"""


def monthly_carrier_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and diversions per carrier and calendar month."""
    return ops.monthly_carrier_traffic(_flights(spark, data_dir))


MONTHLY_CARRIER_TRAFFIC_SQL = """
SELECT Year, Month, UniqueCarrier, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS diverted
FROM flights GROUP BY Year, Month, UniqueCarrier
"""


def cancellation_causes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per carrier and normalised cause code."""
    return ops.cancellation_causes_by_carrier(_flights(spark, data_dir))


CANCELLATION_CAUSES_BY_CARRIER_SQL = """
SELECT UniqueCarrier, upper(trim(CancellationCode)) AS code, count(*) AS cancelled
FROM flights WHERE Cancelled = 1 GROUP BY UniqueCarrier, upper(trim(CancellationCode))
"""


def delay_cause_minutes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes per cause and delayed flights, per carrier."""
    return ops.delay_cause_minutes_by_carrier(_flights(spark, data_dir))


DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = """
SELECT UniqueCarrier,
       count(*) FILTER (WHERE ArrDelay >= 15) AS delayed_flights,
       coalesce(sum(CarrierDelay), 0)::BIGINT AS carrier_min,
       coalesce(sum(WeatherDelay), 0)::BIGINT AS weather_min,
       coalesce(sum(NASDelay), 0)::BIGINT AS nas_min,
       coalesce(sum(SecurityDelay), 0)::BIGINT AS security_min,
       coalesce(sum(LateAircraftDelay), 0)::BIGINT AS late_aircraft_min
FROM flights GROUP BY UniqueCarrier
"""


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations, mean distance and arrival delay per route."""
    return ops.route_traffic(_flights(spark, data_dir))


ROUTE_TRAFFIC_SQL = """
SELECT Origin, Dest, count(*) AS flights, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       avg(Distance) AS avg_distance, avg(ArrDelay) AS avg_arr_delay
FROM flights GROUP BY Origin, Dest
"""


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and cancelled departures per airport, with its name."""
    return ops.airport_traffic(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


AIRPORT_TRAFFIC_SQL = """
SELECT s.code, a.airport, s.departures, s.arrivals, s.cancelled_departures FROM (
  SELECT code, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
         sum(can)::BIGINT AS cancelled_departures
  FROM (SELECT Origin AS code, 1 AS dep, 0 AS arr, CASE WHEN Cancelled = 1 THEN 1 ELSE 0 END AS can
        FROM flights
        UNION ALL SELECT Dest, 0, 1, 0 FROM flights)
  GROUP BY code) s
LEFT JOIN airports a ON a.iata = s.code
"""


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and airborne minutes per aircraft and flight date."""
    return ops.aircraft_daily_utilization(_flights(spark, data_dir))


AIRCRAFT_DAILY_UTILIZATION_SQL = f"""
SELECT TailNum, d AS date, count(*) AS flights, coalesce(sum(AirTime), 0)::BIGINT AS air_minutes
FROM (SELECT TailNum, AirTime, {SQL_FLIGHT_DATE} AS d FROM flights
      WHERE Cancelled = 0 AND TailNum IS NOT NULL AND TailNum <> ''
        AND NOT regexp_full_match(TailNum, '0+'))
WHERE d IS NOT NULL GROUP BY TailNum, d
"""


def busiest_aircraft_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the tail number with the most records."""
    return ops.busiest_aircraft_per_carrier(_flights(spark, data_dir))


BUSIEST_AIRCRAFT_PER_CARRIER_SQL = """
SELECT UniqueCarrier, TailNum, flights FROM (
  SELECT UniqueCarrier, TailNum, count(*) AS flights FROM flights
  WHERE TailNum IS NOT NULL AND TailNum <> '' AND NOT regexp_full_match(TailNum, '0+')
  GROUP BY UniqueCarrier, TailNum)
QUALIFY row_number() OVER (PARTITION BY UniqueCarrier ORDER BY flights DESC, TailNum ASC) = 1
"""


def delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-delay line over non-negative departure delays."""
    return ops.delay_regression(_flights(spark, data_dir), min_delay=0)


def _regression_sql(min_delay: int, by_carrier: bool) -> str:
    key = "UniqueCarrier, " if by_carrier else ""
    group = "GROUP BY UniqueCarrier" if by_carrier else ""
    return f"""
SELECT {key}
  CASE WHEN count(x) >= 2 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(x) >= 2 THEN regr_slope(y, x) END AS slope
FROM (SELECT {key} CASE WHEN DepDelay >= {min_delay} THEN DepDelay END::DOUBLE AS x,
             coalesce(avg(WeatherDelay), 0)::DOUBLE AS y
      FROM flights GROUP BY {key} x)
{group}
"""


DELAY_REGRESSION_SQL = _regression_sql(0, False)


def delay_regression_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-delay line over strictly positive departure delays."""
    return ops.delay_regression(_flights(spark, data_dir), min_delay=1)


DELAY_REGRESSION_POSITIVE_SQL = _regression_sql(1, False)


def delay_regression_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-delay line per carrier over non-negative departure delays."""
    return ops.delay_regression_by_carrier(_flights(spark, data_dir), min_delay=0)


DELAY_REGRESSION_BY_CARRIER_SQL = _regression_sql(0, True)


def departure_delay_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay of all flights within five days either side of each date."""
    return ops.departure_delay_moving_average(_flights(spark, data_dir))


def _moving_average_sql(by_origin: bool) -> str:
    key = "Origin, " if by_origin else ""
    part = "PARTITION BY Origin" if by_origin else ""
    return f"""
SELECT {key} strftime(d, '%Y-%m-%d') AS date,
  sum(s) OVER w / nullif(sum(n) OVER w, 0) AS moving_average
FROM (SELECT {key} d, sum(DepDelay)::DOUBLE AS s, count(DepDelay) AS n
      FROM (SELECT {key} DepDelay, {SQL_FLIGHT_DATE} AS d FROM flights) WHERE d IS NOT NULL
      GROUP BY {key} d)
WINDOW w AS ({part} ORDER BY (d - DATE '1970-01-01') RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)
"""


DEPARTURE_DELAY_MOVING_AVERAGE_SQL = _moving_average_sql(False)


def departure_delay_moving_average_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-day centred mean departure delay, per origin airport."""
    return ops.departure_delay_moving_average_by_origin(_flights(spark, data_dir))


DEPARTURE_DELAY_MOVING_AVERAGE_BY_ORIGIN_SQL = _moving_average_sql(True)


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated route distances against the great-circle miles between the airports."""
    return ops.route_distance_check(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


_ROUTE_MILES = (
    "(2 * 6371000.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)) / 1609.344)".format(
        a="(pow(sin(radians(d.lat - o.lat) / 2), 2) + cos(radians(o.lat)) * cos(radians(d.lat))"
        " * pow(sin(radians(d.long - o.long) / 2), 2))"
    )
)

ROUTE_DISTANCE_CHECK_SQL = f"""
SELECT r.Origin, r.Dest, r.flights, r.min_distance, r.max_distance,
       {_ROUTE_MILES} AS great_circle_miles,
       greatest(abs(r.min_distance - {_ROUTE_MILES}), abs(r.max_distance - {_ROUTE_MILES})) AS gap_miles
FROM (SELECT Origin, Dest, count(*) AS flights, min(Distance) AS min_distance,
             max(Distance) AS max_distance FROM flights GROUP BY Origin, Dest) r
LEFT JOIN airports o ON o.iata = r.Origin
LEFT JOIN airports d ON d.iata = r.Dest
"""


def delay_after_late_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay after a late versus an on-time inbound flight, per carrier."""
    return ops.delay_after_late_inbound(_flights(spark, data_dir))


DELAY_AFTER_LATE_INBOUND_SQL = f"""
SELECT UniqueCarrier,
       count(*) FILTER (WHERE inbound_delay >= 15) AS after_late,
       count(*) FILTER (WHERE inbound_delay < 15) AS after_on_time,
       avg(DepDelay) FILTER (WHERE inbound_delay >= 15) AS avg_dep_delay_after_late,
       avg(DepDelay) FILTER (WHERE inbound_delay < 15) AS avg_dep_delay_after_on_time
FROM (SELECT UniqueCarrier, DepDelay, Origin, lag(ArrDelay) OVER legs AS inbound_delay, lag(Dest) OVER legs AS landed_at
      FROM (SELECT *, {SQL_FLIGHT_DATE} AS d FROM ({LATEST_FLIGHT_RECORDS_SQL})
            WHERE Cancelled = 0 AND TailNum IS NOT NULL AND TailNum <> ''
              AND NOT regexp_full_match(TailNum, '0+')) WHERE d IS NOT NULL
      WINDOW legs AS (PARTITION BY TailNum, d ORDER BY CRSDepTime, FlightNum, Origin, Dest, UniqueCarrier))
WHERE inbound_delay IS NOT NULL AND landed_at = Origin
GROUP BY UniqueCarrier
"""


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60 minutes with the most scheduled departures at each airport."""
    return ops.airport_peak_hour(_flights(spark, data_dir))


AIRPORT_PEAK_HOUR_SQL = f"""
WITH departures AS (
  SELECT Origin, d + to_minutes((CRSDepTime // 100 * 60 + CRSDepTime % 100)::BIGINT) AS t
  FROM (SELECT DISTINCT {", ".join(FLIGHT_KEY_COLUMNS)}, {SQL_FLIGHT_DATE} AS d FROM flights)
  WHERE d IS NOT NULL AND CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60),
counted AS (
  SELECT Origin, t, count(*) OVER (PARTITION BY Origin ORDER BY t
    RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING) AS departures FROM departures)
SELECT Origin, t::DATE AS date, (hour(t) * 100 + minute(t))::INT AS start_time, departures FROM counted
QUALIFY row_number() OVER (PARTITION BY Origin ORDER BY departures DESC, t) = 1
"""


def missed_connections_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled one-stop connections at each airport, and the share that late flights broke."""
    return connections.missed_connections_by_airport(_flights(spark, data_dir))


MISSED_CONNECTIONS_BY_AIRPORT_SQL = f"""
WITH last AS (
  SELECT *, {SQL_FLIGHT_DATE} AS d FROM flights
  QUALIFY row_number() OVER (PARTITION BY {", ".join(FLIGHT_KEY_COLUMNS)}
    ORDER BY received_at DESC, ArrDelay DESC NULLS LAST, DepDelay DESC NULLS LAST, CRSArrTime DESC NULLS LAST) = 1),
timed AS (
  SELECT Origin, Dest, ArrDelay, DepDelay,
    epoch(d::TIMESTAMP) // 60 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS departure,
    epoch(d::TIMESTAMP) // 60 + CRSArrTime // 100 * 60 + CRSArrTime % 100
      + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS arrival
  FROM last
  WHERE d IS NOT NULL AND CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60
    AND CRSArrTime BETWEEN 0 AND 2359 AND CRSArrTime % 100 < 60),
pairs AS (
  SELECT a.Dest AS airport, b.departure - a.arrival - a.ArrDelay + b.DepDelay < 30 AS missed
  FROM timed a JOIN timed b ON b.Origin = a.Dest AND b.Dest <> a.Origin
    AND b.departure BETWEEN a.arrival + 30 AND a.arrival + 180
  WHERE a.ArrDelay IS NOT NULL AND b.DepDelay IS NOT NULL)
SELECT airport, count(*) AS connections, count(*) FILTER (missed) AS missed,
  count(*) FILTER (missed) / count(*)::DOUBLE AS missed_share
FROM pairs GROUP BY airport
"""


def on_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly on-time report; broken records go to the quarantine table."""
    checked = check_flight_records(spark, data_dir)
    report = ops.on_time_report(read_clean_flights(spark, checked), read_table(spark, data_dir, "carriers"))
    path = store_location(spark, data_dir, "on_time_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


ON_TIME_REPORT_SQL = f"""
WITH clean AS (SELECT * FROM flights ANTI JOIN ({INVALID_FLIGHT_RECORDS_SQL}) AS bad
  ON {" AND ".join(f"flights.{c} IS NOT DISTINCT FROM bad.{c}" for c in FLIGHT_TABLE_COLUMNS)}),
last AS (SELECT *, rank() OVER (PARTITION BY {", ".join(FLIGHT_KEY_COLUMNS)} ORDER BY received_at DESC) AS age FROM clean),
one AS (SELECT {", ".join(FLIGHT_KEY_COLUMNS)}, bool_or(Cancelled = 1) AS c, coalesce(bool_or(Diverted = 1), false) AS v,
  max(ArrDelay) AS delay FROM last WHERE age = 1 GROUP BY ALL),
counted AS (SELECT Year, Month, UniqueCarrier, count(*) AS flights, count(*) FILTER (c) AS cancelled,
  count(*) FILTER (NOT c AND v) AS diverted, count(*) FILTER (NOT c AND NOT v AND delay >= 15) AS late,
  count(*) FILTER (NOT c AND NOT v AND delay < 15) AS on_time FROM one GROUP BY ALL)
SELECT Year, Month, UniqueCarrier, (SELECT min(Description) FROM carriers WHERE Code = UniqueCarrier) AS description,
  flights, cancelled, diverted, late, on_time, on_time / flights::DOUBLE AS on_time_share,
  rank() OVER (PARTITION BY Year, Month ORDER BY on_time / flights::DOUBLE DESC) AS standing
FROM counted
"""


def origin_destination_delay_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late arrivals per route and month, with a confidence interval."""
    return ops.origin_destination_delay_matrix(_flights(spark, data_dir))


ORIGIN_DESTINATION_DELAY_MATRIX_SQL = f"""
WITH one AS (
  SELECT {", ".join(FLIGHT_KEY_COLUMNS)}, max(ArrDelay) AS delay FROM (
    SELECT *, rank() OVER (PARTITION BY {", ".join(FLIGHT_KEY_COLUMNS)} ORDER BY received_at DESC) AS age FROM flights)
  WHERE age = 1 GROUP BY ALL),
counted AS (
  SELECT Origin, Dest, Year, Month, count(*) AS arrived, count(*) FILTER (delay >= 15) AS late
  FROM one WHERE delay IS NOT NULL GROUP BY ALL),
shares AS (SELECT *, late / arrived::DOUBLE AS p, 1.96 * 1.96 / arrived AS zz FROM counted)
SELECT Origin, Dest, Year, Month, arrived, late, p AS late_share,
  CASE WHEN late = 0 THEN 0 ELSE (p + zz / 2 - sqrt(p * (1 - p) * zz + zz * zz / 4)) / (1 + zz) END AS low,
  CASE WHEN late = arrived THEN 1 ELSE (p + zz / 2 + sqrt(p * (1 - p) * zz + zz * zz / 4)) / (1 + zz) END AS high
FROM shares
"""


def traffic_report_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic by carrier, origin and month with all subtotals."""
    return ops.traffic_report_with_subtotals(_flights(spark, data_dir))


_REAL_TAIL = "TailNum IS NOT NULL AND TailNum <> '' AND NOT regexp_full_match(TailNum, '0+')"

TRAFFIC_REPORT_WITH_SUBTOTALS_SQL = f"""
SELECT UniqueCarrier, Origin, Year, Month, grouping(UniqueCarrier) = 1 AS all_carriers,
  grouping(Origin) = 1 AS all_origins, grouping(Year) = 1 AS all_months, count(*) AS flights,
  count(*) FILTER (Cancelled = 1) AS cancelled, count(*) FILTER (ArrDelay >= 15) AS late,
  count(DISTINCT TailNum) FILTER ({_REAL_TAIL}) AS aircraft
FROM ({LATEST_FLIGHT_RECORDS_SQL})
GROUP BY CUBE (UniqueCarrier, Origin, (Year, Month))
HAVING count(*) > 0
"""


def longest_late_run_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest unbroken run of late flights of every aircraft."""
    return rotations.longest_late_run_by_aircraft(_flights(spark, data_dir))


LONGEST_LATE_RUN_BY_AIRCRAFT_SQL = f"""
WITH flown AS (
  SELECT *, {SQL_FLIGHT_DATE} AS d FROM ({LATEST_FLIGHT_RECORDS_SQL}) WHERE ArrDelay IS NOT NULL AND {_REAL_TAIL}),
numbered AS (
  SELECT TailNum, d, ArrDelay >= 15 AS late, count(*) FILTER (ArrDelay < 15) OVER (
    PARTITION BY TailNum ORDER BY d, CRSDepTime, UniqueCarrier, FlightNum, Origin, Dest ROWS UNBOUNDED PRECEDING) AS run
  FROM flown WHERE d IS NOT NULL)
SELECT TailNum, count(*) AS late_flights, min(d) AS first_date, max(d) AS last_date
FROM numbered WHERE late GROUP BY TailNum, run
QUALIFY row_number() OVER (PARTITION BY TailNum ORDER BY count(*) DESC, run) = 1
"""

_TIMED_SQL = f"""
  SELECT *, epoch(d::TIMESTAMP) // 60 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS departure,
    epoch(d::TIMESTAMP) // 60 + CRSArrTime // 100 * 60 + CRSArrTime % 100
      + CASE WHEN CRSArrTime < CRSDepTime THEN 1440 ELSE 0 END AS arrival
  FROM (SELECT *, {SQL_FLIGHT_DATE} AS d FROM ({LATEST_FLIGHT_RECORDS_SQL}))
  WHERE d IS NOT NULL AND CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60
    AND CRSArrTime BETWEEN 0 AND 2359 AND CRSArrTime % 100 < 60"""


def aircraft_on_ground_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most aircraft on the ground at once, per airport and day."""
    return rotations.aircraft_on_ground_by_day(_flights(spark, data_dir))


AIRCRAFT_ON_GROUND_BY_DAY_SQL = f"""
WITH flown AS (
  SELECT TailNum, Dest, (departure + DepDelay)::BIGINT AS leaves, (arrival + ArrDelay)::BIGINT AS lands
  FROM ({_TIMED_SQL}) WHERE Cancelled = 0 AND Diverted = 0 AND DepDelay IS NOT NULL AND ArrDelay IS NOT NULL AND {_REAL_TAIL}),
stays AS (
  SELECT a.Dest AS airport, a.lands, b.leaves FROM flown a
  ASOF JOIN (SELECT DISTINCT TailNum, leaves FROM flown) b ON a.TailNum = b.TailNum AND a.lands <= b.leaves
  WHERE b.leaves > a.lands),
moments AS (
  SELECT DISTINCT airport, lands // 1440 AS day, unnest([lands, lands // 1440 * 1440]) AS moment FROM stays)
SELECT m.airport, DATE '1970-01-01' + day::INT AS date, max(n) AS peak
FROM (SELECT m.airport, day, moment, count(*) AS n FROM moments m
      JOIN stays s ON s.airport IS NOT DISTINCT FROM m.airport AND s.lands <= moment AND s.leaves > moment GROUP BY ALL) m
GROUP BY ALL
"""


def earliest_arrival_by_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a traveller leaving LAS at the start of 2007 can be at every other airport."""
    return rotations.earliest_arrival_by_timetable(_flights(spark, data_dir))
