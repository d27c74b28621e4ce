"""Flight analytics: DataFrame-to-DataFrame functions over on-time records.

Every function returns a lazy DataFrame; nothing is collected. Aggregations are written so
Spark can combine partial results on the map side before shuffling, which keeps a hub
airport or a dominant carrier (a large share of all rows) from landing whole in one task.
Dimension tables (carriers, airports) are reduced to one row per key before a join, and the
flight side is aggregated before it meets them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.dates import flight_date, iso_date_text
from wayfare.functions.geo import haversine_m
from wayfare.functions.text import is_real_tail_number, normalized_code
from wayfare.operators.quality import latest_flight_records
from wayfare.schemas import FLIGHT_KEY_COLUMNS


def _is_cancelled() -> Column:
    return F.col("Cancelled") == 1


# ---------------------------------------------------------------------------------------
# Counts and rankings
# ---------------------------------------------------------------------------------------


def flights_per_aircraft(flights: DataFrame) -> DataFrame:
    """Rows per tail number, most first, then by tail number.

    Cancelled and repeated rows count; NULL is one group and the empty string and all-zero
    placeholders are ordinary values. The counts sum to the number of input rows.
    """
    return (
        flights.groupBy("TailNum")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("TailNum"))
    )


def security_cancellations(flights: DataFrame, code: str = "D") -> DataFrame:
    """Distinct (FlightNum, Dest) pairs cancelled with `code`, most frequent first.

    The code compares exactly ('d' is not 'D') and the Cancelled flag is not consulted. The
    count orders the result but is not returned.
    """
    return (
        flights.where(F.col("CancellationCode") == code)
        .groupBy("FlightNum", "Dest")
        .count()
        .orderBy(F.desc("count"), "FlightNum", "Dest")
        .select("FlightNum", "Dest")
    )


def max_weather_delay(flights: DataFrame, last_month: int = 3, last_day: int = 31) -> DataFrame:
    """The largest WeatherDelay with Month <= `last_month` and DayofMonth <= `last_day`.

    Any year qualifies and dates are not checked for existence. Always one row, NULL when
    nothing qualifies. Both bounds are simple comparisons that reach the Parquet scan.
    """
    return flights.where(
        (F.col("Month") <= last_month) & (F.col("DayofMonth") <= last_day)
    ).agg(F.max("WeatherDelay").alias("max_weather_delay"))


def carriers_without_flights(carriers: DataFrame, flights: DataFrame) -> DataFrame:
    """Descriptions of distinct carrier rows whose Code no flight uses.

    Flights are first reduced to their distinct carrier codes, so the anti join meets one
    row per code, not every flight. A NULL code never matches and is kept; two codes with
    one description give two rows.
    """
    flown = flights.select(F.col("UniqueCarrier").alias("Code")).distinct()
    return (
        carriers.select("Code", "Description")
        .distinct()
        .join(flown, on="Code", how="left_anti")
        .select("Description")
    )


def carriers_on_route(
    flights: DataFrame, carriers: DataFrame, origin: str = "LAS", dest: str | None = "JFK"
) -> DataFrame:
    """Flights per carrier from `origin` (to `dest`, unless None), with the carrier's name.

    Counts are taken before the join; codes missing from the carrier list drop out, and a
    code listed twice pairs with both rows. Ordered by count descending, then name.
    """
    cond = F.col("Origin") == origin
    if dest is not None:
        cond = cond & (F.col("Dest") == dest)
    counts = (
        flights.where(cond)
        .groupBy(F.col("UniqueCarrier").alias("Code"))
        .agg(F.count(F.lit(1)).alias("Num"))
    )
    return (
        counts.join(carriers.select("Code", "Description"), on="Code", how="inner")
        .select("Description", "Num")
        .orderBy(F.desc("Num"), F.asc("Description"))
    )


def carriers_from_origin(flights: DataFrame, carriers: DataFrame, origin: str = "LAS") -> DataFrame:
    """Flights per carrier leaving `origin` for any destination, with the carrier's name."""
    return carriers_on_route(flights, carriers, origin=origin, dest=None)


def _airport_sides(flights: DataFrame, origin_fields: list[Column], dest_fields: list[Column],
                   keys: list[str] | None = None) -> DataFrame:
    """Two rows per flight, one for its origin and one for its destination.

    `inline` over a two-element array unpivots within the scan's stage, so both sides are
    aggregated by one shuffle instead of two aggregates and a full outer join.
    """
    keys = keys or []
    origin = F.struct(*[F.col(k) for k in keys], F.col("Origin").alias("airport"), *origin_fields)
    dest = F.struct(*[F.col(k) for k in keys], F.col("Dest").alias("airport"), *dest_fields)
    return flights.select(F.inline(F.array(origin, dest)))


def taxi_time_by_airport(flights: DataFrame) -> DataFrame:
    """Mean taxi minutes per airport: TaxiIn where it is the origin, TaxiOut where the destination.

    taxi = (sum of TaxiIn as origin + sum of TaxiOut as destination) / (rows as origin +
    rows as destination). NULL minutes add 0 but their rows still count. Pairing taxi-in
    with the origin is intentional. Ordered lowest first.
    """
    sides = _airport_sides(
        flights,
        [F.col("TaxiIn").alias("minutes")],
        [F.col("TaxiOut").alias("minutes")],
    )
    return (
        sides.groupBy("airport")
        .agg(F.avg(F.coalesce(F.col("minutes"), F.lit(0))).alias("taxi"))
        .orderBy("taxi", "airport")
    )


def taxi_time_by_airport_month(flights: DataFrame) -> DataFrame:
    """The taxi-time mean of `taxi_time_by_airport`, per (Year, Month, airport)."""
    sides = _airport_sides(
        flights,
        [F.col("TaxiIn").alias("minutes")],
        [F.col("TaxiOut").alias("minutes")],
        keys=["Year", "Month"],
    )
    return (
        sides.groupBy("Year", "Month", "airport")
        .agg(F.avg(F.coalesce(F.col("minutes"), F.lit(0))).alias("taxi"))
    )


# ---------------------------------------------------------------------------------------
# Order statistics
# ---------------------------------------------------------------------------------------


def median_distance(flights: DataFrame) -> DataFrame:
    """Exact median of Distance, NULLs ignored; the mean of the two middle values for an
    even count. `percentile` keeps one counter per distinct value, which stays small for
    integer miles however many rows there are."""
    return flights.agg(F.median("Distance").cast("double").alias("median_distance"))


def carrier_delay_p95(flights: DataFrame, p: float = 0.95) -> DataFrame:
    """Exact `p` percentile of CarrierDelay with linear interpolation between neighbours:
    v[floor h] + (h - floor h)(v[ceil h] - v[floor h]) with h = p (n - 1)."""
    return flights.agg(F.percentile("CarrierDelay", p).cast("double").alias("carrier_delay_p95"))


def median_distance_by_carrier(flights: DataFrame) -> DataFrame:
    """Exact median of Distance for each carrier."""
    return flights.groupBy("UniqueCarrier").agg(
        F.median("Distance").cast("double").alias("median_distance")
    )


def carrier_delay_p95_by_carrier(flights: DataFrame, p: float = 0.95) -> DataFrame:
    """Exact `p` percentile of CarrierDelay for each carrier, interpolated as in
    `carrier_delay_p95`."""
    return flights.groupBy("UniqueCarrier").agg(
        F.percentile("CarrierDelay", p).cast("double").alias("p95")
    )


# ---------------------------------------------------------------------------------------
# Rates and summaries
# ---------------------------------------------------------------------------------------


def cancellation_rate_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Share of cancelled departures per origin, with airport name and city.

    `percentage` is a fraction in (0, 1]. Origins without a cancellation, or without an
    airport row, drop out. Ordered by the share, then the airport name, both descending.
    """
    rates = (
        flights.groupBy("Origin")
        .agg(
            F.count_if(_is_cancelled()).alias("cancelled"),
            F.count(F.lit(1)).alias("flights"),
        )
        .where(F.col("cancelled") > 0)
    )
    named = rates.join(
        airports.select(F.col("iata").alias("Origin"), "airport", "city"),
        on="Origin",
        how="inner",
    )
    return named.select(
        "airport",
        "city",
        (F.col("cancelled") / F.col("flights")).alias("percentage"),
    ).orderBy(F.desc("percentage"), F.desc("airport"))


def _carrier_names(carriers: DataFrame) -> DataFrame:
    """One row per carrier code with its smallest description."""
    return carriers.groupBy("Code").agg(F.min("Description").alias("description"))


def carrier_performance_summary(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier: flights, cancellations, cancellation share, mean delays and the name.

    Unknown carriers are kept with a NULL name.
    """
    stats = flights.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(_is_cancelled()).alias("cancelled"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
    )
    names = _carrier_names(carriers).withColumnRenamed("Code", "UniqueCarrier")
    return stats.join(names, on="UniqueCarrier", how="left").select(
        "UniqueCarrier",
        "description",
        "flights",
        "cancelled",
        (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
        "avg_dep_delay",
        "avg_arr_delay",
    )


def monthly_carrier_traffic(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and diversions per (Year, Month, carrier)."""
    return flights.groupBy("Year", "Month", "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(_is_cancelled()).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
    )


def cancellation_causes_by_carrier(flights: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and cause code; 'd' and ' D ' count as 'D'.

    A NULL code stays NULL and forms its own group.
    """
    return (
        flights.where(_is_cancelled())
        .groupBy("UniqueCarrier", normalized_code("CancellationCode").alias("code"))
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )


# Delay-cause columns and their output names.
DELAY_CAUSES = [
    ("CarrierDelay", "carrier_min"),
    ("WeatherDelay", "weather_min"),
    ("NASDelay", "nas_min"),
    ("SecurityDelay", "security_min"),
    ("LateAircraftDelay", "late_aircraft_min"),
]


def delay_cause_minutes_by_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier: flights arriving 15 or more minutes late and total minutes per cause.

    NULL minutes add 0; a carrier with no minutes for a cause gets 0.
    """
    sums = [
        F.coalesce(F.sum(source), F.lit(0)).cast("bigint").alias(alias)
        for source, alias in DELAY_CAUSES
    ]
    return flights.groupBy("UniqueCarrier").agg(
        F.count_if(F.col("ArrDelay") >= 15).alias("delayed_flights"), *sums
    )


def route_traffic(flights: DataFrame) -> DataFrame:
    """Per (Origin, Dest): flights, cancellations, mean distance and mean arrival delay."""
    return flights.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(_is_cancelled()).alias("cancelled"),
        F.avg("Distance").alias("avg_distance"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
    )


def airport_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and cancelled departures per airport code, with its name.

    Every code seen as Origin or Dest gets a row; codes missing from the airport list keep
    a NULL name.
    """
    one, zero = F.lit(1), F.lit(0)
    sides = _airport_sides(
        flights,
        [
            one.alias("departure"),
            zero.alias("arrival"),
            F.when(_is_cancelled(), one).otherwise(zero).alias("cancelled"),
        ],
        [zero.alias("departure"), one.alias("arrival"), zero.alias("cancelled")],
    )
    counts = sides.groupBy(F.col("airport").alias("code")).agg(
        F.sum("departure").cast("bigint").alias("departures"),
        F.sum("arrival").cast("bigint").alias("arrivals"),
        F.sum("cancelled").cast("bigint").alias("cancelled_departures"),
    )
    names = airports.select(F.col("iata").alias("code"), "airport")
    return counts.join(names, on="code", how="left").select(
        "code", "airport", "departures", "arrivals", "cancelled_departures"
    )


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Per aircraft and real flight date: flights flown and their total airborne minutes.

    Only flights that were not cancelled and carry a real tail number count; impossible
    dates drop out.
    """
    flown = flights.where((F.col("Cancelled") == 0) & is_real_tail_number("TailNum"))
    dated = flown.select("TailNum", flight_date().alias("date"), "AirTime").where(
        F.col("date").isNotNull()
    )
    return dated.groupBy("TailNum", "date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("AirTime"), F.lit(0)).cast("bigint").alias("air_minutes"),
    )


def busiest_aircraft_per_carrier(flights: DataFrame) -> DataFrame:
    """For each carrier, the tail number with the most records; ties go to the smallest.

    `min_by` over (−count, TailNum) picks the winner inside one aggregation, so no window
    has to hold all of a carrier's aircraft in order.
    """
    counts = (
        flights.where(is_real_tail_number("TailNum"))
        .groupBy("UniqueCarrier", "TailNum")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    return counts.groupBy("UniqueCarrier").agg(
        F.min_by("TailNum", F.struct(-F.col("flights"), F.col("TailNum"))).alias("TailNum"),
        F.max("flights").alias("flights"),
    )


# ---------------------------------------------------------------------------------------
# Regression and moving averages
# ---------------------------------------------------------------------------------------


def _weather_points(flights: DataFrame, min_delay: int, keys: list[str]) -> DataFrame:
    """One point per distinct DepDelay >= `min_delay`: mean WeatherDelay, or 0 if all NULL."""
    return (
        flights.where(F.col("DepDelay") >= min_delay)
        .groupBy(*keys, "DepDelay")
        .agg(F.coalesce(F.avg("WeatherDelay"), F.lit(0.0)).alias("y"))
    )


def _line_fit(y: str, x: str) -> list[Column]:
    return [
        F.regr_intercept(F.col(y), F.col(x).cast("double")).alias("intercept"),
        F.regr_slope(F.col(y), F.col(x).cast("double")).alias("slope"),
    ]


def delay_regression(flights: DataFrame, min_delay: int = 0) -> DataFrame:
    """Least-squares line of mean weather delay against departure delay.

    Points are the distinct DepDelay values d >= `min_delay`, each weighted equally, with y
    the mean non-NULL WeatherDelay of its rows (0 when all are NULL). One row
    (intercept, slope); both NULL with fewer than two points. `min_delay=1` fits only
    strictly positive delays.
    """
    return _weather_points(flights, min_delay, []).agg(*_line_fit("y", "DepDelay"))


def delay_regression_by_carrier(flights: DataFrame, min_delay: int = 0) -> DataFrame:
    """`delay_regression` fitted separately for each carrier.

    Rows below `min_delay` stay in the grouping with a NULL delay, which the line ignores, so
    a carrier without any point still gets its row.
    """
    delay = F.when(F.col("DepDelay") >= min_delay, F.col("DepDelay"))
    points = flights.groupBy("UniqueCarrier", delay.alias("delay")).agg(
        F.coalesce(F.avg("WeatherDelay"), F.lit(0.0)).alias("y")
    )
    return points.groupBy("UniqueCarrier").agg(*_line_fit("y", "delay"))


def _daily_delay_sums(flights: DataFrame, keys: list[str]) -> DataFrame:
    dated = flights.select(*keys, flight_date().alias("day"), "DepDelay").where(
        F.col("day").isNotNull()
    )
    return dated.groupBy(*keys, "day").agg(
        F.sum("DepDelay").alias("delay_sum"), F.count("DepDelay").alias("delay_n")
    )


def _centred_mean(daily: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Mean over all flights dated within `days` days either side of each present day.

    Every day's sums are sent to the 2·`days` + 1 days whose window holds it and added up
    there. A day has flights if its own sums arrive too (offset 0); the others only feed
    their neighbours' windows. No step needs the whole series in one task.
    """
    offsets = F.sequence(F.lit(-days), F.lit(days))
    spread = daily.select(*keys, "day", "delay_sum", "delay_n", F.explode(offsets).alias("k")).select(
        *keys, F.date_add("day", F.col("k")).alias("day"), "delay_sum", "delay_n", (F.col("k") == 0).alias("own")
    )
    mean = F.try_divide(F.sum("delay_sum").cast("double"), F.sum("delay_n"))
    return (
        spread.groupBy(*keys, "day")
        .agg(mean.alias("moving_average"), F.bool_or("own").alias("has_flights"))
        .where("has_flights")
        .select(*keys, iso_date_text(F.col("day")).alias("date"), "moving_average")
    )


def departure_delay_moving_average(flights: DataFrame, days: int = 5) -> DataFrame:
    """For each flight date, the mean DepDelay of all flights within `days` days either side.

    A mean over flights, not of daily means: flights are first reduced to daily sums and
    counts (one row per day), which are then added over the surrounding calendar days, so
    dates without flights produce no row but the window spans them. Rows with impossible
    dates are dropped.
    """
    return _centred_mean(_daily_delay_sums(flights, []), [], days)


def departure_delay_moving_average_by_origin(flights: DataFrame, days: int = 5) -> DataFrame:
    """`departure_delay_moving_average` computed separately for each origin airport."""
    return _centred_mean(_daily_delay_sums(flights, ["Origin"]), ["Origin"], days)


# ---------------------------------------------------------------------------------------
# Route geometry and delay carried between an aircraft's flights
# ---------------------------------------------------------------------------------------

# Statute miles per metre, for comparing great-circle lengths with the Distance column.
MILES_PER_METRE = 1.0 / 1609.344


def route_distance_check(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per (Origin, Dest): flights, the range of stated Distance, and great-circle miles.

    The great-circle length comes from the two airports' coordinates (haversine, Earth
    radius 6,371 km); `gap_miles` is the largest absolute difference between a stated
    distance and it. Routes whose airports lack coordinates keep NULL geometry. Flights are
    reduced to routes before the airport list is joined, twice, by code.
    """
    routes = flights.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("Distance").alias("min_distance"),
        F.max("Distance").alias("max_distance"),
    )
    coords = airports.select("iata", "lat", "long")
    origin = coords.select(F.col("iata").alias("Origin"), F.col("lat").alias("o_lat"), F.col("long").alias("o_lon"))
    dest = coords.select(F.col("iata").alias("Dest"), F.col("lat").alias("d_lat"), F.col("long").alias("d_lon"))
    miles = haversine_m("o_lat", "o_lon", "d_lat", "d_lon") * F.lit(MILES_PER_METRE)
    placed = (
        routes.join(origin, on="Origin", how="left")
        .join(dest, on="Dest", how="left")
        .withColumn("great_circle_miles", miles)
    )
    gap = F.greatest(
        F.abs(F.col("min_distance") - F.col("great_circle_miles")),
        F.abs(F.col("max_distance") - F.col("great_circle_miles")),
    )
    return placed.select(
        "Origin", "Dest", "flights", "min_distance", "max_distance", "great_circle_miles",
        gap.alias("gap_miles"),
    )


def delay_after_late_inbound(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per carrier: mean departure delay after a late versus an on-time inbound flight.

    Only the latest delivered record of each flight counts, so repeats and re-sends are one
    flight. Flights flown (not cancelled) by a real tail number on a real date are ordered
    per aircraft and day by scheduled departure (then FlightNum). The previous one is a
    flight's inbound flight if it landed where this one starts. `after_late` counts flights
    whose inbound ArrDelay was `late_minutes` or more, `after_on_time` those where it was
    less; the two means are over non-NULL DepDelay. A window per aircraft and day holds a
    handful of flights, however large the carrier.
    """
    flown = latest_flight_records(flights).where((F.col("Cancelled") == 0) & is_real_tail_number("TailNum"))
    dated = flown.select(
        "UniqueCarrier", "TailNum", "CRSDepTime", "FlightNum", "DepDelay", "ArrDelay", "Origin", "Dest",
        flight_date().alias("day"),
    ).where(F.col("day").isNotNull())
    order = Window.partitionBy("TailNum", "day").orderBy("CRSDepTime", "FlightNum", "Origin", "Dest", "UniqueCarrier")
    chained = (
        dated.withColumn("inbound_delay", F.lag("ArrDelay").over(order))
        .withColumn("landed_at", F.lag("Dest").over(order))
        .where("landed_at = Origin and inbound_delay is not null")
    )
    late = F.col("inbound_delay") >= late_minutes
    return chained.groupBy("UniqueCarrier").agg(
        F.count_if(late).alias("after_late"),
        F.count_if(~late).alias("after_on_time"),
        F.avg(F.when(late, F.col("DepDelay"))).alias("avg_dep_delay_after_late"),
        F.avg(F.when(~late, F.col("DepDelay"))).alias("avg_dep_delay_after_on_time"),
    )


# ---------------------------------------------------------------------------------------
# Airport capacity and the monthly on-time report
# ---------------------------------------------------------------------------------------


def airport_peak_hour(flights: DataFrame) -> DataFrame:
    """Per origin, the 60 minutes with the most scheduled departures; ties go to the earliest.

    Repeats and re-sends of a flight count once, cancelled flights count. Departures are
    first summed per airport and minute. Each day's minutes are then looked at on their own,
    together with the first hour of the next day, so no task needs an airport's whole history.
    """
    clock = F.col("CRSDepTime")
    valid = clock.between(0, 2359) & (clock % 100 < 60) & F.col("day").isNotNull()
    minute = F.floor(clock / 100) * 60 + clock % 100
    per_minute = (
        flights.select(*FLIGHT_KEY_COLUMNS)
        .distinct()
        .withColumn("day", flight_date())
        .where(valid)
        .groupBy("Origin", "day", minute.cast("int").alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    early = per_minute.where("minute < 59").select(
        "Origin", F.date_sub("day", 1).alias("day"), (F.col("minute") + 1440).alias("minute"), "n"
    )
    hour = Window.partitionBy("Origin", "day").orderBy("minute").rangeBetween(0, 59)
    starts = (
        per_minute.unionByName(early).withColumn("departures", F.sum("n").over(hour)).where("minute < 1440")
    )
    best = F.max(F.struct("departures", -F.unix_date("day"), -F.col("minute"))).alias("best")
    start = -F.col("best.col3")
    return starts.groupBy("Origin").agg(best).select(
        "Origin",
        F.date_from_unix_date(-F.col("best.col2")).alias("date"),
        (F.floor(start / 60) * 100 + start % 60).cast("int").alias("start_time"),
        F.col("best.departures"),
    )


def on_time_report(clean_flights: DataFrame, carriers: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per month and carrier: how its flights ended, and its standing by on-time share.

    Only a flight's last delivered records count. It is cancelled, diverted, late or on time,
    in this order, if any of them says so; equal shares have equal standing.
    """
    outcome = F.struct(
        F.bool_or(F.col("Cancelled") == 1).alias("cancelled"),
        F.bool_or(F.col("Diverted") == 1).alias("diverted"),
        F.max("ArrDelay").alias("delay"),
    )
    deliveries = clean_flights.groupBy(*FLIGHT_KEY_COLUMNS, "received_at").agg(outcome.alias("outcome"))
    last = deliveries.groupBy(*FLIGHT_KEY_COLUMNS).agg(F.max_by("outcome", "received_at").alias("last"))
    ending = (
        F.when(F.col("last.cancelled"), "cancelled")
        .when(F.col("last.diverted"), "diverted")
        .when(F.col("last.delay") >= late_minutes, "late")
        .when(F.col("last.delay").isNotNull(), "on_time")
    )
    endings = ["cancelled", "diverted", "late", "on_time"]
    counted = (
        last.withColumn("ending", ending)
        .groupBy("Year", "Month", "UniqueCarrier")
        .agg(F.count(F.lit(1)).alias("flights"), *[F.count_if(F.col("ending") == e).alias(e) for e in endings])
        .withColumn("on_time_share", F.col("on_time") / F.col("flights"))
    )
    names = carriers.groupBy(F.col("Code").alias("UniqueCarrier")).agg(F.min("Description").alias("description"))
    month = Window.partitionBy("Year", "Month").orderBy(F.desc("on_time_share"))
    return (
        counted.join(names, "UniqueCarrier", "left")
        .withColumn("standing", F.rank().over(month).cast("bigint"))
        .select("Year", "Month", "UniqueCarrier", "description", "flights", *endings, "on_time_share", "standing")
    )


# ---------------------------------------------------------------------------------------
# Reports over routes and all subtotals
# ---------------------------------------------------------------------------------------


def origin_destination_delay_matrix(flights: DataFrame, late_minutes: int = 15, z: float = 1.96) -> DataFrame:
    """Per route and month: flights that arrived, the late ones, their share and its interval.

    `low` and `high` bound the Wilson score interval (95% for z = 1.96), which stays sensible
    for routes with few flights. Of a flight's last delivered rows the greatest ArrDelay counts.
    """
    last = flights.groupBy(*FLIGHT_KEY_COLUMNS).agg(F.max(F.struct("received_at", "ArrDelay"))["ArrDelay"].alias("delay"))
    counted = last.where("delay is not null").groupBy("Origin", "Dest", "Year", "Month").agg(
        F.count("*").alias("arrived"), F.count_if(F.col("delay") >= late_minutes).alias("late")
    )
    share, number = F.col("late_share"), F.col("arrived")
    middle = share + z * z / (2 * number)
    spread = z * F.sqrt(share * (1 - share) / number + z * z / (4 * number * number))
    scale = 1 + z * z / number
    return counted.withColumn("late_share", F.col("late") / number).select(
        "*",
        F.when(F.col("late") == 0, 0.0).otherwise(F.least((middle - spread) / scale, share)).alias("low"),
        F.when(F.col("late") == number, 1.0).otherwise(F.greatest((middle + spread) / scale, share)).alias("high"),
    )


def traffic_report_with_subtotals(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Flights, cancellations, late arrivals and aircraft by carrier, origin and month.

    Every combination of the three dimensions is either kept or totalled; `all_carriers`,
    `all_origins` and `all_months` tell a total from a missing code. Aircraft are counted anew
    at each level, as one can fly for several carriers. Flights are first summed per aircraft,
    so the eight levels multiply those few sums and not the flights.
    """
    tail = F.when(is_real_tail_number("TailNum"), F.col("TailNum"))
    dimensions = ["UniqueCarrier", "Origin", "month"]
    per_aircraft = (
        latest_flight_records(flights)
        .groupBy("UniqueCarrier", "Origin", F.struct("Year", "Month").alias("month"), tail.alias("aircraft"))
        .agg(
            F.count("*").alias("flights"), F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
            F.count_if(F.col("ArrDelay") >= late_minutes).alias("late"),
        )
    )
    return per_aircraft.cube(*dimensions).agg(
        *[(F.grouping(name) == 1).alias(total) for name, total in zip(dimensions, ("all_carriers", "all_origins", "all_months"))],
        F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"), F.sum("late").alias("late"),
        F.count_distinct("aircraft").alias("aircraft"),
    ).select(
        "UniqueCarrier", "Origin", "month.Year", "month.Month", "all_carriers", "all_origins", "all_months",
        "flights", "cancelled", "late", "aircraft",
    )
