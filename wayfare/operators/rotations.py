"""What aircraft and travellers do between flights: ground stays, late runs, journeys.

All jobs take raw deliveries and count only the last delivered record of each flight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.dates import flight_date, scheduled_minutes
from wayfare.functions.steps import kept
from wayfare.functions.text import is_real_tail_number
from wayfare.operators.quality import latest_flight_records

DAY = 1440  # minutes


def longest_late_run_by_aircraft(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """The longest unbroken run of late flights of every aircraft that was ever late.

    Columns: TailNum, late_flights, first_date and last_date; the earliest of equally long
    runs. Flights without an arrival delay neither lengthen nor break a run. The number of
    punctual flights so far is the same throughout a run, and tells runs apart.
    """
    order = ["date", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest"]
    flown = (
        latest_flight_records(flights)
        .withColumn("date", flight_date())
        .where(F.col("date").isNotNull() & F.col("ArrDelay").isNotNull() & is_real_tail_number("TailNum"))
        .select("TailNum", *order, (F.col("ArrDelay") >= late_minutes).alias("late"))
    )
    so_far = Window.partitionBy("TailNum").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        flown.withColumn("run", F.count_if(~F.col("late")).over(so_far))
        .where("late")
        .groupBy("TailNum", "run")
        .agg(F.count("*").alias("late_flights"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    longest = F.max(F.struct("late_flights", (-F.col("run")).alias("earliest"), "first_date", "last_date"))
    return runs.groupBy("TailNum").agg(longest.alias("run")).select(
        "TailNum", "run.late_flights", "run.first_date", "run.last_date"
    )


def aircraft_on_ground_by_day(flights: DataFrame) -> DataFrame:
    """Per airport and date on which an aircraft arrives: the most aircraft there at once.

    An aircraft stays from its actual arrival until its next departure, from whatever airport.
    Aircraft that never leave again, or leave in the minute they arrive, do not count.

    Each day is swept on its own, starting from the number that stayed overnight, so no task
    holds the whole history of a hub. The overnight numbers are sums over whole days.
    """
    departure, arrival = scheduled_minutes()
    flown = (
        latest_flight_records(flights)
        .where((F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & is_real_tail_number("TailNum"))
        .select("TailNum", "Dest", (departure + F.col("DepDelay")).alias("leaves"), (arrival + F.col("ArrDelay")).alias("lands"))
        .where("leaves is not null and lands is not null")
    )
    moves = flown.select("TailNum", F.col("Dest").alias("airport"), F.inline(F.array(
        F.struct(F.col("leaves").alias("minute"), F.col("leaves").alias("departure")),
        F.struct(F.col("lands").alias("minute"), F.lit(None).cast("long").alias("departure")),
    )))
    # Latest first: the smallest departure so far is the next one, also in the same minute.
    onward = Window.partitionBy("TailNum").orderBy(F.desc("minute")).rangeBetween(Window.unboundedPreceding, 0)
    stays = moves.withColumn("until", F.min("departure").over(onward)).where("departure is null and until > minute")

    changes = (
        stays.select("airport", F.inline(F.array(
            F.struct(F.col("minute"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
            F.struct(F.col("until").alias("minute"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
        )))
        .groupBy("airport", "minute").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
        .withColumn("day", F.floor(F.col("minute") / DAY))
    )
    within = Window.partitionBy("airport", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    days = changes.withColumn("more", F.sum("change").over(within)).groupBy("airport", "day").agg(
        F.max("more").alias("most"), F.sum("change").alias("change"), F.sum("begun").alias("begun"), F.min("minute").alias("first")
    )
    before = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    overnight = F.coalesce(F.sum("change").over(before), F.lit(0))
    # Those who stayed overnight are all there until the first change of the day.
    undisturbed = F.when(F.col("first") > F.col("day") * DAY, 0)
    return (
        days.withColumn("peak", overnight + F.greatest("most", undisturbed))
        .where("begun > 0")
        .select("airport", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "peak")
    )


def earliest_arrival_by_timetable(
    flights: DataFrame, start: str = "LAS", leave: dt.datetime = dt.datetime(2007, 1, 1), change_minutes: int = 30
) -> DataFrame:
    """When a traveller who leaves `start` at `leave` can be at every airport of the timetable.

    Columns: airport, minutes (from `leave`), arrival_date and arrival_time (hhmm); NULL where
    no journey leads. Changing planes takes `change_minutes`; cancelled flights count as
    planned, and clock times are compared as they stand.

    Every round looks at the airports that can now be reached earlier, and there only at the
    flights that this makes catchable. So each flight is joined once in all, the rounds are as
    many as the changes of the longest journey, and only one row an airport moves between them.
    """
    departure, arrival = scheduled_minutes()
    timetable = kept(
        latest_flight_records(flights).select("Origin", "Dest", departure.alias("departure"), arrival.alias("arrival"))
        .where("departure is not null and arrival is not null")
    )
    begin = int((leave - dt.datetime(1970, 1, 1)).total_seconds() // 60)
    legs = timetable.where(F.col("departure") >= begin)
    newest = timetable.sparkSession.range(1).select(
        F.lit(start).alias("airport"), F.lit(begin).cast("long").alias("arrival"),
        F.lit(begin).cast("long").alias("ready"), F.lit(None).cast("long").alias("ready_before"),
    )
    reached = kept(newest.select("airport", "arrival"))
    while not newest.isEmpty():
        catchable = (F.col("departure") >= F.col("ready")) & (F.col("ready_before").isNull() | (F.col("departure") < F.col("ready_before")))
        found = (
            legs.join(newest.select("airport", "ready", "ready_before"), F.col("Origin") == F.col("airport"))
            .where(catchable).groupBy(F.col("Dest").alias("airport")).agg(F.min("arrival").alias("found"))
        )
        newest = kept(
            found.join(reached, "airport", "left").where("arrival is null or found < arrival")
            .select(
                "airport", F.col("found").alias("arrival"), (F.col("found") + change_minutes).alias("ready"),
                (F.col("arrival") + change_minutes).alias("ready_before"),
            )
        )
        reached = kept(reached.union(newest.select("airport", "arrival")).groupBy("airport").agg(F.min("arrival").alias("arrival")))
    airports = timetable.select(F.explode(F.array("Origin", "Dest")).alias("airport")).distinct()
    minute = F.pmod(F.col("arrival"), F.lit(DAY))
    return airports.join(reached, "airport", "left").select(
        "airport", (F.col("arrival") - begin).alias("minutes"),
        F.date_from_unix_date(F.floor(F.col("arrival") / DAY).cast("int")).alias("arrival_date"),
        (F.floor(minute / 60) * 100 + minute % 60).cast("int").alias("arrival_time"),
    )
