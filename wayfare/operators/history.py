"""What was known about every flight, and when.

Flight records are delivered again when they change. Each delivery that changes something opens
a new version of its flight, which stays valid until the next one, so any report can be
repeated as of an earlier date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.schemas import FLIGHT_KEY_COLUMNS, FLIGHT_RECORD_COLUMNS


def flight_deliveries(flights: DataFrame) -> DataFrame:
    """Distinct deliveries with `opens`, `valid_from` and `valid_to`.

    A delivery opens a version unless it repeats the one before. `valid_from` and `valid_to` are
    set for those that do; the current version has no `valid_to`. If a flight was delivered
    twice at one time, the greatest row counts, column by column. Repeats combine before the
    shuffle, and the windows hold the deliveries of a single flight.
    """
    values = [column for column in FLIGHT_RECORD_COLUMNS if column not in FLIGHT_KEY_COLUMNS]
    delivered = flights.groupBy(*FLIGHT_KEY_COLUMNS, "received_at").agg(F.max(F.struct(*values)).alias("values"))
    by_time = Window.partitionBy(*FLIGHT_KEY_COLUMNS).orderBy("received_at")
    changed = delivered.withColumn("opens", ~F.col("values").eqNullSafe(F.lag("values").over(by_time)))
    opened = F.when(F.col("opens"), F.col("received_at"))
    # Latest first, as a running minimum is cheaper than one over all that follows.
    later = Window.partitionBy(*FLIGHT_KEY_COLUMNS).orderBy(F.desc("received_at")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        changed.withColumn("valid_to", F.when(F.col("opens"), F.min(opened).over(later)))
        .select(*FLIGHT_KEY_COLUMNS, "values.*", "received_at", "opens", opened.alias("valid_from"), "valid_to")
        .select(*FLIGHT_RECORD_COLUMNS, "received_at", "opens", "valid_from", "valid_to")
    )


def versions(deliveries: DataFrame) -> DataFrame:
    """One row per version: the record, `valid_from` and `valid_to`."""
    return deliveries.where("opens").select(*FLIGHT_RECORD_COLUMNS, "valid_from", "valid_to")


def known_at(history: DataFrame, moment) -> DataFrame:
    """The version of every flight that was valid at `moment`."""
    moment = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def monthly_delay_as_known(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Punctuality of each flight month as it stood at the start of every later month.

    One row per Year, Month and `known_on`, the first day after a calendar month in which
    records of that flight month came in. Each version adds to the figures when it becomes
    known and takes itself off again once it is replaced; running sums over the few delivery
    months do the rest, so no version is counted month by month.
    """
    history = versions(flight_deliveries(flights))

    def known_on(time: str):
        return F.add_months(F.trunc(time, "month"), 1)

    changes = history.select(
        "Year", "Month", "ArrDelay",
        F.explode(F.array(
            F.struct(known_on("valid_from").alias("known_on"), F.lit(1).alias("change")),
            F.struct(known_on("valid_to").alias("known_on"), F.lit(-1).alias("change")),
        )).alias("event"),
    ).select("Year", "Month", "ArrDelay", "event.*").where("known_on is not null")
    sums = changes.groupBy("Year", "Month", "known_on").agg(
        F.sum("change").alias("flights"),
        F.sum(F.when(F.col("ArrDelay").isNotNull(), F.col("change")).otherwise(0)).alias("arrived"),
        F.sum(F.when(F.col("ArrDelay") >= late_minutes, F.col("change")).otherwise(0)).alias("late"),
    )
    # Months with repeated deliveries only have a row too, though nothing changed.
    received = flights.select("Year", "Month", known_on("received_at").alias("known_on")).where("known_on is not null").distinct()
    figures = ["flights", "arrived", "late"]
    sums = sums.unionByName(received.select("*", *[F.lit(0).cast("long").alias(name) for name in figures]))
    so_far = Window.partitionBy("Year", "Month").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sums.groupBy("Year", "Month", "known_on").agg(*[F.sum(name).alias(name) for name in figures])
        .select("Year", "Month", "known_on", *[F.sum(name).over(so_far).alias(name) for name in figures])
        .withColumn("late_share", F.when(F.col("arrived") > 0, F.col("late") / F.col("arrived")))
    )
