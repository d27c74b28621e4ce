"""Calendar helpers for flight records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flight_date(year: str = "Year", month: str = "Month", day: str = "DayofMonth") -> Column:
    """The flight date as a DATE, or NULL when the three parts form no real calendar date.

    Records may say 30 February or 31 April. `try_make_timestamp_ntz` returns NULL for those
    instead of failing the task under ANSI mode.
    """
    zero = F.lit(0)
    return F.to_date(
        F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), zero, zero, zero)
    )


def iso_date_text(date_col: Column) -> Column:
    """A DATE formatted as yyyy-MM-dd text."""
    return F.date_format(date_col, "yyyy-MM-dd")


def clock_minutes(clock: str) -> Column:
    """Minutes since midnight of an hhmm time, NULL if there is no such time."""
    time = F.col(clock)
    return F.when(time.between(0, 2359) & (time % 100 < 60), F.expr(f"{clock} div 100") * 60 + time % 100)


def scheduled_minutes() -> tuple[Column, Column]:
    """Scheduled departure and arrival of a flight record, in minutes since 1970, local time.

    An arrival before the departure is one of the next day. NULL without a real date or time.
    """
    midnight = F.unix_date(flight_date()).cast("long") * 1440
    next_day = F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), 1440).otherwise(0)
    departure, arrival = clock_minutes("CRSDepTime"), clock_minutes("CRSArrTime")
    timed = departure.isNotNull() & arrival.isNotNull()
    return F.when(timed, midnight + departure), F.when(timed, midnight + arrival + next_day)
