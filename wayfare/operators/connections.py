"""Scheduled one-stop connections between flights, and those that late flights break.

A hub has far more pairs of flights than flights, so the pairs are counted without being
formed. Spark brings together the flights that land and leave around one day. There, a time
window splits into a few aligned blocks of 1, 2, 4, ... minutes, and within a sorted block two
look-ups tell how many departures are gone before an arrival's passengers reach the gate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.dates import scheduled_minutes
from wayfare.operators.quality import latest_flight_records
from wayfare.schemas import FLIGHT_KEY_COLUMNS

DAY = 1440  # minutes


def count_connections(moves: pd.DataFrame, span: int) -> pd.DataFrame:
    """Connections, and those missed, at each airport among the moves around one day.

    An arrival connects to the departures of the `span` minutes from its `minute` on, and
    misses those whose `actual` time is not above its own.
    """
    times, actual = np.unique(moves["actual"], return_inverse=True)
    codes, names = pd.factorize(pd.concat([moves["airport"], moves["other"]]), use_na_sentinel=False)
    airport, other = codes[: len(moves)], codes[len(moves) :]
    leaves, minute = moves["leaves"].to_numpy(), moves["minute"].to_numpy()
    first, last = minute, minute + span
    connections, missed = np.zeros((2, len(moves)), dtype="int64")
    # All pairs count once, and pairs that only lead back to the origin are taken off again.
    for sign, place in ((1, airport), (-1, airport * len(names) + other)):
        for size in range((span + 1).bit_length()):
            def position(block: np.ndarray) -> np.ndarray:
                return (place * (DAY + span + 2) + block) * len(times)

            gone = np.sort((position(minute >> size) + actual)[leaves])
            start, end = (first + (1 << size) - 1) >> size, (last + 1) >> size
            # Blocks with an even start, or an odd end, belong to a larger block of the window.
            for block, alone in ((start, start & 1 == 1), (end - 1, end & 1 == 1)):
                chosen = ~leaves & alone & (start < end)
                begin = position(block)[chosen]
                before = np.searchsorted(gone, begin)
                connections[chosen] += sign * (np.searchsorted(gone, begin + len(times)) - before)
                missed[chosen] += sign * (np.searchsorted(gone, begin + actual[chosen], side="right") - before)
    counted = pd.DataFrame({"airport": moves["airport"], "connections": connections, "missed": missed})
    return counted[connections > 0].groupby("airport", dropna=False, as_index=False).sum()


def missed_connections_by_airport(
    flights: DataFrame, least_minutes: int = 30, most_minutes: int = 180
) -> DataFrame:
    """Per airport: scheduled one-stop connections, and how many of them were missed.

    Two flights connect if the second leaves the first one's destination, but not back to its
    origin, `least_minutes` to `most_minutes` after the scheduled arrival. The connection is
    missed if the actual times leave less than `least_minutes`. Only the last delivered record
    of each flight counts; flights without real dates and times, arrivals without ArrDelay and
    departures without DepDelay take no part. Airports without connections have no row.
    """
    departure, arrival = scheduled_minutes()
    timed = latest_flight_records(
        flights.select(
            *FLIGHT_KEY_COLUMNS, "received_at", "ArrDelay", "DepDelay", "CRSArrTime",
            departure.alias("departure"), arrival.alias("arrival"),
        )
    ).where("departure is not null and arrival is not null")

    span = most_minutes - least_minutes
    moves = timed.select(F.inline(F.array(
        F.struct(
            F.col("Origin").alias("airport"), F.col("Dest").alias("other"), F.col("departure").alias("minute"),
            (F.col("departure") + F.col("DepDelay")).alias("actual"), F.lit(True).alias("leaves"),
        ),
        F.struct(
            F.col("Dest").alias("airport"), F.col("Origin").alias("other"), (F.col("arrival") + least_minutes).alias("minute"),
            # The last minute at which a departure is still too early.
            (F.col("arrival") + F.col("ArrDelay") + least_minutes - 1).alias("actual"), F.lit(False).alias("leaves"),
        ),
    ))).where("actual is not null")
    # Early departures also end connections of the day before.
    earliest = F.when(F.col("leaves"), F.col("minute") - span).otherwise(F.col("minute"))
    by_day = moves.withColumn("day", F.explode(F.sequence(F.floor(earliest / DAY), F.floor(F.col("minute") / DAY))))
    return (
        by_day.withColumn("minute", F.col("minute") - F.col("day") * DAY)
        .groupBy("day")
        .applyInPandas(lambda day: count_connections(day, span), "airport string, connections long, missed long")
        .groupBy("airport")
        .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
        .where("connections > 0")
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )
