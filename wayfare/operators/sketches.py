"""Approximate answers in bounded memory for very large inputs.

Quantiles use Spark's Greenwald-Khanna summaries (`percentile_approx`), distinct counts its
HyperLogLog++ sketch (`approx_count_distinct`); both merge partial sketches on the map side.
Frequent words use its frequent-items sketch (`approx_top_k_accumulate`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.text import name_words


def approx_carrier_delay_p95(flights: DataFrame, p: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """The `p` quantile of CarrierDelay within a rank error of n / `accuracy`."""
    return flights.agg(
        F.percentile_approx("CarrierDelay", p, accuracy).cast("double").alias("carrier_delay_p95")
    )


def approx_departure_delay_quantiles_by_origin(
    flights: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Median and 90th percentile of DepDelay per origin, rank error at most n / `accuracy`.

    One sketch per origin holds O(accuracy) entries however many flights the origin has.
    """
    q = F.percentile_approx("DepDelay", [0.5, 0.9], accuracy)
    return (
        flights.groupBy("Origin")
        .agg(q.alias("q"))
        .select(
            "Origin",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
        )
    )


def approx_distinct_aircraft_by_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct tail numbers per carrier, NULL and empty excluded, by HyperLogLog++.

    `rsd` is the relative standard deviation of the estimate; small counts are nearly exact
    and an empty set gives exactly 0.
    """
    tail = F.when(F.col("TailNum") != "", F.col("TailNum"))
    return flights.groupBy("UniqueCarrier").agg(
        F.approx_count_distinct(tail, rsd).alias("distinct_tails")
    )


def approx_frequent_place_words(
    places: DataFrame, support: float = 0.001, error: float = 0.0005, merges: int = 64
) -> DataFrame:
    """Words of place names occurring at least `support` × T times, T all word occurrences.

    One pass with bounded memory, through Spark's frequent-items sketch: with n tracked items
    a count is off by at most 3.5 × T / n, which is kept to error/2 × T. Words counted at
    least (support − error/2) × T times are reported: every word at or above `support` is
    found, none below `support − error` is. The sketches of all partitions are first merged
    in `merges` tasks, so no single task receives them all.
    """
    tracked, longest = math.ceil(7 / error), math.ceil(1 / (support - error))
    words = places.select(F.explode(name_words("name")).alias("word"))
    summaries = words.groupBy(F.pmod(F.spark_partition_id(), F.lit(merges))).agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count("word").alias("total")
    )
    merged = summaries.groupBy(F.lit(True)).agg(  # a group, unlike a total, has no row for an empty table
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("total").alias("total")
    )
    found = merged.select(
        "total", F.explode(F.expr(f"approx_top_k_estimate(sketch, {longest})")).alias("word")
    )
    return found.where(F.col("word.count") >= (support - error / 2) * F.col("total")).select(
        F.col("word.item").alias("word"), F.col("word.count").alias("est_count")
    )
