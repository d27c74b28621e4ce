"""Jobs giving approximate answers and fitted models over flight and gazetteer tables.

Approximate results have no single right value, so these jobs carry no reference SQL; the
tests check each against its error bound computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import models, sketches
from wayfare.sources.tables import read_table


def approx_carrier_delay_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """95th percentile of carrier delay within one percent of rank."""
    return sketches.approx_carrier_delay_p95(read_table(spark, data_dir, "flights"))


def approx_departure_delay_quantiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of departure delay per origin, within one percent of rank."""
    return sketches.approx_departure_delay_quantiles_by_origin(read_table(spark, data_dir, "flights"))


def approx_distinct_aircraft_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft per carrier, estimated by HyperLogLog++."""
    return sketches.approx_distinct_aircraft_by_carrier(read_table(spark, data_dir, "flights"))


def approx_frequent_place_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words of place names with approximate counts, in bounded memory."""
    return sketches.approx_frequent_place_words(read_table(spark, data_dir, "places"))


def arrival_delay_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of arrival delay from departure delay, taxi-out and distance."""
    return models.arrival_delay_linear_model(read_table(spark, data_dir, "flights"))


def cancellation_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of cancellation probability by carrier and month."""
    return models.cancellation_probability_model(read_table(spark, data_dir, "flights"))
