"""Small hand-built tables for example tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wayfare.schemas import FLIGHT_TABLE_COLUMNS, FLIGHT_TABLE_SCHEMA, PLACE_COLUMNS, PLACE_SCHEMA

_DEFAULTS = {
    "Year": 2008, "Month": 5, "DayofMonth": 10, "DayOfWeek": 6, "CRSDepTime": 900,
    "UniqueCarrier": "DL", "FlightNum": 1, "Origin": "AAA", "Dest": "BBB",
    "Cancelled": 0, "Diverted": 0, "received_at": dt.datetime(2008, 6, 1),
}


def flights(spark: SparkSession, *rows: dict) -> DataFrame:
    """Flight records with every column; unspecified columns take a default or NULL."""
    data = []
    for row in rows:
        full = {**_DEFAULTS, **row}
        data.append(tuple(full.get(c) for c in FLIGHT_TABLE_COLUMNS))
    return spark.createDataFrame(data, FLIGHT_TABLE_SCHEMA)


def places(spark: SparkSession, *rows: dict) -> DataFrame:
    """Gazetteer rows; unspecified columns are NULL."""
    data = [tuple(row.get(c) for c in PLACE_COLUMNS) for row in rows]
    return spark.createDataFrame(data, PLACE_SCHEMA)


def pairs(spark: SparkSession, *edges: tuple[int, int]) -> DataFrame:
    return spark.createDataFrame(list(edges), "src bigint, dst bigint")
