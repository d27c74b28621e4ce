"""Readers for flight records and their two dimension files.

Flight files are read with the fixed 29-column record schema, so no inference pass runs and
a file with a different header still lands in the right columns. The text `NA` means NULL
in flight files only: `NA` is a real country code elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.schemas import FLIGHT_RECORD_COLUMNS, FLIGHT_RECORD_SCHEMA

# Numeric columns of the airport list; everything else in the dimension files is text.
AIRPORT_NUMERIC_COLUMNS = ("lat", "long")


def read_flights_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Flight records from CSV with a header, typed by the fixed record schema.

    `NA` and empty fields read as NULL. In PERMISSIVE mode a value that does not parse
    becomes NULL; `mode="FAILFAST"` stops at the first malformed line instead.
    """
    return (
        spark.read.schema(FLIGHT_RECORD_SCHEMA)
        .option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("mode", mode)
        .csv(path)
    )


def _read_dimension_csv(
    spark: SparkSession, path: str, numeric: tuple[str, ...], infer_schema: bool
) -> DataFrame:
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", infer_schema)
        .csv(path)
    )
    if not infer_schema:
        for name in numeric:
            if name in df.columns:
                df = df.withColumn(name, F.col(name).try_cast("double"))
    return df


def read_carriers_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """The carrier list (`Code`, `Description`, and any further columns) from CSV.

    Codes stay text by default so that all-digit codes keep their leading zeros; set
    `infer_schema=True` to let Spark guess types with an extra pass over the file.
    """
    return _read_dimension_csv(spark, path, (), infer_schema)


def read_airports_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """The airport list (`iata`, `airport`, `city`, ... `lat`, `long`) from CSV."""
    return _read_dimension_csv(spark, path, AIRPORT_NUMERIC_COLUMNS, infer_schema)


def read_flights_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Stored flight records with the 29 record columns under their names and types.

    The read schema prunes extra stored columns such as `received_at` at the scan; column
    names match case-insensitively.
    """
    return spark.read.schema(FLIGHT_RECORD_SCHEMA).parquet(path).select(*FLIGHT_RECORD_COLUMNS)


def register_flight_views(
    flights: DataFrame, carriers: DataFrame | None = None, airports: DataFrame | None = None
) -> None:
    """Expose the inputs to SQL as `airtraffic`, `carriers` and `airports`.

    Earlier views of the same names are replaced.
    """
    flights.createOrReplaceTempView("airtraffic")
    if carriers is not None:
        carriers.createOrReplaceTempView("carriers")
    if airports is not None:
        airports.createOrReplaceTempView("airports")


def load_flight_views(
    spark: SparkSession, flights_path: str, carriers_path: str, airports_path: str
) -> DataFrame:
    """Read the three CSV inputs, register them as SQL views and return `airtraffic`."""
    register_flight_views(
        read_flights_csv(spark, flights_path),
        read_carriers_csv(spark, carriers_path),
        read_airports_csv(spark, airports_path),
    )
    return spark.table("airtraffic")
