"""Jobs that read, validate, de-duplicate and store flight records.

Jobs that keep a table write it below the shared folder named by `spark.checkpoint.dir`, at
a path fixed by the input folder, so a rerun finds and replaces its own earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import history
from wayfare.operators import quality as ops
from wayfare.schemas import FLIGHT_KEY_COLUMNS, FLIGHT_RECORD_COLUMNS, FLIGHT_TABLE_COLUMNS
from wayfare.session import dataset_tag, shared_path
from wayfare.sources import stores
from wayfare.sources.flights import read_flights_parquet as read_record_parquet
from wayfare.sources.tables import read_table, table_path

_ALL = ", ".join(FLIGHT_TABLE_COLUMNS)
_RECORDS = ", ".join(FLIGHT_RECORD_COLUMNS)
_KEY = ", ".join(FLIGHT_KEY_COLUMNS)


def store_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the job's table for this input folder lives in the shared folder."""
    return shared_path(spark, "tables", dataset_tag(data_dir), name)


def read_flights_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flight records with the fixed 29-column record schema."""
    return read_record_parquet(spark, table_path(data_dir, "flights"))


READ_FLIGHTS_PARQUET_SQL = f"SELECT {_RECORDS} FROM flights"


def flights_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all flight records partitioned by Year and Month; return the stored table."""
    path = store_location(spark, data_dir, "flights_by_month")
    stores.write_flights_by_month(read_table(spark, data_dir, "flights"), path)
    return stores.read_flights_by_month(spark, path)


FLIGHTS_PARTITIONED_STORE_SQL = f"SELECT {_ALL} FROM flights"


def check_flight_records(spark: SparkSession, data_dir: str) -> str:
    """Validate flight records into a clean and a quarantine table; returns their location."""
    annotated = ops.annotate_flight_quality(
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "carriers"),
        read_table(spark, data_dir, "airports"),
    )
    path = store_location(spark, data_dir, "flights_checked")
    stores.write_quality_split(annotated, path)
    return path


def invalid_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight records that break a rule, with the reason, from the quarantine table."""
    return stores.read_quarantine(spark, check_flight_records(spark, data_dir))


INVALID_FLIGHT_RECORDS_SQL = f"""
SELECT {_ALL}, reason FROM (
  SELECT *, CASE
    WHEN try(make_date(Year, Month, DayofMonth)) IS NULL THEN 'bad_date'
    WHEN UniqueCarrier IS NULL OR UniqueCarrier NOT IN (SELECT Code FROM carriers WHERE Code IS NOT NULL)
      THEN 'unknown_carrier'
    WHEN Origin IS NULL OR Dest IS NULL
      OR Origin NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
      OR Dest NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) THEN 'unknown_airport'
    WHEN coalesce((Cancelled = 1 AND (CancellationCode IS NULL OR CancellationCode NOT IN ('A', 'B', 'C', 'D')))
      OR (Cancelled <> 1 AND CancellationCode IS NOT NULL)
      OR Cancelled NOT IN (0, 1), true) THEN 'bad_cancellation'
  END AS reason FROM flights)
WHERE reason IS NOT NULL
"""


def repeated_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records delivered more than once as exact copies."""
    return ops.repeated_flight_records(read_table(spark, data_dir, "flights"))


REPEATED_FLIGHT_RECORDS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM flights GROUP BY ALL HAVING count(*) > 1
"""


def latest_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all flight records into the latest-version store; return the stored table."""
    path = store_location(spark, data_dir, "flights_latest")
    stores.upsert_latest_flights(read_table(spark, data_dir, "flights"), path)
    return stores.read_latest_flights(spark, path)


# Latest delivery per key; the remaining columns, compared in order, settle equal times.
LATEST_FLIGHT_RECORDS_SQL = f"""
SELECT {_ALL} FROM flights
QUALIFY row_number() OVER (
  PARTITION BY {_KEY}
  ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ["received_at"] + [c for c in FLIGHT_RECORD_COLUMNS if c not in FLIGHT_KEY_COLUMNS])}
) = 1
"""


def flight_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all deliveries to the stored history; return every version and when it was valid."""
    path = store_location(spark, data_dir, "flight_history")
    stores.add_to_history(read_table(spark, data_dir, "flights"), path)
    return stores.read_history(spark, path)


_VALUES = ", ".join(c for c in FLIGHT_RECORD_COLUMNS if c not in FLIGHT_KEY_COLUMNS)
_GREATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in FLIGHT_RECORD_COLUMNS if c not in FLIGHT_KEY_COLUMNS)

FLIGHT_RECORD_HISTORY_SQL = f"""
WITH delivered AS (
  SELECT *, row({_VALUES}) AS vals FROM flights
  QUALIFY row_number() OVER (PARTITION BY {_KEY}, received_at ORDER BY {_GREATEST_FIRST}) = 1),
compared AS (
  SELECT *, lag(vals) OVER w AS before, row_number() OVER w AS place FROM delivered
  WINDOW w AS (PARTITION BY {_KEY} ORDER BY received_at))
SELECT {_RECORDS}, received_at AS valid_from,
  lead(received_at) OVER (PARTITION BY {_KEY} ORDER BY received_at) AS valid_to
FROM compared WHERE place = 1 OR vals IS DISTINCT FROM before
"""


def monthly_delay_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality of each flight month as it stood at every later month's start."""
    return history.monthly_delay_as_known(read_table(spark, data_dir, "flights"))


MONTHLY_DELAY_AS_KNOWN_SQL = f"""
WITH history AS ({FLIGHT_RECORD_HISTORY_SQL}),
months AS (SELECT DISTINCT Year, Month, (date_trunc('month', received_at) + INTERVAL 1 MONTH)::DATE AS known_on FROM flights)
SELECT m.Year, m.Month, known_on, count(*) AS flights, count(ArrDelay) AS arrived,
  count(*) FILTER (ArrDelay >= 15) AS late, count(*) FILTER (ArrDelay >= 15) / nullif(count(ArrDelay), 0)::DOUBLE AS late_share
FROM months m JOIN history h ON h.Year = m.Year AND h.Month = m.Month
  AND valid_from < known_on AND (valid_to IS NULL OR valid_to >= known_on)
GROUP BY ALL
"""
