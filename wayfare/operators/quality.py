"""Flight-record hygiene: validation, exact repeats and re-sent records.

Records arrive dirty: impossible dates, codes missing from the dimension lists, cancellation
fields that disagree, exact copies and later re-sends of the same scheduled flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.dates import flight_date
from wayfare.schemas import FLIGHT_KEY_COLUMNS

# Reasons a record is quarantined, in the order the rules are checked.
BAD_DATE = "bad_date"
UNKNOWN_CARRIER = "unknown_carrier"
UNKNOWN_AIRPORT = "unknown_airport"
BAD_CANCELLATION = "bad_cancellation"

# Cancellation causes a cancelled record may carry: carrier, weather, air system, security.
CANCELLATION_CODES = ("A", "B", "C", "D")


def _known(flag_name: str, codes: DataFrame, code_col: str, as_name: str) -> DataFrame:
    return codes.select(F.col(code_col).alias(as_name)).where(F.col(as_name).isNotNull()) \
        .distinct().withColumn(flag_name, F.lit(True))


def annotate_flight_quality(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Flights with a `reason` column: the first rule a record breaks, NULL when clean.

    Rules, in order: `bad_date` (Year, Month and DayofMonth form no real date),
    `unknown_carrier` (UniqueCarrier is no carrier Code), `unknown_airport` (Origin or Dest
    is no airport iata) and `bad_cancellation` (a cancelled record without exactly A, B, C
    or D, a code on a record that is not cancelled, or a flag other than 0 and 1).
    Comparisons are exact. The code lists are reduced to distinct keys before the joins;
    being dimension-sized, Spark broadcasts them and the flights are never shuffled.
    """
    carrier_codes = _known("carrier_known", carriers, "Code", "UniqueCarrier")
    origins = _known("origin_known", airports, "iata", "Origin")
    dests = _known("dest_known", airports, "iata", "Dest")
    joined = (
        flights.join(carrier_codes, on="UniqueCarrier", how="left")
        .join(origins, on="Origin", how="left")
        .join(dests, on="Dest", how="left")
    )
    cancelled = F.col("Cancelled")
    code = F.col("CancellationCode")
    bad_cancel: Column = (
        ((cancelled == 1) & (code.isNull() | ~code.isin(*CANCELLATION_CODES)))
        | ((cancelled != 1) & code.isNotNull())
        | ~cancelled.isin(0, 1)
    )
    reason = (
        F.when(flight_date().isNull(), F.lit(BAD_DATE))
        .when(F.col("carrier_known").isNull(), F.lit(UNKNOWN_CARRIER))
        .when(F.col("origin_known").isNull() | F.col("dest_known").isNull(), F.lit(UNKNOWN_AIRPORT))
        .when(F.coalesce(bad_cancel, F.lit(True)), F.lit(BAD_CANCELLATION))
    )
    return joined.select(*flights.columns, reason.alias("reason"))


def invalid_flight_records(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Records breaking any validation rule, repeated rows kept, with their `reason`."""
    return annotate_flight_quality(flights, carriers, airports).where(F.col("reason").isNotNull())


def repeated_flight_records(flights: DataFrame) -> DataFrame:
    """Distinct records delivered more than once as exact copies, with `copies`.

    Whole rows are compared over every column, NULL equal to NULL; a re-send with any
    changed value is not a copy.
    """
    return (
        flights.groupBy(*flights.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def latest_flight_records(
    flights: DataFrame, key: list[str] | None = None, order_col: str = "received_at"
) -> DataFrame:
    """One record per scheduled-flight key: the one delivered last.

    Keys compare exactly with NULL equal to NULL. The latest version is the maximum of a
    struct led by `order_col`, so Spark keeps only one candidate per key in each partial
    aggregate before the shuffle. When versions share the latest delivery time, the rest of
    the struct breaks the tie, so reruns always keep the same row.
    """
    key = key or FLIGHT_KEY_COLUMNS
    rest = [c for c in flights.columns if c not in key and c != order_col]
    latest = flights.groupBy(*key).agg(
        F.max(F.struct(order_col, *rest)).alias("latest")
    )
    return latest.select(
        *[F.col(c) for c in key],
        *[F.col("latest")[c].alias(c) for c in [order_col, *rest]],
    ).select(*flights.columns)
