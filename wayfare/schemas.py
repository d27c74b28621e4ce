"""Fixed schemas of the data sets.

Flight records keep the 29 columns of the on-time record file in file order; stored tables
add the delivery time `received_at`. The gazetteer dump has 19 tab-separated fields.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 on-time record columns, in file order, with their types.
FLIGHT_RECORD_FIELDS = [
    ("Year", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("CRSDepTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("CRSArrTime", T.IntegerType()),
    ("UniqueCarrier", T.StringType()),
    ("FlightNum", T.IntegerType()),
    ("TailNum", T.StringType()),
    ("ActualElapsedTime", T.IntegerType()),
    ("CRSElapsedTime", T.IntegerType()),
    ("AirTime", T.IntegerType()),
    ("ArrDelay", T.IntegerType()),
    ("DepDelay", T.IntegerType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("Distance", T.IntegerType()),
    ("TaxiIn", T.IntegerType()),
    ("TaxiOut", T.IntegerType()),
    ("Cancelled", T.IntegerType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.IntegerType()),
    ("CarrierDelay", T.IntegerType()),
    ("WeatherDelay", T.IntegerType()),
    ("NASDelay", T.IntegerType()),
    ("SecurityDelay", T.IntegerType()),
    ("LateAircraftDelay", T.IntegerType()),
]

FLIGHT_RECORD_COLUMNS = [name for name, _ in FLIGHT_RECORD_FIELDS]

FLIGHT_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in FLIGHT_RECORD_FIELDS]
)

# Stored flight tables carry the delivery time as a timestamp without time zone.
FLIGHT_TABLE_SCHEMA = T.StructType(
    FLIGHT_RECORD_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType(), True)]
)

FLIGHT_TABLE_COLUMNS = FLIGHT_RECORD_COLUMNS + ["received_at"]

# The key of one scheduled flight; re-sent records share it.
FLIGHT_KEY_COLUMNS = [
    "Year",
    "Month",
    "DayofMonth",
    "UniqueCarrier",
    "FlightNum",
    "Origin",
    "Dest",
    "CRSDepTime",
]

# The 19 fields of a gazetteer dump line, in line order.
PLACE_SCHEMA = T.StructType(
    [
        T.StructField("geoname_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("ascii_name", T.StringType(), True),
        T.StructField("alternate_names", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("feature_class", T.StringType(), True),
        T.StructField("feature_code", T.StringType(), True),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("cc2", T.StringType(), True),
        T.StructField("admin1_code", T.StringType(), True),
        T.StructField("admin2_code", T.StringType(), True),
        T.StructField("admin3_code", T.StringType(), True),
        T.StructField("admin4_code", T.StringType(), True),
        T.StructField("population", T.LongType(), True),
        T.StructField("elevation", T.IntegerType(), True),
        T.StructField("dem", T.IntegerType(), True),
        T.StructField("timezone", T.StringType(), True),
        T.StructField("modified", T.DateType(), True),
    ]
)

PLACE_COLUMNS = [f.name for f in PLACE_SCHEMA.fields]

COUNTRY_SCHEMA = T.StructType(
    [T.StructField("Name", T.StringType(), True), T.StructField("Code", T.StringType(), True)]
)

FOLLOW_PAIR_SCHEMA = T.StructType(
    [T.StructField("src", T.LongType(), True), T.StructField("dst", T.LongType(), True)]
)
