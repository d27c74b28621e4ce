"""Stored flight tables in Parquet: partitioned by month, split by quality, or kept latest.

Writes go through Spark's commit protocol: task output is staged and only published when
the job commits, so a job stopped part way publishes nothing and a rerun replaces what a
previous run wrote instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.history import flight_deliveries, versions
from wayfare.operators.quality import latest_flight_records
from wayfare.schemas import FLIGHT_TABLE_COLUMNS, FLIGHT_TABLE_SCHEMA
from wayfare.session import path_exists

# Rows per output file; bounds file size whatever the input partitioning.
MAX_RECORDS_PER_FILE = 5_000_000

QUALITY_CLEAN = "clean"
QUALITY_QUARANTINE = "quarantine"


def write_flights_by_month(flights: DataFrame, path: str) -> None:
    """Write flight records as Parquet partitioned by Year and Month.

    The stored table is exactly the input: a rerun, after a stop or with other months,
    replaces whatever an earlier run left. Rows are gathered by month first, since late
    deliveries would make every task write a small file for many months; adaptive execution
    splits the large months and merges the small ones.
    """
    (
        flights.hint("rebalance", "Year", "Month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("Year", "Month")
        .parquet(path)
    )


def read_flights_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned flight table back in record column order.

    Filters on Year and Month prune whole partition folders.
    """
    return spark.read.schema(FLIGHT_TABLE_SCHEMA).parquet(path).select(*FLIGHT_TABLE_COLUMNS)


def write_quality_split(annotated: DataFrame, path: str) -> None:
    """Write records annotated with `reason` into `quality=clean` and `quality=quarantine`.

    One scan and one job produce both tables; clean rows have a NULL reason.
    """
    quality = F.when(F.col("reason").isNull(), F.lit(QUALITY_CLEAN)).otherwise(
        F.lit(QUALITY_QUARANTINE)
    )
    (
        annotated.withColumn("quality", quality)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("quality")
        .parquet(path)
    )


def read_quality_split(spark: SparkSession, path: str) -> DataFrame:
    """Both parts of a checked table; the fixed schema lets either of them be missing."""
    columns = [*FLIGHT_TABLE_SCHEMA.fields, T.StructField("reason", T.StringType())]
    schema = T.StructType([*columns, T.StructField("quality", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def read_clean_flights(spark: SparkSession, path: str) -> DataFrame:
    """The records that passed validation."""
    checked = read_quality_split(spark, path)
    return checked.where(F.col("quality") == QUALITY_CLEAN).select(*FLIGHT_TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The records that failed validation, with their `reason`."""
    checked = read_quality_split(spark, path)
    return checked.where(F.col("quality") == QUALITY_QUARANTINE).select(*FLIGHT_TABLE_COLUMNS, "reason")


# A month store holds `data/version=N/Year=Y/Month=M` and `published/version=N`, the months that
# version N replaced. A month's current rows lie in its highest published version.
PUBLISHED_SCHEMA = "Year int, Month int, version long"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # where Spark keeps rows with a NULL partition value


def published_months(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every month of a month store; empty for a new store."""
    folder = f"{path}/published"
    if not path_exists(spark, folder):
        return spark.range(0).selectExpr("0 AS Year", "0 AS Month", "id AS version")
    versions = spark.read.schema(PUBLISHED_SCHEMA).parquet(folder)
    return versions.groupBy("Year", "Month").agg(F.max("version").alias("version"))


def read_months(published: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the given months and versions of a month store.

    The months become a list of folders, one for each, so superseded versions are neither
    listed nor opened.
    """
    spark, folder = published.sparkSession, f"{path}/data"
    parts = [
        f"{folder}/version={row.version}/Year={NULL_FOLDER if row.Year is None else row.Year}"
        f"/Month={NULL_FOLDER if row.Month is None else row.Month}"
        for row in published.collect()
    ]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", folder).schema(schema).parquet(*parts).select(*schema.fieldNames())


def merge_months(
    updates: DataFrame, path: str, schema: T.StructType, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Merge flight records into a month store: `merge(updates, stored)` gives a month's new rows.

    Only the months of the updates are read, merged and written again, as a new version. Finding
    them takes a pass over the updates, so the list is kept until it is published.
    Listing them as published is the last step: readers see the old months until then, and a
    stopped merge changes nothing.
    """
    current = published_months(updates.sparkSession, path)
    version = (current.agg(F.max("version")).first()[0] or 0) + 1
    touched = updates.select(F.col("Year").alias("y"), F.col("Month").alias("m")).distinct().persist()
    same_month = current["Year"].eqNullSafe(touched["y"]) & current["Month"].eqNullSafe(touched["m"])
    stored = read_months(current.join(touched, same_month, "left_semi"), path, schema)
    (
        merge(updates, stored).hint("rebalance", "Year", "Month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("Year", "Month")
        .parquet(f"{path}/data/version={version}")
    )
    touched.select(F.col("y").alias("Year"), F.col("m").alias("Month")).write.mode("overwrite").parquet(
        f"{path}/published/version={version}"
    )
    touched.unpersist()


def upsert_latest_flights(updates: DataFrame, path: str) -> None:
    """Upsert flight records into a latest-version store, later delivery winning.

    The published table holds one row per key. A replayed upsert merges into the same rows.
    """
    merge_months(
        updates.select(*FLIGHT_TABLE_COLUMNS), path, FLIGHT_TABLE_SCHEMA,
        lambda new, stored: latest_flight_records(new.unionByName(stored)),
    )


def read_latest_flights(spark: SparkSession, path: str) -> DataFrame:
    """The current table of a latest-version store: one row per key, latest delivery."""
    return read_months(published_months(spark, path), path, FLIGHT_TABLE_SCHEMA)


# The history keeps deliveries that changed nothing as well, without a validity. So a delivery
# that comes in late still finds its place among the others.
DELIVERY_SCHEMA = T.StructType([
    *FLIGHT_TABLE_SCHEMA.fields,
    T.StructField("opens", T.BooleanType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])


def add_to_history(deliveries: DataFrame, path: str) -> None:
    """Add deliveries to a stored flight history, closing the versions that they replace.

    Deliveries can come in any order and more than once: the history is the same.
    """
    merge_months(
        deliveries.select(*FLIGHT_TABLE_COLUMNS), path, DELIVERY_SCHEMA,
        lambda new, stored: flight_deliveries(new.unionByName(stored.select(*FLIGHT_TABLE_COLUMNS))),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every flight in a stored history, with the time it was valid."""
    return versions(read_months(published_months(spark, path), path, DELIVERY_SCHEMA))
