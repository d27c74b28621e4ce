"""Streaming jobs over flight records arriving as Parquet files in a source folder.

Every job runs a Structured Streaming query with a checkpoint, processes what has arrived
(`availableNow`) and returns. Running it again later with the same checkpoint picks up only
new files; a run stopped part way resumes from the last committed batch. Counts per
aircraft keep their state in Spark's state store inside the checkpoint; the other jobs keep
what they need in the tables they write, one folder per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.dates import flight_date
from wayfare.schemas import FLIGHT_TABLE_COLUMNS, FLIGHT_TABLE_SCHEMA
from wayfare.session import path_exists
from wayfare.sources.stores import read_latest_flights, upsert_latest_flights
from wayfare.streaming.sinks import (
    BATCH_COLUMN,
    changelog_writer,
    read_batches,
    read_changelog,
    read_folders,
    write_batch,
)

# How long after its flight date a record still counts as on time.
LATE_AFTER_DAYS = 60


def read_flight_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flight records from Parquet files appearing in `source_dir`, with the table schema."""
    reader = spark.readStream.schema(FLIGHT_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def finish(query) -> None:
    """Wait until a query has read what has arrived; raises what stopped it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------------------
# Counts per aircraft
# ---------------------------------------------------------------------------------------


def run_flights_per_aircraft(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep records-per-tail-number counts current as records arrive.

    A stateful `groupBy().count()` in update mode: each micro-batch emits only the tail
    numbers it changed, stored as that batch's folder.
    """
    counts = read_flight_stream(spark, source_dir, max_files_per_trigger).groupBy("TailNum").count()
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(table_dir, ["TailNum"]))
        .trigger(availableNow=True)
        .start()
    )
    finish(query)


def read_flights_per_aircraft(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current counts per tail number, most first."""
    return read_changelog(spark, table_dir, ["TailNum"], "TailNum string, count long").orderBy(
        F.desc("count"), F.asc_nulls_first("TailNum")
    )


# ---------------------------------------------------------------------------------------
# Daily departures per origin, late records set aside
# ---------------------------------------------------------------------------------------


def with_lateness(stream: DataFrame) -> DataFrame:
    """Records with a real date, and whether they came more than 60 days after it."""
    dated = stream.withColumn("date", flight_date()).where(F.col("date").isNotNull())
    deadline = F.col("date").cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return dated.withColumn("late", F.col("received_at") > deadline)


def add_partial_sums(partials: DataFrame) -> DataFrame:
    """One row per (Origin, date) from the partial sums of several batches."""
    sums = [F.sum(c).alias(c) for c in ("flights", "dep_delay_sum", "dep_delay_n")]
    return partials.groupBy("Origin", "date").agg(*sums)


def daily_delay_writer(table_dir: str, late_dir: str):
    """A `foreachBatch` function splitting each micro-batch into late rows and daily sums.

    Late rows go to their batch's folder of the side table; on-time rows are reduced to
    partial sums per (Origin, date) in their batch's folder of the daily table. Both
    folders are replaced if the batch is replayed, so a restart adds nothing twice.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        dated = with_lateness(df).persist()
        write_batch(dated.where(F.col("late")).select(*FLIGHT_TABLE_COLUMNS), late_dir, batch_id)
        partial = (
            dated.where(~F.col("late"))
            .groupBy("Origin", "date")
            .agg(
                F.count(F.lit(1)).alias("flights"),
                F.sum("DepDelay").alias("dep_delay_sum"),
                F.count("DepDelay").alias("dep_delay_n"),
            )
        )
        write_batch(partial, table_dir, batch_id, add_partial_sums)
        dated.unpersist()

    return write


def run_daily_departure_delay(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, late_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Daily departures and mean departure delay per origin, as records arrive.

    Records with impossible dates are dropped. A record delivered more than 60 days after
    00:00 of its flight date is late: it goes to the `late_dir` side table and stays out of
    the daily figures. The source is read once; each micro-batch stores its late rows and
    its on-time partial sums per (Origin, date), and readers add the partial sums up. The
    rule depends on each record's own delivery time, so it is applied per row rather than
    through a watermark, and no aggregate state has to be kept for ever.
    """
    query = (
        read_flight_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(daily_delay_writer(table_dir, late_dir))
        .trigger(availableNow=True)
        .start()
    )
    finish(query)


_DAILY_PARTIAL_SCHEMA = "Origin string, date date, flights bigint, dep_delay_sum bigint, dep_delay_n bigint"


def read_daily_departure_delay(spark: SparkSession, table_dir: str) -> DataFrame:
    """On-time departures and mean departure delay per (Origin, date) over the whole stream."""
    partials = read_batches(spark, table_dir, T.StructType.fromDDL(_DAILY_PARTIAL_SCHEMA))
    mean = F.try_divide(F.col("dep_delay_sum").cast("double"), F.col("dep_delay_n"))
    return add_partial_sums(partials).select("Origin", "date", "flights", mean.alias("avg_dep_delay"))


def read_late_records(spark: SparkSession, late_dir: str) -> DataFrame:
    """Records set aside as delivered too late."""
    return read_batches(spark, late_dir, FLIGHT_TABLE_SCHEMA).select(*FLIGHT_TABLE_COLUMNS)


# ---------------------------------------------------------------------------------------
# Exact-copy removal before storing
# ---------------------------------------------------------------------------------------


# The day of delivery is stored beside its time, as Spark skips Parquet files by their dates but
# not by timestamps without time zone.
DELIVERY_DAY = "received_on"
_STORED_SCHEMA = T.StructType([*FLIGHT_TABLE_SCHEMA.fields, T.StructField(DELIVERY_DAY, T.DateType())])


def _null_safe_match(left: str, right: str, columns: list[str]):
    cond = None
    for c in columns:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def _possible_copies(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Rows stored by earlier batches that can equal a row of `batch`.

    Exact copies share Year and Month, so only the folders of those months are listed: a handful,
    bounded by the calendar. They share the delivery time too, so files and rows from outside
    the time span that `batch` has for their month are left out.
    """
    missing = "__HIVE_DEFAULT_PARTITION__"  # where Spark keeps rows with a NULL partition value
    first, last = (limit("received_at").cast("string") for limit in (F.min, F.max))
    folders, alike = [], F.lit(False)
    for year, month, start, end in batch.groupBy("Year", "Month").agg(first, last).collect():
        folders.append(f"{table_dir}/Year={missing if year is None else year}/Month={missing if month is None else month}")
        within = F.col("Year").eqNullSafe(F.lit(year)) & F.col("Month").eqNullSafe(F.lit(month))
        for column, kind in ((DELIVERY_DAY, "date"), ("received_at", "timestamp_ntz")):
            within &= F.col(column).isNull() | F.col(column).between(F.lit(start).cast(kind), F.lit(end).cast(kind))
        alike |= within
    stored = read_folders(spark, table_dir, _STORED_SCHEMA, [folder for folder in folders if path_exists(spark, folder)])
    return stored.where((F.col(BATCH_COLUMN) < batch_id) & alike)


def dedup_writer(spark: SparkSession, table_dir: str):
    """A `foreachBatch` function appending only rows not stored before.

    Rows repeated inside the batch collapse to one; rows equal to one stored by an earlier
    batch are dropped. The store keeps each month in a folder of its own, with one folder per
    batch inside, and a batch reads only the stored rows that can equal its own. These are few
    where records come in order of delivery. They are kept and counted before the join, so
    that Spark knows their number and does not shuffle the batch to meet a few rows.
    New rows are gathered by month before they are written, as otherwise every task adds a
    small file to many months, which all later batches have to open. Earlier batches are those
    with a smaller id: a replay never meets its own first attempt, and replaces it.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        fresh = df.select(*FLIGHT_TABLE_COLUMNS).distinct().persist()
        stored = _possible_copies(spark, table_dir, fresh, batch_id).persist()
        new = fresh
        if stored.count():
            new = fresh.alias("n").join(
                stored.alias("s"), on=_null_safe_match("n", "s", FLIGHT_TABLE_COLUMNS), how="left_anti"
            )
        (
            new.hint("rebalance", "Year", "Month")
            .withColumn(DELIVERY_DAY, F.to_date("received_at")).withColumn(BATCH_COLUMN, F.lit(batch_id))
            .sortWithinPartitions("Year", "Month", "received_at")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("Year", "Month", BATCH_COLUMN)
            .parquet(table_dir)
        )
        stored.unpersist()
        fresh.unpersist()

    return write


def run_flight_dedup(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Store the incoming records with exact repeats removed."""
    query = (
        read_flight_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(dedup_writer(spark, table_dir))
        .trigger(availableNow=True)
        .start()
    )
    finish(query)


def read_deduplicated_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored distinct records."""
    return read_folders(spark, table_dir, FLIGHT_TABLE_SCHEMA, [table_dir]).select(*FLIGHT_TABLE_COLUMNS)


# ---------------------------------------------------------------------------------------
# Latest version of every flight
# ---------------------------------------------------------------------------------------


def run_latest_flight_records(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Upsert every micro-batch into the latest-version store, later delivery winning."""

    def upsert(df: DataFrame, batch_id: int) -> None:
        upsert_latest_flights(df, table_dir)

    query = (
        read_flight_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    finish(query)


def read_latest_flight_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """The store's current table: one row per flight key, latest delivery."""
    return read_latest_flights(spark, table_dir)


__all__ = [
    "read_daily_departure_delay",
    "read_deduplicated_flights",
    "read_flight_stream",
    "read_flights_per_aircraft",
    "read_late_records",
    "read_latest_flight_records",
    "run_daily_departure_delay",
    "run_flight_dedup",
    "run_flights_per_aircraft",
    "run_latest_flight_records",
]
