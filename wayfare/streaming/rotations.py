"""Late aircraft and the departures they endanger, paired while flight records stream in.

Every micro-batch updates the latest record of each flight and sets late deliveries aside. Then
it pairs late arrivals with next departures anew in the months whose pairs it can have changed,
and lists these months as paired. So readers need only the last pairs of every month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.dates import scheduled_minutes
from wayfare.functions.text import is_real_tail_number
from wayfare.schemas import FLIGHT_KEY_COLUMNS, FLIGHT_TABLE_COLUMNS, FLIGHT_TABLE_SCHEMA
from wayfare.sources.stores import published_months, read_latest_flights, upsert_latest_flights
from wayfare.streaming.flights import finish, read_flight_stream, with_lateness
from wayfare.streaming.sinks import changelog_writer, read_batches, read_changelog, write_batch

#: Key columns in the order that settles ties between departures in the same minute.
NEXT_ORDER = ["UniqueCarrier", "FlightNum", "Origin", "Dest"]
#: Keys of an arrival and of a departure of the same aircraft.
PAIR_KEYS = [prefix + name for prefix in ("", "next_") for name in FLIGHT_KEY_COLUMNS]
#: The months, counted from year 0, whose arrivals a batch paired.
PAIRED_COLUMNS = "paired_month int, paired_in long"
PAIR_SCHEMA = T.StructType([
    *[T.StructField(name, FLIGHT_TABLE_SCHEMA[name.removeprefix("next_")].dataType) for name in PAIR_KEYS],
    T.StructField("TailNum", T.StringType()), T.StructField("ArrDelay", T.IntegerType()),
    T.StructField("next_DepDelay", T.IntegerType()), T.StructField("turn_minutes", T.LongType()),
    T.StructField("paired_month", T.IntegerType()), T.StructField("paired_in", T.LongType()),
])


def month_number() -> Column:
    """The month of a flight, counted from year 0."""
    return F.col("Year") * 12 + F.col("Month")


def flown(flights: DataFrame) -> DataFrame:
    """Flights of a real aircraft that were not cancelled, with scheduled minutes."""
    departure, arrival = scheduled_minutes()
    timed = flights.withColumn("departure", departure).withColumn("arrival", arrival)
    return timed.where((F.col("Cancelled") == 0) & is_real_tail_number("TailNum") & F.col("arrival").isNotNull())


def next_departures(current: DataFrame, most_minutes: int = 1440, late_minutes: int = 15) -> DataFrame:
    """Every late arrival with the next departure of the same aircraft, as in `PAIR_SCHEMA`.

    Each aircraft's flights are gone through once, latest first: the earliest departure so far
    is the next one. So the work grows with the flights, not with the pairs among them.
    """
    others = [name for name in FLIGHT_KEY_COLUMNS if name not in NEXT_ORDER]
    flight = F.struct("departure", *NEXT_ORDER, *others, "ArrDelay", "DepDelay")
    # A flight that lands in the minute it leaves would follow itself, so the one after it is at hand.
    after = F.lead("flight").over(Window.partitionBy("TailNum").orderBy("flight"))
    planned = flown(current).select("TailNum", "arrival", "ArrDelay", flight.alias("flight")).withColumn(
        "leaving", F.struct(F.col("flight").alias("first"), after.alias("second"))
    )
    moves = planned.select("TailNum", "flight", F.inline(F.array(
        F.struct(F.col("flight.departure").alias("minute"), F.col("leaving"), F.lit(False).alias("late")),
        F.struct(
            F.col("arrival").alias("minute"), F.when(F.lit(False), F.col("leaving")).alias("leaving"),
            F.coalesce(F.col("ArrDelay") >= late_minutes, F.lit(False)).alias("late"),
        ),
    ))).where("late or leaving is not null")
    onward = Window.partitionBy("TailNum").orderBy(F.desc("minute")).rangeBetween(Window.unboundedPreceding, 0)
    following = F.when(F.col("next.first") == F.col("flight"), F.col("next.second")).otherwise(F.col("next.first"))
    turn = F.col("following.departure") - F.col("minute")
    return (
        moves.withColumn("next", F.min("leaving").over(onward)).where("late").withColumn("following", following)
        .where(turn <= most_minutes)
        .select(
            *[F.col(f"flight.{name}").alias(name) for name in FLIGHT_KEY_COLUMNS],
            *[F.col(f"following.{name}").alias(f"next_{name}") for name in FLIGHT_KEY_COLUMNS],
            "TailNum", "flight.ArrDelay", F.col("following.DepDelay").alias("next_DepDelay"), turn.alias("turn_minutes"),
        )
    )


def last_paired(spark: SparkSession, table_dir: str) -> DataFrame:
    """The batch that last paired the arrivals of each month."""
    return read_changelog(spark, f"{table_dir}/paired", ["paired_month"], PAIRED_COLUMNS)


def run_late_inbound(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
    max_files_per_trigger: int | None = None, most_minutes: int = 1440, late_minutes: int = 15,
) -> None:
    """Store the latest records, late deliveries and pairs of the records that have arrived.

    A changed record can change the pairs of arrivals of its own month and of the one before, so
    a batch pairs these months anew, from their records and those of the month after. Files can
    arrive in any order. A month's new pairs count once it is listed, which is the last step.
    """
    records = f"{table_dir}/records"

    def store(df: DataFrame, batch_id: int) -> None:
        dated = with_lateness(df).persist()
        write_batch(dated.where("late").select(*FLIGHT_TABLE_COLUMNS), f"{table_dir}/late", batch_id)
        on_time = dated.where("not late")
        upsert_latest_flights(on_time, records)
        # Without a list of paired months, all stored records are still to be paired.
        changed = published_months(spark, records) if last_paired(spark, table_dir).isEmpty() else on_time
        months = {row.month for row in changed.select(month_number().alias("month")).distinct().collect()}
        dated.unpersist()
        paired = months | {month - 1 for month in months}
        near = paired | {month + 1 for month in months}
        current = read_latest_flights(spark, records).where(month_number().isin(near))
        pairs = (
            next_departures(current, most_minutes, late_minutes).where(month_number().isin(paired)).dropna(subset=PAIR_KEYS)
            .withColumn("paired_month", month_number()).withColumn("paired_in", F.lit(batch_id).cast("long"))
        )

        def without_replaced(rows: DataFrame) -> DataFrame:
            listed = rows.where(F.col("paired_in") < batch_id).join(last_paired(spark, table_dir), ["paired_month", "paired_in"], "left_semi")
            return listed.unionByName(rows.where(F.col("paired_in") == batch_id))

        write_batch(pairs, f"{table_dir}/pairs", batch_id, without_replaced)
        listed = spark.createDataFrame([(month, batch_id) for month in paired], PAIRED_COLUMNS).coalesce(1)
        changelog_writer(f"{table_dir}/paired", ["paired_month"])(listed, batch_id)

    finish(
        read_flight_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{checkpoint_dir}/records")
        .foreachBatch(store).trigger(availableNow=True).start()
    )


def read_late_inbound(
    spark: SparkSession, table_dir: str, most_minutes: int = 1440, late_minutes: int = 15
) -> DataFrame:
    """Every late arrival with the next departure of the same aircraft within a day.

    Columns: the arrival's key, TailNum and ArrDelay; the departure's carrier, number, airports
    and DepDelay as next_ columns; turn_minutes between the two scheduled times.
    """
    pairs = read_batches(spark, f"{table_dir}/pairs", PAIR_SCHEMA).join(last_paired(spark, table_dir), ["paired_month", "paired_in"], "left_semi")
    return pairs.where((F.col("ArrDelay") >= late_minutes) & (F.col("turn_minutes") <= most_minutes)).select(
        *FLIGHT_KEY_COLUMNS, "TailNum", "ArrDelay",
        F.col("next_UniqueCarrier").alias("next_carrier"), F.col("next_FlightNum").alias("next_flight_num"),
        F.col("next_Origin").alias("next_origin"), F.col("next_Dest").alias("next_dest"),
        F.col("next_DepDelay").alias("next_dep_delay"), "turn_minutes",
    )


def read_late_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records that came too late to count."""
    return read_batches(spark, f"{table_dir}/late", FLIGHT_TABLE_SCHEMA).select(*FLIGHT_TABLE_COLUMNS)
