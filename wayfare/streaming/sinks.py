"""Exactly-once table sinks for streaming queries, written with `foreachBatch`.

Each micro-batch lands in its own folder named by the batch id and replaces that folder if it
already exists. A query restarted from its checkpoint replays the last unfinished batch with
the same id and the same rows, so the replay overwrites instead of adding a second copy.

Tables that are read as a whole get a snapshot every `BATCHES_PER_SNAPSHOT` batches: a plain
job reads the table, combines its rows and writes them to one folder. Readers take the last
snapshot and the batches after it, so they open few folders however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.session import path_exists

BATCH_COLUMN = "batch"
BATCHES_PER_SNAPSHOT = 20


def read_folders(spark: SparkSession, table_path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    """Rows of some folders of a table, with the batch id in their path as column `batch`.

    With a fixed schema no data file has to exist, so folders of empty batches read as empty.
    """
    if BATCH_COLUMN not in schema.fieldNames():
        schema = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", table_path).schema(schema).parquet(*folders)


def last_snapshot(spark: SparkSession, table_path: str) -> int:
    """The last batch that a complete snapshot holds, -1 without any."""
    finished = f"{table_path}/finished"
    if not path_exists(spark, finished):
        return -1
    last = spark.read.schema("last long").parquet(finished).agg(F.max("last")).first()[0]
    return -1 if last is None else last


def read_batches(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table, with their batch id as `batch`: that of the snapshot for older ones."""
    last = last_snapshot(spark, table_path)
    batches = f"{table_path}/batches"
    rows = read_folders(spark, batches, schema, [batches] if path_exists(spark, batches) else [])
    if last < 0:
        return rows
    snapshot = read_folders(spark, f"{table_path}/snapshots", schema, [f"{table_path}/snapshots/{BATCH_COLUMN}={last}"])
    return snapshot.unionByName(rows.where(F.col(BATCH_COLUMN) > last))


def write_batch(
    df: DataFrame, table_path: str, batch_id: int, combine: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Write one micro-batch to its own folder.

    With `combine`, which turns the rows of many batches into fewer that mean the same, a
    snapshot follows when enough batches have come. It counts once it is listed as finished,
    so one that was stopped part way changes nothing.
    """
    df.write.mode("overwrite").parquet(f"{table_path}/batches/{BATCH_COLUMN}={batch_id}")
    if combine and (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0 and last_snapshot(df.sparkSession, table_path) < batch_id:
        rows = combine(read_batches(df.sparkSession, table_path, df.schema)).select(*df.columns)
        rows.write.mode("overwrite").parquet(f"{table_path}/snapshots/{BATCH_COLUMN}={batch_id}")
        finished = df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("last"))
        finished.write.mode("append").parquet(f"{table_path}/finished")


def latest_values(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of every key from the latest batch that has one. NULL keys are equal."""
    values = [c for c in rows.columns if c not in (*key, BATCH_COLUMN)]
    latest = F.max(F.struct(BATCH_COLUMN, *values)).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, *[f"latest.{c}" for c in values])


def changelog_writer(table_path: str, key: list[str]) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function storing the rows of an aggregate that each batch changed."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table_path, batch_id, lambda rows: latest_values(rows, key))

    return write


def read_changelog(spark: SparkSession, table_path: str, key: list[str], columns: str) -> DataFrame:
    """The current value of every key of an update-mode aggregate."""
    return latest_values(read_batches(spark, table_path, T.StructType.fromDDL(columns)), key)
