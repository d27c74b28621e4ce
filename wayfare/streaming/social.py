"""Streaming follow edges from dump text lines arriving as files in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.graph import graph_edges
from wayfare.sources.social import follow_pairs
from wayfare.streaming.sinks import changelog_writer, read_changelog


def read_dump_line_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Dump lines from text files appearing in `source_dir`, as a column `line`."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(source_dir).withColumnRenamed("value", "line")


def run_follow_edges(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep weighted follow edges current as dump lines arrive.

    Lines are parsed exactly as in batch loading; the edge weights are a stateful count per
    (src, dst) in Spark's state store, and each micro-batch stores the edges it changed.
    A restart from the checkpoint resumes without counting a line twice.
    """
    edges = graph_edges(follow_pairs(read_dump_line_stream(spark, source_dir, max_files_per_trigger)))
    query = (
        edges.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(table_dir, ["src", "dst"]))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_follow_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current weighted edges."""
    return read_changelog(spark, table_dir, ["src", "dst"], "src long, dst long, weight long").select("src", "dst", "weight")
